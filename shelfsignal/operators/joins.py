"""Helpers for null-safe joins and size-checked broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfsignal.functions.text import sql_name
from shelfsignal.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.shelfsignal.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Estimates come from compressed file sizes, so they are trusted only well below the limit.
_ESTIMATE_MARGIN = 16
_BYTES_PER_FIELD = 16


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its size is within the limit.

    Spark estimates an aggregate's size from its input, so without a hint it would shuffle all
    sales to join a few hundred stores derived from them. A lookup whose estimate is not clearly
    small is therefore materialized and measured. Above the limit the join falls back to a shuffle,
    and adaptive query execution splits skewed partitions.
    """
    limit = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    if estimate_size_bytes(lookup) * _ESTIMATE_MARGIN > limit:
        lookup = materialize(lookup)
        if (
            estimate_size_bytes(lookup) * _ESTIMATE_MARGIN > limit
            and _measure_size_bytes(lookup) > limit
        ):
            return lookup
    return broadcast(lookup)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_size_bytes(df: DataFrame) -> int:
    sizes = [
        f"coalesce(octet_length(string({sql_name(name)})), 0)" for name in df.columns
    ]
    row_size = " + ".join([*sizes, str(_BYTES_PER_FIELD * len(sizes))])
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe ``inner``, ``left``, ``left_semi`` or ``left_anti`` join."""
    right_keys = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{sql_name(a)} <=> {sql_name(b)}" for a, b in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())
