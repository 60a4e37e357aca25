"""Shared input preparation, materialization and sampling helpers for corpus operators."""

from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.session import using_settings
from shelfsignal.storage.scratch import materialize, materialize_result

# Keep Arrow batches small: the executor and its Python worker hold several off-heap copies of each.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_SAMPLE_MARGIN = 100


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and keep one row per key.

    Among duplicates, the row whose JSON representation sorts last is kept. Only rows with
    duplicate keys are shuffled.
    """
    df = df.filter(col(key).isNotNull()).withColumn(key, col(key).cast("long"))
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.count() == 0:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated = (
        df.select(key, struct("*").alias("row"))
        .join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_by("row", to_json("row")).alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        df.join(duplicate_keys, key, "left_anti")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``doc_id``, replacing null with "" and invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return deduplicate_by_key(docs.select("doc_id", text.alias("text")))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch space and clean up its shuffle files right away."""
    with using_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def with_own_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and clean up intermediate tables."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with using_settings(df.sparkSession, _STEP_SETTINGS):
            return materialize_result(
                df.sparkSession, partial(operator, *args, **kwargs)
            )

    return wrapper


def total(df: DataFrame, expression: str) -> int:
    """Sum an integer expression over all rows, returning 0 for an empty DataFrame."""
    return df.selectExpr(f"coalesce(sum({expression}), 0)").first()[0]


def is_sampled(key_columns: Sequence[str], fraction: float) -> Column:
    """Return a predicate that deterministically samples ``fraction`` of the rows by key hash."""
    return xxhash64(*key_columns) / 2.0**64 + 0.5 <= fraction


def sample_rows(df: DataFrame, key_columns: Sequence[str], max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, ordered by key hash.

    Rows are downsampled first, since every task would otherwise send ``max_rows`` rows to the
    final sort.
    """
    df = stored(df)
    fraction = (2 * max_rows + _SAMPLE_MARGIN) / max(df.count(), 1)
    return (
        df.filter(is_sampled(key_columns, fraction))
        .orderBy(xxhash64(*key_columns))
        .limit(max_rows)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, max_bytes: int) -> DataFrame:
    """Return a deterministic, broadcast-hinted sample capped by row count and total ``bytes``."""
    sample = sample_rows(
        df.filter(col("bytes") <= max_bytes), [key], max_rows
    ).toArrow()
    sample = sample.filter(sample["bytes"].to_numpy().cumsum() <= max_bytes)
    return broadcast(df.sparkSession.createDataFrame(sample).drop("bytes"))
