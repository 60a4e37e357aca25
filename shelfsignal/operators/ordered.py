"""Lead and lag lookups that scale to window partitions too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, size, struct, unix_date

from shelfsignal.operators.joins import join_null_safe
from shelfsignal.storage.scratch import materialize

_NUM_QUANTILE_BUCKETS = 256


def with_adjacent_row(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    following: bool,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``neighbour``, a struct of the next or previous row's sort columns, or null if none.

    ``slice_by`` is a bucketing expression that must be non-decreasing in the sort order, such as
    the month of a date. Each bucket of a partition is then sorted independently, and only its
    boundary row is passed to the adjacent bucket. Without ``partition_by`` the data is always
    bucketed, by default on quantiles of the first sort column, which must then be a number, date
    or timestamp.
    """
    offset_fn = lead if following else lag
    sort_key = struct(*order_by)
    if slice_by is None and partition_by:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return df.withColumn("neighbour", offset_fn(sort_key).over(window))

    df = materialize(df)
    if slice_by is None:
        slice_by = _quantile_bucket(df, order_by[0])
    bucketed = df.withColumn("_slice", slice_by)
    bucket_key = [*partition_by, "_slice"]
    boundary_window = Window.partitionBy(*partition_by).orderBy("_slice")
    boundaries = (
        bucketed.groupBy(*bucket_key)
        .agg((F.min if following else F.max)(sort_key).alias("_edge"))
        .withColumn("_edge", offset_fn("_edge").over(boundary_window))
    )
    local_neighbour = offset_fn(sort_key).over(
        Window.partitionBy(*bucket_key).orderBy(*order_by)
    )
    return (
        join_null_safe(
            bucketed.withColumn("neighbour", local_neighbour), boundaries, bucket_key
        )
        .withColumn("neighbour", coalesce("neighbour", "_edge"))
        .drop("_slice", "_edge")
    )


def _quantile_bucket(df: DataFrame, column: str) -> Column:
    is_date = dict(df.dtypes)[column] in ("date", "timestamp_ntz")
    value = (unix_date(col(column).cast("date")) if is_date else col(column)).cast(
        "double"
    )
    probabilities = [
        index / _NUM_QUANTILE_BUCKETS for index in range(1, _NUM_QUANTILE_BUCKETS)
    ]
    edges = sorted(
        set(
            df.select(value.alias("number")).approxQuantile(
                "number", probabilities, 0.001
            )
        )
    )
    return size(F.filter(lit(edges).cast("array<double>"), lambda edge: edge < value))
