"""Generic data quality checks. Each returns failing rows or groups; an empty result passes."""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import FractionalType

from shelfsignal.functions import dates
from shelfsignal.functions.arithmetic import safe_divide, total
from shelfsignal.functions.text import sql_name
from shelfsignal.functions.timestamps import timestamp_or_now
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.ordered import with_adjacent_row
from shelfsignal.operators.reshape import select_star

_GAP_RULES = {"allowed": operator.le, "forbidden": operator.eq, "required": operator.lt}


def _row_count() -> Column:
    return count("*").alias("row_count")


def find_failing_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Return rows where ``condition`` is false. Rows where it evaluates to null pass."""
    return df.filter(~condition)


def find_failing_columns(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each row once per false condition, named in ``column_name``, in a single pass."""
    failed_names = array(
        *(when(~condition, name) for name, condition in conditions.items())
    )
    return (
        find_failing_rows(df, reduce(operator.and_, conditions.values()))
        .withColumn("column_name", explode(failed_names))
        .filter("column_name IS NOT NULL")
    )


def is_within(
    column: str, lower: object = None, upper: object = None, inclusive: bool = True
) -> Column:
    """Build a predicate that checks ``column`` against optional lower and upper bounds."""
    compare = operator.le if inclusive else operator.lt
    value = col(column)
    above_lower = lit(True) if lower is None else compare(lit(lower), value)
    return above_lower if upper is None else above_lower & compare(value, lit(upper))


def is_not_blank(column: str, trim: bool = True) -> Column:
    """Build a predicate that checks for a non-empty string, trimming spaces by default."""
    return (F.trim(column) if trim else col(column)) != ""


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(isnull(column))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal."""
    return df.groupBy(*key_columns).agg(_row_count()).filter("row_count > 1")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``."""
    return find_duplicate_keys(df.filter(isnotnull(column)), [column])


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[object]
) -> DataFrame:
    """Return non-null values that are not in ``accepted``, with their ``row_count``."""
    return (
        df.filter(~col(column).isin(list(accepted))).groupBy(column).agg(_row_count())
    )


def find_forbidden_values(
    df: DataFrame, column: str, forbidden: Sequence[object]
) -> DataFrame:
    """Return the ``forbidden`` values found in ``column``, with their ``row_count``."""
    return (
        df.filter(col(column).isin(list(forbidden))).groupBy(column).agg(_row_count())
    )


def find_orphan_rows(
    child_df: DataFrame, child_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null key has no parent. Filter either side to scope the check."""
    parent_keys = parent_df.select(col(parent_key).alias("_parent")).distinct()
    return child_df.filter(isnotnull(child_key)).join(
        broadcast_if_small(parent_keys), col(child_key) == col("_parent"), "left_anti"
    )


def compare_row_counts(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``count_a`` and ``count_b`` per group, with 0 where a side lacks the group.

    Null keys are treated as equal. Both sides are counted in one aggregation to avoid a join and a
    second shuffle. A pre-aggregated input supplies its row counts in a ``row_weight`` column.
    """

    def select_weights(df: DataFrame, name: str) -> DataFrame:
        weight = col("row_weight") if "row_weight" in df.columns else lit(1)
        return df.select(*map(sql_name, group_by), weight.alias(name))

    unioned = select_weights(df_a, "count_a").unionByName(
        select_weights(df_b, "count_b"), allowMissingColumns=True
    )
    return unioned.groupBy(*map(sql_name, group_by)).agg(
        total("count_a").alias("count_a"), total("count_b").alias("count_b")
    )


def find_row_count_mismatches(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups whose row counts differ between two tables, with the absolute difference."""
    mismatches = compare_row_counts(df_a, df_b, group_by).filter("count_a <> count_b")
    return mismatches.withColumn("diff_count", F.abs(col("count_a") - col("count_b")))


def find_fewer_rows_violations(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups where ``df_a`` has no fewer rows than ``df_b``, with the excess (minimum 1)."""
    excess = greatest(col("count_a") - col("count_b"), lit(1))
    violations = compare_row_counts(df_a, df_b, group_by).filter("count_a >= count_b")
    return violations.withColumn("row_count_delta", excess)


def find_set_differences(
    df_a: DataFrame,
    df_b: DataFrame,
    columns: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return distinct rows found in only one table, with ``side`` ``a_minus_b`` or ``b_minus_a``.

    ``precision`` rounds fractional columns to that many decimal places before comparing.
    """
    if columns and exclude:
        raise ValueError(
            "give either the columns to compare or those to exclude, not both"
        )
    column_names = list(columns) or select_star(df_a, exclude).columns

    def normalize(df: DataFrame) -> DataFrame:
        df = df.select(*map(sql_name, column_names))
        if precision is None:
            return df
        fractional = [
            f.name for f in df.schema if isinstance(f.dataType, FractionalType)
        ]
        return df.withColumns(
            {name: F.round(sql_name(name), precision) for name in fractional}
        )

    # Duplicates within a side are rare, so map-side aggregation would only waste memory.
    # Sort identical rows together instead, leading with their hash because it is cheap to compare.
    compare_columns = list(map(sql_name, column_names))
    unioned = normalize(df_a).withColumn("_in_a", lit(True))
    unioned = unioned.unionByName(normalize(df_b).withColumn("_in_a", lit(False)))
    window = Window.partitionBy("_hash", *compare_columns).orderBy("_in_a")
    adjacent = {
        "_before": lag("_in_a").over(window),
        "_after": lead("_in_a").over(window),
    }
    # Rows from df_b sort first, so a df_a row has no predecessor (and a df_b row no successor)
    # only when the other side has no matching row.
    return (
        unioned.withColumn("_hash", F.hash(*compare_columns))
        .withColumns(adjacent)
        .filter("if(_in_a, _before, _after) IS NULL")
        .selectExpr("if(_in_a, 'a_minus_b', 'b_minus_a') AS side", *compare_columns)
    )


def find_frequency_differences(
    df_a: DataFrame, df_b: DataFrame, column: str, sides: tuple[str, str] = ("a", "b")
) -> DataFrame:
    """Return values whose frequency differs between two tables, with ``num_rows`` per ``side``."""
    counts = find_row_count_mismatches(df_a, df_b, [column]).select(
        column, "count_a", "count_b"
    )
    per_side = counts.toDF(column, *sides).unpivot(
        column, list(sides), "side", "num_rows"
    )
    return per_side.filter("num_rows > 0").select("side", column, "num_rows")


def find_all_null_groups(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups where ``column`` is null in every row, with their ``row_count``."""
    counts = df.groupBy(*group_by).agg(_row_count(), count(column).alias("_values"))
    return counts.filter("_values = 0").drop("_values")


def find_constant_groups(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups with exactly one distinct non-null value, with that value and ``row_count``."""
    min_max = df.groupBy(*group_by).agg(
        F.max(column).alias("_greatest"), F.min(column).alias(column), _row_count()
    )
    return min_max.filter(col(column) == col("_greatest")).drop("_greatest")


def find_not_null_proportion_violations(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups where the ``not_null_proportion`` of ``column`` is out of bounds."""
    proportion = safe_divide(count(column), count("*")).alias("not_null_proportion")
    proportions = df.groupBy(*group_by).agg(_row_count(), proportion)
    return find_failing_rows(
        proportions, is_within("not_null_proportion", at_least, at_most)
    )


def find_stale_groups(
    df: DataFrame, event_time: Column, threshold: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups whose ``most_recent`` date or timestamp is before ``threshold``."""
    latest = df.groupBy(*group_by).agg(F.max(event_time).alias("most_recent"))
    return latest.withColumn("threshold", threshold).filter("most_recent < threshold")


def add_freshness_status(
    loads: DataFrame,
    now: datetime | None = None,
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Add ``age_hours`` and ``status`` from ``last_loaded_at``. Nulls get the ``error`` status."""
    age = (
        unix_micros(timestamp_or_now(now)) - unix_micros("last_loaded_at")
    ) / 3_600_000_000
    status = (
        when(age.isNull() | (age > error_hours), "error")
        .when(age > warn_hours, "warn")
        .otherwise("pass")
    )
    return loads.withColumns({"age_hours": age, "status": status})


def find_sequence_breaks(
    df: DataFrame,
    column: str,
    step: int = 1,
    period: str | None = None,
    group_by: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Return rows that are not exactly one ``step`` after ``previous_<column>`` in their group.

    For dates and timestamps, ``period`` is the step unit. ``slice_by`` splits large groups across
    tasks, as in ``with_adjacent_row``.
    """
    prev_column = f"previous_{column}"
    if period is None:
        expected = col(prev_column) + step
    elif dict(df.dtypes)[column] == "date":
        expected = dates.add_periods(prev_column, period, step)
    else:
        expected = timestamp_add(period, lit(step), prev_column)
    paired = with_adjacent_row(
        df, group_by, [column], following=False, slice_by=slice_by
    )
    paired = paired.withColumn(prev_column, col("neighbour")[column]).drop("neighbour")
    return find_failing_rows(paired, col(column) == expected)


def find_range_violations(
    df: DataFrame,
    lower: str,
    upper: str,
    group_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
    tie_break: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Return ranges with null or inverted bounds, or that conflict with ``next_lower_bound``.

    Overlaps always fail; ``gaps`` between adjacent ranges may be ``allowed``, ``forbidden`` or
    ``required``. ``slice_by`` splits large groups across tasks, as in ``with_adjacent_row``.
    """
    if gaps not in _GAP_RULES:
        raise ValueError(f"gaps must be one of {tuple(_GAP_RULES)}, not {gaps!r}")
    order_by = [lower, upper, *tie_break]
    paired = with_adjacent_row(
        df, group_by, order_by, following=True, slice_by=slice_by
    )
    next_lower = col("neighbour")[lower]
    valid_bounds = (operator.le if zero_length_allowed else operator.lt)(
        col(lower), col(upper)
    )
    valid_gap = isnull("neighbour") | _GAP_RULES[gaps](col(upper), next_lower)
    violations = paired.filter(~coalesce(valid_bounds & valid_gap, lit(False)))
    return violations.withColumn("next_lower_bound", next_lower).drop("neighbour")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's type and its row, null and distinct counts, as input to a check."""
    profiles = (
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            _row_count(),
            count_if(isnull(sql_name(name))).alias("null_count"),
            count_distinct(sql_name(name)).alias("distinct_count"),
        )
        for name, dtype in df.dtypes
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
