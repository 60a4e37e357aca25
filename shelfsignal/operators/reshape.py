"""General DataFrame reshaping: selection, unions, pivots, ranking and deduplication.

Column names in include and exclude lists are matched case-insensitively.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when, width_bucket
from pyspark.sql.types import DecimalType, StringType, StructType

from shelfsignal.functions.text import ColumnLike, as_column, empty_to_null, sql_name
from shelfsignal.functions.timestamps import utc_date


def _lowercase_names(names: Iterable[str]) -> set[str]:
    return {name.lower() for name in names}


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the final step before output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: expr(f"double({sql_name(name)})") for name in decimal_cols}
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with null."""
    existing_cols = _lowercase_names(df.columns)
    return df.select(
        *(
            (
                col(sql_name(field.name))
                if field.name.lower() in existing_cols
                else lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def select_star(
    df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, optionally renamed. Unknown exclusions are ignored."""
    selected_cols = [
        name for name in df.columns if name.lower() not in _lowercase_names(exclude)
    ]
    return df.select(
        *(col(sql_name(name)).alias(prefix + name + suffix) for name in selected_cols)
    )


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: empty_to_null(sql_name(name)) for name in string_cols})


def union_tables(
    tables: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_table",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named tables by column name, filling missing columns with null.

    ``where`` filters each table and ``column_types`` casts columns before the union. Casts from
    timestamp to date use UTC. ``source_column`` records each row's source table.
    """
    if include and exclude:
        raise ValueError("give either an include or an exclude list, not both")
    if not tables:
        raise ValueError("there are no tables to stack")
    included = _lowercase_names(include)
    excluded = _lowercase_names(exclude)
    target_types = {
        name.lower(): dtype.lower() for name, dtype in (column_types or {}).items()
    }

    def is_selected(name: str) -> bool:
        return name.lower() in included if included else name.lower() not in excluded

    def cast_column(name: str, source_type: str) -> Column:
        column = col(sql_name(name))
        target_type = target_types.get(name.lower())
        if target_type is None:
            return column
        is_timestamp_to_date = (source_type, target_type) == ("timestamp", "date")
        return (
            utc_date(column) if is_timestamp_to_date else column.cast(target_type)
        ).alias(name)

    def prepare_table(table_name: str, df: DataFrame) -> DataFrame:
        source_tag = [lit(table_name).alias(source_column)] if source_column else []
        columns = [
            cast_column(name, dtype) for name, dtype in df.dtypes if is_selected(name)
        ]
        return (df if where is None else df.filter(where)).select(*source_tag, *columns)

    return union_by_name(
        (prepare_table(name, df) for name, df in tables.items()), fill_missing=True
    )


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    values: Mapping[object, str] | Sequence[object],
    measure: ColumnLike | None = None,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, object], Column] = operator.eq,
    otherwise: object = 0,
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """Pivot a column on the given values in a single pass, counting rows by default.

    ``values`` may map each value to its output column name. Rows that do not match a value
    contribute ``otherwise`` to it. For distinct counts, pass ``F.count_distinct`` and ``None``.
    """
    aliases = (
        values
        if isinstance(values, Mapping)
        else {value: str(value) for value in values}
    )
    measure = lit(1) if measure is None else as_column(measure)

    def build_aggregate(value: object) -> Column:
        return aggregate(
            when(compare(col(column), value), measure).otherwise(otherwise)
        )

    return df.groupBy(*group_by).agg(
        *(
            build_aggregate(value).alias(prefix + name + suffix)
            for value, name in aliases.items()
        )
    )


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``id_cols`` or ``remove`` to long format, keeping nulls."""
    excluded = _lowercase_names([*id_cols, *remove])
    value_cols = [name for name in df.columns if name.lower() not in excluded]
    cast_df = df.withColumns(
        {name: col(sql_name(name)).cast(cast_to) for name in value_cols}
    )
    return cast_df.unpivot(
        list(id_cols), list(map(sql_name, value_cols)), field_name, value_name
    )


def deduplicate(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null key values are treated as equal.

    Spark applies the limit in each task before the shuffle, so a key with millions of duplicates
    shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def get_top_values(
    df: DataFrame,
    column: str,
    limit: int | None = None,
    order_by: Sequence[ColumnLike] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Return a column's distinct values with their ``row_count``, most frequent first by default.

    Ties are broken by ascending value. Setting ``limit`` also adds a ``value_rank`` column.
    """
    sort_cols = [*(order_by or [desc("row_count")]), column]
    value_counts = (
        (df if where is None else df.filter(where))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
        .orderBy(*sort_cols)
    )
    if limit is None:
        return value_counts
    rank = F.row_number().over(Window.orderBy(*sort_cols)).cast("long")
    return value_counts.limit(limit).withColumn("value_rank", rank)


def histogram(
    df: DataFrame,
    value: ColumnLike,
    lower: float,
    upper: float,
    bins: int,
    group_by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Count rows in equal-width bins numbered from 1. Boundary values fall in the upper bin.

    Bucket 0 holds values below ``lower``, and bucket ``bins + 1`` values at or above ``upper``.
    """
    if bins < 1 or lower >= upper:
        raise ValueError(
            "a histogram needs at least one bin and a lower bound below the upper"
        )
    bucket = width_bucket(value, lit(lower), lit(upper), bins).alias("bucket")
    return df.groupBy(*group_by, bucket).agg(count("*").alias("row_count"), *measures)
