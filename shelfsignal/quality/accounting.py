"""Row reconciliation from delivered files to raw tables, and from raw tables to promotions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from shelfsignal.feeds import FEEDS, Feed
from shelfsignal.functions.arithmetic import total
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.reshape import union_by_name
from shelfsignal.operators.sales import valid_row_condition, staged_column_exprs
from shelfsignal.sources.inputs import Inputs
from shelfsignal.sources.lines import (
    CSV_SUFFIX,
    FILE_KEY,
    file_names,
    number_lines,
    scan_folders,
)
from shelfsignal.sources.sales_files import parse_sales_files
from shelfsignal.storage.paths import SharedPath
from shelfsignal.storage.scratch import materialize, materialize_result

_ID_COLUMNS = ["feed", "unique_id"]
_COUNT_COLUMNS = (
    "line_count",
    "row_count",
    "unreadable_rows",
    "already_loaded_rows",
    "resent_rows",
)


def audit_landing(inputs: Inputs, landing_dir: str) -> DataFrame:
    """Report what each file in the feeds' folders would add to the raw tables, as a dry run.

    ``status`` is ``not_csv``, ``no_rows`` or ``ok``. A row is *already loaded* if its ID is in its
    feed's raw table, and *resent* if its ID is in a file of that feed whose name sorts earlier. The
    first and last week are computed from valid rows only.
    """
    spark = inputs.spark
    landing_path = SharedPath(inputs.spark, landing_dir)
    if not landing_path.exists():
        raise FileNotFoundError(f"there is no landing area at {landing_dir}")
    folders = [
        folder for feed in FEEDS if (folder := landing_path / feed.code).exists()
    ]
    csv_status_sql = "if(row_count > 0, 'ok', 'no_rows')"
    status_sql = f"if(endswith(file_name, '{CSV_SUFFIX}'), {csv_status_sql}, 'not_csv')"

    def build_report() -> DataFrame:
        lines_df = number_lines(scan_folders(spark, folders, any_ending=True))
        line_counts_df = lines_df.groupBy(*FILE_KEY).agg(count("*").alias("line_count"))
        file_stats_df = _summarize_delivered_files(
            parse_sales_files(lines_df, FEEDS), inputs.raw_sales()
        )
        return (
            file_names(spark, [file for folder in folders for file in folder.files()])
            .join(line_counts_df, list(FILE_KEY), "left")
            .join(file_stats_df, list(FILE_KEY), "left")
            .fillna(0, _COUNT_COLUMNS)
            .selectExpr(
                *FILE_KEY,
                f"{status_sql} AS status",
                *_COUNT_COLUMNS,
                "first_week",
                "last_week",
            )
        )

    return materialize_result(spark, build_report)


def reconcile_loads(
    raw_tables: Mapping[Feed, DataFrame], stores_df: DataFrame, weeks_df: DataFrame
) -> DataFrame:
    """Count each load's rows by ``outcome`` and sum what they add to the sales and promotion marts.

    Rows marked ``unreadable``, ``unknown_store`` or ``unknown_week`` add nothing to the promotion
    mart. ``multiplied`` rows fan out on duplicate store keys, and ``counted`` rows contribute once.
    """
    load_key = ["retail_group", "loaded_at"]
    measures = ["dollar_sales", "unit_sales"]
    sales_df = union_by_name(
        _cast_raw_rows(raw_df, feed, "loaded_at").select(
            *load_key, *measures, "unique_store_id", "week_end_date", "is_readable"
        )
        for feed, raw_df in raw_tables.items()
    )
    store_counts_df = stores_df.groupBy("unique_store_id").agg(
        count("*").cast("int").alias("listings")
    )
    known_weeks_df = weeks_df.selectExpr("week_end_date", "true AS is_week")
    outcome = (
        when(~col("is_readable"), "unreadable")
        .when(isnull("listings"), "unknown_store")
        .when(isnull("is_week"), "unknown_week")
        .when(col("listings") > 1, "multiplied")
        .otherwise("counted")
    )
    in_sales = col("is_readable")
    in_mart = expr("is_readable AND is_week")
    return (
        sales_df.join(broadcast_if_small(store_counts_df), "unique_store_id", "left")
        .join(broadcast_if_small(known_weeks_df), "week_end_date", "left")
        .groupBy(*load_key, outcome.alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            *(total(name, in_sales).alias(name) for name in measures),
            *(
                total(expr(f"{name} * listings"), in_mart).alias(f"mart_{name}")
                for name in measures
            ),
        )
    )


def _cast_raw_rows(
    raw_df: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Cast all raw rows to the staging schema. Values are only valid where ``is_readable``."""
    is_readable_sql = f"{valid_row_condition(feed)} AS is_readable"
    return raw_df.selectExpr(
        f"'{feed.code}' AS feed",
        *staged_column_exprs(feed),
        is_readable_sql,
        *passthrough_columns,
    )


def _summarize_delivered_files(
    parsed_sales: Mapping[Feed, DataFrame], raw_tables: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return row counts and the week range per non-empty file. Aggregates by ID before joining."""
    week_sql = "if(is_readable, week_end_date, NULL) AS week"
    delivered_df = union_by_name(
        _cast_raw_rows(raw_df, feed, "file_name", "unique_id").selectExpr(
            *FILE_KEY, "unique_id", "is_readable", week_sql
        )
        for feed, raw_df in parsed_sales.items()
    )
    id_counts_df = materialize(
        delivered_df.groupBy(*delivered_df.columns).agg(count("*").alias("copies"))
    )
    first_files_df = materialize(
        id_counts_df.filter("unique_id IS NOT NULL")
        .groupBy(_ID_COLUMNS)
        .agg(F.min("file_name").alias("first"))
    )
    loaded_ids_df = (
        union_by_name(
            raw_df.withColumn("feed", lit(f.code)).select(_ID_COLUMNS)
            for f, raw_df in raw_tables.items()
        )
        .join(
            broadcast_if_small(first_files_df.select(_ID_COLUMNS)),
            _ID_COLUMNS,
            "left_semi",
        )
        .distinct()
        .withColumn("is_loaded", lit(True))
    )
    return (
        id_counts_df.join(first_files_df, _ID_COLUMNS, "left")
        .join(loaded_ids_df, _ID_COLUMNS, "left")
        .groupBy(*FILE_KEY)
        .agg(
            total("copies").alias("row_count"),
            total("copies", ~col("is_readable")).alias("unreadable_rows"),
            total("copies", col("is_loaded")).alias("already_loaded_rows"),
            total("copies", col("first") < col("file_name")).alias("resent_rows"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
    )
