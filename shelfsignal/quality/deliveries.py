"""Audits of delivered files and loads.

For a warehouse, file audits read the source directories of the most recent load. A plain directory
provides the file contents as the ``sales_file_lines`` and ``store_file_lines`` tables.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from shelfsignal.feeds import BLOCK_FEEDS
from shelfsignal.functions.timestamps import utc_date
from shelfsignal.operators.calendars import count_rows_by_period
from shelfsignal.operators.reshape import union_by_name, union_tables
from shelfsignal.plans.loads import validate_store_files
from shelfsignal.sources.discovery import find_folder_tables
from shelfsignal.sources.inputs import Inputs, read_table
from shelfsignal.sources.sales_files import (
    filter_csv_lines,
    detect_delimiters,
    build_marker_report,
)
from shelfsignal.storage.warehouse import Warehouse


def scan_detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delimiter and length of each delivered block report."""
    lines = filter_csv_lines(
        read_table(spark, data_dir, "sales_file_lines"), BLOCK_FEEDS
    )
    return detect_delimiters(lines).drop("last_line")


def audit_week_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all block report week markers, including invalid ones that inherit the preceding week."""
    return build_marker_report(
        read_table(spark, data_dir, "sales_file_lines"), BLOCK_FEEDS
    )


def scan_skip_bad_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the delivered store files and record each rejected file with its reason."""
    lines = read_table(spark, data_dir, "store_file_lines")
    return validate_store_files(Warehouse.at(spark, output_dir), lines).drop("header")


def scan_tables_by_pattern(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "raw%sales",
    exclude: str = "%fcl%",
) -> DataFrame:
    """Count rows, distinct IDs and null IDs per load for each table matching ``pattern``."""
    tables = find_folder_tables(spark, data_dir, pattern, exclude)
    loads = union_tables(tables, include=["unique_id", "loaded_at"])
    return loads.groupBy("source_table", "loaded_at").agg(
        count("*").alias("row_count"),
        count_distinct("unique_id").alias("distinct_ids"),
        count_if(isnull("unique_id")).alias("null_ids"),
    )


def daily_load_spine(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    period: str = "day",
) -> DataFrame:
    """Count loaded rows per retailer and UTC day (or other period), including empty periods.

    ``end`` is exclusive. By default the date spine covers the 365 days up to and including today.
    """
    end = end or datetime.now(UTC).date() + timedelta(1)
    start = start or end - timedelta(365)
    raw_tables = Inputs.open(spark, data_dir).raw_sales().values()
    loads = union_by_name(raw.select("retail_group", "loaded_at") for raw in raw_tables)
    return count_rows_by_period(
        loads, utc_date("loaded_at"), ["retail_group"], start, end, period
    )
