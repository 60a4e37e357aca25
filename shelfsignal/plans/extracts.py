"""Extracts that reshape or enrich raw tables for downstream tools. Each runs on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, dayofyear

from shelfsignal.defaults import HEAD_OFFICE_TIMEZONE
from shelfsignal.feeds import CCL, FCL, LCL, MTR, SBY
from shelfsignal.functions import dates, timestamps
from shelfsignal.functions.arithmetic import safe_divide, safe_subtract, total
from shelfsignal.functions.keys import surrogate_key
from shelfsignal.functions.urls import url_host, url_parameter, url_path
from shelfsignal.operators import reshape
from shelfsignal.operators.sales import stage_sales, get_dedup_key
from shelfsignal.plans.marts import Marts
from shelfsignal.sources.inputs import read_table

_STORE_WEEK_KEY = ("store_id", "upc_no", "week_end_date")


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dated raw rows of three feeds with different schemas, tagged by source table."""
    table_names = [feed.sales_table for feed in (CCL, SBY, MTR)]
    return reshape.union_tables(
        {name: read_table(spark, data_dir, name) for name in table_names},
        exclude=["UNIQUE_ID"],
        column_types={"loaded_at": "date"},
        where="week_end_date IS NOT NULL",
    )


def export_clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product master with sizes dropped, a ``pm_`` prefix and empty strings as null."""
    products_df = reshape.nullify_empty_strings(
        read_table(spark, data_dir, "product_master")
    )
    return reshape.select_star(
        products_df, exclude=["ITEM_SIZE", "barcode"], prefix="pm_"
    )


def pivot_promotion_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot fcl unit sales per UPC and week into one column per promotion type."""
    pivot_columns = {
        "Regular": "regular",
        "Flyer": "flyer",
        "Price Cut": "price_cut",
        "Member's Deal": "members_deal",
        "Clearance": "clearance",
    }
    sales_df = stage_sales(read_table(spark, data_dir, FCL.sales_table), FCL)
    group_by = ["upc_no", "week_end_date"]
    return reshape.pivot(
        sales_df, group_by, "promo_type", pivot_columns, "unit_sales", aggregate=total
    )


def unpivot_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the four lcl sales measures into one row per measure."""
    measures = ("dollar_sales", "unit_sales", "promo_dollar_sales", "promo_unit_sales")
    sales_df = stage_sales(read_table(spark, data_dir, LCL.sales_table), LCL)
    return reshape.unpivot(
        sales_df.select(*_STORE_WEEK_KEY, *measures), _STORE_WEEK_KEY, cast_to="double"
    )


def top_column_values(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the most frequent UPCs in raw lcl sales, ranked by row count."""
    return reshape.get_top_values(
        read_table(spark, data_dir, LCL.sales_table), "upc", limit
    )


def add_surrogate_key(
    spark: SparkSession, data_dir: str, null_text: str = ""
) -> DataFrame:
    """Add a deterministic hash key to each raw fcl row, even if its pipe-delimited ID is null."""
    key_columns = get_dedup_key(FCL)
    key_expr = surrogate_key(key_columns, null_text).alias("surrogate_key")
    return read_table(spark, data_dir, FCL.sales_table).select(*key_columns, key_expr)


def add_safe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regular sales and the overall, promotional and regular prices for each lcl row."""
    regular_dollars = safe_subtract("dollar_sales", "promo_dollar_sales")
    regular_units = safe_subtract("unit_sales", "promo_unit_sales")
    return stage_sales(read_table(spark, data_dir, LCL.sales_table), LCL).select(
        *_STORE_WEEK_KEY,
        regular_dollars.cast("double").alias("regular_dollars"),
        regular_units.alias("regular_units"),
        safe_divide("dollar_sales", "unit_sales").alias("unit_price"),
        safe_divide("promo_dollar_sales", "promo_unit_sales").alias("promo_price"),
        safe_divide(regular_dollars, regular_units).alias("regular_price"),
    )


def add_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per retailer and reported date, and add calendar attributes.

    Useful for finding dates that are not a Wednesday and the business week they belong to.
    """
    date_col = col("week_end_date")
    grouped_sales = Marts.open(spark, data_dir).sales.groupBy("retail_group", date_col)
    return grouped_sales.agg(count("*").alias("row_count")).withColumns(
        {
            "day_name": dates.day_name(date_col),
            "iso_day_of_week": dates.day_of_week(date_col, iso=True).cast("long"),
            "day_of_year": dayofyear(date_col).cast("long"),
            "month_name": dates.month_name(date_col),
            "sunday_week_start": dates.period_start(date_col, "week"),
            "iso_week_start": dates.period_start(date_col, "iso_week"),
            "iso_week_of_year": dates.week_of_year(date_col, iso=True).cast("long"),
            "business_week_end": dates.period_end(date_col, "business_week"),
        }
    )


def normalize_load_times(
    spark: SparkSession, data_dir: str, zone: str = HEAD_OFFICE_TIMEZONE
) -> DataFrame:
    """Convert each raw mtr row's load timestamp to epoch values, local time and the nearest day."""
    epochs = {
        unit: timestamps.to_epoch("loaded_at", unit) for unit in timestamps.EPOCH_UNITS
    }
    local_time = timestamps.to_local_timestamp("loaded_at", zone)
    return read_table(spark, data_dir, MTR.sales_table).select(
        "unique_id",
        *(epoch.alias(f"epoch_{unit}") for unit, epoch in epochs.items()),
        timestamps.from_epoch(epochs["seconds"]).alias("loaded_second"),
        timestamps.clock_text(local_time).alias("local_time"),
        timestamps.round_to_nearest_day(local_time).alias("nearest_day"),
    )


def url_breakdown(
    spark: SparkSession, data_dir: str, parameter: str = "utm_source"
) -> DataFrame:
    """Count pages by host, path and the value of one query parameter."""
    url_parts = (
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_parameter("url", parameter).alias(parameter),
    )
    pages_df = read_table(spark, data_dir, "pages")
    return pages_df.groupBy(*url_parts).agg(count("*").alias("page_count"))
