"""Mart and staging queries, each runnable on a directory of raw tables.

Queries that publish a table write it under ``output_dir`` and return the stored rows. Without an
``output_dir``, they write to session-scoped scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfsignal.feeds import CCL, FCL, FEEDS_BY_CODE, LCL, MTR, PFG, SBY, Feed
from shelfsignal.operators.calendars import (
    build_date_dimension,
    fill_weekly_gaps,
    explode_periods,
)
from shelfsignal.operators.promotions import (
    SERIES_KEY,
    PromoRule,
    compute_weekly_prices,
)
from shelfsignal.operators.refresh import (
    is_recent,
    get_latest_weeks,
    compute_refresh_cutoffs,
)
from shelfsignal.operators.reshape import cast_decimals_to_double
from shelfsignal.operators.sales import get_latest_records, stage_sales
from shelfsignal.operators.stores import derive_stores, stage_stores
from shelfsignal.plans.build import (
    full_build,
    publish_marts,
    quarantine_sales,
    summarize_release,
)
from shelfsignal.plans.marts import Marts
from shelfsignal.sources.inputs import Inputs, read_table
from shelfsignal.sources.sales_files import parse_sales_files
from shelfsignal.storage.warehouse import Warehouse


def _stage_feed_sales(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return cast_decimals_to_double(
        stage_sales(read_table(spark, data_dir, feed.sales_table), feed)
    )


def stage_ccl_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid ccl sales to the staging schema. ``geography`` identifies the store."""
    return _stage_feed_sales(spark, data_dir, CCL)


def stage_pfg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid pfg sales to the staging schema. ``geography`` identifies the store."""
    return _stage_feed_sales(spark, data_dir, PFG)


def stage_sby_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid sby sales to the staging schema. Labels with no store number get no store key."""
    return _stage_feed_sales(spark, data_dir, SBY)


def stage_lcl_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid lcl sales, parsing currency strings and keeping lcl's own promotion measures."""
    return _stage_feed_sales(spark, data_dir, LCL)


def stage_mtr_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid mtr sales to the staging schema, parsing month/day/year dates."""
    return _stage_feed_sales(spark, data_dir, MTR)


def stage_fcl_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid fcl sales to the staging schema, keeping one row per promotion type."""
    return _stage_feed_sales(spark, data_dir, FCL)


def stage_store_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize column names, banner spellings and province codes across the five store lists."""
    return stage_stores(read_table(spark, data_dir, "raw_stores"))


def derive_stores_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fcl stores from its sales, since fcl does not provide a store list."""
    return derive_stores(read_table(spark, data_dir, FCL.sales_table), FCL)


def sales_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw sales values that cannot be cast, so they can be sent back to the retailer."""
    rejects_df = quarantine_sales(
        Warehouse.at(spark, output_dir), Inputs.open(spark, data_dir)
    )
    return rejects_df.select(
        "feed", "unique_id", "loaded_at", "field_name", "raw_value"
    )


def weekly_banner_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dollars, units and the unit-weighted price per banner, UPC and business week."""
    marts = Marts.open(spark, data_dir)
    return cast_decimals_to_double(
        compute_weekly_prices(marts.sales, marts.stores, marts.weeks)
    )


def promotions_by_calendar_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect promotions against the maximum price of the last 14 calendar weeks, not 14 rows."""
    marts = Marts(Inputs.open(spark, data_dir), rule=PromoRule(frame="weeks"))
    return cast_decimals_to_double(marts.promo)


def recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales in the refresh window: each retailer's latest week and the 16 before it."""
    sales_df = Marts.open(spark, data_dir).sales
    return cast_decimals_to_double(
        sales_df.filter(is_recent(compute_refresh_cutoffs(get_latest_weeks(sales_df))))
    )


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weeks in each banner and UPC series with zero units and a null price."""
    promo_df = Marts.open(spark, data_dir).promo_figures
    filled_df = fill_weekly_gaps(
        promo_df, SERIES_KEY, {"unit_sales": 0, "avg_price": None}
    )
    return cast_decimals_to_double(filled_df)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the general date dimension over the date range of the business weeks."""
    date_range_df = read_table(spark, data_dir, "business_weeks").agg(
        F.min("start_week").alias("first_day"), F.max("end_week").alias("end_day")
    )
    days = explode_periods(col("first_day"), col("end_day"))
    return build_date_dimension(date_range_df.select(days.alias("date_day")))


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw lcl sales, keeping the latest records so that corrections take effect."""
    return get_latest_records(read_table(spark, data_dir, LCL.sales_table), LCL)
