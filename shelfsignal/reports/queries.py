"""Report entry points. Each runs on a warehouse's published marts or a folder of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.defaults import HEAD_OFFICE_TIMEZONE
from shelfsignal.functions.timestamps import today
from shelfsignal.operators.calendars import FiscalYear, build_fiscal_calendar
from shelfsignal.operators.graph import product_families
from shelfsignal.operators.products import build_steward_worklist
from shelfsignal.operators.promotions import detect_promotions
from shelfsignal.operators.relaunches import map_upcs_to_family
from shelfsignal.operators.reshape import cast_decimals_to_double
from shelfsignal.plans.marts import Marts
from shelfsignal.reports import distribution, periods, prices, promotions, validation
from shelfsignal.sources.inputs import Inputs
from shelfsignal.storage.warehouse import Warehouse

FISCAL_YEARS = (2020, 2025)
RELATIVE_PERIODS = {
    "day": (-7, -1, 0, 1, 7),
    "week": (-52, -1, 0, 1),
    "month": (-12, -1, 0, 1),
}


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marts.open(spark, data_dir).sales


def _load_promo_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marts.open(spark, data_dir).promo_figures


def report_promo_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total sales, promoted sales and promoted share, per year and overall."""
    return cast_decimals_to_double(
        promotions.summarize_promotions(_load_promo_figures(spark, data_dir))
    )


def report_depth_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each retailer's sales by discount depth bucket."""
    return cast_decimals_to_double(
        promotions.depth_mix(_load_promo_figures(spark, data_dir))
    )


def report_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retailer's weekly total and promoted sales with the same week a year earlier."""
    return cast_decimals_to_double(
        promotions.year_over_year(_load_promo_figures(spark, data_dir))
    )


def report_retailer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers and banners by promoted share and report their discount depth."""
    return cast_decimals_to_double(
        promotions.retailer_comparison(_load_promo_figures(spark, data_dir))
    )


def report_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly promotion penetration and discount depth."""
    return cast_decimals_to_double(
        promotions.weekly_trend(_load_promo_figures(spark, data_dir))
    )


def report_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit lift in promoted versus non-promoted weeks, per banner and product."""
    return promotions.compute_lift(_load_promo_figures(spark, data_dir))


def report_category_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's category share and reliance on promotions, per retailer."""
    marts = Marts.open(spark, data_dir)
    product_master = marts.inputs.table("product_master")
    return cast_decimals_to_double(
        promotions.category_promotions(marts.promo_figures, product_master)
    )


def promo_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive promoted weeks into episodes."""
    return cast_decimals_to_double(
        promotions.find_episodes(_load_promo_figures(spark, data_dir))
    )


def promo_overlap_between_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often two retailers promote the same product in the same week."""
    return promotions.retailer_overlap(_load_promo_figures(spark, data_dir))


def store_level_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of a banner's stores ran each promotion."""
    marts = Marts.open(spark, data_dir)
    return cast_decimals_to_double(
        validation.store_compliance(marts.sales, marts.stores, marts.weeks)
    )


def promo_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price-based promotion flag with retailer-reported promotions."""
    marts = Marts.open(spark, data_dir)
    return validation.flag_agreement(
        marts.inputs.raw_sales(), marts.stores, marts.weeks
    )


def suspect_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged weeks better explained by a one-off price spike or a lasting price cut."""
    return cast_decimals_to_double(
        validation.find_suspect_promotions(_load_promo_figures(spark, data_dir))
    )


def promo_edge_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks priced exactly at a threshold that floating-point math classifies differently."""
    return cast_decimals_to_double(
        validation.find_float_mismatches(_load_promo_figures(spark, data_dir))
    )


def repeated_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate loads and corrections overstate each retailer's weekly sales."""
    raw_tables = Inputs.open(spark, data_dir).raw_sales()
    return cast_decimals_to_double(validation.compute_reload_overstatement(raw_tables))


def report_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's regular and promoted prices."""
    return prices.regular_and_promoted_prices(_load_promo_figures(spark, data_dir))


def report_channel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price in discount and conventional stores."""
    marts = Marts.open(spark, data_dir)
    return prices.channel_prices(marts.sales, marts.stores)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each retailer's sales rows into 50-cent unit price bins."""
    return prices.unit_price_histogram(_sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of store-level unit prices per retailer and year."""
    return prices.price_quantiles(_sales(spark, data_dir))


def nearby_store_price_gaps(
    spark: SparkSession, data_dir: str, max_km: float = 5.0
) -> DataFrame:
    """Compare prices between competing stores within ``max_km`` of each other."""
    marts = Marts.open(spark, data_dir)
    return prices.neighbour_price_gaps(
        marts.sales, marts.inputs.table("raw_stores"), max_km
    )


def report_points_of_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct store-product pairs per retailer and month."""
    return distribution.count_monthly_distribution(_sales(spark, data_dir))


def approx_points_of_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly sketches and use them to estimate trailing 13-week distribution."""
    marts = Marts.open(spark, data_dir)
    sketch_table = Warehouse.at(spark, output_dir).state("distribution_sketches")
    sketch_table.overwrite(distribution.build_weekly_sketches(marts.sales, marts.weeks))
    return distribution.estimate_trailing_distribution(sketch_table.read())


def add_periods_since(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report the time since the last sale per store and product, in units from days to years."""
    return distribution.time_since_last_sale(_sales(spark, data_dir), today(now=now))


def fiscal_year_dates(
    spark: SparkSession,
    data_dir: str,
    fiscal: FiscalYear = FiscalYear(),
    years: tuple[int, int] = FISCAL_YEARS,
) -> DataFrame:
    """Aggregate each retailer's sales by week of a 52/53-week fiscal year."""
    calendar = build_fiscal_calendar(spark, *years, fiscal)
    return cast_decimals_to_double(
        periods.sales_by_fiscal_week(_sales(spark, data_dir), calendar)
    )


def fiscal_period_sales(
    spark: SparkSession,
    data_dir: str,
    fiscal: FiscalYear = FiscalYear(),
    years: tuple[int, int] = FISCAL_YEARS,
) -> DataFrame:
    """Aggregate each product's sales by 4-5-4 fiscal period and quarter."""
    calendar = build_fiscal_calendar(spark, *years, fiscal)
    return cast_decimals_to_double(
        periods.sales_by_fiscal_period(_sales(spark, data_dir), calendar)
    )


def relative_period_sales(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    zone: str = HEAD_OFFICE_TIMEZONE,
) -> DataFrame:
    """Report sales for periods relative to today in a time zone, such as yesterday or last week."""
    sales = _sales(spark, data_dir)
    report = periods.sales_by_relative_period(sales, today(zone, now), RELATIVE_PERIODS)
    return cast_decimals_to_double(report)


def missing_product_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List UPCs for data stewards to fix in the product master, with cause and affected sales."""
    marts = Marts.open(spark, data_dir)
    return cast_decimals_to_double(
        build_steward_worklist(marts.sales, marts.inputs.table("product_master"))
    )


def link_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group UPCs linked by dropped leading zeros or relaunches into product families."""
    return product_families(_sales(spark, data_dir))


def promotions_by_product_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect promotions per product family, so price history spans relaunches and dropped zeros."""
    marts = Marts.open(spark, data_dir)
    sales = map_upcs_to_family(marts.sales, marts.product, marts.weeks)
    promo = detect_promotions(sales, marts.stores, marts.weeks)
    return cast_decimals_to_double(promo.withColumnRenamed("upc_no", "family_upc"))
