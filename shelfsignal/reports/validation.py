"""Validation reports for sales totals and the banner-level promotion flag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    last,
    lit,
    when,
)

from shelfsignal.feeds import Feed
from shelfsignal.functions.arithmetic import safe_divide, total
from shelfsignal.operators.promotions import (
    PROMO_KEY,
    SERIES_KEY,
    DEFAULT_PROMO_RULE,
    PromoRule,
    flag_promotions,
    enrich_sales,
    add_avg_price,
    aggregate_weekly_totals,
)
from shelfsignal.operators.reshape import union_by_name
from shelfsignal.operators.sales import (
    SALES_COLUMNS,
    conform_sales,
    get_latest_records,
    stage_sales,
)


def store_compliance(
    sales: DataFrame, stores: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Count stores that discounted against their own price history, per banner, UPC and week."""
    store_series_key = (*SERIES_KEY, "unique_store_id")
    store_weeks = aggregate_weekly_totals(
        enrich_sales(sales, stores, weeks), series=store_series_key
    )
    store_prices = add_avg_price(
        store_weeks.withColumn("unrounded", col("dollar_sales"))
    )
    store_flags = flag_promotions(store_prices, series=store_series_key)
    banner_weeks = aggregate_weekly_totals(
        store_flags.withColumn("dollar_sales", col("unrounded")),
        count("*").alias("store_count"),
        count_if("is_promo_week").alias("promo_store_count"),
        F.min("avg_price").alias("min_store_price"),
        F.max("avg_price").alias("max_store_price"),
    )
    return flag_promotions(add_avg_price(banner_weeks)).select(
        *PROMO_KEY,
        "is_promo_week",
        "store_count",
        "promo_store_count",
        safe_divide("promo_store_count", "store_count").alias("compliance"),
        "min_store_price",
        "max_store_price",
    )


def _reported_promotion_expr(feed: Feed) -> str:
    """Build SQL for a staged row's retailer-reported promotion flag, null if not provided."""
    if feed.promo_units:
        return "promo_unit_sales > 0"
    return "promo_type <> 'Regular'" if feed.promo_type else "boolean(NULL)"


def flag_agreement(
    raw_tables: Mapping[Feed, DataFrame], stores: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Build a confusion matrix of detected versus retailer-reported promotions per banner.

    A week counts as reported if any of its rows is. Weeks with only null flags are excluded.
    """
    sales = union_by_name(
        stage_sales(raw_df, feed).selectExpr(
            *SALES_COLUMNS, f"{_reported_promotion_expr(feed)} AS reported"
        )
        for feed, raw_df in raw_tables.items()
    )
    enriched_sales = enrich_sales(sales, stores, weeks)
    weekly_totals = aggregate_weekly_totals(
        enriched_sales, bool_or("reported").alias("reported")
    )
    is_detected = expr("is_promo_week IS TRUE")
    is_reported = col("reported")
    return (
        flag_promotions(add_avg_price(weekly_totals))
        .filter(is_reported.isNotNull())
        .groupBy("retail_group", "banner")
        .agg(
            count_if(is_detected & is_reported).alias("both_count"),
            count_if(is_detected & ~is_reported).alias("detected_only"),
            count_if(~is_detected & is_reported).alias("reported_only"),
            count_if(~is_detected & ~is_reported).alias("neither_count"),
            avg((is_detected == is_reported).cast("int")).alias("agreement"),
        )
    )


def find_suspect_promotions(
    promo: DataFrame, rule: PromoRule = DEFAULT_PROMO_RULE
) -> DataFrame:
    """Return flagged weeks that are likely false positives, with the reason in ``doubt``.

    A trailing maximum yields two kinds of false positive. A week is labeled ``price_spike`` if it
    no longer qualifies once spikes are excluded. A spike is a price well above all others within
    one window length, with priced weeks on both sides. A week is labeled ``lasting_cut`` if it is
    discounted from a price that lasted more than one isolated week, and the price does not recover
    over a full window afterwards. Weeks without a positive price are not reported.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_end_date")
    max_offset = rule.periods - 1
    lookback = series_window.rowsBetween(-max_offset, -1)
    lookahead = series_window.rowsBetween(1, max_offset)
    price = col("avg_price")

    def is_price_cut(low: Column, high: Column) -> Column:
        return coalesce(low <= high * rule.threshold, lit(False))

    adjacent_prices = last(price, True).over(lookback), first(price, True).over(
        lookahead
    )
    max_other_price = greatest(
        F.max(price).over(lookback), F.max(price).over(lookahead)
    )
    is_local_peak = is_price_cut(adjacent_prices[0], price) & is_price_cut(
        adjacent_prices[1], price
    )
    baseline_prices = {
        "held": when(~is_local_peak, price),
        "ordinary": when(
            ~(is_local_peak & is_price_cut(max_other_price, price)), price
        ),
    }
    may_recover = is_price_cut(price, F.max("ordinary").over(lookahead)) | (
        count(price).over(lookahead) < max_offset
    )
    reason = when(
        ~is_price_cut(price, F.max("ordinary").over(lookback)), "price_spike"
    ).when(
        is_price_cut(price, F.max("held").over(lookback)) & ~may_recover, "lasting_cut"
    )
    return (
        promo.withColumns(baseline_prices)
        .withColumn("doubt", reason)
        .filter("is_promo_week AND avg_price > 0 AND doubt IS NOT NULL")
        .select(*PROMO_KEY, "dollar_sales", "avg_price", "max_price_14w", "doubt")
    )


def find_float_mismatches(promo: DataFrame) -> DataFrame:
    """Return weeks whose bucket or flag would differ if prices were compared as doubles."""
    exact_aliases = {"pct_off_bucket": "exact_bucket", "is_promo_week": "exact_flag"}
    exact_df = promo.withColumnsRenamed(exact_aliases).select(
        *PROMO_KEY, "avg_price", *exact_aliases.values()
    )
    return (
        flag_promotions(exact_df, PromoRule(arithmetic="float"))
        .withColumnsRenamed(
            {"pct_off_bucket": "float_bucket", "is_promo_week": "float_flag"}
        )
        .filter("exact_bucket <> float_bucket OR exact_flag <> float_flag")
        .drop("pct_off")
    )


def compute_reload_overstatement(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compare each retailer's weekly sales before and after deduplicating to the latest records.

    The marts sum duplicate loads and corrections, so this shows which weeks are overstated.
    """
    latest_tables = {
        feed: get_latest_records(raw_df, feed) for feed, raw_df in raw_tables.items()
    }
    combined_sales = union_by_name(
        conform_sales(tables).withColumn("is_latest", lit(tables is latest_tables))
        for tables in (raw_tables, latest_tables)
    )
    is_latest = col("is_latest")
    excess_dollars = col("loaded_dollars") - col("latest_dollars")
    return (
        combined_sales.groupBy("retail_group", "week_end_date")
        .agg(
            count_if(~is_latest).alias("loaded_rows"),
            count_if(is_latest).alias("latest_rows"),
            total("dollar_sales", ~is_latest).alias("loaded_dollars"),
            total("dollar_sales", is_latest).alias("latest_dollars"),
        )
        .withColumn("overstatement", safe_divide(excess_dollars, "latest_dollars"))
    )
