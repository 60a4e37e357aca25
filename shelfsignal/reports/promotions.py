"""Promotion reports: share of sales, discount depth and lift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    dense_rank,
    expr,
    when,
    year,
)

from shelfsignal.functions.arithmetic import safe_divide, total
from shelfsignal.functions.dates import weekly_range_window
from shelfsignal.operators.products import get_product_attributes
from shelfsignal.operators.promotions import SERIES_KEY
from shelfsignal.storage.scratch import materialize

_HAS_DEPTH = "is_promo_week AND dollar_sales > 0 AND pct_off IS NOT NULL"

# Row-level SQL expression for each additive measure.
_MEASURES = {
    "item_count": "1",
    "promo_item_count": "int(is_promo_week)",
    "dollar_sales": "dollar_sales",
    "unit_sales": "unit_sales",
    "promo_dollar_sales": "if(is_promo_week, dollar_sales, NULL)",
    "promo_unit_sales": "if(is_promo_week, unit_sales, NULL)",
    "depth_dollars": f"if({_HAS_DEPTH}, pct_off * dollar_sales, NULL)",
    "depth_weight": f"if({_HAS_DEPTH}, dollar_sales, NULL)",
}


def _sums(promo: DataFrame, *group_by: Column | str) -> DataFrame:
    """Sum all additive measures per group. Spark prunes the columns a report does not use."""
    measures_df = promo.withColumns(
        {name: expr(sql) for name, sql in _MEASURES.items()}
    )
    return _reaggregate(measures_df, *group_by)


def _reaggregate(df: DataFrame, *group_by: Column | str) -> DataFrame:
    measures = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in _MEASURES)
    return df.groupBy(*group_by).agg(*measures)


def _aggregate_with_subtotals(promo: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up measures by ``level``. Level 0, the grand total, is present even for empty input."""
    levels = _sums(promo, *keys).selectExpr(
        "*", f"explode(sequence(0, {len(keys)})) AS level"
    )
    rolled_up = levels.withColumns(
        {key: when(col("level") > depth, col(key)) for depth, key in enumerate(keys)}
    )
    empty_total = promo.sparkSession.sql("SELECT 0 AS level")
    return _reaggregate(rolled_up.unionByName(empty_total, True), "level", *keys)


def _promo_share() -> Column:
    return safe_divide("promo_dollar_sales", "dollar_sales").alias("promo_share")


def _average_depth() -> Column:
    return safe_divide("depth_dollars", "depth_weight").alias("avg_pct_off")


def summarize_promotions(promo: DataFrame) -> DataFrame:
    """Sum total and promoted sales per calendar year, plus a grand total row with a null year."""
    by_year = promo.withColumn("sales_year", year("week_end_date").cast("long"))
    measures = ("dollar_sales", "unit_sales", "promo_dollar_sales", "promo_unit_sales")
    return _aggregate_with_subtotals(by_year, ["sales_year"]).select(
        "sales_year", *measures, _promo_share()
    )


def depth_mix(promo: DataFrame) -> DataFrame:
    """Compute each retailer's sales and share of sales per discount depth bucket."""
    retailer_dollars = F.sum("dollar_sales").over(Window.partitionBy("retail_group"))
    return _sums(promo, "retail_group", "pct_off_bucket").select(
        "retail_group",
        "pct_off_bucket",
        col("item_count").alias("week_count"),
        "dollar_sales",
        "unit_sales",
        safe_divide("dollar_sales", retailer_dollars).alias("sales_share"),
    )


def year_over_year(promo: DataFrame) -> DataFrame:
    """Compare each retailer's weekly sales with those exactly 52 weeks earlier, where available."""
    year_ago_window = weekly_range_window(["retail_group"], -52, -52)
    growth_columns = {"dollar_sales": "growth", "promo_dollar_sales": "promo_growth"}
    weekly = _sums(promo, "retail_group", "week_end_date").select(
        "retail_group",
        "week_end_date",
        *growth_columns,
        *(
            F.max(name).over(year_ago_window).alias(f"prior_{name}")
            for name in growth_columns
        ),
    )
    return weekly.withColumns(
        {
            growth_column: safe_divide(
                col(name) - col(f"prior_{name}"), f"prior_{name}"
            )
            for name, growth_column in growth_columns.items()
        }
    )


def retailer_comparison(promo: DataFrame) -> DataFrame:
    """Compute ranked promo share and dollar-weighted discount per banner, retailer and overall."""
    rank_window = Window.partitionBy("report_level").orderBy(
        F.round("promo_share", 6).desc()
    )
    metrics = _aggregate_with_subtotals(promo, ["retail_group", "banner"]).select(
        expr("array('total', 'retailer', 'banner')[level] AS report_level"),
        "retail_group",
        "banner",
        "dollar_sales",
        _promo_share(),
        _average_depth(),
    )
    return metrics.withColumn("share_rank", dense_rank().over(rank_window).cast("long"))


def weekly_trend(promo: DataFrame) -> DataFrame:
    """Compute weekly promoted items, promo share and dollar-weighted discount across retailers."""
    measures = ("item_count", "promo_item_count", "dollar_sales")
    weekly = _sums(promo, "week_end_date")
    return weekly.select("week_end_date", *measures, _promo_share(), _average_depth())


def category_promotions(promo: DataFrame, product_master: DataFrame) -> DataFrame:
    """Compute each brand's category share and promo share per retailer.

    Weekly rows are aggregated to one row per retailer and UPC before joining the product master.
    """
    category_key = ["retail_group", "category"]
    enriched = _sums(promo, "retail_group", "upc_no").join(
        get_product_attributes(product_master, "category", "brand"), "upc_no", "left"
    )
    category_dollars = F.sum("dollar_sales").over(Window.partitionBy(*category_key))
    return _reaggregate(enriched, *category_key, "brand").select(
        *category_key,
        "brand",
        "dollar_sales",
        _promo_share(),
        safe_divide("dollar_sales", category_dollars).alias("category_share"),
    )


def compute_lift(promo: DataFrame) -> DataFrame:
    """Compute each series' mean weekly units on and off promotion, and the relative lift."""
    is_promo = expr("is_promo_week IS TRUE")
    is_regular = expr("is_promo_week IS NOT TRUE")
    return (
        promo.filter("unit_sales IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(is_promo).alias("promo_weeks"),
            count_if(is_regular).alias("regular_weeks"),
            avg(when(is_promo, col("unit_sales"))).alias("promo_units"),
            avg(when(is_regular, col("unit_sales"))).alias("regular_units"),
        )
        .withColumn("lift", safe_divide("promo_units", "regular_units") - 1)
    )


def find_episodes(promo: DataFrame) -> DataFrame:
    """Return length, sales and max discount for each run of consecutive promo weeks in a series."""
    # Gaps and islands: subtracting row_number weeks maps every week in a run to the same date.
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("week_end_date")
    )
    return (
        promo.filter("is_promo_week")
        .withColumn("run", date_sub("week_end_date", 7 * row_number))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("week_end_date").alias("first_week"),
            F.max("week_end_date").alias("last_week"),
            count("*").alias("week_count"),
            total("dollar_sales").alias("dollar_sales"),
            total("unit_sales").alias("unit_sales"),
            F.max("pct_off").alias("max_pct_off"),
        )
        .drop("run")
    )


def retailer_overlap(promo: DataFrame) -> DataFrame:
    """Count shared sales weeks per UPC and retailer pair, split by which retailers promoted it.

    Each retailer's weeks are packed into 64-bit bitmasks before the self-join, so each join key
    has at most one row per retailer and 64 weeks are compared at a time.
    """
    bit_index = "int(pmod(unix_date(week_end_date) DIV 7, 64))"
    block_start = expr(f"date_sub(week_end_date, 7 * {bit_index}) AS block")
    bitmasks = materialize(
        promo.groupBy("upc_no", block_start, "retail_group").agg(
            expr(f"bit_or(shiftleft(1L, {bit_index})) AS sold"),
            expr(
                f"bit_or(shiftleft(if(is_promo_week, 1L, 0L), {bit_index})) AS promoted"
            ),
        )
    )
    df_a, df_b = (
        bitmasks.toDF(
            "upc_no",
            "block",
            f"retail_group_{side}",
            f"sold_{side}",
            f"promoted_{side}",
        )
        for side in "ab"
    )
    week_masks = {
        "shared_weeks": "sold_a & sold_b",
        "both_promo": "promoted_a & promoted_b",
        "only_a": "promoted_a & sold_b & ~promoted_b",
        "only_b": "promoted_b & sold_a & ~promoted_a",
    }
    return (
        df_a.join(df_b, ["upc_no", "block"])
        .filter("retail_group_a < retail_group_b AND (sold_a & sold_b) <> 0")
        .groupBy("upc_no", "retail_group_a", "retail_group_b")
        .agg(
            *(
                expr(f"sum(bit_count({mask})) AS {name}")
                for name, mask in week_masks.items()
            )
        )
    )
