"""Baseline (unpromoted) weekly demand per series, used to measure promotional lift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    lit,
    size,
    struct,
    when,
)

from shelfsignal.functions.arithmetic import safe_divide, total
from shelfsignal.operators.promotions import SERIES_KEY

_DECIMAL_TYPE = "decimal(38, 0)"


def _filter_within_stddevs(units: Column, max_stddevs: int) -> Column:
    """Keep the values within ``max_stddevs`` population standard deviations of the mean.

    Both sides are multiplied by n and squared, so the comparison uses exact integer arithmetic.
    """
    n = size(units)
    zero = lit(0).cast(_DECIMAL_TYPE)

    def accumulate(sums: Column, x: Column) -> Column:
        return struct((sums["x"] + x).alias("x"), (sums["xx"] + x * x).alias("xx"))

    def keep_inliers(sums: Column) -> Column:
        threshold = max_stddevs**2 * (n * sums["xx"] - sums["x"] * sums["x"])
        return F.filter(
            units, lambda x: (n * x - sums["x"]) * (n * x - sums["x"]) <= threshold
        )

    return aggregate(
        units, struct(zero.alias("x"), zero.alias("xx")), accumulate, keep_inliers
    )


def _remove_outliers(units: Column, max_stddevs: int) -> Column:
    """Apply sigma clipping until convergence, which takes at most one iteration per value."""

    def make_state(inliers: Column, previous_size: Column) -> Column:
        return struct(inliers.alias("kept"), previous_size.alias("size_before"))

    def clip_once(state: Column, _: Column) -> Column:
        inliers = state["kept"]
        next_state = make_state(
            _filter_within_stddevs(inliers, max_stddevs), size(inliers)
        )
        return when(size(inliers) < state["size_before"], next_state).otherwise(state)

    return aggregate(units, make_state(units, size(units) + 1), clip_once)["kept"]


def unpromoted_baselines(
    promo: DataFrame, max_stddevs: int = 3, **extra_aggs: Column
) -> DataFrame:
    """Compute each series' mean units in unpromoted weeks after iterative outlier removal.

    Displays and stock-outs that are not reflected in the price would otherwise bias the mean. A
    series has at most one value per business week, so all iterations run on one short array after
    a single aggregation. ``extra_aggs`` are computed in that same aggregation.
    """
    units = col("unit_sales")
    is_promo = col("is_promo_week")
    series = promo.groupBy(*SERIES_KEY).agg(
        collect_list(when(~is_promo & (units > 0), units.cast(_DECIMAL_TYPE))).alias(
            "weeks"
        ),
        count_if(is_promo).alias("promo_weeks"),
        total(units, is_promo).alias("promo_units"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    return (
        series.filter("size(weeks) > 0")
        .withColumn("kept", _remove_outliers(col("weeks"), max_stddevs))
        .selectExpr(
            *SERIES_KEY,
            "aggregate(kept, 0D, (sum, x) -> sum + x) / size(kept) AS baseline_units",
            "bigint(size(kept)) AS weeks_used",
            "bigint(size(weeks) - size(kept)) AS weeks_removed",
            "promo_weeks",
            "promo_units",
            *extra_aggs,
        )
        .selectExpr("*", "baseline_units * promo_weeks AS expected_units")
    )


def promotion_returns(promo: DataFrame) -> DataFrame:
    """Compute the markdown cost and incremental revenue of each series' promotions.

    ``markdown_dollars`` is the value of promoted units at the regular price minus promo revenue.
    ``incremental_dollars`` is promo revenue minus the value of baseline units at the regular price.
    """
    is_promo = col("is_promo_week")
    regular_price = col("max_price_14w")
    series = unpromoted_baselines(
        promo,
        promo_dollars=total("dollar_sales", is_promo),
        at_regular_price=total(regular_price * col("unit_sales"), is_promo),
        regular_prices=total(regular_price, is_promo),
    )
    markdown = col("at_regular_price") - col("promo_dollars")
    incremental_revenue = col("promo_dollars") - col("baseline_units") * col(
        "regular_prices"
    )
    return series.filter("promo_weeks > 0").select(
        *SERIES_KEY,
        "promo_weeks",
        markdown.cast("double").alias("markdown_dollars"),
        (col("promo_units") - col("expected_units")).alias("incremental_units"),
        incremental_revenue.alias("incremental_dollars"),
        safe_divide(incremental_revenue, markdown).alias("return_on_markdown"),
    )
