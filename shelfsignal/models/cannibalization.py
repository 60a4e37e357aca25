"""Attribute promotional lift to sources of cannibalization.

Lift is a promoted week's units above its seasonal baseline. It can cannibalize three sources, all
of them unpromoted weeks: *siblings* (the same subcategory, banner and week), *rivals* (the same
UPC and week under other banners) and the series' own *later weeks* (the post-promotion dip).

For each source, an unpromoted week's *pressure* is the units it would lose if all lift came from
that source, allocated in proportion to its size. Regressing actual shortfalls on the three
pressures jointly estimates each source's share of lift without double counting. Shares are
associations, not causal effects. A share several standard errors below zero indicates a halo effect.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    trim,
    trunc,
    when,
)

from shelfsignal.functions.arithmetic import or_zero, safe_divide, total
from shelfsignal.functions.dates import weekly_range_window
from shelfsignal.functions.text import empty_to_null
from shelfsignal.models.baseline import unpromoted_baselines
from shelfsignal.operators.joins import broadcast_if_small, join_null_safe
from shelfsignal.operators.products import get_product_attributes
from shelfsignal.operators.promotions import PROMO_KEY, SERIES_KEY
from shelfsignal.storage.scratch import materialize

LIFT_SOURCES = ("siblings", "rivals", "later_weeks")

_SOURCE_GROUP_KEYS = {
    "siblings": ("retail_group", "banner", "category", "shelf", "week_end_date"),
    "rivals": ("upc_no", "week_end_date"),
}
# Shrinks a share towards 0 when a category has little data to estimate it from.
_RIDGE_PENALTY = 10.0


def _expected_units(promo: DataFrame) -> DataFrame:
    """Return priced weeks with baselines scaled by a monthly index of all unpromoted demand."""
    weeks = promo.filter("is_promo_week IS NOT NULL AND unit_sales > 0")
    weeks = materialize(weeks.select(*PROMO_KEY, "is_promo_week", "unit_sales"))
    baselines = materialize(
        unpromoted_baselines(weeks).select(*SERIES_KEY, "baseline_units")
    )
    month = trunc("week_end_date", "month")
    weeks = join_null_safe(weeks, broadcast_if_small(baselines), SERIES_KEY).withColumn(
        "month", month
    )
    seasonal_index = expr("sum(unit_sales) / sum(baseline_units) AS season")
    seasonality = weeks.filter("NOT is_promo_week").groupBy("month").agg(seasonal_index)
    return weeks.join(broadcast_if_small(seasonality), "month", "left").selectExpr(
        *PROMO_KEY,
        "is_promo_week",
        "unit_sales",
        "baseline_units * coalesce(season, 1) AS expected",
    )


def _compute_promo_pressure(
    promo: DataFrame, product_master: DataFrame, dip_weeks: int
) -> DataFrame:
    """Compute each source's pressure on unpromoted weeks and the ``<source>_lift`` that causes it.

    Lift is not attributed to a source with no unpromoted weeks. Subcategories can be arbitrarily
    skewed, so their totals are aggregated and joined back.
    """
    category_columns = {
        name: empty_to_null(trim(name)) for name in ("category", "subcategory")
    }
    attributes = get_product_attributes(
        product_master.withColumns(category_columns), *category_columns
    )
    lookback = weekly_range_window(SERIES_KEY, -dip_weeks, -1)
    lookahead = weekly_range_window(SERIES_KEY, 1, dip_weeks)
    unpromoted_weeks_after = count_if(~col("is_promo_week")).over(lookahead)
    series_columns = {
        # A product without a subcategory is grouped by its own UPC, so it has no siblings.
        "shelf": coalesce("subcategory", "upc_no"),
        "at_risk": expr("if(is_promo_week, 0, expected)"),
        "later_weeks": or_zero(F.sum("lift").over(lookback)) / dip_weeks,
        "later_weeks_lift": col("lift") * unpromoted_weeks_after / dip_weeks,
    }
    pressures = weeks = materialize(
        _expected_units(promo)
        .join(broadcast_if_small(attributes), "upc_no", "left")
        .withColumn("lift", expr("if(is_promo_week, unit_sales - expected, 0)"))
        .withColumns(series_columns)
    )
    for source, group_keys in _SOURCE_GROUP_KEYS.items():
        totals = weeks.groupBy(*group_keys).agg(
            F.sum("lift").alias("all_lift"), F.sum("at_risk").alias("all_at_risk")
        )
        pressures = join_null_safe(pressures, materialize(totals), group_keys).select(
            *pressures.columns,
            (col("all_lift") * safe_divide("at_risk", "all_at_risk")).alias(source),
            expr(f"if(all_at_risk > 0, lift, NULL) AS {source}_lift"),
        )
    return materialize(pressures.drop("week_end_date", "shelf", "at_risk"))


def _invert_symmetric_3x3(matrix: list[list[Column]]) -> list[list[Column]]:
    """Invert a symmetric 3x3 matrix using its cofactors."""

    def cofactor(i: int, j: int) -> Column:
        next_row, prev_row = matrix[i - 2], matrix[i - 1]
        return next_row[j - 2] * prev_row[j - 1] - next_row[j - 1] * prev_row[j - 2]

    determinant = sum(matrix[0][j] * cofactor(0, j) for j in range(3))
    return [
        [safe_divide(cofactor(i, j), determinant) for j in range(3)] for i in range(3)
    ]


def _fit_source_shares(pressures: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Fit each group's ``<source>_share`` by weighted least squares with per-series intercepts.

    A series is weighted by the inverse of its size, since the variance of its units is ``noise``
    times that size. The covariance of two shares is ``noise`` times ``<source>_<source>_spread``.
    """
    pairs = list(combinations_with_replacement([*LIFT_SOURCES, "shortfall"], 2))
    moments = materialize(
        pressures.filter("NOT is_promo_week")
        .withColumn("shortfall", expr("expected - unit_sales"))
        .groupBy(*SERIES_KEY, *group_keys)
        .agg(
            (count("*") - 1).alias("freedom"),
            *(expr(f"regr_sxy({a}, {b}) / avg(expected) AS {a}_{b}") for a, b in pairs),
        )
        .groupBy(*group_keys)
        .agg(
            (F.sum("freedom") - len(LIFT_SOURCES)).alias("freedom"),
            *(F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in pairs),
        )
    )
    moment = {pair: col(f"{a}_{b}") for a, b in pairs for pair in [(a, b), (b, a)]}
    inverse = _invert_symmetric_3x3(
        [
            [moment[a, b] + _RIDGE_PENALTY * (a == b) for b in LIFT_SOURCES]
            for a in LIFT_SOURCES
        ]
    )
    unscaled_cov = {
        f"{a}_{b}_spread": inverse[i][j]
        for (i, a), (j, b) in product(enumerate(LIFT_SOURCES), repeat=2)
    }
    shares = {
        f"{a}_share": sum(
            col(f"{a}_{b}_spread") * moment[b, "shortfall"] for b in LIFT_SOURCES
        )
        for a in LIFT_SOURCES
    }
    explained_ss = sum(
        col(f"{source}_share") * moment[source, "shortfall"] for source in LIFT_SOURCES
    )
    residual_ss = greatest(moment["shortfall", "shortfall"] - explained_ss, lit(0))
    residual_variance = when(col("freedom") > 0, residual_ss / col("freedom")).alias(
        "noise"
    )
    return (
        moments.withColumns(unscaled_cov)
        .withColumns(shares)
        .select(*group_keys, *shares, *unscaled_cov, residual_variance)
    )


def substitution_shares(
    promo: DataFrame, product_master: DataFrame, dip_weeks: int = 2
) -> DataFrame:
    """Estimate each source's share of lift and its standard error, per subcategory."""
    group_keys = ("category", "subcategory")
    columns = []
    for source in LIFT_SOURCES:
        columns += [
            f"{source}_share",
            f"sqrt(noise * {source}_{source}_spread) AS {source}_error",
        ]
    return _fit_source_shares(
        _compute_promo_pressure(promo, product_master, dip_weeks), group_keys
    ).selectExpr(*group_keys, *columns)


def lift_sources(
    promo: DataFrame, product_master: DataFrame, dip_weeks: int = 2
) -> DataFrame:
    """Decompose each promoted series' lift into cannibalized units per source and net units.

    Shares are fitted per category. ``share_error`` is the standard error of ``cannibalized_share``,
    combining the uncertainty in those shares with the noise in the series' own lift.
    """
    pressures = _compute_promo_pressure(promo, product_master, dip_weeks)
    lifts = (
        pressures.filter("is_promo_week")
        .groupBy(*SERIES_KEY, "category")
        .agg(
            count("*").alias("promo_weeks"),
            F.round(F.sum("lift"), 3).alias("lift_units"),
            F.sum("expected").alias("expected"),
            *(
                total(f"{source}_lift").alias(f"{source}_lift")
                for source in LIFT_SOURCES
            ),
        )
    )
    cannibalized = {
        f"from_{s}": F.round(col(f"{s}_lift") * or_zero(f"{s}_share"), 3)
        for s in LIFT_SOURCES
    }
    total_cannibalized = f"({' + '.join(cannibalized)})"
    terms = [
        f"{a}_lift * {b}_lift * {a}_{b}_spread"
        for a, b in product(LIFT_SOURCES, repeat=2)
    ]
    variance = f"noise * ({' + '.join(terms)} + expected * pow({total_cannibalized} / lift_units, 2))"
    shares = broadcast_if_small(_fit_source_shares(pressures, ["category"]))
    return (
        join_null_safe(lifts, shares, ["category"], "left")
        .withColumns(cannibalized)
        .selectExpr(
            *(*SERIES_KEY, "category", "promo_weeks", "lift_units", *cannibalized),
            f"round(lift_units - {total_cannibalized}, 3) AS net_units",
            f"if(lift_units > 0, {total_cannibalized} / lift_units, NULL) AS cannibalized_share",
            f"if(lift_units > 0, sqrt({variance}) / lift_units, NULL) AS share_error",
        )
    )
