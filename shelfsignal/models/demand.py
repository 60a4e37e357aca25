"""Price elasticities and the demand forecasts built on them.

Both use log-log least squares with an intercept per series (fixed effects). Demeaning each series
removes the intercepts, so the slopes can be computed from a few sums.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, try_divide

from shelfsignal.operators.joins import join_null_safe
from shelfsignal.operators.promotions import (
    PROMO_KEY,
    SERIES_KEY,
    enrich_sales,
    add_avg_price,
    aggregate_weekly_totals,
)
from shelfsignal.storage.scratch import materialize

_VALID_OBSERVATION_FILTER = "avg_price > 0 AND unit_sales > 0"

_YEAR_ANGLE = "2 * pi() * dayofyear(week_end_date) / 365.25D"
_FEATURE_EXPRS = {
    "price": "ln(avg_price)",
    "stores": "ln(store_count)",
    "spring": f"sin({_YEAR_ANGLE})",
    "winter": f"cos({_YEAR_ANGLE})",
}
_REGRESSION_TERMS = {**_FEATURE_EXPRS, "units": "ln(unit_sales)"}

# Sum of squared log-price deviations at which a product's own elasticity has the same weight as
# the pooled elasticity. One week at 25% off contributes about 0.08.
_POOLING_STRENGTH = 1.0
# Maximum factor by which price can change a forecast, to guard against mistyped prices.
_MAX_PRICE_EFFECT = 8.0


def price_elasticities(promo: DataFrame) -> DataFrame:
    """Estimate each UPC's log-log price elasticity; null if its price never varies in a banner."""
    price_varies = "min(avg_price) < max(avg_price)"
    per_series = (
        promo.filter(_VALID_OBSERVATION_FILTER)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("weeks"),
            expr(
                f"if({price_varies}, regr_sxx(ln(unit_sales), ln(avg_price)), 0) AS price_price"
            ),
            expr(
                f"if({price_varies}, regr_sxy(ln(unit_sales), ln(avg_price)), 0) AS price_units"
            ),
        )
    )
    return per_series.groupBy("upc_no").agg(
        F.sum("weeks").alias("observation_count"),
        count("*").alias("series_count"),
        try_divide(F.sum("price_units"), F.sum("price_price")).alias("elasticity"),
    )


def weekly_demand(sales: DataFrame, stores: DataFrame, weeks: DataFrame) -> DataFrame:
    """Aggregate units, price and ``store_count`` per banner, UPC and week with positive sales."""
    store_count = count_distinct("unique_store_id").alias("store_count")
    totals = aggregate_weekly_totals(enrich_sales(sales, stores, weeks), store_count)
    observations = add_avg_price(totals).filter(_VALID_OBSERVATION_FILTER)
    return observations.select(*PROMO_KEY, "unit_sales", "avg_price", "store_count")


def _comoment_column_name(a: str, b: str) -> str:
    """Return the column name for the co-moment (centred sum of products) of two terms."""
    return "_".join(sorted((a, b)))


def _fit_pooled_slopes(per_series: DataFrame) -> dict[str, float]:
    """Fit one slope per feature, pooled across all series.

    A small ridge penalty shrinks the stores slope towards 1 and the other slopes towards 0, which
    keeps the normal equations solvable when a feature is constant.
    """
    names = sorted(
        {_comoment_column_name(a, b) for a in _FEATURE_EXPRS for b in _REGRESSION_TERMS}
    )
    sums = per_series.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in names)
    ).first()
    penalty = 0.01
    xtx = [
        [sums[_comoment_column_name(a, b)] + penalty * (a == b) for b in _FEATURE_EXPRS]
        for a in _FEATURE_EXPRS
    ]
    xty = [
        sums[_comoment_column_name(a, "units")] + penalty * (a == "stores")
        for a in _FEATURE_EXPRS
    ]
    return dict(
        zip(_FEATURE_EXPRS, np.linalg.solve(xtx, xty).round(6).tolist(), strict=True)
    )


def fit_demand(history: DataFrame) -> DataFrame:
    """Fit the model on ``weekly_demand`` output and return one row of coefficients per series.

    The store and seasonality slopes are shared by all series. The price slope is fitted per
    product and shrunk towards the pooled slope, more strongly the less its price has varied.
    """
    comoments = {
        _comoment_column_name(
            a, b
        ): f"regr_sxy({_REGRESSION_TERMS[a]}, {_REGRESSION_TERMS[b]})"
        for a in _FEATURE_EXPRS
        for b in _REGRESSION_TERMS
    }
    per_series = materialize(
        history.groupBy(*SERIES_KEY).agg(
            count("*").alias("training_weeks"),
            avg("unit_sales").alias("naive_units"),
            *(
                expr(f"avg({sql}) AS mean_{name}")
                for name, sql in _REGRESSION_TERMS.items()
            ),
            *(expr(f"{sql} AS {name}") for name, sql in comoments.items()),
        )
    )
    pooled_slopes = _fit_pooled_slopes(per_series)
    pooled_price_slope = pooled_slopes.pop("price")
    explained_sxy = sum(
        slope * col(_comoment_column_name("price", name))
        for name, slope in pooled_slopes.items()
    )
    residual_sxy = F.sum(col("price_units") - explained_sxy)
    product_slope = (residual_sxy + _POOLING_STRENGTH * pooled_price_slope) / (
        F.sum("price_price") + _POOLING_STRENGTH
    )
    per_product = per_series.groupBy("upc_no").agg(product_slope.alias("price_slope"))
    return (
        per_series.drop(*comoments)
        .join(per_product, "upc_no")
        .withColumns(
            {f"{name}_slope": lit(slope) for name, slope in pooled_slopes.items()}
        )
    )


def predict_demand(plans: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``predicted_units`` for each fitted series' planned weeks, prices and store counts."""
    effects = {
        name: f"{name}_slope * ({sql} - mean_{name})"
        for name, sql in _FEATURE_EXPRS.items()
    }
    bound = f"ln({_MAX_PRICE_EFFECT})"
    effects["price"] = f"greatest(-{bound}, least({bound}, {effects['price']}))"
    return join_null_safe(plans, coefficients, SERIES_KEY).selectExpr(
        *plans.columns,
        "naive_units",
        f"round(exp(mean_units + {' + '.join(effects.values())}), 4) AS predicted_units",
    )


def backtest_forecast(
    demand: DataFrame, split_date: date, min_training_weeks: int = 8
) -> DataFrame:
    """Train on the weeks before ``split_date`` and forecast the remaining holdout weeks."""
    demand = materialize(demand)
    is_training = col("week_end_date") < split_date
    coefficients = fit_demand(demand.filter(is_training)).filter(
        col("training_weeks") >= min_training_weeks
    )
    forecast = predict_demand(demand.filter(~is_training), coefficients)
    return forecast.select(*PROMO_KEY, "unit_sales", "naive_units", "predicted_units")
