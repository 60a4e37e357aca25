"""Promotion classifier based on price and volume, trained on a retailer that reports promotions.

Every feature compares a store-week with that store's own history, so the model transfers to other
feeds. Features are binned, and the model is the promotion rate for each combination of bins: a
lookup table of a few hundred rows, aggregated in a single pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit

from shelfsignal.operators.joins import broadcast_if_small

EXAMPLE_KEY = ("store_id", "upc_no", "week_end_date")

# Bin edges per feature, with the most predictive feature first.
_BIN_EDGES = {
    "below_peak_price": (0.005, 0.02, 0.04, 0.06, 0.09, 0.15, 0.3, 0.6),
    "below_recent_price": (-0.05, -0.01, 0.01, 0.04, 0.1),
    "units_to_recent": (0.7, 1.2, 1.8, 3.0),
}
# Pseudo-count for smoothing each combination's rate towards the rate of its leading features.
_PRIOR_EXAMPLES = 20


def _bucketize(value: Column, edges: tuple[float, ...]) -> Column:
    return sum((value >= edge).cast("int") for edge in edges)


def store_week_features(sales: DataFrame) -> DataFrame:
    """Compute binned features per store, UPC and week from one feed's staged sales.

    ``reported_promo`` is the label. It is null where the feed does not report promoted units.
    """
    promo_units_sql = (
        "promo_unit_sales" if "promo_unit_sales" in sales.columns else "NULL"
    )
    store_weeks = (
        sales.filter(
            "week_end_date IS NOT NULL AND dollar_sales > 0 AND unit_sales > 0"
        )
        .groupBy(*EXAMPLE_KEY)
        .agg(
            expr(f"bool_or({promo_units_sql} > 0) AS reported_promo"),
            expr("double(sum(dollar_sales)) / sum(unit_sales) AS price"),
            avg("unit_sales").alias("units"),
        )
    )
    window = Window.partitionBy("store_id", "upc_no").orderBy("week_end_date")
    quarter_window = window.rowsBetween(-13, 0)
    recent_window = window.rowsBetween(-6, -1)
    price, units = col("price"), col("units")
    features = {
        "below_peak_price": 1 - price / F.max(price).over(quarter_window),
        "below_recent_price": 1
        - price / coalesce(avg(price).over(recent_window), price),
        "units_to_recent": units / coalesce(avg(units).over(recent_window), units),
    }
    bins = (
        _bucketize(col(name), edges).alias(name) for name, edges in _BIN_EDGES.items()
    )
    return store_weeks.withColumns(features).select(
        *EXAMPLE_KEY, "reported_promo", *bins
    )


def fit_promo_model(examples: DataFrame) -> DataFrame:
    """Estimate ``promo_probability`` for every combination of bins, including unseen ones."""
    feature_cols = list(_BIN_EDGES)
    bin_grid = examples.sparkSession.range(1, numPartitions=1).drop("id")
    for name, edges in _BIN_EDGES.items():
        bin_grid = bin_grid.withColumn(
            name, expr(f"explode(sequence(0, {len(edges)}))")
        )
    counts = (
        examples.select(*feature_cols, "reported_promo")
        .unionByName(bin_grid, allowMissingColumns=True)
        .groupBy(*feature_cols)
        .agg(
            count("reported_promo").alias("seen"),
            count_if("reported_promo").alias("promoted"),
        )
    )
    probability = lit(0.5)
    for depth in range(1, len(feature_cols) + 1):
        window = Window.partitionBy(*feature_cols[:depth])
        num_promoted = F.sum("promoted").over(window)
        num_examples = F.sum("seen").over(window)
        probability = (num_promoted + _PRIOR_EXAMPLES * probability) / (
            num_examples + _PRIOR_EXAMPLES
        )
    return counts.select(*feature_cols, probability.alias("promo_probability"))


def score_promotions(features: DataFrame, model: DataFrame) -> DataFrame:
    """Score any feed's ``store_week_features``, replacing the bins with ``promo_probability``."""
    feature_cols = list(_BIN_EDGES)
    return features.join(broadcast_if_small(model), feature_cols).drop(*feature_cols)
