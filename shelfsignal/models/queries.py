"""Entry points that run each estimate or model on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsignal.feeds import CCL, LCL
from shelfsignal.models.baseline import promotion_returns, unpromoted_baselines
from shelfsignal.models.cannibalization import lift_sources, substitution_shares
from shelfsignal.models.categories import suggest_categories
from shelfsignal.models.demand import (
    backtest_forecast,
    price_elasticities,
    weekly_demand,
)
from shelfsignal.models.matching import suggest_products
from shelfsignal.models.promo_flag import (
    fit_promo_model,
    score_promotions,
    store_week_features,
)
from shelfsignal.models.strategies import (
    compute_promotion_features,
    cluster_promotion_features,
)
from shelfsignal.operators.promotions import detect_promotions
from shelfsignal.operators.sales import stage_sales
from shelfsignal.plans.marts import Marts
from shelfsignal.sources.inputs import read_table
from shelfsignal.storage.scratch import materialize
from shelfsignal.storage.warehouse import Warehouse


def baseline_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' baseline weekly demand and compare its promoted weeks against it."""
    return unpromoted_baselines(Marts.open(spark, data_dir).promo_figures)


def promo_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' incremental sales per dollar of promotional discount."""
    return promotion_returns(Marts.open(spark, data_dir).promo_figures)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return price_elasticities(Marts.open(spark, data_dir).promo_figures)


def learn_promo_flag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on lcl's reported promotions before ``split``, save the model, and score the rest.

    The model is stored as ``state/promo_flag_model`` for ``score_promotions`` to use on any feed.
    """
    sales = stage_sales(read_table(spark, data_dir, LCL.sales_table), LCL)
    examples = materialize(
        store_week_features(sales).filter("reported_promo IS NOT NULL")
    )
    is_training = col("week_end_date") < split
    model_table = Warehouse.at(spark, output_dir).state("promo_flag_model")
    model_table.overwrite(fit_promo_model(examples.filter(is_training)))
    return score_promotions(examples.filter(~is_training), model_table.read())


def forecast_promo_units(
    spark: SparkSession, data_dir: str, split: date = date(2025, 7, 1)
) -> DataFrame:
    """Forecast weekly units from ``split`` on using price, stores and season, alongside actuals."""
    marts = Marts.open(spark, data_dir)
    return backtest_forecast(
        weekly_demand(marts.sales, marts.stores, marts.weeks), split
    )


def cluster_promo_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by pricing strategy, from stable prices to frequent deep discounts."""
    return cluster_promotion_features(
        compute_promotion_features(Marts.open(spark, data_dir).promo_figures)
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every sold UPC and description, alongside the master's category."""
    marts = Marts.open(spark, data_dir)
    return suggest_categories(marts.sales, marts.inputs.table("product_master"))


def match_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three product matches for each sold UPC missing from the master."""
    marts = Marts.open(spark, data_dir)
    return suggest_products(marts.sales, marts.inputs.table("product_master"))


def promo_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' lift cannibalized from sibling products, rival banners and later weeks."""
    marts = Marts.open(spark, data_dir)
    return lift_sources(marts.promo_figures, marts.inputs.table("product_master"))


def promo_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose lift by source for each subcategory, using a panel that covers all its products.

    ``panel_sales`` has the schema of ccl's raw sales, and ``panel_products`` that of the master.
    """
    marts = Marts.open(spark, data_dir)
    sales = stage_sales(marts.inputs.table("panel_sales").distinct(), CCL).drop(
        "product"
    )
    promo = detect_promotions(sales, marts.stores, marts.weeks)
    return substitution_shares(promo, marts.inputs.table("panel_products"))
