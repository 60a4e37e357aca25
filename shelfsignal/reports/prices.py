"""Price reports: regular vs. promoted, by channel, across nearby stores and overall."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    percentile_approx,
    struct,
    year,
)

from shelfsignal.functions.arithmetic import safe_divide, total
from shelfsignal.functions.keys import composite_key
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.reshape import histogram
from shelfsignal.operators.spatial import find_pairs_within_distance
from shelfsignal.operators.stores import CONVENTIONAL, DISCOUNT, join_stores
from shelfsignal.storage.scratch import materialize

_DECILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _filter_positive_sales(sales: DataFrame) -> DataFrame:
    """Keep dated rows with positive sales; returns and giveaways have no meaningful price."""
    return sales.filter(
        "week_end_date IS NOT NULL AND dollar_sales > 0 AND unit_sales > 0"
    )


def _sales_year() -> Column:
    return year("week_end_date").cast("long").alias("sales_year")


def regular_and_promoted_prices(promo: DataFrame) -> DataFrame:
    """Compute each UPC's unit-weighted regular and promoted prices across all banners."""
    units = col("unit_sales")
    is_promo = col("is_promo_week")
    sales_at_regular_price = total(col("max_price_14w") * units)
    sales_at_promo_price = total(col("avg_price") * units, is_promo)
    return (
        promo.filter("unit_sales > 0 AND avg_price IS NOT NULL")
        .groupBy("upc_no")
        .agg(
            safe_divide(sales_at_regular_price, total(units)).alias("regular_price"),
            safe_divide(sales_at_promo_price, total(units, is_promo)).alias(
                "promo_price"
            ),
            count_if(is_promo).alias("promo_weeks"),
        )
        .withColumn("price_ratio", safe_divide("promo_price", "regular_price"))
    )


def channel_prices(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each UPC's yearly units and price between discount and conventional stores."""
    channels = {
        name.lower(): col("channel") == name for name in (DISCOUNT, CONVENTIONAL)
    }
    units = {
        name: total("unit_sales", condition) for name, condition in channels.items()
    }
    dollars = {
        name: total("dollar_sales", condition) for name, condition in channels.items()
    }
    return (
        join_stores(_filter_positive_sales(sales), stores, "channel")
        .groupBy("upc_no", _sales_year())
        .agg(
            *(units[name].alias(f"{name}_units") for name in channels),
            *(
                safe_divide(dollars[name], units[name]).alias(f"{name}_price")
                for name in channels
            ),
        )
        .withColumn("price_index", safe_divide("discount_price", "conventional_price"))
    )


def unit_price_histogram(
    sales: DataFrame, max_price: float = 20.0, bins: int = 40
) -> DataFrame:
    """Count each retailer's rows and units in equal-width price bins from 0 to ``max_price``."""
    price = safe_divide("dollar_sales", "unit_sales")
    units = F.sum("unit_sales").alias("unit_sales")
    priced_sales = sales.filter("dollar_sales IS NOT NULL AND unit_sales <> 0")
    return histogram(
        priced_sales, price, 0.0, max_price, bins, ["retail_group"], [units]
    )


def price_quantiles(
    sales: DataFrame,
    quantiles: Mapping[str, float] = _DECILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of store-level prices per retailer and year.

    Each task shuffles one small summary per group, so the largest retailer's prices are never
    sorted in a single partition.
    """
    price = safe_divide("dollar_sales", "unit_sales")
    estimates = percentile_approx(
        price, list(quantiles.values()), round(1 / rank_error)
    )
    grouped = _filter_positive_sales(sales).groupBy("retail_group", _sales_year())
    return grouped.agg(
        count("*").alias("row_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_competing_stores(raw_stores: DataFrame, max_km: float) -> DataFrame:
    """Return pairs of stores from different retailers within ``max_km`` of each other.

    If a store has multiple locations, use the southernmost, breaking ties by the westernmost.
    """
    store_locations = (
        raw_stores.filter(
            "store_no IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
        )
        .groupBy(composite_key("retail_group", "store_no").alias("store"))
        .agg(F.min(struct("latitude", "longitude", "retail_group")).alias("listing"))
        .select("store", "listing.*")
    )
    return (
        find_pairs_within_distance(store_locations, "store", max_km)
        .filter("a.retail_group <> b.retail_group")
        .selectExpr("a.store AS store_a", "b.store AS store_b", "distance_km")
    )


def neighbour_price_gaps(
    sales: DataFrame, raw_stores: DataFrame, max_km: float = 5.0
) -> DataFrame:
    """Compute the mean price ratio over shared item-weeks for each pair of nearby competitors.

    The join key (store, UPC and week) is unique on the right side, so high-volume stores and
    popular products do not skew the join.
    """
    pair_key = ["store_a", "store_b"]
    item_week_key = ["upc_no", "week_end_date"]
    pairs = materialize(find_competing_stores(raw_stores, max_km))
    paired_stores = pairs.select(
        explode(array(*pair_key)).alias("unique_store_id")
    ).distinct()
    prices = materialize(
        _filter_positive_sales(sales)
        .join(broadcast_if_small(paired_stores), "unique_store_id", "left_semi")
        .groupBy("unique_store_id", *item_week_key)
        .agg(safe_divide(F.sum("dollar_sales"), F.sum("unit_sales")).alias("price"))
    )
    price_gaps = (
        prices.toDF("store_a", *item_week_key, "price_a")
        .join(broadcast_if_small(pairs.select(*pair_key)), "store_a")
        .join(
            prices.toDF("store_b", *item_week_key, "price_b"),
            [*item_week_key, "store_b"],
        )
        .groupBy(*pair_key)
        .agg(
            count("*").alias("shared_item_weeks"),
            avg(col("price_a") / col("price_b")).alias("price_ratio"),
        )
    )
    return pairs.join(price_gaps, pair_key, "left").fillna({"shared_item_weeks": 0})
