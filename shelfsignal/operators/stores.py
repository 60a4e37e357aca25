"""Conform retailer store lists into a single store dimension."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from shelfsignal.feeds import STORE_LIST_FEEDS, Feed, StoreListConfig
from shelfsignal.functions.text import sql_string_literal
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.reshape import union_by_name

STORE_COLUMNS = (
    "store_name",
    "store_id",
    "banner",
    "province",
    "retail_group",
    "unique_store_id",
)
BANNER_KEY = ("retail_group", "banner")
DISCOUNT = "Discount"
CONVENTIONAL = "Conventional"

# Postal abbreviations for Canadian provinces and territories.
PROVINCE_CODES = {
    "ALBERTA": "AB",
    "BRITISH COLUMBIA": "BC",
    "MANITOBA": "MB",
    "NEW BRUNSWICK": "NB",
    "NEWFOUNDLAND AND LABRADOR": "NL",
    "NORTHWEST TERRITORIES": "NT",
    "NOVA SCOTIA": "NS",
    "NUNAVUT": "NU",
    "ONTARIO": "ON",
    "PRINCE EDWARD ISLAND": "PE",
    "QUEBEC": "QC",
    "SASKATCHEWAN": "SK",
    "YUKON": "YT",
}


def _banner_expr(config: StoreListConfig) -> str:
    sql = config.banner_column
    for alias, banner in config.banner_aliases.items():
        pattern = sql_string_literal(rf"(?iu)\A\Q{alias}\E\z")
        sql = f"if({config.banner_column} RLIKE {pattern}, {sql_string_literal(banner)}, {sql})"
    return sql


def _province_expr(config: StoreListConfig) -> str:
    if config.only_province:
        return sql_string_literal(config.only_province)
    if config.encode_provinces:
        map_entries = ", ".join(
            f"'{name}', '{code}'" for name, code in PROVINCE_CODES.items()
        )
        return f"try_element_at(map({map_entries}), province)"
    return "province"


def _store_list_exprs(config: StoreListConfig) -> dict[str, str]:
    optional_cols = ("division", "format_name")
    return {
        "store_name": config.name_column,
        "store_id": "store_no",
        "banner": _banner_expr(config),
        "province": _province_expr(config),
        "province_name": "province" if config.encode_provinces else "NULL",
        **{
            name: name if name in config.kept_columns else "NULL"
            for name in optional_cols
        },
        "retail_group": "retail_group",
        "unique_store_id": "concat(retail_group, '|', store_no)",
    }


def staged_store_exprs() -> list[str]:
    """Build SQL expressions to stage ``raw_stores``, using CASE branches where feeds differ."""
    exprs_by_feed = {
        feed.code: _store_list_exprs(feed.store_list) for feed in STORE_LIST_FEEDS
    }
    columns = []
    for name, default in _store_list_exprs(StoreListConfig(headers={})).items():
        when_clauses = " ".join(
            f"WHEN '{code}' THEN {exprs[name]}"
            for code, exprs in exprs_by_feed.items()
            if exprs[name] != default
        )
        sql = (
            f"CASE feed {when_clauses} ELSE {default} END" if when_clauses else default
        )
        columns.append(f"{sql} AS {name}")
    return columns


def stage_stores(raw_stores: DataFrame) -> DataFrame:
    """Conform each store list row, keeping duplicate and inactive stores."""
    return raw_stores.selectExpr(*staged_store_exprs())


def derived_store_exprs(feed: Feed) -> list[str]:
    """Build SQL expressions for store columns over raw sales grouped by retailer and store."""
    return [
        f"concat(retail_group, '|', {feed.store}) AS unique_store_id",
        f"{feed.store} AS store_id",
        "min(trim(store_name)) AS store_name",
        f"{sql_string_literal(feed.retail_group)} AS banner",
        "upper(min(trim(province))) AS province",
    ]


def derive_stores(raw_sales: DataFrame, feed: Feed) -> DataFrame:
    """Derive stores from raw sales for a retailer that provides no store list.

    Conflicting spellings resolve to the minimum, so results are deterministic. ``min`` on strings
    requires a sort aggregation, so the store attributes are deduplicated first.
    """
    return (
        raw_sales.select("retail_group", feed.store, "store_name", "province")
        .distinct()
        .groupBy("retail_group", feed.store)
        .agg(*map(expr, derived_store_exprs(feed)))
        .select(
            "unique_store_id",
            "store_id",
            "store_name",
            "banner",
            "province",
            "retail_group",
        )
    )


def conform_stores(
    raw_stores: DataFrame, sales_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Union listed stores with stores derived from the raw sales of feeds without a store list."""
    derived = [
        derive_stores(raw_sales, feed) for feed, raw_sales in sales_by_feed.items()
    ]
    return union_by_name(
        df.selectExpr(*STORE_COLUMNS) for df in (stage_stores(raw_stores), *derived)
    )


def classify_channel(stores: DataFrame, discount_banners: DataFrame) -> DataFrame:
    """Add ``channel``: discount for an exact match in ``discount_banners``, else conventional."""
    banner_lookup = discount_banners.select("discount_banner").distinct()
    channel = when(col("discount_banner").isNull(), CONVENTIONAL).otherwise(DISCOUNT)
    return (
        stores.join(banner_lookup, col("banner") == col("discount_banner"), "left")
        .withColumn("channel", channel)
        .drop("discount_banner")
    )


def changed_banners(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each ``retail_group`` and ``banner`` with store listings added or removed."""
    old_df, new_df = (
        stores.select(*BANNER_KEY, "unique_store_id") for stores in (old_df, new_df)
    )
    return (
        old_df.exceptAll(new_df)
        .union(new_df.exceptAll(old_df))
        .select(*BANNER_KEY)
        .distinct()
    )


def flag_existing_stores(existing: DataFrame, stores: DataFrame) -> DataFrame:
    """Return store keys with a ``was_known`` flag. ``existing`` must be a subset of ``stores``."""
    existing, stores = (
        df.select(*BANNER_KEY, "unique_store_id") for df in (existing, stores)
    )
    added = stores.exceptAll(existing).withColumn("was_known", lit(False))
    return existing.withColumn("was_known", lit(True)).union(added)


def join_stores(sales: DataFrame, stores: DataFrame, *columns: str) -> DataFrame:
    """Join store columns to sales before aggregation, dropping sales from unknown stores.

    A store listed twice is double-counted, as in a plain join. Amounts are multiplied instead of
    duplicating rows, which avoids join fan-out when a high-volume store has duplicate listings.
    """
    listing_counts = stores.groupBy("unique_store_id", *columns).agg(
        count("*").alias("listings")
    )
    scaled_dollars = "CAST(dollar_sales * listings AS DECIMAL(18, 4))"
    amounts = {
        "dollar_sales": expr(f"if(listings = 1, dollar_sales, {scaled_dollars})"),
        "unit_sales": expr("unit_sales * listings"),
    }
    joined = sales.drop(*columns).join(
        broadcast_if_small(listing_counts), "unique_store_id"
    )
    return joined.withColumns(amounts).drop("listings")
