"""Raw table schemas. Identifiers are strings to preserve leading zeros."""

from shelfsignal.feeds import FEEDS

LOOKUP_SCHEMAS = {
    "product_master": (
        "product STRING, upc STRING, vendor STRING, brand STRING, category STRING, "
        "subcategory STRING, item_size DOUBLE, item_unit STRING, pack_qty BIGINT"
    ),
    "business_weeks": "start_week DATE, end_week DATE, week_no BIGINT, week_index BIGINT",
    "discount_banners": "discount_banner STRING",
}
SALES_SCHEMAS = {
    feed.sales_table: ", ".join(
        f"{name} {'TIMESTAMP' if name == 'loaded_at' else 'STRING'}"
        for name in feed.raw_columns
    )
    for feed in FEEDS
}
STORES_SCHEMA = (
    "feed STRING, store_no STRING, geography STRING, store_name STRING, banner_name STRING, "
    "division STRING, format_name STRING, address STRING, city STRING, province STRING, "
    "postal_code STRING, store_status STRING, latitude DOUBLE, longitude DOUBLE, "
    "loaded_at TIMESTAMP, retail_group STRING"
)
SCHEMAS = {**SALES_SCHEMAS, **LOOKUP_SCHEMAS, "raw_stores": STORES_SCHEMA}
