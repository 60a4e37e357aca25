"""Sales staging: parse each feed's raw strings into a common typed schema.

Every raw row is either staged or rejected. Only ``get_latest_records`` triggers a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from shelfsignal.feeds import Feed
from shelfsignal.functions.text_formats import UNITS, UPC, TextFormat
from shelfsignal.operators.reshape import deduplicate, union_by_name

SALES_COLUMNS = (
    "store_id",
    "product",
    "upc_no",
    "upc_int",
    "dollar_sales",
    "unit_sales",
    "week_end_date",
    "retail_group",
    "unique_store_id",
    "pod",
)


def _typed_fields(feed: Feed) -> dict[str, tuple[str, TextFormat]]:
    """Map each staged column that must be parseable to its raw column and format."""
    return {
        "upc_int": (feed.upc, UPC),
        "dollar_sales": (feed.dollars, feed.money_format),
        "unit_sales": (feed.units, UNITS),
        "week_end_date": ("week_end_date", feed.date_format),
    }


def valid_row_condition(feed: Feed) -> str:
    """Build a SQL predicate for raw rows whose UPC, dollars, units and week can all be parsed."""
    return " AND ".join(
        fmt.is_readable(raw_col) for raw_col, fmt in _typed_fields(feed).values()
    )


def store_key_exprs(store_col: str, upc_col: str) -> dict[str, str]:
    """Build SQL expressions for the composite keys derived from retailer, store and UPC."""
    return {
        "unique_store_id": f"concat(retail_group, '|', {store_col})",
        "pod": f"concat(retail_group, '|', {store_col}, '|', {upc_col})",
    }


def staged_column_exprs(feed: Feed) -> list[str]:
    """Build SQL expressions for the common sales columns, then any retailer promotion columns.

    ``unique_store_id`` identifies a store across retailers. ``pod`` (point of distribution)
    identifies one product in one store.
    """
    exprs = {
        "store_id": feed.store,
        "product": feed.product,
        "upc_no": feed.upc,
        **{
            name: fmt.cast(raw_col)
            for name, (raw_col, fmt) in _typed_fields(feed).items()
        },
        "retail_group": "retail_group",
        **store_key_exprs(feed.store, feed.upc),
    }
    if feed.promo_dollars:
        exprs["promo_dollar_sales"] = feed.money_format.cast_if_readable(
            feed.promo_dollars
        )
    if feed.promo_units:
        exprs["promo_unit_sales"] = UNITS.cast_if_readable(feed.promo_units)
    if feed.promo_type:
        exprs["promo_type"] = feed.promo_type
    return [f"{sql} AS {name}" for name, sql in exprs.items()]


def stage_sales(raw_df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Parse a feed's valid rows. ``extra_cols`` lists raw columns to pass through."""
    return raw_df.filter(valid_row_condition(feed)).selectExpr(
        *staged_column_exprs(feed), *extra_cols
    )


def conform_sales(raw_tables: Mapping[Feed, DataFrame], *extra_cols: str) -> DataFrame:
    """Union all feeds' valid rows in the common schema, without aggregating or deduplicating."""
    return union_by_name(
        stage_sales(raw_df, feed, *extra_cols).selectExpr(*SALES_COLUMNS, *extra_cols)
        for feed, raw_df in raw_tables.items()
    )


def raw_week_end_date(feed: Feed) -> Column:
    """Parse the raw date without validating the row. Matches the staged date for valid rows."""
    return expr(feed.date_format.cast("week_end_date"))


def get_rejected_sales(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per invalid field: ``feed``, ``field_name``, ``raw_value`` and the raw row."""

    def get_feed_rejects(feed: Feed, raw_df: DataFrame) -> DataFrame:
        field_structs = ", ".join(
            f"struct('{name}', string({raw_col}), {fmt.is_readable(raw_col)})"
            for name, (raw_col, fmt) in _typed_fields(feed).items()
        )
        return (
            raw_df.filter(f"NOT ({valid_row_condition(feed)})")
            .selectExpr(
                f"'{feed.code}' AS feed",
                f"inline(array({field_structs})) AS (field_name, raw_value, is_readable)",
                "*",
            )
            .filter("NOT is_readable")
            .drop("is_readable")
        )

    return union_by_name(
        (get_feed_rejects(feed, raw_df) for feed, raw_df in raw_tables.items()),
        fill_missing=True,
    )


def get_dedup_key(feed: Feed) -> list[str]:
    """Return the raw key columns that match a reloaded or corrected row to the one it replaces."""
    return [
        feed.upc,
        feed.store,
        "week_end_date",
        *([feed.promo_type] if feed.promo_type else []),
    ]


def get_latest_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently loaded row per key. Other columns break ties deterministically."""
    key = get_dedup_key(feed)
    tiebreakers = [name for name in feed.raw_columns if name not in (*key, "loaded_at")]
    return deduplicate(
        raw_df, key, [desc(name) for name in ("loaded_at", *tiebreakers)]
    )
