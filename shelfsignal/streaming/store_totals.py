"""Running totals per store and week, computed from the latest version of each sales record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from shelfsignal.feeds import Feed
from shelfsignal.functions.arithmetic import total
from shelfsignal.functions.dates import business_week_end_sql
from shelfsignal.operators.joins import broadcast_if_small, join_null_safe
from shelfsignal.operators.sales import (
    get_latest_records,
    valid_row_condition,
    staged_column_exprs,
    get_dedup_key,
)
from shelfsignal.storage.scratch import materialize
from shelfsignal.storage.table import Layout, Table
from shelfsignal.storage.warehouse import Warehouse
from shelfsignal.streaming.batches import Pace, start, stream_raw_sales

_KEY_COLUMNS = ("store_id", "week_end_date")


def _build_weekly_layout(key_cols: tuple[str, ...], date_expr: str) -> Layout:
    return Layout(
        key_cols, "business_week", business_week_end_sql(date_expr), sort_by=key_cols
    )


def _get_totals_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.state(
        f"{feed.code}_store_totals", _build_weekly_layout(_KEY_COLUMNS, "week_end_date")
    )


def read_store_totals(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the current item count, dollar sales and unit sales for each non-empty store-week."""
    return _get_totals_table(warehouse, feed).read().filter("item_count > 0")


def maintain_store_totals(
    warehouse: Warehouse, raw_dir: str, feed: Feed, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Update a feed's weekly store totals after each micro-batch of its raw sales.

    Records are deduplicated to their latest version. Each batch reads, rewrites and re-aggregates
    only the affected business weeks. A record whose latest version is invalid is excluded from the
    totals, so a store-week's item count can drop to zero.
    """
    dedup_key = tuple(get_dedup_key(feed))
    date_expr = feed.date_format.cast_if_readable("week_end_date")
    sales_table = warehouse.state(
        f"{feed.code}_current_sales", _build_weekly_layout(dedup_key, date_expr)
    )
    is_valid = col("is_readable")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        versions_df = materialize(batch_df.filter(f"{date_expr} IS NOT NULL"))
        partition_filter = sales_table.partitions_of(versions_df)
        sales_table.recover()
        if sales_table.exists():
            keys_df = broadcast_if_small(versions_df.select(*dedup_key))
            existing_df = join_null_safe(
                sales_table.read(partition_filter), keys_df, dedup_key, "left_semi"
            )
            versions_df = versions_df.unionByName(existing_df)
        sales_table.upsert(get_latest_records(versions_df, feed))
        _get_totals_table(warehouse, feed).replace_partitions(
            sales_table.read(partition_filter)
            .selectExpr(
                *staged_column_exprs(feed),
                f"{valid_row_condition(feed)} AS is_readable",
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                count_if(is_valid).alias("item_count"),
                total("dollar_sales", is_valid).alias("dollar_sales"),
                total("unit_sales", is_valid).alias("unit_sales"),
            )
        )

    stream_df = stream_raw_sales(warehouse.spark, raw_dir, feed, trigger_config)
    return start(
        stream_df, process_batch, warehouse, f"{feed.code}_store_totals", trigger_config
    )
