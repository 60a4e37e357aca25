"""Incrementally update the promotion table as raw sales arrive."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shelfsignal.feeds import Feed
from shelfsignal.functions.timestamps import utc_date
from shelfsignal.operators.joins import broadcast_if_small, join_null_safe
from shelfsignal.operators.promotions import (
    PROMO_COLUMNS,
    PROMO_KEY,
    DEFAULT_PROMO_RULE,
    PromoRule,
    aggregate_weekly_totals_with_description,
    flag_promotions,
    enrich_sales,
    add_avg_price,
)
from shelfsignal.operators.refresh import HORIZON_WEEKS
from shelfsignal.operators.sales import conform_sales, get_rejected_sales
from shelfsignal.plans.incremental import repriced_promotions
from shelfsignal.session import run_concurrently
from shelfsignal.storage.scratch import materialize
from shelfsignal.storage.table import Table
from shelfsignal.storage.warehouse import PROMO_LAYOUT, Warehouse
from shelfsignal.streaming.batches import (
    BATCH_LAYOUT,
    Pace,
    start,
    store_batch,
    stream_raw_sales,
)

_TOTALS_INPUT_COLUMNS = (
    "unique_store_id",
    "upc_no",
    "product",
    "week_end_date",
    "dollar_sales",
    "unit_sales",
)


def maintain_promotions(
    warehouse: Warehouse,
    raw_dirs: Mapping[Feed, str],
    stores_df: DataFrame,
    weeks_df: DataFrame,
    horizon_weeks: int = HORIZON_WEEKS,
    rule: PromoRule = DEFAULT_PROMO_RULE,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert the promotion mart after each micro-batch of raw sales, which may be out of order.

    Rows loaded more than ``horizon_weeks`` after their week go to ``late_sales``, and invalid rows
    to ``streamed_sales_rejects``. The rest are aggregated into one unrounded total per series and
    week, and each batch reads and rewrites only the affected weeks. The directories must contain
    all sales for the weeks they cover, since an existing week is replaced rather than added to.
    The stores and weeks are materialized once, when the stream starts.
    """
    spark = warehouse.spark
    totals_table = warehouse.state("promo_totals", PROMO_LAYOUT)
    stores_df, weeks_df = materialize(stores_df), materialize(weeks_df)
    delay_days = datediff(utc_date("loaded_at"), "week_end_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = enrich_sales(
            batch_df.filter("is_in_time").select(*_TOTALS_INPUT_COLUMNS),
            stores_df,
            weeks_df,
        )
        audit_dfs = {
            "late_sales": batch_df.filter("late IS NOT NULL").select("late.*"),
            "streamed_sales_rejects": batch_df.filter("reject IS NOT NULL").select(
                "reject.*"
            ),
        }
        writes = [
            partial(materialize, aggregate_weekly_totals_with_description(on_time_df))
        ]
        for name, df in audit_dfs.items():
            writes.append(
                partial(store_batch, warehouse.audit(name, BATCH_LAYOUT), df, batch_id)
            )
        batch_df.persist()
        try:
            batch_totals_df, *_ = run_concurrently(spark, writes)
        finally:
            batch_df.unpersist()
        _upsert_promotions(
            warehouse.mart("promo"),
            _update_running_totals(totals_table, batch_totals_df, batch_id),
            rule,
        )

    raw_streams = {
        feed: stream_raw_sales(spark, path, feed, pace)
        for feed, path in raw_dirs.items()
    }
    rejected_df = get_rejected_sales(raw_streams).select(struct("*").alias("reject"))
    # Keep the cached batch small: only the few late rows carry columns the totals do not need.
    sales_df = conform_sales(raw_streams, "loaded_at").select(
        *_TOTALS_INPUT_COLUMNS,
        (delay_days <= 7 * horizon_weeks).alias("is_in_time"),
        when(delay_days > 7 * horizon_weeks, struct("*")).alias("late"),
    )
    stream_df = sales_df.unionByName(rejected_df, allowMissingColumns=True)
    return start(stream_df, process_batch, warehouse, "promotions", pace)


def _update_running_totals(
    table: Table, totals_df: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch to the running totals and return the updated totals for its keys.

    Each total records the last batch ID applied to it, so a replayed batch is not double-counted.
    """
    table.recover()
    if table.exists():
        keys_df = broadcast_if_small(totals_df.select(*PROMO_KEY))
        existing_df = table.read(table.partitions_of(totals_df))
        existing_df = join_null_safe(existing_df, keys_df, PROMO_KEY, "left_semi")
        if not existing_df.filter(col("batch_id") == batch_id).isEmpty():
            return existing_df.drop("batch_id")
        totals_df = materialize(
            aggregate_weekly_totals_with_description(
                totals_df.unionByName(existing_df.drop("batch_id"))
            )
        )
    table.upsert(totals_df.withColumn("batch_id", lit(batch_id).cast("long")))
    return totals_df


def _upsert_promotions(
    promo_table: Table, totals_df: DataFrame, rule: PromoRule
) -> None:
    prices_df = add_avg_price(totals_df)
    promo_table.recover()
    if promo_table.exists():
        promo_table.upsert(
            repriced_promotions(promo_table, prices_df, rule).drop("change_type")
        )
    else:
        promo_table.overwrite(
            flag_promotions(prices_df, rule).selectExpr(*PROMO_COLUMNS)
        )
