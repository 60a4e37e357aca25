"""Shared streaming utilities: rate limits, triggers and idempotent micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfsignal.feeds import Feed
from shelfsignal.sources.schemas import SALES_SCHEMAS
from shelfsignal.storage.scratch import scratch_scope
from shelfsignal.storage.table import Layout, Table
from shelfsignal.storage.warehouse import Warehouse

BATCH_LAYOUT = Layout(partition_by="batch_id")


@dataclass(frozen=True)
class Pace:
    """The maximum number of files per micro-batch and the trigger interval.

    Without an ``interval``, such as ``"10 minutes"``, a stream processes available data and stops.
    """

    files_per_batch: int = 10_000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader limited to ``files_per_batch`` files per trigger.

        Overrides ``maxFileAge``, whose default silently skips files a week older than the newest.
        """
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


def stream_raw_sales(
    spark: SparkSession, raw_dir: str, feed: Feed, trigger_config: Pace
) -> DataFrame:
    """Read the Parquet files in a feed's raw sales directory as a stream."""
    reader = trigger_config.reader(spark).schema(SALES_SCHEMAS[feed.sales_table])
    return reader.parquet(raw_dir, recursiveFileLookup=True)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    stream_name: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint in the warehouse."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_in_scratch_scope).trigger(
        **trigger
    )
    return writer.start(checkpointLocation=warehouse.checkpoint(stream_name).uri)


def store_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Write a micro-batch to its ``batch_id`` partition, overwriting any earlier attempt."""
    table.replace_partitions(rows.withColumn("batch_id", lit(batch_id).cast("long")))
