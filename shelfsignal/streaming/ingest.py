"""Exactly-once ingestion of delivered sales files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shelfsignal.feeds import FEEDS, Feed
from shelfsignal.plans.loads import ingest_sales_lines
from shelfsignal.sources.lines import (
    SALES_LINES,
    is_csv,
    is_hidden,
    number_lines,
    scan_csv_text,
    scan_files,
)
from shelfsignal.storage.paths import SharedPath
from shelfsignal.storage.table import Table
from shelfsignal.storage.warehouse import Warehouse
from shelfsignal.streaming.batches import Pace, start

_INGESTED_SALES_SCHEMA = (
    "feed STRING, file_name STRING, store_text STRING, product STRING, upc_text STRING, "
    "dollars_text STRING, units_text STRING, week_text STRING, unique_id STRING, "
    "retail_group STRING"
)


def ingest_sales(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    loaded_at: datetime | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Stream new CSV files from each feed's landing directory into its raw sales table.

    Files must arrive atomically, via a rename. Each file is identified by name and stored as one
    table partition. Reprocessing it, after a restart or a batch load, overwrites that partition.
    The same content under a different name is treated as a new file.

    Spark's file source skips names that start with a dot or an underscore. Each micro-batch
    therefore lists these hidden files itself, and a rate source forces a batch on every trigger.
    """
    spark = warehouse.spark
    landing_path = SharedPath(warehouse.spark, landing_dir)
    if not landing_path.exists():
        raise FileNotFoundError(f"there is no landing area at {landing_dir}")
    feed_dirs = [landing_path / feed.code for feed in feeds]
    for feed_dir in feed_dirs:
        warehouse.note_landing(SALES_LINES, feed_dir)

    def get_processed_marker(file: SharedPath) -> SharedPath:
        return warehouse.checkpoint("ingest") / "hidden" / file.parent.name / file.name

    def process_batch(batch_df: DataFrame, _: int) -> None:
        csv_files = (
            file for feed_dir in feed_dirs for file in feed_dir.files() if is_csv(file)
        )
        hidden_files = [
            file
            for file in csv_files
            if is_hidden(file) and not get_processed_marker(file).exists()
        ]
        scanned_df = batch_df.filter("feed IS NOT NULL").union(
            scan_files(batch_df.sparkSession, hidden_files)
        )
        if not scanned_df.isEmpty():
            lines_df = number_lines(scanned_df)
            ingest_sales_lines(
                warehouse, lines_df, feeds, loaded_at, Table.replace_partitions
            )
        for file in hidden_files:
            get_processed_marker(file).write_text()

    path_glob = landing_dir + "/{" + ",".join(feed.code for feed in feeds) + "}"
    heartbeat_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    stream_df = scan_csv_text(pace.reader(spark), path_glob).unionByName(
        heartbeat_df.selectExpr("string(NULL) AS feed"), allowMissingColumns=True
    )
    return start(stream_df, process_batch, warehouse, "ingest", pace)


def read_ingested_sales(warehouse: Warehouse) -> DataFrame:
    """Union the raw sales of all feeds into a common schema, leaving the values as strings."""
    sales_df = warehouse.spark.createDataFrame([], _INGESTED_SALES_SCHEMA).limit(0)
    for feed in FEEDS:
        if (table := warehouse.raw_sales(feed)).exists():
            source_cols = (
                feed.store,
                feed.product,
                feed.upc,
                feed.dollars,
                feed.units,
                "week_end_date",
            )
            columns = (
                lit(feed.code),
                "file_name",
                *source_cols,
                "unique_id",
                "retail_group",
            )
            sales_df = sales_df.union(table.read().select(*columns))
    return sales_df
