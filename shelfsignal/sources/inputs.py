"""Raw input tables for the marts.

Tables are stored either as ``<name>.parquet`` in a plain folder or in a warehouse populated from
source files. Any ``data_dir`` parameter accepts either layout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsignal.feeds import FEEDS, STORE_LIST_FEEDS, Feed
from shelfsignal.operators.reshape import union_by_name
from shelfsignal.sources.lines import (
    SALES_LINES,
    STORE_LINES,
    number_lines,
    scan_folders,
)
from shelfsignal.sources.schemas import SALES_SCHEMAS, SCHEMAS
from shelfsignal.sources.store_files import to_raw_stores
from shelfsignal.storage.warehouse import Warehouse


class Inputs:
    """Access to raw tables by name. Each table is opened lazily on first use."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self.table = cache(open_table)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Inputs:
        """Open the raw tables in a plain folder or a warehouse."""
        warehouse = Warehouse.at(spark, data_dir)
        if warehouse.exists():
            return cls.of(warehouse)
        return cls(spark, partial(_read_from_folder, spark, data_dir))

    @classmethod
    def of(cls, warehouse: Warehouse) -> Inputs:
        """Open a warehouse's raw tables, combined with its history if it has any.

        Loaded sales are appended to the history. A loaded lookup or store list replaces its
        historical version. Source file lines are read from the most recently loaded folders.
        """
        return cls(warehouse.spark, partial(_read_from_warehouse, warehouse))

    def raw_sales(self, feeds: Sequence[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Return the raw sales table for each feed."""
        return {feed: self.table(feed.sales_table) for feed in feeds}

    def where_sales(self, condition: Column) -> Inputs:
        """Return these inputs with the sales tables filtered, for example to a range of loads."""

        def open_table(name: str) -> DataFrame:
            return (
                self.table(name).filter(condition)
                if name in SALES_SCHEMAS
                else self.table(name)
            )

        return Inputs(self.spark, open_table)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single raw table."""
    return Inputs.open(spark, data_dir).table(name)


def _read_from_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, using its declared schema if any to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def _read_from_history(warehouse: Warehouse, name: str) -> DataFrame:
    if history_dir := warehouse.history_dir():
        return _read_from_folder(warehouse.spark, history_dir, name)
    return warehouse.spark.createDataFrame([], SCHEMAS[name]).limit(0)


def _read_from_warehouse(warehouse: Warehouse, name: str) -> DataFrame:
    raw_table = warehouse.raw(name)
    if name in SALES_SCHEMAS:
        loaded_dfs = (
            [raw_table.read().drop("file_name", "line_no")]
            if raw_table.exists()
            else []
        )
        return union_by_name([_read_from_history(warehouse, name), *loaded_dfs])
    if name == "raw_stores":
        feeds = [
            feed
            for feed in STORE_LIST_FEEDS
            if warehouse.raw(feed.stores_table).exists()
        ]
        store_lists = [
            to_raw_stores(warehouse.raw(feed.stores_table).read(), feed)
            for feed in feeds
        ]
        is_replaced = col("feed").isin([feed.code for feed in feeds])
        return union_by_name(
            [_read_from_history(warehouse, name).filter(~is_replaced), *store_lists]
        )
    if name in (SALES_LINES, STORE_LINES):
        if (folders := warehouse.landing_folders(name)) or not warehouse.history_dir():
            return number_lines(scan_folders(warehouse.spark, folders, any_ending=True))
    if warehouse.history_dir() and not raw_table.exists():
        return _read_from_history(warehouse, name)
    return raw_table.read()
