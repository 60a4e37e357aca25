"""Load delivered files into the raw layer of a warehouse."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shelfsignal.feeds import FEEDS, STORE_LIST_FEEDS, Feed
from shelfsignal.functions.timestamps import timestamp_or_now
from shelfsignal.operators.reshape import union_by_name
from shelfsignal.operators.stores import changed_banners, stage_stores
from shelfsignal.plans.catalog import keeping_catalog
from shelfsignal.session import run_concurrently
from shelfsignal.sources.inputs import Inputs
from shelfsignal.sources.lines import (
    CSV_SUFFIX,
    FILE_KEY,
    SALES_LINES,
    STORE_LINES,
    file_names,
    is_csv,
    number_lines,
    scan_files,
    scan_folders,
    pin_file_splits,
)
from shelfsignal.sources.lookups import read_lookup_csv
from shelfsignal.sources.sales_files import (
    find_invalid_markers,
    build_block_index,
    parse_sales_files,
)
from shelfsignal.sources.schemas import LOOKUP_SCHEMAS
from shelfsignal.sources.store_files import (
    STATUS_OK,
    to_raw_stores,
    inspect_store_files,
    parse_store_records,
    wide_store_table,
)
from shelfsignal.storage.paths import SharedPath
from shelfsignal.storage.scratch import materialize, scratch_scope
from shelfsignal.storage.table import StagedVersion, Layout, Table, publish
from shelfsignal.storage.warehouse import Warehouse

DELIVERY_LAYOUT = Layout(
    partition_by="delivery", partition_value="concat(feed, ' ', file_name)"
)


class NoUsableFileError(FileNotFoundError):
    """Raised when a feed's folder contains no loadable files."""


def _resolve_feed_folders(
    warehouse: Warehouse, landing_dir: str, feeds: Sequence[Feed], kind: str
) -> dict[Feed, SharedPath]:
    """Return each feed's folder and register it for audits. Each must contain a CSV file."""
    folders = {
        feed: SharedPath(warehouse.spark, landing_dir) / feed.code for feed in feeds
    }
    for folder in folders.values():
        if not any(map(is_csv, folder.files())):
            raise NoUsableFileError(f"{folder.uri} holds no {CSV_SUFFIX} file")
        warehouse.note_landing(kind, folder)
    return folders


def ingest_sales_lines(
    warehouse: Warehouse,
    lines_df: DataFrame,
    feeds: Sequence[Feed],
    loaded_at: datetime | None,
    write_fn: Callable[[Table, DataFrame], None],
) -> None:
    """Parse sales files and write to the raw tables and ``bad_week_markers`` using ``write_fn``."""
    blocks_df, outputs = None, {}
    if block_feeds := [feed for feed in feeds if feed.blocks]:
        blocks_df = build_block_index(lines_df, block_feeds)
        invalid_markers_df = find_invalid_markers(blocks_df).withColumn(
            "loaded_at", timestamp_or_now(loaded_at)
        )
        outputs[warehouse.audit("bad_week_markers", DELIVERY_LAYOUT)] = (
            invalid_markers_df
        )
    for feed, sales_df in parse_sales_files(
        lines_df, feeds, loaded_at, blocks_df
    ).items():
        outputs[warehouse.raw_sales(feed)] = sales_df
    run_concurrently(
        warehouse.spark, (partial(write_fn, *output) for output in outputs.items())
    )


def load_sales(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    loaded_at: datetime | None = None,
) -> None:
    """Append every CSV file in the feeds' folders to their raw sales tables.

    Not idempotent: reloading a folder duplicates its rows. ``streaming.ingest`` loads each file
    only once.
    """
    spark = warehouse.spark
    folders = _resolve_feed_folders(warehouse, landing_dir, feeds, SALES_LINES)

    # Materialize block reports because they are read several times. Parse flat files in place.
    def load_feed_group(group: Sequence[Feed]) -> None:
        scanned_df = scan_folders(spark, [folders[feed] for feed in group])
        lines_df = number_lines(scanned_df, copy=any(feed.blocks for feed in group))
        ingest_sales_lines(warehouse, lines_df, group, loaded_at, Table.append)

    feed_groups = [
        [feed for feed in feeds if feed.blocks],
        *([f] for f in feeds if not f.blocks),
    ]
    with scratch_scope(spark), pin_file_splits(spark):
        run_concurrently(
            spark, (partial(load_feed_group, group) for group in feed_groups if group)
        )


def validate_store_files(
    warehouse: Warehouse, lines_df: DataFrame, unreadable: Sequence[SharedPath] = ()
) -> DataFrame:
    """Validate store list files and record rejected files in ``store_file_rejects``."""
    files_df = materialize(inspect_store_files(lines_df))
    invalid_df = files_df.filter(col("status") != STATUS_OK).selectExpr(
        *FILE_KEY, "status AS reason"
    )
    unreadable_df = file_names(warehouse.spark, unreadable).withColumn(
        "reason", lit("unreadable")
    )
    warehouse.audit("store_file_rejects").overwrite(invalid_df.union(unreadable_df))
    return files_df


def load_stores(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Sequence[Feed] = STORE_LIST_FEEDS,
    loaded_at: datetime | None = None,
) -> None:
    """Atomically replace the feeds' raw store tables with the valid files in their folders.

    If any feed has no valid file, nothing is replaced. Banners that gain or lose a store are
    recorded so that ``build.reload_stores`` can restate them.
    """
    spark = warehouse.spark
    folders = _resolve_feed_folders(warehouse, landing_dir, feeds, STORE_LINES)
    with keeping_catalog(warehouse), scratch_scope(spark):
        lines_df, unreadable = _scan_readable_files(spark, list(folders.values()))
        files_df = validate_store_files(warehouse, lines_df, unreadable)
        headers = _collect_header_names(files_df)
        if missing_feeds := [feed.code for feed in feeds if feed.code not in headers]:
            raise NoUsableFileError(
                f"no usable store list for {missing_feeds}; see store_file_rejects"
            )
        records_df = materialize(parse_store_records(lines_df, files_df))

        def stage_store_table(feed: Feed) -> StagedVersion:
            wide_df = wide_store_table(records_df, feed, headers[feed.code], loaded_at)
            return warehouse.raw(feed.stores_table).draft(wide_df)

        staged_versions = run_concurrently(
            spark, (partial(stage_store_table, feed) for feed in feeds)
        )
        _record_changed_banners(
            warehouse, dict(zip(feeds, staged_versions, strict=True))
        )
        publish(*staged_versions)


def _scan_readable_files(
    spark: SparkSession, folders: Sequence[SharedPath]
) -> tuple[DataFrame, list[SharedPath]]:
    """Return the lines of all fully readable CSV files and the paths of unreadable CSV entries.

    All entries except the unreadable ones get a placeholder line 0, so empty files are reported.
    """

    def try_read_lines(files: Sequence[SharedPath]) -> DataFrame | None:
        try:
            return number_lines(scan_files(spark, files))
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            return None

    readable = [file for folder in folders for file in folder.files() if is_csv(file)]
    if (lines_df := try_read_lines(readable)) is None:
        readable = [file for file in readable if try_read_lines([file]) is not None]
        lines_df = number_lines(scan_files(spark, readable))
    entries = [folder / name for folder in folders for name in folder.names()]
    unreadable = [entry for entry in entries if is_csv(entry) and entry not in readable]
    entries_df = file_names(
        spark, [entry for entry in entries if entry not in unreadable]
    )
    return lines_df.union(entries_df.selectExpr(*FILE_KEY, "0L", "''")), unreadable


def _record_changed_banners(
    warehouse: Warehouse, staged_versions: Mapping[Feed, StagedVersion]
) -> None:
    store_lists = {
        feed: version.read()
        for feed, version in staged_versions.items()
        if feed.store_list
    }
    old_df = Inputs.of(warehouse).table("raw_stores")
    unchanged_df = old_df.filter(~col("feed").isin([feed.code for feed in store_lists]))
    new_df = union_by_name(
        [
            unchanged_df,
            *(to_raw_stores(wide_df, feed) for feed, wide_df in store_lists.items()),
        ]
    )
    warehouse.changed_banners().append(
        changed_banners(stage_stores(old_df), stage_stores(new_df))
    )


def _collect_header_names(files_df: DataFrame) -> dict[str, list[str]]:
    """Return the column names in each feed's valid files, in order of first appearance."""
    first_seen_df = (
        files_df.filter(col("status") == STATUS_OK)
        .selectExpr(*FILE_KEY, "posexplode(header) AS (place, name)")
        .groupBy("feed", "name")
        .agg(expr("min(struct(file_name, place, name)) AS seen"))
    )
    ordered_names = expr("sort_array(collect_list(seen)).name")
    return dict(first_seen_df.groupBy("feed").agg(ordered_names).collect())


def load_lookups(warehouse: Warehouse, paths: Mapping[str, str]) -> None:
    """Atomically replace lookup tables from CSV files. ``paths`` maps table names to files."""
    spark = warehouse.spark

    def stage_lookup_table(name: str) -> StagedVersion:
        return warehouse.raw(name).draft(
            read_lookup_csv(spark, paths[name], LOOKUP_SCHEMAS[name])
        )

    with keeping_catalog(warehouse):
        publish(
            *run_concurrently(
                spark, (partial(stage_lookup_table, name) for name in paths)
            )
        )
