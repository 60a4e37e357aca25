"""A single-writer Parquet table that supports append, overwrite and upsert.

A table directory has two slots, ``blue`` and ``green``. An overwrite writes to the inactive slot
and then activates it by adding a marker file to ``_versions``, so readers never see a missing or
partially written table. Any Parquet reader can read a slot. ``_schema.json``, stored next to the
data, preserves the column order and types, which partition paths and empty tables do not retain.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from shelfsignal.functions.text import sql_name
from shelfsignal.operators.joins import join_null_safe
from shelfsignal.operators.reshape import align_to_schema
from shelfsignal.session import using_defaults
from shelfsignal.storage.paths import SharedPath

_DEPLOYMENT_SLOTS = ("blue", "green")
_VERSIONS_DIR = "_versions"
_SCHEMA_FILE = "_schema.json"
_MERGES_DIR = "_merges"
_READY_MARKER = "_READY"
_APPLIED_MARKER = "_APPLIED"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, making the upsert ambiguous."""


@dataclass(frozen=True)
class Layout:
    """A table's key, partitioning and file layout.

    ``partition_by`` is the partition column. If ``partition_value``, a SQL expression over the
    other columns, is set, the table computes the partition column and hides it from readers.

    ``sort_by`` rebalances by partition and sorts each file; large partitions get multiple files.
    ``cluster_by`` also range-partitions the files, at the cost of computing the input twice.

    ``derived`` pairs column names with the SQL expressions that compute them from other columns.
    They are stored normally, but computed after repartitioning to keep them out of the shuffle.

    ``alike_by`` is a column that groups rows with repeated long strings. Each task sorts those rows
    together before the shuffle to improve shuffle compression. ``gather_by``, a SQL expression over
    the partition column, improves it further by giving several partitions the same shuffle key.
    """

    key: tuple[str, ...] = ()
    partition_by: str | None = None
    partition_value: str | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    derived: tuple[tuple[str, str], ...] = ()
    alike_by: str | None = None
    gather_by: str | None = None

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the hidden partition column, if the layout defines one."""
        if not self.partition_value:
            return df
        return df.withColumn(self.partition_by, expr(self.partition_value))

    def visible(self, df: DataFrame) -> DataFrame:
        """Drop the hidden partition column, if the layout defines one."""
        return df.drop(self.partition_by) if self.partition_value else df

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that partitions, clusters and sorts the data according to this layout."""
        partition_cols = [self.partition_by] if self.partition_by else []
        columns = df.columns
        derived_exprs = {
            name: expr(sql) for name, sql in self.derived if name in columns
        }
        if derived_exprs:
            df = df.drop(*derived_exprs)
        if self.alike_by:
            # The optimizer removes a sort before a shuffle unless a nondeterministic filter follows it.
            df = df.sortWithinPartitions(F.hash(self.alike_by))
            df = df.filter(spark_partition_id() >= 0)
        if self.cluster_by:
            df = df.repartitionByRange(*partition_cols, *self.cluster_by)
        elif self.gather_by:
            df = self.visible(df.withColumn("_gathered", expr(self.gather_by)))
            df = self.with_partition(
                df.hint("rebalance", "_gathered").drop("_gathered")
            )
        elif self.sort_by:
            df = df.hint("rebalance", *partition_cols)
        if sort_cols := (*self.cluster_by, *self.sort_by):
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        if derived_exprs:
            df = df.withColumns(derived_exprs).selectExpr(*map(sql_name, columns))
        return df.write.options(**_COMPRESSION_OPTIONS).partitionBy(*partition_cols)


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by its path and layout."""

    path: SharedPath
    layout: Layout = Layout()

    @property
    def folder(self) -> SharedPath:
        """The directory of the active slot."""
        return _slot_path(self.path, self._version())

    def exists(self) -> bool:
        """Return whether the table's first write has completed."""
        return (self.folder / _SCHEMA_FILE).exists()

    def schema(self) -> StructType:
        """Return the stored schema."""
        return _read_schema(self.folder)

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current version of the table, optionally applying a partition filter."""
        df = _read_folder(self.folder)
        return self.layout.visible(
            df if partition_filter is None else df.filter(partition_filter)
        )

    def partitions(self) -> list[str]:
        """Return the partition values as encoded in directory names, sorted lexicographically."""
        prefix = f"{self.layout.partition_by}="
        return [
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a literal filter on the partition values in ``df`` for partition pruning."""
        partition_col = col(self.layout.partition_by).cast("string")
        partitions_df = self.layout.with_partition(df).select(partition_col).distinct()
        values = [value for (value,) in partitions_df.collect()]
        non_null_filter = partition_col.isin(
            [value for value in values if value is not None]
        )
        return (
            non_null_filter | partition_col.isNull()
            if None in values
            else non_null_filter
        )

    def draft(self, df: DataFrame) -> StagedVersion:
        """Stage the next version in the inactive slot. Raise if the path has non-table files."""
        staged = StagedVersion(self, self._version() + 1)
        df = self.layout.with_partition(df)
        allowed_prefixes = ("_", ".", "part-", f"{self.layout.partition_by}=")
        for name in (*self.path.names(), *staged.folder.names()):
            if not name.startswith(allowed_prefixes) and name not in _DEPLOYMENT_SLOTS:
                raise FileExistsError(
                    f"{self.path.uri} is not a table: it holds {name}"
                )
        writer = self.layout.writer(df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(staged.folder.uri)
        _write_schema(staged.folder, df.schema)
        return staged

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. The previous version stays readable until this succeeds."""
        publish(self.draft(df))

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating, creating the table if it does not exist."""
        df = self._with_same_columns(df)
        self.layout.writer(df).mode("append").parquet(self.folder.uri)
        _write_schema(self.folder, df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. This is idempotent."""
        if not self.layout.partition_by:
            raise ValueError("the table has no partitions")
        self._overwrite_partitions(self._with_same_columns(df))

    def upsert(self, batch_df: DataFrame, deletes_df: DataFrame | None = None) -> None:
        """Upsert a batch by key and delete the existing rows whose keys are in ``deletes_df``.

        Key matching is null-safe. Only the affected partitions are rewritten, so the key must
        determine the partition. The table schema evolves to match the batch: on a schema change,
        every partition is rewritten once, with nulls in the new columns of existing rows.

        The merged partitions are fully staged before the table is modified. If the run is
        interrupted while applying them, ``recover`` completes the merge from the staged data.
        """
        if not (self.layout.key and self.layout.partition_by):
            raise ValueError("an upsert needs a key and a partition column")
        self.recover()
        merge_dir = self.folder / _MERGES_DIR / uuid.uuid4().hex
        try:
            self._prepare_merge(
                self.layout.with_partition(batch_df), deletes_df, merge_dir
            )
            self._apply_merge(merge_dir)
        finally:
            if not _is_pending(merge_dir):
                merge_dir.file_system.delete(
                    (merge_dir / _READY_MARKER).hadoop_path, False
                )
                merge_dir.file_system.delete(merge_dir.hadoop_path, True)

    def recover(self) -> None:
        """Complete any merge that an earlier run staged but did not finish applying."""
        merges_root = self.folder / _MERGES_DIR
        for name in merges_root.names():
            if _is_pending(merges_root / name):
                self._apply_merge(merges_root / name)

    def _version(self) -> int:
        """Return the latest version, or the previous one if its release was never committed."""
        versions_dir = self.path / _VERSIONS_DIR
        latest = max(
            (int(name) for name in versions_dir.names() if name.isdigit()), default=0
        )
        release_uri = latest and (versions_dir / str(latest)).read_text()
        is_uncommitted = (
            release_uri and not SharedPath(self.path.spark, release_uri).exists()
        )
        return latest - 1 if is_uncommitted else latest

    def _prepare_merge(
        self, batch_df: DataFrame, deletes_df: DataFrame | None, merge_dir: SharedPath
    ) -> None:
        staging_dir = merge_dir / "rows"
        emptied_partitions = []
        batch_df.write.parquet(staging_dir.uri)
        _write_schema(staging_dir, batch_df.schema)
        keys_df = _read_folder(staging_dir)
        _assert_unique_keys(keys_df.select(*self.layout.key))
        if deletes_df is not None:
            keys_df = keys_df.unionByName(deletes_df, allowMissingColumns=True)
        if self.exists():
            existing_df = _read_folder(self.folder)
            partition_filter = self.partitions_of(keys_df)
            schema_matches = _has_same_columns(existing_df.schema, batch_df.schema)
            if schema_matches:
                existing_df = existing_df.filter(partition_filter)
            aligned_df = align_to_schema(existing_df, batch_df.schema)
            unmatched_df = join_null_safe(
                aligned_df.filter(partition_filter),
                keys_df,
                self.layout.key,
                "left_anti",
            )
            if not schema_matches:
                unmatched_df = unmatched_df.unionByName(
                    aligned_df.filter(~partition_filter.eqNullSafe(True))
                )
            unmatched_df.write.mode("append").parquet(staging_dir.uri)
            if deletes_df is not None:
                emptied_partitions = self._folders_without(
                    existing_df, _read_folder(staging_dir)
                )
        (merge_dir / _READY_MARKER).write_text(json.dumps(emptied_partitions))

    def _folders_without(
        self, existing_df: DataFrame, merged_df: DataFrame
    ) -> list[str]:
        """Return the directory names of partitions in ``existing_df`` but not in ``merged_df``."""
        partition_col = self.layout.partition_by
        files_df = existing_df.select(
            col("_metadata.file_path").alias("_file"), partition_col
        ).distinct()
        dirs_df = files_df.select(expr("split_part(_file, '/', -2)"), partition_col)
        non_empty_df = merged_df.select(partition_col).distinct()
        emptied_df = join_null_safe(
            dirs_df.distinct(), non_empty_df, [partition_col], "left_anti"
        )
        return [unquote(name) for (name,) in emptied_df.drop(partition_col).collect()]

    def _apply_merge(self, merge_dir: SharedPath) -> None:
        merged_df = _read_folder(merge_dir / "rows")
        self._overwrite_partitions(merged_df)
        empty_df = merged_df.drop(self.layout.partition_by).limit(0)
        for name in json.loads((merge_dir / _READY_MARKER).read_text()):
            empty_df.write.mode("overwrite").parquet((self.folder / name).uri)
        (merge_dir / _APPLIED_MARKER).write_text()

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = self.layout.writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.uri)
        _write_schema(self.folder, df.schema)

    def _with_same_columns(self, df: DataFrame) -> DataFrame:
        df = self.layout.with_partition(df)
        if self.exists() and not _has_same_columns(self.schema(), df.schema):
            raise ValueError(
                f"the columns {df.dtypes} differ from those of {self.path.uri}"
            )
        return df


@dataclass(frozen=True)
class StagedVersion:
    """A fully written table version that becomes visible to readers once published."""

    table: Table
    version: int

    @property
    def folder(self) -> SharedPath:
        """The directory of the slot containing this version."""
        return _slot_path(self.table.path, self.version)

    def read(self) -> DataFrame:
        """Read the staged data."""
        return self.table.layout.visible(_read_folder(self.folder))


def publish(*staged_versions: StagedVersion) -> None:
    """Publish the staged versions atomically, so that either all or none become visible.

    With multiple tables, each first gets a version marker that takes effect only once a shared
    release file exists. The markers are then truncated so that no table depends on that file.
    """
    markers = [
        staged.table.path / _VERSIONS_DIR / str(staged.version)
        for staged in staged_versions
    ]
    if len(markers) > 1:
        release_file = (
            staged_versions[0].table.path
            / _VERSIONS_DIR
            / f"release-{uuid.uuid4().hex}"
        ).absolute()
        for marker in markers:
            marker.write_text(release_file.uri)
        release_file.write_text()
    for marker in markers:
        marker.write_text()


def _slot_path(path: SharedPath, version: int) -> SharedPath:
    return path / _DEPLOYMENT_SLOTS[version % len(_DEPLOYMENT_SLOTS)]


def _assert_unique_keys(keys_df: DataFrame) -> None:
    """Raise on duplicate keys. To save memory, full keys are counted only if a hash repeats."""
    hash_counts_df = keys_df.groupBy(xxhash64(*keys_df.columns)).count()
    if hash_counts_df.filter("count > 1").isEmpty():
        return
    key_counts_df = keys_df.groupBy(*keys_df.columns).agg(count("*").alias("copies"))
    if duplicate := key_counts_df.filter("copies > 1").first():
        raise DuplicateKeyError(f"the batch repeats a key: {duplicate.asDict()}")


def _is_pending(merge_dir: SharedPath) -> bool:
    return (merge_dir / _READY_MARKER).exists() and not (
        merge_dir / _APPLIED_MARKER
    ).exists()


def _has_same_columns(left: StructType, right: StructType) -> bool:
    return {field.simpleString() for field in left} == {
        field.simpleString() for field in right
    }


def _read_folder(path: SharedPath) -> DataFrame:
    """Read with the stored schema, listing files with one task per core, not per partition."""
    spark, schema = path.spark, _read_schema(path)
    with using_defaults(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        df = spark.read.schema(schema).parquet(path.uri)
    return df.selectExpr(*map(sql_name, schema.names))


def _read_schema(path: SharedPath) -> StructType:
    if not (path / _SCHEMA_FILE).exists():
        raise FileNotFoundError(f"there is no table at {path.uri}")
    return StructType.fromJson(json.loads((path / _SCHEMA_FILE).read_text()))


def _write_schema(path: SharedPath, schema: StructType) -> None:
    schema_file = path / _SCHEMA_FILE
    schema_json = schema.toNullable().json()
    if not schema_file.exists() or schema_file.read_text() != schema_json:
        schema_file.write_text(schema_json)
