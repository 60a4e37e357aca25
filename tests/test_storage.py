"""Tests for table storage and scratch space, including recovery from interrupted writes."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfsignal.operators.joins import join_null_safe
from shelfsignal.session import run_concurrently
from shelfsignal.storage.paths import SharedPath
from shelfsignal.storage.scratch import (
    delete_materialized,
    materialize,
    materialize_result,
    scratch_scope,
    get_checkpoint_folder,
)
from shelfsignal.storage.table import DuplicateKeyError, Layout, Table, publish
from tests.helpers import to_multiset, list_data_files, frame

SCHEMA = "week STRING, item STRING, price BIGINT"
STORED_ROWS = [
    ("01", "a", 1),
    ("02", "a", 2),
    ("02", None, 3),
    (None, "a", 4),
    (None, "b", 5),
]


@pytest.fixture
def absent(spark, tmp_path):
    layout = Layout(key=("week", "item"), partition_by="week", cluster_by=("item",))
    return Table(SharedPath(spark, str(tmp_path / "prices")), layout)


@pytest.fixture
def table(spark, absent):
    absent.overwrite(frame(spark, SCHEMA, STORED_ROWS))
    return absent


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(spark, table):
    unaffected_files = {
        name
        for name in list_data_files(table.folder.uri)
        if name.startswith("week=01/")
    }
    batch = [("02", None, 30), (None, "a", None), ("03", "a", 6)]
    for _ in range(2):
        table.upsert(frame(spark, SCHEMA, batch))
        assert to_multiset(table.read()) == Counter(
            [*STORED_ROWS[:2], STORED_ROWS[4], *batch]
        )
    assert unaffected_files and unaffected_files <= list_data_files(table.folder.uri)
    assert not list(Path(table.folder.uri, "_merges").iterdir())


def test_upsert_creates_missing_table_from_empty_batch(spark, absent):
    absent.upsert(frame(spark, SCHEMA, []))
    assert absent.read().dtypes == frame(spark, SCHEMA, []).dtypes
    absent.upsert(frame(spark, SCHEMA, STORED_ROWS))
    assert to_multiset(absent.read()) == Counter(STORED_ROWS)


def test_upsert_rejects_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError):
        table.upsert(frame(spark, SCHEMA, [("01", None, 7), ("01", None, 8)]))
    table.recover()
    assert to_multiset(table.read()) == Counter(STORED_ROWS)


def test_dropped_column_values_are_permanently_removed_from_files(spark, table):
    table.upsert(
        frame(spark, "week STRING, item STRING, note STRING", [("01", "a", "new")])
    )
    on_disk_df = spark.read.parquet(table.folder.uri, mergeSchema=True)
    assert set(on_disk_df.columns) == {"week", "item", "note"}
    assert to_multiset(table.read(), "note") == Counter({("new",): 1, (None,): 4})
    table.upsert(frame(spark, SCHEMA, [("01", "a", 9)]))
    assert to_multiset(table.read(), "price") == Counter({(9,): 1, (None,): 4})


def test_upsert_recovers_from_partial_partition_overwrite(spark, table, monkeypatch):
    overwrite_partitions = Table._overwrite_partitions

    def partially_write_and_fail(self, df):
        overwrite_partitions(self, df.filter("price = 20"))
        raise OSError("stopped")

    batch = frame(spark, SCHEMA, [("02", "a", 20), ("03", "a", 6)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_overwrite_partitions", partially_write_and_fail)
        table.upsert(batch)
    assert ("02", None, 3) not in to_multiset(table.read())

    table.upsert(batch)
    table.upsert(frame(spark, SCHEMA, [("03", "a", 60)]))
    table.recover()
    assert to_multiset(table.read(), "price") == Counter(
        (price,) for price in (1, 20, 3, 4, 5, 60)
    )


def test_append_keeps_duplicates_and_rejects_schema_mismatch(spark, absent):
    for _ in range(2):
        absent.append(frame(spark, SCHEMA, STORED_ROWS))
    assert to_multiset(absent.read()) == Counter(STORED_ROWS * 2)
    with pytest.raises(ValueError, match="differ"):
        absent.append(frame(spark, SCHEMA, STORED_ROWS).drop("price"))


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(frame(spark, SCHEMA, STORED_ROWS[:1]))
    assert to_multiset(table.read()) == Counter(STORED_ROWS[:1])


def test_failed_overwrite_preserves_existing_rows(spark, table):
    with pytest.raises(PySparkException, match="task failed"):
        table.overwrite(
            table.read().filter("assert_true(price < 5, 'task failed') IS NULL")
        )
    assert to_multiset(table.read()) == Counter(STORED_ROWS)
    snapshot_df = table.read()
    table.overwrite(table.read().filter("price = 1"))
    assert (to_multiset(table.read()), to_multiset(snapshot_df)) == (
        Counter(STORED_ROWS[:1]),
        Counter(STORED_ROWS),
    )


@pytest.mark.parametrize(("files", "count"), [(1, 1), (2, 1), (3, 2), (4, 2)])
def test_tables_are_published_atomically(spark, warehouse, monkeypatch, files, count):
    tables = [warehouse.raw("a"), warehouse.raw("b")]
    write_text, writes = SharedPath.write_text, []
    publish(*(table.draft(spark.range(1)) for table in tables))
    drafts = [table.draft(spark.range(2)) for table in tables]

    def write_and_fail(path, text=""):
        writes.append(write_text(path, text))
        if len(writes) == files:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedPath, "write_text", write_and_fail)
        publish(*drafts)
    assert [table.read().count() for table in tables] == [count, count]
    publish(*(table.draft(spark.range(3)) for table in tables))
    assert [table.read().count() for table in tables] == [3, 3]


def test_upsert_deletes_keys_and_entire_partitions(spark, table):
    table.upsert(frame(spark, SCHEMA, [("a b/50%", "a", 6)]))
    deletes_df = frame(
        spark, SCHEMA, [STORED_ROWS[0], *STORED_ROWS[2:], ("a b/50%", "a", 6)]
    )
    for _ in range(2):
        table.upsert(frame(spark, SCHEMA, [("03", "a", 7)]), deletes_df)
        assert to_multiset(table.read()) == Counter([STORED_ROWS[1], ("03", "a", 7)])


def test_overwrite_rejects_non_table_directory(spark, absent):
    (absent.path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        absent.overwrite(frame(spark, SCHEMA, STORED_ROWS))
    assert (absent.path / "notes.txt").read_text() == "keep me"


def test_files_are_sorted_and_clustered_files_have_disjoint_ranges(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS item", "7 AS batch"
    )
    items = {}
    for option in ("cluster_by", "sort_by"):
        layout = Layout(partition_by="batch", **{option: ("item",)})
        table = Table(SharedPath(spark, str(tmp_path / option)), layout)
        table.replace_partitions(df)
        files = Path(table.folder.uri).glob("batch=7/*.parquet")
        items[option] = sorted(
            pq.read_table(file)["item"].to_pylist() for file in files
        )
        assert len(items[option]) > 1 and all(
            values == sorted(values) for values in items[option]
        )
    assert all(first[-1] < second[0] for first, second in pairwise(items["cluster_by"]))


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_materialize_result_removes_intermediates_and_keeps_result_until_deleted(spark):
    files = []

    def record_input_file(df):
        files.append(Path(urlparse(df.inputFiles()[0]).path))
        return df

    result = record_input_file(
        materialize_result(
            spark, lambda: record_input_file(materialize(spark.range(3)))
        )
    )
    delete_materialized(result.select("id"))
    assert [file.exists() for file in files] == [False, True] and result.count() == 3
    delete_materialized(result)
    assert not files[1].exists()


def test_checkpoint_folder_falls_back_to_local_disk_only_in_local_mode():
    def make_session(master, checkpoint_dir=None):
        settings = {"spark.master": master, "spark.checkpoint.dir": checkpoint_dir}
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_checkpoint_folder(make_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert get_checkpoint_folder(make_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_session("yarn"))


def test_upsert_with_schema_change_joins_only_affected_partitions(
    spark, table, monkeypatch
):
    joined_weeks = Counter()

    def record_and_join(existing_df, *args):
        joined_weeks.update(to_multiset(existing_df, "week"))
        return join_null_safe(existing_df, *args)

    monkeypatch.setattr("shelfsignal.storage.table.join_null_safe", record_and_join)
    table.upsert(
        frame(spark, "week STRING, item STRING, note STRING", [("01", "a", "new")])
    )
    assert joined_weeks == {("01",): 1}
    assert to_multiset(table.read(), "week", "item") == Counter(
        row[:2] for row in STORED_ROWS
    )


def test_hash_collision_is_not_treated_as_duplicate_key(spark, absent):
    # Spark's hash functions skip nulls, so these two distinct keys collide.
    batch = [("a", None, 1), (None, "a", 2)]
    absent.upsert(frame(spark, SCHEMA, batch))
    assert to_multiset(absent.read()) == Counter(batch)


def test_partition_discovery_uses_one_task_per_core(spark, absent, configure):
    context = spark.sparkContext
    num_weeks = context.defaultParallelism + 5
    absent.overwrite(
        frame(spark, SCHEMA, [(f"w{week}", "a", week) for week in range(num_weeks)])
    )
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "2"})
    context.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = absent.read()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == num_weeks
    tracker = context.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == context.defaultParallelism
