"""Materialize intermediate results on shared storage so that they survive executor loss.

Scratch data is stored in one directory per application, created under ``spark.checkpoint.dir``
and deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.storage.paths import SharedPath

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_written_folders: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.conf.get("spark.master").startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _application_folders:
        app_dir = SharedPath(spark, checkpoint_dir) / f"shelfsignal-{uuid.uuid4().hex}"
        app_dir.file_system.mkdirs(app_dir.hadoop_path)
        app_dir.file_system.deleteOnExit(app_dir.hadoop_path)
        _application_folders[checkpoint_dir] = app_dir.uri
    return _application_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession) -> SharedPath:
    """Return a unique scratch path on shared storage."""
    parent = _scope_folder.get() or _get_application_folder(spark)
    return SharedPath(spark, parent) / uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not accumulate it."""
    scope_dir = new_scratch_path(spark)
    token = _scope_folder.set(scope_dir.uri)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.file_system.delete(scope_dir.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return a scan of the written files.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size.
    """
    return _write(rows, new_scratch_path(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write(compute(), output_path)


def delete_materialized(rows: DataFrame) -> None:
    """Delete the files backing a result of ``materialize``. No-op for any other DataFrame."""
    if path := _written_folders.pop(rows, None):
        path.file_system.delete(path.hadoop_path, True)


def _write(rows: DataFrame, path: SharedPath) -> DataFrame:
    rows.write.parquet(path.uri)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path.uri)
    _written_folders[materialized_df] = path
    return materialized_df
