"""Read source files as numbered lines: ``feed``, ``file_name``, ``line_no``, ``line_text``.

Files arrive in ``<landing>/<feed code>/``. Any file ending in ``.csv`` is considered ready to load,
so in-progress uploads must use a different extension.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.session import using_settings
from shelfsignal.storage.paths import SharedPath
from shelfsignal.storage.scratch import materialize

FILE_KEY = ("feed", "file_name")
CSV_SUFFIX = ".csv"
SALES_LINES = "sales_file_lines"
STORE_LINES = "store_file_lines"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def is_csv(file: SharedPath) -> bool:
    """Return whether a file has the ``.csv`` extension that marks it as ready to load."""
    return file.name.endswith(CSV_SUFFIX)


def is_hidden(file: SharedPath) -> bool:
    """Return whether Spark's file sources skip a file, even when given its explicit path."""
    return file.name.startswith(("_", "."))


def scan_csv_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read lines from the non-hidden CSV files in feed folders."""
    return _with_split_metadata(
        reader.text(paths, pathGlobFilter=f"[!_.]*{CSV_SUFFIX}")
    )


def scan_files(spark: SparkSession, files: Sequence[SharedPath]) -> DataFrame:
    """Read lines from the given files, regardless of their names.

    The reader uses its own Hadoop ViewFs mount table, which links each file under its hex-encoded
    name. Executors can then read the files in place, without copying or renaming them.
    """
    mount_table = f"files-{uuid.uuid4().hex}"
    links = {f"/{file.parent.name}/{file.name.encode().hex()}": file for file in files}
    reader = spark.read.option("fs.viewfs.enable.inner.cache", False)
    for link, file in links.items():
        target_uri = file.absolute().hadoop_path.toUri().toString()
        reader = reader.option(
            f"fs.viewfs.mounttable.{mount_table}.link.{link}", target_uri
        )
    return _with_split_metadata(
        reader.text([f"viewfs://{mount_table}{link}" for link in links])
    )


def scan_folders(
    spark: SparkSession, folders: Sequence[SharedPath], any_ending: bool = False
) -> DataFrame:
    """Read lines from all CSV files in feed folders, or from all files if ``any_ending`` is set."""
    files = [file for folder in folders for file in folder.files()]
    extra_files = [
        file for file in files if (is_hidden(file) if is_csv(file) else any_ending)
    ]
    csv_lines = scan_csv_text(spark.read, [folder.uri for folder in folders])
    return csv_lines.union(scan_files(spark, extra_files)) if extra_files else csv_lines


def file_names(spark: SparkSession, files: Sequence[SharedPath]) -> DataFrame:
    """Return the ``feed`` and ``file_name`` of each file, including empty files."""
    files_json = json.dumps(
        [{"feed": file.parent.name, "file_name": file.name} for file in files]
    )
    file_structs = from_json(
        lit(files_json), "array<struct<feed string, file_name string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(file_structs))


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context that keeps file splits stable across scans as the executor count changes."""
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return using_settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions})


def number_lines(raw_lines: DataFrame, copy: bool = True) -> DataFrame:
    """Assign 1-based line numbers within each file, without shuffling the lines.

    Large files are read as multiple splits. Lines get consecutive IDs within each split, and a
    running total of split line counts converts these to line numbers. If the lines are used only
    once, inside ``pin_file_splits``, pass ``copy=False`` to skip writing them to scratch space.
    """
    lines = raw_lines.withColumn("id", monotonically_increasing_id())
    lines = materialize(lines) if copy else lines
    split_key = ["feed", "encoded_name", "piece_start"]
    file_name_sql = (
        f"if(endswith(encoded_name, '{CSV_SUFFIX}'), "
        "url_decode(replace(encoded_name, '+', '%2B')), string(unhex(encoded_name)))"
    )
    running_line_count = F.sum("length").over(
        Window.partitionBy(*split_key[:2]).orderBy("piece_start")
    )
    splits = (
        lines.groupBy(*split_key)
        .agg(F.max("id").alias("last_id"), count("*").alias("length"))
        .withColumns(
            {
                "file_name": expr(file_name_sql),
                "offset": running_line_count - col("last_id"),
            }
        )
    )
    split_check_template = (
        "if(id <= last_id AND id > last_id - length, {}, "
        "raise_error('two scans cut the files differently')) AS {}"
    )
    return lines.join(
        broadcast_if_small(materialize(splits)), split_key, "left"
    ).selectExpr(
        "feed",
        split_check_template.format("file_name", "file_name"),
        split_check_template.format("id + offset", "line_no"),
        "line_text",
    )


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line with its feed, encoded file name and split start offset."""
    return text_df.selectExpr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS feed",
        "_metadata.file_name AS encoded_name",
        "_metadata.file_block_start AS piece_start",
        "value AS line_text",
    )
