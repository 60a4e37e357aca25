"""Parse numbered store list lines into tables whose schemas come from the file headers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    bool_and,
    col,
    count,
    expr,
    inline,
    is_valid_utf8,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from shelfsignal.feeds import STORE_LIST_FEEDS, Feed
from shelfsignal.functions.cells import split_csv_line
from shelfsignal.functions.text import empty_to_null, sql_name
from shelfsignal.functions.timestamps import timestamp_or_now
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.reshape import align_to_schema
from shelfsignal.sources.lines import CSV_SUFFIX, FILE_KEY
from shelfsignal.sources.schemas import STORES_SCHEMA

STATUS_OK = "ok"
_METADATA_COLUMNS = ("file_name", "line_no", "loaded_at", "retail_group")


def _is_content() -> Column:
    """Return a predicate that matches header and data lines, but not preamble or empty lines."""
    preamble_cases = " ".join(
        f"WHEN '{feed.code}' THEN {feed.store_list.preamble_lines}"
        for feed in STORE_LIST_FEEDS
    )
    return expr(f"line_no > CASE feed {preamble_cases} ELSE 0 END AND line_text <> ''")


def _trim_fields(fields: Column | str) -> Column:
    return transform(fields, lambda field: trim(field))


def inspect_store_files(lines: DataFrame) -> DataFrame:
    """Return each file's validation ``status`` and ``header``, plus ``data_lines`` if it is valid.

    A file is skipped as ``not_csv``, ``not_utf8``, ``no_header``, ``bad_header`` (an empty or
    duplicate name) or ``ragged`` (a line with more fields than the header).
    """
    content_line = when(_is_content(), struct("line_no", "line_text"))
    file_stats = lines.groupBy(*FILE_KEY).agg(
        _trim_fields(split_csv_line(F.min(content_line)["line_text"])).alias("header"),
        F.max(array_size(split_csv_line(content_line["line_text"]))).alias("widest"),
        (count(content_line) - 1).alias("data_lines"),
        bool_and(is_valid_utf8("line_text")).alias("is_utf8"),
    )
    valid_names = array_remove(array_distinct("header"), "")
    status = (
        when(~col("file_name").endswith(CSV_SUFFIX), "not_csv")
        .when(~col("is_utf8"), "not_utf8")
        .when(col("header").isNull(), "no_header")
        .when(size(valid_names) < size("header"), "bad_header")
        .when(col("widest") > size("header"), "ragged")
        .otherwise(STATUS_OK)
    )
    data_lines = when(col("status") == STATUS_OK, col("data_lines")).alias("data_lines")
    return file_stats.withColumn("status", status).select(
        *FILE_KEY, "status", data_lines, "header"
    )


def parse_store_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each data line of the valid files into a ``record`` map of header names to values.

    Repeated header rows within a file are dropped.
    """
    headers = files.filter(col("status") == STATUS_OK).select(*FILE_KEY, "header")
    entries = zip_with("header", "cells", lambda name, value: struct(name, value))
    return (
        lines.filter(_is_content())
        .join(broadcast_if_small(headers), list(FILE_KEY))
        .withColumn("cells", split_csv_line("line_text"))
        .filter(_trim_fields("cells") != col("header"))
        .select(*FILE_KEY, "line_no", map_from_entries(entries).alias("record"))
    )


def wide_store_table(
    records: DataFrame,
    feed: Feed,
    names: Sequence[str],
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Expand a feed's records into one string column per header name, regardless of field order.

    Spark column names are case-insensitive but headers are not, so colliding names get underscores
    appended. Use ``header_columns`` to look up a column by its original header name.
    """
    used_names, columns = set(_METADATA_COLUMNS), []
    for header in names:
        column_name = header
        while column_name.lower() in used_names:
            column_name += "_"
        used_names.add(column_name.lower())
        value = empty_to_null(try_element_at("record", lit(header)))
        columns.append(value.alias(column_name, metadata={"header": header}))
    return records.filter(col("feed") == feed.code).select(
        *columns,
        "file_name",
        "line_no",
        timestamp_or_now(loaded_at).alias("loaded_at"),
        lit(feed.retail_group).alias("retail_group"),
    )


def header_columns(wide_df: DataFrame) -> dict[str, Column]:
    """Return the columns of a wide store table, keyed by original header name."""
    fields = (field for field in wide_df.schema if "header" in field.metadata)
    return {field.metadata["header"]: col(sql_name(field.name)) for field in fields}


def to_raw_stores(wide_df: DataFrame, feed: Feed) -> DataFrame:
    """Conform a feed's wide store table to the ``raw_stores`` schema shared by all feeds."""
    source_columns = header_columns(wide_df)
    header_mapping = feed.store_list.headers
    columns = [
        source_columns[header].alias(name)
        for header, name in header_mapping.items()
        if header in source_columns
    ]
    renamed_df = wide_df.select(
        lit(feed.code).alias("feed"), *columns, "loaded_at", "retail_group"
    )
    return align_to_schema(renamed_df, StructType.fromDDL(STORES_SCHEMA))


def unpivot_stores(wide_df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot a wide store table to one row per line and header name, so feeds can be unioned."""
    entries = (
        struct(lit(name).alias("column_name"), column.alias("cell_value"))
        for name, column in header_columns(wide_df).items()
    )
    id_columns = (lit(feed.code).alias("feed"), "file_name", "line_no")
    return wide_df.select(*id_columns, inline(array(*entries)))
