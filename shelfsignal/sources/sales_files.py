"""Parse numbered sales file lines into raw sales rows. All parsed values remain strings.

Each line's delimiter and preceding week marker are computed from small summary tables and joined
back, so a whole file is never shuffled into a single task.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    inline,
    last,
    lead,
    lit,
    regexp_extract,
    sequence,
    when,
)

from shelfsignal.feeds import BlockLayout, Feed
from shelfsignal.functions.cells import parse_csv_fields
from shelfsignal.functions.keys import composite_key
from shelfsignal.functions.text import empty_to_null, sql_string_literal
from shelfsignal.functions.timestamps import timestamp_or_now
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.sales import get_dedup_key
from shelfsignal.sources.lines import CSV_SUFFIX, FILE_KEY
from shelfsignal.storage.scratch import materialize

# Candidate delimiters for block reports, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

# Two-digit years at or above this value map to the 1900s.
_CENTURY_PIVOT = "69"
_STORE_NUMBER_PATTERN = "Store ([0-9]+)"
_LINES_PER_CHUNK = 2048


def filter_csv_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Keep lines from the given feeds' CSV files. Drafts and backups use other extensions."""
    feed_codes = [feed.code for feed in feeds]
    return lines.filter(
        col("feed").isin(feed_codes) & col("file_name").endswith(CSV_SUFFIX)
    )


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """Return each file's ``delimiter``, ``line_count`` and ``last_line``.

    The delimiter is the candidate that occurs most often in the first non-empty line.
    """
    # The most frequent candidate is the one whose removal leaves the shortest line.
    length_exprs = (
        f"octet_length(replace(line_text, {sql_string_literal(char)}))"
        for char in DELIMITERS.values()
    )
    lengths_sql = f"array({', '.join(length_exprs)})"
    index_sql = f"array_position({lengths_sql}, array_min({lengths_sql}))"
    delimiter_index = expr(
        f"int(coalesce(min_by({index_sql}, if(line_text = '', NULL, line_no)), 1))"
    )
    return lines.groupBy(*FILE_KEY).agg(
        element_at(lit(list(DELIMITERS)), delimiter_index).alias("delimiter"),
        count("*").alias("line_count"),
        F.max("line_no").alias("last_line"),
    )


def _split_fields(field_names: Sequence[str]) -> Column:
    """Split a line into fields using its file's ``delimiter``."""
    return coalesce(
        *(
            when(
                expr(f"delimiter = '{name}'"),
                parse_csv_fields("line_text", field_names, char),
            )
            for name, char in DELIMITERS.items()
        )
    )


def _marker_date_expr(layout: BlockLayout) -> str:
    """Build SQL that parses the date in ``marker_text``, returning null if it is invalid."""
    pattern = (
        re.escape(layout.marker) + " " + layout.date_separator.join(["([0-9]{2})"] * 3)
    )
    month, day, year = (
        f"regexp_extract(marker_text, {sql_string_literal(pattern)}, {n})"
        for n in (1, 2, 3)
    )
    century = f"if({year} >= '{_CENTURY_PIVOT}', '19', '20')"
    return f"try_cast(concat({century}, {year}, '-', {month}, '-', {day}) AS DATE)"


def _case_by_feed(sql_by_code: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{code}' THEN {sql}" for code, sql in sql_by_code.items()
    )
    return f"CASE feed {branches} END"


def find_blocks(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Split block reports at their markers into line ranges, ``first_line`` to ``last_line``.

    Invalid marker dates are forward-filled from the previous valid marker. Lines before a file's
    first marker form a block with a null ``marker_text`` and week. The window functions process
    one row per marker rather than every line.
    """
    files = materialize(detect_delimiters(lines))
    marker_sql = _case_by_feed(
        {feed.code: sql_string_literal(feed.blocks.marker) for feed in feeds}
    )
    marker_date_sql = _case_by_feed(
        {feed.code: _marker_date_expr(feed.blocks) for feed in feeds}
    )
    markers = (
        lines.filter(f"contains(line_text, {marker_sql})")
        .join(broadcast_if_small(files), list(FILE_KEY))
        .select("*", inline(array(_split_fields(["marker_text"]))))
        .filter(f"contains(marker_text, {marker_sql})")
        .selectExpr(
            *files.columns,
            "line_no AS first_line",
            "marker_text",
            f"{marker_date_sql} AS stated",
        )
    )
    block_starts = markers.unionByName(
        files.withColumn("first_line", lit(0)), allowMissingColumns=True
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("first_line")
    return block_starts.select(
        *FILE_KEY,
        "delimiter",
        "first_line",
        coalesce(lead("first_line").over(file_window) - 1, "last_line").alias(
            "last_line"
        ),
        "marker_text",
        col("stated").isNotNull().alias("is_valid"),
        last("stated", ignorenulls=True).over(file_window).alias("week_end_date"),
    )


def _chunk_id(line_no_col: str) -> Column:
    return expr(f"{line_no_col} DIV {_LINES_PER_CHUNK}")


def build_block_index(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Index the feeds' report blocks, with one row per block and ``chunk`` of lines it overlaps."""
    chunk_ids = sequence(_chunk_id("first_line"), _chunk_id("last_line"))
    blocks = find_blocks(filter_csv_lines(lines, feeds), feeds)
    return materialize(blocks.withColumn("chunk", explode(chunk_ids)))


def join_blocks(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each line of the indexed reports to the block that contains it.

    The range join key includes the line chunk, so even one huge file is distributed across tasks.
    """
    return (
        lines.withColumn("chunk", _chunk_id("line_no"))
        .join(broadcast_if_small(blocks), [*FILE_KEY, "chunk"])
        .filter("line_no >= first_line AND line_no <= last_line")
        .drop("chunk")
    )


def find_invalid_markers(blocks: DataFrame) -> DataFrame:
    """Return markers that have no valid date, with their block's week and last line."""
    is_invalid = expr("marker_text IS NOT NULL AND NOT is_valid")
    return blocks.filter(
        is_invalid & (col("chunk") == _chunk_id("first_line"))
    ).selectExpr(
        *FILE_KEY, "first_line AS line_no", "marker_text", "week_end_date", "last_line"
    )


def build_marker_report(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """List every marker with its resolved week and the number of lines below it in its block."""
    marker_columns = (
        col("first_line").alias("line_no"),
        "marker_text",
        "is_valid",
        "week_end_date",
    )
    return (
        join_blocks(filter_csv_lines(lines, feeds), build_block_index(lines, feeds))
        .filter("marker_text IS NOT NULL")
        .groupBy(*FILE_KEY, *marker_columns)
        .agg((count("*") - 1).alias("lines_below"))
    )


def _sales_line_condition(feed: Feed) -> str:
    """Build the feed's SQL predicate to exclude labels, headers, null keys and all-zero filler."""
    keys = (feed.store_label or feed.store, feed.product, feed.upc)
    conditions = [f"{key} IS NOT NULL" for key in keys]
    if feed.blocks:
        first_column = feed.file_columns[0]
        layout = feed.blocks
        labels = (*layout.label_prefixes, layout.marker)
        conditions += [
            f"NOT startswith({first_column}, {sql_string_literal(label)})"
            for label in labels
        ]
        conditions += [
            f"{first_column} <> {sql_string_literal(header)}"
            for header in layout.header_cells
        ]
    if not feed.keeps_zero_rows:
        conditions.append(f"NOT ({feed.dollars} <=> '0' AND {feed.units} <=> '0')")
    return " AND ".join(conditions)


def _parse_raw_rows(
    lines: DataFrame, feed: Feed, loaded_at: datetime | None
) -> DataFrame:
    field_names = feed.file_columns
    fields = (
        _split_fields(field_names)
        if feed.blocks
        else parse_csv_fields("line_text", field_names)
    )
    # Unpack with a generator (inline) so Spark does not re-parse the line for each filter.
    parsed_df = (
        filter_csv_lines(lines, [feed])
        .select("*", inline(array(fields)))
        .filter(_sales_line_condition(feed))
    )
    if feed.store_label:
        store_number = regexp_extract(feed.store_label, _STORE_NUMBER_PATTERN, 1)
        parsed_df = parsed_df.withColumn(feed.store, empty_to_null(store_number))
    derived_columns = {
        "week_end_date": col("week_end_date").cast("string"),
        "unique_id": composite_key(lit(feed.code), *get_dedup_key(feed)),
        "loaded_at": timestamp_or_now(loaded_at),
        "retail_group": lit(feed.retail_group),
    }
    return parsed_df.withColumns(derived_columns).selectExpr(
        *feed.raw_columns, "file_name", "line_no"
    )


def parse_sales_files(
    lines: DataFrame,
    feeds: Sequence[Feed],
    loaded_at: datetime | None = None,
    blocks: DataFrame | None = None,
) -> dict[Feed, DataFrame]:
    """Parse each feed's raw sales rows, appending the source ``file_name`` and ``line_no``.

    Pass the result of ``build_block_index`` for these lines as ``blocks`` to avoid recomputing it.
    """
    if blocks is None and (block_feeds := [feed for feed in feeds if feed.blocks]):
        blocks = build_block_index(lines, block_feeds)
    block_lines = None if blocks is None else join_blocks(lines, blocks)
    flat_lines = lines.filter("line_no > 1")
    return {
        feed: _parse_raw_rows(
            block_lines if feed.blocks else flat_lines, feed, loaded_at
        )
        for feed in feeds
    }
