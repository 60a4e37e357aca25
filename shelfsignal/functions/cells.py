"""Parse a line of a delimited file into fields.

Fields are not trimmed. A double-quoted field may contain the delimiter, and quotes inside it are
escaped by doubling.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from shelfsignal.functions.text import ColumnLike

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def parse_csv_fields(
    line: ColumnLike, field_names: Sequence[str], delimiter: str = ","
) -> Column:
    """Parse the leading fields into a struct of strings. Empty and missing fields are null."""
    schema = ", ".join(f"{name} STRING" for name in field_names)
    return from_csv(line, schema, {"sep": delimiter, "escape": '"'})


def split_csv_line(line: ColumnLike) -> Column:
    """Split a CSV line into an array of fields, for files with an unknown column count."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return transform(raw_fields, _unquote)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(cell)
