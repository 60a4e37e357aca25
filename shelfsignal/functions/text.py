"""String expressions and helpers for quoting SQL identifiers and literals."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, translate

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def sql_name(name: str) -> str:
    """Quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Quote a string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def ascii_upper(text: ColumnLike) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
