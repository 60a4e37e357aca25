"""Extract URL components, ignoring any HTTP(S) scheme. Unlike ``parse_url``, none is required."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    substring_index,
)

from shelfsignal.functions.text import ColumnLike, empty_to_null


def _strip_scheme(url: ColumnLike) -> Column:
    return regexp_replace(url, "https?://", "")


def url_host(url: ColumnLike) -> Column:
    """Extract the host, including the port if present."""
    return regexp_extract(
        replace(_strip_scheme(url), lit("android-app://")), "^[^/?]*", 0
    )


def url_path(url: ColumnLike) -> Column:
    """Extract the path without its leading slash, or an empty string if there is none."""
    return regexp_extract(_strip_scheme(url), "/([^?]*)", 1)


def url_parameter(url: ColumnLike, name: str) -> Column:
    """Extract a query parameter's first value without decoding it; null if missing or empty."""
    after_name = split_part(_strip_scheme(url), lit(f"{name}="), lit(2))
    return empty_to_null(substring_index(after_name, "&", 1))
