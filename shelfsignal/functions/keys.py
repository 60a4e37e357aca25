"""Composite and surrogate key expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5

from shelfsignal.functions.text import ColumnLike, as_column


def composite_key(first: ColumnLike, *others: ColumnLike) -> Column:
    """Concatenate fields with ``|``. Null if any field is null, to avoid partial keys."""
    return concat(first, *(part for field in others for part in (lit("|"), field)))


def surrogate_key(
    fields: Sequence[ColumnLike], null_sentinel: str = "_null_"
) -> Column:
    """Return the MD5 of the ``-``-joined fields, using ``null_sentinel`` for nulls. Never null."""
    parts = [
        coalesce(as_column(field).cast("string"), lit(null_sentinel))
        for field in fields
    ]
    return md5(concat_ws("-", *parts))
