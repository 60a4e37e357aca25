"""Arithmetic that handles nulls and division by zero, with or without ANSI mode."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from shelfsignal.functions.text import ColumnLike, as_column


def or_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_add(first: ColumnLike, *others: ColumnLike) -> Column:
    """Add the columns, treating null as 0."""
    return reduce(operator.add, map(or_zero, (first, *others)))


def safe_subtract(first: ColumnLike, *others: ColumnLike) -> Column:
    """Subtract the other columns from the first, treating null as 0."""
    return reduce(operator.sub, map(or_zero, (first, *others)))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the unrounded ratio as a double, or null for a null operand or zero denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = as_column(value)
    return or_zero(F.sum(value if where is None else when(where, value)))
