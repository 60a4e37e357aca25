"""Date expressions for calendar period boundaries, date parts and date arithmetic.

Weekdays are numbered from Sunday (1) to Saturday (7). A ``week`` starts on Sunday, an ``iso_week``
on Monday and a ``business_week`` on Thursday.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofweek,
    dayofyear,
    floor,
    lit,
    month,
    pmod,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from shelfsignal.functions.text import ColumnLike, as_column

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)

_FIRST_WEEKDAY = {"week": SUNDAY, "iso_week": MONDAY, "business_week": THURSDAY}
_DAYS_PER_PERIOD = {"day": 1, **dict.fromkeys(_FIRST_WEEKDAY, 7)}
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
PERIODS = (*_DAYS_PER_PERIOD, *_MONTHS_PER_PERIOD)


def _validate_period(period: str) -> None:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")


def day_of_week(date: ColumnLike, iso: bool = False) -> Column:
    """Return the weekday number (1 to 7), starting on Sunday, or on Monday if ``iso`` is set."""
    return weekday(date) + 1 if iso else dayofweek(date)


def day_name(date: ColumnLike, short: bool = False) -> Column:
    """Return the English weekday name, abbreviated to three letters if ``short`` is set."""
    return date_format(date, "EEE" if short else "EEEE")


def month_name(date: ColumnLike, short: bool = False) -> Column:
    """Return the English month name, abbreviated to three letters if ``short`` is set."""
    return date_format(date, "MMM" if short else "MMMM")


def week_of_year(date: ColumnLike, iso: bool = False) -> Column:
    """Return the Sunday-based week number (0 before the first Sunday) or the ISO week number."""
    return (
        weekofyear(date) if iso else floor((dayofyear(date) + 7 - dayofweek(date)) / 7)
    )


def week_start(date: ColumnLike, first_weekday: int) -> Column:
    """Return the latest ``first_weekday`` on or before the date."""
    return date_sub(date, pmod(dayofweek(date) - first_weekday, lit(7)))


def add_periods(date: ColumnLike, period: str, count: int) -> Column:
    """Add ``count`` periods to the date. A negative ``count`` subtracts."""
    _validate_period(period)
    if period in _DAYS_PER_PERIOD:
        return date_add(date, count * _DAYS_PER_PERIOD[period])
    return add_months(date, count * _MONTHS_PER_PERIOD[period])


def period_start(date: ColumnLike, period: str, offset: int = 0) -> Column:
    """Return the first day of the period containing the date, shifted by ``offset`` periods."""
    _validate_period(period)
    if period in _FIRST_WEEKDAY:
        start = week_start(date, _FIRST_WEEKDAY[period])
    else:
        start = (
            trunc(date, period)
            if period in _MONTHS_PER_PERIOD
            else as_column(date).cast("date")
        )
    return add_periods(start, period, offset) if offset else start


def period_end(date: ColumnLike, period: str, offset: int = 0) -> Column:
    """Return the last day of the period containing the date, shifted by ``offset`` periods."""
    return date_sub(period_start(date, period, offset + 1), 1)


def business_week_end_sql(date_sql: str) -> str:
    """Return SQL for the Wednesday that ends the date's business week."""
    return f"next_day(date_sub({date_sql}, 1), 'WED')"


def in_relative_period(
    date: ColumnLike, today: Column, period: str, offset: int
) -> Column:
    """Check whether the date is in the period at ``offset`` from today (-1 days is yesterday).

    With a constant ``today``, Spark folds this to a range predicate and pushes it down to the scan.
    """
    return as_column(date).between(
        period_start(today, period, offset), period_end(today, period, offset)
    )


def periods_between(start: ColumnLike, end: ColumnLike, period: str) -> Column:
    """Count the period boundaries crossed between two dates, not the full periods elapsed."""
    first = period_start(start, period)
    last = period_start(end, period)
    if period in _DAYS_PER_PERIOD:
        return floor(datediff(last, first) / _DAYS_PER_PERIOD[period])
    months = (year(last) - year(first)) * 12 + month(last) - month(first)
    return floor(months / _MONTHS_PER_PERIOD[period])


def weekly_range_window(
    partition_columns: Sequence[str], start: int, end: int
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` weeks after each row's ``week_end_date``.

    Unlike a row-based frame, it covers the same date range even when weeks are missing.
    """
    window = Window.partitionBy(*partition_columns).orderBy(unix_date("week_end_date"))
    return window.rangeBetween(7 * start, 7 * end)
