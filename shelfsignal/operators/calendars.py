"""Number and date spines, the retail calendar, the date dimension and fiscal calendars."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    element_at,
    explode,
    expr,
    first,
    floor,
    lead,
    least,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    when,
    year,
)

from shelfsignal.functions import dates
from shelfsignal.functions.arithmetic import or_zero
from shelfsignal.operators.joins import join_null_safe
from shelfsignal.storage.scratch import materialize

_PERIOD_INTERVALS = {
    "second": "1 SECOND",
    "minute": "1 MINUTE",
    "hour": "1 HOUR",
    "day": "1 DAY",
    "week": "7 DAYS",
    "iso_week": "7 DAYS",
    "business_week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound`` inclusive, as ``generated_number``."""
    if upper_bound < 1:
        raise ValueError("the upper bound must be positive")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def explode_periods(start: Column, end: Column, period: str = "day") -> Column:
    """Return a generator column with one row per period from ``start`` to ``end`` (exclusive)."""
    if period not in _PERIOD_INTERVALS:
        raise ValueError(
            f"period must be one of {tuple(_PERIOD_INTERVALS)}, not {period!r}"
        )
    if period not in dates.PERIODS:
        start = start.cast("timestamp_ntz")
        end = end.cast("timestamp_ntz")
    periods = when(
        start < end, sequence(start, end, expr(f"INTERVAL {_PERIOD_INTERVALS[period]}"))
    )
    return explode(array_remove(periods, end))


def date_spine(
    spark: SparkSession, start: date | Column, end: date | Column, period: str = "day"
) -> DataFrame:
    """Generate one row per period, as ``date_<period>``, excluding ``end``.

    The bounds may be constant expressions: ``shift(today(), "week", -n)`` starts n weeks ago.
    """
    periods = explode_periods(lit(start), lit(end), period).alias(f"date_{period}")
    return spark.range(1, numPartitions=1).select(periods)


def count_rows_by_period(
    df: DataFrame,
    day: Column,
    group_by: Sequence[str],
    start: date,
    end: date,
    period: str = "day",
) -> DataFrame:
    """Compute ``row_count`` per group and period, filling empty periods with 0.

    Periods run from the one containing ``start`` to ``end`` (exclusive). Rows outside the date
    range are not counted, but their group still gets a full date spine.
    """
    period_col = f"date_{period}"
    bucket = when((day >= start) & (day < end), dates.period_start(day, period)).alias(
        period_col
    )
    counts = materialize(
        df.groupBy(*group_by, bucket).agg(count("*").alias("row_count"))
    )
    periods = explode_periods(
        dates.period_start(lit(start), period), lit(end), period
    ).alias(period_col)
    spine = counts.groupBy(*group_by).count().select(*group_by, periods)
    filled = join_null_safe(spine, counts, [*group_by, period_col], "left")
    return filled.withColumn("row_count", or_zero("row_count"))


def fill_weekly_gaps(
    df: DataFrame, series_key: Sequence[str], fill_values: dict[str, object]
) -> DataFrame:
    """Fill in missing weeks between each series' first and last week, numbering weeks from 1.

    ``fill_values`` maps the measures to keep to their default in an added week. Each row generates
    the weeks up to the next row, so no join with a date spine is needed.
    """
    window = Window.partitionBy(*series_key).orderBy("week_end_date")
    gap_end = coalesce(date_sub(lead("week_end_date").over(window), 1), "week_end_date")
    spans = df.withColumns(
        {"_first_week": first("week_end_date").over(window), "_gap_end": gap_end}
    )
    weeks = explode(sequence("week_end_date", "_gap_end", expr("INTERVAL 7 DAYS")))
    is_observed = col("_week") == col("week_end_date")
    return spans.withColumn("_week", weeks).select(
        *series_key,
        col("_week").alias("week_end_date"),
        (floor(datediff("_week", "_first_week") / 7) + 1).alias("week_number"),
        is_observed.alias("is_observed"),
        *(
            when(is_observed, col(name)).otherwise(value).alias(name)
            for name, value in fill_values.items()
        ),
    )


def build_week_lookup(business_weeks: DataFrame) -> DataFrame:
    """Return one ``w_no`` and ``week_index`` per ``week_end_date`` to prevent join fan-out."""
    return business_weeks.groupBy(col("end_week").alias("week_end_date")).agg(
        expr("min(week_no) AS w_no"), expr("min(week_index) AS week_index")
    )


def _select_ints_as_long(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Select the named expressions, casting int columns to long."""
    selected = df.select(*(column.alias(name) for name, column in columns.items()))
    int_cols = [name for name, dtype in selected.dtypes if dtype == "int"]
    return selected.withColumns({name: col(name).cast("long") for name in int_cols})


def build_business_calendar(
    days: DataFrame, weeks: DataFrame, week_rule: str = "containing"
) -> DataFrame:
    """Derive calendar attributes and the Thursday-to-Wednesday business week of each ``date_day``.

    The default is the week containing the day. ``week_rule="signed"`` starts it on the Thursday of
    the day's Sunday-based week, which assigns Sunday through Wednesday to the next business week,
    matching calendars built with a signed remainder. Days outside ``weeks`` get a null week number.
    """
    day = col("date_day")
    week_starts = {
        "containing": dates.period_start(day, "business_week"),
        "signed": date_add(
            dates.period_start(day, "week"), dates.THURSDAY - dates.SUNDAY
        ),
    }
    if week_rule not in week_starts:
        raise ValueError(
            f"week_rule must be one of {tuple(week_starts)}, not {week_rule!r}"
        )
    columns = {
        "date": day,
        "year": year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "weekday": dates.day_of_week(day),
        "quarter": quarter(day),
        "is_weekend": dates.day_of_week(day).isin(dates.SATURDAY, dates.SUNDAY),
        "month_name": dates.month_name(day, short=True),
        "month_year": date_format(day, "MMM/yy"),
        "week_start": week_starts[week_rule],
        "week_end_date": date_add(week_starts[week_rule], 6),
    }
    calendar = _select_ints_as_long(days, columns)
    return calendar.join(weeks, "week_end_date", "left").select(
        *columns, "w_no", "week_index"
    )


def build_date_dimension(days: DataFrame) -> DataFrame:
    """Build the general-purpose date dimension from a ``date_day`` spine.

    Prior-year weeks are based on the date 364 days earlier, which has the same weekday.
    Prior-year months are based on the same date a year earlier.
    """
    day = col("date_day")
    same_date = dates.add_periods(day, "year", -1)
    same_weekday = dates.add_periods(day, "week", -52)

    def period_bounds(
        date_col: Column, period: str, prefix: str = ""
    ) -> dict[str, Column]:
        return {
            f"{prefix}{period}_start_date": dates.period_start(date_col, period),
            f"{prefix}{period}_end_date": dates.period_end(date_col, period),
        }

    columns = {
        "date_day": day,
        "prior_date_day": date_sub(day, 1),
        "next_date_day": date_add(day, 1),
        "prior_year_date_day": same_date,
        "prior_year_over_year_date_day": same_weekday,
        "day_of_week": dates.day_of_week(day),
        "day_of_week_iso": dates.day_of_week(day, iso=True),
        "day_of_week_name": dates.day_name(day),
        "day_of_week_name_short": dates.day_name(day, short=True),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
        **period_bounds(day, "week"),
        **period_bounds(same_weekday, "week", "prior_year_"),
        "week_of_year": dates.week_of_year(day),
        **period_bounds(day, "iso_week"),
        **period_bounds(same_weekday, "iso_week", "prior_year_"),
        "iso_week_of_year": dates.week_of_year(day, iso=True),
        "prior_year_week_of_year": dates.week_of_year(same_weekday),
        "prior_year_iso_week_of_year": dates.week_of_year(same_weekday, iso=True),
        "month_of_year": month(day),
        "month_name": dates.month_name(day),
        "month_name_short": dates.month_name(day, short=True),
        **period_bounds(day, "month"),
        **period_bounds(same_date, "month", "prior_year_"),
        "quarter_of_year": quarter(day),
        **period_bounds(day, "quarter"),
        "year_number": year(day),
        **period_bounds(day, "year"),
    }
    return _select_ints_as_long(days, columns)


@dataclass(frozen=True)
class FiscalYear:
    """A 52/53-week fiscal year that ends nearest to the last day of ``closing_month``.

    The fiscal year number is the calendar year of that month minus ``year_shift``.
    """

    closing_month: int = 1
    first_weekday: int = dates.SUNDAY
    year_shift: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.closing_month <= 12 and 1 <= self.first_weekday <= 7):
            raise ValueError(
                "the closing month runs from 1 to 12 and the weekday from 1 to 7"
            )

    def last_day(self, closing_year: Column) -> Column:
        """Return the week-ending date within three days of the closing month's last day."""
        month_end = F.last_day(make_date(closing_year, lit(self.closing_month), lit(1)))
        return date_sub(dates.week_start(date_add(month_end, 4), self.first_weekday), 1)


def build_fiscal_calendar(
    spark: SparkSession,
    first_year: int,
    last_year: int,
    fiscal: FiscalYear = FiscalYear(),
) -> DataFrame:
    """Build one row per ``date_day`` in the given fiscal years, with its week, period and quarter.

    Quarters have 13 weeks in a 4-5-4 pattern. Week 53 is added to the last period.
    """
    closing_year = col("id").cast("int") + fiscal.year_shift
    first_day = col("fiscal_year_start_date")
    last_day = col("fiscal_year_end_date")
    years = spark.range(first_year, last_year + 1, numPartitions=1).select(
        col("id").alias("fiscal_year_number"),
        date_add(fiscal.last_day(closing_year - 1), 1).alias("fiscal_year_start_date"),
        fiscal.last_day(closing_year).alias("fiscal_year_end_date"),
    )
    days = years.select(explode(sequence(first_day, last_day)).alias("date_day"), "*")

    week_start = dates.week_start("date_day", fiscal.first_weekday)
    elapsed_weeks = floor(datediff("date_day", first_day) / 7)
    elapsed_quarters = least(floor(elapsed_weeks / 13), lit(3))
    week_of_quarter = elapsed_weeks - 13 * elapsed_quarters + 1
    period = when(week_of_quarter <= 4, 1).when(week_of_quarter <= 9, 2).otherwise(3)
    return days.withColumns(
        {
            "week_start_date": week_start,
            "week_end_date": date_add(week_start, 6),
            "fiscal_week_of_year": elapsed_weeks + 1,
            "fiscal_week_of_period": week_of_quarter
            - element_at(lit([0, 4, 9]), period),
            "fiscal_period_number": 3 * elapsed_quarters + period,
            "fiscal_quarter_number": elapsed_quarters + 1,
            "fiscal_period_of_quarter": period.cast("long"),
        }
    )
