"""Sales reports by fiscal period and by period relative to today."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    expr,
    inline,
    lit,
    month,
    struct,
)

from shelfsignal.functions import dates
from shelfsignal.functions.arithmetic import total
from shelfsignal.operators.joins import broadcast_if_small


def _sales_aggregates() -> list[Column]:
    return [total(name).alias(name) for name in ("dollar_sales", "unit_sales")]


def _join_fiscal_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each row to the fiscal week containing its date, dropping rows outside the calendar."""
    days = calendar.drop("week_end_date").withColumnRenamed("date_day", "week_end_date")
    return sales.join(broadcast_if_small(days), "week_end_date")


def sales_by_fiscal_week(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum dollars and units per retailer and week of a calendar from ``build_fiscal_calendar``."""
    week_columns = (
        "fiscal_year_number",
        "fiscal_week_of_year",
        "fiscal_year_start_date",
        "fiscal_year_end_date",
        "week_start_date",
    )
    return (
        _join_fiscal_calendar(sales, calendar)
        .groupBy("retail_group", *week_columns)
        .agg(*_sales_aggregates())
    )


def sales_by_fiscal_period(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate dollars, units and weeks sold per retailer, UPC and 4-5-4 period."""
    period_columns = (
        "fiscal_year_number",
        "fiscal_period_number",
        "fiscal_quarter_number",
        "fiscal_period_of_quarter",
    )
    # Count distinct weeks with a bitmask to avoid the second shuffle that count_distinct needs.
    weeks_sold = expr(
        "bigint(bit_count(bit_or(shiftleft(1, int(fiscal_week_of_period)))))"
    )
    grouped = _join_fiscal_calendar(sales, calendar).groupBy(
        "retail_group", "upc_no", *period_columns
    )
    return grouped.agg(weeks_sold.alias("weeks_sold"), *_sales_aggregates())


def sales_by_relative_period(
    sales: DataFrame, today: Column, offsets: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Sum each retailer's sales for periods offset from ``today``, such as ``{"week": [-1, 0]}``.

    Periods may overlap, so sales are pre-aggregated by date before being exploded into periods.
    """
    period_specs = [(unit, offset) for unit in offsets for offset in offsets[unit]]
    starts = [dates.period_start(today, *spec) for spec in period_specs]
    ends = [dates.period_end(today, *spec) for spec in period_specs]
    periods = array(
        *(
            struct(lit(unit), lit(offset), start, end)
            for (unit, offset), start, end in zip(
                period_specs, starts, ends, strict=True
            )
        )
    )
    week_end = col("week_end_date")
    return (
        sales.filter(
            week_end.between(array_min(array(*starts)), array_max(array(*ends)))
        )
        .groupBy("retail_group", week_end)
        .agg(count("*").alias("row_count"), F.sum("dollar_sales").alias("dollar_sales"))
        .select(
            "*",
            inline(periods).alias(
                "period_unit", "offset", "period_start", "period_end"
            ),
        )
        .filter(week_end.between(col("period_start"), col("period_end")))
        .groupBy(
            "retail_group",
            "period_unit",
            col("offset").cast("long").alias("period_offset"),
            "period_start",
            dates.month_name("period_start", short=True).alias("month_name"),
            month("period_start").cast("long").alias("month_number"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            total("dollar_sales").alias("dollar_sales"),
        )
    )
