"""Reports on points of distribution (PODs): distinct store and product pairs with sales."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from shelfsignal.functions.dates import (
    period_start,
    periods_between,
    weekly_range_window,
)
from shelfsignal.operators.joins import broadcast_if_small

# 2**14 registers make a sketch of at most 16 KB with a standard error of 0.8%.
_SKETCH_BITS = 14


def count_monthly_distribution(sales: DataFrame) -> DataFrame:
    """Compute exact distinct counts of PODs, stores and UPCs per retailer and month."""
    count_columns = {
        "pod_count": "pod",
        "store_count": "unique_store_id",
        "upc_count": "upc_no",
    }
    return (
        sales.filter("week_end_date IS NOT NULL")
        .groupBy(
            "retail_group", period_start("week_end_date", "month").alias("month_start")
        )
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in count_columns.items()
            )
        )
    )


def build_weekly_sketches(sales: DataFrame, weeks: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of PODs per retailer and week."""
    return (
        sales.filter("pod IS NOT NULL")
        .join(
            broadcast_if_small(weeks.select("week_end_date")),
            "week_end_date",
            "left_semi",
        )
        .groupBy("retail_group", "week_end_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("pod", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distribution_between(
    sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate each retailer's POD count over an inclusive date range using only the sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("pod_estimate")
    in_period = sketches.filter(col("week_end_date").between(start, end))
    return in_period.groupBy("retail_group").agg(
        F.sum("row_count").alias("row_count"), estimate
    )


def estimate_trailing_distribution(
    sketches: DataFrame, window_weeks: int = 13
) -> DataFrame:
    """Estimate each retailer's POD count over a trailing window ending at each week."""
    window = weekly_range_window(["retail_group"], 1 - window_weeks, 0)
    return sketches.select(
        "retail_group",
        "week_end_date",
        F.sum("row_count").over(window).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias("pod_estimate"),
    )


def time_since_last_sale(sales: DataFrame, today: Column) -> DataFrame:
    """Return each POD's last sale date and the number of period boundaries crossed since then."""
    periods = ("day", "week", "month", "quarter", "year")
    return (
        sales.filter("pod IS NOT NULL AND unit_sales > 0")
        .groupBy("pod")
        .agg(F.max("week_end_date").alias("last_sale_date"))
        .filter("last_sale_date IS NOT NULL")
        .withColumns(
            {
                f"{p}s_since": periods_between("last_sale_date", today, p)
                for p in periods
            }
        )
    )
