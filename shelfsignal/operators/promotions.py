"""Promotion detection based on price drops.

Sales are aggregated by banner, UPC and week. A series' regular price is the maximum weekly price in
a trailing window, and a week priced well below it is flagged as a promotion.

Sales are joined and partially aggregated map-side, so only weekly totals are shuffled. A series has
at most one row per business week, regardless of product skew in the input.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfsignal.functions.dates import weekly_range_window
from shelfsignal.functions.text import sql_string_literal
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.stores import BANNER_KEY, join_stores

SERIES_KEY = ("retail_group", "banner", "upc_no")
PROMO_KEY = (*SERIES_KEY, "week_end_date")
# Column order for joins. Spark sorts on a prefix of the first column and fetches full rows to break
# ties, so putting the retailer first would make nearly every prefix comparison a tie.
JOIN_KEY = ("upc_no", "retail_group", "banner", "week_end_date")
WEEKLY_COLUMNS = ("week_index", "dollar_sales", "unit_sales", "avg_price")
FLAG_COLUMNS = ("max_price_14w", "pct_off", "pct_off_bucket", "is_promo_week")
PROMO_COLUMNS = (
    *SERIES_KEY,
    "product",
    "week_end_date",
    *WEEKLY_COLUMNS,
    *FLAG_COLUMNS,
)
REGULAR = "Regular"


@dataclass(frozen=True)
class PromoRule:
    """Configuration for promotion detection.

    ``periods`` is the length of the price window, including the current week. With ``frame="rows"``
    it counts weeks with sales; with ``"weeks"`` it counts calendar weeks, so old prices expire
    across gaps. A week is a promotion if its price is at most ``threshold`` times the window's
    maximum. ``buckets`` defines the minimum discount for each label.

    ``arithmetic="float"`` compares prices as doubles, for reconciliation with tools that do the
    same. It misclassifies some prices exactly on a boundary: 3.00 to 2.85 is not flagged.
    """

    periods: int = 14
    frame: str = "rows"
    threshold: Decimal = Decimal("0.95")
    buckets: tuple[tuple[Decimal, str], ...] = (
        (Decimal("0.05"), "5-10%"),
        (Decimal("0.10"), "10-20%"),
        (Decimal("0.20"), "20%+"),
    )
    arithmetic: str = "exact"

    def __post_init__(self) -> None:
        if self.periods < 1:
            raise ValueError("the price window needs at least one period")
        if self.frame not in ("rows", "weeks"):
            raise ValueError(f"frame must be 'rows' or 'weeks', not {self.frame!r}")
        if self.arithmetic not in ("exact", "float"):
            raise ValueError(
                f"arithmetic must be 'exact' or 'float', not {self.arithmetic!r}"
            )

    @property
    def labels(self) -> tuple[str, ...]:
        """All possible values of ``pct_off_bucket``."""
        return (REGULAR, *(label for _, label in self.buckets))


DEFAULT_PROMO_RULE = PromoRule()


def enrich_sales(
    sales: DataFrame, stores: DataFrame, weeks: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add the retailer, banner and week index to each sales row.

    Sales from unknown stores or outside the business weeks are dropped, and a store listed twice is
    double-counted. The quality checks report both. ``extra_cols`` lists other store columns to add.
    """
    week_lookup = broadcast_if_small(weeks.selectExpr("week_end_date", "week_index"))
    return join_stores(sales, stores, *BANNER_KEY, *extra_cols).join(
        week_lookup, "week_end_date"
    )


def aggregate_weekly_totals(
    df: DataFrame, *measures: Column, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Sum dollars and units by series and week. Totals are unrounded and can be re-aggregated."""
    return df.groupBy(*series, "week_end_date", "week_index").agg(
        *measures,
        expr("CAST(sum(dollar_sales) AS DECIMAL(20, 4)) AS dollar_sales"),
        expr("sum(unit_sales) AS unit_sales"),
    )


def aggregate_weekly_totals_with_description(df: DataFrame) -> DataFrame:
    """Compute weekly totals with each week's minimum product description, if the column exists.

    ``min`` on strings requires a sort aggregation, so sales are hash-aggregated first. The totals
    are then sorted once, and the price window reuses that ordering.
    """
    if "product" not in df.columns:
        return aggregate_weekly_totals(df)
    description_totals = aggregate_weekly_totals(df, series=(*SERIES_KEY, "product"))
    return _aggregate_with_min_description(description_totals.repartition(*SERIES_KEY))


def add_avg_price(totals: DataFrame) -> DataFrame:
    """Compute ``avg_price`` (null for zero units) before rounding dollar sales to cents."""
    return totals.withColumns(
        {
            "avg_price": expr(
                "CAST(try_divide(dollar_sales, unit_sales) AS DECIMAL(18, 2))"
            ),
            "dollar_sales": expr("CAST(dollar_sales AS DECIMAL(18, 2))"),
        }
    )


def flag_promotions(
    prices: DataFrame,
    rule: PromoRule = DEFAULT_PROMO_RULE,
    series: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add the regular price, discount, discount bucket and promotion flag to weekly prices.

    The flag is null for a week without a price. Buckets are based on the unrounded discount.
    """
    if rule.frame == "rows":
        series_window = Window.partitionBy(*series).orderBy("week_end_date")
        window = series_window.rowsBetween(1 - rule.periods, 0)
    else:
        window = weekly_range_window(series, 1 - rule.periods, 0)

    price = "avg_price"
    regular_price = "max_price_14w"
    if rule.arithmetic == "float":
        price = f"double({price})"
        regular_price = f"double({regular_price})"
    discount = f"try_divide({regular_price} - {price}, {regular_price})"
    is_promoted = f"{price} <= {regular_price} * {rule.threshold}"
    when_clauses = " ".join(
        f"WHEN {is_promoted} AND {discount} >= {min_discount} THEN {sql_string_literal(label)}"
        for min_discount, label in sorted(rule.buckets, reverse=True)
    )
    return prices.withColumn(
        "max_price_14w", F.max("avg_price").over(window)
    ).selectExpr(
        "*",
        f"round({discount}, 4) AS pct_off",
        f"CASE {when_clauses} ELSE {sql_string_literal(REGULAR)} END AS pct_off_bucket",
        f"{is_promoted} AS is_promo_week",
    )


def compute_weekly_prices(
    sales: DataFrame, stores: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Compute the description, dollars, units and average price per banner, UPC and week."""
    return _to_weekly_prices(
        aggregate_weekly_totals_with_description(enrich_sales(sales, stores, weeks))
    )


def detect_promotions(
    sales: DataFrame,
    stores: DataFrame,
    weeks: DataFrame,
    rule: PromoRule = DEFAULT_PROMO_RULE,
) -> DataFrame:
    """Build the promotion table, with one row per retailer, banner, UPC and week."""
    return flag_promotions(compute_weekly_prices(sales, stores, weeks), rule)


@contextmanager
def detect_promotions_then_and_now(
    sales: DataFrame,
    stores: DataFrame,
    weeks: DataFrame,
    rule: PromoRule = DEFAULT_PROMO_RULE,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield promotion tables for the sales and stores flagged ``was_known``, and for all rows.

    Casting, aggregating and sorting dominate the cost, so they run once for both tables. The totals
    are persisted to disk until the context exits. Unlike files, a cache preserves partitioning and
    sort order, so neither price window needs another shuffle or sort.
    """
    stores = stores.withColumnRenamed("was_known", "store_was_known")
    enriched = enrich_sales(sales, stores, weeks, "store_was_known")
    enriched = enriched.withColumn("was_known", expr("was_known AND store_was_known"))
    totals = aggregate_weekly_totals(
        enriched, series=(*SERIES_KEY, "product", "was_known")
    )
    totals = totals.repartition(*SERIES_KEY).sortWithinPartitions(
        *PROMO_KEY, "week_index"
    )
    totals.persist(StorageLevel.DISK_ONLY)
    try:
        yield tuple(
            flag_promotions(
                _to_weekly_prices(_aggregate_with_min_description(df)), rule
            )
            for df in (totals.filter("was_known"), totals)
        )
    finally:
        totals.unpersist()


def _aggregate_with_min_description(description_totals: DataFrame) -> DataFrame:
    return aggregate_weekly_totals(description_totals, expr("min(product) AS product"))


def _to_weekly_prices(totals: DataFrame) -> DataFrame:
    prices = add_avg_price(totals)
    return prices.selectExpr(
        *(name for name in PROMO_COLUMNS if name in prices.columns)
    )
