"""Change detection for refreshing promotion tables incrementally, without a full rebuild."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from shelfsignal.operators.joins import broadcast_if_small, join_null_safe
from shelfsignal.operators.promotions import (
    FLAG_COLUMNS,
    JOIN_KEY,
    PROMO_COLUMNS,
    PROMO_KEY,
    SERIES_KEY,
    DEFAULT_PROMO_RULE,
    WEEKLY_COLUMNS,
    PromoRule,
    flag_promotions,
)

HORIZON_WEEKS = 16

# First week to recompute for each retailer; ``None`` means all weeks. One date per retailer is
# collected to the driver, because static partition pruning requires literals.
Cutoffs = Mapping[str, date | None]


def get_latest_weeks(df: DataFrame) -> dict[str, date]:
    """Return the latest ``week_end_date`` for each retailer that has one."""
    dated_df = df.filter("week_end_date IS NOT NULL")
    return dict(dated_df.groupBy("retail_group").agg(F.max("week_end_date")).collect())


def compute_refresh_cutoffs(
    source_weeks: Mapping[str, date],
    target_weeks: Mapping[str, date] | None = None,
    horizon_weeks: int = HORIZON_WEEKS,
    catch_up: bool = False,
) -> Cutoffs:
    """Subtract the refresh horizon from each retailer's latest sales week in ``source_weeks``.

    ``target_weeks`` holds the latest stored weeks; a retailer missing from it is fully recomputed.
    With ``catch_up``, the horizon counts back from the earlier of the two weeks, so a long pause
    between runs leaves no gap.
    """
    target_weeks = source_weeks if target_weeks is None else target_weeks

    def get_cutoff(retailer: str) -> date:
        anchor = (
            min(source_weeks[retailer], target_weeks[retailer])
            if catch_up
            else source_weeks[retailer]
        )
        return date.fromordinal(max(1, anchor.toordinal() - 7 * horizon_weeks))

    return {
        retailer: get_cutoff(retailer) if retailer in target_weeks else None
        for retailer in source_weeks
    }


def is_recent(cutoffs: Cutoffs) -> Column:
    """Build a predicate for rows on or after their retailer's cutoff, excluding other retailers."""
    week = col("week_end_date")
    condition = lit(False)
    for retailer, cutoff in cutoffs.items():
        is_in_range = week >= cutoff if cutoff else week.isNotNull()
        condition |= (col("retail_group") == retailer) & is_in_range
    return condition


def flag_promotions_with_history(
    prices: DataFrame, history: DataFrame, rule: PromoRule = DEFAULT_PROMO_RULE
) -> DataFrame:
    """Flag promotions in ``prices``, including earlier prices from ``history`` in the window.

    Without history, the oldest refreshed week would be its own regular price, so every promotion
    would lose its flag as the cutoff reached it.
    """
    context = history.withColumn("is_context", lit(True))
    combined = prices.unionByName(context, allowMissingColumns=True)
    return (
        flag_promotions(combined, rule).filter("is_context IS NULL").drop("is_context")
    )


def compute_promotion_changes(
    new_prices: DataFrame,
    existing: DataFrame,
    history: DataFrame,
    rule: PromoRule = DEFAULT_PROMO_RULE,
) -> DataFrame:
    """Return the promotion rows to upsert after applying new weekly prices.

    A price change also affects the regular price of later weeks, so ``existing`` must contain the
    stored rows from each retailer's earliest new price onward, and ``history`` the earlier prices.
    ``change_type`` is ``inserted`` or ``updated``. Description-only changes are ignored.
    """
    affected_keys = broadcast_if_small(new_prices.select(*SERIES_KEY).distinct())
    old_df = join_null_safe(existing, affected_keys, SERIES_KEY, "left_semi")
    week_struct = struct("product", *WEEKLY_COLUMNS)
    versions = new_prices.select(*PROMO_KEY, week_struct.alias("new")).unionByName(
        old_df.select(
            *PROMO_KEY,
            week_struct.alias("old"),
            _comparison_struct().alias("old_figures"),
        ),
        allowMissingColumns=True,
    )
    # Each key has at most two rows, so aggregating before the shuffle would only add a sort.
    merged = (
        versions.repartition(*SERIES_KEY)
        .groupBy(*JOIN_KEY)
        .agg(
            expr("coalesce(max(new), max(old)) AS week"),
            expr("max(old_figures) AS before"),
        )
        .select(*PROMO_KEY, "week.*", "before")
    )
    return (
        flag_promotions_with_history(
            merged,
            join_null_safe(history, affected_keys, SERIES_KEY, "left_semi"),
            rule,
        )
        .filter(~_comparison_struct().eqNullSafe(col("before")))
        .selectExpr(
            *PROMO_COLUMNS, "if(before IS NULL, 'inserted', 'updated') AS change_type"
        )
    )


def diff_promotions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return new values for ``inserted`` and ``updated`` rows, and old values for ``deleted`` rows.

    Comparisons are null-safe. Description-only changes are ignored.
    """

    def columns_match(*names: str) -> Column:
        return expr(" AND ".join(f"{name} <=> old_{name}" for name in names))

    old_df = old_df.selectExpr(
        *(f"{name} AS old_{name}" for name in PROMO_COLUMNS), "true AS old_found"
    )
    new_df = new_df.selectExpr(*PROMO_COLUMNS, "true AS found")
    output_exprs = (
        f"if(found, {name}, old_{name}) AS {name}" for name in PROMO_COLUMNS
    )
    change_type = (
        "if(old_found IS NULL, 'inserted', if(found IS NULL, 'deleted', 'updated'))"
    )
    return (
        new_df.join(old_df, columns_match(*JOIN_KEY), "full")
        .filter(~columns_match("found", *WEEKLY_COLUMNS, *FLAG_COLUMNS))
        .selectExpr(*output_exprs, f"{change_type} AS change_type")
    )


def _comparison_struct() -> Column:
    return struct(*WEEKLY_COLUMNS, *FLAG_COLUMNS)
