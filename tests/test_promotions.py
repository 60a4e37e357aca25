"""Tests for promotion rules on price series with hand-computed results."""

from collections import Counter
from decimal import Decimal

import pytest

from shelfsignal.feeds import LCL, PFG
from shelfsignal.operators.promotions import (
    DEFAULT_PROMO_RULE,
    PromoRule,
    flag_promotions,
)
from shelfsignal.operators.stores import join_stores
from shelfsignal.plans.marts import Marts
from tests.awkward_tables import WEEKS
from tests.helpers import (
    to_multiset,
    frame,
    to_decimal,
    collect_ordered_values,
    make_sale,
    write_raw_tables,
)


def make_flagged_prices(spark, prices: dict[int, str | None], rule=DEFAULT_PROMO_RULE):
    rows = [("11", WEEKS[week], to_decimal(price)) for week, price in prices.items()]
    prices_df = frame(
        spark, "upc_no STRING, week_end_date DATE, avg_price DECIMAL(18, 2)", rows
    )
    return flag_promotions(prices_df, rule, series=["upc_no"])


@pytest.mark.parametrize(
    ("regular", "price", "pct_off", "bucket", "flag"),
    [
        ("5.00", "4.76", "0.048", "Regular", False),
        ("5.00", "4.75", "0.05", "5-10%", True),
        ("3.00", "2.85", "0.05", "5-10%", True),
        ("3.40", "3.23", "0.05", "5-10%", True),
        ("1.00", "0.90", "0.1", "10-20%", True),
        ("1.00", "0.80", "0.2", "20%+", True),
        ("1000.00", "800.01", "0.2", "10-20%", True),
        ("5.00", "-1.00", "1.2", "20%+", True),
        ("5.00", None, None, "Regular", None),
        ("0.00", "0.00", None, "Regular", True),
        ("-1.00", "-2.00", "-1", "Regular", True),
    ],
)
def test_discount_depth_bucket_and_promo_flag(
    spark, regular, price, pct_off, bucket, flag
):
    row = (
        make_flagged_prices(spark, {0: regular, 1: price})
        .orderBy("week_end_date")
        .collect()[1]
    )
    assert (row.pct_off, row.pct_off_bucket, row.is_promo_week) == (
        to_decimal(pct_off),
        bucket,
        flag,
    )


@pytest.mark.parametrize(
    ("regular", "price", "expected"),
    [("3.00", "2.85", ("Regular", False)), ("1.00", "0.90", ("5-10%", True))],
)
def test_float_arithmetic_misses_exact_thresholds(spark, regular, price, expected):
    flagged_df = make_flagged_prices(
        spark, {0: regular, 1: price}, PromoRule(arithmetic="float")
    )
    row = flagged_df.orderBy("week_end_date").collect()[1]
    assert (row.pct_off_bucket, row.is_promo_week) == expected


def test_max_price_window_spans_fourteen_rows(spark):
    flagged_df = make_flagged_prices(
        spark, {0: "9.00"} | dict.fromkeys(range(1, 15), "5.00")
    )
    assert collect_ordered_values(flagged_df, "is_promo_week") == [
        False,
        *[True] * 13,
        False,
    ]


def test_max_price_expires_across_gap_only_with_week_based_frame(spark):
    prices = {0: "9.00", 13: "5.00", 14: "5.00"}
    assert collect_ordered_values(
        make_flagged_prices(spark, prices), "max_price_14w"
    ) == [9, 9, 9]
    assert collect_ordered_values(
        make_flagged_prices(spark, prices, PromoRule(frame="weeks")), "max_price_14w"
    ) == [9, 9, 5]


def test_promo_rule_is_configurable(spark):
    rule = PromoRule(
        periods=2, threshold=Decimal("0.7"), buckets=((Decimal("0.5"), "half"),)
    )
    flagged_df = make_flagged_prices(
        spark, {0: "10.00", 1: "8.00", 2: "4.00", 3: "4.00"}, rule
    )
    assert collect_ordered_values(flagged_df, "pct_off_bucket") == [
        "Regular",
        "Regular",
        "half",
        "Regular",
    ]
    with pytest.raises(ValueError, match="frame"):
        PromoRule(frame="months")


def test_promo_mart_aggregates_sales_by_week(spark, tmp_path):
    sales = [
        make_sale(0, "1.0025"),
        make_sale(0, "1.0025", store="unknown"),
        make_sale(0, "1.0025"),
        make_sale(0, "9", feed=PFG),
        make_sale(1, "-1.005", store="2"),
        make_sale(2, "4", units=0),
        make_sale(2, "4", week_end_date="2025-01-02"),
    ]
    promo = Marts.derive(spark, write_raw_tables(tmp_path / "raw", sales)).promo
    assert to_multiset(
        promo, "retail_group", "banner", "dollar_sales", "avg_price", "max_price_14w"
    ) == (
        Counter(
            [
                (LCL.retail_group, "Main", to_decimal("2.01"), 1, 1),
                (PFG.retail_group, "Main", 9, 9, 9),
                (LCL.retail_group, None, *[to_decimal("-1.01")] * 3),
                (LCL.retail_group, "Main", 4, None, 1),
            ]
        )
    )


def test_duplicate_stores_multiply_amounts_without_join_fanout(spark):
    schema = "unique_store_id STRING, dollar_sales DECIMAL(16, 4), unit_sales BIGINT"
    sales = frame(
        spark,
        schema,
        [("a", to_decimal("1.0025"), 2), ("a", None, None), ("b", None, 1)],
    )
    store_rows = [("a", None)] * 300 + [("a", "x")]
    stores = frame(spark, "unique_store_id STRING, banner STRING", store_rows)
    assert to_multiset(
        join_stores(sales, stores, "banner").drop("unique_store_id")
    ) == Counter(
        [
            (to_decimal("300.75"), 600, None),
            (to_decimal("1.0025"), 2, "x"),
            (None,) * 3,
            (None, None, "x"),
        ]
    )
