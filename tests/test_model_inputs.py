"""Test exactly computable model outputs against brute-force results on edge-case tables."""

from collections import defaultdict
from datetime import date
from statistics import mean

import pytest

from shelfsignal.feeds import LCL
from shelfsignal.models import queries
from shelfsignal.operators.sales import stage_sales
from shelfsignal.plans.marts import Marts


@pytest.fixture(scope="module")
def marts(spark, awkward_dir):
    return Marts.derive(spark, awkward_dir)


@pytest.fixture(scope="module")
def series(marts):
    rows_by_series = defaultdict(list)
    for row in marts.promo.collect():
        rows_by_series[row.retail_group, row.banner, row.upc_no].append(row)
    return rows_by_series


def collect_by_key(df, key_length: int) -> dict:
    rows = df.collect()
    rows_by_key = {row[:key_length]: row for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def test_scores_all_labelled_store_weeks_on_or_after_split_date(
    spark, awkward_dir, marts
):
    labels = defaultdict(bool)
    for row in stage_sales(marts.inputs.table(LCL.sales_table), LCL).collect():
        is_sale = (row.dollar_sales or 0) > 0 and (row.unit_sales or 0) > 0
        if is_sale and row.promo_unit_sales is not None and row.week_end_date:
            labels[row.store_id, row.upc_no, row.week_end_date] |= (
                row.promo_unit_sales > 0
            )
    predictions = collect_by_key(queries.learn_promo_flag(spark, awkward_dir), 3)
    expected = {
        key: label for key, label in labels.items() if key[2] >= date(2025, 1, 1)
    }
    assert {key: row.reported_promo for key, row in predictions.items()} == expected
    assert all(0 < row.promo_probability < 1 for row in predictions.values())


def test_forecasts_all_holdout_weeks_for_series_with_enough_history(
    spark, awkward_dir, series
):
    expected, split_date = {}, date(2025, 7, 1)
    for key, weeks in series.items():
        sales_weeks = [
            week for week in weeks if (week.avg_price or 0) > 0 and week.unit_sales > 0
        ]
        history = [
            week.unit_sales for week in sales_weeks if week.week_end_date < split_date
        ]
        for week in sales_weeks:
            if len(history) >= 8 and week.week_end_date >= split_date:
                expected[*key, week.week_end_date] = (
                    week.unit_sales,
                    pytest.approx(mean(history)),
                )
    forecast = collect_by_key(queries.forecast_promo_units(spark, awkward_dir), 4)
    assert {
        key: (row.unit_sales, row.naive_units) for key, row in forecast.items()
    } == expected
    assert all(0 <= row.predicted_units < float("inf") for row in forecast.values())


def test_clusters_all_series_with_enough_history(spark, awkward_dir, series):
    expected = {}
    for key, weeks in series.items():
        promo_discounts = [week.pct_off for week in weeks if week.is_promo_week]
        depths = [
            min(max(float(depth), 0), 1)
            for depth in promo_discounts
            if depth is not None
        ]
        if len(weeks) >= 14:
            expected[key] = pytest.approx(
                (len(promo_discounts) / len(weeks), mean(depths or [0]))
            )
    points = collect_by_key(queries.cluster_promo_strategies(spark, awkward_dir), 3)
    assert {
        key: (row.promo_frequency, row.mean_depth) for key, row in points.items()
    } == expected


def test_assigns_product_master_category_to_every_description(
    spark, awkward_dir, marts
):
    master_rows = (
        marts.inputs.table("product_master").filter("category IS NOT NULL").collect()
    )
    expected = {
        (upc, text): min(
            (row.category for row in master_rows if row.upc == upc), default=None
        )
        for upc, text in marts.sales.select("upc_no", "product").collect()
    }
    predictions = collect_by_key(
        queries.predict_product_category(spark, awkward_dir), 2
    )
    assert {key: row.known_category for key, row in predictions.items()} == expected
    training_categories = {
        row.category for row in master_rows if row.product is not None
    }
    assert {
        row.predicted_category for row in predictions.values()
    } <= training_categories


def test_matching_output_includes_every_unknown_upc(spark, awkward_dir, marts):
    known_upcs = {row.upc for row in marts.inputs.table("product_master").collect()}
    suggestions = collect_by_key(
        queries.match_missing_products(spark, awkward_dir), 3
    ).values()
    sales_upcs = {row.upc_no for row in marts.sales.collect()}
    assert {row.upc_no for row in suggestions} == sales_upcs - known_upcs
    assert {row.suggested_upc for row in suggestions} <= known_upcs | {None}


def test_lift_components_sum_to_total(spark, awkward_dir):
    for row in collect_by_key(
        queries.promo_cannibalization(spark, awkward_dir), 3
    ).values():
        component_sum = (
            row.from_siblings + row.from_rivals + row.from_later_weeks + row.net_units
        )
        assert component_sum == pytest.approx(row.lift_units, abs=0.01)
