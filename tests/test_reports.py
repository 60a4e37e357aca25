"""Tests for reports and audits on small datasets with hand-computed results."""

from collections import Counter
from datetime import date

import pytest
from pytest import approx

from shelfsignal.feeds import FCL, LCL, PFG
from shelfsignal.models.baseline import promotion_returns
from shelfsignal.operators.promotions import flag_promotions, add_avg_price
from shelfsignal.plans.marts import Marts
from shelfsignal.quality.queries import reconcile_loads_to_promo
from shelfsignal.reports import prices, promotions, queries, validation
from tests.awkward_tables import WEEKS, write_table
from tests.helpers import (
    to_multiset,
    frame,
    loaded_after,
    to_decimal,
    make_sale,
    write_raw_tables,
)

TOTALS_SCHEMA = (
    "retail_group STRING, banner STRING, upc_no STRING, week_end_date DATE, "
    "dollar_sales DECIMAL(20, 4), unit_sales BIGINT"
)


def make_promotions(spark, series):
    """Build promo-flagged rows for UPC 11 from each series' (week, dollars, units) tuples."""
    rows = [
        (retailer, banner, "11", WEEKS[week], to_decimal(str(dollars)), units)
        for (retailer, banner), weeks in series.items()
        for week, dollars, units in weeks
    ]
    return flag_promotions(add_avg_price(frame(spark, TOTALS_SCHEMA, rows)))


def collect_by_key(df, num_keys=1):
    """Collect rows into a dict mapping the first `num_keys` column values to the rest."""
    return {
        (row[0] if num_keys == 1 else row[:num_keys]): row[num_keys:]
        for row in df.collect()
    }


@pytest.fixture(scope="module")
def promo(spark):
    """Return promo-flagged rows with these unit prices per retailer/banner.

    A/x: 10, 8, 5, null, then 9 a year later
    A/null: 4, 3
    B/y: 10, 7.50
    C/z: null
    """
    series = {
        ("A", "x"): [(0, 100, 10), (1, 160, 20), (2, 50, 10), (3, 0, 0), (52, 90, 10)],
        ("A", None): [(0, 40, 10), (1, 60, 20)],
        ("B", "y"): [(1, 50, 5), (2, 150, 20)],
        ("C", "z"): [(2, 0, 0)],
    }
    return make_promotions(spark, series)


@pytest.fixture
def folder_of(tmp_path):
    def write_tables(sales, **tables):
        data_dir = write_raw_tables(tmp_path / "tables", sales)
        for name, rows in tables.items():
            write_table(tmp_path / "tables", name, rows)
        return data_dir

    return write_tables


def test_summary_treats_null_flag_as_not_promoted(promo):
    assert collect_by_key(promotions.summarize_promotions(promo)) == {
        2024: (610, 95, 420, 70, 420 / 610),
        2025: (90, 10, 90, 10, 1.0),
        None: (700, 105, 510, 80, 510 / 700),
    }


def test_year_over_year_requires_matching_prior_year_week(promo):
    weeks = collect_by_key(promotions.year_over_year(promo), 2)
    assert weeks["A", WEEKS[52]] == (90, 90, 140, 0, -50 / 140, None)
    assert weeks["A", WEEKS[1]] == (220, 220, None, None, None, None)


def test_equal_promo_shares_tie_and_zero_sales_rank_last(promo):
    assert collect_by_key(promotions.retailer_comparison(promo), 3) == {
        ("banner", "A", "x"): (400, 0.75, approx(0.22), 1),
        ("banner", "B", "y"): (200, 0.75, 0.25, 1),
        ("banner", "A", None): (100, 0.6, 0.25, 2),
        ("banner", "C", "z"): (0, None, None, 3),
        ("retailer", "B", None): (200, 0.75, 0.25, 1),
        ("retailer", "A", None): (500, 0.72, approx(0.225), 2),
        ("retailer", "C", None): (0, None, None, 3),
        ("total", None, None): (700, 510 / 700, approx(118.5 / 510), 1),
    }


def test_weekly_trend_weights_discount_depth_by_dollar_sales(promo):
    weeks = collect_by_key(promotions.weekly_trend(promo))
    assert weeks[WEEKS[2]] == (3, 2, 200, 1.0, 0.3125)
    assert weeks[WEEKS[3]] == (1, 0, 0, None, None)


def test_prices_are_weighted_by_units(promo):
    assert collect_by_key(prices.regular_and_promoted_prices(promo)) == {
        "11": (870 / 105, 6.375, 5, approx(6.375 * 105 / 870))
    }


def test_lift_is_null_without_both_promo_and_regular_weeks(promo):
    lifts = collect_by_key(promotions.compute_lift(promo), 3)
    assert lifts["A", "x", "11"] == (3, 2, approx(40 / 3), 5.0, approx(5 / 3))
    assert lifts["C", "z", "11"] == (0, 1, None, 0.0, None)


def test_promo_episode_ends_at_gap(promo):
    episodes = collect_by_key(promotions.find_episodes(promo.filter("banner = 'x'")), 4)
    assert episodes == {
        ("A", "x", "11", WEEKS[1]): (WEEKS[2], 2, 210, 30, to_decimal("0.5")),
        ("A", "x", "11", WEEKS[52]): (WEEKS[52], 1, 90, 10, to_decimal("0.1")),
    }


def test_overlap_counts_only_weeks_shared_by_both_retailers(promo):
    assert collect_by_key(promotions.retailer_overlap(promo), 3) == {
        ("11", "A", "B"): (2, 1, 1, 0),
        ("11", "A", "C"): (1, 0, 1, 0),
        ("11", "B", "C"): (1, 0, 1, 0),
    }


def test_promotion_returns_compare_markdown_cost_to_incremental_sales(promo):
    assert collect_by_key(promotion_returns(promo), 3) == {
        ("A", "x", "11"): (3, 100, 10, 0, 0),
        ("A", None, "11"): (1, 20, 10, 20, 1),
        ("B", "y", "11"): (1, 50, 15, 100, 2),
    }


def test_only_promotions_caused_by_price_spikes_or_lasting_cuts_are_suspect(spark):
    scenarios = {
        "promotion after a spike": [5] * 14 + [9, 3] + [5] * 14,
        "lasting cut": [10] * 14 + [8] * 30,
        "spike in the second week": [5, 9] + [5] * 30,
        "promotion every other week": [5, 3] * 15,
    }
    series = {
        ("A", name): [(n, p, 1) for n, p in enumerate(history)]
        for name, history in scenarios.items()
    }
    suspect_df = validation.find_suspect_promotions(make_promotions(spark, series))
    assert to_multiset(suspect_df, "banner", "week_end_date", "doubt") == Counter(
        [("promotion after a spike", week, "price_spike") for week in WEEKS[16:28]]
        + [("lasting cut", week, "lasting_cut") for week in WEEKS[14:27]]
        + [("spike in the second week", week, "price_spike") for week in WEEKS[2:15]]
    )


def test_product_family_links_relaunches_and_leading_zero_variants_of_same_size(
    spark, folder_of
):
    litres = {"11": 2.0, "12": 2.0, "13": 0.5, "21": 1.0, "22": 1.0}
    pack = {"item_unit": "L", "pack_qty": 6}
    products = [{"upc": upc, "item_size": size, **pack} for upc, size in litres.items()]
    relaunch_sales = [
        make_sale(0, 10),
        make_sale(1, 10, upc="011"),
        make_sale(2, 8, upc="12"),
    ]
    small_size_sales = [make_sale(3, 3, upc="13"), make_sale(4, 3, upc="13")]
    overlapping_sales = [make_sale(0, 6, upc="21"), make_sale(1, 6, upc="21")]
    overlapping_sales += [make_sale(1, 4, upc="22"), make_sale(2, 4, upc="22")]
    data_dir = folder_of(
        [*relaunch_sales, *small_size_sales, *overlapping_sales],
        product_master=products,
    )
    families = queries.promotions_by_product_family(spark, data_dir)
    assert to_multiset(families, "family_upc", "max_price_14w", "is_promo_week") == {
        ("011", 10, False): 2,
        ("011", 10, True): 1,
        ("13", 3, False): 2,
        ("21", 6, False): 2,
        ("22", 4, False): 2,
    }


def test_stores_mart_normalizes_banner_and_province_and_assigns_channel(
    spark, folder_of
):
    store_rows = [
        {"feed": "lcl", "store_no": "1", "banner_name": "NOFUSS", "province": "ON"},
        {"feed": "pfg", "store_no": "2", "banner_name": "nofuss", "province": "YUKON"},
        {"feed": "pfg", "store_no": None, "banner_name": None, "province": "Yukon"},
        {"feed": "ccl", "store_no": "3", "division": "Co-op", "province": "BC"},
    ]
    data_dir = folder_of(
        [
            make_sale(0, 1, feed=FCL, store="4", province=text)
            for text in (" sk", "SK ")
        ],
        raw_stores=[{**store, "retail_group": "R"} for store in store_rows],
        discount_banners=[{"discount_banner": "NoFuss"}] * 2,
    )
    stores = Marts.derive(spark, data_dir).stores
    assert to_multiset(
        stores, "unique_store_id", "banner", "province", "channel"
    ) == Counter(
        [
            ("R|1", "NoFuss", "ON", "Discount"),
            ("R|2", "nofuss", "YT", "Conventional"),
            (None, None, None, "Conventional"),
            ("R|3", "Co-op", "AB", "Conventional"),
            ("Fenwold Coop|4", "Fenwold Coop", "SK", "Conventional"),
        ]
    )


def test_store_reports_with_price_cut_in_one_of_two_stores(spark, folder_of):
    store = {"feed": "lcl", "banner_name": "Main", "retail_group": LCL.retail_group}
    sales = [
        make_sale(n, price, promo_units="110"[n]) for n, price in enumerate([10, 8, 10])
    ]
    sales += [
        make_sale(0, 10, store="2"),
        make_sale(1, 10, store="2"),
        make_sale(4, 3, units=0, upc="12"),
    ]
    data_dir = folder_of(
        sales, raw_stores=[{**store, "store_no": store_no} for store_no in "12"]
    )

    compliance = collect_by_key(
        queries.store_level_promotions(spark, data_dir).drop(*store), 3
    )
    assert compliance["Main", "11", WEEKS[1]] == (True, 2, 1, 0.5, 8, 10)
    assert compliance["Main", "12", WEEKS[4]] == (None, 1, 0, 0, None, None)
    assert collect_by_key(queries.promo_flag_agreement(spark, data_dir), 2) == {
        ("Lorncliff", "Main"): (1, 0, 1, 1, approx(2 / 3))
    }
    assert collect_by_key(
        queries.report_points_of_distribution(spark, data_dir), 2
    ) == {
        ("Lorncliff", date(2024, 9, 1)): (2, 2, 1),
        ("Lorncliff", date(2024, 10, 1)): (1, 1, 1),
    }


def test_missing_product_worklist_reports_each_cause(spark, folder_of):
    products = [{"upc": "11", "brand": "Fizz"}, {"upc": "12", "brand": None}]
    sales = [
        make_sale(0, 1),
        make_sale(0, 2, upc="011"),
        make_sale(3, 3, upc="011", feed=PFG),
    ]
    data_dir = folder_of(
        [*sales, make_sale(1, 4, upc="12"), make_sale(2, "", upc="13")],
        product_master=products,
    )
    assert collect_by_key(queries.missing_product_worklist(spark, data_dir)) == {
        "011": ("format", "11", 2, 2, 5, WEEKS[0], WEEKS[3]),
        "12": ("no_brand", None, 1, 1, 4, WEEKS[1], WEEKS[1]),
        "13": ("unknown", None, 1, 1, 0, WEEKS[2], WEEKS[2]),
    }


def test_duplicates_and_corrections_overstate_sales(spark, folder_of):
    corrections = [
        make_sale(0, 8, loaded_at=loaded_after(9)),
        make_sale(1, 0, loaded_at=loaded_after(9)),
    ]
    data_dir = folder_of(
        [make_sale(0, 10), make_sale(0, 10), make_sale(1, 5), *corrections]
    )
    assert collect_by_key(
        queries.repeated_load_impact(spark, data_dir).drop("retail_group")
    ) == {
        WEEKS[0]: (3, 1, 28, 8, 2.5),
        WEEKS[1]: (2, 1, 5, 0, None),
    }


def test_reconciliation_assigns_one_outcome_per_raw_row(spark, folder_of):
    stores = [
        {"feed": "lcl", "store_no": store_no, "retail_group": LCL.retail_group}
        for store_no in "122"
    ]
    unknown_week = {"week_end_date": "2024-09-05"}
    sales = [
        make_sale(0, 1),
        make_sale(0, "", 2),
        make_sale(0, 3, store="2"),
        make_sale(0, 4, **unknown_week),
    ]
    sales += [
        make_sale(0, 5, store="9", **unknown_week),
        make_sale(0, 6, "many", store="9"),
    ]
    report = reconcile_loads_to_promo(spark, folder_of(sales, raw_stores=stores))
    assert collect_by_key(report.drop("retail_group", "loaded_at")) == {
        "counted": (2, 1, 3, 1, 3),
        "multiplied": (1, 3, 1, 6, 2),
        "unknown_week": (1, 4, 1, 0, 0),
        "unknown_store": (1, 5, 1, 0, 0),
        "unreadable": (1, 0, 0, 0, 0),
    }
