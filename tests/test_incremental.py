"""Test incremental jobs against full rebuilds."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfsignal.feeds import FCL, LCL
from shelfsignal.plans.build import publish_marts
from shelfsignal.plans.marts import Marts
from shelfsignal.sources.inputs import Inputs
from tests.awkward_tables import WEEKS, write_table
from tests.helpers import (
    to_multiset,
    list_data_files,
    frame,
    loaded_after,
    collect_ordered_values,
    physical_plan,
    make_sale,
    write_raw_tables,
)


@pytest.fixture
def inputs_of(spark, tmp_path):
    return lambda sales: Inputs.open(
        spark, write_raw_tables(tmp_path / "history", sales)
    )


def build_marts_as_of(inputs: Inputs, week: int) -> Marts:
    return Marts(inputs.where_sales(col("loaded_at") <= loaded_after(week)))


def get_rewritten_weeks(previous_files: set[str], table) -> set[int]:
    partitions = {
        name.split("/")[0]
        for name in list_data_files(table.folder.uri) - previous_files
    }
    return {n for n, week in enumerate(WEEKS) if f"week_end_date={week}" in partitions}


def test_previous_and_current_promo_snapshots_match_full_rebuilds(inputs_of):
    late_arrival = {"loaded_at": loaded_after(41)}
    sales = [
        # A late-arriving week pushes the highest-priced week out of the last week's window.
        *(
            make_sale(week, 5 if week else 10, store="2")
            for week in range(15)
            if week != 7
        ),
        make_sale(7, 5, store="2", **late_arrival),
        *[make_sale(1, "1.005", upc="12")] * 2,
        make_sale(1, 9, upc="12", upc_description="A cola", **late_arrival),
        make_sale(2, "", units="", upc="12"),
        make_sale(2, 3, upc="12", loaded_at=None),
        make_sale(3, 4, feed=FCL),
        make_sale(3, 6, feed=FCL, store="7", **late_arrival),
    ]
    marts = Marts(inputs_of(sales))
    with marts.promo_then_and_now(loaded_after(41)) as (previous_df, current_df):
        assert to_multiset(previous_df) == to_multiset(
            build_marts_as_of(marts.inputs, 40).promo
        )
        assert to_multiset(current_df) == to_multiset(marts.promo)
        assert previous_df.schema == current_df.schema == marts.promo.schema
        assert [
            collect_ordered_values(df, "max_price_14w")[-1]
            for df in (previous_df, current_df)
        ] == [10, 5]


def test_previous_promo_snapshot_excludes_stores_derived_from_later_sales(
    inputs_of, tmp_path
):
    inputs = inputs_of([make_sale(50, 1, feed=FCL, store=store) for store in "17"])
    wrong_feed_sales = [
        make_sale(0, store, store=store, retail_group=FCL.retail_group)
        for store in "17"
    ]
    retailer_fields = dict.fromkeys(("banner_name", "retail_group"), FCL.retail_group)
    write_table(tmp_path / "history", LCL.sales_table, wrong_feed_sales)
    write_table(
        tmp_path / "history",
        "raw_stores",
        [{"feed": "lcl", "store_no": "1", **retailer_fields}],
    )
    with Marts(inputs).promo_then_and_now(loaded_after(41)) as (
        previous_df,
        current_df,
    ):
        assert collect_ordered_values(previous_df, "dollar_sales") == [1]
        assert collect_ordered_values(current_df, "dollar_sales") == [
            2 * 1 + 7,
            2 * 1 + 1,
        ]


def test_promo_snapshots_share_cached_sort_and_unpersist_on_exit(inputs_of):
    marts = Marts(inputs_of([make_sale(0, 10), make_sale(50, 7)]))
    with marts.promo_then_and_now(loaded_after(41)) as snapshots:
        for df in snapshots:
            assert df.collect()
            downstream_plan, cache_scan, _ = physical_plan(df).partition(
                "InMemoryTableScan"
            )
            assert (
                cache_scan
                and "Exchange" not in downstream_plan
                and "Sort [" not in downstream_plan
            )
    assert "InMemoryTableScan" not in physical_plan(snapshots[0].select("upc_no"))
