"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from shelfsignal.feeds import MTR
from shelfsignal.models.queries import promo_cannibalization
from shelfsignal.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from shelfsignal.operators.products import find_sales_without_product
from shelfsignal.operators.promotions import PROMO_KEY
from shelfsignal.operators.refresh import compute_promotion_changes, diff_promotions
from shelfsignal.plans.build import publish_marts
from shelfsignal.plans.loads import load_sales
from shelfsignal.plans.marts import Marts
from shelfsignal.plans.queries import deduplicate_sales
from shelfsignal.quality.deliveries import audit_week_markers
from shelfsignal.reports.queries import link_product_codes, report_weekly_trend
from shelfsignal.sql_definitions import get_sql_definition
from shelfsignal.storage.scratch import materialize
from tests.awkward_tables import WEEKS
from tests.comparison import assert_matches_sql
from tests.helpers import (
    to_multiset,
    write_landing_file,
    physical_plan,
    make_sale,
    write_raw_tables,
)

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame that a job writes to a table or scratch space."""
    captured_dfs = []
    write_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        captured_dfs.append(writer._df)
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_dfs


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def test_promotions_scan_sales_once_and_shuffle_only_aggregates(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(Marts.derive(spark, sample_dir).promo)
    assert len(find_file_scans(plan, "raw_lcl_sales")) == 1
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*upc_no", plan)) == 2
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(
        "SortMergeJoin|Cartesian|NestedLoop|Python|SinglePartition", plan
    )


def test_sales_are_hash_aggregated_and_totals_sorted_once(spark, sample_dir):
    plan = physical_plan(Marts.derive(spark, sample_dir).promo)
    post_shuffle, pre_shuffle = re.split(
        r"Exchange hashpartitioning\([^)]*product[^)]*\).*\n", plan
    )
    assert (
        "HashAggregate" in pre_shuffle.splitlines()[0]
        and post_shuffle.count("Sort [") == 1
    )


def test_flat_file_load_does_not_materialize_raw_lines(warehouse, tmp_path, written):
    load_sales(
        warehouse,
        write_landing_file(tmp_path, MTR, "a.csv", ["", "1/8/2025,7,Cola,2,1,11"]),
        [MTR],
    )
    assert written and not any("line_text" in df.columns for df in written)


def test_cannibalization_windows_are_partitioned_by_upc(spark, awkward_dir, written):
    result = promo_cannibalization(spark, awkward_dir)
    plans = "".join(map(physical_plan, [*written, result]))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plans)
    assert windows and all("upc_no" in window for window in windows)


def test_reports_prune_description_column(spark, sample_dir):
    plan = physical_plan(report_weekly_trend(spark, sample_dir))
    assert "upc_description" not in plan and "SortAggregate" not in plan


def test_sales_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = physical_plan(deduplicate_sales(spark, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_is_broadcast_based_on_measured_size(spark, configure):
    configure(
        {BROADCAST_LIMIT_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    facts = spark.range(100_000)
    for num_keys, is_broadcast in [(100, True), (10_000, False)]:
        lookup = facts.select((col("id") % num_keys).alias("id")).distinct()
        plan = physical_plan(facts.join(broadcast_if_small(lookup), "id"))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize(
    "query", [report_weekly_trend, audit_week_markers, link_product_codes]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, configure, query
):
    configure(NO_BROADCAST_CONF)
    assert_matches_sql(
        query(spark, awkward_dir), get_sql_definition(query), awkward_dir
    )


def test_uses_skew_join_when_product_master_is_too_large_to_broadcast(spark, configure):
    configure(NO_BROADCAST_CONF)
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    sales = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, '0', string(id)) AS upc_no",
        "md5(string(id)) AS product",
        "'r' AS retail_group",
    )
    products = spark.range(59_999).selectExpr(
        "string(id) AS upc", "nullif(id, -1) AS brand"
    )
    unmatched_df = find_sales_without_product(sales, products)
    assert [row.upc_no for row in unmatched_df.collect()] == ["59999"]
    assert "skew=true" in physical_plan(unmatched_df)


def test_diff_promotions_uses_upc_as_first_join_key_and_avoids_structs(
    spark, tmp_path, configure
):
    marts = Marts.derive(
        spark, write_raw_tables(tmp_path / "raw", [make_sale(1, 2, store="2")])
    )
    promo = materialize(marts.promo)
    configure(NO_BROADCAST_CONF)
    changes = diff_promotions(
        promo, promo.withColumn("unit_sales", col("unit_sales") + 1)
    )
    plan = physical_plan(changes)
    assert "SortMergeJoin [coalesce(upc_no" in plan and "struct(" not in plan
    assert to_multiset(changes, "banner", "unit_sales", "change_type") == {
        (None, 2, "updated"): 1
    }


def test_raw_sales_are_filtered_by_date_before_casting(spark, tmp_path):
    sales = [make_sale(1, 2), make_sale(2, 3), make_sale(3, "unreadable")]
    marts = Marts.derive(spark, write_raw_tables(tmp_path / "raw", sales))
    filtered_df = marts.sales_in(WEEKS[2:4])
    assert " IN (" in physical_plan(filtered_df).partition("RLIKE")[0]
    assert to_multiset(filtered_df, "dollar_sales") == {(3,): 1}
    assert list(marts.latest_sales().values()) == [WEEKS[2]]


def test_promotion_changes_match_old_and_new_rows_in_one_sort(spark, tmp_path):
    marts = Marts.derive(spark, write_raw_tables(tmp_path / "raw", [make_sale(1, 2)]))
    promo = materialize(marts.promo)
    plan = physical_plan(
        compute_promotion_changes(promo, promo, promo.select(*PROMO_KEY, "avg_price"))
    )
    assert re.search(
        r"SortAggregate\(key=\[upc_no.*\n.*SortAggregate.*\n.*Sort \[upc_no", plan
    )


def test_derived_sales_keys_are_stored_but_not_shuffled(
    spark, warehouse, tmp_path, written
):
    sales = [
        make_sale(1, 2, upc=" 011 "),
        make_sale(1, 3, upc=""),
        make_sale(2, 4, store=None),
    ]
    marts = Marts.derive(spark, write_raw_tables(tmp_path / "raw", sales))
    warehouse.mart("sales").overwrite(marts.sales)
    pre_shuffle = physical_plan(written[-1]).partition("Exchange")[2]
    assert pre_shuffle and not re.search("pod#|upc_int#|unique_store_id#", pre_shuffle)
    assert to_multiset(warehouse.mart("sales").read()) == to_multiset(marts.sales)


def test_join_to_small_baselines_avoids_shuffling_weekly_rows(
    spark, tmp_path, written, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    promo_cannibalization(
        spark, write_raw_tables(tmp_path / "raw", [make_sale(1, 4), make_sale(2, 2)])
    )
    weekly_df, exposure_df = (df for df in written if "expected" in df.columns)
    assert (
        "SortMergeJoin" not in physical_plan(weekly_df)
        and "at_risk" not in exposure_df.columns
    )


def test_sales_are_sorted_by_upc_hash_before_shuffle_and_partitioned_by_week(
    spark, warehouse, tmp_path, written
):
    sales = [
        make_sale(week, 2, upc=upc) for upc in ("13", "11", "12") for week in range(6)
    ]
    sales.append(make_sale(0, 3, week_end_date=None))
    marts = Marts.derive(spark, write_raw_tables(tmp_path / "raw", sales))
    publish_marts(warehouse, marts, ["sales"])
    (plan,) = (physical_plan(df) for df in written if "pod" in df.columns)
    assert (
        "Sort [hash(upc_no" in plan.partition("Exchange")[2]
        and plan.count("Sort [") == 2
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None

    table = warehouse.mart("sales")
    assert table.read().dtypes == marts.sales.dtypes and to_multiset(
        table.read()
    ) == to_multiset(marts.sales)
    files = [file for file in table.read().inputFiles() if "business_week=2" in file]
    assert len(files) == 6 and all(file.endswith(".zstd.parquet") for file in files)
    assert [row.upc_no for row in spark.read.parquet(files[0]).collect()] == [
        "11",
        "12",
        "13",
    ]
