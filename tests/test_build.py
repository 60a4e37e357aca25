"""Test the full build, weekly pipeline and CLI end to end."""

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from shelfsignal.cli import main
from shelfsignal.feeds import LCL, PFG
from shelfsignal.plans import build
from shelfsignal.plans.build import full_build, summarize_release, run_weekly_pipeline
from shelfsignal.plans.marts import Marts
from shelfsignal.quality.accounting import audit_landing
from shelfsignal.quality.queries import check_source_freshness
from shelfsignal.reports.queries import report_depth_mix
from shelfsignal.sources.inputs import Inputs
from tests.awkward_tables import WEEKS
from tests.helpers import (
    to_multiset,
    list_data_files,
    write_landing_file,
    collect_ordered_values,
    make_sale,
    write_raw_tables,
)


def stop(*_, **__):
    raise OSError("stopped")


def test_failed_build_preserves_previous_release(
    spark, warehouse, tmp_path, monkeypatch
):
    initial_dir = write_raw_tables(tmp_path / "first", [make_sale(0, 5)])
    full_build(warehouse, initial_dir, catalog_prefix="again")
    published_summary = to_multiset(summarize_release(warehouse))
    updated_dir = write_raw_tables(
        tmp_path / "second", [make_sale(0, 5), make_sale(1, 4)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Marts, "promo", property(stop))
        full_build(warehouse, updated_dir, catalog_prefix="again")
    assert to_multiset(summarize_release(warehouse)) == published_summary
    assert spark.table("again_marts.sales").count() == 1

    full_build(warehouse, catalog_prefix="again")
    assert {("sales", 2, 9.0), ("promo", 2, 9.0)} <= set(
        to_multiset(summarize_release(warehouse))
    )
    assert spark.table("again_marts.promo").count() == 2


def test_restarted_weekly_pipeline_loads_each_file_once(
    warehouse, tmp_path, monkeypatch
):
    history_dir = write_raw_tables(tmp_path / "history", [make_sale(0, 10)])
    original_contents = {
        path: path.read_bytes() for path in Path(history_dir).iterdir()
    }
    lines = [
        "header",
        f",,{WEEKS[1]},Cola,11,1,$8.00,1",
        f",,{WEEKS[1]},Cola,11,1,n/a,1",
    ]
    landing_dir = write_landing_file(tmp_path / "landing", LCL, "week 1.csv", lines)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(build, "refresh_promotion_table", stop)
        run_weekly_pipeline(warehouse, landing_dir, history_dir)
    run_weekly_pipeline(warehouse, landing_dir)

    write_landing_file(
        tmp_path / "landing",
        LCL,
        "week 2.csv",
        ["header", f",,{WEEKS[2]},Cola,11,1,$9,1"],
    )
    run_weekly_pipeline(warehouse, landing_dir)
    assert collect_ordered_values(warehouse.mart("promo").read(), "dollar_sales") == [
        10,
        8,
        9,
    ]
    assert to_multiset(warehouse.audit("sales_rejects").read(), "raw_value") == Counter(
        [("n/a",)]
    )
    assert {
        path: path.read_bytes() for path in Path(history_dir).iterdir()
    } == original_contents


def test_incremental_build_refreshes_and_merges_retailer_tables(
    warehouse, tmp_path, monkeypatch
):
    sales = [make_sale(0, 10), make_sale(0, 10, feed=PFG)]
    build.incremental_build(warehouse, write_raw_tables(tmp_path / "first", sales))
    initial_files = list_data_files(warehouse.mart("promo").folder.uri)
    sales += [
        make_sale(1, 1),
        make_sale(50, 9),
        make_sale(60, 8),
        make_sale(10, 7, feed=PFG),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(build, "merge_promotion_tables", stop)
        build.incremental_build(warehouse, write_raw_tables(tmp_path / "second", sales))
    build.incremental_build(warehouse)

    retailer_tables = [
        warehouse.retailer_promo(feed.retail_group) for feed in (LCL, PFG)
    ]
    assert [
        collect_ordered_values(table.read(), "avg_price") for table in retailer_tables
    ] == [[10, 9, 8], [10, 7]]
    assert collect_ordered_values(warehouse.mart("promo").read(), "avg_price") == [
        10,
        10,
        8,
    ]
    assert initial_files < list_data_files(warehouse.mart("promo").folder.uri)
    failures = to_multiset(
        warehouse.audit("test_results").read(), "column_name", "failures"
    )
    assert (
        warehouse.mart("sales").read().count() == 6
        and ("promo_unit_sales", 4) in failures
    )


def test_incremental_build_preserves_restatement_and_full_build_results(
    warehouse, tmp_path
):
    build.incremental_build(
        warehouse, write_raw_tables(tmp_path / "first", [make_sale(60, 8)])
    )
    updated_dir = write_raw_tables(
        tmp_path / "second", [make_sale(0, 10), make_sale(60, 8)]
    )
    full_build(warehouse, updated_dir, catalog_prefix=None)
    assert collect_ordered_values(
        warehouse.retailer_promo(LCL.retail_group).read(), "max_price_14w"
    ) == [10, 10]
    landing_dir = write_landing_file(
        tmp_path / "lists", LCL, "a.csv", ["Store No,Store Banner", "1,Other"]
    )
    build.reload_stores(warehouse, landing_dir, [LCL])
    build.incremental_build(warehouse)
    assert to_multiset(warehouse.mart("promo").read(), "banner", "max_price_14w") == {
        ("Other", 10): 2
    }


def test_store_reload_restates_all_history_when_retried_after_failure(
    warehouse, tmp_path, monkeypatch
):
    store_sales = [("1", 0, 10), ("1", 40, 10), ("2", 0, 30), ("2", 1, 30), ("3", 2, 5)]
    sales = [
        make_sale(week, dollars, store=store, feed=PFG)
        for store, week, dollars in store_sales
    ]
    history_dir = write_raw_tables(
        tmp_path / "history", [*sales, make_sale(5, 4), make_sale(6, 4, store="2")]
    )
    full_build(warehouse, history_dir, catalog_prefix=None)
    write_landing_file(
        tmp_path / "new",
        PFG,
        "_a.csv",
        ["Store Number,Banner Name", "1,Main", "2,Main", "3"],
    )
    landing_dir = write_landing_file(
        tmp_path / "new", LCL, "a.csv", ["Store No,Store Banner", "1,Main"]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(build, "restate_banners", stop)
        build.reload_stores(warehouse, landing_dir, [PFG, LCL])

    changes_df = build.reload_stores(warehouse, landing_dir, [PFG, LCL])
    assert to_multiset(
        changes_df, "change_type", "banner", "week_end_date", "max_price_14w"
    ) == Counter(
        [
            ("updated", "Main", WEEKS[0], 20),
            ("inserted", "Main", WEEKS[1], 30),
            ("updated", "Main", WEEKS[40], 30),
            ("deleted", None, WEEKS[0], 30),
            ("deleted", None, WEEKS[1], 30),
            ("inserted", None, WEEKS[2], 5),
            ("deleted", None, WEEKS[6], 4),
        ]
    )
    assert to_multiset(warehouse.mart("promo").read()) == to_multiset(
        Marts(Inputs.of(warehouse)).promo
    )
    assert warehouse.changed_banners().read().isEmpty()


def test_landing_audit_reports_every_file_before_loading(spark, tmp_path):
    history_dir = write_raw_tables(
        tmp_path / "old", [make_sale(0, 1, unique_id=f"lcl|11|1|{WEEKS[0]}")] * 2
    )
    loaded_row, new_row, invalid_row = (
        f",,{WEEKS[n]},Cola,11,1,{dollars},1" for n, dollars in enumerate("11?")
    )
    files = {
        ".a.csv": ["header", loaded_row, new_row, new_row],
        "b.csv": ["header", loaded_row, invalid_row, ",,,Cola,11,1,1,1"],
        "c.csv": [],
        "d.csv.gz": ["header", new_row],
    }
    for name, lines in files.items():
        landing_dir = write_landing_file(tmp_path / "landing", LCL, name, lines)
    assert to_multiset(
        audit_landing(Inputs.open(spark, history_dir), landing_dir).drop("feed")
    ) == Counter(
        [
            (".a.csv", "ok", 4, 3, 0, 1, 0, WEEKS[0], WEEKS[1]),
            ("b.csv", "ok", 4, 3, 1, 1, 1, WEEKS[0], WEEKS[0]),
            ("c.csv", "no_rows", 0, 0, 0, 0, 0, None, None),
            ("d.csv.gz", "not_csv", 2, 0, 0, 0, 0, None, None),
        ]
    )


def test_cli_builds_report_from_source_files(spark, tmp_path, capsys):
    warehouse_dir = os.path.relpath(tmp_path / "my warehouse")
    lookups = {
        "business_weeks": [f",{week},{n},{n}" for n, week in enumerate(WEEKS)],
        "discount_banners": ["Main"],
        "product_master": ["Cola,11,,Fizz,,,2.0,L,1"],
    }
    for name, lines in lookups.items():
        (tmp_path / name).write_text("\n".join(["header", *lines]))
        main(["load-lookup", warehouse_dir, name, str(tmp_path / name)])
    stores_dir = write_landing_file(
        tmp_path / "stores", PFG, "list.csv", ["Store Number,Banner Name", "1,Main"]
    )
    main(["load-stores", warehouse_dir, stores_dir, "--feed", "pfg"])

    def write_weekly_sales(week, dollars):
        lines = [
            f"Time:Week Ending {WEEKS[week]:%m-%d-%y},,,,",
            f"1,Cola,11,{dollars},1",
        ]
        return write_landing_file(tmp_path / "sales", PFG, f"{week}.csv", lines)

    main(["load-sales", warehouse_dir, write_weekly_sales(30, 8), "--feed", "pfg"])
    main(["build", warehouse_dir, "--catalog-prefix", "by_hand"])
    main(
        [
            "weekly",
            warehouse_dir,
            write_weekly_sales(0, 10),
            "--catalog-prefix",
            "by_hand",
        ]
    )
    main(["backfill", warehouse_dir, "2020-01-01T00:00Z"])
    main(
        [
            "query",
            "report_depth_mix",
            warehouse_dir,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert to_multiset(report_df, "pct_off_bucket", "dollar_sales") == Counter(
        [("Regular", 10), ("20%+", 8)]
    )

    main(["list"])
    assert "promo_mart: Publish promotion weeks" in capsys.readouterr().out


def test_cli_query_uses_now_option_or_current_time(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path / "history", [make_sale(0, 5, loaded_at=datetime.now(UTC))]
    )
    for status, options in [("pass", []), ("error", ["--now", "2999-01-01T00:00Z"])]:
        output_dir = str(tmp_path / status)
        main(
            [
                "query",
                "check_source_freshness",
                data_dir,
                "--output",
                output_dir,
                *options,
            ]
        )
        freshness_row = (
            spark.read.parquet(output_dir)
            .filter("source_name = 'raw_lcl_sales'")
            .first()
        )
        assert freshness_row.status == status and freshness_row.age_hours >= 0


def test_source_freshness_defaults_to_current_time(spark, tmp_path):
    loaded_at = datetime.now(UTC) - timedelta(hours=30)
    data_dir = write_raw_tables(
        tmp_path / "history", [make_sale(0, 5, loaded_at=loaded_at)]
    )
    assert ("warn",) in to_multiset(check_source_freshness(spark, data_dir), "status")
