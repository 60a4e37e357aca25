"""Test that streaming matches batch results regardless of arrival order, batching and restarts."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfsignal.feeds import CCL, LCL, MTR
from shelfsignal.plans.marts import Marts
from shelfsignal.storage.table import Table
from shelfsignal.streaming.batches import Pace
from shelfsignal.streaming.ingest import ingest_sales, read_ingested_sales
from shelfsignal.streaming.promotions import maintain_promotions
from shelfsignal.streaming.store_totals import maintain_store_totals, read_store_totals
from tests.awkward_tables import WEEKS, write_table
from tests.helpers import (
    to_multiset,
    write_landing_file,
    loaded_after,
    make_sale,
    unreadable_before,
    write_raw_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def run_and_stop_after(monkeypatch):
    """Run a streaming query and fail it after a write, before the micro-batch is committed."""

    def run(method_name, start_query, table_name=None):
        original_write = getattr(Table, method_name)

        def write_then_fail(table, df):
            original_write(table, df)
            if table_name in (None, table.path.name):
                raise OSError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(Table, method_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_query().awaitTermination()

    return run


def write_sales_batch(source_dir: Path, rows: list[dict]) -> None:
    batch_dir = source_dir / f"load {len(list(source_dir.glob('*')))}"
    batch_dir.mkdir(parents=True)
    write_table(batch_dir, LCL.sales_table, rows)


def test_ingests_each_file_exactly_once(warehouse, tmp_path, run_and_stop_after):
    landing_dir = tmp_path / "landing"
    feeds = [CCL, MTR]

    def start_query():
        return ingest_sales(warehouse, str(landing_dir), feeds, pace=ONE_FILE_PER_BATCH)

    lines = ["Time:Week Ending 11-06-24|", "1|Cola|11|4|1", "1|Cola|11|4|1"]
    write_landing_file(landing_dir, CCL, "week.csv", lines)
    run_and_stop_after("replace_partitions", start_query)
    write_landing_file(landing_dir, CCL, "resent.csv", lines)
    write_landing_file(landing_dir, CCL, "draft.txt", lines)
    write_landing_file(
        landing_dir, MTR, "week.csv", ["header", "1/8/2025,7,Cola,2,1,11"]
    )
    for _ in range(2):
        start_query().awaitTermination()
    assert to_multiset(
        read_ingested_sales(warehouse), "feed", "file_name", "week_text"
    ) == {
        ("ccl", "week.csv", "2024-11-06"): 2,
        ("ccl", "resent.csv", "2024-11-06"): 2,
        ("mtr", "week.csv", "1/8/2025"): 1,
    }


def test_ingests_hidden_files_exactly_once_without_visible_files(
    warehouse, tmp_path, run_and_stop_after
):
    def start_query():
        return ingest_sales(warehouse, str(tmp_path / "landing"), [MTR])

    lines = ["header", "1/8/2025,7,Cola,2,1,11"]
    write_landing_file(tmp_path / "landing", MTR, "_first.csv", lines)
    run_and_stop_after("replace_partitions", start_query)
    start_query().awaitTermination()
    initial_rows = to_multiset(warehouse.raw_sales(MTR).read())
    write_landing_file(tmp_path / "landing", MTR, ".next.csv", lines)
    start_query().awaitTermination()
    ingested_df = warehouse.raw_sales(MTR).read()
    assert to_multiset(ingested_df, "file_name") == {
        ("_first.csv",): 1,
        (".next.csv",): 1,
    }
    assert initial_rows.total() == 1 and initial_rows < to_multiset(ingested_df)


def test_ingests_file_with_old_modification_time(warehouse, tmp_path):
    lines = ["header", "1/8/2025,7,Cola,2,1,11"]
    landing_dir = write_landing_file(tmp_path / "landing", MTR, "new.csv", lines)
    ingest_sales(warehouse, landing_dir, [MTR]).awaitTermination()
    write_landing_file(tmp_path / "landing", MTR, "old.csv", lines)
    os.utime(Path(landing_dir, "mtr", "old.csv"), (10**9, 10**9))
    ingest_sales(warehouse, landing_dir, [MTR]).awaitTermination()
    assert to_multiset(read_ingested_sales(warehouse), "file_name") == {
        ("new.csv",): 1,
        ("old.csv",): 1,
    }


def test_ingest_accepts_empty_but_rejects_missing_landing_dir(warehouse, tmp_path):
    ingest_sales(warehouse, str(tmp_path)).awaitTermination()
    assert read_ingested_sales(warehouse).isEmpty()
    with pytest.raises(FileNotFoundError):
        ingest_sales(warehouse, str(tmp_path / "mistyped"))


def test_streaming_promotions_match_batch_result(
    spark, warehouse, tmp_path, run_and_stop_after
):
    rng = random.Random(3)
    source_dir = tmp_path / "inbox"
    sales = [
        make_sale(
            rng.randrange(24),
            rng.choice(["3.0025", "4.0025", "9"]),
            store=rng.choice("12"),
        )
        for _ in range(90)
    ]
    sales.append(make_sale(1, 99, loaded_at=loaded_after(1, days=112)))
    marts = Marts.derive(spark, write_raw_tables(tmp_path / "history", sales))

    def start_query():
        source_dirs = {LCL: str(source_dir)}
        return maintain_promotions(
            warehouse, source_dirs, marts.stores, marts.weeks, pace=ONE_FILE_PER_BATCH
        )

    write_sales_batch(source_dir, sales[:30])
    write_sales_batch(
        source_dir,
        [
            *sales[30:60],
            make_sale(2, 77, loaded_at=loaded_after(2, days=113)),
            make_sale(2, "nan"),
        ],
    )
    run_and_stop_after("upsert", start_query)
    run_and_stop_after("upsert", start_query, "promo")
    write_sales_batch(source_dir, sales[60:])
    start_query().awaitTermination()
    assert to_multiset(warehouse.mart("promo").read()) == to_multiset(marts.promo)
    assert to_multiset(warehouse.audit("late_sales").read(), "dollar_sales") == {
        (77,): 1
    }
    assert to_multiset(
        warehouse.audit("streamed_sales_rejects").read(), "raw_value"
    ) == {("nan",): 1}


def test_store_totals_use_latest_version_regardless_of_arrival_order(
    warehouse, tmp_path, run_and_stop_after
):
    source_dir = tmp_path / "inbox"
    corrected_at = loaded_after(60)

    def start_query():
        return maintain_store_totals(
            warehouse, str(source_dir), LCL, ONE_FILE_PER_BATCH
        )

    write_sales_batch(
        source_dir,
        [
            make_sale(0, 7, loaded_at=corrected_at),
            make_sale(0, 1, upc="12"),
            make_sale(30, 5),
        ],
    )
    run_and_stop_after("upsert", start_query)
    write_sales_batch(
        source_dir,
        [
            make_sale(0, 500),
            make_sale(0, "", units=4, upc="13"),
            make_sale(1, 2, week_end_date=None),
        ],
    )
    write_sales_batch(
        source_dir,
        [make_sale(0, 1, upc="12"), make_sale(30, "nan", loaded_at=corrected_at)],
    )
    start_query().awaitTermination()
    assert to_multiset(read_store_totals(warehouse, LCL)) == Counter(
        [("1", WEEKS[0], 3, 8, 6)]
    )


def test_micro_batch_reads_only_affected_weeks_and_does_not_reread_stores(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "inbox"
    batches = [[make_sale(n, 70 - n)] * 2 for n in range(5, 66, 12)]
    history_dir = write_raw_tables(
        tmp_path / "history", [*sum(batches, []), make_sale(66, 3)]
    )
    marts = Marts.derive(spark, history_dir)
    source_dirs = {LCL: str(source_dir)}
    expected = to_multiset(marts.promo)
    stores_path = Path(history_dir, "raw_stores.parquet")
    stores_bytes = stores_path.read_bytes()

    def process_available_batches():
        promo_query = maintain_promotions(
            warehouse, source_dirs, marts.stores, marts.weeks, pace=ONE_FILE_PER_BATCH
        )
        stores_path.write_bytes(b"")
        maintain_store_totals(
            warehouse, str(source_dir), LCL, ONE_FILE_PER_BATCH
        ).awaitTermination()
        promo_query.awaitTermination()
        stores_path.write_bytes(stores_bytes)

    for rows in batches:
        write_sales_batch(source_dir, rows)
    process_available_batches()
    write_sales_batch(source_dir, [make_sale(66, 3)])
    state_tables = [
        *map(warehouse.state, ("promo_totals", "lcl_current_sales", "lcl_store_totals"))
    ]
    promo_table = warehouse.mart("promo")
    with unreadable_before(WEEKS[66], *state_tables), unreadable_before(
        WEEKS[50], promo_table
    ):
        process_available_batches()
    assert to_multiset(promo_table.read()) == expected
    assert [table.read().count() for table in state_tables] == [len(batches) + 1] * 3


def test_caches_all_columns_only_for_late_rows(spark, warehouse, tmp_path, monkeypatch):
    marts = Marts.derive(spark, write_raw_tables(tmp_path / "history", []))
    cached_columns = []
    original_persist = type(marts.weeks).persist

    def persist_spy(df):
        cached_columns.extend(df.columns)
        return original_persist(df)

    monkeypatch.setattr(type(marts.weeks), "persist", persist_spy)
    write_sales_batch(
        tmp_path / "inbox",
        [make_sale(1, 2), make_sale(2, 7, loaded_at=loaded_after(2, days=113))],
    )
    source_dirs = {LCL: str(tmp_path / "inbox")}
    maintain_promotions(
        warehouse, source_dirs, marts.stores, marts.weeks
    ).awaitTermination()
    late_sales_df = warehouse.audit("late_sales").read()
    assert cached_columns and not {"pod", "upc_int", "store_id", "loaded_at"} & set(
        cached_columns
    )
    assert late_sales_df.columns == [*marts.sales.columns, "loaded_at", "batch_id"]
    assert to_multiset(late_sales_df, "pod") == {(f"{LCL.retail_group}|1|11",): 1}
