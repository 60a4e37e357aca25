"""Test loading files from disk. All file contents, including malformed ones, are synthetic."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from shelfsignal.feeds import CCL, FCL, LCL, MTR, PFG, SBY
from shelfsignal.plans import loads
from shelfsignal.plans.loads import (
    NoUsableFileError,
    load_lookups,
    load_sales,
    load_stores,
)
from shelfsignal.sources.inputs import Inputs, read_table
from shelfsignal.sources.lines import number_lines, scan_csv_text
from shelfsignal.sources.lookups import write_lookup_csv
from shelfsignal.sources.sales_files import parse_sales_files
from shelfsignal.sources.schemas import LOOKUP_SCHEMAS
from shelfsignal.sources.store_files import unpivot_stores
from shelfsignal.storage.paths import SharedPath
from tests.awkward_tables import WEEKS
from tests.helpers import to_multiset, write_landing_file, frame

NOON = datetime(2025, 11, 8, 12, tzinfo=UTC)


def test_block_report_forward_fills_last_valid_week_marker(warehouse, tmp_path):
    lines = [
        "",
        "Product & Geography Sales Metrics;;;;",
        "0009;Early;011;1;1",
        "Time:Week Ending 11-06-24;;;;",
        "Geography;Product;UPC ID;Dollar Sales;Unit Sales",
        '0001;"Cola; 2 L";011;40.00;10',
        "0002;Cola;011;0;0",
        "Time:Week Ending 02-30-25;;;;",
        "0002;Cola, 1 L;011;0.00;0",
        "Time:Week Ending 12-30-98",
        "0003;;011;1;1",
        "0003;Cola;011",
    ]
    write_landing_file(tmp_path, CCL, "draft.csv.bak", lines)
    load_sales(
        warehouse,
        write_landing_file(tmp_path, CCL, "week.csv", lines),
        [CCL],
        loaded_at=NOON,
    )
    loaded_df = warehouse.raw_sales(CCL).read()
    assert to_multiset(loaded_df, "product", "dollar_sales", "unique_id") == Counter(
        [
            ("Early", "1", None),
            ("Cola; 2 L", "40.00", "ccl|011|0001|2024-11-06"),
            ("Cola, 1 L", "0.00", "ccl|011|0002|2024-11-06"),
            ("Cola", None, "ccl|011|0003|1998-12-30"),
        ]
    )
    assert {row.loaded_at.astimezone(UTC) for row in loaded_df.collect()} == {NOON}


def test_line_order_and_dates_are_preserved_across_file_splits(
    spark, warehouse, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines, expected = [], Counter()
    for week_index, week in enumerate(WEEKS[:12]):
        lines.append(f"Time:Promo Week Ending {week:%m%d%y},,,,")
        for store in range(5000 if week_index == 5 else 37 * week_index):
            lines.append(f"Store {store} - Mall,Cola,{week_index},0,0")
            expected[str(store), str(week_index), str(week), len(lines)] += 2
    for name in ("a.csv", "b+c 100%.csv"):
        landing_dir = write_landing_file(tmp_path, SBY, name, lines)

    scanned_df = scan_csv_text(spark.read, f"{landing_dir}/sby")
    assert scanned_df.select("piece_start").distinct().count() > 20
    numbered_df = number_lines(scanned_df).filter("file_name = 'b+c 100%.csv'")
    assert to_multiset(numbered_df, "line_no", "line_text") == Counter(
        enumerate(lines, 1)
    )

    load_sales(warehouse, landing_dir, [SBY])
    loaded_df = warehouse.raw_sales(SBY).read()
    assert (
        to_multiset(loaded_df, "store_id", "upc_no", "week_end_date", "line_no")
        == expected
    )


def test_line_numbers_are_stable_across_task_retries(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})

    @udf("boolean")
    def fail_on_first_attempt(line):
        if TaskContext.get().attemptNumber() == 0 and line.endswith("999"):
            raise OSError("executor lost")
        return True

    landing_dir = write_landing_file(
        tmp_path, MTR, "numbers.csv", [str(n) for n in range(1, 6001)]
    )
    lines_df = number_lines(
        scan_csv_text(spark.read, f"{landing_dir}/mtr").filter(
            fail_on_first_attempt("line_text")
        )
    )
    assert to_multiset(lines_df, "line_no", "line_text") == Counter(
        (n, str(n)) for n in range(1, 6001)
    )


def test_flat_file_load_skips_only_first_line_and_appends(warehouse, tmp_path):
    write_landing_file(
        tmp_path, MTR, "blank start.csv", ["", "1/8/2025,7,Cola,0,,011,East,extra"]
    )
    windows_lines = ["\ufeff1/8/2025,1,Cola,1,1,011\r", "1/8/2025,8, Pêche ,2,1,011\r"]
    landing_dir = write_landing_file(tmp_path, MTR, "no header.csv", windows_lines)
    for _ in range(2):
        load_sales(warehouse, landing_dir, [MTR])
    assert to_multiset(
        warehouse.raw_sales(MTR).read(), "product", "geography", "unique_id"
    ) == Counter(
        {
            ("Cola", "East", "mtr|011|7|1/8/2025"): 2,
            (" Pêche ", None, "mtr|011|8|1/8/2025"): 2,
        }
    )


def test_loads_csv_files_regardless_of_name_prefix(warehouse, tmp_path):
    names = ["a.csv", "_late.csv", ".late.csv", "_week=2.csv", "_50% [b],+.csv", ".csv"]
    for name in names:
        landing_dir = write_landing_file(
            tmp_path / "my files", MTR, name, ["header", "1/8/2025,7,Cola,2,1,11"]
        )
    load_sales(warehouse, landing_dir, [MTR])
    loaded_df = warehouse.raw_sales(MTR).read()
    assert to_multiset(loaded_df, "file_name", "line_no") == Counter(
        (name, 2) for name in names
    )


def test_fcl_files_keep_one_row_per_promotion_type(warehouse, tmp_path):
    row_prefix = '2025-01-08,Grocery,011,"Cola, 2 L",07,Hill,1 Main St,Town,SK,S0A 0A0'
    lines = [
        "header",
        f"{row_prefix},8.00,2,R,Regular",
        f"{row_prefix},3,1,F,Flyer",
        f"{row_prefix},1,1",
    ]
    lines += [f"{row_prefix},0,0,C,Clearance", "2025-01-08,Grocery,011,Cola,,Hill"]
    load_sales(warehouse, write_landing_file(tmp_path, FCL, "week.csv", lines), [FCL])
    assert to_multiset(
        warehouse.raw_sales(FCL).read(), "product_name", "city", "unique_id"
    ) == Counter(
        ("Cola, 2 L", "Town", row_id)
        for row_id in (
            "fcl|011|07|2025-01-08|Regular",
            "fcl|011|07|2025-01-08|Flyer",
            None,
        )
    )


def test_line_numbering_without_copy_is_correct_and_raises_if_splits_change(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    landing_dir = write_landing_file(
        tmp_path, MTR, "numbers.csv", [str(n) for n in range(1, 6001)]
    )
    lines_df = number_lines(scan_csv_text(spark.read, f"{landing_dir}/mtr"), copy=False)
    assert to_multiset(lines_df, "line_no", "line_text") == Counter(
        (n, str(n)) for n in range(1, 6001)
    )
    configure({"spark.sql.files.maxPartitionBytes": "7k"})
    with pytest.raises(PySparkException, match="cut the files differently"):
        parse_sales_files(lines_df, [MTR])[MTR].collect()


@pytest.mark.parametrize("name", ["week.CSV", "week.csv.uploading"])
def test_load_sales_raises_if_directory_has_no_csv_files(warehouse, tmp_path, name):
    with pytest.raises(NoUsableFileError):
        load_sales(
            warehouse, write_landing_file(tmp_path, MTR, name, ["header"]), [MTR]
        )
    assert not warehouse.raw_sales(MTR).exists()


def test_load_stores_unions_by_name_and_overwrites_table(warehouse, tmp_path):
    files = {
        "a.csv": [
            "Store Number, Banner Name ",
            "007,Main",
            "Store Number,Banner Name",
            "008",
        ],
        "b.csv": ["BANNER NAME,Store Number", '"Main, too",009'],
        "ragged.csv": ["Store Number", "1,2"],
        "empty.csv": [],
        "notes.txt": ["Store Number", "3"],
    }
    for name, lines in files.items():
        landing_dir = write_landing_file(tmp_path, PFG, name, lines)
    (tmp_path / "pfg" / "latin.csv").write_text(
        "Store Name\nCafé du coin\n", encoding="latin-1"
    )
    for _ in range(2):
        load_stores(warehouse, landing_dir, [PFG], loaded_at=NOON)

    unpivoted_df = unpivot_stores(warehouse.raw(PFG.stores_table).read(), PFG).filter(
        "file_name = 'b.csv'"
    )
    assert to_multiset(unpivoted_df, "column_name", "cell_value") == Counter(
        [("Store Number", "009"), ("Banner Name", None), ("BANNER NAME", "Main, too")]
    )
    assert to_multiset(
        Inputs.of(warehouse).table("raw_stores"), "store_no", "banner_name"
    ) == Counter([("007", "Main"), ("008", None), ("009", None)])
    assert dict(
        warehouse.audit("store_file_rejects").read().drop("feed").collect()
    ) == {
        "ragged.csv": "ragged",
        "empty.csv": "no_header",
        "notes.txt": "not_csv",
        "latin.csv": "not_utf8",
    }


def test_store_tables_are_not_written_if_any_feed_has_no_usable_file(
    warehouse, tmp_path
):
    write_landing_file(tmp_path, PFG, "stores.csv", ["Store Number", "1"])
    landing_dir = write_landing_file(
        tmp_path, CCL, "cut off.csv", ["Store list", "Printed today"]
    )
    with pytest.raises(NoUsableFileError, match="ccl"):
        load_stores(warehouse, landing_dir, [CCL, PFG])
    assert not warehouse.raw(PFG.stores_table).exists()


def test_unreadable_store_files_are_skipped_and_reported(warehouse, tmp_path):
    landing_dir = write_landing_file(
        tmp_path, PFG, ".stores.csv", ["Store Number", "1"]
    )
    (tmp_path / "pfg" / "folder.csv").mkdir()
    # Write through Hadoop, then overwrite the file directly to cause a checksum mismatch.
    SharedPath(warehouse.spark, f"{landing_dir}/pfg/damaged.csv").write_text(
        "Store Number\n2\n"
    )
    write_landing_file(tmp_path, PFG, "damaged.csv", ["Store Number", "3"])
    load_stores(warehouse, landing_dir, [PFG])
    assert to_multiset(Inputs.of(warehouse).table("raw_stores"), "store_no") == {
        ("1",): 1
    }
    rejects_df = warehouse.audit("store_file_rejects").read()
    assert to_multiset(rejects_df, "file_name", "reason") == Counter(
        [("damaged.csv", "unreadable"), ("folder.csv", "unreadable")]
    )


def test_task_failure_preserves_all_existing_store_tables(
    warehouse, tmp_path, monkeypatch
):
    def load(store_no):
        write_landing_file(tmp_path, PFG, "stores.csv", ["Store Number", store_no])
        landing_dir = write_landing_file(
            tmp_path, LCL, "stores.csv", ["Store No", store_no]
        )
        load_stores(warehouse, landing_dir, [PFG, LCL])

    def fail_for_lcl(*args, original_func=loads.wide_store_table):
        return original_func(*args).filter(
            "assert_true(retail_group <> 'Lorncliff', 'task failed') IS NULL"
        )

    load("1")
    monkeypatch.setattr(loads, "wide_store_table", fail_for_lcl)
    with pytest.raises(PySparkException, match="task failed"):
        load("2")
    assert to_multiset(Inputs.of(warehouse).table("raw_stores"), "store_no") == {
        ("1",): 2
    }


def test_lookups_round_trip_through_csv(spark, warehouse, tmp_path, awkward_dir):
    tables = {name: read_table(spark, awkward_dir, name) for name in LOOKUP_SCHEMAS}
    edge_cases = [
        "",
        " ",
        "a",
        "a",
        '"',
        '""',
        "#1",
        "\\N",
        "null",
        "x\r\ny",
        "\r",
        "discount_banner",
    ]
    tables["discount_banners"] = frame(
        spark, "discount_banner STRING", [(t,) for t in edge_cases]
    )
    paths = {name: str(tmp_path / name) for name in tables}
    for name, df in tables.items():
        write_lookup_csv(df, paths[name])
    for _ in range(2):
        load_lookups(warehouse, paths)
    for name, df in tables.items():
        loaded_df = warehouse.raw(name).read()
        assert (loaded_df.dtypes, to_multiset(loaded_df)) == (
            df.dtypes,
            to_multiset(df),
        )


def test_invalid_lookup_value_preserves_existing_table(warehouse, tmp_path):
    csv_path = tmp_path / "weeks.csv"
    csv_path.write_bytes(b"Start,End,Week,Index\r\n2025-01-02,2025-01-08,202501,1\r\n")
    load_lookups(warehouse, {"business_weeks": str(csv_path)})
    csv_path.write_text("Start,End,Week,Index\n2025-01-02,2025-01-08,202501,first\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_lookups(warehouse, {"business_weeks": str(csv_path)})
    assert to_multiset(warehouse.raw("business_weeks").read(), "week_index") == Counter(
        [(1,)]
    )
