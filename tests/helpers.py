"""Helpers for building small test inputs and collecting results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsignal.feeds import FEEDS, LCL, STORE_LIST_FEEDS, Feed
from shelfsignal.storage.table import Table
from tests.awkward_tables import WEEKS, business_weeks, write_table


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples via Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows, or selected columns, as a multiset of tuples that counts duplicates."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def collect_ordered_values(
    rows: DataFrame, column: str, by: str = "week_end_date"
) -> list:
    """Collect the values of ``column``, sorted by the ``by`` column."""
    return [row[column] for row in rows.orderBy(by).collect()]


def to_decimal(text: str | None) -> Decimal | None:
    """Parse a string as a Decimal, passing None through."""
    return None if text is None else Decimal(text)


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def loaded_after(week: int, days: int = 3) -> datetime:
    """Return a load timestamp at midnight UTC, ``days`` days after ``WEEKS[week]``."""
    return datetime.combine(WEEKS[week] + timedelta(days), time(), UTC)


def make_sale(
    week: int, dollars, units=1, upc="11", store="1", feed: Feed = LCL, **overrides
) -> dict:
    """Build a raw sales row for ``WEEKS[week]``, loaded three days after the week ends."""
    return {
        feed.store: store,
        feed.product: "Cola",
        feed.upc: upc,
        feed.dollars: str(dollars),
        feed.units: str(units),
        "week_end_date": str(WEEKS[week]),
        "loaded_at": loaded_after(week),
        "retail_group": feed.retail_group,
        **overrides,
    }


def write_raw_tables(data_dir: Path, sales: list[dict]) -> str:
    """Write raw tables with these sales and return the path. Store 1 has a banner; 2 has none."""
    data_dir.mkdir(parents=True)
    for feed in FEEDS:
        feed_sales = [row for row in sales if row["retail_group"] == feed.retail_group]
        write_table(data_dir, feed.sales_table, feed_sales)
    stores = [
        {
            "feed": feed.code,
            "store_no": store_no,
            feed.store_list.banner_column: banner,
            "retail_group": feed.retail_group,
        }
        for feed in STORE_LIST_FEEDS
        for store_no, banner in [("1", "Main"), ("2", None)]
    ]
    write_table(data_dir, "raw_stores", stores)
    write_table(data_dir, "business_weeks", business_weeks())
    write_table(data_dir, "discount_banners", [{"discount_banner": "Main"}])
    write_table(
        data_dir, "product_master", [{"product": "Cola", "upc": "11", "brand": "Fizz"}]
    )
    return str(data_dir)


def write_landing_file(
    landing_dir: Path, feed: Feed, file_name: str, lines: list[str]
) -> str:
    """Write a file to the feed's landing directory and return the landing root."""
    (landing_dir / feed.code).mkdir(parents=True, exist_ok=True)
    (landing_dir / feed.code / file_name).write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    return str(landing_dir)


def list_data_files(table_dir: str) -> set[str]:
    """List a table's Parquet data files. Rewriting a partition changes its file names."""
    root = Path(table_dir.removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.glob("[!_]*/*.parquet")}


@contextmanager
def unreadable_before(week: date, *tables: Table) -> Iterator[None]:
    """Temporarily corrupt partitions older than ``week`` so that any read of them fails."""
    table_dirs = [Path(table.folder.uri.removeprefix("file:")) for table in tables]
    older_files = [
        [
            file
            for file in table_dir.glob("*=*/*.parquet")
            if file.parent.name[-10:] < str(week)
        ]
        for table_dir in table_dirs
    ]
    assert all(older_files)
    original_contents = {
        file: file.read_bytes() for files in older_files for file in files
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
