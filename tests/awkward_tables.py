"""Raw test tables covering many edge cases. All values, including corrupt ones, are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfsignal.feeds import FCL, FEEDS, STORE_LIST_FEEDS, MTR, Feed
from shelfsignal.sources.schemas import SCHEMAS

LINES_SCHEMA = "feed STRING, file_name STRING, line_no BIGINT, line_text STRING"
ALL_SCHEMAS = {
    **SCHEMAS,
    "sales_file_lines": LINES_SCHEMA,
    "store_file_lines": LINES_SCHEMA,
    "pages": "url STRING",
}
ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

WEEKS = [date(2024, 9, 4) + timedelta(weeks=n) for n in range(70)]
SALES_WEEKS = [*WEEKS[3:7], *WEEKS[36:61]]
PRODUCTS = {
    "0011": "Fizz Cola, 2 L",
    "11": " fizz cola, 2 l ",
    "0012": 'Fizz "Big" Cola',
    " 0013 ": "Pêche Nectar",
    "0014": "PÊCHE NECTAR",
    "0015": "pêche nectar",
    "": " ",
}
PRICES = [5.0, 5.0, 5.0, 4.76, 4.75, 4.5, 4.0, 2.5, 1.005, 0.0, 20.0]
EDGE_CASE_VALUES = {
    "upc": ["12A", "1" * 19, "9" * 18, "١٢", "-1", "11\t"],
    "dollars": [
        None,
        "",
        " ",
        " 4.5 ",
        "nan",
        "(4.99)",
        "1e3",
        ".5",
        "5.",
        "+5",
        "1.00005",
        "$,",
    ]
    + ["-$1,234.50", "-3.005", "0", "999999999999.99", "1000000000000"],
    "units": [
        None,
        "",
        " 2 ",
        "0",
        "-0",
        "-3",
        "12.0",
        "1,000",
        "1001",
        "1234567890",
        "999999999",
    ],
    "week": [
        None,
        "",
        " ",
        "2025-02-30",
        "2025-9-3",
        "2025-09-04",
        " 2025-09-03 ",
        "9/3/2025",
    ]
    + [
        "2/30/2025",
        "9/3/25",
        "0000-01-05",
        "1999-12-29",
        "2025-09-03T00",
        "2024-02-03",
    ],
}
BANNERS = [
    "NOFUSS",
    "Plain Label Store",
    "bare pantry",
    "Shared",
    "shared",
    " nofuss",
    None,
]
COORDINATES = [
    (45.0, -75.0),
    (45.02, -75.03),
    (89.99, 10.0),
    (89.99, -170.0),
    (0.0, 179.99),
]
COORDINATES += [(0.0, -179.99), (None, None), (95.0, 0.0), (float("nan"), 0.0)]
URLS = [
    None,
    "",
    "shop.example",
    "https://a.example/x/y?utm_source=m&b=1",
    "a.example?p=/x",
]
URLS += [
    "android-app://b.example/z",
    "http://a.example:80/?utm_source=#top",
    "c/?utm_source=&a",
]
URLS += ["a.example/?utm_source=https://b.example/utm_source=2", "shop.example"]


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the raw table's schema, filling missing columns with null."""
    columns = (column.split() for column in ALL_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
    )


def business_weeks() -> list[dict]:
    """Build one business calendar row for each week in ``WEEKS``."""
    return [
        {
            "start_week": end - timedelta(6),
            "end_week": end,
            "week_no": n + 100,
            "week_index": n,
        }
        for n, end in enumerate(WEEKS, 1)
    ]


def _make_random_sale(rng: random.Random, feed: Feed) -> dict:
    upc = rng.choice(list(PRODUCTS))
    week = rng.choice(SALES_WEEKS)
    units = rng.randint(1, 4)
    values = {
        "upc": upc,
        "dollars": f"{rng.choice(PRICES) * units:.3f}",
        "units": str(units),
        "week": f"{week.month}/{week.day}/{week.year}" if feed is MTR else str(week),
    }
    values |= {
        field: rng.choice(edge_cases)
        for field, edge_cases in EDGE_CASE_VALUES.items()
        if rng.random() < 0.1
    }
    load_date = week + timedelta(rng.choice([3, 3, 3, 60, 112, 113, 280]))
    row = dict.fromkeys(feed.raw_columns, rng.choice(["x", " x ", "é", "", "  ", None]))
    return row | {
        feed.store: rng.choice(
            ["1", "2", "3", "03", "9", *([None] if feed.store_label else [])]
        ),
        feed.product: PRODUCTS[upc] + rng.choice(["", "", "", " NEW"]),
        feed.upc: values["upc"],
        feed.dollars: values["dollars"],
        feed.units: values["units"],
        "week_end_date": values["week"],
        "promo_sales": rng.choice(["$0.00", "$2.50", "-", "", None]),
        "promo_units": rng.choice(["0", "0", "2", "x", None]),
        "promotion_type_name": rng.choice(
            ["Regular", "Member's Deal", "flyer", "Void", None]
        ),
        "unique_id": rng.choice([None, f"{feed.code}|{upc}|{week}"]),
        "loaded_at": datetime.combine(
            load_date, rng.choice([time.min, time(16), time.max]), UTC
        ),
        "retail_group": feed.retail_group,
    }


def _make_threshold_sales(rng: random.Random) -> list[dict]:
    """Build sales discounted by exactly 5%, 10% and 20%, which doubles cannot all represent."""
    item = {"upc": "77", "store_number": "1", "unit_sales": "1"}
    return [
        _make_random_sale(rng, FCL)
        | item
        | {"dollar_sales": price, "week_end_date": str(WEEKS[n])}
        for n, price in enumerate(["3.00", "2.85", "2.70", "2.40"], 50)
    ]


def _format_csv_line(cells: list, delimiter: str = ",") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="").writerow(cells)
    return buffer.getvalue()


def _make_sales_file_lines(rng: random.Random, feed: Feed) -> list[str]:
    delimiter = rng.choice(",;\t|") if feed.blocks else ","
    non_data_rows = [
        ["Geography", "Product", "UPC"],
        ["Vendor: all", "a", "b"],
        ["End of report"],
        [],
    ]
    if feed.blocks:
        days = [
            "10-15-25",
            "11-05-25",
            "02-30-25",
            "01-01-69",
            "TBD",
            "09-03-25 (final)",
        ]
        separator = feed.blocks.date_separator
        markers = [
            f"{feed.blocks.marker} {day.replace('-', separator)}" for day in days
        ]
        non_data_rows += [[marker, "", ""] for marker in markers] * 2
        non_data_rows += [[f"Note, {markers[0]}", "a", "11"], ["1", markers[1], "11"]]
    lines = [
        *rng.choice([[], [""]]),
        _format_csv_line(["Product & Geography Sales Metrics"] * 14, delimiter),
    ]
    for _ in range(60):
        row = _make_random_sale(rng, feed)
        if feed.store_label:
            row[feed.store_label] = rng.choice(
                ["Store 1 - Mall", "Old Store x Store 2", "Web"]
            )
        if rng.random() < 0.1:
            row |= {feed.dollars: rng.choice(["0", "0.00"]), feed.units: "0"}
        num_columns = len(feed.file_columns) + rng.choice([0, 0, -2, 1])
        cells = [*(row[name] for name in feed.file_columns), "extra"][:num_columns]
        lines.append(
            _format_csv_line(
                rng.choice(non_data_rows) if rng.random() < 0.25 else cells, delimiter
            )
        )
    return lines


def _make_store_files(feed: Feed) -> dict[str, list[str]]:
    files = {
        "a.csv": [
            "",
            "No,City, a.b` ",
            '007,"Town, ""Old""",x',
            " No ,City,a.b`",
            "8",
            "",
            " ",
        ],
        "b (more).csv": ["CITY,No,line_no", "Upper,007,", '"",,5', "Upper,007,"],
        "header only.csv": ["No,Only Here"],
        "ragged.csv": ["No,Never", "1,2,"],
        "repeated.csv": ["No, No", "1,2"],
        "unnamed.csv": ["No, ", "1,2"],
        "blank.csv": [""],
        "notes.CSV": ["No", "1"],
    }
    preamble = (["Printed today,,,,,,,,", ""] * 4)[: feed.store_list.preamble_lines]
    return {name: preamble + lines for name, lines in files.items()}


def _make_numbered_lines(feed: Feed, files: dict[str, list[str]]) -> list[dict]:
    return [
        {"feed": feed.code, "file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _make_random_store(rng: random.Random, feed: Feed, store_no: str | None) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    return {
        "feed": feed.code,
        "store_no": store_no,
        "geography": f"Store {store_no}",
        "store_name": rng.choice(["Mall", None]),
        "banner_name": rng.choice(BANNERS),
        "division": rng.choice(BANNERS),
        "format_name": "Value",
        "province": rng.choice(["QUEBEC", "Quebec", "YUKON", "ON", None]),
        "store_status": rng.choice(["ACTIVE", "INACTIVE", "active", None]),
        "latitude": latitude,
        "longitude": longitude,
        "loaded_at": datetime(2025, 11, rng.randint(1, 3), 12, tzinfo=UTC),
        "retail_group": feed.retail_group,
    }


def _make_product_master(rng: random.Random) -> list[dict]:
    return [
        {
            "product": rng.choice([*PRODUCTS.values(), None]),
            "upc": upc,
            "vendor": rng.choice(
                [' "Fizz", Ltd. ', "a\\b", "two\nlines", "柚子", "", None]
            ),
            "brand": brand,
            "category": rng.choice(["Cola", "Juice", "", None]),
            "subcategory": rng.choice(["Cola", "  ", None]),
            "item_size": rng.choice([2.0, 0.355, None]),
            "pack_qty": rng.choice([6, None]),
        }
        for upc, brands in [
            ("0011", ["Fizz", "Fizz", "Buzz"]),
            ("00011", [""]),
            ("0012", [None, None, "Fizz"]),
            ("12", ["Fizz"]),
            ("13", [None]),
            (None, [None]),
            ("TBD", ["Buzz"]),
        ]
        for brand in brands
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate all raw edge-case tables and write them to ``data_dir``."""
    rng = random.Random(seed)
    file_names = ("a.csv", "b+c (50% more).csv", "draft.csv.bak")
    tables = {
        "business_weeks": business_weeks(),
        "discount_banners": [
            {"discount_banner": b} for b in ("NoFuss", "NoFuss", "shared")
        ],
        "product_master": _make_product_master(rng),
        "raw_stores": [
            _make_random_store(rng, feed, n)
            for feed in STORE_LIST_FEEDS
            for n in [*"122334", None]
        ],
        "pages": [{"url": url} for url in URLS],
        "sales_file_lines": [],
        "store_file_lines": [
            row
            for f in STORE_LIST_FEEDS
            for row in _make_numbered_lines(f, _make_store_files(f))
        ],
    }
    for feed in FEEDS:
        sales = [_make_random_sale(rng, feed) for _ in range(700)]
        tables[feed.sales_table] = sales + rng.choices(sales, k=50)
        files = {name: _make_sales_file_lines(rng, feed) for name in file_names}
        tables["sales_file_lines"] += _make_numbered_lines(feed, files)
    tables[FCL.sales_table] += _make_threshold_sales(rng)
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)
