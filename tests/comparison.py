"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Register the Parquet tables in ``data_dir`` as DuckDB views and run the query."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC and sort rows, using floats as the last keys as rounding may differ."""
    fields = [
        pa.field(
            f.name,
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type,
        )
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that schema and rows match the SQL result, ignoring row order. Return the row count."""
    actual = _normalize_table(result_df.toArrow())
    expected = _normalize_table(run_sql(sql, data_dir))
    assert list(actual.schema) == list(
        expected.schema
    ), f"{actual.schema}\n\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, pair in enumerate(pairs):
            assert _values_match(*pair), [
                table.slice(index, 1).to_pylist() for table in (actual, expected)
            ]
    return actual.num_rows
