"""Test column expressions against hand-computed values and the Python standard library."""

import csv
import hashlib
import io
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfsignal.functions import dates, text_formats, timestamps
from shelfsignal.functions.arithmetic import safe_add, safe_divide, safe_subtract
from shelfsignal.functions.cells import split_csv_line, parse_csv_fields
from shelfsignal.functions.geo import haversine_distance
from shelfsignal.functions.keys import composite_key, surrogate_key
from shelfsignal.functions.text import sql_string_literal
from shelfsignal.functions.urls import url_host, url_parameter, url_path
from tests.helpers import frame, to_decimal


def evaluate(spark, *expressions):
    return tuple(spark.range(1).select(*expressions).first())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text_format", "readable", "unreadable"),
    [
        (
            text_formats.UPC,
            {" 007 ": 7, "9" * 18: 10**18 - 1},
            ["1" * 19, "-1", "7\n", "٧"],
        ),
        (
            text_formats.UNITS,
            {"-3": -3, "-0": 0},
            ["12.0", "+1", "1,000", "1234567890", "-"],
        ),
        (
            text_formats.MONEY,
            {"-4.9951": to_decimal("-4.9951")},
            ["$1", ".5", "5.", "1e3", "1.00005"],
        ),
        (
            text_formats.CURRENCY,
            {"-$1,234.50": to_decimal("-1234.5"), "$": None},
            ["($4.99)", "nan"],
        ),
        (
            text_formats.ISO_DATE,
            {" 2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-8", "2025", "0000-01-01", "1/8/2025"],
        ),
        (
            text_formats.MONTH_FIRST_DATE,
            {"1/8/2025": date(2025, 1, 8), "01/08/2025 ": date(2025, 1, 8)},
            ["13/1/2025", "1/8/25", "2025-01-08"],
        ),
    ],
)
def test_text_formats(spark, configure, ansi, text_format, readable, unreadable):
    configure({"spark.sql.ansi.enabled": ansi})
    readable = readable | dict.fromkeys([None, "", "  "])
    df = frame(spark, "text STRING", [(text,) for text in [*readable, *unreadable]])
    expressions = (
        text_format.is_readable("text"),
        text_format.cast_if_readable("text"),
    )
    for text, is_readable, value in df.selectExpr("text", *expressions).collect():
        assert (is_readable, value) == (text in readable, readable.get(text)), text


CELLS = st.lists(
    st.text(alphabet="ab ,;|\t\"\\#é'", max_size=6), min_size=1, max_size=5
)


@pytest.mark.parametrize("delimiter", [",", "\t"])
@settings(max_examples=10, deadline=None, derandomize=True)
@given(records=st.lists(CELLS, min_size=40, max_size=40))
def test_csv_fields_round_trip(spark, delimiter, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    lines_df = frame(
        spark, "line STRING", [(line,) for line in buffer.getvalue().splitlines()]
    )
    parsed_df = lines_df.select(
        parse_csv_fields("line", ["a", "b", "c"], delimiter), split_csv_line("line")
    )
    for record, (leading_fields, all_fields) in zip(
        records, parsed_df.collect(), strict=True
    ):
        assert list(leading_fields) == [
            field or None for field in [*record, "", ""][:3]
        ]
        assert delimiter != "," or all_fields == record


def test_long_quoted_field_is_not_truncated(spark):
    field = 'say "hi", ' * 20_000
    line = lit('"' + field.replace('"', '""') + '",x')
    assert evaluate(
        spark, split_csv_line(line), parse_csv_fields(line, ["a"])["a"]
    ) == ([field, "x"], field)


def test_sql_string_literal_round_trip(spark):
    text = "Member's \\ Deal"
    assert evaluate(spark, expr(sql_string_literal(text))) == (text,)


def test_week_functions_match_standard_library(spark):
    days = [date(2019, 12, 20) + timedelta(n) for n in range(1500)]
    date_parts_df = frame(spark, "day DATE", [(day,) for day in days]).select(
        dates.week_of_year("day"),
        dates.week_of_year("day", iso=True),
        dates.day_of_week("day", iso=True),
        dates.period_start("day", "iso_week"),
        dates.period_end("day", "business_week"),
    )
    for day, row in zip(days, date_parts_df.collect(), strict=True):
        monday = day - timedelta(day.weekday())
        wednesday = day + timedelta((2 - day.weekday()) % 7)
        assert tuple(row) == (
            int(day.strftime("%U")),
            *day.isocalendar()[1:],
            monday,
            wednesday,
        )


def test_periods_between_counts_boundaries_not_durations(spark):
    saturday = lit(date(2022, 12, 31))
    sunday = lit(date(2023, 1, 1))
    periods = ("day", "week", "iso_week", "month", "quarter", "year")
    forward = evaluate(
        spark, *(dates.periods_between(saturday, sunday, p) for p in periods)
    )
    backward = evaluate(
        spark, *(dates.periods_between(sunday, saturday, p) for p in periods)
    )
    assert (forward, backward) == ((1, 1, 0, 1, 1, 1), (-1, -1, 0, -1, -1, -1))

    before, after = (
        lit(datetime(2025, 1, 1, *t, tzinfo=UTC)) for t in [(9, 59), (10, 1)]
    )
    boundary_counts = (
        timestamps.time_periods_between(before, after, p) for p in ("hour", "minute")
    )
    assert evaluate(spark, *boundary_counts) == (1, 2)


@pytest.mark.parametrize(
    ("period", "offset", "first", "last"),
    [
        ("day", -1, date(2024, 3, 30), date(2024, 3, 30)),
        ("week", 1, date(2024, 4, 7), date(2024, 4, 13)),
        ("month", -1, date(2024, 2, 1), date(2024, 2, 29)),
    ],
)
def test_relative_periods(spark, period, offset, first, last):
    days_df = frame(
        spark, "day DATE", [(date(2024, 1, 1) + timedelta(n),) for n in range(150)]
    )
    filtered_df = days_df.filter(
        dates.in_relative_period("day", lit(date(2024, 3, 31)), period, offset)
    )
    assert tuple(filtered_df.agg(F.min("day"), F.max("day")).first()) == (first, last)


def test_local_timestamp_ignores_session_dst_gap(spark):
    # 02:30 on this day does not exist in Auckland, the test session's time zone.
    instant = lit(datetime(2025, 9, 28, 6, 30, 0, 999_999, tzinfo=UTC))
    local_time = timestamps.to_local_timestamp(instant, "America/Toronto")
    converted_time = timestamps.convert_timezone(
        local_time, "America/Toronto", "America/Vancouver"
    )
    formatted = evaluate(
        spark, *map(timestamps.clock_text, (local_time, converted_time))
    )
    assert formatted == ("2025-09-28 02:30:00", "2025-09-27 23:30:00")


def test_epochs_round_down_before_1970(spark):
    instant = timestamps.from_epoch(lit(-1), "micros")
    epochs = (timestamps.to_epoch(instant, unit) for unit in ("seconds", "millis"))
    assert evaluate(spark, *epochs, timestamps.utc_date(instant)) == (
        -1,
        -1,
        date(1969, 12, 31),
    )


def test_timestamp_or_now_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        timestamps.timestamp_or_now(datetime(2025, 1, 1))


def test_null_safe_arithmetic(spark):
    two = lit(2)
    zero = lit(0)
    null = lit(None).cast("int")
    results = (
        safe_add(two, null, two),
        safe_subtract(null, two, two),
        safe_divide(two, zero),
    )
    assert evaluate(spark, *results) == (4, -4, None)


def test_composite_and_surrogate_keys_with_null_field(spark):
    fields = [lit("é"), lit(None).cast("string"), lit("7")]
    expected = hashlib.md5("é-?-7".encode()).hexdigest()
    assert evaluate(spark, composite_key(*fields), surrogate_key(fields, "?")) == (
        None,
        expected,
    )


def test_haversine_distance_to_antipode(spark):
    coordinates = [lit(degrees) for degrees in (12.5, -30.0, -12.5, 150.0)]
    miles, km = evaluate(
        spark, *(haversine_distance(*coordinates, unit) for unit in ("mi", "km"))
    )
    assert (miles, km) == pytest.approx((12443.85, 20026.38), abs=0.01)


@pytest.mark.parametrize(
    ("url", "pieces"),
    [
        ("https://a.example:80/x/y?p=1&source=mail&q", ("a.example:80", "x/y", "mail")),
        ("a.example?source=", ("a.example", "", None)),
        (None, (None, None, None)),
    ],
)
def test_extracts_url_components(spark, url, pieces):
    url = lit(url).cast("string")
    assert (
        evaluate(spark, url_host(url), url_path(url), url_parameter(url, "source"))
        == pieces
    )
