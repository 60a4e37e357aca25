"""Tests for general-purpose operators against hand-computed and brute-force results."""

import calendar
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, count_distinct

from shelfsignal.functions import dates
from shelfsignal.operators import calendars, graph, reshape
from shelfsignal.operators.spatial import find_pairs_within_distance
from tests.helpers import to_multiset, frame, collect_ordered_values


def test_generate_series_and_date_spine_bounds(spark):
    assert to_multiset(calendars.generate_series(spark, 2)) == Counter([(1,), (2,)])
    with pytest.raises(ValueError, match="positive"):
        calendars.generate_series(spark, 0)
    start = date(2024, 1, 31)
    months = calendars.date_spine(spark, start, date(2024, 4, 30), "month")
    assert [day for (day,) in months.collect()] == [
        start,
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    hours = calendars.date_spine(spark, start, start + timedelta(1), "hour").collect()
    assert (len(hours), hours[-1].date_hour) == (24, datetime(2024, 1, 31, 23))
    assert calendars.date_spine(spark, start, start - timedelta(5)).isEmpty()


def test_count_rows_by_period_zero_fills_empty_months(spark):
    rows = [("a", date(2025, 1, 9)), ("a", date(2025, 1, 20)), (None, date(2030, 1, 1))]
    df = frame(spark, "g STRING, day DATE", rows)
    bounds = (date(2025, 1, 1), date(2025, 3, 1))
    counts = calendars.count_rows_by_period(
        df, col("day"), ["g"], *bounds, period="month"
    )
    actual = {(group, day.month): count for group, day, count in counts.collect()}
    assert actual == {("a", 1): 2, ("a", 2): 0, (None, 1): 0, (None, 2): 0}


@pytest.mark.parametrize(
    ("rule", "ends"), [("containing", [8] * 7), ("signed", [8] * 3 + [15] * 4)]
)
def test_business_week_rules(spark, rule, ends):
    days = calendars.date_spine(spark, date(2025, 1, 2), date(2025, 1, 9))
    weeks = frame(spark, "week_end_date DATE, w_no BIGINT, week_index BIGINT", [])
    calendar_df = calendars.build_business_calendar(days, weeks, rule)
    assert [
        end.day
        for end in collect_ordered_values(calendar_df, "week_end_date", by="date")
    ] == ends


@pytest.mark.parametrize(
    "fiscal",
    [
        calendars.FiscalYear(12, dates.MONDAY, 0),
        calendars.FiscalYear(2, dates.THURSDAY, 1),
    ],
)
def test_fiscal_calendar_matches_brute_force(spark, fiscal):
    def get_year_end(year):
        year_month = (year + fiscal.year_shift, fiscal.closing_month)
        month_end = date(*year_month, calendar.monthrange(*year_month)[1])
        candidates = (month_end + timedelta(n) for n in sorted(range(-7, 8), key=abs))
        return next(
            day
            for day in candidates
            if (day.isoweekday() + 1) % 7 + 1 == fiscal.first_weekday
        )

    expected = Counter()
    for year in range(2015, 2028):
        year_start = get_year_end(year - 1) + timedelta(1)
        weeks = [
            (p, w + 1)
            for p, length in enumerate([4, 5, 4] * 4, 1)
            for w in range(length)
        ]
        for n in range((get_year_end(year) - year_start).days + 1):
            expected[
                year_start + timedelta(n), year, n // 7 + 1, *[*weeks, (12, 5)][n // 7]
            ] += 1
    columns = ("year_number", "week_of_year", "period_number", "week_of_period")
    calendar_df = calendars.build_fiscal_calendar(spark, 2015, 2027, fiscal)
    assert (
        to_multiset(calendar_df, "date_day", *(f"fiscal_{name}" for name in columns))
        == expected
    )
    assert any(week == 53 for _, _, week, *_ in expected)


def test_union_by_name_with_casts(spark):
    tables = {
        "a": frame(spark, "id INT, size INT, other INT", [(1, 2, 0)]),
        "b": frame(spark, "SIZE STRING", [("big",)]),
    }
    union_df = reshape.union_tables(
        tables, include=["ID", "size"], column_types={"Size": "string"}
    )
    assert to_multiset(union_df) == Counter([("a", 1, "2"), ("b", None, "big")])
    with pytest.raises(ValueError, match="not both"):
        reshape.union_tables(tables, include=["id"], exclude=["size"])


def test_pivot_counts_by_default_and_can_count_distinct_values(spark):
    df = frame(
        spark, "kind STRING, store INT", [("it's", 1), ("it's", 1), ("b", 2), (None, 3)]
    )
    counts = reshape.pivot(df, [], "kind", ["it's", "never"], prefix="n_")
    assert counts.first().asDict() == {"n_it's": 2, "n_never": 0}
    store_counts = reshape.pivot(
        df, [], "kind", ["it's"], "store", count_distinct, otherwise=None
    )
    assert to_multiset(store_counts) == {(1,): 1}


def test_unpivot_keeps_nulls_and_removes_columns(spark):
    df = frame(spark, "id INT, `a.b` INT, c BOOLEAN, secret INT", [(1, None, True, 9)])
    unpivoted_df = reshape.unpivot(df, ["id"], remove=["SECRET"])
    assert to_multiset(unpivoted_df) == Counter([(1, "a.b", None), (1, "c", "true")])
    assert reshape.select_star(df, ["ID", "secret"], suffix="_x").columns == [
        "a.b_x",
        "c_x",
    ]


def test_top_values_break_ties_by_value(spark):
    df = frame(spark, "v STRING", [(value,) for value in "cbbaadddd"])
    assert [row.v for row in reshape.get_top_values(df, "v").collect()] == list("dabc")
    top_values = reshape.get_top_values(df, "v", limit=2, where="v <> 'd'")
    assert to_multiset(top_values) == Counter([("a", 2, 1), ("b", 2, 2)])


def test_histogram_assigns_boundary_values_to_upper_bucket(spark):
    df = frame(spark, "v DOUBLE", [(value,) for value in (0.9, 1.0, 2.9, 3.0, 5.0)])
    assert dict(reshape.histogram(df, "v", 1, 5, 2).collect()) == {
        0: 1,
        1: 2,
        2: 1,
        3: 1,
    }


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [*pairwise(chain), *((1999, n) for n in range(1000, 1999))]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    calls, large_star = [], graph._large_star
    monkeypatch.setattr(
        graph, "_large_star", lambda df: calls.append(1) or large_star(df)
    )
    actual = graph.connected_components(
        frame(spark, "a INT, b INT", [*edges, (5, 5), (7, None)])
    )
    roots = ((node, min(members)) for node, members in components.items())
    assert to_multiset(actual) == Counter(
        (node, root) for node, root in roots if node != root
    )
    assert len(calls) <= 12


def test_pairs_within_distance_match_brute_force(spark):
    rng = random.Random(4)
    positions = [(45 + rng.random() / 4, -75 + rng.random() / 4) for _ in range(150)]
    positions += [(90 - rng.random() / 10, rng.uniform(-180, 180)) for _ in range(60)]
    positions += [
        (0.0, rng.choice([-1, 1]) * (180 - rng.random() / 10)) for _ in range(40)
    ]

    def distance_km(a, b):
        lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
        cos_term = math.cos(lat1) * math.cos(lat2) * math.cos(lon2 - lon1)
        return (
            3961
            * 1.60934
            * math.acos(min(1, math.sin(lat1) * math.sin(lat2) + cos_term))
        )

    indexed = list(enumerate(positions))
    rows = [(n, *position) for n, position in indexed]
    locations = frame(spark, "n INT, latitude DOUBLE, longitude DOUBLE", rows)
    expected = Counter(
        (i, j) for (i, a), (j, b) in combinations(indexed, 2) if distance_km(a, b) <= 5
    )
    assert (
        to_multiset(find_pairs_within_distance(locations, "n", 5), "a.n", "b.n")
        == expected
    )
