"""Tests for data quality checks and their options, using data with known defects."""

import random
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, floor

from shelfsignal.quality import checks
from tests.helpers import to_multiset, frame, collect_ordered_values, physical_plan


@pytest.fixture
def tables(spark):
    items = [
        (1, "a", 1),
        (2, "a", 2),
        (3, "b", -1),
        (4, None, None),
        (5, None, None),
        (6, "", 0),
    ]
    return {
        "items": frame(spark, "id INT, code STRING, price INT", items),
        "codes": frame(spark, "known STRING", [("b",), ("b",), (None,), ("z",)]),
    }


def test_group_missing_from_one_table_counts_as_zero_rows(spark):
    a = frame(spark, "g STRING", [("both",), ("a",), (None,)])
    b = frame(spark, "g STRING", [("both",), ("b",), (None,), (None,)])
    mismatches = checks.find_row_count_mismatches(a, b, ["g"])
    assert set(to_multiset(mismatches)) == {
        ("a", 1, 0, 1),
        ("b", 0, 1, 1),
        (None, 1, 2, 1),
    }
    assert set(to_multiset(checks.find_fewer_rows_violations(a, b, ["g"]))) == {
        ("a", 1, 0, 1),
        ("both", 1, 1, 1),
    }
    assert checks.find_fewer_rows_violations(a, b).isEmpty()
    differences = checks.find_frequency_differences(a, b, "g")
    assert set(to_multiset(differences)) == {
        ("a", "a", 1),
        ("b", "b", 1),
        ("a", None, 1),
        ("b", None, 2),
    }


def test_set_differences_with_rounding_and_exclusions(spark):
    a = frame(
        spark,
        "k STRING, v DOUBLE, note STRING",
        [(None, 1.004, "x"), (None, 1.004, "x")],
    )
    b = frame(spark, "k STRING, v DOUBLE, note STRING", [(None, 1.0, "y")])
    assert checks.find_set_differences(a, b, exclude=["NOTE"], precision=2).isEmpty()
    differences = checks.find_set_differences(a, b, columns=["v"])
    assert to_multiset(differences) == Counter(
        [("a_minus_b", 1.004), ("b_minus_a", 1.0)]
    )
    with pytest.raises(ValueError, match="not both"):
        checks.find_set_differences(a, b, columns=["v"], exclude=["k"])


@pytest.mark.parametrize(
    ("gaps", "zero_length_allowed", "failing"),
    [
        ("allowed", True, [4, 20]),
        ("allowed", False, [4, 10, 20]),
        ("required", True, [0, 4, 20]),
        ("forbidden", True, [2, 4, 6, 10, 20]),
    ],
)
def test_range_violations_respect_gap_and_length_options(
    spark, gaps, zero_length_allowed, failing
):
    ranges = frame(
        spark, "a INT, b INT", [(0, 2), (2, 3), (4, 7), (6, 8), (10, 10), (20, None)]
    )
    violations = checks.find_range_violations(
        ranges, "a", "b", (), gaps, zero_length_allowed
    )
    assert collect_ordered_values(violations, "a", by="a") == failing


@pytest.mark.parametrize("slices", ["quantiles", "given"])
def test_ungrouped_sequence_is_checked_across_slice_boundaries(spark, slices):
    numbers = sorted(random.Random(1).choices(range(3000), k=4000))
    expected = Counter((b, a) for a, b in pairwise(numbers) if b != a + 1)
    df = frame(spark, "n BIGINT", [(n,) for n in [None, *numbers]]).repartition(5)
    slice_by = floor(col("n") / 100) if slices == "given" else None
    assert (
        to_multiset(checks.find_sequence_breaks(df, "n", slice_by=slice_by)) == expected
    )


def test_sequence_breaks_with_month_and_hour_intervals(spark):
    rows = [
        (date(2025, n, 1), datetime(2025, 1, 1, n, tzinfo=UTC), n)
        for n in (1, 3, 5, 8, 10)
    ]
    df = frame(spark, "month DATE, hour TIMESTAMP, n INT", rows)
    for period in ("month", "hour"):
        assert to_multiset(checks.find_sequence_breaks(df, period, 2, period), "n") == {
            (8,): 1
        }


def test_freshness_thresholds_are_exclusive(spark):
    now = datetime(2025, 1, 9, tzinfo=UTC)
    epsilon = timedelta(microseconds=1)
    load_times = [
        now - timedelta(hours=hours) - epsilon * late
        for hours in (1, 2)
        for late in (0, 1)
    ]
    df = frame(spark, "n INT, last_loaded_at TIMESTAMP", enumerate([*load_times, None]))
    statuses = collect_ordered_values(
        checks.add_freshness_status(df, now, warn_hours=1, error_hours=2),
        "status",
        by="n",
    )
    assert statuses == ["pass", "warn", "warn", "error", "error"]


def test_constant_null_and_blank_checks_without_grouping(spark):
    df = frame(
        spark, "same STRING, none STRING", [(" ", None), (" ", None), (None, None)]
    )
    assert to_multiset(checks.find_constant_groups(df, "same")) == {(" ", 3): 1}
    assert checks.find_constant_groups(df, "none").isEmpty()
    assert to_multiset(checks.find_all_null_groups(df, "none")) == {(3,): 1}
    assert (
        checks.find_not_null_proportion_violations(
            df, "same", at_least=0.1, at_most=0.5
        ).count()
        == 1
    )
    assert checks.find_failing_rows(df, checks.is_not_blank("same")).count() == 2
    assert checks.find_failing_rows(
        df, checks.is_not_blank("same", trim=False)
    ).isEmpty()


def test_set_differences_ignore_duplicates_without_hash_aggregation(spark):
    a = frame(
        spark,
        "x STRING, y STRING",
        [("p", None)] * 3 + [("q", "q")] * 2 + [(None, None)],
    )
    b = frame(
        spark,
        "x STRING, y STRING",
        [(None, "p")] * 2 + [("q", "q")] * 3 + [(None, None)],
    )
    differences = checks.find_set_differences(a, b)
    assert "HashAggregate" not in physical_plan(differences)
    assert to_multiset(differences) == {
        ("a_minus_b", "p", None): 1,
        ("b_minus_a", None, "p"): 1,
    }
