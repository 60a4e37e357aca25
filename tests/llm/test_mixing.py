"""Tests for per-source target sizes and systematic sampling."""

import random
from collections import Counter

import pytest

from shelfsignal.llm import mixing
from shelfsignal.llm.queries import build_standard_mix
from tests.llm.corpora import collect_by_id, make_dirty_input

SCHEMA = "doc_id long, text string, source string"
SIZES_SCHEMA = "doc_id long, source string, size long"


def test_excess_from_capped_sources_is_redistributed(spark):
    # 1500 words are allocated with weights 3, 1, 2, 3 and 1. "B", "b" and "é" are capped, in that order.
    sizes = {"B": 0, "a": 400, "b": 20, "é": 180, None: 400}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    result = collect_by_id(
        build_standard_mix(spark.createDataFrame(rows, SCHEMA)), "target"
    )
    assert [result[doc_id][0] for doc_id in range(5)] == pytest.approx(
        [0, 550, 40, 360, 550]
    )


def test_unweighted_sources_get_zero_target_and_others_are_capped(spark):
    sizes = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 90), (3, "c", 50)], SIZES_SCHEMA
    )
    weight_rows = [("a", 1.0), ("a", 2.0), ("b", None)]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    targets = collect_by_id(mixing.compute_source_targets(sizes, weights), "target")
    assert targets == {"a": (20,), "b": (0,), "c": (0,)}


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(7)
    sources = rng.choices(["hot", "a", "b", None], (6, 1, 2, 1), k=3000)
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1)) + 1)
        for doc_id, source in enumerate(sources)
    ]
    sizes = spark.createDataFrame(rows, SIZES_SCHEMA)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (3, 1, 2)), volume=0.9
    )
    plan = mixing.sample_systematically(sizes, targets).collect()
    for source in set(sources):
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < max(
            row.size for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 2
            for row in source_rows
        )

    configure(
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"}
    )
    assert set(mixing.sample_systematically(sizes, targets).collect()) == set(plan)
    assert set(mixing.sample_systematically(sizes, targets, seed=1).collect()) != set(
        plan
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, None),
        (1, "", "a"),
        (3, "x\ty\xa0z", "a"),
        (4, "w " * 200_000, "b"),
    ]
    docs = make_dirty_input(spark.createDataFrame(rows, SCHEMA))
    plan = build_standard_mix(docs)
    result = collect_by_id(plan, "size", "copies")
    assert [result[doc_id] for doc_id in (0, 1, 3)] == [
        (0, 0),
        (0, 0),
        (2, 2),
    ] and result[4][0] == 200_000
    replicated_rows = (
        mixing.replicate_documents(docs, plan).select("doc_id", "copies").collect()
    )
    assert Counter(replicated_rows) == {(3, "extra"): 2, (4, "extra"): result[4][1]}


def test_empty_input_returns_no_rows(spark):
    assert build_standard_mix(spark.createDataFrame([], SCHEMA)).collect() == []
