"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from shelfsignal.llm.embedding_dedup import StableHash, near_duplicate_vectors
from tests.llm.corpora import collect_by_id, find_connected_components, make_dirty_input

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = "n_links", "component_id", "kept"


@pytest.mark.parametrize("block_values", [2**19, 16 * 12])
def test_link_counts_and_components_match_brute_force(spark, block_values):
    rng = np.random.default_rng(3)
    clusters = [(60, 0), (60, 0.02), (70, 0.2), (30, 0.25), (100, 10)]
    matrix = np.vstack(
        [rng.normal(size=16) + rng.normal(0, std, (n, 16)) for n, std in clusters]
    )
    matrix = rng.permutation(matrix) * rng.uniform(0.1, 9, (len(matrix), 1))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )

    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    result = near_duplicate_vectors(vectors, recall=1 - 1e-7, block_values=block_values)
    expected = {
        vec_id: (adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    }
    assert collect_by_id(result, *RESULT_COLUMNS) == expected


def test_pairs_at_threshold_share_lsh_bucket_and_orthogonal_pairs_do_not():
    bases = np.linalg.qr(np.random.default_rng(0).normal(size=(2000, 64, 2)))[0]
    anchors, orthogonal = bases[..., 0], bases[..., 1]
    lsh = StableHash.tuned(50_000, min_cosine=0.95, recall=0.999)
    anchor_buckets, similar_buckets, orthogonal_buckets = (
        np.vstack([buckets for _, buckets in lsh.buckets(unit_vectors)])
        for unit_vectors in (
            anchors,
            0.95 * anchors + math.sqrt(1 - 0.95**2) * orthogonal,
            orthogonal,
        )
    )
    assert (anchor_buckets == similar_buckets).any(axis=1).mean() >= 0.995
    assert (anchor_buckets == orthogonal_buckets).any(axis=1).mean() <= 0.002


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = {
        -1: [1e200, 1e200],
        20: [1e-200, 1e-200],
        21: [1.0, 1.0, 0.0],
        22: [-1.0, -1.0],
    }
    vectors = spark.createDataFrame([*enumerate(invalid), *valid.items()], SCHEMA)
    singletons = {
        vec_id: (0, vec_id, True) for vec_id in (*range(len(invalid)), 21, 22)
    }
    result = near_duplicate_vectors(make_dirty_input(vectors, "vec_id"))
    assert collect_by_id(result, *RESULT_COLUMNS) == singletons | {
        -1: (1, -1, True),
        20: (1, -1, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
