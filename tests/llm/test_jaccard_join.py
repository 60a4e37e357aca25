"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfsignal.llm.jaccard_join import similar_documents
from shelfsignal.llm.signature_tree import build_tree, find_candidate_pairs
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    make_corpus,
    replace_random_words,
    find_connected_components,
    generate_words,
    make_dirty_input,
    words_of,
)

RESULT_COLUMNS = "n_shingles", "component_id", "n_linked"


def brute_force_jaccard_join(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    count_members = [*roots.values()].count
    return {
        doc_id: (len(shingles[doc_id]), root, count_members(root) - 1)
        for doc_id, root in roots.items()
    }


@pytest.mark.parametrize(
    ("length", "percent", "block"), [(4, 85, 2**19), (4, 85, 900), (5, 80, 900)]
)
def test_components_match_brute_force(spark, length, percent, block):
    rng = random.Random(4)
    footer = generate_words(rng, 15)
    texts = [generate_words(rng, rng.randint(0, 40)) + footer for _ in range(100)]
    for num_words, num_copies, max_edits in ((100, 120, 4), (30, 20, 1), (600, 8, 25)):
        original = generate_words(rng, num_words)
        texts += [
            replace_random_words(rng, original, rng.randint(0, max_edits))
            for _ in range(num_copies)
        ]
    chain_words = [f"w{i}" for i in range(300)]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 7)]
    # With four-word shingles, Jaccard similarity is 17/20 (at the threshold) and 16/19 (just below).
    texts += [
        [f"{prefix}{i}" for i in range(n)]
        for prefix, n in zip("aabb", (23, 20, 22, 19))
    ]
    texts = dict(zip(rng.sample(range(-300, 300), len(texts)), map(" ".join, texts)))
    result = similar_documents(make_corpus(spark, texts), length, percent / 100, block)
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force_jaccard_join(
        texts, length, percent
    )


def test_signature_tree_prunes_dissimilar_pairs():
    tokens = np.random.default_rng(0).integers(2**62, size=(300, 50))
    tokens[250, :47] = tokens[3, :47]
    tree = build_tree(np.full(300, 50), tokens.ravel())
    assert np.array(find_candidate_pairs(tree, Fraction(85, 100))).tolist() == [
        [3],
        [250],
    ]


def test_signature_bit_collisions_do_not_cause_false_negatives():
    tokens = np.tile(np.arange(4) * 64, 2)
    left, right = find_candidate_pairs(
        build_tree(np.array([4, 4]), tokens), Fraction(1)
    )
    assert (left.tolist(), right.tolist()) == ([0], [1])


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(1), 100_000))
    texts = [None, None, "", " \n", "Two Words", "two\twords", "two", "É", "é"]
    texts = dict(enumerate([*texts, long_text, f"{long_text} end"]))
    result = similar_documents(make_dirty_input(make_corpus(spark, texts)))
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force_jaccard_join(
        texts, 5, 80
    )


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(make_corpus(spark, {})).collect() == []
