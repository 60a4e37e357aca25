"""Test substring deduplication against a brute-force sliding-window implementation."""

import random

import pytest

from shelfsignal.llm.substring_dedup import SuffixTreeConfig, remove_repeated_substrings
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_words,
    make_dirty_input,
    words_of,
)


def brute_force_substring_dedup(texts, window_size):
    seen_ngrams, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_indices = words_of(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen_ngrams:
                removed_indices.update(range(start, start + window_size))
            seen_ngrams.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        result[doc_id] = len(words), len(removed_indices), remaining_words
    return result


def collect_dedup_results(docs_df, config):
    rows = collect_by_id(
        remove_repeated_substrings(docs_df, config), "n_words", "n_removed", "text"
    )
    return {
        doc_id: (*counts, words_of(text)) for doc_id, (*counts, text) in rows.items()
    }


@pytest.mark.parametrize(
    "trees",
    [
        SuffixTreeConfig(),
        SuffixTreeConfig(edge_words=1, group_suffixes=100),
        SuffixTreeConfig(7, 3, 200),
    ],
)
def test_substring_dedup_matches_brute_force(spark, trees):
    rng = random.Random(5)
    passage = generate_words(rng, 26)
    original = generate_words(rng, 200)
    texts = [
        generate_words(rng, n % 4) + passage + generate_words(rng, n % 3)
        for n in range(90)
    ]
    texts += [
        replace_random_words(rng, original, edits) for edits in (0, 0, 1, 3, 8, 30)
    ]
    texts += [
        original[start : start + n] for start, n in ((3, 19), (50, 20), (170, 30))
    ]
    texts += [["la"] * n for n in (19, 21, 20, 75)] + [["tick", "tock", "é"] * 30]
    texts += [rng.choices("ab", (9, 1), k=150) for _ in range(6)]
    doc_ids = rng.sample(range(-200, 200), len(texts))
    texts = {
        doc_id: rng.choice((" ", "\n", " \t")).join(text)
        for doc_id, text in zip(doc_ids, texts)
    }
    assert collect_dedup_results(
        make_corpus(spark, texts), trees
    ) == brute_force_substring_dedup(texts, trees.window)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    texts = {1: "a b c d e f", 2: "x\n\nb c d e y\tz a b c", 3: "A b c"}
    result = collect_by_id(
        remove_repeated_substrings(
            make_corpus(spark, texts), SuffixTreeConfig(window=3)
        ),
        "text",
        "repeats",
    )
    assert result == {
        1: (texts[1], []),
        2: ("x\n\ny\tz ", [(1, 5), (7, 10)]),
        3: ("A b c", []),
    }


def test_handles_edge_case_rows(spark):
    words = generate_words(random.Random(1), 150_000)
    texts = {
        0: None,
        1: "",
        2: " \n",
        3: " ".join(words),
        4: " ".join(words[-30:]),
        6: "x" * 10**6,
    }
    assert collect_dedup_results(
        make_dirty_input(make_corpus(spark, texts)), SuffixTreeConfig()
    ) == brute_force_substring_dedup(texts, 20)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_corpus(spark, {})).collect() == []
