"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from shelfsignal.llm.line_dedup import LineSimilarity, remove_repeated_lines
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    find_connected_components,
    generate_words,
    make_dirty_input,
)


def brute_force_line_dedup(texts):
    lines = {
        (doc_id, n): line
        for doc_id, text in texts.items()
        for n, line in enumerate(text.split("\n"))
    }
    shingles = {
        key: {stripped[start : start + 5] for start in range(max(1, len(stripped) - 4))}
        for key, line in lines.items()
        if (stripped := line.strip())
    }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if 5 * len(shingles[left] & shingles[right])
        >= 4 * len(shingles[left] | shingles[right])
    ]
    roots = find_connected_components(lines, edges)
    retained_keys = [key for key in lines if roots[key] == key]
    return {
        doc_id: ("\n".join(lines[key] for key in retained_keys if key[0] == doc_id),)
        for doc_id in texts
    }


@pytest.mark.parametrize("block_bytes", [2**19, 1500])
def test_line_dedup_matches_brute_force(spark, block_bytes):
    rng = random.Random(2)
    lines = [generate_words(rng, rng.randint(0, 30)) for _ in range(150)] + [
        ["Home"],
        ["ok"],
    ] * 20
    for num_words, num_copies, max_edits in ((30, 120, 3), (12, 20, 2), (200, 10, 20)):
        original = generate_words(rng, num_words)
        lines += [
            replace_random_words(rng, original, rng.randint(0, max_edits))
            for _ in range(num_copies)
        ]
    for _ in range(15):
        lines.append(replace_random_words(rng, lines[-1], 6))
    rng.shuffle(lines)
    texts = {i - 9: "\n".join(map(" ".join, lines[i::40])) for i in range(40)}
    result = remove_repeated_lines(make_corpus(spark, texts), block_bytes=block_bytes)
    assert collect_by_id(result, "text") == brute_force_line_dedup(texts)


@pytest.mark.parametrize("shingles", [5, 20, 100, 1000])
def test_lines_at_threshold_share_lsh_band(shingles):
    rng, num_collisions = random.Random(shingles), 0
    for _ in range(300):
        line = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(shingles + 4))
        pair = pa.record_batch({"id": [0, 1], "line": [line, line[shingles // 5 :]]})
        left_keys, right_keys = next(LineSimilarity().band_records([pair]))[
            "key"
        ].reshape(2, -1)
        num_collisions += (left_keys == right_keys).any()
    assert num_collisions >= 296


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(1), 100_000))
    texts = {
        0: None,
        1: "",
        2: "a\n\n \n a\r\n",
        3: long_text,
        4: f"b\n{long_text} end",
        6: "a\nb",
    }
    result = remove_repeated_lines(make_dirty_input(make_corpus(spark, texts)))
    assert collect_by_id(result, "text", "n_lines", "n_removed", "lines") == {
        0: (None, 0, 0, "extra"),
        1: ("", 0, 0, "extra"),
        2: ("a\n\n \n", 5, 1, "extra"),
        3: (long_text, 1, 0, "extra"),
        4: ("b", 2, 1, "extra"),
        6: ("", 2, 2, "extra"),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark, {})).collect() == []
