"""Test corpus queries on the sample tables against SQL or pure Python reference implementations."""

import hashlib
import re
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from shelfsignal.llm import queries
from shelfsignal.llm.alignment import common_subsequence
from shelfsignal.sql_definitions import get_sql_definition
from tests.comparison import assert_matches_sql
from tests.llm.corpora import ascii_lower, collect_by_id, words_of
from tests.llm.test_pii import find_high_confidence_spans

SQL_DEFINED_QUERIES = (
    "embedding_dedup",
    "substring_dedup",
    "ngram_jaccard_join",
    "warc_round_trip",
)


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(training_dir):
    return read_column_by_id(training_dir, "documents", "text")


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, training_dir, name):
    query = getattr(queries, name)
    assert assert_matches_sql(
        query(spark, training_dir), get_sql_definition(query), training_dir
    )


def test_license_scan_finds_all_license_names(spark, training_dir, texts):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    expected = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        labels_by_offset = {
            offset: label
            for label, phrase in phrases.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        expected[doc_id] = (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted({*labels_by_offset.values()})),
        )
    scan_df = queries.license_scan(spark, training_dir)
    assert (
        collect_by_id(
            scan_df, "n_words", "n_base", "first_word", "last_word", "base_labels"
        )
        == expected
    )


def test_pii_scan_counts_and_hashes_high_confidence_spans(spark, training_dir, texts):
    rows = queries.pii_scan(spark, training_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_high_confidence_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_source_mix_meets_iteratively_redistributed_targets(spark, training_dir, texts):
    source_by_id = read_column_by_id(training_dir, "documents", "source")
    word_counts = Counter()
    for doc_id, text in texts.items():
        word_counts[source_by_id[doc_id]] += len(words_of(text))
    weights = dict(zip(sorted(word_counts), cycle((3, 1, 2))))
    targets = {}
    while weights:
        budget_per_weight = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * word_counts[source]
        ]
        for source in capped_sources or [*weights]:
            targets[source] = min(
                budget_per_weight * weights.pop(source), 2 * word_counts[source]
            )

    rows = queries.source_mix(spark, training_dir).collect()
    for source, target in targets.items():
        source_rows = [row for row in rows if source_by_id[row.doc_id] == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )


def test_decontamination_agrees_with_brute_force_trigram_alignment(
    spark, training_dir, texts
):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    benchmark_items = read_column_by_id(training_dir, "benchmark", "text")
    benchmark_items = {
        item_id: tokenize(text) for item_id, text in benchmark_items.items()
    }
    overlap_ratios = Counter()
    for doc_id, text in texts.items():
        words = tokenize(text)
        trigram_offsets = {tuple(words[i : i + 3]): i for i in range(len(words))}
        for item_id, item_words in benchmark_items.items():
            for item_offset in range(len(item_words)):
                if (
                    doc_offset := trigram_offsets.get(
                        tuple(item_words[item_offset : item_offset + 3])
                    )
                ) is not None:
                    window = words[
                        max(0, doc_offset - item_offset - 10) : doc_offset
                        - item_offset
                        + len(item_words)
                        + 10
                    ]
                    ratio = len(common_subsequence(item_words, window)) / len(
                        item_words
                    )
                    overlap_ratios[doc_id, item_id] = max(
                        overlap_ratios[doc_id, item_id], ratio
                    )

    rows = queries.benchmark_decontamination(spark, training_dir).collect()
    detected_pairs = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert (
        detected_pairs
        >= {pair for pair, ratio in overlap_ratios.items() if ratio >= 0.7}
        != set()
    )
    assert all(overlap_ratios[pair] >= 0.3 for pair in detected_pairs)
