"""Tests for tokenization, duplicate keys, union-find and tile assignment."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from shelfsignal.llm.components import EDGE_SCHEMA, connected_components
from shelfsignal.llm.tables import sample_rows, deduplicate_by_key, prepare_texts
from shelfsignal.llm.tiles import assign_tiles
from shelfsignal.llm.words import (
    VERBATIM,
    SpanHashes,
    split_normalized_words,
    split_words,
)
from tests.llm.corpora import collect_by_id, find_connected_components, words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaaab\0é😀 \n\v\xa0", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()), VERBATIM)
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = split_normalized_words(pa.array(["“Éa”—b\xa0«C»!", "éa b c"]))
    first_hash, second_hash = SpanHashes(words.hashes()).of(np.array([0, 3]), 3)
    assert words.counts.tolist() == [3, 3] and first_hash == second_hash


def test_deduplication_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert collect_by_id(prepare_texts(docs), "text") == {1: ("b",), 2: ("",)}
    assert deduplicate_by_key(docs).count() == 2


def test_prefiltered_sample_matches_full_sort_by_hash(spark):
    df = spark.range(100_000)
    assert sample_rows(df, ["id"], 50).collect() == df.orderBy(xxhash64("id")).take(50)


def test_invalid_utf8_is_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert prepare_texts(docs).first().text == "a�b"


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], node) for node in nodes[300:580]),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), task_links=100
    )
    expected = find_connected_components(nodes, edges)
    assert collect_by_id(roots, "root") == {
        n: (root,) for n, root in expected.items() if n != root
    }


def test_tiles_cover_cross_label_pairs_without_pairing_all_duplicates(spark):
    labels = {member: member if member < 12 else 99 for member in range(400)}
    rows = [(7, member, label, 1) for member, label in labels.items()]
    members = spark.createDataFrame(rows, "group long, id long, label long, load long")
    tiles = defaultdict(list)
    for row in assign_tiles(members, capacity=10).collect():
        tiles[row.tile].append(row.id)
    covered_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert covered_pairs >= {
        (a, b) for a, b in combinations(labels, 2) if labels[a] != labels[b]
    }
    assert len(tiles) == 2 * 39 + 1 and max(map(len, tiles.values())) < 35
