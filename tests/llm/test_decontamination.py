"""Tests for benchmark contamination detection, using injected leaks and brute-force alignment."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfsignal.llm import decontamination, latent_space
from shelfsignal.llm.alignment import common_subsequence
from shelfsignal.llm.decontamination import (
    ContaminationConfig,
    detect_contamination,
    find_leaks,
)
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_words,
    make_dirty_input,
)

ITEMS_SCHEMA = "item_id long, text string"


@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_common_subsequence_is_longest(pattern, text):
    lcs_lengths = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        diagonal = lcs_lengths[i, j] + (pattern[i] == text[j])
        lcs_lengths[i + 1, j + 1] = max(
            diagonal, lcs_lengths[i, j + 1], lcs_lengths[i + 1, j]
        )
    pairs = common_subsequence(pattern, text)
    assert len(pairs) == lcs_lengths[-1, -1] and all(
        pattern[i] == text[j] for i, j in pairs
    )
    assert (np.diff(pairs, axis=0) > 0).all()


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(1)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(5)]
    texts = {
        doc_id: " ".join(rng.choices(rng.choice(topics), k=70)) for doc_id in range(80)
    }
    docs = make_corpus(spark, texts).select("text")
    idf, num_passages = latent_space.compute_idf(docs)
    passages = latent_space.Passages(pa.array(texts.values()))
    matrix = latent_space.TermMatrix.over(
        latent_space.hashes_to_term_ids(passages.hashes), idf
    )
    dense = matrix.times(passages, np.diag(matrix.column_weights[:, 0]))
    assert num_passages == len(dense) == 80 * 4
    assert np.linalg.norm(dense, axis=1) == pytest.approx(1, abs=1e-5)

    vectors = latent_space.singular_vectors(
        docs.withColumn("weight", lit(1.0)), matrix, rank=5
    )
    expected = np.linalg.svd(dense, compute_uv=False)[:5]
    assert np.linalg.norm(dense @ vectors, axis=0) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(
    "search", [ContaminationConfig(), ContaminationConfig(block_bytes=40_000)]
)
def test_retrieval_has_high_recall_against_brute_force_alignment(spark, search):
    rng = random.Random(2)
    items = [generate_words(rng, rng.randint(12, 70)) for _ in range(250)]
    texts = [generate_words(rng, 150) for _ in range(100)]
    for item in items:
        paraphrase = replace_random_words(
            rng, item, int(len(item) * rng.choice((0, 0.1, 0.25)))
        )
        paraphrase.insert(rng.randrange(len(item)), "indeed")
        texts.append(
            generate_words(rng, rng.randrange(60))
            + paraphrase
            + generate_words(rng, rng.randrange(60))
        )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if len(set(item) & set(text)) > 5
        and len(common_subsequence(item, text)) >= 0.75 * len(item)
    }
    docs = make_corpus(
        spark, {doc_id: ", ".join(text).title() for doc_id, text in enumerate(texts)}
    )
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    actual = {
        (row.doc_id, row.item_id)
        for row in find_leaks(docs, benchmark, search).collect()
    }
    assert len(actual & expected) >= 0.97 * len(expected) > 230
    assert all(doc_id == item_id + 100 for doc_id, item_id in actual)


def test_loose_paraphrase_is_flagged_only_when_answer_is_nearby(spark):
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(
        word if i % 9 < 5 else "so" for i, word in enumerate(question)
    )
    texts = {
        1: f"{paraphrase} It is forty-two.",
        2: f"{paraphrase} Nobody knows.",
        3: "Forty-two",
    }
    texts |= {
        doc_id: " ".join(generate_words(random.Random(doc_id), 300))
        for doc_id in range(4, 200)
    }
    item = 7, " ".join(question), "Forty two"
    benchmark = spark.createDataFrame([item], f"{ITEMS_SCHEMA}, answer string")
    (leak,) = find_leaks(make_corpus(spark, texts), benchmark).collect()
    assert (leak.doc_id, leak.item_id, leak.start, leak.end, leak.has_answer) == (
        1,
        7,
        0,
        30,
        True,
    )


def test_detects_short_quotations(spark):
    rng = random.Random(6)
    items = [generate_words(rng, 60) for _ in range(200)]
    quotations = [item[i % 48 :][:13] for i, item in enumerate(items)]
    texts = [
        generate_words(rng, rng.randrange(99)) + quotation + generate_words(rng, 40)
        for quotation in quotations
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    leaks = find_leaks(
        make_corpus(spark, dict(enumerate(map(" ".join, texts)))), benchmark
    ).collect()
    assert len(leaks) >= 0.95 * len(items) and all(
        leak.doc_id == leak.item_id for leak in leaks
    )


def test_detects_leak_of_any_section_of_long_item(spark):
    rng = random.Random(5)
    item = generate_words(rng, 30_000)
    texts = {
        1: replace_random_words(rng, item, 3000),
        2: item[20_000:20_060],
        3: generate_words(rng, 500),
    }
    docs = make_corpus(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    result = detect_contamination(
        docs, spark.createDataFrame([(9, " ".join(item))], ITEMS_SCHEMA)
    )
    assert collect_by_id(result, "item_ids") == {1: ([9],), 2: ([9],), 3: ([],)}


def test_handles_edge_case_rows(spark):
    item, long_text = (
        " ".join(generate_words(random.Random(size), size)) for size in (40, 100_000)
    )
    items = [
        (1, item),
        (3, item),
        (4, None),
        (5, ""),
        (6, "too short"),
        (None, long_text[:300]),
    ]
    texts = {0: None, 1: "", 2: "too short", 3: f"{long_text} {item}", 4: long_text}
    benchmark = make_dirty_input(spark.createDataFrame(items, ITEMS_SCHEMA), "item_id")
    docs = make_dirty_input(make_corpus(spark, texts))
    result = collect_by_id(
        detect_contamination(docs, benchmark), "contaminated", "item_ids"
    )
    assert result == dict.fromkeys(texts, (False, [])) | {3: (True, [1, 3])}


@pytest.mark.parametrize(
    ("texts", "items"), [({}, [(1, "a b")]), ({1: "a"}, []), ({1: "a"}, [(1, "?")])]
)
def test_empty_inputs_report_no_contamination(spark, texts, items):
    result = detect_contamination(
        make_corpus(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert collect_by_id(result, "contaminated") == dict.fromkeys(texts, (False,))


def test_latent_space_is_fitted_on_all_documents_of_large_corpus(spark, monkeypatch):
    rng, fit_row_counts = random.Random(7), []
    items = [generate_words(rng, 50) for _ in range(200)]
    texts = [generate_words(rng, 400) for _ in range(2000)]
    texts += [
        generate_words(rng, 30) + replace_random_words(rng, item, 8) for item in items
    ]

    def count_and_fit(df, *args, **kwargs):
        fit_row_counts.append(df.count())
        return latent_space.singular_vectors(df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "singular_vectors", count_and_fit)
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    leaks = find_leaks(
        make_corpus(spark, dict(enumerate(map(" ".join, texts)))), benchmark
    ).collect()
    assert fit_row_counts == [len(texts) + len(items)]
    assert len(leaks) >= 0.97 * len(items)
    assert all(leak.doc_id == leak.item_id + 2000 for leak in leaks)


def test_documents_outside_guide_sample_affect_latent_space(spark):
    texts = {0: "a b", 1: "c d", 2: "c d", 3: "c d"}
    docs = make_corpus(spark, texts).select("text", lit(1.0).alias("weight"))
    passages = latent_space.Passages(pa.array(texts.values()))
    idf = np.sign(latent_space.compute_idf(docs.select("text"))[0])
    matrix = latent_space.TermMatrix.over(
        latent_space.hashes_to_term_ids(passages.hashes), idf
    )
    top_vector = latent_space.singular_vectors(
        docs, matrix, rank=1, guide=docs.filter("text = 'a b'")
    )
    assert abs(matrix.times(passages, top_vector)[:, 0]) == pytest.approx(
        [0, 1, 1, 1], abs=1e-4
    )


def test_candidate_pruning_skips_alignments_without_missing_leaks(spark, monkeypatch):
    rng, alignment_counts = random.Random(8), []
    items = [generate_words(rng, rng.randint(40, 60)) for _ in range(60)] + [
        generate_words(rng, 700)
    ]
    clean_texts = [
        generate_words(rng, 20) + item[start : start + 8]
        for item in items
        for start in range(10)
    ]
    texts = clean_texts + [
        generate_words(rng, 20) + replace_random_words(rng, item, len(item) // 3)
        for item in items
    ]
    texts += [item[-13:] + generate_words(rng, 20) for item in items]
    docs = make_corpus(spark, dict(enumerate(map(" ".join, texts)))).select(
        "doc_id", "text"
    )
    rows = [(item_id, " ".join(item), None) for item_id, item in enumerate(items)]
    benchmark = spark.createDataFrame(rows, f"{ITEMS_SCHEMA}, answer string").toArrow()
    idf, num_passages = latent_space.compute_idf(docs.select("text"))
    index = decontamination._BenchmarkIndex(
        benchmark, idf, docs.select("text"), num_passages, ContaminationConfig()
    )
    docs_table = docs.toArrow().sort_by("doc_id")

    def count_and_align(pattern, text):
        alignment_counts[-1] += 1
        return common_subsequence(pattern, text)

    def collect_leaks(table):
        alignment_counts.append(0)
        return [
            leak
            for batch in index.leaks(table.to_batches())
            for leak in batch.to_pylist()
        ]

    monkeypatch.setattr(decontamination, "common_subsequence", count_and_align)
    assert not collect_leaks(docs_table[: len(clean_texts)])
    leaks = collect_leaks(docs_table)
    index._may_leak = lambda *_: slice(None)
    assert leaks == collect_leaks(docs_table) and len(leaks) > len(items)
    assert (
        not collect_leaks(docs_table[: len(clean_texts)])
        and alignment_counts[0] < alignment_counts[-1] / 10
    )
