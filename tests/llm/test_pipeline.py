"""Test the corpus pipeline stages individually and end to end."""

import os
import random
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfsignal.llm.queries import read_table
from shelfsignal.llm.tables import stored
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    replace_random_words,
    generate_words,
    make_dirty_input,
)

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, texts):
    """Build a synthetic documents DataFrame from texts keyed by ID, with null metadata columns."""
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def test_each_stage_processes_previous_stage_output(spark, training_dir):
    docs_df, stage_outputs = read_table(spark, training_dir, "documents"), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, training_dir))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})
    quality_filtered, line_deduped, doc_deduped, decontaminated = stage_outputs
    assert (
        quality_filtered.keys() > line_deduped.keys()
        and line_deduped.items() >= doc_deduped.items() > decontaminated.items()
    )

    labels = read_table(spark, training_dir, "labels").collect()
    misclassified = [
        row
        for row in labels
        if (row.doc_id in quality_filtered) != (row.quality > row.toxic)
    ]
    assert len(misclassified) <= 0.02 * len(labels)
    line_counts = Counter(
        line.strip() for text in line_deduped.values() for line in text.split("\n")
    )
    assert {line for line, count in line_counts.items() if count > 1} <= {""}
    benchmark_items = read_table(spark, training_dir, "benchmark").collect()
    assert not any(
        item.text in text
        for item in benchmark_items
        for text in decontaminated.values()
    )

    mix_rows = corpus_pipeline.run(spark, training_dir).collect()
    assert all(
        row.text == decontaminated[row.doc_id] and row.n_chars == len(row.text)
        for row in mix_rows
    )
    assert len({(row.doc_id, row.copy_no) for row in mix_rows}) == len(mix_rows)
    word_count = sum(len(text.split()) for text in decontaminated.values())
    assert sum(len(row.text.split()) for row in mix_rows) == pytest.approx(
        1.5 * word_count, rel=0.03
    )


def test_runs_without_library_installed_on_executors(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(corpus_pipeline.__file__)!r})
import corpus_pipeline
from shelfsignal.session import build_session
assert corpus_pipeline.run(build_session("local[2]"), {os.path.abspath(sample_dir)!r}).count()
"""
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )


def test_keeps_one_document_per_near_duplicate_cluster(spark, sample_dir):
    rng = random.Random(1)
    words = generate_words(rng, 400)
    variants = [replace_random_words(rng, words, edits) for edits in (60, 2, 0, 2)]
    docs_df = make_documents(spark, dict(enumerate(map(" ".join, variants))))
    assert collect_by_id(
        STAGES["ngram_jaccard_join"](spark, docs_df, sample_dir)
    ).keys() == {0, 1}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", {3, 6}),
        ("line_dedup", {0, 1, 2, 3}),
        ("ngram_jaccard_join", {0, 1, 2, 3}),
        ("benchmark_decontamination", {0, 1, 2}),
        ("source_mix", {3, 6}),
    ],
)
def test_handles_edge_case_rows(spark, training_dir, name, expected):
    clean_records = read_table(spark, training_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_records = (
        read_table(spark, training_dir, "documents")
        .join(clean_records, "doc_id")
        .collect()
    )
    benchmark_item = read_table(spark, training_dir, "benchmark").first()
    long_text = "\n".join(row.text for row in [*clean_records, benchmark_item])
    docs_df = make_dirty_input(
        make_documents(spark, {0: None, 1: "", 2: " \n", 3: long_text, 6: long_text})
    )
    docs_df = docs_df.withColumn("odd.name", lit(1))

    result_df = STAGES[name](spark, docs_df, training_dir)
    rows = result_df.drop("text").collect()
    assert result_df.drop("copy_no").dtypes == docs_df.dtypes
    assert {row.doc_id for row in rows} == expected
    assert len(rows) == len(expected) + (name == "source_mix")
    assert {row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name):
    assert STAGES[name](spark, make_documents(spark, {}), sample_dir).collect() == []
