"""Test the ordinal quality classifier on held-out ratings."""

import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from shelfsignal.llm.quality import fit_ordinal_model, grade_documents
from shelfsignal.llm.queries import CLEAN, fit_quality_model, read_table
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    generate_words,
    make_dirty_input,
)

RATINGS_SCHEMA = "doc_id long, grade int"
RESULT_COLUMNS = "expected_grade", "tail_probability", "kept"


def generate_rated_texts(count):
    """Generate synthetic grades and texts, with more spam tokens in lower-graded texts."""
    rng = random.Random(3)
    grades = {doc_id: rng.choice((1, 2, 4, 5)) for doc_id in range(count)}
    texts = {
        doc_id: " ".join(generate_words(rng, 60) + ["spam"] * (5 - grade) ** 2)
        for doc_id, grade in grades.items()
    }
    return grades, texts


def test_predicts_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = fit_quality_model(docs_df, labels_df.filter(~is_held_out))
    predictions_df = grade_documents(docs_df, model, CLEAN).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    by_category = predictions_df.groupBy(
        expr("if(quality = 0, 'junk', if(toxic = 1, 'toxic', 'clean'))")
    )
    keep_rates = dict(by_category.agg(avg(col("kept").cast("int"))).collect())
    assert (
        keep_rates["clean"] >= 0.99
        and keep_rates["junk"] <= 0.01
        and keep_rates["toxic"] <= 0.1
    ), keep_rates


def test_expected_grades_approximate_held_out_ratings(spark):
    grades, texts = generate_rated_texts(600)
    docs_df = make_corpus(spark, texts)
    model = fit_ordinal_model(
        docs_df, spark.createDataFrame([*grades.items()][:400], RATINGS_SCHEMA)
    )
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    result = collect_by_id(
        grade_documents(docs_df.filter("doc_id >= 400"), model, min_grade=4),
        *RESULT_COLUMNS,
    )
    assert (
        np.mean(
            [abs(grade - grades[doc_id]) for doc_id, (grade, _, _) in result.items()]
        )
        < 0.15
    )
    assert all(
        is_kept == (grades[doc_id] >= 4) for doc_id, (_, _, is_kept) in result.items()
    )


@pytest.mark.parametrize("bound", [{"max_rows": 1}, {"max_bytes": 700}])
def test_training_sample_respects_size_limits(spark, bound):
    grades, texts = generate_rated_texts(50)
    ratings_df = spark.createDataFrame([*grades.items()], RATINGS_SCHEMA)
    assert (
        len(fit_ordinal_model(make_corpus(spark, texts), ratings_df, **bound).grades)
        == 1
    )


def test_handles_edge_case_rows(spark):
    grades, texts = generate_rated_texts(100)
    clean_text = " ".join(generate_words(random.Random(1), 100_000))
    texts |= {
        -1: None,
        -2: "",
        -3: " \n",
        -4: clean_text,
        -6: clean_text + " spam" * 50_000,
    }
    ratings = [
        *grades.items(),
        *grades.items(),
        (-1, 5),
        (-2, None),
        (None, 1),
        (999, 3),
    ]
    docs_df = make_dirty_input(make_corpus(spark, texts))
    model = fit_ordinal_model(docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    result = collect_by_id(
        grade_documents(docs_df, model, min_grade=4), *RESULT_COLUMNS
    )
    assert result.keys() == texts.keys()
    assert result[-1] == result[-2] == result[-3] == (1, 0, False)
    assert result[-4][2] and not result[-6][2]


def test_handles_empty_ratings_or_documents(spark):
    docs_df = make_corpus(spark, {1: "text"})
    empty_df = make_corpus(spark, {})
    model = fit_ordinal_model(docs_df, spark.createDataFrame([], RATINGS_SCHEMA))
    assert collect_by_id(
        grade_documents(docs_df, model, min_grade=1), *RESULT_COLUMNS
    ) == {1: (None, None, True)}
    model = fit_ordinal_model(empty_df, spark.createDataFrame([(1, 1)], RATINGS_SCHEMA))
    assert grade_documents(empty_df, model, min_grade=1).collect() == []
