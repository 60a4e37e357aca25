"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Its result is materialized to shared storage before the next stage starts.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``. Texts are never
truncated, extra columns pass through unchanged (including nulls), and empty input produces
empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from shelfsignal.llm.decontamination import detect_contamination
from shelfsignal.llm.jaccard_join import similar_documents
from shelfsignal.llm.line_dedup import remove_repeated_lines
from shelfsignal.llm.mixing import replicate_documents
from shelfsignal.llm.quality import grade_documents
from shelfsignal.llm.queries import (
    CLEAN,
    fit_quality_model,
    read_table,
    build_standard_mix,
)
from shelfsignal.llm.tables import deduplicate_by_key, stored
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.storage.scratch import delete_materialized, materialize_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic, and those whose text is null or has no words.

    The model is trained on ``labels``. With fewer than two distinct grades, all documents are kept.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    grades = grade_documents(
        docs, fit_quality_model(training_docs, labels), min_grade=CLEAN
    )
    return _exclude_documents(docs, grades.filter("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, update ``n_chars``, and drop documents that become blank.

    Texts that are already null or blank pass through unchanged.
    """
    passthrough = struct("*").dropFields("text").alias("row")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", passthrough))
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("long"))
    filtered_df = deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return filtered_df.select(*(row[name].alias(name) for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard 0.8 on 5-word shingles).

    Documents whose text is null or has no words are not clustered and are kept.
    """
    return _exclude_documents(docs, similar_documents(docs, 5, 0.8).filter("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a ``benchmark`` item. Null and zero-word texts are kept."""
    contamination_df = detect_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, contamination_df.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, numbering the copies in ``copy_no``.

    Null and zero-word texts are excluded. A null source is treated as a separate source.
    """
    return replicate_documents(docs, build_standard_mix(docs))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    docs = deduplicate_by_key(docs)
    excluded = broadcast_if_small(stored(excluded.select("doc_id")))
    return docs.join(excluded, docs["doc_id"] == excluded["doc_id"], "left_anti")
