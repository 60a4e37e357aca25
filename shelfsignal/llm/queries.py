"""Queries that run each corpus operator on a directory of ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_replace, sha2, trim

from shelfsignal.llm import mixing, pii, quality, warc
from shelfsignal.llm.decontamination import detect_contamination
from shelfsignal.llm.embedding_dedup import near_duplicate_vectors
from shelfsignal.llm.jaccard_join import similar_documents
from shelfsignal.llm.license_templates import COMMON_NAMES, TEMPLATES
from shelfsignal.llm.licenses import scan_licenses
from shelfsignal.llm.line_dedup import remove_repeated_lines
from shelfsignal.llm.pii_candidates import PII_KINDS
from shelfsignal.llm.substring_dedup import remove_repeated_substrings
from shelfsignal.llm.tables import stored
from shelfsignal.storage.scratch import new_scratch_path

JUNK, TOXIC, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.OrdinalModel:
    """Fit a model that grades documents as junk, fluent but toxic, or clean.

    Grades are derived from the binary ``quality`` and ``toxic`` labels. Rows whose labels do not
    determine a grade are ignored.
    """
    fluent_grade_sql = f"CASE toxic WHEN 1 THEN {TOXIC} WHEN 0 THEN {CLEAN} END"
    grade_sql = (
        f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN {fluent_grade_sql} END AS grade"
    )
    return quality.fit_ordinal_model(docs, labels.selectExpr("doc_id", grade_sql))


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2.

    Each source is capped at two epochs.
    """
    sizes = mixing.document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, (3, 1, 2))
    targets = mixing.compute_source_targets(sizes, weights, volume=1.5, max_epochs=2)
    return mixing.sample_systematically(sizes, targets)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.95 and keep the first per cluster."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and hash the remaining words."""
    deduplicated = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(read_table(spark, data_dir, "documents"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity >= 0.85 over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return similar_documents(docs, shingle_words=4, min_jaccard=0.85)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and predict each document's expected grade and P(clean)."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.grade_documents(
        docs, fit_quality_model(docs, labels), min_grade=CLEAN
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document leaks, verbatim or paraphrased."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate MIT, Apache and GPL mentions in each document, and list all matched licenses."""
    common_template_ids = [TEMPLATES.index(name) for name in COMMON_NAMES]
    scan = scan_licenses(read_table(spark, data_dir, "documents"))
    scan = scan.withColumn(
        "base",
        F.filter("matches", lambda match: match.template.isin(common_template_ids)),
    )
    return scan.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and resolve each revisit record to its payload."""
    archive_dir = new_scratch_path(spark).uri
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).withColumn(
        "bytes", length("payload")
    )
    records = stored(records.drop("payload", "url"))
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to", "page_id AS response", "bytes"
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .drop("bytes")
        .join(targets, "refers_to")
    )
    return revisits.unionByName(responses, allowMissingColumns=True).selectExpr(
        "page_id",
        "bigint(bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "response AS refers_to",
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's definite PII spans, and list all spans to redact."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.detect_pii(docs, pii.default_span_model(spark))
    detections = detections.withColumn(
        "base", F.filter("spans", lambda span: span.is_certain)
    )
    count_exprs = [
        f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    ]
    digest = f"sha2({_format_spans_sql('base')}, 256) AS base_sha256"
    return detections.selectExpr(
        "doc_id", *count_exprs, digest, f"{_format_spans_sql('spans')} AS spans"
    )


def _format_spans_sql(spans_col: str) -> str:
    """Build SQL that lists spans as comma-separated ``kind:start:end``, by kind and then start."""
    rank_sql = f"array_position(array{PII_KINDS}, span.kind)"
    struct_sql = f"struct({rank_sql}, span.start, concat_ws(':', span.kind, span.start, span.end) AS name)"
    return f"array_join(sort_array(transform({spans_col}, span -> {struct_sql})).name, ',')"
