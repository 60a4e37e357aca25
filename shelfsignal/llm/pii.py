"""PII detection and redaction using boosted trees over candidate spans.

High-recall regexes generate candidate spans, trees score them on format and context features, and a
calibrated threshold per kind filters them. Text is processed only with DataFrame operations.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from shelfsignal.llm.boosting import BoostedTrees
from shelfsignal.llm.fitting import minimize, sigmoid
from shelfsignal.llm.pii_candidates import PII_KINDS, find_candidate_spans
from shelfsignal.llm.pii_examples import generate_labeled_examples
from shelfsignal.llm.tables import sample_rows, stored, prepare_texts
from shelfsignal.operators.joins import broadcast_if_small

_HOLDOUT_MODULUS = 3
_THRESHOLDS = np.arange(1, 100) / 100


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a decision threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_span_model(
    docs: DataFrame,
    spans: DataFrame,
    max_candidates: int = 50_000,
    num_trees: int = 40,
    depth: int = 5,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Train a span classifier on documents and their complete ground-truth ``spans``.

    ``spans`` has ``doc_id``, ``kind``, ``start`` and ``end``. Training uses a deterministic sample
    of at most ``max_candidates``. Candidates from about a third of the documents are held out to
    calibrate the trees (Platt scaling) and choose minimum-cost thresholds, where a false negative
    costs ``false_negative_cost`` false positives. Raises ``ValueError`` if there are no candidates.
    """
    span_keys = ["doc_id", "kind", "start", "end"]
    ground_truth = spans.select(*span_keys, lit(True).alias("is_true")).distinct()
    sampled = sample_rows(
        find_candidate_spans(prepare_texts(docs)).join(ground_truth, span_keys, "left"),
        span_keys,
        max_candidates,
    )
    is_holdout_sql = f"xxhash64(doc_id) % {_HOLDOUT_MODULUS} = 0"
    rows = sampled.selectExpr(
        "features", "is_true IS NOT NULL", "kind", is_holdout_sql
    ).collect()
    if not rows:
        raise ValueError(
            "the annotated documents hold no candidate spans to learn from"
        )
    features, labels, kinds, is_holdout = map(np.array, zip(*rows, strict=True))
    model = BoostedTrees.fit(
        features[~is_holdout], labels[~is_holdout], num_trees, depth
    )
    margins, labels, kinds = (
        model.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = _fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in PII_KINDS
    }
    return SpanModel(model, slope, intercept, thresholds)


def default_span_model(spark: SparkSession) -> SpanModel:
    """Train a model on the built-in synthetic examples."""
    examples = stored(generate_labeled_examples(spark))
    return fit_span_model(examples, examples)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return the detected ``spans``, sorted by position, and ``redacted`` text for each ``doc_id``.

    Each span has ``start`` and exclusive ``end`` code point offsets, ``kind``, ``probability`` and
    ``is_certain``. Well-formed email and IPv4 addresses, card numbers and international phone
    numbers are marked certain and always selected. Other spans are selected by the model, unless
    contained in a selected span. Redaction replaces each run of overlapping spans with ``<kind>``.

    Null text is treated as empty and has no spans. Long texts are not truncated. Rows with a null
    id are dropped, ids are deduplicated, other columns are ignored, and empty input produces an
    empty result.
    """
    texts = prepare_texts(docs)
    log_odds = model.slope * model.trees.margin_column("features") + model.intercept
    scored = find_candidate_spans(texts).withColumn(
        "probability", 1 / (1 + exp(-log_odds))
    )
    thresholds = map_from_arrays(
        lit([*model.thresholds]), lit([*model.thresholds.values()])
    )
    preceding_spans_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", desc("end"), desc("is_certain"), desc("probability"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "end", "kind", "probability", "is_certain")
    gap = when(expr("start >= covered_to"), struct("covered_to", "start", "kind"))
    spans = (
        stored(scored.drop("features"))
        .filter(col("is_certain") | (col("probability") >= thresholds[col("kind")]))
        .withColumn(
            "covered_to", coalesce(F.max("end").over(preceding_spans_window), lit(0))
        )
        .filter("is_certain OR end > covered_to")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(span)).alias("spans"),
            sort_array(collect_list(gap)).alias("gaps"),
        )
    )
    joined = texts.join(broadcast_if_small(stored(spans)), "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "coalesce(spans, array()) AS spans",
        f"if(gaps IS NULL, text, {_redaction_sql()}) AS redacted",
    )


def _redaction_sql() -> str:
    """Build SQL that joins the ``gaps``, each followed by ``<kind>``, and the trailing text.

    Gaps are sliced from fixed-width UTF-32, so seeking to an offset needs no scan. A byte order
    mark (BOM) is prepended before decoding to preserve any BOM at the start of the gap itself.
    """
    gap_bytes_sql = (
        "substr(wide, 4 * gap.covered_to + 1, 4 * (gap.start - gap.covered_to))"
    )
    segment_sql = (
        f"concat(decode(X'0000FEFF' || {gap_bytes_sql}, 'UTF-32'), '<', gap.kind, '>')"
    )
    segments_sql = f"transform(array(encode(text, 'UTF-32')), wide -> transform(gaps, gap -> {segment_sql}))[0]"
    return f"array_join({segments_sql}, '') || substr(text, array_max(spans.end) + 1)"


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the calibration slope and intercept, using label smoothing to keep both finite."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack((margins, np.ones(len(margins))))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ params
        loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
        return loss, design_matrix.T @ (sigmoid(log_odds) - targets)

    return minimize(loss_and_gradient, np.array([1.0, 0.0])).tolist()


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    predictions = probabilities >= _THRESHOLDS[:, None]
    costs = (predictions & ~labels).sum(axis=1) + false_negative_cost * (
        ~predictions & labels
    ).sum(axis=1)
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])
