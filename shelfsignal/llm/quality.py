"""A quality classifier: ordinal regression on graded ratings over hashed text features.

The model is the cumulative-link model of McCullagh, "Regression Models for Ordinal Data" (1980).
A single weight vector scores each text, and P(grade > grades[j]) = sigmoid(score - thresholds[j]),
where the thresholds are in ascending order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod

from shelfsignal.llm.arrays import (
    to_list_array,
    flatten_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    split_batches,
    run_start_mask,
    find_runs,
    offsets_to_slices,
)
from shelfsignal.llm.fitting import minimize, sigmoid
from shelfsignal.llm.records import Batches
from shelfsignal.llm.tables import bounded_sample, stored, prepare_texts
from shelfsignal.llm.words import (
    VERBATIM,
    TokenizedTexts,
    split_normalized_words,
    split_words,
)
from shelfsignal.storage.scratch import delete_materialized

_FEATURE_BITS = 20
_NUM_FEATURES = 2**_FEATURE_BITS
_STEM_BYTES = (5, 7)
_MAX_SHAPE_LENGTH = 12
_PRIOR_TEXTS = 8
_COMMON_FEATURE_SCALE = 0.1
_MIN_SCALE = 0.02
_SAMPLE_BYTES_PER_BATCH = 2**22


def _character_class(code: int) -> int:
    character = chr(code)
    if code > 127 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else code
    )


_CHARACTER_CLASSES = np.array([_character_class(code) for code in range(256)])


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted ``grades``, the ``thresholds`` between them, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's grade probabilities. A text without words gets the lowest grade."""
        counts, features, values = extract_text_features(texts)
        scores = np.bincount(
            counts_to_segment_ids(counts), self.weights[features] * values, len(texts)
        )
        p_above = sigmoid(scores[:, None] - self.thresholds) * (counts > 0)[:, None]
        return -np.diff(p_above, axis=1, prepend=1, append=0)


class _TrainingBatch(NamedTuple):
    """The ``extract_text_features`` output and the grades for one batch of training texts."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray
    grades: np.ndarray


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors as per-text feature counts, feature indices and values.

    Normalized words and their stems capture content, and the shapes of the original words capture
    style. Each value is the square root of the feature's relative frequency in the text.
    """
    normalized = split_normalized_words(texts)
    verbatim = split_words(texts, VERBATIM)
    feature_sets = [
        (normalized, normalized.hashes()),
        (verbatim, _hash_word_shapes(verbatim)),
    ]
    for length in _STEM_BYTES:
        stems = normalized._replace(
            ends=np.minimum(normalized.ends, normalized.starts + length)
        )
        feature_sets.append((stems, mix64(stems.hashes() + length)))
    packed_keys = np.concatenate(
        [
            counts_to_segment_ids(words.counts) << _FEATURE_BITS
            | (hashes.view(np.int64) & (_NUM_FEATURES - 1))
            for words, hashes in feature_sets
        ]
    )
    packed_keys.sort()
    starts, term_freqs = find_runs(packed_keys)
    rows = packed_keys[starts] >> _FEATURE_BITS
    features = packed_keys[starts] & (_NUM_FEATURES - 1)
    values = np.sqrt(
        term_freqs / sum(words.counts for words, _ in feature_sets)[rows],
        dtype=np.float32,
    )
    return np.bincount(rows, minlength=len(texts)), features.astype(np.int32), values


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 2**25,
    l2_penalty: float = 1e-4,
) -> OrdinalModel:
    """Fit the model to ``ratings`` (``doc_id``, numeric ``grade``) for a subset of the documents.

    Trains on a deterministic random sample of at most ``max_rows`` untruncated texts and
    ``max_bytes`` in total. Null grades and texts without words are skipped, and a document with
    several ratings uses the lowest. If no training data remains, the model has no grades.
    """
    batches = _collect_training_sample(docs, ratings, max_rows, max_bytes)
    levels = np.unique(np.concatenate([batch.grades for batch in batches]))
    weights = np.zeros(_NUM_FEATURES, np.float32)
    if len(levels) < 2:
        return OrdinalModel(levels, np.empty(0), weights)

    scales = _feature_scales(batches)
    is_selected = scales >= _MIN_SCALE
    columns = np.cumsum(is_selected, dtype=np.int32) - 1
    for i, (counts, features, values, grades) in enumerate(batches):
        mask = is_selected[features]
        counts = np.bincount(counts_to_segment_ids(counts)[mask], minlength=len(counts))
        features = features[mask]
        batches[i] = _TrainingBatch(
            counts, columns[features], values[mask] * scales[features], grades
        )

    num_thresholds = len(levels) - 1
    params = minimize(
        _cumulative_link_loss(batches, levels, l2_penalty),
        np.zeros(num_thresholds + is_selected.sum()),
    )
    weights[is_selected] = params[num_thresholds:] * scales[is_selected]
    return OrdinalModel(
        levels, _to_ordered_thresholds(params[:num_thresholds]), weights
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``expected_grade``, ``tail_probability`` and ``kept`` for each ``doc_id``.

    ``tail_probability`` is P(grade >= ``min_grade``), and a document is kept if it is at least
    ``min_probability``. Null texts and texts without words get the lowest grade, and texts are
    never truncated. A model with fewer than two grades returns null scores and keeps every
    document. Rows with a null id are dropped, ids are deduplicated, other columns are ignored, and
    empty input produces an empty result.
    """
    grades = model.grades

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            expected = tail_prob = pa.nulls(len(batch), pa.float64())
            if len(grades) > 1:
                probs = model.probabilities(batch["text"])
                expected = probs @ grades
                tail_prob = (probs @ (grades >= min_grade)).clip(0, 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": expected,
                    "tail_probability": tail_prob,
                }
            )

    schema = "doc_id long, expected_grade double, tail_probability double"
    should_keep = coalesce(col("tail_probability") >= min_probability, lit(True))
    return (
        prepare_texts(docs)
        .mapInArrow(score_batches, schema)
        .withColumn("kept", should_keep)
    )


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's length and the character classes of its first and last bytes.

    A word that repeats the previous word gets a fixed sentinel hash instead.
    """
    first = _CHARACTER_CLASSES[words.data[words.starts]]
    last = _CHARACTER_CLASSES[words.data[words.ends - 1]]
    shapes = (
        first << 16
        | last << 8
        | np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH)
    )
    return mix64(
        shapes * run_start_mask(words.hashes(), counts_to_segment_ids(words.counts))
    )


def _collect_training_sample(
    docs: DataFrame, ratings: DataFrame, max_rows: int, max_bytes: int
) -> list[_TrainingBatch]:
    """Sample the rated documents and collect their features, in batches to avoid large copies."""
    texts = prepare_texts(docs)
    grades = (
        ratings.select("doc_id", col("grade").cast("double"))
        .filter("grade IS NOT NULL AND NOT isnan(grade)")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    rated_docs = texts.select("doc_id", octet_length("text").alias("bytes")).join(
        grades, "doc_id"
    )
    sample = bounded_sample(rated_docs, "doc_id", max_rows, max_bytes)

    def featurize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts, features, values = extract_text_features(batch["text"])
            output = batch.drop_columns("text")
            output = output.append_column("features", to_list_array(counts, features))
            yield output.append_column("values", to_list_array(counts, values)).filter(
                counts > 0
            )

    schema = "doc_id long, grade double, features array<int>, values array<float>"
    featurized = stored(
        texts.join(sample, "doc_id").hint("rebalance").mapInArrow(featurize, schema)
    )
    training_batches = []
    num_batches = math.ceil(max_bytes / _SAMPLE_BYTES_PER_BATCH)
    for batch_index in range(num_batches):
        in_batch = pmod(F.hash("doc_id"), lit(num_batches)) == batch_index
        table = featurized.filter(in_batch).toArrow().sort_by("doc_id")
        counts, features = flatten_list_array(table["features"].combine_chunks())
        _, values = flatten_list_array(table["values"].combine_chunks())
        training_batches.append(
            _TrainingBatch(
                counts, features.copy(), values.copy(), table["grade"].to_numpy()
            )
        )
    delete_materialized(featurized)
    return training_batches


def _feature_scales(batches: list[_TrainingBatch]) -> np.ndarray:
    """Compute a scale for each feature from its association with the grade.

    The scale measures how far texts with the feature deviate from the mean grade rank, beyond one
    standard error. This favours a few predictive words over the many rare ones that would cause
    overfitting. Common features always keep some weight, and features seen in one text get zero.
    """
    counts = np.concatenate([batch.counts for batch in batches])
    ranks = np.unique(
        np.concatenate([batch.grades for batch in batches]), return_inverse=True
    )[1]
    deviations = ranks - np.average(ranks, weights=counts)
    doc_freqs, deviation_sums = np.zeros((2, _NUM_FEATURES), np.float32)
    for batch, rows in zip(
        batches,
        offsets_to_slices(counts_to_offsets([len(b.counts) for b in batches])),
        strict=True,
    ):
        np.add.at(doc_freqs, batch.features, np.float32(1))
        np.add.at(
            deviation_sums,
            batch.features,
            deviations[rows].astype(np.float32).repeat(batch.counts),
        )
    std_error = np.sqrt(float(np.average(deviations**2, weights=counts)) * doc_freqs)
    scales = np.maximum(np.abs(deviation_sums) - std_error, 0) / (
        doc_freqs + _PRIOR_TEXTS
    )
    scales += _COMMON_FEATURE_SCALE * doc_freqs / len(ranks)
    return scales * (doc_freqs > 1)


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained values to ascending thresholds: the first value, then softplus steps."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))


def _cumulative_link_loss(
    batches: list[_TrainingBatch], levels: np.ndarray, l2_penalty: float
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Build a function that returns the L2-regularized negative log-likelihood and its gradient.

    Its parameter vector holds the unconstrained thresholds followed by the weights.
    """
    num_thresholds = len(levels) - 1

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_thresholds = params[:num_thresholds]
        weights = params[num_thresholds:].astype(np.float32)
        bounds = np.concatenate(
            ([-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf])
        )
        loss = l2_penalty / 2 * params[num_thresholds:] @ params[num_thresholds:]
        grad_bounds = np.zeros(len(bounds))
        grad_weights = l2_penalty * weights
        for counts, columns, values, grades in batches:
            ranks = levels.searchsorted(grades)
            scores = np.zeros(len(counts))
            starts = counts_to_offsets(counts)[:-1][counts > 0]
            scores[counts > 0] = np.add.reduceat(weights.take(columns) * values, starts)
            p_at_least = sigmoid(scores - bounds[ranks])
            p_above = sigmoid(scores - bounds[ranks + 1])
            probs = np.maximum(p_at_least - p_above, 1e-12)
            grad_lower = p_at_least * (1 - p_at_least) / probs
            grad_upper = p_above * (1 - p_above) / probs

            loss -= np.log(probs).sum()
            np.add.at(
                grad_bounds,
                np.append(ranks, ranks + 1),
                np.append(grad_lower, -grad_upper),
            )
            grad_scores = (grad_upper - grad_lower).astype(np.float32)
            np.add.at(grad_weights, columns, grad_scores.repeat(counts) * values)
        grad_raw_thresholds = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, sigmoid(raw_thresholds[1:])
        )
        return loss, np.concatenate((grad_raw_thresholds, grad_weights))

    return loss_and_gradient
