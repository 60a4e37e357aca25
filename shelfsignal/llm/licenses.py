"""License name and notice detection using n-gram diagonal voting.

Word n-grams from each document are joined to the template n-grams. Each hit votes for a diagonal:
the position in the document minus the position in the template. An exact copy puts all its votes on
one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    posexplode,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsignal.llm.alignment import common_subsequence
from shelfsignal.llm.arrays import (
    to_list_array,
    counts_to_segment_ids,
    split_batches,
    concat_ranges,
    offsets_to_slices,
)
from shelfsignal.llm.license_templates import TEMPLATES, LicenseTemplate
from shelfsignal.llm.records import Batches
from shelfsignal.llm.tables import stored, prepare_texts
from shelfsignal.llm.words import ALPHANUMERIC, SpanHashes, TokenizedTexts, split_words
from shelfsignal.operators.joins import broadcast_if_small

_NGRAM_SIZE = 3
_NEIGHBOURING_DIAGONALS = 10
_MIN_VOTE_FRACTION = 0.1

_MATCH_FIELDS = {
    "template": pa.int64(),
    "label": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
}
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "matches": pa.list_(pa.struct(_MATCH_FIELDS)),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``n_words`` and all verified ``matches``, in text order, for each ``doc_id``.

    Each match has a ``template`` index, a ``label``, ``start`` and exclusive ``end`` word offsets,
    and a ``score``, the fraction of template words matched in order: 1 for a license name, at least
    ``min_score`` for a notice. Tokenization lowercases A-Z and splits on all non-alphanumeric
    ASCII characters.

    Null text is treated as empty and has no matches. Long texts are not truncated. Overlapping and
    repeated matches are all returned. Rows with a null id are dropped, ids are deduplicated, other
    columns are ignored, and empty input produces an empty result.
    """
    texts = prepare_texts(docs)
    template_tokens = split_words(
        pa.array([template.text for template in templates]), ALPHANUMERIC
    )
    lengths = np.clip(template_tokens.counts, 1, _NGRAM_SIZE)
    template_ngrams = docs.sparkSession.createDataFrame(
        _build_template_ngrams(templates, template_tokens, lengths)
    )
    votes = (
        texts.mapInArrow(
            partial(_extract_ngrams, np.unique(lengths)),
            "doc_id long, grams array<long>",
        )
        .select("doc_id", posexplode("grams").alias("position", "gram"))
        .join(broadcast_if_small(template_ngrams), "gram")
    )
    candidate_spans = broadcast_if_small(stored(_select_candidate_spans(votes)))
    patterns = [
        template_tokens.hashes()[token_slice].tolist()
        for token_slice in offsets_to_slices(template_tokens.offsets)
    ]
    verify = partial(_verify_matches, templates, patterns, min_score)
    return texts.join(candidate_spans, "doc_id", "left").mapInArrow(
        verify, from_arrow_schema(_SCAN_SCHEMA)
    )


def _build_template_ngrams(
    templates: Sequence[LicenseTemplate],
    template_tokens: TokenizedTexts,
    lengths: np.ndarray,
) -> pa.Table:
    counts = template_tokens.counts - lengths + 1
    template_ids = counts_to_segment_ids(counts)
    starts = concat_ranges(template_tokens.offsets[:-1], counts)
    voting_rules = [
        {
            "reach": _NEIGHBOURING_DIAGONALS if template.is_notice else 0,
            "least_votes": (
                math.ceil(count * _MIN_VOTE_FRACTION) if template.is_notice else count
            ),
        }
        for template, count in zip(templates, counts.tolist(), strict=True)
    ]
    ngrams = {
        "gram": SpanHashes(template_tokens.hashes())
        .of(starts, lengths[template_ids])
        .view(np.int64),
        "template": template_ids,
        "offset": concat_ranges(0, counts),
        "words": template_tokens.counts[template_ids],
    }
    return pa.table(
        ngrams | pa.Table.from_pylist(voting_rules).take(template_ids).to_pydict()
    )


def _extract_ngrams(lengths: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = split_words(batch["text"], ALPHANUMERIC)
        span_hashes = SpanHashes(tokens.hashes())
        for length in lengths:
            counts = np.maximum(tokens.counts - length + 1, 0)
            ngrams = span_hashes.of(
                concat_ranges(tokens.offsets[:-1], counts), length
            ).view(np.int64)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "grams": to_list_array(counts, ngrams)}
            )


def _select_candidate_spans(votes: DataFrame) -> DataFrame:
    """Return each document's candidate spans, one per run of nearby diagonals with enough votes."""
    group_cols = ["doc_id", "template", "words", "reach", "least_votes"]
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_run = col("diagonal") - lag("diagonal").over(diagonal_window) > col("reach")
    return (
        votes.groupBy(*group_cols, (col("position") - col("offset")).alias("diagonal"))
        .count()
        .withColumn("is_apart", is_new_run)
        .withColumn("run", count_if("is_apart").over(diagonal_window))
        .groupBy(*group_cols, "run")
        .agg(
            expr("greatest(min(diagonal), 0)").alias("start"),
            expr("max(diagonal) + words").alias("end"),
            F.sum("count").alias("votes"),
        )
        .where("votes >= least_votes")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(array("start", "end", "template"))).alias("spans"))
    )


def _verify_matches(
    templates: Sequence[LicenseTemplate],
    patterns: list[list[int]],
    min_score: float,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = split_words(batch["text"], ALPHANUMERIC)
        hashes, matches = tokens.hashes(), []
        for doc_slice, spans in zip(
            offsets_to_slices(tokens.offsets), batch["spans"].to_pylist(), strict=True
        ):
            matches.append([])
            for start, end, template_id in spans or ():
                alignment = common_subsequence(
                    patterns[template_id], hashes[doc_slice][start:end].tolist()
                )
                score = len(alignment) / len(patterns[template_id])
                template = templates[template_id]
                if score >= (min_score if template.is_notice else 1):
                    span = start + alignment[0][1], start + alignment[-1][1] + 1
                    matches[-1].append((template_id, template.label, *span, score))
        yield pa.record_batch(
            [batch["doc_id"], tokens.counts, matches], schema=_SCAN_SCHEMA
        )
