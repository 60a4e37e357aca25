"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs are found with signature trees. A single tree over the whole corpus would have every
bit set in its upper nodes, so documents are first assigned to tiles by their rarest shingles
(prefix filtering). Sets that meet the threshold always share one of these shingles (Chaudhuri et
al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006), so no pair is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number, size

from shelfsignal.llm.arrays import (
    to_list_array,
    flatten_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    split_batches,
    concat_ranges,
    run_start_mask,
    offsets_to_slices,
)
from shelfsignal.llm.components import spanning_edges, union_sets
from shelfsignal.llm.records import (
    Batches,
    keyed_records,
    filter_to_group_members,
    group_by_leader,
    find_shared_keys,
)
from shelfsignal.llm.signature_tree import (
    build_tree,
    find_candidate_pairs,
    min_required_overlap,
)
from shelfsignal.llm.tables import stored, prepare_texts, total, with_own_scratch
from shelfsignal.llm.tiles import cluster_candidate_groups, item_load
from shelfsignal.llm.words import LOWER_CASE, SpanHashes, split_words
from shelfsignal.operators.joins import broadcast_if_small


@with_own_scratch
def similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_jaccard: float = 0.8,
    block_shingles: int = 2**19,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``min_jaccard``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a
    shingle yields one shingle. Returns one row per document with ``n_shingles``, ``component_id``
    (the minimum ``doc_id`` in its connected component), ``n_linked`` (the number of other documents
    in the component) and ``kept``.

    Documents with null text or no words have no shingles and match nothing. Text is never
    truncated. Rows with a null id are dropped, ids are deduplicated, other columns are ignored,
    and empty input gives an empty result.
    """
    threshold = Fraction(min_jaccard).limit_denominator(10**6)
    texts = prepare_texts(docs).withColumnRenamed("doc_id", "id")
    doc_sets = _group_identical_sets(texts, shingle_words)
    duplicate_ids = doc_sets.filter("id <> original").select("id")
    canonical_sets = doc_sets.filter("id = original")
    distinct_texts = texts.join(broadcast_if_small(duplicate_ids), "id", "left_anti")

    build_records = partial(_shingle_records, shingle_words)
    shared_shingles = find_shared_keys(
        distinct_texts, build_records, total(canonical_sets, "size")
    )
    groups = _prefix_filter_groups(shared_shingles, canonical_sets, threshold)
    candidates = filter_to_group_members(texts, groups).mapInArrow(
        partial(_shingle_lists, shingle_words), "id long, shingles array<long>"
    )
    candidates = stored(
        candidates.select("*", item_load(size("shingles"), block_shingles))
    )
    roots = cluster_candidate_groups(
        groups, candidates, partial(_find_similarity_edges, threshold), block_shingles
    )

    components = doc_sets.join(
        roots.withColumnRenamed("id", "original"), "original", "left"
    ).selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(root, original) AS component_id"
    )
    duplicate_counts = stored(
        components.filter("doc_id <> component_id").groupBy("component_id").count()
    )
    return components.join(duplicate_counts, "component_id", "left").selectExpr(
        *components.columns,
        "coalesce(count, 0) AS n_linked",
        "doc_id = component_id AS kept",
    )


def _shingle_sets(length: int, batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (ids, set sizes, concatenated sorted shingle sets) for each batch."""
    for batch in split_batches(batches):
        words = split_words(batch["text"], LOWER_CASE)
        lengths = np.clip(words.counts, 1, length)
        counts = words.counts - lengths + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        rows = counts_to_segment_ids(counts)
        shingles = SpanHashes(words.hashes()).of(starts, lengths[rows]).view(np.int64)
        for doc_slice in offsets_to_slices(counts_to_offsets(counts)):
            shingles[doc_slice].sort()
        is_first = run_start_mask(rows, shingles)
        sizes = counts - np.bincount(rows[~is_first], minlength=len(batch))
        yield batch["id"].to_numpy(), sizes, shingles[is_first]


def _shingle_records(length: int, batches: Batches) -> Iterator[np.ndarray]:
    for ids, sizes, shingles in _shingle_sets(length, batches):
        yield keyed_records(shingles, np.repeat(ids, sizes))


def _shingle_lists(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for ids, sizes, shingles in _shingle_sets(length, batches):
        yield pa.record_batch({"id": ids, "shingles": to_list_array(sizes, shingles)})


def _group_identical_sets(texts: DataFrame, length: int) -> DataFrame:
    """Return each ``id``, its shingle set ``size`` and ``original`` (lowest id with that set)."""

    def compute_fingerprints(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, sizes, shingles in _shingle_sets(length, batches):
            low, high = (
                np.diff(counts_to_offsets(hashes)[counts_to_offsets(sizes)])
                for hashes in (shingles, mix64(shingles).view(np.int64))
            )
            yield pa.record_batch({"id": ids, "size": sizes, "low": low, "high": high})

    fingerprints = stored(
        texts.mapInArrow(
            compute_fingerprints, "id long, size long, low long, high long"
        )
    )
    duplicate_sets = (
        fingerprints.filter("size > 0")
        .groupBy("low", "high")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = fingerprints.join(stored(duplicate_sets), ["low", "high"], "left")
    return stored(joined.selectExpr("id", "size", "coalesce(original, id) AS original"))


def _prefix_filter_groups(
    shared_shingles: DataFrame, doc_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build candidate groups by prefix filtering, so that every similar pair shares a group.

    A match must share at least ``needed`` of a document's shingles, so at least one falls outside
    the ``needed - 1`` most frequent. Skipping those keeps boilerplate from forming groups and
    leaves most documents ungrouped.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlaps = doc_sets.selectExpr(
        "id AS member",
        f"(size * {numerator} + {denominator - 1}) DIV {denominator} AS needed",
    )
    candidates = (
        shared_shingles.groupBy("member")
        .count()
        .join(min_overlaps, "member")
        .filter("count >= needed")
    )
    frequency_window = Window.partitionBy("member").orderBy(desc("n"), "key")
    prefix_shingles = stored(
        shared_shingles.join(
            broadcast_if_small(stored(candidates.drop("count"))), "member"
        )
        .withColumn("rank", row_number().over(frequency_window))
        .filter("rank >= needed")
        .select("key", "member")
    )
    leaders = prefix_shingles.groupBy("key").agg(
        F.min("member").alias("leader"), count("*").alias("n")
    )
    return group_by_leader(prefix_shingles.join(stored(leaders.filter("n > 1")), "key"))


def _find_similarity_edges(threshold: Fraction, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return spanning edges between similar documents, using one signature tree per tile batch."""
    rows = rows.take(np.sort(np.unique(rows["id"].to_numpy(), return_index=True)[1]))
    rows = rows.take(
        np.lexsort((flatten_list_array(rows["shingles"])[0], rows["tile"].to_numpy()))
    )
    sizes, shingles = flatten_list_array(rows["shingles"])
    left, right = find_candidate_pairs(build_tree(sizes, shingles), threshold)

    # Verify one candidate per document per round, so already connected pairs can be skipped.
    shingle_sets = np.split(shingles, counts_to_offsets(sizes)[1:-1])
    parents = np.arange(len(rows))
    order = np.argsort(right, kind="stable")
    left, right = left[order], right[order]
    while len(left):
        is_selected = run_start_mask(right)
        round_left, round_right = left[is_selected], right[is_selected]
        overlaps = [
            _intersection_size(shingle_sets[a], shingle_sets[b])
            for a, b in zip(round_left, round_right, strict=True)
        ]
        is_similar = overlaps >= min_required_overlap(
            sizes[round_left] + sizes[round_right], threshold
        )
        parents = union_sets(parents, round_left[is_similar], round_right[is_similar])
        is_pending = ~is_selected & (parents[left] != parents[right])
        left, right = left[is_pending], right[is_pending]
    ids = rows["id"].to_numpy()
    return spanning_edges(ids, ids[parents])


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate((left, right)), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])
