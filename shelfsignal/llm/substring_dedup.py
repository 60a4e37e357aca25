"""Substring deduplication with prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one task. As in Mansour et al., "ERA: Efficient Serial
and Parallel Suffix Tree Construction for Very Long Strings" (2011), prefixes are extended until
the subtree below each fits in memory, and the subtrees are built independently.

Each subtree is built to the depth of the minimum repeat length, a *window*, plus one word. An
internal node at window depth represents a window that occurs more than once. A repeat is
left-maximal at a leaf whose preceding word differs from that of every earlier leaf of the node, and
right-maximal at a leaf that starts a new branch. A task emits only these two boundaries, regardless
of the repeat's length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from shelfsignal.llm.arrays import (
    GOLDEN_RATIO_64,
    coalesce_arrays,
    flatten_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    split_batches,
    concat_ranges,
    run_start_mask,
    find_runs,
    offsets_to_slices,
)
from shelfsignal.llm.records import (
    Batches,
    group_count,
    keyed_records,
    shuffle_and_apply,
    find_shared_keys,
)
from shelfsignal.llm.tables import stored, prepare_texts, total, with_own_scratch
from shelfsignal.llm.words import VERBATIM, SpanHashes, split_words
from shelfsignal.operators.joins import broadcast_if_small

_TYPICAL_WORD_BYTES = 5
_PREFIXES_PER_GROUP = 4
_SAMPLES_PER_HOT_PREFIX = 32
_MAX_HOT_PREFIXES_PER_LENGTH = 2**19


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Suffix tree settings. Only ``window`` affects the result.

    Edges are labelled with 64-bit fingerprints of ``edge_words`` words; longer labels make the
    shuffle smaller. One task builds the subtrees of about ``group_suffixes`` suffixes.
    """

    window: int = 20
    edge_words: int = 10
    group_suffixes: int = 2**18

    @property
    def edges(self) -> list[tuple[int, int]]:
        """The start depth and length of each edge label."""
        depths = range(0, self.window, self.edge_words)
        return [(depth, min(self.edge_words, self.window - depth)) for depth in depths]

    @property
    def leaf(self) -> np.dtype:
        """The dtype of the record shuffled for each suffix."""
        position_fields = [("doc_id", "i8"), ("start", "i4"), ("is_split", "?")]
        hash_fields = [
            ("before", "u8"),
            ("path", "u8", (len(self.edges),)),
            ("after", "u8"),
        ]
        return np.dtype(position_fields + hash_fields)


def remove_repeated_substrings(
    docs: DataFrame, trees: SuffixTreeConfig = SuffixTreeConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by start position. Words are split on ASCII
    whitespace and compared exactly. Returns ``doc_id``, the remaining ``text`` with its original
    whitespace, ``n_words``, ``n_removed`` and ``repeats``: the maximal repeated spans, which may
    overlap, as ``start`` and exclusive ``end`` word offsets.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts
    are never truncated. Rows with a null id are dropped, ids are deduplicated, other columns are
    ignored, and empty input produces an empty result.
    """
    texts = prepare_texts(docs)
    repeats = broadcast_if_small(_find_maximal_repeats(texts, trees))
    schema = "doc_id long, text string, starts array<int>, ends array<int>"
    deduplicated = texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove_spans, f"{schema}, n_words long, n_removed long"
    )
    spans_sql = (
        "coalesce(zip_with(starts, ends, (start, end) -> struct(start, end)), array())"
    )
    return deduplicated.selectExpr(
        "doc_id", "text", "n_words", "n_removed", f"{spans_sql} AS repeats"
    )


@with_own_scratch
def _find_maximal_repeats(texts: DataFrame, trees: SuffixTreeConfig) -> DataFrame:
    """Return the sorted ``starts`` and exclusive ``ends`` of the maximal repeats per ``doc_id``."""
    starts_sql = "collect_list(start) FILTER (WHERE NOT is_last)"
    ends_sql = f"collect_list(start + {trees.window}) FILTER (WHERE is_last)"
    return (
        _find_repeat_boundaries(_find_candidate_segments(texts, trees.window), trees)
        .groupBy("doc_id")
        .agg(
            expr(f"sort_array({starts_sql}) AS starts"),
            expr(f"sort_array({ends_sql}) AS ends"),
        )
    )


@with_own_scratch
def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of suffixes that may start with a repeated window, with their word hashes.

    Equal windows have the same minimizer, the smallest fingerprint among their half-window
    n-grams. A suffix with a unique minimizer cannot start a repeat, so it is not shuffled.
    """
    estimated_words = total(texts, "octet_length(text)") // _TYPICAL_WORD_BYTES
    estimated_records = estimated_words * 4 // (window + 3)
    shared_minimizers = find_shared_keys(
        texts,
        partial(_minimizer_records, window),
        estimated_records,
        ("first", "count"),
    )
    runs_by_doc = shared_minimizers.groupBy(col("member").alias("doc_id")).agg(
        sort_array(collect_list(struct("first", "count"))).alias("runs")
    )
    candidates = texts.join(runs_by_doc, "doc_id").select(
        "doc_id", "text", "runs.first", "runs.count"
    )
    schema = "doc_id long, first long, count long, words binary"
    return candidates.mapInArrow(partial(_build_segments, window), schema)


def _minimizer_records(window: int, batches: Batches) -> Iterator[np.ndarray]:
    """Emit one record per run of consecutive windows with the same minimizer position."""
    ngram_size = (window + 1) // 2
    ngrams_per_window = window - ngram_size + 1
    for batch in split_batches(batches):
        words = split_words(batch["text"], VERBATIM)
        positions = np.arange(max(0, words.offsets[-1] - ngram_size + 1))
        ngram_hashes = SpanHashes(words.hashes()).of(positions, ngram_size)
        rolling_min = (ngram_hashes << 32) | positions.view(np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step

        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        minimizer_positions = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
        run_starts, counts = find_runs(minimizer_positions)
        rows = (
            np.searchsorted(words.offsets, window_starts[run_starts], side="right") - 1
        )
        yield keyed_records(
            mix64(ngram_hashes[minimizer_positions[run_starts]]),
            batch["doc_id"].to_numpy()[rows],
            first=window_starts[run_starts] - words.offsets[rows],
            count=counts,
        )


def _build_segments(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge adjacent window runs into segments of word hashes, with one context word per side."""
    for batch in split_batches(batches):
        words = split_words(batch["text"], VERBATIM)
        doc_ids = batch["doc_id"].to_numpy()
        # Pad each text with a unique sentinel so that repeats cannot cross document boundaries.
        sentinels = np.repeat(mix64(mix64(doc_ids) + GOLDEN_RATIO_64), 2)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets, 2)[1:-1], sentinels
        )

        runs_per_doc, first_windows = flatten_list_array(batch["first"])
        rows = counts_to_segment_ids(runs_per_doc)
        counts = flatten_list_array(batch["count"])[1]
        starts, _ = find_runs(rows, first_windows - counts_to_offsets(counts)[:-1])
        rows = rows[starts]
        first_windows = first_windows[starts].astype(np.int64)
        counts = np.add.reduceat(counts, starts, dtype=np.int64)
        segment_offsets = words.offsets[rows] + 2 * rows + first_windows
        bounds = zip(
            segment_offsets, segment_offsets + counts + window + 1, strict=True
        )
        hashes = pa.array(
            [padded_hashes[start:end].tobytes() for start, end in bounds], pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "first": first_windows,
                "count": counts,
                "words": hashes,
            }
        )


class _Suffixes:
    """The suffixes in a batch of segments.

    ``at`` holds each suffix's offset in ``words``. ``lots`` holds a hash of its document and
    position, used for sampling and salting.
    """

    def __init__(self, batch: pa.RecordBatch, window: int) -> None:
        counts = batch["count"].to_numpy()
        self.words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint64)
        self.spans = SpanHashes(self.words)
        self.at = concat_ranges(counts_to_offsets(counts + window + 1)[:-1] + 1, counts)
        self.doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        self.starts = concat_ranges(batch["first"].to_numpy(), counts)
        self.lots = mix64(mix64(self.doc_ids) + self.starts.view(np.uint64))


def _find_hot_prefixes(
    segments: DataFrame, num_suffixes: int, trees: SuffixTreeConfig
) -> np.ndarray:
    """Return the sorted fingerprints of the prefixes, of any length, whose subtree is too large.

    Like range partitioner bounds, they are estimated from a sample and affect only partitioning.
    Their number is bounded regardless of corpus size.
    """
    threshold = trees.group_suffixes // _PREFIXES_PER_GROUP
    threshold = max(threshold, num_suffixes // _MAX_HOT_PREFIXES_PER_LENGTH)
    sample_interval = max(1, threshold // _SAMPLES_PER_HOT_PREFIX)

    def sample_prefixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            suffixes = _Suffixes(batch, trees.window)
            sample = suffixes.at[suffixes.lots % sample_interval == 0]
            prefixes = suffixes.spans.of(
                sample[:, None], np.arange(1, trees.window + 1)
            )
            yield pa.record_batch({"prefix": prefixes.ravel().view(np.int64)})

    counts = (
        segments.mapInArrow(sample_prefixes, "prefix long").groupBy("prefix").count()
    )
    hot_prefixes = (
        counts.filter(col("count") * sample_interval > threshold)
        .select("prefix")
        .toArrow()
    )
    return np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64))


def _build_leaf_records(
    batch: pa.RecordBatch, hot_prefixes: np.ndarray, trees: SuffixTreeConfig
) -> np.ndarray:
    """Build a ``leaf`` per suffix, with its shortest non-hot prefix as partition key (``route``)."""
    suffixes = _Suffixes(batch, trees.window)
    records = np.zeros(len(suffixes.at), [("route", "u8"), ("leaf", trees.leaf)])
    leaves = records["leaf"]
    pending = np.arange(len(records))
    for length in range(1, trees.window + 1):
        records["route"][pending] = prefixes = suffixes.spans.of(
            suffixes.at[pending], length
        )
        pending = pending[
            hot_prefixes.searchsorted(prefixes)
            < hot_prefixes.searchsorted(prefixes, "right")
        ]
    # Salt windows that are too frequent for one task, spreading them across all groups.
    records["route"][pending], leaves["is_split"][pending] = (
        suffixes.lots[pending],
        True,
    )

    leaves["doc_id"], leaves["start"] = suffixes.doc_ids, suffixes.starts
    leaves["before"] = suffixes.words[suffixes.at - 1]
    leaves["after"] = suffixes.words[suffixes.at + trees.window]
    for level, (depth, length) in enumerate(trees.edges):
        leaves["path"][:, level] = suffixes.spans.of(suffixes.at + depth, length)
    return records


def _find_full_depth_nodes(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the subtrees level by level, following only the edges that lead to internal nodes.

    Returns the leaves under full-depth nodes, in corpus order within each node, and their node ids.
    """
    indices = np.lexsort((leaves["start"], leaves["doc_id"]))
    node_ids = np.zeros(len(indices), np.int64)
    for labels in leaves["path"].T:
        indices = indices[np.lexsort((labels[indices], node_ids))]
        _, sizes = find_runs(node_ids, labels[indices])
        is_internal = np.repeat(sizes > 1, sizes) | leaves["is_split"][indices]
        indices = indices[is_internal]
        node_ids = counts_to_segment_ids(sizes)[is_internal]
    return leaves.take(indices), node_ids


def _select_boundary_leaves(leaves: np.ndarray) -> pa.Table:
    """Return the leaves that mark the first or last window of a repeat."""
    leaves, node_ids = _find_full_depth_nodes(leaves)
    may_repeat = ~run_start_mask(node_ids) | leaves["is_split"]
    tables = []
    for side in ("before", "after"):
        order = np.lexsort((leaves[side], node_ids))
        first_in_branch = order[run_start_mask(node_ids, leaves[side][order])]
        boundaries = leaves.take(first_in_branch[may_repeat[first_in_branch]])
        path_hashes = np.zeros(len(boundaries), np.uint64)
        for labels in boundaries["path"].T:
            path_hashes = mix64(path_hashes + labels)
        columns = {
            "doc_id": boundaries["doc_id"].copy(),
            "start": boundaries["start"].copy(),
            "is_last": np.full(len(boundaries), side == "after"),
            "split_node": pa.array(
                path_hashes.view(np.int64), mask=~boundaries["is_split"]
            ),
            "word": pa.array(
                boundaries[side].astype(np.int64), mask=~boundaries["is_split"]
            ),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _find_repeat_boundaries(segments: DataFrame, trees: SuffixTreeConfig) -> DataFrame:
    """Return the ``doc_id`` and ``start`` of the first and last window of every maximal repeat."""
    num_suffixes = total(segments, "count")
    hot_prefixes = segments.sparkSession.sparkContext.broadcast(
        _find_hot_prefixes(segments, num_suffixes, trees)
    )

    def map_leaves(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunks = (
            _build_leaf_records(batch, hot_prefixes.value, trees)
            for batch in split_batches(batches, "words")
        )
        return (
            (chunk["route"], chunk["leaf"])
            for chunk in coalesce_arrays(chunks, trees.group_suffixes)
        )

    num_groups = group_count(num_suffixes, trees.group_suffixes)
    schema = "doc_id long, start int, is_last boolean, split_node long, word long"
    boundaries = stored(
        shuffle_and_apply(
            segments,
            map_leaves,
            _select_boundary_leaves,
            trees.leaf,
            num_groups,
            schema,
        )
    )

    # Each partition of a split node emits its earliest leaf per context word. Take the global
    # earliest per word, then exclude the node's earliest leaf, which is the original occurrence.
    branches = (
        boundaries.filter("split_node IS NOT NULL")
        .groupBy("split_node", "is_last", "word")
        .agg(F.min(struct("doc_id", "start")).alias("leaf"))
    )
    first_occurrences = (
        branches.groupBy("split_node").agg(F.min("leaf").alias("leaf")).select("leaf")
    )
    merged = branches.join(first_occurrences, "leaf", "left_anti").select(
        "leaf.*", "is_last"
    )
    return (
        boundaries.filter("split_node IS NULL")
        .select(*merged.columns)
        .unionByName(merged)
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"], VERBATIM)
        spans_per_doc, starts = flatten_list_array(batch["starts"])
        rows = counts_to_segment_ids(spans_per_doc)
        ends = flatten_list_array(batch["ends"])[1] + words.offsets[rows]
        starts = starts + words.offsets[rows]
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        removed_counts = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)

        # Remove each span together with its trailing whitespace.
        byte_starts = (words.starts[starts] - words.origins[rows]).tolist()
        byte_ends = (
            np.append(words.starts, len(words.data))[ends] - words.origins[rows]
        ).tolist()
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for row, span_slice in enumerate(
            offsets_to_slices(counts_to_offsets(spans_per_doc))
        ):
            retained_ranges = zip(
                [0, *byte_ends[span_slice]],
                [*byte_starts[span_slice], None],
                strict=True,
            )
            texts[row] = b"".join(
                texts[row][start:end] for start, end in retained_ranges
            )
        batch = batch.set_column(1, "text", pa.array(texts, batch["text"].type))
        yield batch.append_column("n_words", pa.array(words.counts)).append_column(
            "n_removed", pa.array(removed_counts)
        )
