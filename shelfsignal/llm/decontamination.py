"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every corpus passage is compared with the benchmark passages in a latent space. Candidates with
enough cosine similarity and word overlap are then verified by word-level alignment with the item.
Document text is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsignal.llm.alignment import common_subsequence
from shelfsignal.llm.arrays import counts_to_offsets, split_batches, concat_ranges
from shelfsignal.llm.latent_space import (
    PASSAGE_WORDS,
    Passages,
    TermMatrix,
    compute_idf,
    singular_vectors,
    hashes_to_term_ids,
)
from shelfsignal.llm.records import Batches
from shelfsignal.llm.tables import (
    deduplicate_by_key,
    stored,
    prepare_texts,
    total,
    with_own_scratch,
)

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_PASSAGE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 128
_NUM_HASH_BUCKETS = 2**12
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ContaminationConfig:
    """Retrieval settings and match thresholds for contamination detection.

    The benchmark is processed in blocks of about ``block_bytes`` to bound the broadcast size. Each
    block has a ``rank``-dimensional latent space over its own vocabulary, fitted to the block and
    to every corpus passage. The IDF and the search also cover the full corpus.
    A candidate must reach ``min_cosine`` times the cosine similarity of a verbatim copy.

    A candidate is a leak if its common subsequence with the item has ``min_words`` words and
    - at least ``min_overlap`` of the item's IDF weight, or
    - at least ``min_overlap_with_answer`` of that weight, with the item's answer nearby, or
    - ``verbatim_words`` consecutive words.
    An item with no answer is treated as a completion: its last ``closing_words`` words are the
    answer. An item longer than ``section_words`` is split into equal sections, and counts as leaked
    if any section matches.
    """

    rank: int = 128
    block_bytes: int = 2**19
    min_cosine: float = 0.25
    min_words: int = 6
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    verbatim_words: int = 13
    closing_words: int = 4
    section_words: int = 512


@with_own_scratch
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best match for each pair of document and leaked benchmark item.

    ``benchmark`` has columns ``item_id``, ``text`` and optionally ``answer``. The result has
    ``doc_id``, ``item_id``, the word offsets ``start`` and ``end`` (exclusive), ``cosine``,
    ``overlap`` and ``has_answer``. Case and punctuation are ignored.
    """
    texts = prepare_texts(docs)
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    items = benchmark.selectExpr("item_id", "text", f"{answer_expr} AS answer")
    items = deduplicate_by_key(items.where("text IS NOT NULL"), "item_id")
    idf, num_passages = compute_idf(texts.select("text"))

    leak_dfs = [docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())]
    item_bytes = total(items, "octet_length(concat_ws('', text, answer))")
    num_blocks = math.ceil(item_bytes / search.block_bytes)
    for block in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id"), lit(num_blocks)) == block
        ).toArrow()
        index = _BenchmarkIndex(
            block_items.sort_by("item_id"),
            idf,
            texts.select("text"),
            num_passages,
            search,
        )
        leak_dfs.append(
            stored(texts.mapInArrow(index.leaks, from_arrow_schema(_LEAK_SCHEMA)))
        )
    return reduce(DataFrame.unionByName, leak_dfs)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Flag the documents that contain benchmark items.

    Returns one row per ``doc_id`` with ``contaminated``, the sorted leaked ``item_ids`` and their
    maximum ``overlap``.

    Documents with null text or no words are clean. Documents and items are never truncated. Items
    that are null or shorter than ``min_words`` match nothing; identical items are all reported.
    Rows with a null id are dropped, ids are deduplicated, and other columns are ignored. An empty
    benchmark leaves all documents clean, and an empty corpus gives an empty result.
    """
    doc_leaks = find_leaks(docs, benchmark, search).groupBy("doc_id")
    doc_leaks = doc_leaks.agg(
        collect_list("item_id").alias("items"), F.max("overlap").alias("overlap")
    )
    return (
        deduplicate_by_key(docs.select("doc_id"))
        .join(doc_leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(sort_array(items), array()) AS item_ids",
            "coalesce(overlap, 0D) AS overlap",
        )
    )


class _BenchmarkIndex:
    """Search index of normalized passage embeddings for one block of benchmark items.

    When fitting the latent space, the total weight of the corpus is capped at that of the items.
    """

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        corpus: DataFrame,
        num_corpus_passages: int,
        search: ContaminationConfig,
    ) -> None:
        self.search = search
        self.item_ids = items["item_id"].to_pylist()
        self.passages = Passages(items["text"].combine_chunks())
        self.answers = Passages(items["answer"].combine_chunks())
        self.matrix = TermMatrix.over(hashes_to_term_ids(self.passages.hashes), idf)

        corpus_weight = min(1.0, len(self.passages.rows) / max(num_corpus_passages, 1))
        items_df = corpus.sparkSession.createDataFrame(items).select(
            "text", lit(1.0).alias("weight")
        )
        training_df = items_df.union(corpus.withColumn("weight", lit(corpus_weight)))
        self.basis = singular_vectors(
            training_df, self.matrix, self.search.rank, guide=items_df
        )
        self.basis *= self.matrix.column_weights
        embeddings = self.matrix.times(self.passages, self.basis)
        norms = np.maximum(np.linalg.norm(embeddings, axis=1), np.finfo(np.float32).eps)
        self.directions = embeddings.T / norms
        verbatim_cosines = norms * np.sqrt(
            self.passages.lengths / PASSAGE_WORDS, dtype=np.float32
        )
        self.least_cosines = self.search.min_cosine * verbatim_cosines

        rows = self.passages.rows
        starts = self.passages.starts
        offsets = self.passages.word_offsets
        word_counts = np.diff(offsets)[rows]
        section_lengths = np.ceil(
            word_counts / np.ceil(word_counts / search.section_words)
        ).astype(np.int64)
        self.into_section = starts % section_lengths
        self.section_starts = offsets[rows] + starts - self.into_section
        remaining_words = offsets[rows + 1] - self.section_starts
        self.section_sizes = np.minimum(
            section_lengths + PASSAGE_WORDS, remaining_words
        )
        self.answer_sizes = np.diff(self.answers.word_offsets)[rows]
        self.word_weights = idf[hashes_to_term_ids(self.passages.hashes)]

    def leaks(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Return the leaks found in one partition of documents."""
        return map(self._leaks_in, split_batches(batches))

    def _leaks_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_passages = Passages(batch["text"])
        best_matches = {}
        for row, query, start, end, cosine in self._candidates(doc_passages):
            item = self.passages.rows[query]
            best_overlap = best_matches.get((row, item), {"overlap": 0})["overlap"]
            match = best_overlap < 1 and self._verified(
                doc_passages.words(row)[start:end], start, query
            )
            if match and match["overlap"] > best_overlap:
                ids = {
                    "doc_id": batch["doc_id"][row].as_py(),
                    "item_id": self.item_ids[item],
                }
                best_matches[row, item] = ids | match | {"cosine": float(cosine)}
        return pa.RecordBatch.from_pylist(list(best_matches.values()), _LEAK_SCHEMA)

    def _candidates(
        self, doc_passages: Passages
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield alignment candidates as (document row, item passage, start, end, cosine)."""
        embeddings = self.matrix.times(doc_passages, self.basis)
        for batch_start in range(0, len(embeddings), _PASSAGE_BATCH_SIZE):
            cosines = (
                embeddings[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
                @ self.directions
            )
            similar_pairs = np.flatnonzero(cosines >= self.least_cosines)
            for pair_start in range(0, len(similar_pairs), _PAIR_BATCH_SIZE):
                pairs = similar_pairs[pair_start : pair_start + _PAIR_BATCH_SIZE]
                passage_ids, queries = np.divmod(pairs, cosines.shape[1])
                rows, starts, ends = self._surroundings(
                    doc_passages, passage_ids + batch_start, queries
                )
                flat_starts = doc_passages.word_offsets[rows] + starts
                is_candidate = self._may_leak(
                    doc_passages.hashes, flat_starts, ends - starts, queries
                )
                columns = rows, queries, starts, ends, cosines.ravel()[pairs]
                yield from zip(
                    *(column[is_candidate] for column in columns), strict=True
                )

    def _surroundings(
        self, doc_passages: Passages, passage_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's document row and the word span to search for the item's section."""
        rows = doc_passages.rows[passage_ids]
        sizes = self.section_sizes[queries]
        expected_starts = doc_passages.starts[passage_ids] - self.into_section[queries]
        margins = PASSAGE_WORDS + sizes // 4
        ends = expected_starts + sizes + self.answer_sizes[queries] + margins
        word_counts = (
            doc_passages.word_offsets[rows + 1] - doc_passages.word_offsets[rows]
        )
        return (
            rows,
            np.maximum(expected_starts - margins, 0),
            np.minimum(ends, word_counts),
        )

    def _may_leak(
        self,
        doc_hashes: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        queries: np.ndarray,
    ) -> np.ndarray:
        """Prefilter spans by bag-of-words overlap with their section, returning a boolean mask.

        A span passes if it contains, in any order, enough of the section's IDF weight or enough
        consecutive section words. Alignment only uses shared words, so there are no false
        negatives. Hash bucket collisions can only add false positives.
        """
        search = self.search
        sizes = self.section_sizes[queries]
        table_offsets = np.arange(len(queries)) * _NUM_HASH_BUCKETS
        seen = np.zeros(len(queries) * _NUM_HASH_BUCKETS, bool)
        seen[
            np.repeat(table_offsets, counts)
            + _hash_buckets(doc_hashes[concat_ranges(starts, counts)])
        ] = True
        word_indices = concat_ranges(self.section_starts[queries], sizes)
        section_offsets = counts_to_offsets(sizes)[:-1]
        is_shared = seen[
            np.repeat(table_offsets, sizes)
            + _hash_buckets(self.passages.hashes[word_indices])
        ]

        weights = self.word_weights[word_indices]
        min_overlap = (
            min(search.min_overlap, search.min_overlap_with_answer)
            - _ROUNDING_TOLERANCE
        )
        may_leak = (
            np.add.reduceat(weights * (is_shared - min_overlap), section_offsets) >= 0
        )
        shared_indices = np.flatnonzero(is_shared)
        lag = max(search.verbatim_words - 1, 0)
        window_ends = shared_indices[lag:]
        run_ends = window_ends[window_ends - shared_indices[: len(window_ends)] == lag]
        may_leak[np.searchsorted(section_offsets, run_ends, "right") - 1] = True
        return may_leak

    def _verified(self, span_words: np.ndarray, first: int, query: int) -> dict | None:
        """Align the query passage's section with the document span starting at word ``first``.

        Returns the match, or None if it does not meet the leak thresholds.
        """
        search = self.search
        item = self.passages.rows[query]
        item_words = self.passages.words(item)
        answer = self.answers.words(item)
        section_words = self.passages.hashes[self.section_starts[query] :][
            : self.section_sizes[query]
        ]
        alignment = common_subsequence(section_words.tolist(), span_words.tolist())
        if len(alignment) < search.min_words:
            return None

        section_indices, span_indices = np.array(alignment).T
        weights = self.matrix.idf[hashes_to_term_ids(section_words)]
        overlap = float(weights[section_indices].sum() / weights.sum())
        answer = answer if len(answer) else item_words[-search.closing_words :]
        has_answer = _has_ngram_overlap(span_words, answer, len(answer))
        min_overlap = (
            search.min_overlap_with_answer if has_answer else search.min_overlap
        )
        if overlap < min_overlap and not _has_ngram_overlap(
            span_words, section_words, search.verbatim_words
        ):
            return None
        span = {"start": first + span_indices[0], "end": first + span_indices[-1] + 1}
        return span | {"overlap": overlap, "has_answer": has_answer}


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_HASH_BUCKETS - 1)


def _has_ngram_overlap(text_hashes: np.ndarray, words: np.ndarray, n: int) -> bool:
    """Return whether any n-gram of ``words`` occurs in ``text_hashes``."""
    text_bytes = text_hashes.tobytes()
    starts = range(len(words) - n + 1)
    return any(words[start : start + n].tobytes() in text_bytes for start in starts)
