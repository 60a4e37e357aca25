"""TF-IDF passage vectors and latent semantic analysis using a distributed randomized SVD.

The SVD uses the subspace iteration from Halko et al., "Finding Structure with Randomness" (2011).
Each task multiplies its passages by a thin matrix, and only the sum is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from shelfsignal.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    split_batches,
    concat_ranges,
    run_start_mask,
)
from shelfsignal.llm.records import Batches
from shelfsignal.llm.words import split_normalized_words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_NUM_TERMS = 2**20
_PADDING_TERM_ID = _NUM_TERMS
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_EPSILON = 1e-6
_SUM_BATCH_SIZE = 256
_GROUP_SIZE = 16
_CHUNK_VALUES = 2**14
_TASKS_PER_SUM = 256


class Passages:
    """Sliding-window passages covering each text, each spanning two consecutive strides of words.

    Passage ``p`` starts at word ``starts[p]`` of text ``rows[p]``. Terms are hashes of normalized
    words, deduplicated within each stride so that a heavily repeated word cannot dominate.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = split_normalized_words(texts)
        self.word_offsets = words.offsets
        self.hashes = words.hashes()
        stride_counts = np.maximum(-(-words.counts // STRIDE), 2) * (words.counts > 0)
        stride_offsets = counts_to_offsets(stride_counts)[:-1]
        passage_counts = np.maximum(stride_counts - 1, 0)
        terms = np.full(stride_counts.sum() * STRIDE, _PADDING_TERM_ID, np.int32)
        terms[concat_ranges(stride_offsets * STRIDE, words.counts)] = (
            hashes_to_term_ids(self.hashes)
        )
        self.strides = terms.reshape(-1, STRIDE)
        self.first_strides = concat_ranges(stride_offsets, passage_counts)
        self.strides.sort(axis=1)
        self.strides[:, 1:][
            self.strides[:, 1:] == self.strides[:, :-1]
        ] = _PADDING_TERM_ID
        self.rows = counts_to_segment_ids(passage_counts)
        self.starts = concat_ranges(0, passage_counts) * STRIDE
        self.lengths = np.minimum(words.counts[self.rows] - self.starts, PASSAGE_WORDS)

    def words(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at ``row``."""
        return self.hashes[self.word_offsets[row] : self.word_offsets[row + 1]]

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's sorted term ids and a mask of those equal to the previous term."""
        terms = np.hstack((self.strides[:-1], self.strides[1:])).take(
            self.first_strides, axis=0
        )
        terms.sort(axis=1)
        is_duplicate = ~run_start_mask(terms.ravel()).reshape(terms.shape)
        is_duplicate[:, 0] = False
        return terms, is_duplicate


@dataclass(frozen=True)
class TermMatrix:
    """Implicit matrix of L2-normalized TF-IDF passage rows, restricted to a vocabulary.

    ``columns`` maps vocabulary terms to indices starting at 1. Out-of-vocabulary terms map to
    column 0, which has weight 0.
    """

    idf: np.ndarray
    columns: np.ndarray
    column_weights: np.ndarray

    @classmethod
    def over(cls, terms: np.ndarray, idf: np.ndarray) -> "TermMatrix":
        """Build a matrix with ``terms`` as its vocabulary."""
        vocabulary = np.unique(terms)
        columns = np.zeros(len(idf), np.int32)
        columns[vocabulary] = np.arange(1, len(vocabulary) + 1)
        return cls(idf, columns, np.pad(idf[vocabulary], (1, 0))[:, None])

    def times(self, passages: Passages, weighted_basis: np.ndarray) -> np.ndarray:
        """Multiply the passage rows by a thin matrix, supplied pre-scaled by ``column_weights``."""
        sums = _sum_rows_by_index(weighted_basis, self.columns.take(passages.strides))
        product = (sums[:-1] + sums[1:]).take(passages.first_strides, axis=0)
        product /= self._norms(passages)[:, None]
        return product

    def add_gram_product(
        self,
        passages: Passages,
        weighted_basis: np.ndarray,
        weights: np.ndarray,
        total: np.ndarray,
    ) -> None:
        """Add the weighted Gram product to ``total`` in place.

        This is the transposed passage rows, scaled by ``weights``, multiplied by the result of
        ``times``.
        """
        columns = self.columns.take(passages.strides)
        sums = _sum_rows_by_index(weighted_basis, columns)
        # Adjacent strides from different texts do not form a passage, so their scale stays zero.
        scales = np.zeros((len(sums) + 2, 1), np.float32)
        scales[passages.first_strides + 1, 0] = weights / self._norms(passages) ** 2
        scaled = np.zeros((len(scales), weighted_basis.shape[1]), np.float32)
        np.add(sums[:-1], sums[1:], out=scaled[1:-2])
        scaled *= scales
        stride_products = scaled[:-1] + scaled[1:]
        columns = columns.ravel()
        entries = np.flatnonzero(columns)
        entries = np.sort(columns[entries].astype(np.int64) << 32 | entries // STRIDE)
        counts = np.bincount(entries >> 32)
        active_columns = np.flatnonzero(counts)
        # Sum each column's strides in fixed-size groups, padded with the all-zero last row.
        group_offsets = counts_to_offsets(-(-counts[active_columns] // _GROUP_SIZE))
        stride_indices = np.full(group_offsets[-1] * _GROUP_SIZE, len(passages.strides))
        stride_indices[
            concat_ranges(group_offsets[:-1] * _GROUP_SIZE, counts[active_columns])
        ] = (entries & 0xFFFFFFFF)
        sums = _sum_rows_by_index(
            stride_products, stride_indices.reshape(-1, _GROUP_SIZE)
        )
        # Most columns have a single group, and ``reduceat`` is slow on such short segments.
        column_sums = sums.take(group_offsets[:-1], axis=0)
        extra_groups = np.diff(group_offsets) - 1
        frequent_columns = np.flatnonzero(extra_groups)
        extra_sums = sums.take(
            concat_ranges(
                group_offsets[frequent_columns] + 1, extra_groups[frequent_columns]
            ),
            axis=0,
        )
        column_sums[frequent_columns] += np.add.reduceat(
            extra_sums, counts_to_offsets(extra_groups[frequent_columns])[:-1]
        )
        total[active_columns] += column_sums

    def _norms(self, passages: Passages) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector.

        A term in both strides has frequency 2 and contributes ``4 * idf**2``. Its two entries only
        account for half of that, so the other half is added separately.
        """
        terms, is_duplicate = passages.terms()
        squares = self.idf.take(terms) ** 2
        return np.sqrt(
            np.einsum("ij->i", squares)
            + 2 * np.einsum("ij,ij->i", squares, is_duplicate)
        )


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids (feature hashing)."""
    return hashes.view(np.int64) & (_NUM_TERMS - 1)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all passages, and the total passage count."""

    def count_terms(passages: Passages, total: np.ndarray) -> None:
        terms, is_duplicate = passages.terms()
        np.add.at(total, terms[~is_duplicate], 1.0)
        total[-1] += len(passages.rows)

    counts = _tree_aggregate_passages(texts, count_terms, (_NUM_TERMS + 2,))
    idf = np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32)
    idf[_PADDING_TERM_ID] = 0
    return idf, int(counts[-1])


def singular_vectors(
    texts: DataFrame,
    matrix: TermMatrix,
    rank: int,
    seed: int = 0,
    guide: DataFrame | None = None,
) -> np.ndarray:
    """Return the top right singular vectors of the passages of ``texts`` (``text``, ``weight``).

    The Nystrom method derives them from a single product of all passages with a basis. If the most
    important texts are passed as ``guide``, the power iterations that find the basis run on those,
    and ``texts`` is scanned only once.
    """
    shape = len(matrix.column_weights), rank + _OVERSAMPLING
    product = np.random.default_rng(seed).standard_normal(shape)
    for input_df in [texts if guide is None else guide] * _POWER_ITERATIONS + [texts]:
        basis = np.linalg.qr(product)[0]
        weighted_basis = (basis * matrix.column_weights).astype(np.float32)
        # Broadcast plain fields: unlike task closures, broadcasts don't ship the library's classes.
        factors = texts.sparkSession.sparkContext.broadcast(
            (vars(matrix), weighted_basis)
        )
        product = _tree_aggregate_passages(
            input_df, partial(_add_gram_product, factors), basis.shape
        )
        factors.destroy()
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    eigenvalues[eigenvalues <= _EPSILON * eigenvalues[-1]] = np.inf
    vectors = np.linalg.svd(
        product @ (eigenvectors / np.sqrt(eigenvalues)), full_matrices=False
    )[0]
    return np.ascontiguousarray(vectors[:, :rank], np.float32)


def _sum_rows_by_index(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), matrix.shape[1]), np.float32)
    for start in range(0, len(sums), _SUM_BATCH_SIZE):
        batch_sums = sums[start : start + _SUM_BATCH_SIZE]
        for rows in indices[start : start + _SUM_BATCH_SIZE].T:
            batch_sums += matrix.take(rows, axis=0)
    return sums


def _add_gram_product(
    factors: Broadcast, passages: Passages, total: np.ndarray, weight: np.ndarray
) -> None:
    fields, weighted_basis = factors.value
    TermMatrix(**fields).add_gram_product(
        passages, weighted_basis, weight[passages.rows], total
    )


def _tree_aggregate_passages(
    texts: DataFrame, accumulate: Callable[..., None], shape: tuple
) -> np.ndarray:
    """Accumulate each partition's passages into an array, then tree-reduce the arrays in chunks.

    Columns other than ``text`` are passed to ``accumulate`` as keyword arguments.
    """
    extra_columns = [name for name in texts.columns if name != "text"]

    def aggregate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in split_batches(batches):
            accumulate(
                Passages(batch["text"]),
                total,
                **{name: batch[name].to_numpy() for name in extra_columns},
            )
        for start in range(0, total.size, _CHUNK_VALUES):
            if (chunk := total.ravel()[start : start + _CHUNK_VALUES]).any():
                yield pa.record_batch({"start": [start], "values": [chunk.tobytes()]})

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        chunk_sum = sum(
            np.frombuffer(values.as_buffer()) for values in chunks["values"]
        )
        return chunks.slice(0, 1).set_column(1, "values", [[chunk_sum.tobytes()]])

    partial_sums = texts.mapInArrow(aggregate_partition, "start long, values binary")
    partial_sums = partial_sums.withColumn("part", spark_partition_id())
    for _ in range(
        math.ceil(math.log(texts.rdd.getNumPartitions() + 1, _TASKS_PER_SUM))
    ):
        partial_sums = partial_sums.withColumn(
            "part", expr(f"part DIV {_TASKS_PER_SUM}")
        )
        partial_sums = partial_sums.groupBy("start", "part").applyInArrow(
            merge_chunks, partial_sums.schema
        )
    total = np.zeros(shape)
    for start, values, _ in partial_sums.collect():
        total.ravel()[start : start + _CHUNK_VALUES] += np.frombuffer(values)
    return total
