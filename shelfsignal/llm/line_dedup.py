"""Corpus-wide removal of exact and near-duplicate lines.

Signatures use one-permutation MinHash, which hashes each shingle once, with the densification of
Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    crc32,
    expr,
    lit,
    octet_length,
    posexplode,
    split,
    struct,
    xxhash64,
)

from shelfsignal.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    split_batches,
    run_start_mask,
    find_runs,
    offsets_to_slices,
)
from shelfsignal.llm.components import spanning_edges
from shelfsignal.llm.records import (
    Batches,
    keyed_records,
    filter_to_group_members,
    group_by_leader,
    find_shared_keys,
)
from shelfsignal.llm.tables import deduplicate_by_key, stored, with_own_scratch
from shelfsignal.llm.tiles import cluster_candidate_groups, item_load
from shelfsignal.operators.joins import broadcast_if_small

_BIN_BITS = 7
_NUM_BINS = 2**_BIN_BITS
_EMPTY_BIN = np.uint32(2**32 - 1)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DENSIFICATION_PROBES = (
    np.random.default_rng(0)
    .permuted(np.tile(np.arange(1, _NUM_BINS), (_NUM_BINS, 1)), axis=1)
    .T
)
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose character shingles have a Jaccard similarity of at least ``min_jaccard``.

    A line shorter than ``shingle_chars`` is a single shingle. LSH bands are sized so that a pair
    exactly at the threshold becomes a candidate with probability ``recall``.
    """

    shingle_chars: int = 5
    min_jaccard: float = 0.8
    recall: float = 0.995

    @property
    def band_rows(self) -> int:
        """The largest (most selective) number of rows per band that meets the target recall."""
        miss_rates = {
            r: (1 - self.min_jaccard**r) ** (_NUM_BINS // r)
            for r in range(1, _NUM_BINS + 1)
        }
        return max(
            (r for r, miss_rate in miss_rates.items() if miss_rate <= 1 - self.recall),
            default=1,
        )

    def band_records(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield keyed records, one per LSH band of each ``line``'s MinHash signature."""
        rows_per_band = self.band_rows
        num_bands = _NUM_BINS // rows_per_band
        for batch in split_batches(batches, "line"):
            signatures = self._signatures(batch["line"])
            keys = mix64(np.arange(num_bands))
            for row in range(rows_per_band):
                keys = (
                    keys + signatures[:, row * num_bands : (row + 1) * num_bands]
                ) * GOLDEN_RATIO_64
                keys ^= keys >> 32
            yield keyed_records(
                keys.ravel(), np.repeat(batch["id"].to_numpy(), num_bands)
            )

    def links(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return spanning edges between similar lines in each ``tile``, using exact Jaccard."""
        lengths, shingles = self._shingles(batch["line"], GOLDEN_RATIO_64)
        counts = lengths - self.shingle_chars + 1
        shingles = np.delete(shingles, self._overhangs(lengths))
        offsets = counts_to_offsets(counts)
        ids = batch["id"].to_numpy()
        pairs = []
        for tile in offsets_to_slices(
            counts_to_offsets(find_runs(batch["tile"].to_numpy())[1])
        ):
            intersections = _count_shared_shingles(
                shingles[offsets[tile.start] : offsets[tile.stop]], counts[tile]
            )
            sizes = intersections.diagonal()
            left, right = np.nonzero(
                intersections / (sizes[:, None] + sizes - intersections)
                >= self.min_jaccard
            )
            pairs.append(np.array((left, right))[:, left < right] + tile.start)
        return spanning_edges(*ids[np.concatenate(pairs, axis=1)])

    def _shingles(
        self, lines: pa.Array, multiplier: np.integer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return padded line lengths and a shingle hash per position, as wide as ``multiplier``."""
        width = self.shingle_chars
        padded = [
            line.ljust(width, "\n") for line in lines.to_numpy(zero_copy_only=False)
        ]
        code_points = np.frombuffer(
            "".join([*padded, "\n" * width]).encode("utf-32-le"), np.uint32
        )
        hashes = code_points[:-width] * multiplier
        for offset in range(1, width):
            hashes += code_points[offset : offset - width]
            hashes *= multiplier
        hashes ^= hashes >> 15
        hashes *= multiplier
        return np.fromiter(map(len, padded), np.int64), hashes

    def _overhangs(self, lengths: np.ndarray) -> np.ndarray:
        """Return the start positions of shingles that would cross a line boundary."""
        return (np.cumsum(lengths)[:, None] - np.arange(1, self.shingle_chars)).ravel()

    def _signatures(self, lines: pa.Array) -> np.ndarray:
        lengths, shingles = self._shingles(lines, _HASH_MULTIPLIER)
        shingles[self._overhangs(lengths)] = _EMPTY_BIN
        bin_indices = np.repeat(np.arange(len(lines)) * _NUM_BINS, lengths)
        bin_indices += shingles >> (32 - _BIN_BITS)
        min_hashes = np.full(len(lines) * _NUM_BINS, _EMPTY_BIN)
        np.minimum.at(min_hashes, bin_indices, shingles)

        # Densify: fill each empty bin from the first non-empty bin in its own random probe order.
        signatures = min_hashes.copy()
        empty_bins = np.flatnonzero(min_hashes == _EMPTY_BIN)
        for probes in _DENSIFICATION_PROBES:
            if not len(empty_bins):
                break
            signatures[empty_bins] = probed_hashes = min_hashes[
                empty_bins ^ probes[empty_bins & (_NUM_BINS - 1)]
            ]
            empty_bins = empty_bins.compress(probed_hashes == _EMPTY_BIN)
        return signatures.reshape(-1, _NUM_BINS)


@with_own_scratch
def repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_bytes: int = 2**19,
) -> DataFrame:
    """Return the zero-based numbers of duplicate lines as ``removed`` for each ``doc_id``.

    Every line except the first in its connected component is a duplicate. ``docs`` must have one
    row per id. Exact duplicates are identified by 96 hash bits, and line text is shuffled only for
    lines that share an LSH band with a different line.
    """
    lines = (
        docs.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", btrim("line", lit(" \t\r\f\v")))
        .filter("line <> ''")
        .withColumn("id", xxhash64("line"))
    )
    occurrences = stored(
        lines.select("doc_id", "line_no", "id", crc32("line").alias("check"))
    )
    num_band_records = occurrences.count() * (_NUM_BINS // similarity.band_rows)
    groups = group_by_leader(
        find_shared_keys(
            lines.select("id", "line"), similarity.band_records, num_band_records
        )
    )
    candidates = filter_to_group_members(lines.select("id", "line"), groups).distinct()
    candidates = stored(
        candidates.select("*", item_load(octet_length("line"), block_bytes))
    )
    roots = cluster_candidate_groups(groups, candidates, similarity.links, block_bytes)

    duplicate_ids = occurrences.groupBy("id").count().filter("count > 1").select("id")
    clusters = (
        roots.selectExpr("explode(array(id, root)) AS id", "root")
        .unionByName(duplicate_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.min("root").alias("root"))
    )
    clustered_lines = occurrences.join(
        broadcast_if_small(stored(clusters)), "id"
    ).selectExpr(
        "coalesce(root, id) AS class",
        "if(root IS NULL, check, -1) AS check",
        "struct(doc_id, line_no) AS place",
    )
    first_occurrences = (
        clustered_lines.groupBy("class", "check")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    duplicates = clustered_lines.select("place.*").join(
        first_occurrences, ["doc_id", "line_no"], "left_anti"
    )
    return duplicates.groupBy("doc_id").agg(collect_list("line_no").alias("removed"))


def remove_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_bytes: int = 2**19,
) -> DataFrame:
    """Deduplicate lines, keeping each cluster's first occurrence by ``doc_id`` and line number.

    Similar lines are clustered transitively. Text is split on line feeds, and lines are trimmed for
    comparison. Blank lines are always kept. Returns the columns of ``docs`` with deduplicated
    ``text``, plus ``n_lines`` and ``n_removed``, which overwrite any columns with those names.

    Null text stays null and has zero lines, and text with all its lines removed becomes empty.
    Long lines are not truncated. Rows with a null id are dropped, ids are deduplicated, and empty
    input produces an empty result.
    """
    docs = deduplicate_by_key(docs)
    duplicates = repeated_lines(docs, similarity, block_bytes)
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    text = expr(
        f"if(removed IS NULL, row.text, array_join({retained_lines_sql}, '\\n'))"
    )
    updated_row = (
        col("row")
        .withField("text", text)
        .withField("n_lines", expr("bigint(if(row.text <> '', size(lines), 0))"))
        .withField("n_removed", expr("bigint(coalesce(array_size(removed), 0))"))
    )
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(broadcast_if_small(duplicates), "doc_id", "left")
        .withColumn("lines", split("row.text", "\n"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _count_shared_shingles(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count distinct shingles shared by each pair of lines, given per-line shingle ``counts``."""
    num_lines = len(counts)
    index_bits = len(counts).bit_length()
    packed = (shingles.view(np.int64) >> index_bits << index_bits) | np.arange(
        num_lines
    ).repeat(counts)
    packed.sort()
    packed = packed[run_start_mask(packed)]
    line_indices = packed & (2**index_bits - 1)
    is_new_shingle = run_start_mask(packed >> index_bits)
    sizes = np.bincount(line_indices)
    is_shared = ~is_new_shingle
    is_shared[:-1] |= is_shared[1:]
    line_indices = line_indices[is_shared]
    column_indices = is_new_shingle[is_shared].cumsum() - 1

    intersections = np.zeros((num_lines, num_lines))
    num_columns = column_indices[-1] + 1 if len(column_indices) else 0
    for start in range(0, num_columns, _SHINGLE_BATCH_SIZE):
        batch_slice = slice(
            *column_indices.searchsorted((start, start + _SHINGLE_BATCH_SIZE))
        )
        incidence = np.zeros(
            (num_lines, min(num_columns - start, _SHINGLE_BATCH_SIZE)), np.float32
        )
        incidence[line_indices[batch_slice], column_indices[batch_slice] - start] = 1
        intersections += incidence @ incidence.T
    intersections.flat[:: num_lines + 1] = sizes
    return intersections
