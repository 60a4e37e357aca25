"""Detect near-duplicate vectors using p-stable LSH and exact cosine verification.

Uses the hash family from Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions" (2004). For unit vectors, Euclidean distance is a function of cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, size, when

from shelfsignal.llm.arrays import (
    to_list_array,
    flatten_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
    offsets_to_slices,
)
from shelfsignal.llm.components import connected_components, union_sets
from shelfsignal.llm.records import (
    Batches,
    keyed_records,
    group_by_leader,
    find_shared_keys,
)
from shelfsignal.llm.tables import deduplicate_by_key, stored, with_own_scratch
from shelfsignal.llm.tiles import compare_tiles, assign_tiles, item_load

_BUCKET_WIDTH_IN_RADII = 4
_MIN_RADIUS = 1e-3
_FALSE_POSITIVES_PER_BUCKET = 0.01
_PROJECTION_BATCH_SIZE = 2**19
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class StableHash:
    """P-stable LSH with ``tables`` hash tables.

    Each table combines ``projections`` Gaussian projections, quantized into bins of ``width``.
    """

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "StableHash":
        """Choose enough projections to limit false positives and enough tables for ``recall``."""
        radius = max(math.sqrt(2 - 2 * min_cosine), _MIN_RADIUS)
        width = _BUCKET_WIDTH_IN_RADII * radius
        p_near = _collision_probability(width / radius)
        p_far = _collision_probability(width / math.sqrt(2))
        num_projections = math.ceil(
            math.log(_FALSE_POSITIVES_PER_BUCKET / max(vectors, 1), p_far)
        )
        num_tables = math.ceil(math.log(1 - recall, 1 - p_near**num_projections))
        return cls(width, num_projections, num_tables, seed)

    def buckets(self, unit_vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, bucket keys) per batch, with one key per row and hash table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = self.tables, self.projections
        directions = (
            rng.standard_normal((unit_vectors.shape[1], math.prod(shape))) / self.width
        )
        shifts = rng.random(math.prod(shape))
        weights = rng.integers(2**63, size=shape)
        salts = rng.integers(2**63, size=shape[0])
        batch_size = max(1, _PROJECTION_BATCH_SIZE // len(shifts))
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(unit_vectors), batch_size)
        ):
            bins = np.floor(unit_vectors[rows] @ directions + shifts).astype(np.int64)
            yield rows, mix64((bins.reshape(-1, *shape) * weights).sum(axis=2) + salts)


@with_own_scratch
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    block_values: int = 2**19,
) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) with cosine similarity at least ``min_cosine``.

    Returns one row per vector with ``n_links`` (its number of matches), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether it has that id). Pairs exactly at
    the threshold are found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold never match.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match. Rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and empty input gives an empty result.
    """
    embedding = col("embedding").cast("array<double>")
    vectors = deduplicate_by_key(
        vectors.select(col("vec_id").alias("id"), embedding), "id"
    )
    unit_vectors = stored(vectors.mapInArrow(_normalize, "id long, unit array<double>"))
    unit_vectors = unit_vectors.select("*", item_load(size("unit"), block_values))
    num_vectors = unit_vectors.count()
    hashing = StableHash.tuned(num_vectors, min_cosine, recall, seed)
    shared_buckets = find_shared_keys(
        unit_vectors, partial(_bucket_records, hashing), num_vectors * hashing.tables
    )
    groups = group_by_leader(shared_buckets)

    cliques = stored(_assign_clique_labels(groups, unit_vectors, min_cosine))
    candidates = unit_vectors.join(cliques.select("id", "groups"), "id")
    members = groups.join(cliques.select("id", "label", "load"), "id")
    cross_clique_edges = compare_tiles(
        assign_tiles(members, block_values),
        candidates,
        partial(_verify_tile_pairs, min_cosine),
        block_values,
        "id long, root long, n_links long",
    )
    clique_degrees = stored(
        cliques.groupBy("label").agg((count("*") - 1).alias("n_links"))
    )
    intra_clique_edges = cliques.join(clique_degrees, "label").selectExpr(
        "id", "label AS root", "n_links"
    )
    edges = stored(cross_clique_edges.unionByName(intra_clique_edges))
    degrees = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (
        vectors.join(degrees, "id", "left")
        .join(connected_components(edges), "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
            "root IS NULL AS kept",
        )
    )


def _collision_probability(ratio: float) -> float:
    """Return one projection's collision probability, given the ratio of bin width to distance."""
    tail = 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


def _matrices_by_dimension(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, matrix) for each nonzero vector dimension. Null values become NaN."""
    lengths, values = flatten_list_array(batch[column])
    starts = counts_to_offsets(lengths)[:-1]
    for dim in np.unique(lengths[lengths > 0]):
        mask = lengths == dim
        matrix = values[concat_ranges(starts[mask], lengths[mask])].reshape(-1, dim)
        yield batch["id"].to_numpy()[mask], matrix


def _normalize(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, matrix in _matrices_by_dimension(batch, "embedding"):
            max_abs = np.abs(matrix).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            unit_vectors = matrix[is_valid] / max_abs[is_valid, None]
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            lengths = np.full(len(unit_vectors), unit_vectors.shape[1])
            yield pa.record_batch(
                {
                    "id": ids[is_valid],
                    "unit": to_list_array(lengths, unit_vectors.ravel()),
                }
            )


def _bucket_records(hashing: StableHash, batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for ids, unit_vectors in _matrices_by_dimension(batch, "unit"):
            for rows, buckets in hashing.buckets(unit_vectors):
                yield keyed_records(
                    buckets.ravel(), np.repeat(ids[rows], hashing.tables)
                )


def _assign_clique_labels(
    groups: DataFrame, unit_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Label each vector with a group leader within half the threshold angle, or else its own id.

    By the triangle inequality, vectors with the same label form a clique, so edges in a large
    cluster of duplicates can be counted without pairwise comparisons.
    """
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    cosine = expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )
    matching_leader = F.min(when(cosine >= half_angle_cosine, col("group")))
    return (
        groups.join(unit_vectors.selectExpr("id AS group", "unit AS centre"), "group")
        .join(unit_vectors, "id")
        .groupBy("id", "load")
        .agg(
            coalesce(matching_leader, "id").alias("label"),
            collect_list("group").alias("groups"),
        )
    )


def _verify_tile_pairs(min_cosine: float, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compute degrees and component roots from the edges between cliques.

    Each edge is counted only in the first tile that contains both endpoints.
    """
    ids, group, label, block, partner = (
        rows[name].to_numpy() for name in ("id", "group", "label", "block", "partner")
    )
    lengths, values = flatten_list_array(rows["unit"])
    value_offsets = counts_to_offsets(lengths)
    roots = ids.copy()
    degrees = np.zeros(len(ids), np.int64)
    for tile in offsets_to_slices(
        counts_to_offsets(find_runs(rows["tile"].to_numpy(), lengths)[1])
    ):
        unit_vectors = values[value_offsets[tile.start] : value_offsets[tile.stop]]
        unit_vectors = unit_vectors.reshape(-1, lengths[tile.start])
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine) & (
            label[tile, None] != label[tile]
        )
        if not adjacency.any():
            continue
        adjacency &= (block[tile, None] != block[tile]) | (
            partner[tile] == block[tile] + 1
        )
        adjacency &= ~_share_earlier_group(rows["groups"][tile], group[tile.start])
        degrees[tile] = adjacency.sum(axis=0) + adjacency.sum(axis=1)
        roots[tile] = ids[tile][
            union_sets(np.arange(len(unit_vectors)), *np.nonzero(adjacency))
        ]
    return pa.record_batch({"id": ids, "root": roots, "n_links": degrees}).filter(
        degrees > 0
    )


def _share_earlier_group(memberships: pa.Array, group_id: int) -> np.ndarray:
    counts, groups = flatten_list_array(memberships)
    is_earlier = groups < group_id
    earlier_groups, columns = np.unique(groups[is_earlier], return_inverse=True)
    incidence = np.zeros((len(counts), len(earlier_groups)), np.float32)
    incidence[counts_to_segment_ids(counts)[is_earlier], columns] = 1
    return incidence @ incidence.T > 0
