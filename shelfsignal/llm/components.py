"""Connected components of an edge list, computed with distributed union-find."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from shelfsignal.llm.records import RECORDS_PER_GROUP, group_count
from shelfsignal.llm.tables import stored
from shelfsignal.storage.scratch import delete_materialized

EDGE_SCHEMA = "id long, root long"


def union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union pairs of sets. On input and output, each element's parent is its set's minimum."""
    parents = parents.copy()
    while True:
        left, right = parents[left], parents[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return parents
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents


def spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a forest that links each non-root id to its component's minimum id."""
    ids, positions = np.unique(np.concatenate((left, right)), return_inverse=True)
    roots = ids[union_sets(np.arange(len(ids)), *np.split(positions, 2))]
    return pa.record_batch({"id": ids[roots != ids], "root": roots[roots != ids]})


def connected_components(
    links: DataFrame, task_links: int = RECORDS_PER_GROUP
) -> DataFrame:
    """Map each ``id`` to the minimum id in its component as ``root``. Root nodes are omitted.

    Each iteration hash-partitions the edges by their larger endpoint, about ``task_links`` per
    task, and runs union-find locally. A pointer-jumping join then halves the path lengths. Edges
    that share a root stay distributed across tasks, so large components do not cause skew.
    """
    links = links.filter("id <> root").selectExpr(
        "greatest(id, root) id", "least(id, root) root"
    )
    while True:
        partition_id = pmod(xxhash64("id"), lit(group_count(links.count(), task_links)))
        partitions = links.withColumn("part", partition_id).groupBy("part")
        forest = stored(partitions.applyInArrow(_union_partition_edges, EDGE_SCHEMA))
        delete_materialized(links)
        if _has_converged(forest):
            return forest
        parents_df = stored(
            forest.groupBy("id").agg(F.min("root")).toDF("root", "above")
        )
        joined_df = forest.join(parents_df, "root", "left")
        links = stored(
            joined_df.select("id", coalesce("above", "root").alias("root")).distinct()
        )
        delete_materialized(forest)
        delete_materialized(parents_df)


def _union_partition_edges(links: pa.Table) -> pa.Table:
    return pa.table(spanning_edges(links["id"].to_numpy(), links["root"].to_numpy()))


def _has_converged(forest: DataFrame) -> bool:
    """Return True if no id has multiple roots or is both a child and a root."""
    endpoints = forest.selectExpr("stack(2, id, true, root, false) AS (end, points)")
    node_status = endpoints.groupBy("end").agg(
        expr("bool_or(points) AND count(*) > 1").alias("is_open")
    )
    return node_status.filter("is_open").count() == 0
