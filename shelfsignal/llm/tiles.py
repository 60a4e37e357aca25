"""Pairwise comparison within candidate groups, using tiles of bounded size.

A skewed group may hold a third of all rows, so groups are split into blocks and a task processes
one tile (at most two blocks) at a time. Tasks return spanning edges or counts, never all pairs.
Each item has an ``id`` and a ``load``, the amount of block capacity it uses.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, greatest, least, lit, struct

from shelfsignal.llm.arrays import counts_to_offsets, find_runs
from shelfsignal.llm.components import EDGE_SCHEMA, connected_components
from shelfsignal.llm.records import Batches
from shelfsignal.llm.tables import stored
from shelfsignal.operators.joins import broadcast_if_small

TileComparator = Callable[[pa.RecordBatch], pa.RecordBatch]

_MAX_BLOCK_ITEMS = 512


def item_load(size: Column, capacity: int) -> Column:
    """Clamp an item's size so that it fits in a block and the items per block stay bounded."""
    min_load = max(1, capacity // _MAX_BLOCK_ITEMS)
    return (
        least(greatest(size, lit(min_load)), lit(capacity)).cast("long").alias("load")
    )


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign members (``group``, ``id``, ``label``, ``load``) to (``block``, ``partner``) tiles.

    Any two members of a group with different labels share a tile. Blocks of the group's largest
    label are not paired with each other, so a large cluster of known duplicates has linear cost.
    Every other block ``b`` has ``b + 1`` among its partners.
    """
    label_loads = members.groupBy("group", "label").agg(F.sum("load").alias("load"))
    block_counts = (
        label_loads.groupBy("group")
        .agg(
            F.max(struct("load", "label"))["label"].alias("largest"),
            ceil(F.max("load") / capacity).alias("major"),
            ceil((F.sum("load") - F.max("load")) / capacity).alias("minor"),
        )
        .filter("minor > 0")
    )
    block = "if(label = largest, minor + pmod(xxhash64(id), major), pmod(xxhash64(id), minor))"
    partners = "sequence(0, if(label = largest, minor, minor + major) - 1)"
    return (
        members.join(stored(block_counts), "group")
        .selectExpr(
            "group",
            "id",
            "label",
            f"{block} AS block",
            f"explode({partners}) AS partner",
        )
        .filter("block <> partner")
        .selectExpr(
            "*", "xxhash64(group, least(block, partner), greatest(block, partner)) tile"
        )
    )


def compare_tiles(
    assignments: DataFrame,
    items: DataFrame,
    comparator: TileComparator,
    capacity: int,
    schema: str,
) -> DataFrame:
    """Partition items by assigned tile and run ``comparator`` on batches of complete tiles."""

    def compare_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(comparator, _rebatch_by_tile(batches, capacity))

    tiles = (
        assignments.join(items, "id").repartition("tile").sortWithinPartitions("tile")
    )
    return stored(tiles.mapInArrow(compare_partition, schema))


def cluster_candidate_groups(
    groups: DataFrame, items: DataFrame, comparator: TileComparator, capacity: int
) -> DataFrame:
    """Return the connected components that an all-pairs comparison within each group would give.

    ``groups`` has the columns ``group`` and ``id``, and ``comparator`` returns spanning edges for
    complete tiles. A group that fits in a block is a single tile. A larger group is first split
    into blocks by two independent hashes, which connects a large cluster of near-duplicates at
    linear cost. Only members that remain disconnected are then compared across blocks.
    """
    members = groups.join(items.select("id", "load"), "id")
    group_sizes = members.groupBy("group").agg(
        ceil(F.sum("load") / capacity).alias("blocks")
    )
    large_groups = broadcast_if_small(stored(group_sizes.filter("blocks > 1")))
    tile_exprs = [
        f"xxhash64(group, {salt}, pmod(xxhash64(id, group, {salt}), blocks))"
        for salt in (0, 1)
    ]
    assignments = groups.join(large_groups, "group", "left").selectExpr(
        "id",
        f"explode(if(blocks IS NULL, array(group), array({', '.join(tile_exprs)}))) AS tile",
    )
    roots = connected_components(
        compare_tiles(assignments, items, comparator, capacity, EDGE_SCHEMA)
    )
    if large_groups.isEmpty():
        return roots

    labelled = members.join(large_groups, "group", "left_semi").join(
        roots, "id", "left"
    )
    labelled = stored(
        labelled.selectExpr("group", "id", "load", "coalesce(root, id) AS label")
    )
    assignments = assign_tiles(labelled, capacity).select("id", "tile")
    new_edges = compare_tiles(assignments, items, comparator, capacity, EDGE_SCHEMA)
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.unionByName(new_edges))
    )


def _rebatch_by_tile(batches: Batches, capacity: int) -> Iterator[pa.RecordBatch]:
    """Rebatch tile-sorted rows at tile boundaries, with a load of about ``capacity`` per batch."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        tile_starts, _ = find_runs(rows["tile"].to_numpy())
        batch_ids = counts_to_offsets(rows["load"].to_numpy())[tile_starts] // capacity
        batch_starts = tile_starts[find_runs(batch_ids)[0]]
        for start, count in zip(batch_starts[:-1], np.diff(batch_starts), strict=True):
            yield rows.slice(start, count)
        remainder = rows.slice(batch_starts[-1])
    if remainder is not None:
        yield remainder
