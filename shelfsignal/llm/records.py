"""Shuffle large numbers of small records and find those that share a key.

Storing a per-word or per-band record as a Spark row would cost several times its size. Each task
therefore packs its records for a group into one binary value. As the number of groups grows, each
value holds fewer records, down to one row per record in the worst case.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfsignal.llm.arrays import (
    coalesce_arrays,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
    find_runs,
    offsets_to_slices,
)
from shelfsignal.llm.tables import stored
from shelfsignal.operators.joins import broadcast_if_small

Batches = Iterable[pa.RecordBatch]

RECORDS_PER_GROUP = 2**19


def group_count(records: int, records_per_group: int = RECORDS_PER_GROUP) -> int:
    """Return the number of groups needed for the given record count, at least one."""
    return max(1, math.ceil(records / records_per_group))


def shuffle_and_apply(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]],
    reduce_fn: Callable[[np.ndarray], pa.Table],
    record_dtype: np.dtype,
    num_groups: int,
    schema: str,
) -> DataFrame:
    """Hash-partition records into ``num_groups`` groups and apply ``reduce_fn`` to each group.

    ``map_fn`` yields 64-bit partition hashes together with records of type ``record_dtype``.
    Records with equal hashes go to the same group.
    """

    def map_and_pack(batches: Batches) -> Iterator[pa.RecordBatch]:
        for hashes, records in map_fn(batches):
            sort_keys = np.sort(
                (hashes % num_groups << 32) | np.arange(len(hashes), dtype=np.uint64)
            )
            group_ids = (sort_keys >> 32).view(np.int64)
            order = (sort_keys & 0xFFFFFFFF).view(np.int64)
            starts, counts = find_runs(group_ids)
            starts = starts[np.argsort(counts)]
            counts = np.sort(counts)
            data = records.take(order[concat_ranges(starts, counts)]).view(np.uint8)
            _transpose_values(data, counts, record_dtype.itemsize, back=False)
            offsets = counts_to_offsets(counts * record_dtype.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            values = pa.Array.from_buffers(pa.binary(), len(counts), buffers)
            yield pa.record_batch({"group": group_ids[starts], "value": values})

    def unpack_and_reduce(group: pa.Table) -> pa.Table:
        counts = pc.binary_length(group["value"]).to_numpy() // record_dtype.itemsize
        values = group["value"].take(np.argsort(counts)).combine_chunks()
        records = np.frombuffer(values.buffers()[2], record_dtype, counts.sum()).copy()
        del values
        _transpose_values(
            records.view(np.uint8), np.sort(counts), record_dtype.itemsize, back=True
        )
        return reduce_fn(records)

    packed = df.mapInArrow(map_and_pack, "group long, value binary")
    return packed.groupBy("group").applyInArrow(unpack_and_reduce, schema)


def keyed_records(
    key: np.ndarray, member: np.ndarray, **extra_fields: np.ndarray
) -> np.ndarray:
    """Build ``find_shared_keys`` records from a 64-bit hash, a member id and 32-bit extra fields."""
    records = np.empty(len(key), _keyed_record_dtype(extra_fields))
    for name, values in {
        "key": key.view(np.int64),
        "member": member,
        "n": 1,
        **extra_fields,
    }.items():
        records[name] = values
    return records


def find_shared_keys(
    df: DataFrame,
    extract_records: Callable[[Batches], Iterator[np.ndarray]],
    estimated_records: int,
    extra_fields: tuple[str, ...] = (),
    records_per_group: int = RECORDS_PER_GROUP,
) -> DataFrame:
    """Return the records that share their ``key`` with a different record.

    Each row includes the key's ``leader``, a pseudo-randomly chosen member, and its record count
    ``n``. Duplicate input records may be counted and returned twice. ``estimated_records`` is the
    approximate number of input records and determines the number of groups.

    Hot keys are salted to avoid skew: each task sends one pre-aggregated record to the key's group
    and distributes the rest evenly. The salted records get ``leader`` and ``n`` from a join.
    """
    record_dtype = _keyed_record_dtype(extra_fields)

    def map_records(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return map(
            _preaggregate_counts,
            coalesce_arrays(extract_records(batches), records_per_group),
        )

    columns = ", ".join(
        ["key long", "member long", *(f"{name} int" for name in extra_fields)]
    )
    schema = f"{columns}, n long, leader long, is_awaited boolean"
    num_groups = group_count(estimated_records, records_per_group)
    matches = stored(
        shuffle_and_apply(
            df,
            map_records,
            _find_shared_keys_in_group,
            record_dtype,
            num_groups,
            schema,
        )
    )
    key_stats = matches.filter("is_awaited").select("key", "n", "leader")
    salted = matches.filter("n = 0").select("key", "member", *extra_fields)
    aggregated = matches.filter("n > 0").drop("is_awaited")
    return aggregated.unionByName(salted.join(key_stats, "key"))


def group_by_leader(shared_records: DataFrame) -> DataFrame:
    """Merge keys with the same leader into a ``group`` of distinct members (``id``).

    Near duplicates share many keys, so this groups them about once instead of once per key.
    """
    return stored(
        shared_records.selectExpr("leader AS group", "member AS id").distinct()
    )


def filter_to_group_members(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is in any of the groups."""
    return df.join(
        broadcast_if_small(groups.select("id").distinct()), "id", "left_semi"
    )


def _transpose_values(
    data: np.ndarray, counts: np.ndarray, record_size: int, back: bool
) -> None:
    """Byte-transpose each packed value in place so that ids compress well in the shuffle.

    ``back`` restores the record-major layout. ``counts`` holds the number of records per value, in
    ascending order, so all values of the same size are transposed in one step.
    """
    starts, run_lengths = find_runs(counts)
    blocks = offsets_to_slices(
        counts_to_offsets(counts[starts] * run_lengths * record_size)
    )
    for count, block in zip(counts[starts], blocks, strict=True):
        shape = (-1, record_size, count) if back else (-1, count, record_size)
        data[block] = data[block].reshape(shape).swapaxes(1, 2).ravel()


def _keyed_record_dtype(extra_fields: Iterable[str]) -> np.dtype:
    fields = [("key", "i8"), ("member", "i8"), *((name, "i4") for name in extra_fields)]
    return np.dtype([*fields, ("n", "i4")])


def _identity_columns(records: np.ndarray) -> list[np.ndarray]:
    return [records[name] for name in records.dtype.names[:-1]]


def _candidate_duplicate_indices(records: np.ndarray) -> np.ndarray:
    """Return indices sorted by record, skipping the majority whose key is clearly unique."""
    index_bits = len(records).bit_length()
    sort_keys = np.sort(
        (records["key"] >> index_bits << index_bits) | np.arange(len(records))
    )
    is_unique = run_start_mask(sort_keys >> index_bits)
    is_unique[:-1] &= is_unique[1:]
    is_candidate = records["n"] > 1
    is_candidate[sort_keys[~is_unique] & (2**index_bits - 1)] = True
    indices = np.flatnonzero(is_candidate)
    key, member, *extra_fields = _identity_columns(records.take(indices))
    return indices[np.lexsort((*extra_fields, mix64(member), key))]


def _preaggregate_counts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and count records map-side, returning partition hashes and records.

    Each key's first record carries the count. The others get ``n`` = 0 and a salted hash.
    """
    indices = _candidate_duplicate_indices(records)
    is_distinct = run_start_mask(*_identity_columns(records.take(indices)))
    keep_mask = np.ones(len(records), bool)
    keep_mask[indices[~is_distinct]] = False
    indices = indices[is_distinct]

    starts, counts = find_runs(records["key"][indices])
    records["n"][indices] = 0
    records["n"][indices[starts]] = counts
    hashes = records["key"].astype(np.uint64)
    salted_indices = np.delete(indices, starts)
    hashes[salted_indices] += mix64(salted_indices)
    return hashes[keep_mask], records.compress(keep_mask)


def _find_shared_keys_in_group(records: np.ndarray) -> pa.Table:
    salted = records.compress(records["n"] == 0)
    aggregated = records.compress(records["n"] > 0)
    aggregated = aggregated.take(_candidate_duplicate_indices(aggregated))
    starts, counts = find_runs(aggregated["key"])
    key_ids = counts_to_segment_ids(counts)
    is_distinct = run_start_mask(*_identity_columns(aggregated))
    totals = np.add.reduceat(aggregated["n"], starts, dtype=np.int64)
    has_salted = totals > counts
    is_shared = has_salted | (np.add.reduceat(is_distinct, starts, dtype=np.int64) > 1)

    indices = np.flatnonzero(is_distinct & is_shared[key_ids])
    shared_key_ids = key_ids[indices]
    key_stats = {
        "n": totals[shared_key_ids],
        "leader": aggregated["member"][starts[shared_key_ids]],
        "is_awaited": has_salted[shared_key_ids] & (indices == starts[shared_key_ids]),
    }
    combined = np.concatenate((aggregated.take(indices), salted))
    return pa.table(
        {name: combined[name].copy() for name in combined.dtype.names[:-1]}
        | {name: np.pad(values, (0, len(salted))) for name, values in key_stats.items()}
    )
