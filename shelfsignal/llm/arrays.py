"""Small numpy and Arrow helpers for the work inside one task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Small enough for the arrays made from a piece to stay in the processor's cache.
_CHUNK_BYTES = 2**19
_ROW_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all input bits."""
    mixed = values.view(np.uint64)
    mixed = mixed ^ (mixed >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by the total."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the number of the run that each element is in."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive integers from each ``start``, all in one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each piece has about the same bytes in a column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, count in zip(
            *find_runs(counts_to_offsets(sizes)[:-1] // _CHUNK_BYTES), strict=True
        ):
            yield batch.slice(start, count)


def coalesce_arrays(arrays: Iterable[np.ndarray], rows: int) -> Iterator[np.ndarray]:
    """Join consecutive arrays until each result has at least so many rows, or none are left."""
    waiting, count = [], 0
    for array in arrays:
        waiting.append(array)
        count += len(array)
        if count >= rows:
            joined = np.concatenate(waiting)
            waiting = []
            count = 0
            yield joined
    if count:
        yield np.concatenate(waiting)


def offsets_to_slices(offsets: np.ndarray) -> Iterator[slice]:
    """The slices between consecutive offsets."""
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def to_list_array(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """An Arrow array of lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and the flattened values of an Arrow array of lists. A null list is empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return counts, lists.flatten().to_numpy(zero_copy_only=False)
