"""Helpers for Arrow batches in Python tasks: slicing to a bounded size and regrouping by a sorted key."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per slice, small enough for the derived arrays to stay CPU cache-friendly.
SLICE_BYTES = 1 << 20


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into `(start, end)` ranges whose total weight exceeds `limit` by at most their last element."""
    segment_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(segment_ids, prepend=-1)).tolist(), len(weights)]
    )


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the same result as `np.unique` using a sort, which is several times faster on integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of a numeric array into one binary value, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_segments(
    segments: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat numeric array and segment offsets. Inverse of `pack_segments`."""
    segments = segments.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = segments.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        segments.offset : segments.offset + len(segments) + 1
    ]
    data_view = memoryview(data_buffer or b"")[offsets[0] : offsets[-1]]
    return np.frombuffer(data_view, dtype), (offsets - offsets[0]) // dtype.itemsize


def concat_binary_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values within each segment."""
    data, byte_offsets = unpack_segments(values, np.dtype(np.uint8))
    return pack_segments(data, byte_offsets[offsets])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `limit` bytes of `text`."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of an integer `key`. Input must be sorted by `key`, and groups must fit in memory."""
    buffered, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        ):
            if buffered and keys[start] != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, end - start))
            current_key = keys[start]
    if buffered:
        yield pa.concat_batches(buffered)


def merged(
    batches: Iterable[pa.RecordBatch], min_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches, since each batch a task emits has a fixed overhead."""
    buffered, n_rows = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
