"""Helpers for converting between Arrow columns and index arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OUTPUT_ROWS = 1 << 16


def dictionary_encode_columns(
    *columns: pa.ChunkedArray,
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared, sorted dictionary of distinct values, and each column as indices into it."""
    values = pa.chunked_array(
        [chunk for column in columns for chunk in column.chunks], columns[0].type
    )
    dictionary = pc.unique(values).sort()
    return dictionary, [
        pc.index_in(column, dictionary).to_numpy().astype(np.int64)
        for column in columns
    ]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges into parallel arrays of (range index, value)."""
    counts = ends - starts
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(counts))[range_idx]


def slice_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Split rows into contiguous slices whose `costs`, excluding the first row's, sum to less than OUTPUT_ROWS."""
    starts = np.flatnonzero(np.diff(np.cumsum(costs) // OUTPUT_ROWS, prepend=-1))
    return map(slice, starts, [*starts[1:], len(costs)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables without that column, splitting at the first new key after `min_rows`."""
    buffer, num_rows, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        batch = batch.drop_columns(key)
        start = 0
        while start < len(keys):
            if num_rows >= min_rows and keys[start] != last_key:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, num_rows = [], 0
            last_key = keys[min(start + max(min_rows - num_rows, 1), len(keys)) - 1]
            end = np.searchsorted(keys, last_key, side="right")
            buffer.append(batch[start:end])
            num_rows, start = num_rows + end - start, end
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
