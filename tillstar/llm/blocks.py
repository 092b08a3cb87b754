"""Helpers for processing Arrow batches with NumPy in blocks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return each list's element count or each string's byte length; zero for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into similarly sized slices, each exceeding ``limit`` by at most its last row."""
    offsets = lengths_to_offsets(lengths + 1)
    num_slices = -(-offsets[-1] // limit)
    split_points = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], num_slices + 1))
    )
    return (slice(start, end) for start, end in pairwise(split_points.tolist()))


def iter_array_blocks(batches: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    """Split string or list arrays into blocks of up to roughly ``limit`` bytes or elements."""
    for values in batches:
        yield from (
            values[row_slice] for row_slice in slice_by_size(get_lengths(values), limit)
        )


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches like ``iter_array_blocks``, sizing each row by ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(get_lengths(batch[column]), limit)
        )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets. Nulls are not allowed."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
