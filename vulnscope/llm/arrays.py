"""Conversions between Arrow columns and flat NumPy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary column, which must have no nulls."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bytes(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array elements or matrix rows into a binary column, split at the given offsets."""
    item_bytes = items.itemsize * int(np.prod(items.shape[1:]))
    buffers = [None, pa.py_buffer(offsets * item_bytes), pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column, which must have no nulls."""
    lengths = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of roughly equal total size.

    A slice can exceed `target_size` by at most the size of its last item.
    """
    offsets = lengths_to_offsets(sizes)
    num_slices = -(-offsets[-1] // target_size)
    split_points = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], num_slices, endpoint=False)
    )
    bounds = np.unique([0, *split_points, len(sizes)]).tolist()
    return map(slice, bounds, bounds[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that each output bit depends on every input bit."""
    # The shifts and multipliers of the SplitMix64 generator.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
