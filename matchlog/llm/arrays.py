"""NumPy and Arrow helpers for use inside Spark tasks.

A ragged array is a flat array plus ``offsets``: row ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def offsets_from_sizes(sizes: ArrayLike) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_from_parent_indices(
    parent_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Convert sorted parent indices to offsets. This is the inverse of ``owners``."""
    return np.searchsorted(parent_indices, np.arange(num_rows + 1))


def concat_ranges(starts: ArrayLike, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values, axis=None)
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def distinct_per_parent(
    values: np.ndarray, parent_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate values within each parent, returning them with their sorted parent indices."""
    distinct, codes = factorize(values)
    pairs, _ = value_counts(parent_indices << 32 | codes)
    return distinct[pairs & 0xFFFFFFFF], pairs >> 32


def find_in_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_keys``, and of the matching keys."""
    key_indices = np.searchsorted(sorted_keys, values)
    in_range = np.flatnonzero(key_indices < len(sorted_keys))
    matched = in_range[sorted_keys[key_indices[in_range]] == values[in_range]]
    return matched, key_indices[matched]


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the row offsets into ``column.flatten()``, treating null lists as empty."""
    return offsets_from_sizes(column.value_lengths().fill_null(0).to_numpy())


def pack_binary(
    values: np.ndarray, offsets: ArrayLike | None = None
) -> pa.LargeBinaryArray:
    """Serialize a ragged array as a binary column, avoiding per-element overhead in Spark.

    If ``offsets`` is omitted, the column has a single row.
    """
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = (
        np.array([0, len(values)] if offsets is None else offsets, np.int64) * row_bytes
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
