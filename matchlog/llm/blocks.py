"""Helpers for packing a block of NumPy records into each row to reduce Spark's per-row overhead."""

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike, DTypeLike

from matchlog.llm.arrays import (
    to_list_array,
    pack_binary,
    run_offsets,
    to_struct_array,
    unpack_binary,
)

BLOCK_PAYLOADS_TYPE = "array<struct<block: int, parcel: binary>>"


def records(dtype: np.dtype, *fields: ArrayLike) -> np.ndarray:
    """Build a structured array from one array per field."""
    result = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        result[name] = values
    return result


def column(
    batch: pa.RecordBatch | pa.Table, name: str, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Unpack and concatenate a column of arrays serialised by ``pack_binary``."""
    return unpack_binary(batch[name], dtype)[0]


def squeezed(values: np.ndarray) -> list[bytes]:
    """Byte-shuffle and compress an array into a single row. Works best on small numbers."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return [zstandard.compress(np.ascontiguousarray(planes), level=1)]


def decompress_column(
    batch: pa.RecordBatch | pa.Table, name: str, dtype: DTypeLike
) -> np.ndarray:
    """Decompress and concatenate a column of arrays compressed by ``squeezed``."""
    buffers = [
        np.frombuffer(zstandard.decompress(blob), np.uint8)
        for blob in batch[name].to_pylist()
    ]
    planes = np.hstack(
        [buffer.reshape(np.dtype(dtype).itemsize, -1) for buffer in buffers]
    )
    return np.stack(list(planes), axis=1).ravel().view(dtype)


def pack_by_block(values: np.ndarray, blocks: np.ndarray) -> pa.ListArray:
    """Group values by target block into one ``BLOCK_PAYLOADS_TYPE`` row, preserving their order."""
    order = np.argsort(blocks, kind="stable")
    offsets = run_offsets(blocks[order])
    payloads = to_struct_array(
        block=blocks[order[offsets[:-1]]],
        parcel=pack_binary(values.take(order), offsets),
    )
    return to_list_array(payloads, [0, len(payloads)])
