"""Vectorized word tokenization and hashing for batches of texts."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlog.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_from_sizes,
    mix64,
    owners,
    pack_binary,
    concat_ranges,
    run_offsets,
    value_counts,
    unpack_binary,
)

# Target chunk size, small enough for the working arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
ROW_BYTES = 64

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, as word ranges into ``units``, their concatenated bytes or code points."""

    units: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def bounds(self) -> np.ndarray:
        """The word offsets that delimit each text."""
        return np.searchsorted(self.starts, self.text_bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.bounds)

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_len`` units."""
        ends = (
            self.ends
            if prefix_len is None
            else np.minimum(self.ends, self.starts + prefix_len)
        )
        return hash_ranges(self.units, self.starts, ends)

    def strings(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        with_separators = pack_binary(
            self.units, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return with_separators.take(np.arange(1, 2 * len(self), 2))


def _words_from_mask(
    units: np.ndarray, text_bounds: np.ndarray, in_word: np.ndarray
) -> Words:
    is_continuation = np.zeros(len(units) + 1, dtype=bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_bounds] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    return Words(
        units, text_bounds, starts, np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    )


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters if ``lower`` is set."""
    units, text_bounds = unpack_binary(texts, np.uint8)
    if lower:
        units = units + ((units - ord("A") < 26).view(np.uint8) << 5)
    return _words_from_mask(
        units, text_bounds, (units != ord(" ")) & (units - ord("\t") > 4)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the offsets that delimit each text."""
    utf32 = unpack_binary(texts, np.uint8)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), offsets_from_sizes(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def split_terms(texts: pa.Array, categories: str = "LMN") -> Words:
    """Tokenize into lowercased runs of Unicode ``categories`` (default: letters, marks, numbers).

    The units are code points at their original positions, with zeros outside the terms.
    """
    codes, text_bounds = code_points(texts)
    alphabet = [*range(128), *value_counts(codes[codes > 127])[0].tolist()]
    lowercase_map = np.zeros(alphabet[-1] + 1, np.uint32)
    for code in alphabet:
        if unicodedata.category(chr(code))[0] in categories:
            lowercase_map[code] = ord(chr(code).lower()[0])
    units = lowercase_map[codes]
    return _words_from_mask(units, text_bounds, units != 0)


def hash_ranges(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each array range, reading eight bytes at a time."""
    padded = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, sizes = starts * units.itemsize, (ends - starts) * units.itemsize
    hashes = mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    long_ranges = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        u64_view[starts[range_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[range_idx] - offsets, 8)]
    )
    blocks = mix64(blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_ranges] += np.add.reduceat(
        blocks, offsets_from_sizes(n_extra_blocks)[:-1]
    )
    return mix64(hashes + sizes.astype(np.uint64))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive hashes into an n-gram hash, indexed by start position."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(n):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def ngram_starts(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of n-grams that fit in one text, and their per-text offsets."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return concat_ranges(bounds[:-1], counts), offsets_from_sizes(counts)


def row_sizes(texts: pa.Array) -> np.ndarray:
    """Return the size of each text in bytes, including the per-row overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``chunk_bytes``, without splitting a text."""
    bounds = run_offsets(offsets_from_sizes(row_sizes(texts))[:-1] // chunk_bytes)
    for start, end in pairwise(bounds if len(texts) else [0, 0]):
        yield texts[start:end]
