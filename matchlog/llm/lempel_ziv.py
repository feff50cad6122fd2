"""Greedy Lempel-Ziv factorisation of passages against all preceding symbols in a block."""

import numpy as np

from matchlog.llm.arrays import owners, run_offsets
from matchlog.llm.text import ngram_starts


class ReferenceBlock:
    """A suffix array over zero-based symbol IDs. The input must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        # Prefix doubling: equal ranks in self.names[k] identify equal substrings of 2^k symbols.
        self.names = [symbols.astype(np.int32)]
        while True:
            half = 1 << len(self.names) - 1
            keys = self.names[-1].astype(np.int64) << 32
            keys[:-half] |= self.names[-1][half:]
            order = np.argsort(keys)
            offsets = run_offsets(keys[order])
            self.names.append(np.empty(len(keys), np.int32))
            self.names[-1][order] = owners(offsets)
            if len(offsets) > len(keys):
                break

        # Sparse table for range minimum queries: level k holds the earliest start among the 2^k
        # suffixes from each rank, padded with -1 at both ends.
        self.earliest = [np.pad(order.astype(np.int32), 1, constant_values=-1)]
        while (half := 1 << len(self.earliest) - 1) < len(symbols):
            level = self.earliest[-1].copy()
            np.minimum(level[:-half], self.earliest[-1][half:], out=level[:-half])
            self.earliest.append(level)

    def _common_length(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        length = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(self.names[:-1]))):
            length += (ranks[first + length] == ranks[second + length]) * (1 << level)
        return length

    def longest_earlier(self, starts: np.ndarray) -> np.ndarray:
        """Return the length of the longest previous factor (LPF) at each start position.

        The best match is the nearest earlier-starting suffix on either side in sorted order.
        """
        left = self.names[-1][starts].astype(np.int64)
        right = left + 2
        for level, min_starts in reversed(list(enumerate(self.earliest))):
            step = 1 << level
            left -= (min_starts[np.maximum(left - step + 1, 0)] > starts) * step
            right += (min_starts[right] > starts) * step
        longest = np.zeros(len(starts), np.int64)
        for sources in (self.earliest[0][left], self.earliest[0][right]):
            valid_idx = np.flatnonzero(sources >= 0)
            lengths = self._common_length(starts[valid_idx], sources[valid_idx])
            longest[valid_idx] = np.maximum(longest[valid_idx], lengths)
        return longest

    def factors(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted starts and match lengths of the greedy factors; 0 marks a literal."""
        match_lengths = np.full(len(self.names[0]), -1)
        while (active := starts < ends).any():
            starts, ends = starts[active], ends[active]
            match_lengths[starts] = self.longest_earlier(starts)
            starts = starts + np.maximum(match_lengths[starts], 1)
        return np.flatnonzero(match_lengths >= 0), match_lengths[match_lengths >= 0]


def find_repeated_windows(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Flag each ``width``-symbol window within a passage that also occurs earlier in the block.

    A window contained in one factor is always a repeat. A factor boundary can also split a repeated
    window, but the next factor then extends at least to the end of the window, so only windows that
    cross a single boundary need a lookup.
    """
    passage_idx = np.arange(len(offsets) - 1)
    block = ReferenceBlock(
        np.insert(symbols, offsets[1:], symbols.max(initial=0) + 1 + passage_idx)
    )
    factor_starts, match_lengths = block.factors(
        offsets[:-1] + passage_idx, offsets[1:] + passage_idx
    )
    factor_ends = np.append(factor_starts + match_lengths, 0)

    window_starts, window_offsets = ngram_starts(offsets, width)
    window_starts += owners(window_offsets)
    factor_idx = np.searchsorted(factor_starts, window_starts, "right") - 1
    is_repeated = window_starts + width <= factor_ends[factor_idx]
    crosses_boundary = (
        ~is_repeated
        & (window_starts > factor_starts[factor_idx])
        & (window_starts + width <= factor_ends[factor_idx + 1])
    )
    is_repeated[crosses_boundary] = (
        block.longest_earlier(window_starts[crosses_boundary]) >= width
    )
    return is_repeated
