"""One shard of a Gray-order hierarchical index of 64-bit codes (Tang et al., 2015).

Adjacent codes in Gray order differ in few bits, so consecutive codes have many bits in common. The
index is a tree over such runs, where each node stores only the common bits not stored by its
ancestors. A search accumulates a probe's mismatched bits as it descends and prunes a subtree once
the Hamming distance exceeds the limit.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_FAN_OUT = 4
_PROBE_BATCH_SIZE = 1 << 16


class GrayIndex:
    """A tree over unsigned codes in Gray order, stored as one array per level, root first."""

    def __init__(self, codes: np.ndarray):
        and_levels, or_levels = [codes], [codes]
        while len(and_levels[0]) > 1:
            group_starts = np.arange(0, len(and_levels[0]), _FAN_OUT)
            and_levels.insert(0, np.bitwise_and.reduceat(and_levels[0], group_starts))
            or_levels.insert(0, np.bitwise_or.reduceat(or_levels[0], group_starts))

        self.masks = []
        self.patterns = []
        parent_mask = np.zeros(1, np.uint64)
        for and_bits, or_bits in zip(and_levels, or_levels):
            common_mask = ~(and_bits ^ or_bits)
            self.masks.append(
                common_mask & ~np.repeat(parent_mask, _FAN_OUT)[: len(common_mask)]
            )
            self.patterns.append(and_bits & self.masks[-1])
            parent_mask = common_mask

    def search(
        self, probes: np.ndarray, prefix_masks: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of probes and codes within ``k`` bits under every ``prefix_masks[k]``.

        Matches are yielded in bounded-size batches, regardless of how dense the codes are.
        """
        count = len(probes)
        stack = [
            (0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint64))
        ]
        while stack:
            level, probe_idx, node_idx, diff_bits = stack.pop()
            node_diff = (
                probes[probe_idx] & self.masks[level][node_idx]
            ) ^ self.patterns[level][node_idx]
            diff_bits = diff_bits | node_diff
            within_distance = np.ones(len(probe_idx), dtype=bool)
            for max_distance, prefix_mask in enumerate(prefix_masks):
                within_distance &= (
                    np.bitwise_count(diff_bits & prefix_mask) <= max_distance
                )
            if level + 1 == len(self.masks):
                yield probe_idx[within_distance], node_idx[within_distance]
                continue

            parents = np.repeat(np.flatnonzero(within_distance), _FAN_OUT)
            children = node_idx[parents] * _FAN_OUT + np.arange(len(parents)) % _FAN_OUT
            valid_idx = np.flatnonzero(children < len(self.masks[level + 1]))
            for start in range(0, len(valid_idx), _PROBE_BATCH_SIZE):
                batch = valid_idx[start : start + _PROBE_BATCH_SIZE]
                batch_parents = parents[batch]
                stack.append(
                    (
                        level + 1,
                        probe_idx[batch_parents],
                        children[batch],
                        diff_bits[batch_parents],
                    )
                )


def find_spanning_edges(
    probes: np.ndarray, codes: np.ndarray, prefix_masks: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per value, preserving the match graph's connected components."""
    roots = np.arange(len(codes) + len(probes))
    for probe_idx, code_idx in GrayIndex(codes).search(probes, prefix_masks):
        a = roots[len(codes) + probe_idx]
        b = roots[code_idx]
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            a, b = roots[a], roots[b]
    values = np.concatenate([codes, probes])
    differs_from_root = values != values[roots]
    return values[differs_from_root], values[roots[differs_from_root]]
