"""Byte tries stored as deterministic automata, for vectorised matching at many text positions."""

from collections.abc import Mapping

import numpy as np

from matchlog.llm.arrays import find_in_sorted


class ByteTrie:
    """Maps byte strings to ids. States are prefixes in BFS order: arc i leads to state i + 1."""

    def __init__(self, key_ids: Mapping[bytes, int]):
        prefixes = {key[:size] for key in key_ids for size in range(1, len(key) + 1)}
        prefixes = [b"", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.arcs = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]], np.int64
        )
        self.outputs = np.array(
            [key_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._openings = np.zeros((256, 256), dtype=bool)
        for leading_bytes in {tuple(key[:2]) for key in key_ids}:
            self._openings[leading_bytes] = True

    def step(
        self, states: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return which states have a transition on their input byte, and their next states."""
        matched, arcs = find_in_sorted(self.arcs, states << 8 | input_bytes)
        return matched, arcs + 1

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return starts, ends and ids of each text's non-overlapping leftmost-longest matches."""
        starts = np.flatnonzero(self._openings[data, np.roll(data, -1)])
        limits = offsets[np.searchsorted(offsets, starts, "right")]
        ends = starts.copy()
        ids = np.full(len(starts), -1)
        active = np.arange(len(starts))
        states = np.zeros_like(starts)
        depth = 0
        while len(active):
            matched, states = self.step(states, data[starts[active] + depth])
            active, depth = active[matched], depth + 1
            outputs = self.outputs[states]
            accepted = active[outputs >= 0]
            ends[accepted], ids[accepted] = (
                starts[accepted] + depth,
                outputs[outputs >= 0],
            )
            in_bounds = starts[active] + depth < limits[active]
            active = active[in_bounds]
            states = states[in_bounds]
        candidates = np.flatnonzero(ids >= 0)
        selected = candidates[
            _select_non_overlapping(starts[candidates], ends[candidates])
        ]
        return starts[selected], ends[selected], ids[selected]


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of greedily selected non-overlapping ranges, using pointer doubling."""
    successor = np.append(np.searchsorted(starts, ends), len(starts))
    selected = np.ones(len(successor), dtype=bool)
    selected[1:-1] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    while not selected[reached := successor[selected]].all():
        selected[reached], successor = True, successor[successor]
    return selected[:-1]
