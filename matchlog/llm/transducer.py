"""A SentencePiece model compiled to a weighted finite-state transducer from bytes to piece ids.

The transducer is a cascade of three parts: the normaliser's rewrite rules, a closure of the piece
trie that consumes consecutive pieces, and a parallel fallback arc that consumes any single byte at
a higher cost. Composing it with a text gives a lattice, whose shortest path in the tropical
semiring (min, +) is the text's encoding.

In a unigram model, a piece's cost is its negative score. BPE scores are merge ranks, and no
per-piece cost reproduces merging. However, a piece sequence is a valid BPE encoding if and only if
every adjacent pair is (Berglund et al., 2024; Cognetta and Okazaki, 2025). For BPE, the state
therefore tracks the previous piece, and an arc costs 0 if the pair is valid and infinity otherwise.
"""

from collections.abc import Collection
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlog.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_from_sizes,
    list_offsets,
    to_list_array,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from matchlog.llm.normaliser import Normaliser
from matchlog.llm.tries import ByteTrie

_INFINITE_RANK = np.inf
_MEMO_BITS = 21
# One vectorised step costs about _FEW_SEGMENTS scalar steps, which adds up on long segments.
_FEW_SEGMENTS, _LONG_SEGMENT = 10, 256


class MergeFilter:
    """Determines which BPE pieces can be adjacent, based on each piece's merge history."""

    def __init__(self, piece_ids: dict[str, int], costs: np.ndarray):
        self.costs = costs
        merges = sorted(
            (piece_ids[piece[:split]] << 32 | piece_ids[piece[split:]], costs[piece_id])
            for piece, piece_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        )
        self.merges = np.array([*(pair for pair, _ in merges), 1 << 62])
        self.merge_costs = np.array([*(cost for _, cost in merges), _INFINITE_RANK])

        histories = [
            [(piece_id, piece_id, _INFINITE_RANK)] for piece_id in range(len(costs))
        ]
        for piece, piece_id in piece_ids.items():
            histories[piece_id] = self._history(piece, piece_ids)
        self.reachable = np.array(
            [steps[-1][0] == piece_id for piece_id, steps in enumerate(histories)]
        )
        self.first_step = offsets_from_sizes([len(steps) for steps in histories])
        steps = np.array([step for steps in histories for step in steps])
        self.left = steps[:, 0].astype(np.int32)
        self.right = steps[:, 1].astype(np.int32)
        self.next_cost = steps[:, 2].astype(np.float32)

    def _history(
        self, piece: str, piece_ids: dict[str, int]
    ) -> list[tuple[int, int, float]]:
        """Return (leftmost id, rightmost id, next merge cost) initially and after each merge."""
        parts, steps = list(piece), []
        while True:
            pairs = enumerate(a + b for a, b in pairwise(parts))
            candidates = [
                (self.costs[piece_ids[pair]], pos)
                for pos, pair in pairs
                if pair in piece_ids
            ]
            cost, pos = min(candidates, default=(_INFINITE_RANK, 0))
            steps.append((piece_ids[parts[0]], piece_ids[parts[-1]], cost))
            if not candidates:
                return steps
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay merges in rank order, rejecting pairs where a cross-boundary merge comes first."""
        allowed = np.ones(len(left_ids), dtype=bool)
        pending = np.arange(len(left_ids))
        a = self.first_step[left_ids]
        b = self.first_step[right_ids]
        while len(pending):
            pair = self.right[a].astype(np.int64) << 32 | self.left[b]
            pos = np.searchsorted(self.merges, pair)
            cross_cost = np.where(
                self.merges[pos] == pair, self.merge_costs[pos], _INFINITE_RANK
            )
            cost_a = self.next_cost[a]
            cost_b = self.next_cost[b]
            merged = (cross_cost < cost_a) & (cross_cost <= cost_b)
            allowed[pending[merged]] = False
            active = ~merged & (np.minimum(cost_a, cost_b) < _INFINITE_RANK)
            a = a + (cost_a <= cost_b)
            b = b + (cost_a > cost_b)
            pending = pending[active]
            a = a[active]
            b = b[active]
        return allowed

    @cached_property
    def _recent(self) -> np.ndarray:
        """Fixed-size cache of recent pair results, since the same pairs recur frequently."""
        return np.full(1 << _MEMO_BITS, -1)

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in which the right piece can follow the left piece."""
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - _MEMO_BITS).view(np.int64)
        entries = self._recent[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            distinct, inverse = np.unique(pairs[misses], return_inverse=True)
            results = distinct << 1 | self._replay(
                distinct >> 32, distinct & 0xFFFFFFFF
            )
            entries[misses] = self._recent[slots[misses]] = results[inverse]
        return (entries & 1).astype(bool)


class Transducer:
    """The compiled transducer cascade. Pieces use plain spaces, matching the normaliser's output.

    ``byte_ids`` are the ids emitted by the fallback arcs; consecutive ``unknown`` ids collapse into
    one. Wherever a ``frozen`` piece matches the text, every path passes through its start and end.
    """

    def __init__(
        self,
        normaliser: Normaliser,
        piece_ids: dict[str, int],
        costs: np.ndarray,
        byte_ids: np.ndarray,
        unknown: int,
        fallback_cost: float,
        merge_filter: MergeFilter | None = None,
        frozen: Collection[str] = (),
    ):
        self.normaliser = normaliser
        self.costs = costs
        self.neighbours = merge_filter
        self.byte_ids, self.unknown = byte_ids, unknown
        is_continuation = np.arange(256) >> 6 == 0b10
        self.byte_costs = np.where(is_continuation, 0, fallback_cost)

        pieces = {piece.encode(): piece_id for piece, piece_id in piece_ids.items()}
        self.pieces = ByteTrie(pieces)
        self.frozen = (
            ByteTrie({piece.encode(): piece_ids[piece] for piece in frozen})
            if frozen
            else None
        )
        self.bridged = np.tile(is_continuation, 256)
        self.bridged[[a << 8 | b for piece in pieces for a, b in pairwise(piece)]] = (
            True
        )

    def _shortest_paths(self, segments: pa.Array) -> pa.ListArray:
        """Run a vectorised Viterbi search over all segments, byte by byte, then backtrack.

        Each position in a segment is a node that stores its best incoming arc. This also works for
        BPE, because a prefix has exactly one encoding and therefore exactly one last piece.
        """
        data, offsets = unpack_binary(segments, np.uint8)
        data = np.insert(data, offsets[:-1], 0)
        sources = offsets[:-1] + np.arange(len(segments))
        sizes = np.diff(offsets)
        distance = np.zeros(len(data))
        piece = self.byte_ids[data]
        predecessor = np.arange(len(data)) - 1

        nodes, ends = sources, sources + sizes
        start = node = state = np.empty(0, np.int64)
        while len(nodes):
            # Extend the partial piece matches and start a new match at every current node.
            start = np.concatenate([start, nodes])
            node = np.concatenate([node, nodes]) + 1
            state = np.concatenate([state, np.zeros_like(nodes)])
            active, state = self.pieces.step(state, data[node])
            start, node = start[active], node[active]

            nodes = nodes + 1
            distance[nodes] = distance[nodes - 1] + self.byte_costs[data[nodes]]
            output = self.pieces.outputs[state]
            accepted = np.flatnonzero(output >= 0)
            if self.neighbours:
                accepted = accepted[
                    self.neighbours.allows(piece[start[accepted]], output[accepted])
                ]
            path_costs = distance[start[accepted]] + self.costs[output[accepted]]
            np.minimum.at(distance, node[accepted], path_costs)
            best = accepted[path_costs == distance[node[accepted]]][::-1]
            piece[node[best]], predecessor[node[best]] = output[best], start[best]

            unfinished = nodes < ends
            if not unfinished.all():
                distance[nodes[~unfinished]] = _INFINITE_RANK
                active = distance[node] < _INFINITE_RANK
                start = start[active]
                node = node[active]
                state = state[active]
                nodes, ends = nodes[unfinished], ends[unfinished]

        on_path = np.zeros(len(data), dtype=bool)
        nodes = sources + sizes
        path_starts = sources
        while len(nodes):
            on_path[nodes] = True
            unfinished = predecessor[nodes] > path_starts
            nodes = predecessor[nodes[unfinished]]
            path_starts = path_starts[unfinished]
        return to_list_array(
            piece[on_path], offsets_from_sizes(on_path)[np.append(sources, len(data))]
        )

    def _shortest_path(self, segment: bytes) -> list[int]:
        """Run the scalar version of ``_shortest_paths`` on a single segment."""

        @cache
        def is_valid_pair(left_id: int, right_id: int) -> bool:
            return (
                not self.neighbours
                or self.neighbours.allows(*np.array([[left_id], [right_id]]))[0]
            )

        arcs, outputs, costs, fallbacks = self._plain
        nodes, paths = [(0.0, 0, fallbacks[0][1])], []
        for pos, byte in enumerate(segment):
            next_paths = (
                (start, arcs.get(state << 8 | byte))
                for start, state in [*paths, (pos, 0)]
            )
            paths = [(start, state) for start, state in next_paths if state]
            candidates = [
                (nodes[start][0] + costs[piece], start, piece)
                for start, state in paths
                if (piece := outputs[state]) >= 0
                and is_valid_pair(nodes[start][2], piece)
            ]
            cost, byte_id = fallbacks[byte]
            nodes.append(min([*candidates, (nodes[pos][0] + cost, pos, byte_id)]))
        pieces, pos = [], len(segment)
        while pos:
            _, pos, piece = nodes[pos]
            pieces.append(piece)
        return pieces[::-1]

    @cached_property
    def _plain(self) -> tuple:
        """The transducer's tables as Python objects, which are faster for scalar lookups."""
        arcs = {
            arc: state for state, arc in enumerate(self.pieces.arcs.tolist(), start=1)
        }
        fallbacks = list(zip(self.byte_costs.tolist(), self.byte_ids.tolist()))
        return arcs, self.pieces.outputs.tolist(), self.costs.tolist(), fallbacks

    def _solved(self, segments: pa.Array) -> pa.ListArray:
        """Encode the few longest segments individually and the rest as one sorted batch."""
        sizes = pc.binary_length(segments).to_numpy()
        order = pc.sort_indices(segments).to_numpy()
        size_limit = np.sort(sizes)[:-_FEW_SEGMENTS].max(initial=_LONG_SEGMENT)
        batched = order[sizes[order] <= size_limit]
        oversized = order[sizes[order] > size_limit]
        paths = self._shortest_paths(segments.take(batched))
        long_paths = pa.array(
            map(self._shortest_path, segments.take(oversized).to_pylist()), paths.type
        )
        return pa.concat_arrays([paths, long_paths]).take(
            np.argsort(np.append(batched, oversized))
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the split points shared by all paths, e.g. between bytes that no piece spans."""
        is_split = np.ones(len(data) + 1, dtype=bool)
        is_split[1:-1] = ~self.bridged[data[:-1].astype(np.uint16) << 8 | data[1:]]
        if self.frozen:
            starts, ends, _ = self.frozen.matches(data, text_offsets)
            is_split[concat_ranges(starts, ends - starts)] = False
            is_split[starts] = is_split[ends] = True
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. Segments are deduplicated so each is encoded only once."""
        data, text_offsets = unpack_binary(self.normaliser.normalise(texts), np.uint8)
        split_points = self._cuts(data, text_offsets)
        segments = pack_binary(data, split_points).dictionary_encode()
        paths = self._solved(segments.dictionary).take(segments.indices)
        ids = paths.flatten().to_numpy()
        offsets = list_offsets(paths)[np.searchsorted(split_points, text_offsets)]
        unknown_indices = np.flatnonzero(ids == self.unknown)
        repeats = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
        )
