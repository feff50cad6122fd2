"""First transducer stage: SentencePiece character mapping followed by whitespace normalisation."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlog.llm.arrays import to_list_array, pack_binary, unpack_binary
from matchlog.llm.tries import ByteTrie

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


def _parse_charsmap_rules(charsmap: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield (key, replacement) pairs from a model file's precompiled character map.

    The layout is a size, a double-array trie of that size, and the null-terminated replacements.
    Each trie unit stores its label in bits 0-7, an end-of-key flag in bit 8, and its child offset
    from bit 10 up, scaled by 256 if bit 9 is set. If bit 31 is set, the unit holds the offset of a
    replacement instead.
    """
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap[4 : 4 + size], "<u4").tolist()
    replacements = charsmap[4 + size :]
    children = {}
    for node_idx, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children.setdefault(node_idx ^ unit & 0xFF, []).append(node_idx)
    stack = [(b"", 0)] if units else []
    while stack:
        key, node_idx = stack.pop()
        base = node_idx ^ (units[node_idx] >> 10) * (
            256 if units[node_idx] >> 9 & 1 else 1
        )
        if units[node_idx] >> 8 & 1:
            start = units[base] & ~(1 << 31)
            yield key, replacements[start : replacements.index(0, start)]
        stack += [
            (key + bytes([child ^ base]), child) for child in children.get(base, ())
        ]


class Normaliser:
    """Normalises texts for a model, using plain spaces. ``protected_symbols`` are never mapped.

    ``remove_extra_whitespace`` collapses repeated spaces and trims leading and trailing ones.
    ``add_dummy_prefix`` then prepends a space to each non-empty text.
    """

    def __init__(
        self,
        character_map: bytes,
        remove_extra_whitespace: bool,
        add_dummy_prefix: bool,
        protected_symbols: Collection[str],
    ):
        protected = tuple(symbol.encode() for symbol in protected_symbols)
        parsed_rules = _parse_charsmap_rules(character_map)
        rules = {
            key: replacement
            for key, replacement in parsed_rules
            if not key.startswith(protected)
        }
        rules |= zip(protected, protected)
        replacements = pa.array(rules.values(), pa.large_binary()).dictionary_encode()
        self.keys = ByteTrie(dict(zip(rules, replacements.indices.to_pylist())))
        self.replacements = replacements.dictionary
        self.squeezes = remove_extra_whitespace
        self.prefixes = add_dummy_prefix

    def _mapped(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(texts, np.uint8)
        starts, ends, replacement_ids = self.keys.matches(data, offsets)
        split_points = np.unique(np.concatenate([offsets, starts, ends]))
        take_idx = len(self.replacements) + np.arange(len(split_points) - 1)
        take_idx[np.searchsorted(split_points, starts)] = replacement_ids
        segments = pa.concat_arrays(
            [self.replacements, pack_binary(data, split_points)]
        ).take(take_idx)
        segments_by_text = to_list_array(
            segments, np.searchsorted(split_points, offsets)
        )
        return pc.binary_join(segments_by_text, pa.scalar(b"", segments.type)).cast(
            pa.string()
        )

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Return the normalised texts, ready for tokenisation."""
        result = self._mapped(texts) if len(self.replacements) else texts
        if self.squeezes:
            collapsed = pc.replace_substring_regex(result, "  +", " ")
            texts = result = pc.utf8_rtrim(
                pc.utf8_ltrim(collapsed, " "), " " + SPACE_MARKER
            )
        if self.prefixes:
            result = pc.if_else(
                pc.equal(texts, ""), "", pc.utf8_replace_slice(result, 0, 0, " ")
            )
        return pc.replace_substring(result, SPACE_MARKER, " ")
