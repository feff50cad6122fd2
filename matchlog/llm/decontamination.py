"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for a short item in a long document even
when the item is fully contained. Items are therefore partitioned by size, as in LSH Ensemble (Zhu
et al., 2016), and each partition is probed with document windows as long as its largest item.
The size bounds convert the containment threshold into a minimum Jaccard similarity, which sets the
number of hash functions for each partition. Candidates are verified against the actual terms.

Items are indexed in bounded-size blocks shipped in the task closure, so no text is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, octet_length, pmod, size, xxhash64

from matchlog.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_from_parent_indices,
    offsets_from_sizes,
    distinct_per_parent,
    to_list_array,
    mix64,
    owners,
    concat_ranges,
    run_offsets,
    to_struct_array,
    value_counts,
)
from matchlog.llm.frames import (
    apply_text_kernel,
    materialize_stage,
    column_sql_type,
    to_valid_utf8,
)
from matchlog.llm.text import ROW_BYTES, Words, ngram_hashes, hash_ranges, split_terms


@dataclass(frozen=True)
class ContainmentConfig:
    """Match threshold and search settings for leak detection.

    An item matches a document if at least ``threshold`` of its distinct ``width``-term shingles
    occur anywhere in that document. The false negative probability per pair is at most
    ``miss_chance``. Each pass over the documents searches about ``block_bytes`` of items.
    """

    width: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"settings out of range: {self}")


def _hash_shingles(terms: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit shingle hashes and per-text offsets.

    A non-empty text with fewer than ``width`` terms produces a single shingle.
    """
    hashes, offsets = terms.hashes(), terms.bounds
    sizes = np.diff(offsets)
    ngrams = np.concatenate([ngram_hashes(hashes, width), np.zeros(width, np.uint64)])
    short_idx = np.flatnonzero((sizes > 0) & (sizes < width))
    ngrams[offsets[short_idx]] = hash_ranges(
        hashes, offsets[short_idx], offsets[short_idx + 1]
    )
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return ngrams[concat_ranges(offsets[:-1], counts)].astype(
        np.uint32
    ), offsets_from_sizes(counts)


def _shingle_set(terms: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(terms[offset:] for offset in range(min(width, len(terms))))))


def _permute_hashes(shingles: np.ndarray, seed: int) -> np.ndarray:
    """Apply the pseudorandom permutation selected by ``seed`` to the shingle hashes."""
    xor_mask, multiplier = mix64(np.array([seed + 1], np.uint64) * GOLDEN_GAMMA).view(
        np.uint32
    )
    return (shingles ^ xor_mask) * (multiplier | 1)


class _MinHashPartition:
    """MinHash signatures of similarly sized items, stored as one sorted table per hash function."""

    def __init__(
        self,
        items: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        rule: ContainmentConfig,
    ):
        sizes = np.diff(offsets)[items]
        shingles = shingles[concat_ranges(offsets[items], sizes)]
        starts = offsets_from_sizes(sizes)[:-1]
        self.stretch = int(sizes.max())
        # Each shared shingle is the minimum of both the item and its window with probability at
        # least 1 / (item size + window size - 1), so the bound holds even for a scattered item.
        min_jaccard = rule.threshold * sizes.min() / (sizes.min() + self.stretch)
        self.tables = []
        for seed in range(
            math.ceil(math.log(rule.miss_chance) / math.log(1 - min_jaccard))
        ):
            min_hashes = np.minimum.reduceat(_permute_hashes(shingles, seed), starts)
            order = np.argsort(min_hashes)
            self.tables.append((min_hashes[order], items[order].astype(np.int32)))

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``text_idx << 32 | item_idx`` for pairs with a MinHash collision in any window."""
        window_counts = -(-np.diff(offsets) // self.stretch)
        text_idx = owners(offsets_from_sizes(window_counts))
        starts = offsets[text_idx] + self.stretch * concat_ranges(0, window_counts)
        pairs = np.empty(0, np.int64)
        for seed, (signatures, items) in enumerate(self.tables):
            min_hashes = np.minimum.reduceat(_permute_hashes(shingles, seed), starts)
            first = np.minimum(
                np.searchsorted(signatures, min_hashes), len(signatures) - 1
            )
            hits = np.flatnonzero(signatures[first] == min_hashes)
            counts = (
                np.searchsorted(signatures, min_hashes[hits], "right") - first[hits]
            )
            new_pairs = (
                np.repeat(text_idx[hits], counts) << 32
                | items[concat_ranges(first[hits], counts)]
            )
            pairs, _ = value_counts(np.concatenate([pairs, new_pairs]))
        return pairs


class _ItemIndex:
    """Index of one block of items, partitioned by distinct shingle count at powers of two."""

    def __init__(self, items: pa.Table, rule: ContainmentConfig):
        terms = split_terms(items["text"].combine_chunks())
        self.rule = rule
        self.ids = items["item_id"].combine_chunks()
        self.terms = to_list_array(terms.strings(), terms.bounds)
        shingles, offsets = _hash_shingles(terms, rule.width)
        shingles, item_idx = distinct_per_parent(shingles, owners(offsets))
        offsets = offsets_from_parent_indices(item_idx, len(items))
        _, exponents = np.frexp(np.diff(offsets))
        self.partitions = [
            _MinHashPartition(
                np.flatnonzero(exponents == exponent), shingles, offsets, rule
            )
            for exponent in np.unique(exponents[exponents > 0])
        ]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the items found in each text, with their exact containment scores."""
        terms, width = split_terms(texts), self.rule.width
        shingles, offsets = _hash_shingles(terms, width)
        candidates = [
            partition.candidates(shingles, offsets) for partition in self.partitions
        ]
        pairs = np.sort(np.concatenate([np.empty(0, np.int64), *candidates]))
        text_idx = pairs >> 32
        item_idx = pairs & 0xFFFFFFFF

        containment = np.zeros(len(pairs))
        text_terms = to_list_array(terms.strings(), terms.bounds)
        item_shingles = {
            i: _shingle_set(self.terms[i].as_py(), width) for i in np.unique(item_idx)
        }
        for start, end in pairwise(run_offsets(text_idx)):
            text_shingles = _shingle_set(text_terms[text_idx[start]].as_py(), width)
            scores = [
                len(item_shingles[i] & text_shingles) / len(item_shingles[i])
                for i in item_idx[start:end]
            ]
            containment[start:end] = scores
        is_leak = containment >= self.rule.threshold
        leaks = to_struct_array(
            item_id=self.ids.take(item_idx[is_leak]), containment=containment[is_leak]
        )
        return to_list_array(
            leaks, offsets_from_parent_indices(text_idx[is_leak], len(texts))
        )


def _iter_block_searches(
    benchmark: DataFrame, rule: ContainmentConfig
) -> Iterator[tuple[Column, bool]]:
    """Yield, per block, a column of the items found in ``text`` and whether more blocks follow.

    Callers materialize each result before the next block is built, so no plan or task holds more
    than one block.
    """
    items_df = benchmark.select("item_id", to_valid_utf8().alias("text")).distinct()
    (total_bytes,) = items_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()
    num_blocks = max(1, math.ceil((total_bytes or 0) / rule.block_bytes))
    result_type = f"array<struct<item_id: {column_sql_type(items_df, 'item_id')}, containment: double>>"
    for block in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        index = _ItemIndex(block_df.toArrow(), rule)
        yield apply_text_kernel(
            "text", index.search, result_type
        ), block + 1 < num_blocks


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark item found in each row.

    ``benchmark`` has ``item_id`` and ``text`` columns and is deduplicated first. Matching ignores
    case and punctuation. An item with no terms never matches, and one shorter than a shingle only
    matches documents with exactly the same terms. Null and empty documents never match, duplicate
    documents are reported once per row, and the result is empty if either input is empty.
    """
    block_results = []
    for leaks, has_more in _iter_block_searches(benchmark, rule):
        leaks_df = documents.select("doc_id", inline(leaks))
        block_results.append(
            materialize_stage(leaks_df, "leaks") if has_more else leaks_df
        )
    return reduce(DataFrame.unionByName, block_results)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, preserving all columns and duplicates."""
    materialized_df = None
    for leaks, has_more in _iter_block_searches(benchmark, rule):
        documents = documents.filter(size(leaks) == 0)
        if has_more:
            documents = materialized_df = materialize_stage(
                documents, "uncontaminated", replaces=materialized_df
            )
    return documents
