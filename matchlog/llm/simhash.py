"""Near-duplicate detection using SimHash and a Gray-order hierarchical index.

Distinct fingerprints are sorted by Gray rank and split into shards of bounded size. Each shard is
an upper node of the index: Spark pairs the shards whose common bits allow a match, and each task
searches the subtrees of its pairs. Exact duplicates collapse to one entry, and large clusters of
near duplicates are spread across shards.

Pruning relies on the cycle lemma. Split the 64 bits into a ring of ``max_distance + 1`` blocks. Two
codes within Hamming distance ``max_distance`` have a starting block from which the first ``k``
blocks differ in fewer than ``k`` bits, for every ``k``. One index per starting block is searched
within those limits, so pruning causes no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from matchlog.graph.components import connected_components
from matchlog.llm.arrays import (
    offsets_from_sizes,
    to_list_array,
    owners,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from matchlog.llm.frames import (
    Columns,
    keyed,
    map_batches,
    map_rows,
    apply_text_kernel,
    row_key,
    materialize_stage,
)
from matchlog.llm.gray_index import find_spanning_edges
from matchlog.llm.text import split_words
from matchlog.operators.skew import salted_join, shuffle_partitions
from matchlog.sources.scratch import release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHARD_SIZE = 10_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _compute_simhashes(texts: pa.Array, shingle_size: int) -> pa.Array:
    words = split_words(texts, lower=True)
    space = pa.scalar(b" ", pa.large_binary())
    joined = pc.binary_join(to_list_array(words.strings(), [0, len(words)]), space)[
        0
    ].as_py()
    offsets = offsets_from_sizes(words.ends - words.starts + 1)
    bounds = words.bounds

    n_shingles = np.maximum(np.diff(bounds) - shingle_size + 1, np.diff(bounds) > 0)
    row_idx = owners(offsets_from_sizes(n_shingles))
    first_word = concat_ranges(bounds[:-1], n_shingles)
    starts = offsets[first_word]
    ends = offsets[np.minimum(first_word + shingle_size, bounds[row_idx + 1])] - 1
    hashes = [
        xxh64_intdigest(joined[a:b], _SEED)
        for a, b in zip(starts.tolist(), ends.tolist())
    ]

    bit_counts = [
        np.bincount(row_idx << 8 | byte, minlength=len(texts) << 8).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half its XXH64 word shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle is counted. A text with fewer
    than ``shingle_size`` words forms one shingle, and a text with no words has fingerprint zero.
    """
    return apply_text_kernel(
        text, lambda texts: _compute_simhashes(texts, shingle_size), "long"
    )


def _prefix_masks_by_rotation(max_distance: int) -> dict[int, list[int]]:
    """Map each block-aligned left rotation to the bit masks of its first 1, 2, ... blocks."""
    shifts = [64 * block // (max_distance + 1) for block in range(max_distance + 1)]
    return {
        shift: sorted((1 << 64) - (1 << (shift - end) % 64) for end in shifts)
        for shift in shifts
    }


def _build_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Shard rotated codes in Gray order, recording each shard's endpoints and common bits."""
    codes = fingerprints.select(
        "fingerprint",
        explode(lit(list(_prefix_masks_by_rotation(max_distance)))).alias("shift"),
    ).selectExpr(
        "shift", "(fingerprint << shift) | (fingerprint >>> (64 - shift)) AS code"
    )
    rank = col("code")
    for step in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(shiftrightunsigned(rank, step))
    sorted_codes = codes.withColumn("rank", rank.bitwiseXOR(-(1 << 63))).orderBy(
        "shift", "rank"
    )

    def split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shift = batch["shift"].to_numpy()
            code = batch["code"].to_numpy()
            bounds = run_offsets(shift, np.arange(len(code)) // shard_size)
            starts = bounds[:-1]
            pattern = np.bitwise_and.reduceat(code, starts)
            yield {
                "shift": shift[starts],
                "first": code[starts],
                "last": code[bounds[1:] - 1],
                "mask": ~(pattern ^ np.bitwise_or.reduceat(code, starts)),
                "pattern": pattern,
                "codes": pack_binary(code, bounds),
            }

    schema = "shift int, first long, last long, mask long, pattern long, codes binary"
    return materialize_stage(
        map_batches(sorted_codes.drop("rank"), split_into_shards, schema), "gray-index"
    )


def _build_candidate_shard_pairs(shards: DataFrame, max_distance: int) -> DataFrame:
    """Pair each shard's ``codes`` with ``probes`` from itself and every unpruned later shard.

    The first block must match exactly and the codes are sorted, so two shards can only share a
    first block at their endpoints. Those blocks serve as the join key.
    """
    mask_map_args = [
        lit(item)
        for shift, masks in _prefix_masks_by_rotation(max_distance).items()
        for item in (shift, [mask - (1 << 64) for mask in masks])
    ]
    endpoints = shards.withColumn(
        "prefixes", create_map(*mask_map_args)[col("shift")]
    ).selectExpr(
        "shift",
        "struct(first, mask, pattern, prefixes) AS a",
        "explode(array_distinct(array(first & prefixes[0], last & prefixes[0]))) AS block",
    )
    diff_bits = "(a.pattern ^ b.pattern) & a.mask & b.mask"
    prefix_filters = [
        expr(f"bit_count({diff_bits} & a.prefixes[{k}]) <= {k}")
        for k in range(max_distance + 1)
    ]
    pairs = (
        endpoints.join(endpoints.withColumnRenamed("a", "b"), ["shift", "block"])
        .filter(reduce(and_, prefix_filters, col("a.first") < col("b.first")))
        .selectExpr("shift", "a.first", "b.first AS other")
        .join(shards.select("shift", "first", "codes"), ["shift", "first"])
        .join(
            shards.selectExpr("shift", "first AS other", "codes AS probes"),
            ["shift", "other"],
        )
    )
    self_pairs = shards.selectExpr(
        "shift", "first", "first AS other", "codes", "codes AS probes"
    )
    n_partitions = shuffle_partitions(shards.sparkSession)
    return pairs.unionByName(self_pairs).repartition(
        n_partitions, "shift", "first", "other"
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = _SHARD_SIZE,
) -> DataFrame:
    """Materialize symmetric ``source``/``target`` edges between distinct ``fingerprint`` values.

    The connected components are the same as if all pairs within ``max_distance`` bits were linked,
    but only a spanning forest is emitted for each shard pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    prefix_masks = _prefix_masks_by_rotation(max_distance)

    def find_edges(pair: pa.RecordBatch) -> Columns:
        shift = pair["shift"][0].as_py()
        probes, codes = (
            unpack_binary(pair[name], np.uint64)[0] for name in ("probes", "codes")
        )
        endpoints = np.array(find_spanning_edges(probes, codes, prefix_masks[shift]))
        endpoints = (endpoints >> shift | endpoints << (64 - shift) % 64).view(np.int64)
        return {"source": endpoints.ravel(), "target": endpoints[::-1].ravel()}

    shards = _build_shards(fingerprints, max_distance, shard_size)
    edges = map_rows(
        _build_candidate_shard_pairs(shards, max_distance),
        find_edges,
        "source long, target long",
    )
    return materialize_stage(edges.distinct(), "near-links", replaces=shards)


def _cluster_documents(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Map each ``key`` to its ``fingerprint``, and each fingerprint to its canonical ``keeper``."""
    doc_fingerprints = materialize_stage(
        documents.select(row_key(), simhash("text", shingle_size).alias("fingerprint")),
        "simhash",
    )
    min_key = expr("min(struct(key.doc_id IS NULL AS unnamed, key))").alias("earliest")
    fingerprints = materialize_stage(
        doc_fingerprints.groupBy("fingerprint").agg(min_key), "fingerprints"
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = materialize_stage(members, "near-copies")
    component_keys = members.groupBy("leader").agg(
        F.min("earliest")["key"].alias("keeper")
    )
    clustered = salted_join(members, component_keys, ["leader"]).select(
        "fingerprint", "keeper"
    )
    canonical_keys = fingerprints.join(clustered, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(keeper, earliest.key) AS keeper"
    )
    canonical_keys = materialize_stage(canonical_keys, "keepers")
    release(fingerprints, members)
    return doc_fingerprints, canonical_keys


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id``, its ``fingerprint`` and its cluster's minimum id, ``component_id``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Null texts and texts
    with no words have fingerprint zero and are clustered normally. ``component_id`` is null if all
    ids in the cluster are null. Duplicate rows are preserved, and empty input returns no rows.
    """
    doc_fingerprints, canonical_keys = _cluster_documents(
        documents, shingle_size, max_distance
    )
    return salted_join(doc_fingerprints, canonical_keys, ["fingerprint"]).selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the minimum id per near-duplicate cluster.

    Null texts and texts with no words fall into one cluster. Null ids sort last, ties are broken by
    text hash, and all columns are preserved.
    """
    _, canonical_keys = _cluster_documents(documents, shingle_size, max_distance)
    canonical_docs = keyed(documents).join(
        canonical_keys.select("keeper").distinct(), expr("key = keeper")
    )
    return canonical_docs.dropDuplicates(["keeper"]).select("document.*")
