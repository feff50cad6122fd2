"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from matchlog.llm.gray_index import GrayIndex
from matchlog.llm.queries import simhash_groups
from matchlog.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from matchlog.session import overridden
from tests.llm.corpora import (
    make_corpus_df,
    sorted_rows,
    edge_case_rows,
    random_text,
    read_rows,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def near_pairs(hashes, max_distance):
    return zip(*np.nonzero(np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance))


def components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_deduplicate(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    hashes = [reference_simhash(text) for _, text in rows]
    roots = components(len(rows), near_pairs(np.array(hashes, np.uint64), 4))
    groups = [
        (row[0], f"{simhash:016x}", rows[root][0])
        for row, simhash, root in zip(rows, hashes, roots)
    ]
    return sorted_rows(groups), sorted_rows(rows[root] for root in set(roots))


def make_chained_and_clustered_hashes(distance):
    """Build hash chains about ``distance`` bits apart, a dense cluster, and hashes sharing a prefix."""
    rng = np.random.default_rng(distance)

    def make_bit_mask(num_bits, width=64):
        return sum(1 << int(bit) for bit in rng.choice(width, num_bits, replace=False))

    hashes = [0, 2**64 - 1]
    for _ in range(700):
        hashes.append(hashes[-1] ^ make_bit_mask(distance + int(rng.random() < 0.2)))
    hashes += [0xF00DFACE << 32 ^ make_bit_mask(5, width=22) << 20 for _ in range(700)]
    hashes += [make_bit_mask(12, width=40) for _ in range(300)]
    return np.unique(np.array(hashes, np.uint64))


def test_index_search_matches_brute_force_hamming_search():
    hashes = make_chained_and_clustered_hashes(4)
    prefixes = [0, 0, 0, 0, 2**64 - 1]
    actual = {
        pair
        for batch in GrayIndex(hashes).search(hashes, prefixes)
        for pair in zip(*batch)
    }
    assert actual == set(near_pairs(hashes, 4))


@pytest.mark.parametrize(
    "distance, shard_size", [(4, 10_000), (4, 60), (7, 150), (0, 100)]
)
def test_connected_components_match_brute_force(spark, distance, shard_size):
    hashes = make_chained_and_clustered_hashes(distance)
    signed_hashes = hashes.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(simhash,) for simhash in signed_hashes], "fingerprint long"
    )
    index_by_hash = {simhash: i for i, simhash in enumerate(signed_hashes)}
    edges = [
        (index_by_hash[a], index_by_hash[b])
        for a, b in link_fingerprints(fingerprints_df, distance, shard_size).collect()
    ]
    assert components(len(hashes), edges) == components(
        len(hashes), near_pairs(hashes, distance)
    )


def test_deduplicates_edge_cases_and_large_duplicate_cluster(spark):
    base_text = random_text(7, 400)
    rows = edge_case_rows() + [
        (100 + n, base_text if n % 2 else f"{base_text} {random_text(n, 3)}".upper())
        for n in range(90)
    ]
    documents_df, (expected_groups, expected_rows) = make_corpus_df(
        spark, rows
    ), brute_force_deduplicate(rows)
    actual_groups = near_duplicate_groups(documents_df).collect()
    assert (
        sorted_rows(
            (doc_id, f"{simhash % 2**64:016x}", canonical_id)
            for doc_id, simhash, canonical_id in actual_groups
        )
        == expected_groups
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == expected_rows


def test_deduplication_shuffles_texts_once(spark):
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, [(1, "a"), (2, "A")]))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == len(["documents", "keepers"])


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(make_corpus_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_corpus_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_tables):
    expected_groups, _ = brute_force_deduplicate(
        read_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert sorted_rows(simhash_groups(spark, sample_tables)) == expected_groups
