"""Exact substring deduplication using relative Lempel-Ziv parsing.

Factorizing every document against every block of the corpus would take quadratic time, so reference
blocks are content-defined instead. A window's *anchor* is its minimizer: the minimum hash of its
word n-grams. An *excerpt* is a run of consecutive windows with the same anchor. Identical windows
have identical anchors, so an excerpt can only have a long match in the block for its anchor.

Each block is indexed with a suffix array, and its excerpts are greedily factorized, in corpus
order, against all preceding text. Long factors and repeated windows that cross factor boundaries
become duplicate spans. Hashes are used only for partitioning; words are compared directly, so the
result is exact.

Excerpts with a unique anchor are never shuffled. To limit skew, frequent anchors are salted into
buckets (``lanes``), and only the first occurrence of a window in each bucket goes on to another,
much smaller pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    size,
    struct,
    xxhash64,
)

from matchlog.llm.arrays import (
    offsets_from_parent_indices,
    offsets_from_sizes,
    range_coverage_mask,
    find_in_sorted,
    list_offsets,
    to_list_array,
    owners,
    pack_binary,
    run_offsets,
    to_struct_array,
)
from matchlog.llm.frames import (
    Columns,
    map_batches,
    map_chunks,
    rechunk_batches,
    row_key,
    materialize_stage,
    column_sql_type,
    to_valid_utf8,
)
from matchlog.llm.lempel_ziv import find_repeated_windows
from matchlog.llm.text import Words, ngram_hashes, ngram_starts, split_words
from matchlog.sources.scratch import release

_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class RepeatConfig:
    """``window`` is the minimum match length in words. Other settings only affect performance."""

    window: int = 20
    anchor_words: int = 8
    lane_size: int = 4096

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window or self.lane_size < 2:
            raise ValueError(f"settings out of range: {self}")


class _Excerpts(NamedTuple):
    """Parallel arrays of each excerpt's row index, word offset in the batch, length and anchor."""

    owner: np.ndarray
    first: np.ndarray
    words: np.ndarray
    anchor: np.ndarray


def _extract_excerpts(words: Words, rule: RepeatConfig) -> _Excerpts:
    """Extract one excerpt per anchor occurrence, so identical windows never share an excerpt."""
    hashes = ngram_hashes(words.hashes(), rule.anchor_words)
    rolling_min, span = hashes, 1
    while step := min(span, rule.window - rule.anchor_words + 1 - span):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    starts, bounds = ngram_starts(words.bounds, rule.window)
    row_idx = owners(bounds)
    anchors = rolling_min[starts].view(np.int64)
    prior_anchor_counts = offsets_from_sizes(hashes[starts] == rolling_min[starts])[:-1]
    run_starts = run_offsets(row_idx, anchors, prior_anchor_counts)[:-1]
    sizes = np.diff(run_starts, append=len(starts)) + rule.window - 1
    return _Excerpts(
        row_idx[run_starts], starts[run_starts], sizes, anchors[run_starts]
    )


def _slice_passages(
    words: Words, first_word: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    data = words.units.tobytes()
    starts = words.starts[first_word]
    ends = words.ends[first_word + sizes - 1]
    return pa.array(
        [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def _find_shared_anchors(texts: DataFrame, rule: RepeatConfig) -> DataFrame:
    """Return each text's non-unique anchors and their salt bucket counts, keyed by ``route``."""

    def extract_anchors(rows: pa.RecordBatch) -> Columns:
        excerpts = _extract_excerpts(split_words(rows["text"]), rule)
        order = np.argsort(excerpts.anchor)
        bounds = run_offsets(excerpts.anchor[order])
        routes = to_list_array(rows["route"].take(excerpts.owner[order]), bounds)
        return {"anchor": excerpts.anchor[order[bounds[:-1]]], "routes": routes}

    # Pre-aggregate to one row per anchor per chunk, so even very frequent anchors produce few rows.
    anchors = map_chunks(
        texts.drop("key"), extract_anchors, "anchor long, routes array<long>"
    )
    anchors = materialize_stage(anchors, "anchors")
    counts = anchors.groupBy("anchor").agg(F.sum(size("routes")).alias("count"))
    n_buckets = ceil(col("count") / rule.lane_size).cast("int").alias("lanes")
    shared_anchors = materialize_stage(
        counts.filter("count > 1").select("anchor", n_buckets), "shared-anchors"
    )
    anchors_by_text = (
        anchors.join(shared_anchors, "anchor")
        .select(explode(array_distinct("routes")).alias("route"), "anchor", "lanes")
        .groupBy("route")
        .agg(collect_set(struct("anchor", "lanes")).alias("shared"))
    )
    anchors_by_text = materialize_stage(anchors_by_text, "anchors-by-text")
    release(anchors, shared_anchors)
    return anchors_by_text


def _extract_shared_excerpts(rows: pa.RecordBatch, rule: RepeatConfig) -> Columns:
    words = split_words(rows["text"])
    excerpts = _extract_excerpts(words, rule)
    shared_anchors = rows["shared"].flatten().sort(by="anchor")
    matched, anchor_idx = find_in_sorted(
        shared_anchors.field("anchor").to_numpy(), excerpts.anchor
    )
    row_idx, first_word, sizes, anchor = (values[matched] for values in excerpts)
    return {
        "key": rows["key"].take(row_idx),
        "start": first_word - words.bounds[row_idx],
        "anchor": anchor,
        "lanes": shared_anchors.field("lanes").take(anchor_idx),
        "text": _slice_passages(words, first_word, sizes),
    }


def _iter_reference_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sorted excerpts in blocks of bounded size, without splitting an unsalted anchor."""
    pending = []
    for chunk in rechunk_batches(batches, _BLOCK_BYTES):
        rows = pa.concat_batches([*pending, chunk])
        is_unsalted = rows["lanes"][-1].as_py() == 1
        split_idx = (
            run_offsets(rows["anchor"].to_numpy())[-2] if is_unsalted else len(rows)
        )
        pending = [rows[split_idx:]] if is_unsalted else []
        if split_idx:
            yield rows[:split_idx]
    yield from pending


def _find_block_duplicates(
    block: pa.RecordBatch, rule: RepeatConfig
) -> Iterator[Columns]:
    """Yield a block's duplicate spans, then any windows that need another pass (null ``end``)."""
    block = block.take(run_offsets(block["origin"].to_numpy())[:-1])
    words = split_words(block["text"])
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    is_duplicate = find_repeated_windows(word_ids, words.bounds, rule.window)
    first_word, bounds = ngram_starts(words.bounds, rule.window)
    row_idx = owners(bounds)
    start = (block["start"].to_numpy() - words.bounds[:-1])[row_idx] + first_word

    runs = run_offsets(row_idx, is_duplicate)
    first_window, last_window = (
        idx[is_duplicate[runs[:-1]]] for idx in (runs[:-1], runs[1:] - 1)
    )
    yield dict.fromkeys(["anchor", "text"], pa.nulls(len(first_window))) | {
        "key": block["key"].take(row_idx[first_window]),
        "start": start[first_window],
        "end": start[last_window] + rule.window,
    }
    unresolved = np.flatnonzero(
        ~is_duplicate & (block["lanes"].to_numpy() > 1)[row_idx]
    )
    if len(unresolved):
        yield {
            "key": block["key"].take(row_idx[unresolved]),
            "start": start[unresolved],
            "end": pa.nulls(len(unresolved)),
            "anchor": ngram_hashes(words.hashes(), rule.window)[
                first_word[unresolved]
            ].view(np.int64),
            "text": _slice_passages(words, first_word[unresolved], rule.window),
        }


def _find_duplicate_spans(texts: DataFrame, rule: RepeatConfig) -> DataFrame:
    """Return the ``[start, end)`` word ranges that cover the duplicate windows of each ``key``."""
    key_ddl = f"key {column_sql_type(texts, 'key')}"
    shared_anchors = _find_shared_anchors(texts, rule)
    schema = f"{key_ddl}, start int, anchor long, lanes int, text binary"
    excerpts = map_chunks(
        texts.join(shared_anchors, "route"),
        partial(_extract_shared_excerpts, rule=rule),
        schema,
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_reference_blocks(batches):
            yield from _find_block_duplicates(block, rule)

    (n_buckets,) = shared_anchors.agg(F.max(array_max("shared.lanes"))).first()
    schema = f"{key_ddl}, start int, end int, anchor long, text binary"
    spans = []
    while True:
        sorted_excerpts = (
            excerpts.repartition("anchor", expr("pmod(xxhash64(key, start), lanes)"))
            .sortWithinPartitions(
                "anchor", asc_nulls_last("key.doc_id"), "key.digest", "start"
            )
            .withColumn("origin", xxhash64("key", "start"))
        )
        parsed = materialize_stage(
            map_batches(sorted_excerpts, parse_partition, schema),
            "factors",
            replaces=shared_anchors,
        )
        spans.append(parsed.filter("end IS NOT NULL").select("key", "start", "end"))
        if (n_buckets or 1) == 1:
            return reduce(DataFrame.union, spans)
        n_buckets = -(-n_buckets // rule.lane_size)
        excerpts = (
            parsed.filter("end IS NULL").drop("end").withColumn("lanes", lit(n_buckets))
        )


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    words = split_words(rows["text"])
    spans = rows["spans"].flatten()
    offsets = words.bounds[owners(list_offsets(rows["spans"]))]
    starts, ends = (offsets + spans.field(name).to_numpy() for name in ("start", "end"))
    is_removed = range_coverage_mask(starts, ends, len(words))
    word_rows = words.owners

    runs = run_offsets(word_rows, is_removed)
    run_starts, run_ends = (idx[is_removed[runs[:-1]]] for idx in (runs[:-1], runs[1:]))
    run_rows = word_rows[run_starts]
    merged_spans = to_struct_array(
        start=run_starts - words.bounds[run_rows], end=run_ends - words.bounds[run_rows]
    )
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.units))[run_ends],
        words.text_bounds[run_rows + 1],
    )
    retained_bytes = words.units[
        ~range_coverage_mask(byte_starts, byte_ends, len(words.units))
    ]
    removed_sizes = np.bincount(run_rows, byte_ends - byte_starts, len(rows)).astype(
        np.int64
    )
    return {
        "doc_id": pc.struct_field(rows["key"], "doc_id"),
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(word_rows[is_removed], minlength=len(rows)),
        "spans": to_list_array(
            merged_spans, offsets_from_parent_indices(run_rows, len(rows))
        ),
        "text": pack_binary(
            retained_bytes, words.text_bounds - offsets_from_sizes(removed_sizes)
        ),
    }


def remove_repeated_passages(
    documents: DataFrame, rule: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. An occurrence is earlier if, in the
    original input, it has a smaller document id or starts earlier in the same document. Rows with
    the same id and text count as one document; different texts with one id are ordered by hash.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as ``[start, end)`` word
    ranges, and ``text`` without those spans and their trailing whitespace. Null text is treated as
    empty, duplicate rows are preserved, and empty input returns no rows.
    """
    texts = documents.select(row_key(), to_valid_utf8().alias("text"))
    spans = _find_duplicate_spans(texts.withColumn("route", xxhash64("key")), rule)
    spans_by_text = spans.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = f"""doc_id {column_sql_type(documents, "doc_id")}, n_words long, n_removed long,
        spans array<struct<start: int, end: int>>, text string"""
    return map_chunks(texts.join(spans_by_text, "key", "left"), _remove_spans, schema)
