"""A corpus and its bigram counts, partitioned into blocks of bounded size.

A *batch* is a group of consecutive documents with its own vocabulary. A *cell* is a hash partition
of bigrams, and a *shard* is a hash partition of tokens. To limit skew, a frequent token's bigrams
are spread across all cells, and bigrams are pre-aggregated per batch before the shuffle. Tokens
are identified by 64-bit hashes.

In field and column names, ``context`` is a bigram's first token and ``dish`` is its target token.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, monotonically_increasing_id

from matchlog.llm.arrays import (
    offsets_from_sizes,
    to_list_array,
    mix64,
    factorize,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from matchlog.llm.blocks import (
    BLOCK_PAYLOADS_TYPE,
    column,
    decompress_column,
    pack_by_block,
    records,
    squeezed,
)
from matchlog.llm.frames import (
    Columns,
    map_chunks,
    map_groups,
    map_rows,
    materialize_stage,
    column_sql_type,
)
from matchlog.llm.text import split_words, iter_text_chunks
from matchlog.sources.scratch import release

# The end-of-text token. It is also the context of a text's first token.
END = 0

# A repeated bigram. Its tokens are indices into the sorted tokens of its cell's repeated bigrams.
BIGRAM_DTYPE = np.dtype([("context", "i4"), ("dish", "i4"), ("count", "i8")])
# A training token, with its counts of distinct successors (followers) and predecessors (leaders).
TOKEN_DTYPE = np.dtype(
    [("token", "i8"), ("count", "i8"), ("followers", "i8"), ("leaders", "i8")]
)
# A token's index in its shard, and a cell that references it in a repeated bigram.
TOKEN_USAGE_DTYPE = np.dtype([("place", "i4"), ("cell", "i4")])

# The largest shuffles run sequentially in this many groups to reduce peak disk usage.
NUM_CELL_GROUPS = 3


class BlockCounts(NamedTuple):
    """The number of cells and shards."""

    cells: int
    shards: int


class BatchBigrams(NamedTuple):
    """A batch's distinct bigrams as vocabulary indices, sorted by cell.

    ``of_token`` maps each token selected by ``chosen`` to the index of the bigram ending at it.
    """

    cells: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    chosen: np.ndarray | slice
    of_token: np.ndarray


def extract_batch_bigrams(
    tokens: np.ndarray,
    vocabulary: np.ndarray,
    blocks: BlockCounts,
    part: int | None = None,
) -> BatchBigrams:
    """Extract the bigrams ending at a batch's tokens, optionally only for cell group ``part``."""
    hashes = vocabulary.view(np.uint64)
    context_buckets, target_buckets = (
        (hashed % blocks.cells).astype(np.uint32) for hashed in (mix64(hashes), hashes)
    )
    contexts = np.roll(tokens, 1)
    cells = (context_buckets[contexts] + target_buckets[tokens]) % blocks.cells
    selection = slice(None) if part is None else cells % NUM_CELL_GROUPS == part

    pairs = contexts[selection].astype(np.int64) << 32 | tokens[selection]
    pairs, pair_indices = np.unique(pairs, return_inverse=True)
    contexts = (pairs >> 32).astype(np.int32)
    targets = pairs.astype(np.int32)
    cells = (context_buckets[contexts] + target_buckets[targets]) % blocks.cells
    order = np.argsort(cells.astype(np.min_scalar_type(blocks.cells)), kind="stable")
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order), dtype=np.int32)
    return BatchBigrams(
        cells[order],
        contexts[order],
        targets[order],
        selection,
        inverse_order[pair_indices],
    )


def _encode_batch(rows: pa.RecordBatch) -> Columns:
    hashes, lengths = [], []
    for texts in iter_text_chunks(rows["text"]):
        words = split_words(texts, lower=True)
        hashes.append(np.insert(words.hashes(), words.bounds[1:], END))
        lengths.append(np.diff(words.bounds) + 1)
    vocabulary, tokens = factorize(np.concatenate(hashes))
    return {
        "doc_ids": to_list_array(rows["doc_id"], [0, len(rows)]),
        "learned": pack_binary(rows["learned"].to_numpy(zero_copy_only=False)),
        "lengths": pack_binary(np.concatenate(lengths)),
        "vocabulary": pack_binary(vocabulary),
        "tokens": squeezed(tokens),
        "size": [len(tokens)],
        "variety": [len(vocabulary)],
    }


def _build_cell_requests(
    batch: pa.RecordBatch, blocks: BlockCounts, part: int
) -> Columns:
    """Build one request per cell with the batch's bigrams and their training document counts."""
    vocabulary = column(batch, "vocabulary")
    tokens = decompress_column(batch, "tokens", np.int32)
    bigrams = extract_batch_bigrams(tokens, vocabulary, blocks, part)
    is_training = np.repeat(column(batch, "learned", bool), column(batch, "lengths"))[
        bigrams.chosen
    ]
    counts = np.bincount(bigrams.of_token[is_training], minlength=len(bigrams.cells))
    offsets = run_offsets(bigrams.cells)
    return {
        "block": bigrams.cells[offsets[:-1]],
        "batch": pa.repeat(batch["batch"][0], len(offsets) - 1),
        "contexts": pack_binary(vocabulary[bigrams.contexts], offsets),
        "dishes": pack_binary(vocabulary[bigrams.dishes], offsets),
        "counts": pack_binary(counts.astype(np.int32), offsets),
    }


def _index_bigram_tokens(
    contexts: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens, and each bigram as two token indices packed into one integer."""
    tokens, token_indices = np.unique([contexts, targets], return_inverse=True)
    contexts, targets = token_indices.reshape(2, -1)
    return tokens, contexts << 32 | targets


def _aggregate_cell_counts(questions: pa.Table, blocks: BlockCounts) -> Columns:
    partial_counts, request_offsets = unpack_binary(questions["counts"], np.int32)
    tokens, pairs = _index_bigram_tokens(
        column(questions, "contexts"), column(questions, "dishes")
    )
    pairs, pair_indices = np.unique(pairs, return_inverse=True)
    contexts = (pairs >> 32).astype(np.int32)
    targets = pairs.astype(np.int32)
    counts = np.bincount(pair_indices, partial_counts)
    seen, repeated = counts > 0, counts > 1
    response_codes = np.where(
        repeated, 2 + offsets_from_sizes(repeated)[:-1], counts
    ).astype(np.int32)

    count_by_token = partial(np.bincount, minlength=len(tokens))
    token_stats = records(
        TOKEN_DTYPE,
        tokens,
        count_by_token(targets, counts),
        count_by_token(contexts[seen]),
        count_by_token(targets[seen]),
    )
    token_stats = token_stats[token_stats["followers"] + token_stats["leaders"] > 0]
    used_tokens, token_indices = np.unique(
        tokens[[contexts[repeated], targets[repeated]]], return_inverse=True
    )
    return {
        "block": questions["block"][:1].to_pylist(),
        "batches": pack_binary(questions["batch"].to_numpy()),
        "asked": pack_binary(request_offsets),
        "answers": squeezed(response_codes[pair_indices]),
        "bigrams": squeezed(
            records(BIGRAM_DTYPE, *token_indices.reshape(2, -1), counts[repeated])
        ),
        "census": pack_by_block(token_stats, token_stats["token"] % blocks.shards),
        "used": pack_by_block(used_tokens, used_tokens % blocks.shards),
    }


def _aggregate_shard_counts(census: pa.Table, uses: pa.Table) -> Columns:
    partial_stats, (used_tokens, offsets) = column(
        census, "parcel", TOKEN_DTYPE
    ), unpack_binary(uses["parcel"], np.int64)
    tokens, token_indices = np.unique(partial_stats["token"], return_inverse=True)
    totals = [
        np.bincount(token_indices, partial_stats[name])
        for name in TOKEN_DTYPE.names[1:]
    ]
    cells = np.repeat(uses["cell"].to_numpy(), np.diff(offsets))
    return {
        "block": census["block"][:1].to_pylist(),
        "tokens": squeezed(records(TOKEN_DTYPE, tokens, *totals)),
        "uses": squeezed(
            records(TOKEN_USAGE_DTYPE, np.searchsorted(tokens, used_tokens), cells)
        ),
    }


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus as three materialized tables. Cells and shards are keyed by the ``block`` column.

    Attributes:
        batches: The ``doc_ids``, their ``lengths``, their training flags (``learned``), and all
            their ``tokens`` as indices into the ``vocabulary``.
        cells: The repeated ``bigrams`` and the responses to requests from ``batches``, with
            per-batch offsets in ``asked``. For each requested bigram, ``answers`` is 0 if unseen,
            1 if seen once, and otherwise its index in ``bigrams`` plus 2.
        shards: The sorted training ``tokens`` and the cells that reference them (``uses``).
    """

    batches: DataFrame
    cells: DataFrame
    shards: DataFrame
    blocks: BlockCounts


def count_bigrams(
    texts: DataFrame, batch_bytes: int, block_tokens: int
) -> BlockedCorpus:
    """Partition ``doc_id`` and ``text`` rows into blocks, counting bigrams in ``learned`` rows."""
    schema = f"""doc_ids array<{column_sql_type(texts, "doc_id")}>, learned binary, lengths binary,
        vocabulary binary, tokens binary, size long, variety long"""
    batches = map_chunks(texts, _encode_batch, schema, batch_bytes)
    batches = materialize_stage(
        batches.withColumn("batch", monotonically_increasing_id()), "batches"
    )
    total_tokens, total_vocab_entries = (
        total or 1 for total in batches.agg(F.sum("size"), F.sum("variety")).first()
    )
    blocks = BlockCounts(
        math.ceil(total_tokens / block_tokens),
        math.ceil(3 * total_vocab_entries / block_tokens),
    )

    def count_cell_group(part: int) -> DataFrame:
        schema = "block int, batch long, contexts binary, dishes binary, counts binary"
        requests = map_rows(
            batches, partial(_build_cell_requests, blocks=blocks, part=part), schema
        )
        schema = f"""block int, batches binary, asked binary, answers binary, bigrams binary,
            census {BLOCK_PAYLOADS_TYPE}, used {BLOCK_PAYLOADS_TYPE}"""
        return materialize_stage(
            map_groups(
                "block",
                partial(_aggregate_cell_counts, blocks=blocks),
                schema,
                requests,
            ),
            "cells",
        )

    cell_groups = [
        count_cell_group(part) for part in range(min(NUM_CELL_GROUPS, blocks.cells))
    ]
    cell_counts = reduce(DataFrame.union, cell_groups)
    token_stats = cell_counts.select(inline("census"))
    token_usages = cell_counts.select(col("block").alias("cell"), inline("used"))
    shards = map_groups(
        "block",
        _aggregate_shard_counts,
        "block int, tokens binary, uses binary",
        token_stats,
        token_usages,
    )
    shards = materialize_stage(shards, "shards")
    cells = materialize_stage(cell_counts.drop("census", "used"), "cells")
    release(*cell_groups)
    return BlockedCorpus(batches, cells, shards, blocks)
