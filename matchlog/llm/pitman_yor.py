"""Text scoring with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each token is a customer in the restaurant of its context, the
preceding token. Each table there adds one customer to the root restaurant, which is shared by all
contexts and has a uniform base distribution over the vocabulary plus one unknown token.

Seating arrangements are sampled by blocked Gibbs sweeps over the whole corpus. Conditioned on the
root distribution and an auxiliary gamma variable per restaurant, all dishes are independent, so a
sweep resamples every cell (block of bigrams) in parallel, then every token in the root. A bigram
seen once always has one table. Predictive probabilities are averaged over the samples.

The model is never collected or broadcast: cells and batches receive only the tokens they contain.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, inline, lit

from matchlog.llm.arrays import (
    offsets_from_sizes,
    find_in_sorted,
    mix64,
    pack_binary,
    unpack_binary,
)
from matchlog.llm.bigrams import (
    BIGRAM_DTYPE,
    NUM_CELL_GROUPS,
    TOKEN_DTYPE,
    TOKEN_USAGE_DTYPE,
    BlockCounts,
    BlockedCorpus,
    extract_batch_bigrams,
    count_bigrams,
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
    map_groups,
    map_rows,
    materialize_stage,
    column_sql_type,
    to_valid_utf8,
)
from matchlog.llm.seating import draw_gamma, draw_tables, stream
from matchlog.sources.scratch import release

logger = logging.getLogger(__name__)

# Per-token parameters sent to cells: the root weight and the restaurant's auxiliary gamma variable.
_TOKEN_PARAMS_DTYPE = np.dtype([("token", "i8"), ("weight", "f4"), ("pull", "f4")])
# Counts returned by cells: tables beyond one per bigram, with the token as context and as target.
_EXTRA_COUNTS_DTYPE = np.dtype([("token", "i8"), ("tables", "i8"), ("customers", "i8")])
# Per-token state: its restaurant's table count and its discounted customer count in the root.
_STATE_DTYPE = np.dtype([("tables", "i8"), ("root_mass", "f8")])


@dataclass(frozen=True)
class PitmanYorConfig:
    """Hyperparameters for both levels, and the number of burn-in and sampling sweeps."""

    discount: float = 0.8
    strength: float = 1.0
    root_discount: float = 0.7
    root_strength: float = 1.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        discounts_valid = 0 < self.discount < 1 and 0 < self.root_discount < 1
        if (
            not discounts_valid
            or min(self.strength, self.root_strength, self.samples) <= 0
        ):
            raise ValueError(f"settings out of range: {self}")


class _RootStats(NamedTuple):
    """Training token count, vocabulary size and root totals. ``weight`` is in thousandths."""

    learned: int
    known: int
    customers: int
    tables: int
    weight: int

    def fresh_mass(self, model: PitmanYorConfig) -> float:
        """Return the mass that new root tables give each token, including the unknown token."""
        return (model.root_strength + model.root_discount * self.tables) / (
            self.known + 1
        )


class _GibbsChain(NamedTuple):
    """Sampler output: ``table_sums`` per cell, ``states`` per shard and root stats per sample."""

    cells: DataFrame
    shards: DataFrame
    roots: list[_RootStats]


def _compute_seating_counts(
    tokens: np.ndarray, payloads: pa.Table | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's table count as a context and its customer count in the root."""
    tables = tokens["followers"].copy()
    customers = tokens["leaders"].copy()
    if payloads:
        extra_counts = column(payloads, "parcel", _EXTRA_COUNTS_DTYPE)
        indices = np.searchsorted(tokens["token"], extra_counts["token"])
        np.add.at(tables, indices, extra_counts["tables"])
        np.add.at(customers, indices, extra_counts["customers"])
    return tables, customers


def _resample_root(
    shards: DataFrame,
    extra_counts: DataFrame | None,
    prev_root: _RootStats,
    model: PitmanYorConfig,
    sweep: int,
) -> tuple[DataFrame, _RootStats]:
    """Sample each token's root table count, root weight and auxiliary gamma variable."""
    discount = model.root_discount
    base_mass = prev_root.fresh_mass(model)
    rng = np.random.default_rng([model.seed, sweep])
    root_gamma = rng.gamma(model.root_strength / discount + prev_root.tables)
    rate = discount * root_gamma / (prev_root.known + 1)

    def resample_shard(shard: pa.Table, payloads: pa.Table | None = None) -> Columns:
        tokens = decompress_column(shard, "tokens", TOKEN_DTYPE)
        usages = decompress_column(shard, "uses", TOKEN_USAGE_DTYPE)
        tables, customers = _compute_seating_counts(tokens, payloads)
        rng_keys = stream(tokens["token"].view(np.uint64), model.seed, sweep)
        root_tables = draw_tables(
            customers, np.full(len(rng_keys), rate), discount, rng_keys
        )
        root_mass = customers - discount * root_tables
        weight = draw_gamma(root_mass + base_mass, stream(rng_keys, 1))
        context_gamma = draw_gamma(
            model.strength / model.discount + tables, stream(rng_keys, 2)
        )
        token_params = records(
            _TOKEN_PARAMS_DTYPE, tokens["token"], weight, context_gamma
        ).take(usages["place"])
        # Round weights to integers so that the totals do not depend on how tokens are sharded.
        stats = [
            tokens["count"],
            len(rng_keys),
            customers,
            root_tables,
            np.rint(1000 * weight),
        ]
        sample = (
            squeezed(records(_STATE_DTYPE, tables, root_mass))
            if sweep > model.burn_in
            else []
        )
        return {
            **shard.select(["block", "tokens", "uses"]).to_pydict(),
            **{
                name: [int(np.sum(values))]
                for name, values in zip(_RootStats._fields, stats)
            },
            "states": [shard["states"][0].as_py() + sample],
            "offers": pack_by_block(token_params, usages["cell"]),
        }

    stats_schema = ", ".join(f"{name} long" for name in _RootStats._fields)
    schema = f"""block int, tokens binary, uses binary, states array<binary>, offers {BLOCK_PAYLOADS_TYPE},
        {stats_schema}"""
    resampled = map_groups(
        "block", resample_shard, schema, shards.drop("offers"), extra_counts
    )
    resampled = materialize_stage(resampled, "root-seating", replaces=shards)
    return resampled, _RootStats(
        *(
            total or 0
            for total in resampled.agg(*map(F.sum, _RootStats._fields)).first()
        )
    )


def _resample_contexts(
    cells: DataFrame,
    token_params: DataFrame,
    root: _RootStats,
    model: PitmanYorConfig,
    sweep: int,
    num_shards: int,
) -> DataFrame:
    """Sample table counts for each cell's repeated bigrams and aggregate ``extras`` by token."""
    scale = model.discount / (root.weight / 1000 + root.fresh_mass(model))

    def resample_cell(cell: pa.Table, payloads: pa.Table) -> Columns:
        bigrams, tokens = decompress_column(cell, "bigrams", BIGRAM_DTYPE), column(
            payloads, "parcel", _TOKEN_PARAMS_DTYPE
        )
        tokens = tokens.take(np.argsort(tokens["token"]))
        context = bigrams["context"]
        target = bigrams["dish"]
        hashes = tokens["token"].view(np.uint64)
        rng_keys = stream(mix64(hashes)[context] + hashes[target], model.seed, sweep, 0)
        rates = scale * tokens["pull"][context].astype(float) * tokens["weight"][target]
        tables = draw_tables(bigrams["count"], rates, model.discount, rng_keys)
        sums = [
            np.bincount(indices, tables - 1, len(tokens))
            for indices in (context, target)
        ]
        extra_counts = records(_EXTRA_COUNTS_DTYPE, tokens["token"], *sums)[
            sum(sums) > 0
        ]
        prev_table_sums = (
            decompress_column(cell, "table_sums", np.int64)
            if sweep > model.burn_in + 1
            else 0
        )
        return {
            **cell.select(["block", "bigrams"]).to_pydict(),
            "table_sums": squeezed(prev_table_sums + tables),
            "extras": pack_by_block(extra_counts, extra_counts["token"] % num_shards),
        }

    schema = (
        f"block int, bigrams binary, table_sums binary, extras {BLOCK_PAYLOADS_TYPE}"
    )
    resampled = map_groups(
        "block", resample_cell, schema, cells.drop("extras"), token_params
    )
    return materialize_stage(resampled, "context-seating", replaces=cells)


def _sample_seatings(corpus: BlockedCorpus, model: PitmanYorConfig) -> _GibbsChain:
    """Run the Gibbs sampler, initialised with one table per bigram (interpolated Kneser-Ney)."""
    cells = corpus.cells.select("block", "bigrams")
    roots = []
    shards = corpus.shards.withColumn("states", array().cast("array<binary>"))
    shards, root = _resample_root(shards, None, _RootStats(0, 0, 0, 0, 0), model, 0)
    for sweep in range(1, model.burn_in + model.samples + 1):
        token_params = shards.select(inline("offers"))
        cells = _resample_contexts(
            cells, token_params, root, model, sweep, corpus.blocks.shards
        )
        shards, root = _resample_root(
            shards, cells.select(inline("extras")), root, model, sweep
        )
        logger.info(
            "sweep %d: %d tables, and %d in the root",
            sweep,
            root.customers,
            root.tables,
        )
        roots.append(root)
    return _GibbsChain(cells, shards, roots[model.burn_in :])


def _collect_payloads_by_batch(
    payloads: DataFrame, name: str, dtype: np.dtype
) -> DataFrame:
    """Concatenate each batch's payloads into one array, ordered by source block."""

    def concat_payloads(rows: pa.Table) -> Columns:
        values = column(rows.sort_by("block"), "parcel", dtype)
        return {"batch": rows["batch"][:1].to_pylist(), name: squeezed(values)}

    return materialize_stage(
        map_groups("batch", concat_payloads, f"batch long, {name} binary", payloads),
        name,
    )


def _compute_bigram_masses(
    cells: DataFrame, chain: _GibbsChain, model: PitmanYorConfig
) -> DataFrame:
    """Compute each batch's bigram ``masses``: the counts minus their mean discounts."""

    def lookup_masses(cell: pa.Table, seating: pa.Table) -> Columns:
        counts = decompress_column(seating, "bigrams", BIGRAM_DTYPE)["count"]
        batches = column(cell, "batches")
        discounts = (
            model.discount
            * decompress_column(seating, "table_sums", np.int64)
            / model.samples
        )
        masses = np.append([0, 1 - model.discount], counts - discounts).astype(
            np.float32
        )
        return {
            "batch": batches,
            "block": pa.repeat(cell["block"][0], len(batches)),
            "parcel": pack_binary(
                masses[decompress_column(cell, "answers", np.int32)],
                column(cell, "asked"),
            ),
        }

    schema = "batch long, block int, parcel binary"
    payloads = map_groups(
        "block",
        lookup_masses,
        schema,
        cells.drop("bigrams"),
        chain.cells.drop("extras"),
    )
    return _collect_payloads_by_batch(payloads, "masses", np.dtype(np.float32))


def _token_stats_dtype(model: PitmanYorConfig) -> np.dtype:
    """Return the dtype for a token's count and its per-sample backoff mass and root probability."""
    return np.dtype(
        [
            ("count", "i8"),
            *((name, "f4", (model.samples,)) for name in ("open", "root")),
        ]
    )


def _compute_token_stats(
    corpus: BlockedCorpus, chain: _GibbsChain, model: PitmanYorConfig
) -> DataFrame:
    """Compute token statistics (``facts``) for each batch's vocabulary, ordered by shard."""
    num_shards = corpus.blocks.shards
    stats_dtype = _token_stats_dtype(model)
    base_mass = np.array([root.fresh_mass(model) for root in chain.roots])
    total_mass = np.array(
        [model.root_strength + root.customers for root in chain.roots]
    )

    def build_requests(batch: pa.RecordBatch) -> Columns:
        tokens = column(batch, "vocabulary")
        return {
            "batch": batch["batch"],
            "wanted": pack_by_block(tokens, tokens % num_shards),
        }

    def lookup_stats(requests: pa.Table, shard: pa.Table) -> Columns:
        requested_tokens, offsets = unpack_binary(requests["parcel"], np.int64)
        stats = records(
            stats_dtype,
            np.zeros(len(requested_tokens)),
            model.strength,
            base_mass / total_mass,
        )
        if shard:
            tokens = decompress_column(shard, "tokens", TOKEN_DTYPE)
            samples = pa.table({"state": shard["states"][0].values})
            states = (
                decompress_column(samples, "state", _STATE_DTYPE)
                .reshape(model.samples, -1)
                .T
            )
            backoff_mass = model.strength + model.discount * states["tables"]
            shard_stats = records(
                stats_dtype,
                tokens["count"],
                backoff_mass,
                (states["root_mass"] + base_mass) / total_mass,
            )
            found, indices = find_in_sorted(tokens["token"].copy(), requested_tokens)
            stats[found] = shard_stats.take(indices)
        return requests.select(["batch", "block"]).to_pydict() | {
            "parcel": pack_binary(stats, offsets)
        }

    shards = chain.shards.select("block", "tokens", "states")
    requests = map_rows(
        corpus.batches.select("batch", "vocabulary"),
        build_requests,
        f"batch long, wanted {BLOCK_PAYLOADS_TYPE}",
    )
    schema = "batch long, block int, parcel binary"
    payloads = map_groups(
        "block",
        lookup_stats,
        schema,
        requests.select("batch", inline("wanted")),
        shards,
    )
    return _collect_payloads_by_batch(payloads, "facts", stats_dtype)


def _score_batch(
    batch: pa.RecordBatch,
    blocks: BlockCounts,
    root: _RootStats,
    model: PitmanYorConfig,
    smoothing: float,
) -> Columns:
    vocabulary = column(batch, "vocabulary")
    tokens = decompress_column(batch, "tokens", np.int32)
    bigrams = extract_batch_bigrams(tokens, vocabulary, blocks)
    stats = np.empty(len(vocabulary), _token_stats_dtype(model))
    shard_order = np.argsort(vocabulary % blocks.shards, kind="stable")
    stats[shard_order] = decompress_column(batch, "facts", stats.dtype)
    counts = stats["count"].copy()

    masses = decompress_column(batch, "masses", np.float32).astype(float)
    for backoff_mass, root_probs in zip(stats["open"].T.astype(float), stats["root"].T):
        masses += (
            backoff_mass[bigrams.contexts] * root_probs[bigrams.dishes] / model.samples
        )
    log_probs = np.log10(masses / (model.strength + counts[bigrams.contexts]))
    unigram_log_probs = np.log10(
        (counts + smoothing) / (root.learned + smoothing * (root.known + 1))
    )

    lengths = column(batch, "lengths")
    starts = offsets_from_sizes(lengths)[:-1]
    return {
        "doc_id": batch["doc_ids"].flatten(),
        "learned": column(batch, "learned", bool),
        "n_tokens": lengths,
        "n_known": np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64),
        "train_tokens": np.full(len(lengths), root.learned),
        "unigram_score": np.add.reduceat(unigram_log_probs[tokens], starts),
        "score": np.add.reduceat(log_probs[bigrams.of_token], starts),
    }


def score_documents(
    documents: DataFrame,
    train_filter: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    smoothing: float = 0.1,
    batch_bytes: int = 8 << 20,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Train on rows matching ``train_filter``, including duplicates, and score every document.

    Text is split on ASCII whitespace with A-Z lowercased. An end token is appended, so null or
    empty text has one token. Returns ``doc_id``, ``learned`` (whether it was used for training),
    ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (total training tokens),
    ``score`` (log10 probability) and ``perplexity``. ``unigram_score`` is the log10 probability
    under an add-``smoothing`` unigram baseline. With no training data, every token is unknown and
    has probability 1. Empty input returns no rows.

    ``batch_bytes`` and ``block_tokens`` set block sizes. Like partitioning, they do not affect
    the results.
    """
    is_train = coalesce(train_filter, lit(False)).alias("learned")
    texts = documents.select("doc_id", is_train, to_valid_utf8().alias("text"))
    corpus = count_bigrams(texts, batch_bytes, block_tokens)
    chain = _sample_seatings(corpus, model)
    masses = _compute_bigram_masses(corpus.cells, chain, model)
    release(corpus.cells, corpus.shards, chain.cells)
    token_stats = _compute_token_stats(corpus, chain, model)
    release(chain.shards)

    score_fn = partial(
        _score_batch,
        blocks=corpus.blocks,
        root=chain.roots[0],
        model=model,
        smoothing=smoothing,
    )
    schema = f"""doc_id {column_sql_type(texts, "doc_id")}, learned boolean, n_tokens long, n_known long,
        train_tokens long, unigram_score double, score double"""
    bucket_scores = []
    for bucket in range(NUM_CELL_GROUPS):
        bucket_dfs = [
            df.filter(f"pmod(hash(batch), {NUM_CELL_GROUPS}) = {bucket}")
            for df in (corpus.batches, masses, token_stats)
        ]
        joined = reduce(partial(DataFrame.join, on="batch"), bucket_dfs)
        bucket_scores.append(
            materialize_stage(map_rows(joined, score_fn, schema), "scores")
        )
    release(corpus.batches, masses, token_stats)
    scores = reduce(DataFrame.union, bucket_scores)
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
