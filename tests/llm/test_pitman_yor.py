"""Test the distributed Pitman-Yor sampler against exact counts and a sequential Gibbs sampler."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matchlog.llm.pitman_yor import PitmanYorConfig, score_documents
from matchlog.llm.queries import language_model_scores
from matchlog.llm.seating import draw_gamma, draw_tables, log_stirling, stream
from tests.llm.corpora import make_corpus_df, sorted_rows, edge_case_rows, read_rows

FAST_MODEL = PitmanYorConfig(burn_in=1, samples=2)
RANDOM_KEYS = stream(np.arange(20_000, dtype=np.uint64), 0)


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def reference_counts(rows, is_training):
    counts = Counter(
        token for doc_id, text in rows if is_training(doc_id) for token in tokens(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total, unigram_score


def assert_counts_match(actual, expected):
    actual, expected = sorted_rows(actual), sorted_rows(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def markov_text(seed, num_words):
    """Generate text from a first-order Markov chain."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(num_words):
        rank = int(rng.paretovariate(0.6))
        word_ids.append((7 * word_ids[-1] + rank if rng.random() < 0.5 else rank) % 150)
    return " ".join(f"w{word_id}" for word_id in word_ids[1:])


class ChineseRestaurantProcess:
    """Reference Chinese restaurant process that tracks every table's size explicitly."""

    def __init__(self, discount, strength, parent):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def opening(self, token):
        parent_prob = (
            self.parent.chance(token)
            if isinstance(self.parent, ChineseRestaurantProcess)
            else self.parent
        )
        return (self.strength + self.discount * self.tables) * parent_prob

    def chance(self, token):
        discounted_count = sum(self.sizes[token]) - self.discount * len(
            self.sizes[token]
        )
        return (discounted_count + self.opening(token)) / (
            self.strength + self.customers
        )

    def move(self, token, delta, rng):
        sizes = self.sizes[token]
        seating_weights = [size - self.discount for size in sizes] + [
            self.opening(token)
        ]
        weights = seating_weights if delta > 0 else sizes
        (table_index,) = rng.choices(range(len(weights)), weights)
        updated_sizes = [
            size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])
        ]
        self.sizes[token] = [size for size in updated_sizes if size]
        self.customers += delta
        if len(self.sizes[token]) != len(sizes):
            self.tables += delta
            if isinstance(self.parent, ChineseRestaurantProcess):
                self.parent.move(token, delta, rng)


def sequential_score(train_texts, test_texts, model):
    rng = random.Random(0)
    train_bigrams, test_bigrams = (
        [bigram for text in texts for bigram in pairwise([None, *tokens(text)])]
        for texts in (train_texts, test_texts)
    )
    root = ChineseRestaurantProcess(
        model.root_discount, model.root_strength, 1 / (len(dict(train_bigrams)) + 1)
    )
    contexts = defaultdict(
        lambda: ChineseRestaurantProcess(model.discount, model.strength, root)
    )
    samples = []
    for sweep in range(50):
        for context, token in train_bigrams:
            for delta in (-1, 1)[sweep == 0 :]:
                contexts[context].move(token, delta, rng)
        samples.append(
            [contexts[context].chance(token) for context, token in test_bigrams]
        )
    return np.log10(np.mean(samples[30:], axis=0)).sum()


@pytest.mark.parametrize(
    "customers, rate", [(2, 0.3), (40, 2.0), (512, 60.0), (900, 0.5), (900, 300.0)]
)
def test_sampled_table_counts_match_posterior(customers, rate):
    counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.8)[customers] + counts * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ counts
    samples = draw_tables(
        np.full(len(RANDOM_KEYS), customers),
        np.full(len(RANDOM_KEYS), rate),
        0.8,
        RANDOM_KEYS,
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (counts - mean) ** 2), rel=0.05
    )


def test_stirling_numbers_match_known_values():
    assert np.exp(log_stirling(3, 0.5)[3]) == pytest.approx([0, 0.5 * 1.5, 3 * 0.5, 1])


@pytest.mark.parametrize("shape", [0.3, 2.0, 5000.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = draw_gamma(np.full(len(RANDOM_KEYS), shape), RANDOM_KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.08)


def test_held_out_probability_matches_sequential_sampler(spark):
    texts = [markov_text(seed, 40) for seed in range(130)]
    scores_df = score_documents(
        make_corpus_df(spark, list(enumerate(texts))), col("doc_id") < 100
    )
    score, unigram_score = (
        scores_df.filter("NOT learned")
        .agg(F.sum("score"), F.sum("unigram_score"))
        .first()
    )
    assert score == pytest.approx(
        sequential_score(texts[:100], texts[100:], PitmanYorConfig()), rel=0.004
    )
    assert score > unigram_score


def test_text_probabilities_sum_to_one(spark):
    train_rows = [
        (-1, text)
        for text in ["a", "b", "", "a", "b"] * 200 + ["a b", "a a", "b a", "a b"]
    ]
    texts = [
        " ".join(words) for size in range(8) for words in product("ab?", repeat=size)
    ]
    documents_df = make_corpus_df(spark, train_rows + list(enumerate(texts)))
    scores_df = score_documents(documents_df, col("doc_id") < 0, FAST_MODEL).filter(
        "NOT learned"
    )
    assert scores_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=1e-6
    )


def test_edge_case_counts_are_exact_and_scores_are_independent_of_block_size(spark):
    rows = edge_case_rows() + [
        (100 + seed, markov_text(seed, 60)) for seed in range(60)
    ]
    documents_df = make_corpus_df(spark, rows)
    train_filter = col("doc_id") % 5 != 0
    default_df = score_documents(documents_df, train_filter, FAST_MODEL)
    expected = reference_counts(rows, lambda doc_id: doc_id is not None and doc_id % 5)
    assert_counts_match(default_df.drop("learned", "score", "perplexity"), expected)
    small_blocks_df = score_documents(
        documents_df, train_filter, FAST_MODEL, batch_bytes=3000, block_tokens=3000
    )
    assert_counts_match(
        small_blocks_df.select("doc_id", "n_tokens", "score"),
        default_df.select("doc_id", "n_tokens", "score"),
    )


def test_handles_empty_training_set_and_empty_input(spark):
    config = PitmanYorConfig(burn_in=0, samples=1)
    scores_df = score_documents(make_corpus_df(spark, [(1, "a b")]), lit(False), config)
    assert scores_df.collect() == [(1, False, 3, 0, 0, 0, 0, 1)]
    assert score_documents(make_corpus_df(spark, []), lit(True), config).isEmpty()


def test_query_matches_reference_counts_and_beats_baseline(spark, sample_tables):
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    scores_df = language_model_scores(spark, sample_tables)
    expected = reference_counts(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10
    )
    assert_counts_match(scores_df.drop("held_out", "score", "perplexity"), expected)
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
