"""Toxicity classification by multiple-instance learning: a document is toxic if any sentence is.

Labels are available only for documents. Each sentence is scored from its terms and their stems, and
a leaky noisy-OR combines the sentence probabilities into a document probability. Both levels are
trained on the likelihood of the labels. The sentence scores then locate the toxic content.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matchlog.llm.arrays import (
    offsets_from_parent_indices,
    distinct_per_parent,
    find_in_sorted,
    to_list_array,
    owners,
    run_offsets,
    to_struct_array,
    value_counts,
)
from matchlog.llm.frames import apply_text_kernel
from matchlog.llm.sampling import Sample, with_text_metadata, sample_texts
from matchlog.llm.text import code_points, split_terms, iter_text_chunks

_SENTENCE_TERMINATORS = [ord(char) for char in ".!?\n。！？"]
_STEM_LENGTHS = (4, 5, 6)
# Fixed intercept of the sentence logit, low enough that weak evidence contributes almost nothing.
_BASELINE_LOGIT = -5.0
# Share of texts allowed to be toxic without any evidence during training, to absorb label noise.
_TRAINING_LEAK = 0.01
_ASSESSMENT_SCHEMA = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"


class _SentenceFeatures:
    """Sentence spans and hashed term features for a batch of texts, one array per feature type."""

    def __init__(self, texts: pa.Array):
        terms = split_terms(texts)
        terminators = np.flatnonzero(
            np.isin(code_points(texts)[0], _SENTENCE_TERMINATORS, kind="sort")
        )
        self.text_of_term = terms.owners
        bounds = run_offsets(
            self.text_of_term, np.searchsorted(terminators, terms.starts)
        )
        self.of_term = owners(bounds)
        self.text = self.text_of_term[bounds[:-1]]
        self.starts = terms.starts[bounds[:-1]] - terms.text_bounds[self.text]
        self.ends = terms.ends[bounds[1:] - 1] - terms.text_bounds[self.text]
        self.features = [
            terms.hashes(),
            *(terms.hashes(size) + size for size in _STEM_LENGTHS),
        ]

    def cues(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and vocabulary index of each occurrence of a known feature."""
        term_idx, feature_idx = zip(
            *(find_in_sorted(vocab, hashes) for hashes in self.features)
        )
        return self.of_term[np.concatenate(term_idx)], np.concatenate(feature_idx)


def _hazards(evidence: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard, -log(1 - p), which is additive under noisy-OR.

    The hazard is zero without evidence, so length alone never raises a document's score.
    """
    return np.logaddexp(0, _BASELINE_LOGIT + evidence) - np.logaddexp(
        0, _BASELINE_LOGIT
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: sorted feature hashes, their positive weights and a background hazard."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def assess(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        """Return each text's toxicity probability and its sentences at or above the threshold."""
        sentences = _SentenceFeatures(texts)
        sentence_idx, feature_idx = sentences.cues(self.features)
        hazards = _hazards(
            np.bincount(sentence_idx, self.weights[feature_idx], len(sentences.text))
        )
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= sentence_threshold)
        spans = to_struct_array(
            start=sentences.starts[flagged],
            end=sentences.ends[flagged],
            score=scores[flagged],
        )
        return to_struct_array(
            score=-np.expm1(
                -self.leak - np.bincount(sentences.text, hazards, len(texts))
            ),
            sentences=to_list_array(
                spans, offsets_from_parent_indices(sentences.text[flagged], len(texts))
            ),
        )


def _document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature hashes and their document frequencies."""
    doc_features = [
        distinct_per_parent(features, sentences.text_of_term)[0]
        for sentences in map(_SentenceFeatures, iter_text_chunks(texts))
        for features in sentences.features
    ]
    return value_counts(np.concatenate(doc_features))


def _select_candidate_features(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select features seen in multiple toxic texts and at most half as common in clean texts."""
    features, toxic_counts = _document_frequencies(texts.filter(is_toxic))
    features = features[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    clean_features, all_clean_counts = _document_frequencies(texts.filter(~is_toxic))
    matched, feature_idx = find_in_sorted(features, clean_features)
    clean_counts = np.bincount(feature_idx, all_clean_counts[matched], len(features))
    return features[
        toxic_counts * np.sum(~is_toxic) >= 2 * clean_counts * np.sum(is_toxic)
    ]


class _SentenceBags:
    """Labelled texts as bags of the sentences that contain at least one of the given features."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray, features: np.ndarray):
        sentence_keys = []
        feature_chunks = []
        row_offset = 0
        for chunk in iter_text_chunks(texts):
            sentences = _SentenceFeatures(chunk)
            sentence_idx, feature_idx = sentences.cues(features)
            sentence_keys.append(
                (row_offset + sentences.text[sentence_idx]) << 32 | sentence_idx
            )
            feature_chunks.append(feature_idx)
            row_offset += len(chunk)
        unique_keys, self.sentence = np.unique(
            np.concatenate(sentence_keys), return_inverse=True
        )
        self.text = unique_keys >> 32
        self.feature = np.concatenate(feature_chunks)
        self.toxic = is_toxic

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each sentence."""
        return np.bincount(self.sentence, weights[self.feature], len(self.text))

    def hazards(self, evidence: np.ndarray) -> np.ndarray:
        """Sum the sentence hazards for each text."""
        return np.bincount(self.text, _hazards(evidence), len(self.toxic))

    def pulls(self, weights: np.ndarray, leak: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive (toxic) and negative (clean) parts of the log-likelihood gradient."""
        evidence = self.evidence(weights)
        hazard_grad = 1 / (1 + np.exp(-_BASELINE_LOGIT - evidence))
        clean_odds = 1 / np.expm1(np.minimum(leak + self.hazards(evidence), 50))
        pos_grad, neg_grad = (
            np.bincount(
                self.feature,
                (hazard_grad * text_grad[self.text])[self.sentence],
                len(weights),
            )
            for text_grad in (self.toxic * clean_odds, ~self.toxic)
        )
        return pos_grad, neg_grad


def _fit(sample: Sample, l1_penalty: float, n_iter: int) -> ToxicityModel:
    class_is_toxic = np.array(sample.classes, dtype=bool)
    is_toxic = class_is_toxic[sample.labels]
    if not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)

    features = _select_candidate_features(sample.texts, is_toxic)
    bags = _SentenceBags(sample.texts, is_toxic, features)
    # Multiplicative updates keep weights positive and converge where the penalised gradient is zero.
    # A weight's step size is halved whenever it overshoots.
    weights, step_sizes, updates = (
        np.full(len(features), initial) for initial in (0.01, 0.5, 0.0)
    )
    for _ in range(n_iter):
        pos_grad, neg_grad = bags.pulls(weights, _TRAINING_LEAK)
        prev_updates = updates
        updates = np.log(np.clip(pos_grad / (neg_grad + l1_penalty), 1e-3, 1e3))
        step_sizes = np.where(
            updates * prev_updates < 0,
            step_sizes / 2,
            np.minimum(step_sizes * 1.05, 0.5),
        )
        weights *= np.exp(step_sizes * updates / (1 + weights))

    # Estimate the leak from the toxic rate among texts that no sentence explains, at the true priors.
    sample_weights = (
        sample.class_sizes[sample.labels] / np.bincount(sample.labels)[sample.labels]
    )
    unexplained = sample_weights * np.exp(-bags.hazards(bags.evidence(weights)))
    leak = np.log1p(unexplained[is_toxic].sum() / (1 + unexplained[~is_toxic].sum()))
    is_active = weights > 1e-3
    return ToxicityModel(features[is_active], weights[is_active], float(leak))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 16 << 20,
    l1_penalty: float = 0.3,
    n_iter: int = 300,
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` flag in ``labels``, by ``doc_id``.

    Samples at most ``sample_bytes`` of whole texts, half per class, which also bounds the model
    size. ``l1_penalty`` is the regularisation strength. Null labels are ignored, and a text with
    both labels counts in both classes. Without toxic examples, the model flags nothing.
    """
    doc_labels = labels.select(
        "doc_id", col("toxic").try_cast("boolean").alias("label")
    ).distinct()
    examples = (
        with_text_metadata(documents, "doc_id").distinct().join(doc_labels, "doc_id")
    )
    return _fit(sample_texts(documents, examples, sample_bytes), l1_penalty, n_iter)


def _assessment_column(model: ToxicityModel, sentence_threshold: float) -> Column:
    return apply_text_kernel(
        "text",
        lambda texts: model.assess(texts, sentence_threshold),
        _ASSESSMENT_SCHEMA,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.25
) -> DataFrame:
    """Return each ``doc_id`` with its toxicity probability (``score``) and flagged ``sentences``.

    Each sentence has a ``[start, end)`` code point range and its own ``score``. Null texts and
    texts with no words have no sentences and get the baseline score, like any text without
    evidence, regardless of length. Duplicate rows are preserved, and empty input returns no rows.
    """
    scored = documents.select(
        "doc_id", _assessment_column(model, sentence_threshold).alias("result")
    )
    return scored.select("doc_id", "result.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and duplicate rows."""
    return documents.filter(
        _assessment_column(model, sentence_threshold=1.0)["score"] < threshold
    )
