"""A weakly supervised quality classifier that uses a linear scorer over hashed features.

The label model (see ``weak_labels``) is estimated from the votes on all distinct texts. Its posteriors are the soft
targets of a logistic regression on words, word shapes and shape bigrams, which also scores texts on which the
heuristics abstain or disagree. Both steps deduplicate texts, so heavily duplicated content cannot bias them. No
text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, length, xxhash64

from wedgework.functions.arithmetic import deterministic_randint
from wedgework.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    splitmix64,
    to_binary,
)
from wedgework.llm.batches import (
    filter_and_rewrite,
    apply_text_udf,
    report,
    sanitized_text,
)
from wedgework.llm.weak_labels import (
    LABELLERS,
    NUM_SHAPES,
    Labeller,
    LabelModel,
    WordShapes,
    sigmoid,
    apply_labellers,
)
from wedgework.llm.words import hash_strings

NUM_BUCKETS = 1 << 16
SAMPLE_TEXTS = 10_000
_STEPS = 800
_TEXTS_PER_STEP = 64
_LEARNING_RATE = 0.5
# Limits the size of the first updates to a rare feature.
_ADAGRAD_INITIAL_ACCUMULATOR = 1e-4
_SAMPLE_SEED = 91


def _extract_features(word_shapes: WordShapes) -> list[np.ndarray]:
    """Return the hash buckets of three features per word: the word, its shape and the (previous, current) shape bigram."""
    shapes = word_shapes.shapes.astype(np.uint64)
    previous_shapes = np.roll(shapes, 1)
    previous_shapes[word_shapes.words.offsets[:-1][word_shapes.words.counts > 0]] = (
        NUM_SHAPES
    )
    word_hashes = word_shapes.words.spread(
        hash_strings(pc.utf8_lower(word_shapes.cores))
    )
    hashes = (
        word_hashes,
        splitmix64(shapes),
        splitmix64(shapes + (previous_shapes + 1) * NUM_SHAPES),
    )
    return [(values & (NUM_BUCKETS - 1)).view(np.int64) for values in hashes]


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model (``labels``) and the linear scorer's per-bucket ``weights`` and ``bias``."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, from its mean word weight; 0 if it has no words."""
        word_shapes = WordShapes(texts)
        weight_sums = segment_sums(
            sum(self.weights[buckets] for buckets in _extract_features(word_shapes)),
            word_shapes.words.offsets,
        )
        return (word_shapes.words.counts > 0) * sigmoid(
            self.bias + weight_sums / np.maximum(word_shapes.words.counts, 1)
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_texts: int = SAMPLE_TEXTS,
) -> QualityModel:
    """Fit the label model on all texts, and the scorer on at most ``sample_texts`` distinct texts sampled by hash.

    Only the sample's features and the counts of up to ``3 ** len(labellers)`` vote patterns are collected to the
    driver. If the input has no words, the model gives a neutral score of 0.5 to any text that contains words.
    """

    def compute_votes(texts: pa.Array) -> dict:
        votes = apply_labellers(WordShapes(texts), labellers)
        return {
            "votes": to_binary(
                votes.ravel(), np.arange(len(texts) + 1) * len(labellers)
            )
        }

    hashed_texts = docs.select(sanitized_text().alias("text")).withColumn(
        "ticket", xxhash64("text")
    )
    text_votes = hashed_texts.select(
        "ticket", apply_text_udf(compute_votes, "votes binary")["votes"].alias("votes")
    )
    pattern_counts = (
        text_votes.groupBy("votes")
        .agg(count_distinct("ticket").alias("texts"))
        .toArrow()
        .sort_by("votes")
    )
    patterns = from_binary(pattern_counts["votes"].combine_chunks(), np.int8)[0]
    counts = pattern_counts["texts"].to_numpy()
    label_model = LabelModel.fit(patterns.reshape(-1, len(labellers)), counts)

    def build_examples(texts: pa.Array) -> dict:
        word_shapes = WordShapes(texts)
        feature_keys, feature_counts = np.unique(
            word_shapes.owners * NUM_BUCKETS + np.stack(_extract_features(word_shapes)),
            return_counts=True,
        )
        text_indices, buckets = np.divmod(feature_keys, NUM_BUCKETS)
        offsets = text_indices.searchsorted(np.arange(len(texts) + 1))
        return {
            "target": label_model.posterior(apply_labellers(word_shapes, labellers)),
            "buckets": to_binary(buckets.astype(np.uint16), offsets),
            "shares": to_binary(
                (feature_counts / word_shapes.words.counts[text_indices]).astype(
                    np.float32
                ),
                offsets,
            ),
        }

    candidate_texts = hashed_texts.filter(
        deterministic_randint(max(int(counts.sum()), 1), _SAMPLE_SEED, "ticket")
        < sample_texts
    )
    sample = (
        candidate_texts.select(
            "ticket",
            apply_text_udf(
                build_examples, "target double, buckets binary, shares binary"
            ).alias("example"),
        )
        .filter(length("example.buckets") > 0)
        .dropDuplicates(["ticket"])
        .orderBy("ticket")
        .limit(sample_texts)
    )
    return QualityModel(
        label_model, *_train_scorer(sample.select("example.*").toArrow())
    )


def _train_scorer(sample: pa.Table) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy against the soft targets with AdaGrad. The last weight is the bias."""
    weights = np.zeros(NUM_BUCKETS + 1)
    squared_grad_sums = np.full(NUM_BUCKETS + 1, _ADAGRAD_INITIAL_ACCUMULATOR)
    if not len(sample):
        return weights[:-1], 0.0
    buckets, offsets = from_binary(sample["buckets"].combine_chunks(), np.uint16)
    frequencies = from_binary(sample["shares"].combine_chunks(), np.float32)[0]
    targets = sample["target"].to_numpy()
    for batch_indices in np.random.default_rng(_SAMPLE_SEED).integers(
        len(sample), size=(_STEPS, _TEXTS_PER_STEP)
    ):
        lengths = offsets[batch_indices + 1] - offsets[batch_indices]
        entry_indices = concat_ranges(offsets[batch_indices], lengths)
        log_odds = weights[-1] + segment_sums(
            weights[buckets[entry_indices]] * frequencies[entry_indices],
            lengths_to_offsets(lengths),
        )
        errors = (sigmoid(log_odds) - targets[batch_indices]) / len(batch_indices)
        gradient = np.bincount(
            buckets[entry_indices],
            np.repeat(errors, lengths) * frequencies[entry_indices],
            len(weights),
        )
        gradient[-1] = errors.sum()
        squared_grad_sums += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)
    return weights[:-1], float(weights[-1])


def _predict_quality(model: QualityModel, threshold: float) -> Column:
    def score_batch(texts: pa.Array) -> dict:
        scores = model.score(texts)
        return {"score": scores, "kept": scores >= threshold}

    return apply_text_udf(score_batch, "score double, kept boolean")


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``score`` and a ``kept`` flag that is true when ``score >= threshold``.

    A null, empty or whitespace-only text scores 0. Identical texts get identical scores.
    """
    return report(docs, _predict_quality(model, threshold))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_documents`` flags as ``kept``, unchanged."""
    return filter_and_rewrite(docs, _predict_quality(model, threshold))
