"""Weak supervision: label texts as good or bad by combining votes from overlapping heuristics, without ground truth.

No heuristic is favored in advance. Expectation-maximization estimates each one's accuracy on good and bad texts
from their agreement (Dawid and Skene 1979). Fitting only needs the number of texts per vote pattern, a table
whose size is independent of the corpus size.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wedgework.llm.arrays import segment_sums
from wedgework.llm.words import Words, in_repeated_trigram

BAD, ABSTAIN, GOOD = -1, 0, 1
PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—·•›"
# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it was for with as on be at by this are from or an
    der die das und den dem des von zu mit ist nicht ein eine auf für sich im als
    le la les de du et un une en que qui dans pour est pas sur au
    el los las y del se por con una su para al lo no
""".split()

# Bit flags for word shape features.
(
    LETTERS,
    CAPITALS,
    BARE,
    MARKED,
    CLUTTERED,
    ENDS_SENTENCE,
    FUNCTION_WORD,
    ECHO,
    REPEATED,
) = (1 << n for n in range(9))
NUM_SHAPES = 1 << 9

# Prior pseudo-counts: each labeller starts with 4 correct votes out of 5 for each class.
_PRIOR_RIGHT, _PRIOR_VOTES = 4.0, 5.0
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class WordShapes:
    """Word shape features for a batch of texts.

    ``cores`` is the vocabulary with surrounding punctuation trimmed, and ``shapes`` holds a feature bitmask per word.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        self.cores = trimmed = pc.utf8_trim(words.vocabulary, PUNCTUATION)
        self.owners = words.owners()
        trimmed_lengths = np.asarray(pc.utf8_length(trimmed))
        punctuation_counts = (
            np.asarray(pc.utf8_length(words.vocabulary)) - trimmed_lengths
        )
        features = {
            LETTERS: pc.utf8_is_alpha(trimmed),
            CAPITALS: np.asarray(pc.utf8_is_upper(trimmed)) & (trimmed_lengths > 1),
            BARE: trimmed_lengths == 0,
            MARKED: punctuation_counts > 0,
            CLUTTERED: punctuation_counts > 1,
            ENDS_SENTENCE: np.logical_or.reduce(
                [np.asarray(pc.ends_with(words.vocabulary, end)) for end in ".!?"]
            ),
            FUNCTION_WORD: pc.is_in(words.vocabulary, pa.array(FUNCTION_WORDS)),
        }
        self.shapes = words.spread(
            sum(np.asarray(mask) * np.int32(bit) for bit, mask in features.items())
        )
        self.shapes[1:][
            (words.ids[1:] == words.ids[:-1]) & (self.owners[1:] == self.owners[:-1])
        ] |= ECHO
        self.shapes[in_repeated_trigram(words.ids, self.owners)] |= REPEATED

    def share(self, include_flags: int, exclude_flags: int = 0) -> np.ndarray:
        """Return the fraction of each text's words with any of ``include_flags`` and none of ``exclude_flags``."""
        mask = (self.shapes & include_flags != 0) & (self.shapes & exclude_flags == 0)
        return segment_sums(mask, self.words.offsets) / np.maximum(self.words.counts, 1)


class Labeller(NamedTuple):
    """A labelling function that votes on texts with at least ``min_words`` words and abstains on shorter ones."""

    name: str
    min_words: int
    approves: Callable[[WordShapes], np.ndarray]


LABELLERS = (
    Labeller(
        "plain_words",
        3,
        lambda shapes: shapes.share(LETTERS, CAPITALS | CLUTTERED | ECHO) > 0.6,
    ),
    Labeller("few_marks", 8, lambda shapes: shapes.share(MARKED) < 0.5),
    Labeller("no_clutter", 3, lambda shapes: shapes.share(CLUTTERED | BARE) < 0.25),
    Labeller("no_shouting", 3, lambda shapes: shapes.share(CAPITALS) < 0.4),
    Labeller("no_stutter", 6, lambda shapes: shapes.share(ECHO) < 0.3),
    Labeller("fresh_phrases", 12, lambda shapes: shapes.share(REPEATED) < 0.5),
    Labeller(
        "function_words", 40, lambda shapes: shapes.share(FUNCTION_WORD, ECHO) > 0.08
    ),
    Labeller(
        "sentences",
        80,
        lambda shapes: shapes.share(ENDS_SENTENCE, CLUTTERED | ECHO) > 0.01,
    ),
)


def apply_labellers(shapes: WordShapes, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    counts = shapes.words.counts
    votes = [
        np.where(
            counts < labeller.min_words,
            ABSTAIN,
            np.where(labeller.approves(shapes), GOOD, BAD),
        )
        for labeller in labellers
    ]
    return np.stack(votes, axis=1).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model: the prior probability of a good text and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximization to convergence on distinct vote patterns and their counts."""

        def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            correct_votes = weights @ (patterns == label)
            total_votes = weights @ (patterns != ABSTAIN)
            return (correct_votes + _PRIOR_RIGHT) / (total_votes + _PRIOR_VOTES)

        # Initialize a text as bad if at least two labellers vote BAD.
        p_good = ((patterns == BAD).sum(axis=1) < 2).astype(float)
        while True:
            class_prior = (counts @ p_good + 1) / (counts.sum() + 2)
            model = cls(
                class_prior,
                estimate_accuracy(counts * p_good, GOOD),
                estimate_accuracy(counts * (1 - p_good), BAD),
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                return model
