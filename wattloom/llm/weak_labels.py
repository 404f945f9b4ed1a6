"""Heuristic labelling functions and a label model that estimates their accuracy (Dawid and Skene, 1979).

The model is fitted only on vote pattern counts. There are at most ``3 ** n`` patterns for ``n`` labelling
functions (LFs), regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from wattloom.llm.signals import TextSignals

JUNK, PROSE, ABSTAIN = range(3)
MAX_LABELLING_FUNCTIONS = 12

# Pseudo-counts that prevent label switching and keep the model stable if a corpus contains no junk.
# Rows are true classes and columns are votes, both ordered junk, prose.
_PRIOR_VOTES = np.array([[2.0, 1.0], [0.1, 3.0]])
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class LabellingFunction(NamedTuple):
    """Votes prose if a per-word rate is within ``usual``, and junk if it is outside ``tolerable``.

    Abstains on rates in between and on texts shorter than ``min_words``.
    """

    name: str
    count: Callable[[TextSignals], np.ndarray]
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 5

    def votes(self, signals: TextSignals) -> np.ndarray:
        rate = self.count(signals) / np.maximum(signals.n_words(), 1)
        is_usual, is_tolerable = (
            (low <= rate) & (rate <= high) for low, high in (self.usual, self.tolerable)
        )
        return np.select(
            [signals.n_words() < self.min_words, is_usual, is_tolerable],
            [ABSTAIN, PROSE, ABSTAIN],
            JUNK,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", TextSignals.n_symbols, (0, 0.03), (0, 0.25)),
    LabellingFunction("capitals", TextSignals.n_capitals, (0, 0.5), (0, 1.5)),
    LabellingFunction(
        "plain_endings", TextSignals.n_plain_words, (0.65, 1), (0.5, 1), min_words=20
    ),
    LabellingFunction(
        "short_words", TextSignals.n_short_words, (0.2, 0.48), (0.08, 0.8), min_words=30
    ),
    LabellingFunction(
        "sentences", TextSignals.n_sentences, (0.03, 0.25), (0.005, 0.5), min_words=60
    ),
    LabellingFunction("echoes", TextSignals.n_echoes, (0, 0.1), (0, 0.3), min_words=10),
    LabellingFunction(
        "repeated_windows", TextSignals.n_repeat_words, (0, 0.2), (0, 0.6), min_words=20
    ),
    LabellingFunction(
        "word_length", TextSignals.word_chars, (3.5, 8), (2.5, 12), min_words=10
    ),
)


def encode_vote_patterns(
    signals: TextSignals, lfs: Sequence[LabellingFunction]
) -> np.ndarray:
    """Encode each text's votes as a base-3 integer with one digit per labelling function."""
    return sum(3**i * lf.votes(signals) for i, lf in enumerate(lfs))


def _one_hot_votes(patterns: np.ndarray, n_lfs: int) -> np.ndarray:
    """One-hot encode votes with shape (pattern, LF, class). Abstentions are all zeros and support neither class."""
    return np.eye(3, 2)[patterns[:, None] // 3 ** np.arange(n_lfs) % 3]


class LabelModel(NamedTuple):
    """Class priors, and vote probabilities with shape (class, LF, vote) conditional on not abstaining."""

    shares: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(cls, pattern_counts: Mapping[int, int], n_lfs: int) -> LabelModel:
        """Fit by expectation-maximisation, initially labelling any pattern with a junk vote as junk."""
        patterns, counts = (
            np.array(sorted(pattern_counts.items()), np.int64).reshape(-1, 2).T
        )
        one_hot = _one_hot_votes(patterns, n_lfs)
        p_prose = 1.0 - one_hot[:, :, JUNK].any(axis=1)
        delta = math.inf
        for _ in range(_MAX_ITERATIONS):
            weights = np.stack([1 - p_prose, p_prose]) * counts
            votes = np.einsum("cp,plv->clv", weights, one_hot) + _PRIOR_VOTES[:, None]
            model = cls(
                (weights.sum(axis=1) + 1) / (counts.sum() + 2),
                votes / votes.sum(axis=2, keepdims=True),
            )
            if delta < _TOLERANCE:
                break
            prev_p_prose = p_prose
            p_prose = model.posterior(patterns)
            delta = np.abs(p_prose - prev_p_prose).max(initial=0)
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of prose for each vote pattern."""
        log_likelihood_ratios = np.log(self.confusion[PROSE] / self.confusion[JUNK])
        log_ratio = np.einsum(
            "plv,lv->p",
            _one_hot_votes(patterns, len(log_likelihood_ratios)),
            log_likelihood_ratios,
        )
        return 1 / (1 + self.shares[JUNK] / self.shares[PROSE] * np.exp(-log_ratio))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.shares[:, None, None] * self.confusion
        return (joint[JUNK, :, JUNK] + joint[PROSE, :, PROSE]) / joint.sum(axis=(0, 2))
