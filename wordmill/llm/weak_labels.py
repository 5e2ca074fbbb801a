"""Weak supervision for text quality: heuristic labellers and a model of their accuracy, fit without ground truth."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordmill.llm.batches import Words, to_byte_buffer

JUNK, ABSTAIN, GOOD = 0, 1, 2

LOWER, UPPER, DIGIT, BEYOND_ASCII, PUNCTUATION, EXCLAMATION, SYMBOL = (
    1 << bit for bit in range(7)
)
LETTER = LOWER | UPPER | BEYOND_ASCII

# Common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it with as was on be by"
    " der die und den von zu das mit sich des auf für ist im nicht eine"
    " de la le et les en un du une que est pour qui dans"
    " el y los del se las por con no una para"
).split()


def _character_classes() -> np.ndarray:
    classes = np.full(256, SYMBOL, np.uint8)
    classes[0x80:] = BEYOND_ASCII
    for characters, flag in (
        (string.ascii_lowercase, LOWER),
        (string.ascii_uppercase, UPPER),
        (string.digits, DIGIT),
        (".,;:?'\"()-", PUNCTUATION),
        ("!", EXCLAMATION),
        (" ", 0),
    ):
        classes[list(characters.encode())] = flag
    return classes


_CLASSES = _character_classes()


class TextProfile:
    """Word statistics for a batch of texts, used by labellers and features. Each property has one value per word."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        encoded = self.words.array().dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = Words(
            *to_byte_buffer(encoded.dictionary), np.array([0, len(encoded.dictionary)])
        )

    @cached_property
    def classes(self) -> np.ndarray:
        """Bitmask of the character classes present in each word."""
        return np.bitwise_or.reduceat(
            _CLASSES[self.vocabulary.data], self.vocabulary.offsets[:-1]
        )[self.codes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.words.offsets) - 1

    @cached_property
    def gaps(self) -> np.ndarray:
        """Distance in words to each word's previous occurrence in the same text, or 0 if there is none."""
        keys = np.sort(self.codes.astype(np.int64) << 32 | np.arange(len(self.codes)))
        positions = keys & 0xFFFF_FFFF
        gaps = np.zeros(len(keys), np.int64)
        gaps[positions[1:]] = np.diff(keys)
        positions_in_text = np.arange(len(keys)) - np.repeat(
            self.words.bounds[:-1], self.words.counts
        )
        return np.where(gaps <= positions_in_text, gaps, 0)

    def is_among(self, words: Sequence[str]) -> np.ndarray:
        value_set = pa.array([f"{word} " for word in words], pa.large_binary())
        return pc.is_in(self.vocabulary.array(), value_set).to_numpy(
            zero_copy_only=False
        )[self.codes]

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text, returning 0 for texts with no words."""
        return self.words.sum_by_text(values) / np.maximum(self.words.counts, 1)


@dataclass(frozen=True)
class Labeller:
    """Labelling function that votes based on the fraction of a text's words matched by ``marks``.

    ``good`` and ``junk`` are the inclusive thresholds for the two labels, and either may be the larger. The labeller
    abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    marks: Callable[[TextProfile], np.ndarray]
    good: float
    junk: float
    min_words: int = 1

    def vote(self, profile: TextProfile) -> np.ndarray:
        junk_score = (profile.mean(self.marks(profile)) - self.good) / (
            self.junk - self.good
        )
        too_short = profile.words.counts < self.min_words
        return np.select(
            [too_short, junk_score >= 1, junk_score <= 0],
            [ABSTAIN, JUNK, GOOD],
            ABSTAIN,
        ).astype(np.uint8)


# Inspired by the filters of Raffel et al. (2020) and Rae et al. (2021). Each type of junk triggers several labellers.
LABELLERS = (
    Labeller("symbols", lambda p: p.classes & SYMBOL > 0, good=0.05, junk=0.25),
    Labeller(
        "letterless words",
        lambda p: p.classes & LETTER == 0,
        good=0.05,
        junk=0.3,
        min_words=3,
    ),
    Labeller(
        "capitals",
        lambda p: p.classes & (LOWER | UPPER) == UPPER,
        good=0.1,
        junk=0.4,
        min_words=3,
    ),
    Labeller(
        "exclamations",
        lambda p: p.classes & EXCLAMATION > 0,
        good=0.02,
        junk=0.3,
        min_words=4,
    ),
    Labeller(
        "plain words",
        lambda p: (p.classes & LETTER > 0)
        & (p.classes & (UPPER | DIGIT | EXCLAMATION | SYMBOL) == 0),
        good=0.7,
        junk=0.55,
        min_words=15,
    ),
    Labeller(
        "varied stop words",
        lambda p: p.is_among(STOP_WORDS) & (p.gaps != 1),
        good=0.1,
        junk=0.03,
        min_words=15,
    ),
    Labeller("stutter", lambda p: p.gaps == 1, good=0.08, junk=0.3, min_words=5),
    Labeller(
        "close repeats",
        lambda p: (p.gaps > 0) & (p.gaps <= 4),
        good=0.2,
        junk=0.35,
        min_words=8,
    ),
    Labeller(
        "fresh words",
        lambda p: (p.gaps == 0) | (p.gaps > 50),
        good=0.65,
        junk=0.5,
        min_words=10,
    ),
)


def apply_labellers(profile: TextProfile, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.stack([labeller.vote(profile) for labeller in labellers], axis=1)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene (1979) model: votes are independent given a text's class, and abstentions carry no information."""

    good_share: float
    right_on_junk: np.ndarray
    right_on_good: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 500
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over the distinct vote patterns and their text counts.

        Texts with at least two junk votes are initialised as junk. Each labeller is smoothed with pseudo-counts of
        mostly correct votes, so the classes keep their meaning even if one is absent from the corpus.
        """
        p_good = ((votes == JUNK).sum(axis=1) < 2).astype(float)
        for _ in range(iterations):
            n_junk = (1 - p_good) * counts
            n_good = p_good * counts
            model = cls(
                (n_good.sum() + 2) / (counts.sum() + 3),
                (n_junk @ (votes == JUNK) + 1.5) / (n_junk @ (votes != ABSTAIN) + 2),
                (n_good @ (votes == GOOD) + 1.5) / (n_good @ (votes != ABSTAIN) + 2),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        good_evidence = (votes == GOOD) @ np.log(
            self.right_on_good / (1 - self.right_on_junk)
        )
        junk_evidence = (votes == JUNK) @ np.log(
            self.right_on_junk / (1 - self.right_on_good)
        )
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + good_evidence
            - junk_evidence
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated fraction of each labeller's votes that are correct."""
        return (
            self.good_share * self.right_on_good
            + (1 - self.good_share) * self.right_on_junk
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))
