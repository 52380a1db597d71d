"""Background model of ordinary (non-secret) tokens: words, code identifiers, paths, dates and version numbers.

An ordinary token is modelled as a sequence of words and numbers, with letters following the corpus bigram
frequencies. This assigns every string a probability, and hence a likelihood ratio of random to ordinary. For ordinary
tokens the ratio has a mean of at most 1, so by Markov's inequality its inverse is a p-value for the null hypothesis
that the token is ordinary.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bateia.llm.frames import text_or_empty
from bateia.llm.randomness import ENCODINGS
from bateia.llm.tasks import iter_blocks, ship_library

LENGTH_CLASSES = 25
_NUM_LETTERS = len(string.ascii_lowercase)
_NUM_BIGRAMS = (_NUM_LETTERS + 1) ** 2
_BYTE_TO_LETTER_INDEX = bytes(
    string.ascii_lowercase.find(chr(byte).lower()) + 1 for byte in range(256)
)
# Next-character probabilities per state in identifiers and paths: (lowercase, uppercase, digit, symbol).
_TRANSITION_PROBABILITIES = {
    "sign": (0.55, 0.25, 0.15, 0.05),
    "small": (0.80, 0.09, 0.03, 0.08),
    "capital": (0.66, 0.27, 0.03, 0.04),
    "capitals": (0.10, 0.75, 0.05, 0.10),
    "digit": (0.07, 0.08, 0.65, 0.20),
}
# Uniform smoothing weight, to allow for abbreviations and other languages.
_ANY_LETTER = 0.15


def length_class(length: int | np.ndarray) -> np.ndarray:
    """Bucket lengths on a log scale, with two classes per power of two."""
    return np.minimum(2 * np.log2(length), LENGTH_CLASSES - 1).astype(np.int64)


@dataclass(frozen=True)
class OrdinaryTokens:
    """Word-initial and bigram letter probabilities (`next_letter`), and word counts per length class (`words`)."""

    next_letter: list[list[float]]
    words: list[int]

    @classmethod
    def of(cls, docs: DataFrame) -> "OrdinaryTokens":
        """Fit the model on the full corpus. Each task emits one fixed-size table of counts."""
        ship_library(docs.sparkSession)
        partial_counts = docs.select(text_or_empty().cast("binary")).mapInArrow(
            _count_letters_in_partition, "cell long, count long"
        )
        counts = np.zeros(_NUM_BIGRAMS + LENGTH_CLASSES, np.int64)
        for cell, count in partial_counts.groupBy("cell").sum("count").collect():
            counts[cell] = count
        return cls.from_counts(counts)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "OrdinaryTokens":
        bigrams = counts[:_NUM_BIGRAMS].reshape(_NUM_LETTERS + 1, -1)[:, 1:] + 1
        probs = (1 - _ANY_LETTER) * bigrams / bigrams.sum(
            axis=1, keepdims=True
        ) + _ANY_LETTER / _NUM_LETTERS
        return cls(probs.tolist(), counts[_NUM_BIGRAMS:].tolist())

    def evidence(self, token: str, encoding: str) -> float:
        """Return the log-likelihood ratio, in bits, of `token` being a random `encoding` string versus ordinary."""
        bits = -len(token) * math.log2(len(ENCODINGS[encoding]))
        state = "sign"
        prev_letter = 0
        for character in token:
            p_lower, p_upper, p_digit, p_symbol = _TRANSITION_PROBABILITIES[state]
            letter = _BYTE_TO_LETTER_INDEX[ord(character)]
            if character.islower():
                prob = p_lower * self.next_letter[prev_letter][letter - 1]
                state = "small"
            elif letter and state.startswith("capital"):
                prob = (
                    p_upper
                    * (self.next_letter[prev_letter][letter - 1] + 1 / _NUM_LETTERS)
                    / 2
                )
                state = "capitals"
            elif letter:
                prob = p_upper * self.next_letter[0][letter - 1]
                state = "capital"
            else:
                prob, state = (
                    (p_digit / 10, "digit")
                    if character.isdigit()
                    else (p_symbol / 4, "sign")
                )
            bits, prev_letter = bits - math.log2(prob), letter
        return bits


def count_letters(text: bytes) -> np.ndarray:
    """Return letter bigram counts (non-letters have index 0), followed by the word counts per length class."""
    letters = np.frombuffer(
        b"\0" + text.translate(_BYTE_TO_LETTER_INDEX) + b"\0", np.uint8
    )
    boundaries = np.flatnonzero(np.diff(letters > 0))
    by_length = np.bincount(boundaries[1::2] - boundaries[0::2])[1:]
    word_counts = np.bincount(
        length_class(np.arange(len(by_length)) + 1), by_length, LENGTH_CLASSES
    ).astype(np.int64)
    return np.r_[
        np.bincount(
            letters[:-1] * np.uint16(_NUM_LETTERS + 1) + letters[1:],
            minlength=_NUM_BIGRAMS,
        ),
        word_counts,
    ]


def _count_letters_in_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = iter_blocks(text.as_py() for batch in batches for text in batch[0])
    counts = sum(
        (count_letters(b" ".join(block)) for block in blocks), count_letters(b"")
    )
    yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})
