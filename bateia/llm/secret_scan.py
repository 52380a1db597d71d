"""Detect credentials in text using known patterns and statistical randomness tests.

Candidates are tokens in a key alphabet that are not plain words or numbers, plus their separator-delimited subtokens.
Each is scored with the tests in the `randomness` module. A fixed significance level would misclassify a fixed
fraction of the corpus, and the power of the tests grows with token length. The Benjamini-Hochberg procedure is
therefore applied across the whole corpus, stratified by encoding and length class, in two stages:

1. The randomness p-values identify non-random tokens, which are excluded. `miss_rate` bounds the keys missed.
2. Among the remaining tokens, the `ordinary_tokens` p-values identify those that are not ordinary. These are
   reported, and `false_discovery_rate` bounds the fraction of false positives among them. Corpus words in the same
   length class also count as tests, so shorter tokens need more evidence. No length is excluded up front.

The corpus is scanned three times and never shuffled. Only bounded-size histograms are collected to the driver.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.llm.ordinary_tokens import OrdinaryTokens, length_class
from bateia.llm.randomness import infer_encoding, randomness_p_value
from bateia.llm.tasks import map_texts

RULE_KINDS = ("assign", "access", "hex")
RANDOM = "random"
MIN_ASSIGNED_CHARS = 12

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+")
_SUBTOKEN_PATTERNS = [
    re.compile(pattern) for pattern in (r".+", r"[^+/]+", r"[^_-]+", r"[^+/_-]+")
]
_SIGN, _SMALL, _CAPITAL, _DIGIT = 1, 2, 4, 8
_KINDS = {
    _SIGN: "+/_-",
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
}
_BYTE_TO_KIND = bytes(
    sum(kind for kind, members in _KINDS.items() if chr(byte) in members)
    for byte in range(256)
)
# Pseudocount of ordinary tokens added to each length class, so the correction applies even to a one-line corpus.
_PRIOR_TESTS = 1_000
_STEPS_PER_DECADE = 20
_MAX_STEP = 20 * _STEPS_PER_DECADE
_TESTS_SCHEMA = "array<struct<encoding: string, size: int, not_random: int, not_ordinary: int, token: string>>"
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

type Stratum = tuple[str, int]


class Tested(NamedTuple):
    """A scored token with its quantised randomness p-value and the `evidence` that it is not ordinary."""

    start: int
    end: int
    stratum: Stratum
    not_random: int
    evidence: float

    @property
    def not_ordinary(self) -> int:
        return _quantise_p_value(2.0 ** -max(0, int(self.evidence)))


class Cutoffs(NamedTuple):
    """The minimum quantised p-value steps at which a token is classified as not random and as not ordinary."""

    not_random: int = 0
    not_ordinary: int = 0

    def reports(self, token: Tested) -> bool:
        return (
            token.not_random < self.not_random
            and token.not_ordinary >= self.not_ordinary
        )


def find_secrets(
    docs: DataFrame, *, false_discovery_rate: float = 0.05, miss_rate: float = 0.01
) -> DataFrame:
    """Add a `secrets` column of (`kind`, `start`, `end`) spans with code point offsets, sorted by start.

    The kinds are `assign` (a value assigned to a name such as password), `access` (an access key ID), `hex`, and
    `random` (a token flagged by the statistical tests and not contained in another span). Null and empty texts have
    no spans. No ID column is read, so duplicate rows and null IDs need no special handling. Other columns pass
    through unchanged, and an empty input returns no rows.
    """
    ordinary = OrdinaryTokens.of(docs)
    cutoffs = find_cutoffs(docs, ordinary, false_discovery_rate, miss_rate)
    return docs.withColumn(
        "secrets",
        map_texts(docs.sparkSession, partial(_scan, ordinary, cutoffs), _SPANS_SCHEMA),
    )


def find_cutoffs(
    docs: DataFrame,
    ordinary: OrdinaryTokens,
    false_discovery_rate: float,
    miss_rate: float,
) -> dict[Stratum, Cutoffs]:
    """Compute the cutoffs for each encoding and length class. Each distinct token counts as one test."""
    scores_df = docs.select(
        F.inline(
            map_texts(
                docs.sparkSession,
                partial(_score_candidates_batch, ordinary),
                _TESTS_SCHEMA,
            )
        )
    )
    scores_df = scores_df.withColumn("token", F.xxhash64("token")).distinct()
    buckets_by_stratum = defaultdict(list)
    for encoding, size, *bucket in (
        scores_df.groupBy("encoding", "size", "not_random", "not_ordinary")
        .count()
        .collect()
    ):
        buckets_by_stratum[encoding, size].append(bucket)
    cutoffs = {}
    for (encoding, size), buckets in buckets_by_stratum.items():
        randomness_hist = Counter()
        ordinary_hist = Counter({0: _PRIOR_TESTS + ordinary.words[size]})
        for not_random, _, count in buckets:
            randomness_hist[not_random] += count
        not_random_cutoff = benjamini_hochberg(randomness_hist, miss_rate)
        for not_random, not_ordinary, count in buckets:
            ordinary_hist[
                not_ordinary if not_random < not_random_cutoff else 0
            ] += count
        cutoffs[encoding, size] = Cutoffs(
            not_random_cutoff, benjamini_hochberg(ordinary_hist, false_discovery_rate)
        )
    return cutoffs


def benjamini_hochberg(histogram: dict[int, int], alpha: float) -> int:
    """Return the step of the largest p-value with p <= alpha * rank / num_tests, or `_MAX_STEP + 1` if none."""
    num_tests = rank = sum(histogram.values())
    for step in sorted(histogram):
        if 10 ** (-step / _STEPS_PER_DECADE) <= alpha * rank / num_tests:
            return step
        rank -= histogram[step]
    return _MAX_STEP + 1


def find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the leftmost non-overlapping matches of each known credential pattern."""
    assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    matches_by_rule = [
        (m for m in assignments if len(m[2]) >= MIN_ASSIGNED_CHARS),
        _ACCESS_KEY.finditer(text),
        _HEX.finditer(text),
    ]
    return [
        (kind, *match.span())
        for kind, matches in zip(RULE_KINDS, matches_by_rule)
        for match in matches
    ]


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of tokens and subtokens that contain a letter-digit boundary or a mid-word case change."""
    kind_bytes = text.encode("ascii", "replace").translate(_BYTE_TO_KIND)
    kinds = np.frombuffer(b"\0" + kind_bytes + b"\0", np.uint8)
    prev_kind = kinds[:-2]
    curr_kind = kinds[1:-1]
    next_kind = kinds[2:]
    changes_case = (curr_kind == _CAPITAL) & (
        (prev_kind == _SMALL) | (prev_kind == _CAPITAL) & (next_kind == _SMALL)
    )
    transition_mask, end = (
        changes_case | ((prev_kind | curr_kind) > _DIGIT + _SIGN)
    ).tobytes(), 0
    while (pos := transition_mask.find(1, end)) >= 0:
        start, end = _TOKEN.match(text, kind_bytes.rfind(0, 0, pos) + 1).span()
        spans = {
            match.span()
            for pattern in _SUBTOKEN_PATTERNS
            for match in pattern.finditer(text, start, end)
        }
        yield from (span for span in spans if transition_mask.find(1, *span) >= 0)


def _quantise_p_value(p_value: float) -> int:
    """Round a p-value up to 10 ** (-step / 20) and return the step, capped at `_MAX_STEP`."""
    return min(int(-_STEPS_PER_DECADE * math.log10(max(p_value, 1e-300))), _MAX_STEP)


def _score_candidates(ordinary: OrdinaryTokens, text: str) -> Iterator[Tested]:
    for start, end in find_candidate_spans(text):
        if encoding := infer_encoding(token := text[start:end]):
            stratum = encoding, int(length_class(len(token)))
            yield Tested(
                start,
                end,
                stratum,
                _quantise_p_value(randomness_p_value(token, encoding)),
                ordinary.evidence(token, encoding),
            )


def _score_candidates_batch(
    ordinary: OrdinaryTokens, texts: list[str]
) -> list[list[tuple]]:
    return [
        [
            (*t.stratum, t.not_random, t.not_ordinary, text[t.start : t.end])
            for t in _score_candidates(ordinary, text)
        ]
        for text in texts
    ]


def _scan(
    ordinary: OrdinaryTokens, cutoffs: dict[Stratum, Cutoffs], texts: list[str]
) -> list[list[tuple]]:
    return [
        _spans(
            text,
            [
                t
                for t in _score_candidates(ordinary, text)
                if cutoffs.get(t.stratum, Cutoffs()).reports(t)
            ],
        )
        for text in texts
    ]


def _spans(text: str, flagged_tokens: list[Tested]) -> list[tuple[str, int, int]]:
    random_spans = []
    covered_mask = bytearray(len(text) if flagged_tokens else 0)
    # Resolve overlapping tokens and subtokens by highest evidence plus length, since a partial key is less useful.
    for token in sorted(
        flagged_tokens,
        key=lambda token: (token.start - token.end - token.evidence, token.start),
    ):
        if covered_mask.find(1, token.start, token.end) < 0:
            covered_mask[token.start : token.end] = b"\1" * (token.end - token.start)
            random_spans.append((RANDOM, token.start, token.end))
    spans, max_end = [], 0
    # The sort is stable, so spans with the same start offset stay ordered by kind.
    for kind, start, end in sorted(
        find_rule_spans(text) + random_spans, key=lambda span: span[1]
    ):
        if kind != RANDOM or end > max_end:
            spans.append((kind, start, end))
        max_end = max(max_end, end)
    return spans
