"""Detect licence notices anywhere in a text using MinHash LSH retrieval and exact verification.

Texts and templates are split into three-word shingles. Each template is indexed in sections of at most 16 shingles:
if a text contains a fraction of the template, it contains at least that fraction of one section. A section of up
to 2^s shingles is compared with sliding windows of 2^(s+1) shingles that overlap by half, so one window covers the
whole section and their Jaccard similarity has a known lower bound. The number of bands is derived from that bound
and the requested collision probability. Each collision is then verified against the actual words, by checking the
containment of the whole template and the presence of all its required shingles. A licence name of one or two words
is a single shingle of that size.

The templates are broadcast, so the corpus is neither shuffled nor persisted.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from bateia.llm.license_notices import build_standard_notices
from bateia.llm.tasks import (
    SPACE,
    code_points,
    expand_indices,
    folded,
    lengths,
    map_texts,
    start_offsets,
)

SHINGLE_WORDS = 3
# Templates are broadcast, so their total size is capped. The full SPDX licence list is about 5 MB.
MAX_TEMPLATE_CHARS = 8_000_000
_TOP_LEVEL = 4
_HASH_MULTIPLIER = 2**_TOP_LEVEL
_FILTER_BITS = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SECTION_NUMBER = re.compile(r"\n[ \t\r]*+\n[ \t]*+[0-9][0-9.]*+(?<=\.)")
_NOTICES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, containment: double>>"
)


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    containment: float


class Match(NamedTuple):
    """A candidate notice with its score, `words`: the number of matched words minus the number of missing ones."""

    words: int
    notice: Notice


@dataclass(frozen=True)
class Words:
    """A tokenised text: its lowercased letters and digits, with the start and end offset of each word.

    A version such as 2.1 is one word, and a number after letters starts a new one, so GPLv3 is split into GPL v 3.
    A section number keeps its trailing full stop, so it is not mistaken for the version of a preceding name.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> "Words":
        codes = folded(text)
        digits = np.flatnonzero(codes - ord("0") < 10)
        gaps = digits[:-1][np.diff(digits) == 2] + 1
        codes[gaps[code_points(text)[gaps] == ord(".")]] = ord(".")
        codes[[heading.end() - 1 for heading in _SECTION_NUMBER.finditer(text)]] = ord(
            "."
        )
        number_starts = digits[(digits > 0) & (codes[digits - 1] >= ord("a"))]
        v_prefixes = (
            number_starts[
                (number_starts > 1)
                & (codes[number_starts - 1] == ord("v"))
                & (codes[number_starts - 2] != SPACE)
            ]
            - 1
        )
        boundaries = np.flatnonzero(
            np.diff(codes != SPACE, prepend=False, append=False)
        )
        splits = np.r_[number_starts, v_prefixes]
        return cls(
            codes,
            *(
                np.sort(np.r_[offsets, splits], kind="stable")
                for offsets in (boundaries[0::2], boundaries[1::2])
            ),
        )

    def shingles(self, size: int, first: int, stop: int) -> list[tuple[bytes, ...]]:
        """Return the exact (unhashed) shingles in the word range [`first`, `stop`)."""
        words = [
            self.codes[start:end].tobytes()
            for start, end in zip(self.starts[first:stop], self.ends[first:stop])
        ]
        return list(zip(*(words[offset:] for offset in range(size))))

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Return a 32-bit hash of each shingle of `size` words, in text order."""
        hashes = np.zeros(max(0, len(self.starts) - size + 1), np.uint64)
        for offset in range(size):
            hashes = _mix_hashes(hashes + self._hashes[offset : offset + len(hashes)])
        return (hashes >> 32).astype(np.uint32)

    @cached_property
    def _hashes(self) -> np.ndarray:
        chars = self.codes[self.codes != SPACE].astype(np.uint64)
        word_lengths = self.ends - self.starts
        word_offsets = start_offsets(word_lengths)
        chars += (np.arange(len(chars)) - np.repeat(word_offsets, word_lengths)).view(
            np.uint64
        ) << 21
        return np.add.reduceat(_mix_hashes(chars), word_offsets)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    containment: float = 0.8,
    collision_probability: float = 0.999,
    rows_per_band: int = 1,
) -> DataFrame:
    """Add a `licenses` column of notices (`license`, `start`, `end`, `containment`), sorted by start.

    Offsets are in code points. `templates` are (name, text) pairs and default to `build_standard_notices()`. A notice
    is a span, at most twice a template's length, that contains at least the `containment` fraction of its shingles,
    including all that overlap words in braces. Case and punctuation are ignored. When notices overlap, the one with
    the highest word score is kept, and a generic name such as GPL is dropped if the text also matches a more specific
    one such as GPL-3.0. A notice no longer than its template is retrieved with at least `collision_probability`.
    Raising `rows_per_band` leaves fewer candidates to verify but requires far more bands.

    Null and empty texts have no notices. No id column is read, so duplicate rows and null ids need no special
    handling. Other columns pass through, and an empty input returns no rows.
    """
    templates = build_standard_notices() if templates is None else templates
    if sum(len(template_text) for _, template_text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "The templates are too large to broadcast; scan for them in several calls"
        )
    index = TemplateIndex(templates, containment, collision_probability, rows_per_band)
    search = partial(_search, docs.sparkSession.sparkContext.broadcast(index))
    return docs.withColumn(
        "licenses", map_texts(docs.sparkSession, search, _NOTICES_SCHEMA)
    )


def compute_min_bands(similarity: float, rows_per_band: int, probability: float) -> int:
    """Return the minimum number of LSH bands for sets with Jaccard `similarity` to collide with `probability`."""
    return math.ceil(
        math.log(1 - probability) / math.log(1 - similarity**rows_per_band)
    )


class TemplateIndex:
    """Search index over licence templates, with one `ShingleIndex` per shingle size."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        containment: float,
        probability: float,
        rows_per_band: int,
    ):
        by_size = defaultdict(list)
        for name, template_text in templates:
            by_size[min(SHINGLE_WORDS, len(Words.of(template_text).starts))].append(
                (name, template_text)
            )
        if 0 in by_size:
            raise ValueError(f"A template of {by_size[0][0][0]} has no words")
        settings = containment, probability, rows_per_band
        self.indexes = [
            ShingleIndex(group, size, *settings) for size, group in by_size.items()
        ]

    def search(self, texts: list[str]) -> list[list[Notice]]:
        words = Words.of(" ".join(texts))
        text_starts = start_offsets(lengths(texts) + 1)
        matches_by_text: list[list[Match]] = [[] for _ in texts]
        for index in self.indexes:
            for text_id, match in index.search(words, text_starts):
                matches_by_text[text_id].append(match)
        return [_resolve_overlaps(matches) for matches in matches_by_text]


class ShingleIndex:
    """LSH index of the band keys of all template sections, grouped by the window size used to search for them."""

    def __init__(
        self,
        templates: list[tuple[str, str]],
        size: int,
        containment: float,
        probability: float,
        rows_per_band: int,
    ):
        self.size = size
        self.containment = containment
        self.names = [name for name, _ in templates]
        self.shingles, self.required = [], []
        sections, min_similarity = defaultdict(list), 0.5
        for template_id, (_, template_text) in enumerate(templates):
            words = Words.of(template_text)
            self.shingles.append(
                frozenset(words.shingles(self.size, 0, len(words.starts)))
            )
            required_spans = (
                np.searchsorted(words.starts, match.span())
                for match in re.finditer(r"\{[^{}]*\}", template_text)
            )
            required_shingles = (
                words.shingles(self.size, max(0, a - self.size + 1), b + self.size - 1)
                for a, b in required_spans
            )
            self.required.append(frozenset().union(*required_shingles))
            hashes = words.shingle_hashes(self.size)
            for section in np.array_split(
                hashes, math.ceil(len(hashes) / _HASH_MULTIPLIER)
            ):
                level, size = (len(section) - 1).bit_length(), len(set(section))
                sections[level].append((template_id, section))
                min_similarity = min(
                    min_similarity,
                    containment * size / (2 ** (level + 1) + (1 - containment) * size),
                )
        shape = (
            compute_min_bands(min_similarity, rows_per_band, probability),
            rows_per_band,
            2,
            1,
        )
        self.permutations = (
            np.random.default_rng(0).integers(2**32, size=shape, dtype=np.uint32) | 1
        )
        self.tables = {
            level: [self._table(group, band) for band in self.permutations]
            for level, group in sections.items()
        }

    def search(
        self, words: Words, text_starts: np.ndarray
    ) -> Iterator[tuple[int, Match]]:
        """Yield (text index, match) pairs for the texts concatenated in `words`."""
        word_offsets = np.searchsorted(words.starts, text_starts)
        n_words = np.diff(word_offsets, append=len(words.starts))
        # Align each text to a new top-level window, so its result does not depend on adjacent texts.
        n_shingles = np.maximum(n_words - self.size + 1, 0)
        n_slots = (-(-n_shingles // _HASH_MULTIPLIER) + 1) * _HASH_MULTIPLIER
        slot_offsets, (text_ids, positions) = start_offsets(n_slots), expand_indices(
            n_shingles
        )
        hashes = np.zeros(n_slots.sum(), np.uint32)
        hashes[slot_offsets[text_ids] + positions] = words.shingle_hashes(self.size)[
            word_offsets[text_ids] + positions
        ]

        candidates = defaultdict(set)
        for template_id, slot in self._collisions(hashes):
            text_id = np.searchsorted(slot_offsets, slot, "right") - 1
            candidates[text_id, template_id].add(int(slot - slot_offsets[text_id]))
        for (text_id, template_id), hits in candidates.items():
            for low, high in _find_candidate_regions(
                hits,
                2 * len(self.shingles[template_id]) + 2 * _HASH_MULTIPLIER,
                n_words[text_id],
            ):
                offset = word_offsets[text_id] + low
                shingles = words.shingles(
                    self.size, offset, word_offsets[text_id] + high
                )
                for n_matched, first, last in self._verify(template_id, shingles):
                    start = int(words.starts[offset + first] - text_starts[text_id])
                    end = int(
                        words.ends[offset + last + self.size - 1] - text_starts[text_id]
                    )
                    n_total = len(self.shingles[template_id])
                    notice = Notice(
                        self.names[template_id], start, end, n_matched / n_total
                    )
                    yield text_id, Match(
                        2 * n_matched - n_total + self.size - 1, notice
                    )

    def _collisions(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """Return (template id, window start) for every window that shares a band key with a template."""
        collisions = set()
        for band_id, band in enumerate(self.permutations):
            minhashes = _permute(hashes, band)
            for level in range(max(self.tables) + 1):
                if level in self.tables:
                    keys, table = (
                        _compute_band_keys(
                            np.minimum(minhashes[:, :-1], minhashes[:, 1:])
                        ),
                        self.tables[level][band_id],
                    )
                    windows = np.flatnonzero(
                        self._filters[level][band_id].take(keys.astype(np.uint16))
                    )
                    for window, key in zip(windows.tolist(), keys[windows].tolist()):
                        if key in table:
                            collisions.update(
                                (template_id, window << level)
                                for template_id in table[key]
                            )
                if level < max(self.tables):
                    minhashes = np.minimum(minhashes[:, 0::2], minhashes[:, 1::2])
        return collisions

    def _verify(
        self, template_id: int, shingles: list[tuple]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (matched shingle count, first position, last position) for each span that matches the template."""
        template_shingles = self.shingles[template_id]
        hits = [
            pos for pos, shingle in enumerate(shingles) if shingle in template_shingles
        ]
        window_counts, left = Counter(), 0
        for pos in hits:
            window_counts[shingles[pos]] += 1
            while (
                pos - hits[left] >= 2 * len(template_shingles)
                or window_counts[shingles[hits[left]]] > 1
            ):
                window_counts[evicted := shingles[hits[left]]] -= 1
                left += 1
                if not window_counts[evicted]:
                    del window_counts[evicted]
            if (
                len(window_counts) / len(template_shingles) >= self.containment
                and self.required[template_id] <= window_counts.keys()
            ):
                yield len(window_counts), hits[left], pos

    @staticmethod
    def _table(
        sections: list[tuple[int, np.ndarray]], band: np.ndarray
    ) -> dict[int, list[int]]:
        template_ids, hashes = zip(*sections)
        minhashes = np.minimum.reduceat(
            _permute(np.concatenate(hashes), band),
            start_offsets(lengths(hashes)),
            axis=1,
        )
        table = defaultdict(list)
        for template_id, key in zip(
            template_ids, _compute_band_keys(minhashes).tolist()
        ):
            table[key].append(template_id)
        return dict(table)

    @cached_property
    def _filters(self) -> dict[int, np.ndarray]:
        """Bitmap prefilters on the low bits of the keys, per level and band. These avoid nearly all table lookups."""
        filters = {
            level: np.zeros((len(tables), 2**_FILTER_BITS), bool)
            for level, tables in self.tables.items()
        }
        for level, tables in self.tables.items():
            for band_id, table in enumerate(tables):
                filters[level][
                    band_id, np.fromiter(table, np.uint32).astype(np.uint16)
                ] = True
        return filters


def _search(index: Broadcast, texts: list[str]) -> list[list[Notice]]:
    return index.value.search(texts)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    values ^= values >> 32
    return values * _MIX


def _permute(hashes: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Apply a band's 32-bit permutations to `hashes`, returning one row per permutation."""
    return (hashes ^ band[:, 0]) * band[:, 1]


def _compute_band_keys(minhashes: np.ndarray) -> np.ndarray:
    keys = minhashes[0]
    for row in minhashes[1:]:
        keys = keys * np.uint32(0x9E3779B1) + row
    return keys


def _find_candidate_regions(
    positions: set[int], radius: int, size: int
) -> list[list[int]]:
    """Return the word ranges within `radius` of `positions`, merging overlapping ranges."""
    regions: list[list[int]] = []
    for pos in sorted(positions):
        if not regions or pos - radius > regions[-1][1]:
            regions.append([max(0, pos - radius), 0])
        regions[-1][1] = min(size, pos + radius + SHINGLE_WORDS)
    return regions


def _resolve_overlaps(matches: list[Match]) -> list[Notice]:
    """Select non-overlapping notices, preferring the highest word score, then the shortest span, then the earliest.

    A generic licence name is dropped if a more specific name that extends it also matched.
    """

    def sort_key(match: Match) -> tuple:
        return (
            -match.words,
            match.notice.end - match.notice.start,
            match.notice.start,
            match.notice.license,
        )

    names = {notice.license for _, notice in matches}
    generic_names = {
        name for name in names if any(other.startswith(f"{name}-") for other in names)
    }
    matches = [match for match in matches if match.notice.license not in generic_names]
    selected = []
    covered = bytearray(max((notice.end for _, notice in matches), default=0))
    for _, notice in sorted(matches, key=sort_key):
        if 1 not in covered[notice.start : notice.end]:
            covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
            selected.append(notice)
    return sorted(selected, key=lambda notice: notice.start)
