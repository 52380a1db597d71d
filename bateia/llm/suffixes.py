"""Sparse suffix array representation of a corpus, and duplicate detection within a single bucket.

A *window* is the first `length` bytes of a suffix. Its *anchor* is its minimizer (Roberts et al., 2004): the
substring of a fixed, shorter size with the smallest hash. Equal windows therefore have equal anchors. Adjacent
windows usually share an anchor and are shuffled as one *run*: the suffix starting at the anchor, plus the preceding
bytes those windows need. Runs cover every window with about 16 times fewer records than there are suffixes.

Suffixes are sorted by anchor, then window, then document id.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bateia.llm.multikey import WORD_BYTES, multikey_quicksort
from bateia.llm.tasks import expand_indices, lengths, start_offsets

# A document chunk: (document id, version, start offset, bytes).
type Piece = tuple[int, int, int, bytes]

SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("version", "<i4"), ("start", "<i8"), ("end", "<i8")]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
_SIGN_BIT = np.uint64(2**63)


@dataclass(frozen=True)
class Suffixes:
    """Builds, partitions and compares runs of `length`-byte windows."""

    length: int

    def __post_init__(self):
        if not WORD_BYTES <= self.length <= 250:
            raise ValueError(
                f"The length of a repeat must be from {WORD_BYTES} to 250 bytes"
            )

    @property
    def anchor_size(self) -> int:
        return max(WORD_BYTES, 2 * self.length // 5)

    @property
    def lead(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.length - self.anchor_size

    @property
    def key_type(self) -> str:
        return f"S{self.anchor_size + self.length + WORD_BYTES}"

    @cached_property
    def run_type(self) -> np.dtype:
        """Structured dtype of a run.

        Its windows start at offsets `first` to `last` in `context`, which starts at `origin` in the document.
        In periodic text, `echo` is the number of additional bytes covered by consecutive repeats of the run.
        """
        location_fields = [
            ("id", "<i8"),
            ("version", "<i4"),
            ("origin", "<i4"),
            ("echo", "<i4"),
        ]
        return np.dtype(
            [
                ("context", "u1", (self.lead + self.length,)),
                *location_fields,
                ("first", "u1"),
                ("last", "u1"),
            ]
        )

    def runs(self, chunks: list[Piece]) -> np.ndarray:
        """Build runs covering every window in `chunks`. Each chunk must be at least one window long."""
        ids, versions, offsets, texts = zip(*chunks)
        sizes = lengths(texts)
        chunk_starts = start_offsets(sizes) + self.lead
        data = np.frombuffer(
            b"".join([bytes(self.lead), *texts, bytes(self.length)]), np.uint8
        )
        anchors = self._anchors(data)
        chunk_stops = chunk_starts + sizes - self.length + 1
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_boundary[chunk_starts] = is_boundary[chunk_stops] = True
        boundaries = (
            np.flatnonzero(is_boundary[chunk_starts[0] : chunk_stops[-1] + 1])
            + chunk_starts[0]
        )
        chunk_idx = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < chunk_stops[chunk_idx]
        chunk_idx = chunk_idx[in_bounds]
        start = boundaries[:-1][in_bounds]
        stop = boundaries[1:][in_bounds]

        origin = anchors[start].astype(np.int64) - self.lead
        runs = np.zeros(len(start), self.run_type)
        runs["id"], runs["version"] = (
            np.array(ids)[chunk_idx],
            np.array(versions)[chunk_idx],
        )
        runs["origin"] = origin + (np.array(offsets) - chunk_starts)[chunk_idx]
        runs["first"], runs["last"] = start - origin, stop - 1 - origin
        context = sliding_window_view(data, self.lead + self.length)[origin]
        runs["context"] = (
            context & self._from_first[runs["first"]] & self._up_to_last[runs["last"]]
        )
        return _collapse_repeated_runs(runs, chunk_idx)

    def keys(self, runs: np.ndarray) -> np.ndarray:
        """Return the sort key of each run's first window, as bytes that sort identically in NumPy and Spark."""
        windows = sliding_window_view(runs["context"], self.length, axis=1)[
            np.arange(len(runs)), runs["first"]
        ]
        ids = (
            (runs["id"].astype(np.uint64) ^ _SIGN_BIT)
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, WORD_BYTES)
        )
        return (
            np.hstack([self._anchor_bytes(runs), windows, ids])
            .view(self.key_type)
            .ravel()
        )

    def run_of(self, key: bytes) -> np.ndarray:
        """Decode a sort key into a single-window run."""
        return self.runs(
            [
                (
                    int.from_bytes(key[-WORD_BYTES:]) - 2**63,
                    0,
                    0,
                    key[self.anchor_size : -WORD_BYTES],
                )
            ]
        )

    def deal(
        self, runs: np.ndarray, splitters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Range-partition runs, returning (runs, bucket ids). Bucket b holds keys in (splitter b - 1, splitter b].

        A run is assigned by its anchor unless a splitter has the same anchor, in which case each window is assigned
        separately. This avoids skew by spreading a very common passage over as many buckets as it needs.
        """
        if not len(splitters):
            return runs, np.zeros(len(runs), np.int64)
        anchor_type = f"S{self.anchor_size}"
        anchors = (
            np.ascontiguousarray(self._anchor_bytes(runs)).view(anchor_type).ravel()
        )
        bounds = splitters.astype(anchor_type)
        buckets = np.searchsorted(bounds, anchors)
        on_boundary = bounds[np.minimum(buckets, len(bounds) - 1)] == anchors
        boundary_runs = runs[on_boundary]
        run_idx, window_offsets = _expand_windows(boundary_runs)
        window_runs = boundary_runs[run_idx]
        window_runs["first"] = window_runs["last"] = window_offsets
        window_runs["context"] &= (
            self._from_first[window_offsets] & self._up_to_last[window_offsets]
        )
        window_buckets = np.searchsorted(splitters, self.keys(window_runs))
        return np.concatenate([runs[~on_boundary], window_runs]), np.concatenate(
            [buckets[~on_boundary], window_buckets]
        )

    def repeats(self, runs: np.ndarray) -> np.ndarray:
        """Return the spans covered by windows that also occur in `runs` with a smaller document id.

        Sorts by anchor, then whole run, then window, pruning candidates that can no longer match another document.
        """
        data, ids = runs.view(np.uint8), runs["id"].copy()
        row_offsets = np.arange(len(runs)) * runs.itemsize
        anchor_ranks = multikey_quicksort(
            data, row_offsets + self.lead, self.anchor_size
        )
        candidates = np.flatnonzero(_occurs_in_multiple_documents(anchor_ranks, ids))

        duplicate_spans, remaining = self.settle_copies(
            runs, candidates, anchor_ranks[candidates]
        )
        remaining = remaining[
            _occurs_in_multiple_documents(anchor_ranks[remaining], ids[remaining])
        ]

        run_idx, window_offsets = _expand_windows(runs[remaining])
        run_idx, groups = (
            remaining[run_idx],
            _dense_rank(anchor_ranks[remaining])[run_idx] * (self.lead + 1)
            + window_offsets,
        )
        is_duplicate = _has_match_with_smaller_id(
            multikey_quicksort(
                data, row_offsets[run_idx] + window_offsets, self.length, groups
            ),
            ids[run_idx],
        )
        run_idx = run_idx[is_duplicate]
        window_offsets = window_offsets[is_duplicate]
        return np.concatenate(
            [
                duplicate_spans,
                self._spans(runs, run_idx, window_offsets, window_offsets),
            ]
        )

    def settle_copies(
        self, runs: np.ndarray, candidates: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of `candidates` identical to a run with a smaller id, and the indices of the rest."""
        subgroups = _dense_rank(
            (groups * 256 + runs["first"][candidates]) * 256 + runs["last"][candidates]
        )
        ranks = multikey_quicksort(
            runs.view(np.uint8),
            candidates * runs.itemsize,
            self.lead + self.length,
            subgroups,
        )
        is_duplicate = _has_match_with_smaller_id(ranks, runs["id"][candidates])
        duplicates = candidates[is_duplicate]
        return (
            self._spans(
                runs, duplicates, runs["first"][duplicates], runs["last"][duplicates]
            ),
            candidates[~is_duplicate],
        )

    def _spans(
        self, runs: np.ndarray, run_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the spans of windows `first` to `last` per selected run, merging consecutive ones where possible."""
        ids = runs["id"][run_idx]
        versions = runs["version"][run_idx]
        origin = runs["origin"][run_idx].astype(np.int64)
        start = origin + first
        end = origin + last + self.length + runs["echo"][run_idx]
        is_new_span = np.ones(len(run_idx), bool)
        is_new_span[1:] = (
            (ids[1:] != ids[:-1])
            | (versions[1:] != versions[:-1])
            | (start[1:] > end[:-1])
            | (start[1:] < start[:-1])
        )
        first_idx = np.flatnonzero(is_new_span)
        return np.rec.fromarrays(
            [
                ids[first_idx],
                versions[first_idx],
                start[first_idx],
                np.maximum.reduceat(end, first_idx),
            ],
            SPAN_DTYPE,
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor position for each window in `data`, breaking ties by leftmost position."""
        words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,)).copy()
        count = len(data) - self.anchor_size + 1
        hashes = np.full(count, _HASH_MULTIPLIER)
        for offset in (
            *range(0, self.anchor_size - WORD_BYTES, WORD_BYTES),
            self.anchor_size - WORD_BYTES,
        ):
            hashes ^= words[offset : offset + count]
            hashes *= _HASH_MULTIPLIER
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(count, dtype=np.uint64)
        width = 1
        while width <= self.lead:
            step = min(width, self.lead + 1 - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes.astype(np.uint32)

    def _anchor_bytes(self, runs: np.ndarray) -> np.ndarray:
        return runs["context"][:, self.lead : self.lead + self.anchor_size]

    @cached_property
    def _from_first(self) -> np.ndarray:
        """Masks that zero the bytes before a run's first window, so that equal runs have identical contexts."""
        return (
            np.arange(self.lead + self.length) >= np.arange(self.lead + 1)[:, None]
        ) * np.uint8(255)

    @cached_property
    def _up_to_last(self) -> np.ndarray:
        return (
            np.arange(self.lead + self.length)
            < np.arange(self.lead + 1)[:, None] + self.length
        ) * np.uint8(255)


def _collapse_repeated_runs(runs: np.ndarray, chunk_idx: np.ndarray) -> np.ndarray:
    """Collapse consecutive identical runs. Otherwise 1 MB of one repeated character would produce a million runs.

    Their matching windows are less than one window length apart, so together they cover a contiguous span.
    """
    first, last = runs["first"], runs["last"]
    candidates = np.flatnonzero(
        (chunk_idx[1:] == chunk_idx[:-1])
        & (first[1:] == first[:-1])
        & (last[1:] == last[:-1])
    )
    duplicates = (
        candidates[
            (runs["context"][candidates] == runs["context"][candidates + 1]).all(axis=1)
        ]
        + 1
    )
    if not len(duplicates):
        return runs
    first_idx = np.delete(np.arange(len(runs)), duplicates)
    collapsed = runs.take(first_idx)
    collapsed["echo"] = (
        runs["origin"][np.append(first_idx[1:], len(runs)) - 1] - collapsed["origin"]
    )
    return collapsed


def _expand_windows(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and context offset of every window in `runs`."""
    run_idx, window_idx = expand_indices(
        runs["last"].astype(np.int64) - runs["first"] + 1
    )
    return run_idx, window_idx + runs["first"][run_idx]


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _has_match_with_smaller_id(ranks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, ranks, ids)
    return ids > min_ids[ranks]


def _occurs_in_multiple_documents(ranks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    in_multiple_docs = np.zeros(ranks.max(initial=0) + 1, bool)
    in_multiple_docs[ranks[_has_match_with_smaller_id(ranks, ids)]] = True
    return in_multiple_docs[ranks]
