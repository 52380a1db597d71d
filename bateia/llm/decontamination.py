"""Benchmark decontamination: detect exact and approximate matches of benchmark passages in documents.

Texts are lowercased, and each run of non-alphanumeric characters is collapsed to a single space. Passages are sliding
windows over a benchmark item, but the item's q-grams are indexed only once. By the q-gram lemma (Jokinen and Ukkonen,
1991), a passage of m characters that occurs with at most k edits shares at least m + 1 - q(k + 1) of its q-grams with
the text, and these lie on k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping bands of
diagonals, and only passages that reach this threshold in a band are verified by banded alignment. The filter has no
false negatives. Short passages use the largest q for which the threshold is still at least 1.

Every match is reported with an evidence score that indicates how unlikely it is to occur by chance. An answer such as
"The" appears in most documents, so a document is only contaminated if a match scores high enough.

Each task scans its documents against a broadcast benchmark index, so the corpus is neither shuffled nor materialized.
A benchmark too large for one broadcast is sharded, which costs one corpus scan per shard and a join of the results.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import (
    attach_findings,
    row_key,
    materialize,
    make_unique_column_name,
    text_or_empty,
)
from bateia.llm.tasks import (
    BLOCK_SIZE,
    SPACE,
    boundary_offsets,
    expand_indices,
    folded,
    iter_blocks,
    lengths,
    map_texts,
    start_offsets,
)

# Maximum benchmark characters per shard, which gives a broadcast of about 60 MB.
MAX_PART_CHARS = 2_000_000
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, edits: int, bits: double>>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 24
_HITS_PER_BATCH = 2_000_000
_PASSAGES_PER_BATCH = 20_000
_ROWS_PER_BATCH = 16
_CHUNK_CHARS = 2_000
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_UNSPACED_PATTERN = regex.compile(
    "|".join(rf"\p{{scx={script}}}" for script in _UNSPACED_SCRIPTS)
)
# Approximate entropy of natural text under a word-frequency model, for both alphabetic and ideographic scripts.
_BITS_PER_BYTE = 2
_MAX_REPEAT_PERIOD = 12


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A leak is a match of `passage` characters with at most `edit_rate` edits per character.

    A passage starts at every character of an item, and a shorter item is a single passage. Any sequence of `words`
    consecutive words shorter than that window is also a passage. Items too short to allow an edit are padded with a
    space on each side so that they match on word boundaries, except in scripts written without spaces. `q` is the
    maximum q-gram length.

    A match scoring b bits occurs by chance at about one in 2^b positions of unrelated text. Matches of at least
    `min_bits` count as contamination, which by default requires 18 letters, or 22 with one edit.
    """

    passage: int = 80
    edit_rate: float = 0.075
    q: int = 10
    words: int = 13
    min_bits: float = 36

    def __post_init__(self):
        if self.q < 1 or self.bound(np.array(self.passage), self.q) < 1:
            raise ValueError(
                "With these settings a leak need not share any q-gram; lower q or edit_rate"
            )

    def budget(self, sizes: np.ndarray) -> np.ndarray:
        return (sizes * self.edit_rate).astype(np.int64)

    def bound(self, sizes: np.ndarray, q: int) -> np.ndarray:
        return sizes + 1 - q * (self.budget(sizes) + 1)

    def q_for(self, sizes: np.ndarray) -> int:
        """Return the largest q, up to `self.q`, that guarantees a shared q-gram for matches of these passage sizes."""
        return int((sizes // (self.budget(sizes) + 1)).min(initial=self.q))

    def is_contaminated(self, leaks: Column | str = "leaks") -> Column:
        return F.exists(leaks, lambda leak: leak.bits >= self.min_bits)

    @property
    def band_step(self) -> int:
        """Stride between bands, in diagonals. Bands are two strides wide, so any valid alignment fits in one."""
        return int(self.passage * self.edit_rate) + 1


class ItemChunk(NamedTuple):
    """A benchmark item, or a chunk of a long one, with its passage offsets and sizes sorted by offset."""

    item_id: int | None
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `leaks` column with the `item_id`, span, `edits` and `bits` of each benchmark item found in a document.

    `start` and `end` are code point offsets enclosing the matched passages, accurate to within one band width.
    `edits` is the minimum edit distance over those passages and `bits` the maximum score (see `MatchConfig`).

    `benchmark` must have `item_id` and `text` columns, and rows that share an id are treated as one item. On either
    side, null texts and texts without alphanumeric characters never match. An empty benchmark produces no matches.
    Rows of `docs` are checked independently and keep their other columns. Empty `docs` returns no rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    chunks = (
        chunk
        for item in items.toLocalIterator()
        for chunk in _chunk_item(item.item_id, item.text, config)
    )
    shards = iter_blocks(chunks, MAX_PART_CHARS, lambda chunk: len(chunk.codes))
    first_shards = list(islice(shards, 2))
    indexes = (
        spark.sparkContext.broadcast(BenchmarkIndex(shard, config))
        for shard in chain(first_shards, shards)
    )
    if not first_shards:
        return docs.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    if len(first_shards) == 1:
        return docs.withColumn(
            "leaks",
            F.sort_array(
                map_texts(spark, partial(_search_index, next(indexes)), _LEAKS_SCHEMA)
            ),
        )

    shard_leaks = []
    for index in indexes:
        leaks = docs.select(
            row_key().alias("key"),
            map_texts(spark, partial(_search_index, index), _LEAKS_SCHEMA).alias(
                "leaks"
            ),
        )
        shard_leaks.append(materialize(leaks.select("key", F.inline("leaks"))))
        index.destroy()
    aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    ]
    item_leaks = (
        reduce(DataFrame.union, shard_leaks)
        .groupBy("key", "item_id")
        .agg(*aggs, F.max("bits").alias("bits"))
    )
    leaks_array = F.sort_array(
        F.collect_list(F.struct("item_id", "start", "end", "edits", "bits"))
    )
    return attach_findings(
        docs, item_leaks.groupBy("key").agg(leaks_array.alias("leaks")), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents in which `find_leaks` finds a match of at least `config.min_bits`, preserving the schema.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped. Empty `docs` returns no rows.
    """
    row_col = make_unique_column_name(docs, "row")
    docs_with_leaks = find_leaks(
        docs.select(F.struct("*").alias(row_col), "doc_id", "text"), benchmark, config
    )
    return docs_with_leaks.filter(~config.is_contaminated()).select(f"{row_col}.*")


def normalise(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of the space-padded texts and a mask of the input positions retained."""
    codes = folded("".join(f" {text} " for text in texts))
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    keep_mask[start_offsets(lengths(texts) + 2)] = True
    return codes[keep_mask], keep_mask


class BenchmarkIndex:
    """Search index for one benchmark shard, with a `PassageIndex` for each required q-gram length."""

    def __init__(self, chunks: list[ItemChunk], config: MatchConfig):
        chunks_by_q = defaultdict(list)
        for chunk in chunks:
            chunks_by_q[config.q_for(chunk.sizes)].append(chunk)
        self.indexes = [
            PassageIndex(group, config, q) for q, group in chunks_by_q.items()
        ]

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return (item_id, start, end, edits, bits) for the benchmark items found in each text."""
        codes, keep_mask = normalise(texts)
        text_starts = start_offsets(lengths(texts) + 2)
        sizes = np.add.reduceat(keep_mask, text_starts, dtype=np.int64)
        doc_starts = start_offsets(sizes)
        leaks = [defaultdict(list) for _ in texts]
        source_offsets = None
        matches = chain.from_iterable(
            index.find(codes, doc_starts, doc_starts + sizes) for index in self.indexes
        )
        for doc, item_id, left, right, edits, bits in matches:
            source_offsets = (
                np.flatnonzero(keep_mask) if source_offsets is None else source_offsets
            )
            first, last = (
                source_offsets[[left, right - 1]] - text_starts[doc]
            ).tolist()
            leaks[doc][item_id].append(
                (max(first - 1, 0), min(last, len(texts[doc])), int(edits), float(bits))
            )
        return [
            [(item_id, *_merged(spans)) for item_id, spans in doc_leaks.items()]
            for doc_leaks in leaks
        ]


class PassageIndex:
    """Index of benchmark q-grams, sorted by hash. Collisions add work but never cause false positives."""

    def __init__(self, chunks: list[ItemChunk], config: MatchConfig, q: int):
        self.matching, self.q = config, q
        self.item_ids, codes, starts, sizes = zip(*chunks)
        self.codes = np.concatenate(codes)
        self.begins = start_offsets(lengths(codes))
        self.starts = (
            np.concatenate(starts) + self.begins.repeat(lengths(starts))
        ).astype(np.int32)
        self.sizes = np.concatenate(sizes).astype(np.int32)
        cumulative_bits = boundary_offsets(
            np.concatenate([*map(_estimate_information_bits, codes)])
        )
        self.bits = (
            cumulative_bits[self.starts + self.sizes] - cumulative_bits[self.starts]
        ).astype(np.int32)
        # For each q-gram, find the lowest threshold among the passages that contain it.
        min_thresholds = np.full(len(self.codes), config.passage, np.int32)
        thresholds = config.bound(self.sizes, q).astype(np.int32)
        for i in range(config.passage - q + 1):
            has_qgram = self.sizes >= i + q
            np.minimum.at(
                min_thresholds, self.starts[has_qgram] + i, thresholds[has_qgram]
            )
        chunk, offset = expand_indices(lengths(codes) - q + 1)
        positions = self.begins[chunk] + offset
        hashes = _hash_qgrams(self.codes, q)[positions]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.needs = min_thresholds[positions[order]]
        self.piece = chunk[order].astype(np.int32)
        self.offset = offset[order].astype(np.int32)

    def find(
        self, codes: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (document index, item_id, start, end, edits, bits) for spans of `codes` that match item passages."""
        for start in range(0, len(codes), BLOCK_SIZE):
            for doc, chunk, passage, left in self._candidates(
                codes, doc_starts, start, start + BLOCK_SIZE
            ):
                doc_start = doc_starts[doc]
                doc_end = doc_ends[doc]
                sizes = self.sizes[passage]
                edits = self._align(codes, passage, left, doc_start, doc_end)
                right = np.minimum(left + sizes + 2 * self.matching.band_step, doc_end)
                matches = np.array(
                    [doc, chunk, np.maximum(left, doc_start), right, edits, passage]
                )
                matches = matches[:, edits <= self.matching.budget(sizes)]
                doc, chunk, left, right, edits, passage = matches[
                    :, np.lexsort(matches[:2])
                ]
                # Penalize edits: each can be one of three types at any position, making a chance match more likely.
                bits = self.bits[passage] - edits * np.log2(3 * self.sizes[passage])
                group_starts = np.flatnonzero(
                    np.diff(doc, prepend=-1) | np.diff(chunk, prepend=-1)
                )
                yield from zip(
                    doc[group_starts],
                    [self.item_ids[i] for i in chunk[group_starts]],
                    np.minimum.reduceat(left, group_starts),
                    np.maximum.reduceat(right, group_starts),
                    np.minimum.reduceat(edits, group_starts),
                    np.maximum.reduceat(bits, group_starts),
                )

    def _candidates(
        self, codes: np.ndarray, doc_starts: np.ndarray, start: int, stop: int
    ) -> Iterator[np.ndarray]:
        """Yield (document, chunk, passage, position) arrays that pass the q-gram filter from `start` to `stop`."""
        step = self.matching.band_step
        lookahead = 2 * self.matching.passage
        hashes = _hash_qgrams(codes[start : stop + lookahead], self.q)
        probe_offsets = np.flatnonzero(
            self._may_hold.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
        )
        first_entry = np.searchsorted(self.hashes, hashes[probe_offsets])
        counts = (
            np.searchsorted(self.hashes, hashes[probe_offsets], "right") - first_entry
        )
        if counts.sum() > _HITS_PER_BATCH and stop - start > lookahead:
            middle = (start + stop) // 2
            yield from self._candidates(codes, doc_starts, start, middle)
            yield from self._candidates(codes, doc_starts, middle, stop)
            return
        qgram, entry_offset = expand_indices(counts)
        entry = first_entry[qgram] + entry_offset
        position = probe_offsets[qgram] + start
        doc = np.searchsorted(doc_starts, position, "right") - 1
        # Give each document a disjoint range of band ids, so a single integer can encode a (band, chunk) cell.
        padding = int(self.offset.max()) // step + 2
        band_starts = start_offsets(
            np.diff(doc_starts, append=len(codes)) // step + 2 * padding
        )
        band = (
            band_starts[doc]
            + padding
            + (position - doc_starts[doc] - self.offset[entry]) // step
        )
        cell_keys = band * len(self.begins) + self.piece[entry]
        entry = np.tile(entry, 2)
        cell_keys, cell, hit_counts = np.unique(
            np.concatenate([cell_keys, cell_keys - len(self.begins)]),
            return_inverse=True,
            return_counts=True,
        )
        meets_threshold = hit_counts[cell] >= self.needs[entry]
        cell = cell[meets_threshold]
        entry = entry[meets_threshold]
        for cell, passage in self._slide(
            cell, self.begins[self.piece[entry]] + self.offset[entry]
        ):
            band, chunk = np.divmod(cell_keys[cell], len(self.begins))
            doc = np.searchsorted(band_starts, band, "right") - 1
            diagonal = (band - band_starts[doc] - padding) * step
            yield np.array(
                [
                    doc,
                    chunk,
                    passage,
                    doc_starts[doc]
                    + diagonal
                    + self.starts[passage]
                    - self.begins[chunk],
                ]
            )

    def _slide(
        self, cell: np.ndarray, position: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cells and passages that meet the q-gram threshold, given each hit's cell and benchmark position."""
        q, num_codes = self.q, len(self.codes)
        hits = np.sort(cell * num_codes + position)
        cell, position = np.divmod(hits, num_codes)
        # Evaluate each passage at the first shared q-gram at or after its start.
        prev_position = np.where(
            np.diff(cell, prepend=-1) == 0, np.roll(position, 1), -1
        )
        min_start = np.maximum(prev_position + 1, position + q - self.matching.passage)
        first_passage = np.searchsorted(self.starts, min_start.astype(np.int32))
        counts = (
            np.searchsorted(self.starts, position.astype(np.int32), "right")
            - first_passage
        )
        split_points = (
            np.flatnonzero(np.diff(start_offsets(counts) // _PASSAGES_PER_BATCH)) + 1
        )
        for batch in np.split(np.arange(len(hits)), split_points):
            hit, offset = expand_indices(counts[batch])
            hit = batch[hit]
            passage = first_passage[hit] + offset
            sizes = self.sizes[passage]
            hit_counts = (
                np.searchsorted(
                    hits,
                    cell[hit] * num_codes + self.starts[passage] + sizes - q,
                    "right",
                )
                - hit
            )
            if (meets_threshold := hit_counts >= self.matching.bound(sizes, q)).any():
                yield cell[hit[meets_threshold]], passage[meets_threshold]

    def _align(
        self,
        codes: np.ndarray,
        passage: np.ndarray,
        left: np.ndarray,
        doc_start: np.ndarray,
        doc_end: np.ndarray,
    ) -> np.ndarray:
        """Return each passage's minimum edit distance within its band, or any over-budget value if it has no match."""
        width = 2 * self.matching.band_step
        budgets = self.matching.budget(self.sizes[passage])
        edits = budgets + 1
        active = np.arange(len(passage))
        row_start = 0
        costs = np.zeros(
            (width, len(passage)),
            np.min_scalar_type(self.matching.passage + _ROWS_PER_BATCH + width),
        )
        while len(active):
            rows = np.arange(row_start, row_start + _ROWS_PER_BATCH + width)[:, None]
            sizes = self.sizes[passage[active]]
            pos = left[active] + rows
            text = np.where(
                (pos >= doc_start[active]) & (pos < doc_end[active]),
                codes.take(pos, mode="clip"),
                0,
            )
            for row, expected in enumerate(
                self.codes.take(
                    self.starts[passage[active]] + rows[:-width], mode="clip"
                )
            ):
                prev_costs = costs
                costs = costs + (text[row : row + width] != expected)
                np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
                for gap in (2**power for power in range((width - 1).bit_length())):
                    np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
                if (is_last_row := sizes == row_start + row + 1).any():
                    edits[active[is_last_row]] = costs[:, is_last_row].min(axis=0)
            row_start += _ROWS_PER_BATCH
            # The minimum cost never decreases from row to row, so over-budget passages can be pruned.
            still_active = (sizes > row_start) & (costs.min(axis=0) <= budgets[active])
            active = active[still_active]
            costs = costs.compress(still_active, axis=1)
        return edits

    @cached_property
    def _may_hold(self) -> np.ndarray:
        prefix_filter = np.zeros(2**_FILTER_BITS, bool)
        prefix_filter[self.hashes >> (64 - _FILTER_BITS)] = True
        return prefix_filter


def _search_index(index: Broadcast, texts: list[str]) -> list[list[tuple]]:
    return index.value.search(texts)


def _merged(spans: list[tuple]) -> tuple[int, int, int, float]:
    starts, ends, edits, bits = zip(*spans)
    return min(starts), max(ends), min(edits), max(bits)


def _chunk_item(
    item_id: int | None, text: str, config: MatchConfig
) -> Iterator[ItemChunk]:
    """Yield an item's passages in chunks. Chunks of a long item overlap so that no passage is split."""
    padded, _ = normalise([text])
    if not len(codes := padded[1:-1]):
        return
    if len(padded) <= config.passage and not config.budget(np.array(len(padded))):
        trim_start, trim_end = (
            bool(_UNSPACED_PATTERN.match(chr(code))) for code in codes[[0, -1]]
        )
        codes = padded[trim_start : len(padded) - trim_end]
        yield ItemChunk(item_id, codes, np.array([0]), np.array([len(codes)]))
        return
    window_size = min(config.passage, len(codes))
    word_starts = np.r_[0, np.flatnonzero(codes == SPACE) + 1, len(codes) + 1]
    ngram_sizes = word_starts[config.words :] - word_starts[: -config.words] - 1
    windows = np.arange(len(codes) - window_size + 1)
    short_idx = np.flatnonzero(ngram_sizes < window_size)
    starts = np.r_[windows, word_starts[short_idx]]
    sizes = np.r_[np.full(len(windows), window_size), ngram_sizes[short_idx]]
    order = np.argsort(starts, kind="stable")
    for passages in np.split(
        order, np.flatnonzero(np.diff(starts[order] // _CHUNK_CHARS)) + 1
    ):
        start = starts[passages[0]]
        end = (starts[passages] + sizes[passages]).max()
        yield ItemChunk(
            item_id, codes[start:end], starts[passages] - start, sizes[passages]
        )


def _estimate_information_bits(codes: np.ndarray) -> np.ndarray:
    """Estimate the bits per character from its UTF-8 length. Characters that extend a short repeat score zero."""
    bits = _BITS_PER_BYTE * (1 + np.searchsorted([0x80, 0x800], codes, "right"))
    for period in range(1, _MAX_REPEAT_PERIOD + 1):
        is_repeat = codes[period:] == codes[:-period]
        bits[period + 3 :][
            is_repeat[3:] & is_repeat[2:-1] & is_repeat[1:-2] & is_repeat[:-3]
        ] = 0
    return bits


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position by repeatedly doubling the window width."""
    hashes, width = codes.astype(np.uint64), 1
    while width < q:
        step = min(width, q - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(int(_HASH_MULTIPLIER), width, 2**64))
            + hashes[step:]
        )
        width = width + step
    return hashes * _HASH_MULTIPLIER
