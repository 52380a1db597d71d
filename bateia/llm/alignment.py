"""Align the tokens of two tokenizers by byte span, for cross-tokenizer distillation.

An A token and a B token are linked if their byte spans overlap, and tokens are split into groups at every boundary
the two tokenizers share. Both are computed with a two-pointer merge of the sorted offsets. The merge is vectorized:
one array holds the pointers of every document in a batch and each step advances them all, which amortizes
interpreter overhead across the batch.

Each text is tokenized once and stored as its token ids plus one byte per link. Only id pair counts are shuffled,
after partial aggregation within each task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import materialize, text_or_empty
from bateia.llm.tasks import (
    as_binary,
    boundary_offsets,
    from_binary,
    slice_batches,
    run_starts,
    ship_library,
)
from bateia.llm.tokenizer_files import Tokenizer, Tokens, encode_with_each

# Maximum number of id pairs to broadcast (34 MB at this limit).
MAX_BROADCAST_PAIRS = 2_000_000
# Move codes recording which token ends at a link: A, B, or both (a group boundary).
A_ENDS, B_ENDS, CUT = 1, 2, 3
_TEXT_BYTES_PER_BATCH = 3_000_000
_LINKS_PER_BATCH = 250_000
_PAIRS_PER_BATCH = 2_000_000
_TOKENS_PER_LANE = 512
_STORED_SCHEMA = "doc_id long, a binary, b binary, moves binary"
_DOCUMENT_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>, a_links array<int>, b_links array<int>, groups string, "
    "n_groups long, n_best long, count_sum long"
)


def align_tokens(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> "Alignment":
    """Encode each `text`, prefixed with a space, with both tokenizers and align the tokens.

    A text has no tokens if it is null or empty, or if either tokenizer cannot encode it losslessly. Every row is
    treated as a separate document, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces no documents and no pairs.
    """
    ship_library(docs.sparkSession)
    encoders = docs.sparkSession.sparkContext.broadcast((a, b))
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    aligned = texts.mapInArrow(partial(_align_texts, encoders), _STORED_SCHEMA)
    stored = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    return Alignment(stored, (len(a.token_bytes), len(b.token_bytes)))


@dataclass(frozen=True)
class Alignment:
    """The token alignments of a corpus and the sizes of the two vocabularies."""

    stored: DataFrame
    sizes: tuple[int, int]

    @cached_property
    def pairs(self) -> DataFrame:
        """Return each linked (`a_id`, `b_id`) pair with its document frequency, `documents`.

        `is_best` flags the most frequent pairs for each `a_id`. An id has at most one pair per token of the other
        vocabulary, which bounds skew on the join key.
        """
        partial_counts = self.stored.mapInArrow(
            partial(_count_pairs, self.sizes), "pair long, documents long"
        )
        counts = partial_counts.groupBy("pair").agg(
            F.sum("documents").alias("documents")
        )
        ids = {
            "a_id": F.expr(f"pair div {self.sizes[1]}"),
            "b_id": F.col("pair") % self.sizes[1],
        }
        counts = materialize(
            counts.select(
                *(value.cast("int").alias(name) for name, value in ids.items()),
                "documents",
            )
        )
        max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
        is_best = (F.col("documents") == F.col("highest")).alias("is_best")
        return materialize(
            counts.join(max_counts, "a_id").select(*counts.columns, is_best)
        )

    def documents(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return each document's `a_ids` and `b_ids`, with each link's indices into them in `a_links` and `b_links`.

        `groups` formats the document's `n_groups` groups as `a1,a2|b1;a3|b2,b3`. `count_sum` sums the `documents`
        column of `pairs` over its links, and `n_best` counts the links flagged `is_best`, including ties. All of
        these are empty or zero for a document with no tokens.

        The most frequent pairs are broadcast. Links for any remaining pairs fall back to a shuffle join.
        """
        pair_key = (F.col("a_id").cast("long") * self.sizes[1] + F.col("b_id")).alias(
            "pair"
        )
        pairs = self.pairs.select(pair_key, "documents", "is_best")
        threshold = _find_frequency_threshold(pairs, max_broadcast_pairs)
        table = pairs.filter(F.col("documents") > threshold).toArrow().sort_by("pair")
        common = pairs.sparkSession.sparkContext.broadcast(
            _PairCounts(*(column.to_numpy() for column in table.columns))
        )

        docs = self.stored.withColumns(
            dict.fromkeys(("n_best", "count_sum"), F.lit(0).cast("long"))
        )
        if threshold:
            rare_links = self.stored.mapInArrow(
                partial(_extract_rare_links, self.sizes, common),
                "row long, pair long, links long",
            )
            rare_totals = (
                rare_links.join(pairs, "pair")
                .groupBy("row")
                .agg(
                    F.sum(F.col("links") * F.col("is_best").cast("long")).alias(
                        "n_best"
                    ),
                    F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
                )
            )
            docs = self.stored.join(rare_totals, "row", "left").fillna(
                0, ["n_best", "count_sum"]
            )
        return docs.mapInArrow(
            partial(_summarize_alignments, self.sizes, common), _DOCUMENT_SCHEMA
        )


def merge_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_edges: np.ndarray, b_edges: np.ndarray
) -> np.ndarray:
    """Return the move code of each link in a batch, in order, given the end byte offsets of its tokens.

    The edges split the tokens into independent lanes that start and end at a group boundary. Each step emits one
    link per lane and advances the pointer whose token ends first, or both on a tie. Finished lanes are dropped.
    """
    # A lane has fewer links than tokens, so it can write from its first tokens' index without overlapping the next.
    moves = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    state = np.array([a_edges[:-1], b_edges[:-1], a_edges[1:]])
    while True:
        if not (is_active := state[0] < state[2]).all():
            state = state.compress(is_active, axis=1)
        if not state.size:
            return moves[moves != 0]
        a_idx, b_idx, _ = state
        end_diff = a_ends.take(a_idx) - b_ends.take(b_idx)
        advance_a = end_diff <= 0
        advance_b = end_diff >= 0
        moves[a_idx + b_idx] = A_ENDS * advance_a.view(
            np.uint8
        ) + B_ENDS * advance_b.view(np.uint8)
        a_idx += advance_a
        b_idx += advance_b


def link(
    a: Tokens, b: Tokens, a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's move codes and per-document offsets into them, given the byte length of each token id.

    Long documents are split into several lanes at group boundaries so that they do not become stragglers.
    """
    a_offsets = boundary_offsets(a_sizes[a.ids])
    b_offsets = boundary_offsets(b_sizes[b.ids])
    a_edges = np.union1d(a.edges, np.arange(0, len(a.ids), _TOKENS_PER_LANE))
    b_edges = np.searchsorted(b_offsets, a_offsets[a_edges])
    is_boundary = b_offsets[b_edges] == a_offsets[a_edges]
    moves = merge_token_boundaries(
        a_offsets[1:], b_offsets[1:], a_edges[is_boundary], b_edges[is_boundary]
    )
    return moves, np.r_[0, np.flatnonzero(moves & A_ENDS) + 1][a.edges]


class _PairCounts(NamedTuple):
    """Lookup table of document frequencies, keyed by id pairs encoded as sorted integers."""

    keys: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the `pairs` present in the table, and the table indices of those matches."""
        indices = np.searchsorted(self.keys, pairs)
        found = indices < len(self.keys)
        found[found] = self.keys[indices[found]] == pairs[found]
        return found, indices[found]


@dataclass(frozen=True)
class _AlignmentBatch:
    """A batch of stored alignments, exposing the document index and both token indices of each link."""

    rows: pa.RecordBatch
    sizes: tuple[int, int]
    a: Tokens
    b: Tokens
    moves: np.ndarray
    edges: np.ndarray

    @classmethod
    def read(
        cls, sizes: tuple[int, int], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Self]:
        for batch in slice_batches(batches, "moves", _LINKS_PER_BATCH):
            a, b = (
                Tokens(*from_binary(batch[name], np.min_scalar_type(size)))
                for name, size in zip("ab", sizes)
            )
            yield cls(batch, sizes, a, b, *from_binary(batch["moves"], np.uint8))

    @cached_property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), np.diff(self.edges))

    @cached_property
    def a_place(self) -> np.ndarray:
        return boundary_offsets(self.moves != B_ENDS)[:-1]

    @cached_property
    def b_place(self) -> np.ndarray:
        return boundary_offsets(self.moves != A_ENDS)[:-1]

    def held_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair key, document index and link count of each distinct (pair, document), sorted by pair."""
        doc_bits = len(self.rows).bit_length()
        pair_keys = (
            self.a.ids[self.a_place].astype(np.int64) * self.sizes[1]
            + self.b.ids[self.b_place]
        )
        keys = np.sort(pair_keys << doc_bits | self.doc)
        starts = run_starts(keys)
        return (
            keys[starts] >> doc_bits,
            keys[starts] & (1 << doc_bits) - 1,
            np.diff(starts, append=len(keys)),
        )

    def groups(self) -> pa.Array:
        """Format each document's groups as a string: A ids then B ids per group, each followed by its delimiter."""
        is_boundary = self.moves == CUT
        group_idx = boundary_offsets(is_boundary)[:-1]
        a_offsets = np.r_[0, self.a_place[is_boundary] + 1]
        b_offsets = np.r_[0, self.b_place[is_boundary] + 1]
        entries = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        entries[
            np.arange(len(self.a.ids)) + b_offsets[group_idx[self.moves != B_ENDS]]
        ] = self.a.ids
        entries[
            np.arange(len(self.b.ids)) + a_offsets[1:][group_idx[self.moves != A_ENDS]]
        ] = self.b.ids
        vocab_size = max(self.sizes)
        doc_offsets = self.a.edges + self.b.edges
        entries[a_offsets[1:] + b_offsets[:-1] - 1] += vocab_size
        entries[a_offsets[1:] + b_offsets[1:] - 1] += 2 * vocab_size
        entries[np.unique(doc_offsets)[1:] - 1] += vocab_size
        text, entry_offsets = from_binary(
            _build_number_strings(vocab_size).take(entries), np.uint8
        )
        return as_binary(text, entry_offsets[doc_offsets]).view(pa.string())


@cache
def _build_number_strings(size: int) -> pa.Array:
    return pa.array(
        [f"{number}{sep}" for sep in (",", "|", ";", "") for number in range(size)],
        pa.large_binary(),
    )


def _find_frequency_threshold(pairs: DataFrame, limit: int) -> int:
    """Return the lowest document frequency (0 or a power of two) that at most `limit` pairs exceed."""
    histogram = (
        pairs.groupBy(F.ceil(F.log2("documents")).alias("power")).count().collect()
    )
    for power, num_pairs in sorted(histogram, reverse=True):
        if (limit := limit - num_pairs) < 0:
            return 2**power
    return 0


def _align_texts(
    encoders: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        a, b = encode_with_each(batch["text"].to_pylist(), *encoders.value)
        moves = link(a, b, *(encoder.token_sizes for encoder in encoders.value))
        columns = {"a": as_binary(*a), "b": as_binary(*b), "moves": as_binary(*moves)}
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _count_pairs(
    sizes: tuple[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(counts)
            .group_by("pair", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return totals.rename_columns({"documents_sum": "documents"}).to_batches()

    counts = []
    for batch in _AlignmentBatch.read(sizes, batches):
        pairs = batch.held_pairs()[0]
        starts = run_starts(pairs)
        counts.append(
            pa.record_batch(
                {"pair": pairs[starts], "documents": np.diff(starts, append=len(pairs))}
            )
        )
        if sum(map(len, counts)) >= _PAIRS_PER_BATCH:
            yield from aggregate_counts(counts)
            counts = []
    if counts:
        yield from aggregate_counts(counts)


def _extract_rare_links(
    sizes: tuple[int, int], common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _AlignmentBatch.read(sizes, batches):
        pairs, doc_idx, link_counts = batch.held_pairs()
        is_rare = ~common.value.find(pairs)[0]
        yield pa.record_batch(
            {
                "row": batch.rows["row"].take(doc_idx[is_rare]),
                "pair": pairs[is_rare],
                "links": link_counts[is_rare],
            }
        )


def _summarize_alignments(
    sizes: tuple[int, int], common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _AlignmentBatch.read(sizes, batches):
        pairs, doc_idx, link_counts = batch.held_pairs()
        found, indices = common.value.find(pairs)
        totals = {
            name: batch.rows[name].to_numpy().copy() for name in ("n_best", "count_sum")
        }
        np.add.at(
            totals["n_best"],
            doc_idx[found],
            link_counts[found] * common.value.is_best[indices],
        )
        np.add.at(
            totals["count_sum"],
            doc_idx[found],
            link_counts[found] * common.value.documents[indices],
        )
        list_columns = {
            "a_ids": _to_list_array(*batch.a),
            "b_ids": _to_list_array(*batch.b),
            "a_links": _to_list_array(
                batch.a_place - batch.a.edges[batch.doc], batch.edges
            ),
            "b_links": _to_list_array(
                batch.b_place - batch.b.edges[batch.doc], batch.edges
            ),
        }
        group_columns = {
            "groups": batch.groups(),
            "n_groups": np.diff(boundary_offsets(batch.moves == CUT)[batch.edges]),
        }
        yield pa.record_batch(
            {"doc_id": batch.rows["doc_id"], **list_columns, **group_columns, **totals}
        )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))
