"""Distributed byte-level BPE that encodes each distinct word in a corpus exactly once.

1. Split texts into pre-tokens ("words") and dictionary-encode each block of documents, storing its distinct words
   and a word index for every position. This is a pre-aggregated form of the exploded (word, position) table: even
   the most frequent word has only one entry per block, so no word becomes a hot key.
2. Shuffle only the words, hash-partitioned into shards, so each distinct word is encoded in a single shard.
3. Join the token ids back to the blocks and arrange them by position. Positions make up most of the data, so they
   are bucketed by block, written once and never shuffled.

Decoding is a broadcast join against the token bytes table. It runs on Arrow batches, where the exploded ids form
one flat column, because creating a Spark row per token costs more than the entire encoding step.
"""

import base64
import heapq
import uuid
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import get_shuffle_partitions, text_or_empty
from bateia.llm.tasks import compress, decompress, ship_library
from bateia.session import new_scratch_path

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is broadcast, so its size is capped.
MAX_VOCABULARY_BYTES = 64_000_000

_MAX_BUCKETS = 100_000
_DOCUMENTS_PER_BATCH = 256
_END_OF_WORD = -1
_INVALID_UTF8_BYTE = b"\xff"
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# Word indices are stored as one column per byte, which Parquet compresses far better than full integers.
_BYTE_PLANE_COLUMNS = [f"slot_byte_{byte_idx}" for byte_idx in range(4)]
_POSITIONS_SCHEMA = ", ".join(f"{plane} binary" for plane in _BYTE_PLANE_COLUMNS)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id, which is also the token's merge rank."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        if sum(len(token) + 16 for token in self.ranks) > MAX_VOCABULARY_BYTES:
            raise ValueError("The vocabulary is too large to broadcast")

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64 token and its rank per line. Executors do not need access to the file."""
        with open(path, "rb") as rank_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                },
                pattern,
            )

    def token_bytes(self) -> pa.Table:
        return pa.table(
            {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": list(self.ranks)}
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token. Runs in O(n log n)."""
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(word[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if not start < middle < end or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            for left, right in ((prev_starts[start], end), (start, token_ends[end])):
                if (
                    left >= 0
                    and right <= size
                    and (rank := get_rank(word[left:right])) is not None
                ):
                    heapq.heappush(heap, (rank, left, right))
        return [
            self.ranks[word[start : token_ends[start]]]
            for start in range(size)
            if token_ends[start]
        ]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    and_decode: bool = False,
    block_chars: int = 16_000_000,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's text. Special tokens are treated as ordinary text.

    `and_decode` adds the same `decoded` column as `decode`, but in the same Python worker, which halves memory use.
    Null and empty texts produce no token ids, null and duplicate document ids are preserved, other columns are
    ignored, and empty input produces no rows. `block_chars` controls memory per task and does not affect the result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    num_shards = max(get_shuffle_partitions(spark), 2 * texts.rdd.getNumPartitions())
    split_fn = partial(_split_blocks, vocabulary.pattern, num_shards, block_chars)
    blocks = texts.mapInArrow(
        split_fn,
        f"block long, shard int, words binary, doc_id long, {_POSITIONS_SCHEMA}",
    )
    blocks = _write_bucketed_by_block(blocks, min(num_shards, _MAX_BUCKETS))

    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)

    def encode_shard(words: pa.Table) -> pa.Table:
        return _encode_distinct_words(vocabulary_bc.value, words)

    token_bytes_bc = spark.sparkContext.broadcast(vocabulary.token_bytes())

    def assemble_block(positions: pa.Table, ids: pa.Table) -> pa.Table:
        batches = _assemble_token_ids(positions, ids)
        if and_decode:
            batches = (
                b.append_column(
                    "decoded", _join_token_bytes(b["ids"], token_bytes_bc.value)
                )
                for b in batches
            )
        return pa.Table.from_batches(list(batches))

    words = blocks.filter(F.col("shard").isNotNull()).select("block", "shard", "words")
    ids = words.groupBy("shard").applyInArrow(
        encode_shard, "block long, shard int, ids binary"
    )
    positions = blocks.filter(F.col("shard").isNull()).select(
        "block", "doc_id", *_BYTE_PLANE_COLUMNS
    )
    output_schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if and_decode else ""
    )
    return (
        positions.groupBy("block")
        .cogroup(ids.groupBy("block"))
        .applyInArrow(assemble_block, output_schema)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a binary `decoded` column. All other columns pass through.

    Null and empty arrays decode to empty bytes. A null or unknown id decodes to the Unicode replacement character.
    """
    ship_library(encoded.sparkSession)
    token_bytes_bc = encoded.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes()
    )

    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = (
            ids.slice(start, _DOCUMENTS_PER_BATCH)
            for start in range(0, len(ids), _DOCUMENTS_PER_BATCH)
        )
        return pa.concat_arrays(
            [_join_token_bytes(chunk, token_bytes_bc.value) for chunk in chunks]
        )

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_ids, "binary")(F.col("ids").cast("array<int>"))
    )


class _Block:
    """A dictionary-encoded block of documents: each distinct word is stored once and referenced by index."""

    def __init__(self):
        self.slot_of = defaultdict(count().__next__)
        self.slots = array("I")
        self.doc_ids, self.ends, self.chars = [], [0], 0

    def add(self, doc_id: int | None, words: list[str], num_chars: int) -> None:
        self.slots.extend(map(self.slot_of.__getitem__, words))
        self.doc_ids.append(doc_id)
        self.ends.append(len(self.slots))
        self.chars += num_chars + 1

    def rows(self, block_id: int, shards: int) -> Iterator[pa.RecordBatch]:
        """Yield a batch of distinct words (one row per shard), then a batch of positions (one row per document)."""
        words = list(self.slot_of)
        word_shards = (
            np.fromiter(map(zlib.crc32, map(str.encode, words)), np.int64) % shards
        )
        order = np.argsort(word_shards, kind="stable")
        shard_ids, starts = np.unique(word_shards[order], return_index=True)
        word_lists = (
            [words[idx].encode() for idx in indices.tolist()]
            for indices in np.split(order, starts)[1:]
        )
        packed = pa.array(
            [compress(_INVALID_UTF8_BYTE.join(word_list)) for word_list in word_lists],
            pa.binary(),
        )
        yield _build_block_batch(
            block_id,
            len(shard_ids),
            shard=pa.array(shard_ids, pa.int32()),
            words=packed,
        )

        # Reindex the words in shard order, which is the order their token ids are reassembled in.
        word_indices = np.argsort(order).astype("<u4")[np.asarray(self.slots)]
        offsets = pa.py_buffer(np.array(self.ends, np.int32))
        num_docs = len(self.doc_ids)
        positions = {
            name: pa.Array.from_buffers(
                pa.binary(), num_docs, [None, offsets, pa.py_buffer(plane.tobytes())]
            )
            for name, plane in zip(
                _BYTE_PLANE_COLUMNS,
                word_indices.view(np.uint8).reshape(-1, len(_BYTE_PLANE_COLUMNS)).T,
            )
        }
        yield _build_block_batch(
            block_id, num_docs, doc_id=pa.array(self.doc_ids, pa.int64()), **positions
        )


def _split_blocks(
    pattern: str, shards: int, block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    find_words = regex.compile(pattern).findall
    block = _Block()
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for doc_id, value in zip(*batch.columns):
            block.add(doc_id.as_py(), find_words(text := value.as_py()), len(text))
            if block.chars >= block_chars:
                yield from block.rows(next(block_ids), shards)
                block = _Block()
    if block.doc_ids:
        yield from block.rows(next(block_ids), shards)


def _build_block_batch(block: int, size: int, **arrays: pa.Array) -> pa.RecordBatch:
    types = {
        "shard": pa.int32(),
        "words": pa.binary(),
        "doc_id": pa.int64(),
        **dict.fromkeys(_BYTE_PLANE_COLUMNS, pa.binary()),
    }
    columns = {
        name: arrays[name] if name in arrays else pa.nulls(size, dtype)
        for name, dtype in types.items()
    }
    return pa.record_batch({"block": np.full(size, block), **columns})


def _write_bucketed_by_block(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Write to shared scratch storage, bucketed by block. The catalog entry is only needed to load the table back."""
    spark = blocks.sparkSession
    table_name = f"word_blocks_{uuid.uuid4().hex}"
    blocks.write.bucketBy(num_buckets, "block").saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark), compression="zstd"
    )
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def _encode_distinct_words(vocabulary: Vocabulary, shard: pa.Table) -> pa.Table:
    """Replace each block's words in this shard with their token ids, caching so each word is encoded only once."""
    cache: dict[bytes, bytes] = {}

    def encode_and_cache(word: bytes) -> bytes:
        cache[word] = ids = array(
            "i", [*vocabulary.encode_word(word), _END_OF_WORD]
        ).tobytes()
        return ids

    word_lists = (
        decompress(words.as_py()).split(_INVALID_UTF8_BYTE) for words in shard["words"]
    )
    ids = [
        compress(
            b"".join([cache.get(word) or encode_and_cache(word) for word in words])
        )
        for words in word_lists
    ]
    return shard.select(["block", "shard"]).append_column(
        "ids", pa.array(ids, pa.binary())
    )


def _assemble_token_ids(
    positions: pa.Table, shards: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Build the token ids of each document in a block by looking up the encoded word at each position."""
    delimited_ids = np.frombuffer(
        b"".join(decompress(ids.as_py()) for ids in shards.sort_by("shard")["ids"]),
        np.int32,
    )
    word_ends = np.flatnonzero(delimited_ids == _END_OF_WORD)
    word_offsets = np.r_[0, word_ends - np.arange(len(word_ends))].astype(np.int32)
    ids_by_word = pa.ListArray.from_arrays(
        word_offsets, delimited_ids[delimited_ids != _END_OF_WORD]
    )
    for batch in positions.to_batches(_DOCUMENTS_PER_BATCH):
        planes = [
            np.frombuffer(b"".join(batch[plane].to_pylist()), np.uint8)
            for plane in _BYTE_PLANE_COLUMNS
        ]
        encoded_words = ids_by_word.take(np.column_stack(planes).view("<u4").ravel())
        doc_offsets = np.r_[
            0, np.cumsum(pc.binary_length(batch[_BYTE_PLANE_COLUMNS[0]]).to_numpy())
        ]
        ids = pa.ListArray.from_arrays(
            encoded_words.offsets.take(doc_offsets), encoded_words.values
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _join_token_bytes(ids: pa.ListArray, token_bytes: pa.Table) -> pa.Array:
    """Flatten the ids, hash-join them with `token_bytes` preserving order, and concatenate each row's bytes."""
    indices = pc.index_in(ids.flatten(), token_bytes["id"])
    tokens = (
        token_bytes["bytes"]
        .take(indices)
        .combine_chunks()
        .fill_null(_REPLACEMENT_CHAR_BYTES)
    )
    offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())].astype(
        np.int32
    )
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
