"""Compute exact counts of the frequent phrases in a corpus without materializing the rare ones.

1. The texts of each language are packed into chunks, which are materialized.
2. A task hashes every n-gram of a chunk with a polynomial rolling hash (Karp and Rabin, 1987). For each distinct
   n-gram it emits a ten-byte record: the fingerprint, the count, and a pointer to one occurrence.
3. A shuffle sums the counts per fingerprint and routes the pointers of the frequent ones back to their chunks.
4. Only those phrases are read from the text, and their counts are re-aggregated by phrase text.

A hash collision can cause a false positive, but never a false negative. Occurrences share a pointer only if their
words are equal, and the final aggregation separates phrases that collided across chunks, so the counts are exact
regardless of hash quality.

Counts are pre-aggregated to one record per phrase and chunk, but common phrases occur in every chunk and would skew
the shuffle. Fingerprints that are already frequent in a sample of chunks are therefore salted: their records are
bucketed by chunk id and flagged to bypass the frequency filter. The sample only affects partitioning. Every
occurrence is still counted.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from bateia.llm.frames import get_shuffle_partitions, materialize, text_or_empty
from bateia.llm.tasks import (
    SPACE,
    as_binary,
    compress,
    decompress,
    boundary_offsets,
    from_binary,
    run_starts,
    ship_library,
)
from bateia.session import session_settings

UNKNOWN_LANGUAGE = "und"
CHUNK_BYTES = 4_000_000
# STOPS are boundaries that no phrase crosses; BLANKS separate the words within a phrase.
STOPS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
_STOP = ord("\n")
_NORMALISATION_TABLE = bytes.maketrans(
    STOPS + BLANKS, b"\n" * len(STOPS) + b" " * len(BLANKS)
)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_RECORD_DTYPE = np.dtype([("fingerprint", "<u4"), ("place", "<u4"), ("count", "<u2")])
_POINTER_DTYPE = np.dtype([("place", "<u4"), ("count", "<u2")])
_RECORDS_PER_BUCKET = 2_000_000
_BUCKETS_PER_TASK = 4
# Sample a fixed fraction of the chunks, up to a cap, and salt at most 8 MB of fingerprints.
_CHUNKS_PER_SAMPLE = 32
_MAX_SAMPLED_CHUNKS = 256
_MAX_SALTED = 1_000_000
_KNOWN_FREQUENT = 0
# Each row holds a whole chunk, so Spark's default batches of thousands of rows would not fit in memory.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class PhraseCounts:
    """`phrases` has the columns `lang`, `phrase` and `count`; `totals` has the word count `n_words` per `lang`."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    fingerprint_bits: int = 64,
) -> PhraseCounts:
    """Count the phrases of 1 to `max_words` words that occur at least `min_count` times in `text`, per `lang`.

    A-Z are lowercased, overlapping occurrences all count, and the words of a phrase are joined by a single space. A
    null text is treated as empty and a null language as `und`. Duplicate rows are counted each time, no id or other
    column is read, and an empty input returns no phrases. `chunk_bytes` and `fingerprint_bits` affect only
    performance, never the result.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("max_words and min_count must be at least 1")
    spark = docs.sparkSession
    ship_library(spark)
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = docs.select(language, text_or_empty().cast("binary").alias("text"))
    packed = texts.mapInArrow(
        partial(_pack_chunks, chunk_bytes), "lang string, n_words long, text binary"
    )
    chunks = materialize(packed.withColumn("chunk", F.monotonically_increasing_id()))
    totals = materialize(chunks.groupBy("lang").agg(F.sum("n_words").alias("n_words")))
    max_ngrams = max_words * (totals.agg(F.sum("n_words")).first()[0] or 0)
    n_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(max_ngrams / _RECORDS_PER_BUCKET / _BUCKETS_PER_TASK),
    )

    def filter_frequent(packed_records: pa.Table) -> pa.Table:
        return _find_frequent_pointers(packed_records, min_count)

    def resolve_pointers(chunk: pa.Table, packed_pointers: pa.Table) -> pa.Table:
        return _read_phrases(chunk, packed_pointers, max_words)

    with session_settings(spark, _SMALL_BATCH_CONF):
        common = spark.sparkContext.broadcast(
            _sample_frequent_hashes(chunks, max_words, min_count, fingerprint_bits)
        )
        bucket_fn = partial(
            _bucket_fingerprints,
            max_words,
            n_partitions * _BUCKETS_PER_TASK,
            fingerprint_bits,
            common,
        )
        records = chunks.mapInArrow(
            bucket_fn, "bucket int, chunk long, records binary"
        ).repartitionById(n_partitions, "bucket")
        pointers = materialize(
            records.groupBy("bucket").applyInArrow(
                filter_frequent, "chunk long, pointers binary"
            )
        )
        candidates = chunks.groupBy("chunk").cogroup(pointers.groupBy("chunk"))
        candidates = candidates.applyInArrow(
            resolve_pointers, "lang string, phrase binary, count long"
        )
        phrases = candidates.groupBy("lang", F.col("phrase").cast("string")).agg(
            F.sum("count").alias("count")
        )
        return PhraseCounts(
            materialize(phrases.where(F.col("count") >= min_count)), totals
        )


class Chunk:
    """A buffer of words, each followed by one delimiter byte: a newline at a phrase boundary, otherwise a space."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.edges = np.r_[0, np.flatnonzero((data == SPACE) | (data == _STOP)) + 1]

    @classmethod
    def of(cls, texts: list[bytes]) -> "Chunk":
        data = np.frombuffer(
            b"\n".join([b"", *texts, b""]).lower().translate(_NORMALISATION_TABLE),
            np.uint8,
        )
        in_word = (data != SPACE) & (data != _STOP)
        keep_mask = np.r_[False, in_word[1:] | in_word[:-1]]
        words = data[keep_mask]
        stop_offsets = np.cumsum(keep_mask, dtype=np.uint32)[data == _STOP]
        words[stop_offsets[stop_offsets > 0] - 1] = _STOP
        return cls(words)

    @classmethod
    def unpack(cls, packed: pa.Scalar) -> "Chunk":
        return cls(np.frombuffer(decompress(packed.as_py()), np.uint8))

    def __len__(self) -> int:
        return len(self.edges) - 1

    def distinct_grams(
        self, max_words: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each n-gram size with the hashes, start word indices and counts of its runs of equal n-grams.

        Equality is checked on the words, not on their hashes.
        """
        words = as_binary(self._spaced(), self.edges).dictionary_encode()
        word_ids = words.indices.to_numpy()
        vocab_bytes, offsets = from_binary(words.dictionary, np.uint8)
        word_hashes = _mix_hashes(
            _RollingHash(vocab_bytes).hashes(offsets[:-1], offsets[1:])
        )
        rolling_hash = _RollingHash(word_hashes[word_ids])
        can_extend = self.data[self.edges[1:] - 1] == SPACE
        starts = np.arange(len(self))
        for size in range(1, max_words + 1):
            hashes = rolling_hash.hashes(starts, starts + size)
            order = np.argsort(hashes)
            sorted_starts = starts[order]
            # Also split runs at fixed intervals, so a count cannot overflow its record field.
            block_ids = np.arange(len(order)) // np.iinfo(_RECORD_DTYPE["count"]).max
            runs = run_starts(
                block_ids, *(word_ids[sorted_starts + i] for i in range(size))
            )
            yield size, hashes[order[runs]], sorted_starts[runs], np.diff(
                runs, append=len(order)
            )
            starts = starts[can_extend[starts + size - 1]]

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the phrases of `sizes` words that begin at the word indices `starts`."""
        byte_starts = self.edges[starts]
        lengths = self.edges[starts + sizes] - byte_starts - 1
        offsets = boundary_offsets(lengths)
        return as_binary(
            self.data[
                np.arange(offsets[-1]) + np.repeat(byte_starts - offsets[:-1], lengths)
            ],
            offsets,
        )

    def _spaced(self) -> np.ndarray:
        return np.where(self.data == _STOP, np.uint8(SPACE), self.data)


class _RollingHash:
    """Prefix sums of value * base ** position modulo 2 ** 64, used to hash any slice in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self.sums[1:])
        self.inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(values))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche step, since the low bits of a polynomial hash depend only on the low bits of its terms."""
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def _pack_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack whole texts into chunks by language. With many languages, flush the largest buffer early to bound memory."""
    buffers = defaultdict(list)
    sizes = Counter()
    buffered_bytes = 0

    def flush(lang: str) -> pa.RecordBatch:
        chunk = Chunk.of(buffers.pop(lang))
        return pa.record_batch(
            {
                "lang": [lang],
                "n_words": [len(chunk)],
                "text": [compress(chunk.data.tobytes())],
            }
        )

    for batch in batches:
        for lang, value in zip(batch["lang"].to_pylist(), batch["text"]):
            buffers[lang].append(text := value.as_py())
            sizes[lang] += len(text) + 1
            buffered_bytes += len(text) + 1
            if sizes[lang] >= chunk_bytes or buffered_bytes >= 8 * chunk_bytes:
                largest_lang = max(sizes, key=sizes.get)
                buffered_bytes -= sizes.pop(largest_lang)
                yield flush(largest_lang)
    yield from map(flush, sizes)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Scalar]]:
    for batch in batches:
        yield from zip(
            batch["lang"].to_pylist(), batch["chunk"].to_pylist(), batch["text"]
        )


def _hash_ngrams(
    lang: str, text: pa.Scalar, max_words: int, bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hashes, pointers and counts of a chunk's distinct n-grams, for each n-gram size."""
    chunk = Chunk.unpack(text)
    if len(chunk) * max_words > np.iinfo(_RECORD_DTYPE["place"]).max:
        raise ValueError(
            f"A text is too long to point into at phrases of up to {max_words} words"
        )
    for size, hashes, starts, counts in chunk.distinct_grams(max_words):
        hashes = _mix_hashes(
            hashes + np.uint64(xxh64_intdigest(lang.encode()))
        ) & np.uint64(2**bits - 1)
        yield hashes, starts * max_words + size - 1, counts


def _sample_frequent_hashes(
    chunks: DataFrame, max_words: int, min_count: int, bits: int
) -> np.ndarray:
    """Return the hashes whose within-chunk repeats already reach `min_count` in a bounded sample of the chunks."""

    def find_repeated_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, _, text in _rows(batches):
            for hashes, _, counts in _hash_ngrams(lang, text, max_words, bits):
                yield pa.record_batch(
                    {
                        "hash": hashes[counts > 1].view(np.int64),
                        "count": counts[counts > 1],
                    }
                )

    sample_size = min(
        _MAX_SAMPLED_CHUNKS, math.ceil(chunks.count() / _CHUNKS_PER_SAMPLE)
    )
    chunk_ids = [
        row.chunk
        for row in chunks.select("chunk").orderBy(F.xxhash64("chunk")).take(sample_size)
    ]
    ngrams = chunks.where(F.col("chunk").isin(chunk_ids)).mapInArrow(
        find_repeated_ngrams, "hash long, count long"
    )
    hash_counts = ngrams.groupBy("hash").agg(
        F.count("*").alias("chunks"), F.sum("count").alias("count")
    )
    common = (
        hash_counts.where(F.col("count") >= min_count)
        .orderBy(F.desc("chunks"), "hash")
        .limit(_MAX_SALTED)
    )
    return common.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)


def _bucket_fingerprints(
    max_words: int,
    buckets: int,
    bits: int,
    common: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row of packed records per chunk and bucket.

    The high 32 bits of a hash select the bucket, and the low 32 bits are stored as the fingerprint.
    """
    hot_keys = pd.Index(common.value)
    for lang, chunk_id, text in _rows(batches):
        parts = []
        for hashes, pointers, counts in _hash_ngrams(lang, text, max_words, bits):
            hashes[hot_keys.get_indexer(hashes) >= 0] = (
                xxh32_intdigest(str(chunk_id).encode()) << 32 | _KNOWN_FREQUENT
            )
            records = np.rec.fromarrays([hashes, pointers, counts], dtype=_RECORD_DTYPE)
            parts.append(
                (
                    ((hashes >> 32) * buckets >> 32).astype(
                        np.min_scalar_type(buckets)
                    ),
                    records,
                )
            )
        bucket_ids, records = map(np.concatenate, zip(*parts))
        order = np.argsort(bucket_ids, kind="stable")
        starts = run_starts(bucket_ids[order])
        packed_records = as_binary(records.take(order), np.r_[starts, len(order)])
        columns = {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "chunk": np.full(len(starts), chunk_id),
        }
        yield pa.record_batch({**columns, "records": packed_records})


def _find_frequent_pointers(packed_records: pa.Table, min_count: int) -> pa.Table:
    records, offsets = from_binary(packed_records["records"], _RECORD_DTYPE)
    order = np.argsort(records["fingerprint"])
    runs = np.r_[run_starts(records["fingerprint"][order]), len(order)]
    is_frequent = np.empty(len(order), bool)
    is_frequent[order] = np.repeat(
        np.diff(boundary_offsets(records["count"][order])[runs]) >= min_count,
        np.diff(runs),
    )
    is_frequent |= records["fingerprint"] == _KNOWN_FREQUENT
    pointers = np.rec.fromarrays(
        [records[name][is_frequent] for name in _POINTER_DTYPE.names],
        dtype=_POINTER_DTYPE,
    )
    offsets = boundary_offsets(is_frequent)[offsets]
    return pa.table(
        {"chunk": packed_records["chunk"], "pointers": as_binary(pointers, offsets)}
    ).filter(np.diff(offsets) > 0)


def _read_phrases(
    chunk: pa.Table, packed_pointers: pa.Table, max_words: int
) -> pa.Table:
    pointers, _ = from_binary(packed_pointers["pointers"], _POINTER_DTYPE)
    starts, sizes_minus_one = np.divmod(pointers["place"].astype(np.int64), max_words)
    phrases = Chunk.unpack(chunk["text"][0]).phrases(starts, sizes_minus_one + 1)
    counts = pointers["count"].astype(np.int64)
    return pa.table(
        {
            "lang": pa.repeat(chunk["lang"][0], len(counts)),
            "phrase": phrases,
            "count": counts,
        }
    )
