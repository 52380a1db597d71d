"""Exact substring deduplication across documents, using a distributed sort of the corpus's suffixes.

1. Sort a sample of the suffixes and select evenly spaced ones as splitters.
2. Use the splitters to range-partition all suffixes by prefix into buckets of bounded size. If there are too many
   splitters to broadcast, partition into coarse ranges first, then partition each range by its own splitters.
3. Sort each bucket with multikey quicksort. Each bucket also receives its lower splitter, an actual suffix of the
   corpus, so that duplicates are detected across bucket boundaries.
4. Group the duplicate spans by document and remove them.

Matching compares bytes rather than hashes, so the result is exact. See `suffixes` for the compact representation.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import (
    attach_findings,
    row_key,
    get_shuffle_partitions,
    materialize,
    make_unique_column_name,
    text_or_empty,
    expand_struct,
)
from bateia.llm.suffixes import Piece, Suffixes
from bateia.llm.tasks import BLOCK_SIZE, compress, decompress, iter_blocks, ship_library
from bateia.operators.ranking import running_totals

# Approximate limit on the splitters collected and broadcast per pass (under 1 MB).
MAX_BROADCAST_SPLITTERS = 4_096
_BUCKETS_PER_TASK = 6
_PACKED_RUNS_SCHEMA = "bucket int, runs binary"
_SAMPLES_PER_BUCKET = 32
_RUN_BATCH_SIZE = 250_000
_DEDUP_RESULT_SCHEMA = (
    "kept binary, n_removed long, removed array<struct<start: long, end: long>>"
)
_REMOVED_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    docs: DataFrame,
    *,
    length: int = 50,
    bucket_suffixes: int = 1_500_000,
    passes: int = 2,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs in a document with a smaller `doc_id`.

    Adds `kept` (the remaining UTF-8 bytes; a removal may split a character), `n_removed`, and `removed` (the
    maximal removed spans as byte offsets). Matches are found in the original input, and duplicates within a
    document are retained. Null text is treated as empty, a null id sorts last, and rows with the same id are not
    deduplicated against each other. Other columns pass through, and an empty input returns no rows.

    The last two parameters do not affect the result. `bucket_suffixes` controls memory per task. The key range is
    sorted in `passes` passes, each of which scans the corpus once and frees its shuffle files before the next.
    """
    ship_library(docs.sparkSession)
    suffixes = Suffixes(length)
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    ).select("key.*", "data")
    texts = texts.filter(F.length("data") >= length)
    splitters = _sample_splitters(texts, suffixes, bucket_suffixes)
    buckets = range(splitters.count() + 1)
    buckets_per_pass = ceil(len(buckets) / passes)
    bucket_ranges = (
        buckets[start : start + buckets_per_pass]
        for start in buckets[::buckets_per_pass]
    )
    span_dfs = [
        materialize(_find_repeats_in_buckets(bucket_range, texts, suffixes, splitters))
        for bucket_range in bucket_ranges
    ]

    # A document has at most one span per byte, and each span is packed into a single long.
    packed_spans = F.sort_array(F.collect_set(F.shiftleft("start", 32) + F.col("end")))
    spans_col = make_unique_column_name(docs, "spans")
    spans_by_doc = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(F.struct("id", "version").alias("key"))
        .agg(packed_spans.alias(spans_col))
    )
    dedup_result = F.arrow_udf(_remove_spans, _DEDUP_RESULT_SCHEMA)(
        text_or_empty().cast("binary"), spans_col
    )
    return expand_struct(
        attach_findings(docs, spans_by_doc, spans_col), dedup_result
    ).drop(spans_col)


def _sample_splitters(
    texts: DataFrame, suffixes: Suffixes, bucket_suffixes: int
) -> DataFrame:
    """Sample a sort key about every `bucket_suffixes` suffixes. Each is the inclusive upper bound of its `bucket`."""
    step = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)
    first = F.pmod(F.xxhash64("id", "version"), F.lit(step)) + 1
    last = F.length("data") - suffixes.length + 1
    sample = texts.select(
        "id",
        "data",
        F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step)))).alias(
            "at"
        ),
    )

    def build_sort_keys(ids: pa.Array, windows: pa.Array) -> pa.Array:
        chunks = [
            (doc_id, 0, 0, window)
            for doc_id, window in zip(ids.to_pylist(), windows.to_pylist())
        ]
        keys = suffixes.keys(suffixes.runs(chunks))
        return pa.array(
            [row.tobytes() for row in keys.view(np.uint8).reshape(len(keys), -1)],
            pa.binary(),
        )

    window = F.col("data").substr(F.col("at").cast("int"), F.lit(suffixes.length))
    keys = materialize(
        sample.select(F.arrow_udf(build_sort_keys, "binary")("id", window).alias("key"))
    )
    ranked = running_totals(keys, [], [F.col("key")], {"rank": F.lit(1)})
    bucket = (F.col("rank") / _SAMPLES_PER_BUCKET - 1).cast("int").alias("bucket")
    return materialize(
        ranked.filter(F.col("rank") % _SAMPLES_PER_BUCKET == 0).select(bucket, "key")
    )


def _find_repeats_in_buckets(
    buckets: range, texts: DataFrame, suffixes: Suffixes, splitters: DataFrame
) -> DataFrame:
    """Find duplicate spans among the suffixes in `buckets`, using a single scan of `texts`."""
    range_starts = buckets[:: ceil(len(buckets) / MAX_BROADCAST_SPLITTERS)]
    pass_splitters = splitters.filter(
        F.col("bucket").between(buckets.start - 1, buckets[-1])
    )
    packed_runs = _partition_by_range(range_starts, texts, suffixes, pass_splitters)
    if range_starts.step > 1:
        packed_runs = _partition_by_bucket(
            range_starts,
            packed_runs,
            suffixes,
            pass_splitters.filter(F.col("bucket") >= buckets.start),
        )

    def pack_splitters(keys: pa.Array) -> pa.Array:
        return pa.array(
            [compress(suffixes.run_of(key).tobytes()) for key in keys.to_pylist()],
            pa.binary(),
        )

    def find_bucket_spans(packed_runs: pa.Table) -> pa.Table:
        spans = _find_repeated_spans(suffixes, packed_runs["runs"])
        return pa.table(
            {name: np.ascontiguousarray(spans[name]) for name in spans.dtype.names}
        )

    # No matching window in a bucket has a smaller id than its lower splitter, so the splitter is never reported there.
    lower_splitters = pass_splitters.filter(F.col("bucket") < buckets[-1])
    packed_runs = packed_runs.union(
        lower_splitters.select(
            F.col("bucket") + 1, F.arrow_udf(pack_splitters, "binary")("key")
        )
    )
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        ceil(len(buckets) / _BUCKETS_PER_TASK),
    )
    by_bucket = packed_runs.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        find_bucket_spans, "id long, version int, start long, end long"
    )


def _partition_by_range(
    range_starts: range, texts: DataFrame, suffixes: Suffixes, splitters: DataFrame
) -> DataFrame:
    """Partition runs into the bucket ranges beginning at `range_starts`, keyed by each range's first bucket."""
    next_bucket = F.col("bucket") + 1
    bounds = splitters.filter(
        ((next_bucket - range_starts.start) % range_starts.step == 0)
        | (next_bucket == range_starts.stop)
    )
    broadcast_bounds = texts.sparkSession.sparkContext.broadcast(
        b"".join(key for _, key in sorted(bounds.collect()))
    )
    target_buckets = np.array([*[-1] * (range_starts.start > 0), *range_starts, -1])

    def assign_ranges(block: list[Piece]) -> tuple[np.ndarray, np.ndarray]:
        runs, range_idx = suffixes.deal(
            suffixes.runs(block),
            np.frombuffer(broadcast_bounds.value, suffixes.key_type),
        )
        in_range = np.flatnonzero(target_buckets[range_idx] >= 0)
        return runs.take(in_range), target_buckets[range_idx[in_range]]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_blocks(
            _split_documents(batches, suffixes.length),
            length=lambda chunk: len(chunk[-1]),
        )
        return map(
            _pack_runs,
            iter_blocks(
                map(assign_ranges, blocks),
                _RUN_BATCH_SIZE,
                lambda assigned: len(assigned[0]),
            ),
        )

    return texts.mapInArrow(pack_partition, _PACKED_RUNS_SCHEMA)


def _partition_by_bucket(
    range_starts: range,
    packed_runs: DataFrame,
    suffixes: Suffixes,
    splitters: DataFrame,
) -> DataFrame:
    """Assign runs to their final buckets. Each range is salted into slices and cogrouped with its splitters."""
    num_slices = ceil(range_starts.step / _BUCKETS_PER_TASK)
    range_start = (
        F.col("bucket") - (F.col("bucket") - range_starts.start) % range_starts.step
    ).alias("bucket")
    range_splitters = splitters.groupBy(range_start).agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )
    range_splitters = range_splitters.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
    )
    packed_runs = packed_runs.withColumn(
        "slice", F.pmod(F.hash("runs"), F.lit(num_slices))
    )

    def assign_buckets(
        group_key: tuple, packed_runs: pa.Table, splitters: pa.Table
    ) -> pa.Table:
        runs = np.frombuffer(
            b"".join(map(decompress, packed_runs["runs"].to_pylist())),
            suffixes.run_type,
        )
        keys = b"".join(key for keys in splitters["keys"].to_pylist() for key in keys)
        runs, bucket_offsets = suffixes.deal(
            runs, np.frombuffer(keys, suffixes.key_type)
        )
        return pa.Table.from_batches(
            [_pack_runs([(runs, group_key[0].as_py() + bucket_offsets)])]
        )

    group_cols = ("bucket", "slice")
    num_partitions = len(range_starts) * num_slices
    packed_runs, range_splitters = (
        df.repartition(num_partitions, *group_cols).groupBy(*group_cols)
        for df in (packed_runs, range_splitters)
    )
    return packed_runs.cogroup(range_splitters).applyInArrow(
        assign_buckets, _PACKED_RUNS_SCHEMA
    )


def _find_repeated_spans(
    suffixes: Suffixes, packed_runs: pa.ChunkedArray
) -> np.ndarray:
    """Find the duplicate spans in a bucket. Large buckets are mostly duplicate runs, which are removed in batches."""
    batches = iter_blocks(
        (decompress(payload.as_py()) for payload in packed_runs),
        _RUN_BATCH_SIZE * suffixes.run_type.itemsize,
    )
    retained, spans = next(batches), []
    for batch in batches:
        runs = np.frombuffer(b"".join(batch), suffixes.run_type)
        duplicate_spans, remaining = suffixes.settle_copies(
            runs, np.arange(len(runs)), np.zeros(len(runs), np.int64)
        )
        retained.append(runs.take(remaining).tobytes())
        spans.append(duplicate_spans)
    return np.concatenate(
        [*spans, suffixes.repeats(np.frombuffer(b"".join(retained), suffixes.run_type))]
    )


def _split_documents(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[Piece]:
    """Split documents into chunks of bounded size, overlapping so that each window falls in exactly one chunk."""
    for batch in batches:
        for doc_id, version, value in zip(
            batch["id"].to_pylist(), batch["version"].to_pylist(), batch["data"]
        ):
            data = value.as_py()
            for offset in range(0, len(data) - length + 1, BLOCK_SIZE):
                yield doc_id, version, offset, data[
                    offset : offset + BLOCK_SIZE + length - 1
                ]


def _pack_runs(dealt: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Group runs by their assigned bucket and serialize each group as one compressed row."""
    runs, buckets = map(np.concatenate, zip(*dealt))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    packed_runs = [
        compress(runs.take(indices).tobytes())
        for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "runs": pa.array(packed_runs, pa.binary()),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    deduped_texts, removed_spans = [], []
    for text, packed_spans in zip(texts, spans):
        data, doc_spans = text.as_py(), _merged(packed_spans.values.to_numpy())
        gaps = zip(
            [0, *(end for _, end in doc_spans)],
            [*(start for start, _ in doc_spans), len(data)],
        )
        deduped_texts.append(b"".join(data[start:end] for start, end in gaps))
        removed_spans.append(doc_spans)
    removed_sizes = pa.array(
        [sum(end - start for start, end in doc_spans) for doc_spans in removed_spans],
        pa.int64(),
    )
    columns = [
        pa.array(deduped_texts, pa.binary()),
        removed_sizes,
        pa.array(removed_spans, _REMOVED_SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "n_removed", "removed"])


def _merged(packed_spans: np.ndarray) -> list[tuple[int, int]]:
    """Unpack sorted spans and merge those that are overlapping or adjacent."""
    if not len(packed_spans):
        return []
    start = packed_spans >> 32
    end = np.maximum.accumulate(packed_spans & 0xFFFFFFFF)
    gaps = np.flatnonzero(start[1:] > end[:-1])
    return list(zip(start[np.r_[0, gaps + 1]].tolist(), end[np.r_[gaps, -1]].tolist()))
