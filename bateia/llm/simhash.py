"""Near-duplicate detection using SimHash (Charikar, 2002) and a similarity join over binary tries.

Fingerprints are deduplicated before the join, so exact duplicates add no join cost. Two fingerprints within
Hamming distance d must match on at least one of d + 1 bit blocks. Each block is used in turn as the trie prefix,
and the resulting subtrees are distributed across tasks. Oversized subtrees are recursively partitioned on their
remaining bits, which bounds the size of every task without losing any matching pair.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bateia.llm.frames import (
    join_by_key,
    select_rows_by_key,
    row_key,
    get_shuffle_partitions,
    materialize,
)
from bateia.llm.hamming_trie import find_connected_components
from bateia.llm.tasks import map_texts, ship_library
from bateia.operators.components import connected_components

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_TRIE_SIZE = 50_000
_TRIE_KEYS = ["mask", "prefix"]
_HASH_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of `text` as a signed 64-bit integer, or 0 if it has no words.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are split on ASCII
    whitespace and A-Z are lowercased. A text with fewer than `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null texts and texts with no words
    have fingerprint 0 and are matched like any other. `component_id` is null only if all ids in the group are null.
    Duplicate rows are preserved, no other columns are read, and empty input returns no rows.
    """
    doc_fingerprints, groups = _build_groups(docs, shingle_words, max_distance)
    component_ids = groups.select(
        "fingerprint", "copies", F.col("leader.doc_id").alias("component_id")
    )
    return join_by_key(doc_fingerprints, component_ids, "fingerprint", "copies").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicate_groups` group, choosing the smallest id and preserving all columns."""
    _, groups = _build_groups(docs, shingle_words, max_distance)
    return select_rows_by_key(
        docs,
        groups.filter(F.col("first.key") == F.col("leader.key")).select("leader.key"),
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_trie_size: int = MAX_TRIE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    Expects distinct `fingerprint` values. Each task emits a spanning forest of its matches, so there are fewer
    edges than trie entries.
    """
    if not 0 <= max_distance < max_trie_size.bit_length():
        raise ValueError(
            f"max_distance must be from 0 to {max_trie_size.bit_length() - 1}"
        )
    spark = fingerprints.sparkSession
    ship_library(spark)
    trie_entries = _partition_into_tries(fingerprints, max_distance, max_trie_size)
    n_shards = max(get_shuffle_partitions(spark), trie_entries.count() // max_trie_size)

    def build_shard_edges(entries: pa.Table) -> pa.Table:
        mask, prefix, hashes = (
            entries[name].to_numpy() for name in (*_TRIE_KEYS, "fingerprint")
        )
        order = np.lexsort((hashes.view(np.uint64), prefix, mask))
        mask = mask[order]
        prefix = prefix[order]
        hashes = hashes[order]
        trie_offsets = np.flatnonzero(
            np.r_[True, (mask[1:] != mask[:-1]) | (prefix[1:] != prefix[:-1])]
        )
        representatives = hashes[
            find_connected_components(
                hashes.view(np.uint64), trie_offsets, max_distance
            )
        ]
        return pa.table(
            {
                "a": hashes[representatives != hashes],
                "b": representatives[representatives != hashes],
            }
        )

    sharded_df = trie_entries.withColumn(
        "shard", F.pmod(F.xxhash64(*_TRIE_KEYS), F.lit(n_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(build_shard_edges, "a long, b long")


def _build_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the (`doc_id`, `fingerprint`) rows and the group assignment of each distinct fingerprint.

    `first` is the document with the smallest key for the fingerprint, and `leader` is the smallest in its group.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    fingerprint_col = map_texts(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words),
        "long",
        raw=True,
    )
    doc_fingerprints = materialize(
        docs.select(
            "doc_id", row_key().alias("key"), fingerprint_col.alias("fingerprint")
        )
    )
    first_doc = F.min(F.struct("key", "doc_id")).alias("first")
    distinct_df = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("copies")
        )
    )

    components = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )
    assignments = distinct_df.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = assignments.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("members")
    )
    return doc_fingerprints.drop("key"), join_by_key(
        assignments, representatives, "component", "members"
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[int]:
    return [fingerprint(text, shingle_words) for text in texts]


def _partition_into_tries(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Replicate fingerprints into tries of at most `max_size` entries, so each pair within `max_distance` shares a trie.

    A trie holds the fingerprints where `fingerprint & mask == prefix`. Only the masks are collected to the driver;
    their number depends on `max_distance` and the split depth, not on the row count.
    """
    entries, masks, tries = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        child_masks = (
            F.lit(_refine_mask(mask, max_distance + 1)).cast("array<long>")
            for mask in masks
        )
        mask_to_children = F.map_from_arrays(
            F.lit(masks).cast("array<long>"), F.array(*child_masks)
        )
        entries = entries.select(
            F.explode(mask_to_children[F.col("mask")]).alias("mask"), "fingerprint"
        )
        entries = entries.withColumn(
            "prefix", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if tries:
            entries = materialize(entries.distinct())
        oversized_df = materialize(
            entries.groupBy(*_TRIE_KEYS)
            .count()
            .filter(F.col("count") > max_size)
            .drop("count")
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, tries, entries)
        tries.append(entries.join(oversized_df, _TRIE_KEYS, "left_anti"))
        entries = entries.join(oversized_df, _TRIE_KEYS, "left_semi")


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of `mask` evenly into `n_blocks` and return `mask` extended by each, as signed integers."""
    unset_bits = [
        -(2**63) if bit == 63 else 1 << bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]
