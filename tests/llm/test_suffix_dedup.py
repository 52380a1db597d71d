import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bateia.llm import suffix_dedup
from bateia.llm.multikey import multikey_quicksort
from bateia.llm.suffix_dedup import _sample_splitters, remove_repeated_passages
from bateia.llm.suffixes import Suffixes
from bateia.session import session_settings
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def brute_force_dedup(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Return the expected document ID, retained bytes and removed spans for each row."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(texts):
        for offset in range(len(data) - length + 1):
            first_seen.setdefault(data[offset : offset + length], sort_key)
    expected = []
    for (doc_id, _), (sort_key, data) in zip(rows, texts):
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if first_seen[data[offset : offset + length]] < sort_key:
                removed_mask[offset : offset + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        expected.append(
            (
                doc_id,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
                list(zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return sorted(expected, key=repr)


def cut(docs_df, **options) -> list[tuple]:
    rows = remove_repeated_passages(docs_df, **options).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed) for row in rows
    )
    return sorted(
        ((row.doc_id, bytes(row.kept), list(map(tuple, row.removed))) for row in rows),
        key=repr,
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11),
        )
    )
)
def test_multikey_quicksort_matches_builtin_sort(items):
    data = np.array([byte for _, string in items for byte in string], np.uint8)
    groups = np.array([group for group, _ in items], np.int64)
    ranks = multikey_quicksort(data, np.arange(len(items)) * 11, 11, groups)
    assert ranks.tolist() == [sorted(items).index(item) for item in items]


def test_removal_requires_fifty_byte_match_with_lower_doc_id(spark):
    passage = generate_text(1, 30).replace("é", "e")
    rows = [
        (1, passage + passage),
        (2, "%" + passage[:49] + "%"),
        (3, "#" + passage[:50] + "#"),
        (0, "x"),
    ]
    assert [(doc_id, spans) for doc_id, _, spans in cut(documents(spark, rows))] == [
        (0, []),
        (1, []),
        (2, []),
        (3, [(1, 51)]),
    ]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes", "passes"),
    [(50, 1_500_000, 2), (50, 3_000, 3), (12, 9_000, 1)],
)
def test_dedup_matches_brute_force_regardless_of_bucketing(
    spark, length, bucket_suffixes, passes
):
    rng = random.Random(5)
    shared_text = generate_text(2, 60)
    rows = make_edge_case_rows() + [
        (9100, generate_text(904, 50_000)[200_000:]),
        (9101, "a" * 70),
        (None, shared_text),
    ]
    for doc_id in range(240):
        start = rng.randrange(100)
        middle = [
            shared_text,
            shared_text[start : start + rng.randrange(40, 120)],
            "ab" * rng.randrange(60),
        ][doc_id % 3]
        rows.append(
            (
                doc_id,
                generate_text(doc_id + 10, rng.randrange(12))
                + middle
                + generate_text(doc_id % 50, 12),
            )
        )
    options = {"length": length, "bucket_suffixes": bucket_suffixes, "passes": passes}
    assert cut(documents(spark, rows), **options) == brute_force_dedup(rows, length)


def test_exceeding_splitter_broadcast_limit_adds_no_extra_scan(spark, monkeypatch):
    rows = [
        (n, generate_text(n, 20) + generate_text(n % 7, 30) + "ab" * n)
        for n in range(60)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        rows_read.add(1)
        return text

    docs_df = documents(spark, rows).withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    scan_counts = []
    for limit in (1_000, 3):
        monkeypatch.setattr(suffix_dedup, "MAX_BROADCAST_SPLITTERS", limit)
        rows_read.value = 0
        assert cut(docs_df, bucket_suffixes=320) == brute_force_dedup(rows)
        scan_counts.append(rows_read.value / len(rows))
    # One scan for sampling, one for each of the two passes, and one to remove the duplicate spans.
    assert scan_counts == [4, 4]


def test_bucket_with_many_duplicates_is_processed_in_chunks(spark):
    rows = [
        (doc_id, generate_text(doc_id % 3, 20) + ("x" * 52 + "y") * 700)
        for doc_id in range(400)
    ]
    assert cut(
        documents(spark, rows, partitions=6), bucket_suffixes=10**8
    ) == brute_force_dedup(rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.text("ab", min_size=1, max_size=4), st.integers(1, 12)),
            max_size=4,
        ),
        max_size=5,
    )
)
def test_periodic_text_spans_match_brute_force(doc_patterns):
    rows = [
        (doc_id, "".join(pattern * count for pattern, count in patterns))
        for doc_id, patterns in enumerate([*doc_patterns, [("a", 14)]])
    ]
    suffixes = Suffixes(14)
    spans = suffixes.repeats(
        suffixes.runs([(i, 0, 0, text.encode()) for i, text in rows if len(text) >= 14])
    )
    covered_offsets = {
        (doc_id, offset)
        for doc_id, _, start, end in spans.tolist()
        for offset in range(start, end)
    }
    assert covered_offsets == {
        (i, offset)
        for i, _, expected_spans in brute_force_dedup(rows, 14)
        for span in expected_spans
        for offset in range(*span)
    }


def test_long_repetition_compresses_to_few_runs():
    assert (
        len(Suffixes(50).runs([(1, 0, 0, b"the " * 50_000), (2, 0, 0, b"a" * 200_000)]))
        <= 5
    )


def test_splitter_count_is_stable_with_many_small_partitions(spark):
    texts_df = documents(spark, [(n, generate_text(n, 200)) for n in range(100)])
    texts_df = texts_df.selectExpr(
        "doc_id AS id", "0 AS version", "cast(text AS binary) AS data"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        assert (
            10
            <= _sample_splitters(texts_df, Suffixes(50), bucket_suffixes=10_000).count()
            <= 14
        )


def test_string_shared_by_all_documents_is_distributed_across_buckets():
    suffixes = Suffixes(50)
    runs = suffixes.runs([(doc_id, 0, 0, b"x" * 50) for doc_id in range(90)])
    _, buckets = suffixes.deal(runs, np.sort(suffixes.keys(runs))[[29, 59]])
    assert [len(list(group)) for _, group in groupby(buckets)] == [30, 30, 30]
