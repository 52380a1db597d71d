import hashlib
from collections import defaultdict
from itertools import count

import duckdb
import pytest

from bateia.llm import sql
from bateia.llm.exact_dedup import SORTED_SCAN_CONFIG, DigestIndex
from bateia.session import session_settings
from bateia.sources.files import Folder
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import (
    Stopped,
    make_df,
    get_physical_plan,
    collect_rows,
    inject_failure,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "index"), buckets=4)


def test_ignores_only_ascii_case_and_keeps_largest_id(spark, index):
    rows = [
        (1, "Café"),
        (5, "cAFé"),
        (3, "café"),
        (4, "CAFÉ"),
        (6, "café "),
        (7, None),
        (8, ""),
        (None, ""),
    ]
    result_df = index.add(documents(spark, rows))
    assert collect_rows(result_df, *RESULT_COLUMNS) == [
        (1, 5, 3, False),
        (3, 5, 3, False),
        (4, 4, 1, True),
        (5, 5, 3, True),
        (6, 6, 1, True),
        (7, 8, 3, False),
        (8, 8, 3, True),
        (None, 8, 3, False),
    ]
    assert (
        dict(collect_rows(result_df, "doc_id", "digest"))[4]
        == hashlib.sha256("cafÉ".encode()).digest()
    )


def test_keeps_one_copy_of_duplicate_rows(spark, index):
    docs = documents(spark, [(1, "same"), (1, "same"), (1, "SAME"), (None, "alone")])
    assert [kept for _, kept in collect_rows(index.add(docs), "doc_id", "kept")] == [
        False,
        False,
        True,
        True,
    ]
    assert collect_rows(index.drop_duplicates(docs), "doc_id") == [(1,), (None,)]


def test_reopened_index_deduplicates_new_batch_idempotently(spark, index):
    index.add(documents(spark, [(1, "old"), (2, "old"), (3, "other")]))
    for table in spark.sql("SHOW TABLES LIKE 'digest_index_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    reopened = DigestIndex(spark, index.path, buckets=7)
    batch = documents(spark, [(9, "OLD"), (10, "new")])
    for _ in range(2):
        assert collect_rows(reopened.add(batch), *RESULT_COLUMNS) == [
            (9, 2, 1, False),
            (10, 10, 1, True),
        ]
        assert collect_rows(reopened.entries(), "keep_id") == [(2,), (3,), (10,)]
    assert collect_rows(reopened.drop_duplicates(batch)) == [(10, "new")]


def test_rerun_recovers_from_partial_append(spark, index, monkeypatch):
    batch = documents(spark, [(n, f"text {n % 40}") for n in range(80)])
    move_counter = count()
    inject_failure(monkeypatch, Folder, "_move", lambda *_: next(move_counter) == 2)
    with pytest.raises(Stopped):
        index.add(batch)
    assert 0 < index.entries().count() < 40
    assert (
        collect_rows(index.drop_duplicates(batch), "doc_id")
        == collect_rows(index.entries(), "keep_id")
        == [*zip(range(40, 80))]
    )


def test_batches_match_brute_force_without_shuffling_or_sorting_index(
    spark, index, monkeypatch
):
    rows = make_edge_case_rows() + [
        (n, f"{'tT'[n % 2]}ext {n * n % 23}") for n in range(90)
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    actual = collect_rows(index.add(documents(spark, rows), batches=3), *RESULT_COLUMNS)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    def assert_merge_join_plan(num_runs: int) -> None:
        with session_settings(spark, SORTED_SCAN_CONFIG):
            plan = get_physical_plan(
                index.unseen(make_df(spark, "digest binary", [(b"x",)]))
            )
        assert (
            plan.count("SortMergeJoin")
            == plan.count("LeftAnti")
            == plan.count("Bucketed: true")
            == num_runs
        )
        assert plan.count("Exchange") == plan.count(
            "Sort ["
        ) == 1 and index.entries().count() == len(groups)

    inject_failure(monkeypatch, Folder, "touch")
    with pytest.raises(Stopped):
        index.compact()
    assert_merge_join_plan(num_runs=3)
    index.compact()
    assert_merge_join_plan(num_runs=1)
