import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bateia.llm import sql
from bateia.llm.sorted_lists import SortedLists
from bateia.llm.vector_search import top_inner_products
from tests.support import make_df, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def quantize_valid_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (vec_id, tuple(math.floor(256 * x) for x in vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    results = []
    for query_id, query in set(quantize_valid_rows(queries)):
        negated_scores = [
            (-sum(map(int.__mul__, query, vector)), n)
            for n, vector in quantize_valid_rows(candidates)
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:k], 1):
            results.append(
                (
                    query_id,
                    rank,
                    vec_id,
                    -negated_score if abs(negated_score) < 2**63 else None,
                )
            )
    return sorted(results)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.integers(1, 6),
    st.integers(1, 8),
    st.sampled_from([2, 50, 2**40]),
)
def test_sorted_list_search_matches_full_matrix_product(
    seed, num_vectors, dim, k, magnitude
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-magnitude, magnitude, (num_vectors, dim))
    queries = rng.integers(-magnitude, magnitude, (50, dim))
    self_indices = rng.integers(0, num_vectors, 50)
    results = SortedLists(vectors.astype(float)).search(
        queries.astype(float), k, (self_indices, self_indices + 1)
    )
    scores = queries.astype(object) @ vectors.astype(object).T
    assert {hit for batch in results for hit in zip(*batch)} == {
        (query_idx, vector_idx, row[vector_idx])
        for query_idx, row in enumerate(scores)
        for vector_idx in sorted(
            set(range(num_vectors)) - {self_indices[query_idx]},
            key=lambda i: (-row[i], i),
        )[:k]
    }


def test_search_stops_early_once_top_k_is_final():
    vectors = np.random.default_rng(0).integers(-3, 3, (900, 8)).astype(float)
    vectors[[5, 700]] = 100
    _, top_indices, depth = SortedLists(vectors).winners(
        np.ones((1, 8)), 2, np.ones((1, 900), bool)
    )
    assert list(top_indices) == [5, 700] and depth == 2


@pytest.mark.parametrize("block_components", [64 * 8, 2**21])
def test_edge_cases_match_brute_force_regardless_of_block_size(spark, block_components):
    rng = random.Random(3)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(6)]) for n in range(60)]
    rows += [(100 + n, rows[0][1]) for n in range(30)]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [0.5],
        [0.3] * 9,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [-1e-9] * 6,
    ]
    rows += [
        *enumerate(edge_cases, 200),
        (None, [9.0] * 6),
        rows[1],
        (-(2**63), [0.9] * 6),
    ]
    queries = rows[:10] + rows[-14:]
    conflicting_columns = ["1 AS row", "2 AS score", "3 AS shard"]
    input_dfs = (
        make_df(spark, VECTOR_SCHEMA, input_rows).selectExpr("*", *conflicting_columns)
        for input_rows in (queries, rows)
    )
    assert collect_rows(
        top_inner_products(*input_dfs, 5, block_components=block_components)
    ) == brute_force_search(queries, rows, 5)


def test_huge_components_are_ranked_exactly(spark):
    rows = [
        (1, [1e300, 1.0]),
        (2, [1e300, 2.0]),
        (3, [1e300, 3.0]),
        (4, [-1e300, 0.0]),
        (5, [0.0, 2.0**22 + 1]),
    ]
    rows += [(6, [0.0, 2.0**22 + 3 / 256]), (7, [-1e300, 1.0])]
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    assert collect_rows(
        top_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_search(rows, rows, 9)


@pytest.mark.parametrize(("asked", "offered"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_query_without_candidates_returns_no_rows(spark, asked, offered):
    result_df = top_inner_products(
        *(
            make_df(spark, VECTOR_SCHEMA, [(1, [1.0])] * count)
            for count in (asked, offered)
        ),
        5,
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.isEmpty()


@pytest.mark.parametrize("k", [1, 5, 700])
@pytest.mark.parametrize(
    "shape", ["dense", "sparse", "heavy-tailed", "negative", "zero", "huge"]
)
def test_top_k_is_exact_across_value_distributions(shape, k):
    rng = np.random.default_rng(3)
    normal = rng.normal(size=(600, 8))
    nonzero_mask = rng.random(normal.shape) < 0.02
    vectors = {
        "dense": 30 * normal,
        "sparse": 30 * normal * nonzero_mask,
        "heavy-tailed": 30 * normal * rng.pareto(0.7, (600, 1)),
        "negative": -30 * np.abs(normal) * nonzero_mask,
        "zero": 0 * normal,
        "huge": 1e300 * normal * nonzero_mask,
    }[shape].round()
    weights = np.vstack([rng.integers(-9, 10, (20, 8)), np.zeros(8), np.ones(8)])
    candidate_mask = rng.random((len(weights), 600)) < 0.9
    candidate_mask[0] = False
    query_indices, vector_indices, _ = SortedLists(vectors).winners(
        weights, k, candidate_mask
    )
    for query_idx, row in enumerate(weights):
        scores = [
            sum(int(w) * int(x) for w, x in zip(row, vector)) for vector in vectors
        ]
        expected = sorted(
            np.flatnonzero(candidate_mask[query_idx]), key=lambda i: (-scores[i], i)
        )[:k]
        assert sorted(vector_indices[query_indices == query_idx]) == sorted(expected)


def test_sparse_list_scan_stops_after_nonzero_values():
    rng = np.random.default_rng(4)
    vectors = rng.integers(1, 200, (20_000, 16)) * (rng.random((20_000, 16)) < 0.01)
    weights = rng.integers(-9, 10, (30, 16)).astype(float)
    query_indices, _, depth = SortedLists(vectors.astype(float)).winners(
        weights, 5, np.ones((30, 20_000), bool)
    )
    assert len(query_indices) == 150 and depth < 300


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10**6), st.integers(1, 5), st.sampled_from([3, 2**12, 2**24, 2**30])
)
def test_duplicates_and_float32_near_ties_are_ranked_exactly(seed, k, magnitude):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-magnitude, magnitude, 7) + rng.integers(-1, 2, (400, 7))
    weights = rng.integers(-99, 100, (1, 7))
    candidate_mask = rng.random((1, 400)) < rng.choice([0.02, 0.5, 1])
    _, top_indices, _ = SortedLists(vectors.astype(float)).winners(
        weights.astype(float), k, candidate_mask
    )
    ranked_indices = np.argsort(-(vectors @ weights[0]), kind="stable")
    assert sorted(top_indices) == sorted(
        ranked_indices[candidate_mask[0, ranked_indices]][:k]
    )
