import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from bateia.llm.hamming_trie import find_close_pairs
from bateia.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import make_df, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_distance(values, max_distance: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = reference_connected_components(
        distinct, find_pairs_within_distance(distinct)
    )

    def get_canonical_id(value: int) -> int | None:
        return min(
            (
                i
                for i, other in fingerprints
                if components[other] == components[value] and i is not None
            ),
            default=None,
        )

    return sorted(
        ((doc_id, value, get_canonical_id(value)) for doc_id, value in fingerprints),
        key=repr,
    )


def generate_clustered_values(seed: int) -> list[int]:
    """Generate unrelated values and bit-flip random walks with steps on both sides of the Hamming distance threshold."""
    rng, values = random.Random(seed), {0, 2**64 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(50):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3, 4]))
            )
            values.add(value)
    return sorted(values | {value ^ 2**63 for value in range(200)})


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_finds_each_close_pair_once(distance):
    values = generate_clustered_values(distance)
    batches = find_close_pairs(np.array(values, np.uint64), np.array([0]), distance)
    actual = [
        tuple(sorted((values[a], values[b])))
        for batch in batches
        for a, b in zip(*batch)
    ]
    assert sorted(actual) == find_pairs_within_distance(values, distance)


@pytest.mark.parametrize("max_trie_size", [50_000, 100])
def test_splitting_large_tries_preserves_connected_components(spark, max_trie_size):
    values = np.array(generate_clustered_values(9), np.uint64).view(np.int64).tolist()
    edges = collect_rows(
        link_fingerprints(
            make_df(spark, "fingerprint long", zip(values)), 3, max_trie_size
        )
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, find_pairs_within_distance(values))


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    base_text = generate_text(1, 900)
    rows = (
        make_edge_case_rows()
        + [(n, f"{base_text} tail{n}") for n in range(20)]
        + [(30, base_text.upper()), (31, generate_text(2, 900))]
    )
    docs = documents(spark, rows)
    expected = expected_groups(rows)
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in collect_rows(find_near_duplicate_groups(docs))
    ]
    assert sorted(actual, key=repr) == expected
    deduplicated_rows = collect_rows(drop_near_duplicates(docs))
    assert set(deduplicated_rows) <= set(rows)
    # The two texts with ID 9005 belong to different groups.
    assert sorted((doc_id for doc_id, _ in deduplicated_rows), key=repr) == sorted(
        [*{group for *_, group in expected}, 9005], key=repr
    )
