"""Cluster 64-bit values by Hamming distance using a self-join over binary tries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_PER_BATCH = 200_000


class _TrieNodes(NamedTuple):
    """Nodes of path-compressed tries. Values under a node differ only in the low bits set in its `loose` mask."""

    first: np.ndarray
    loose: np.ndarray
    left: np.ndarray


def find_connected_components(
    values: np.ndarray, trie_starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each value with the smallest index in its connected component.

    Two values are linked if they are in the same trie and differ in at most `max_distance` bits. `values` is an
    unsigned array with one sorted, distinct segment per trie, and `trie_starts` holds the offset of each segment.
    Edges are merged incrementally with union-find, so memory does not grow with the number of close pairs.
    """
    parent = np.arange(len(values))
    for a, b in find_close_pairs(values, trie_starts, max_distance):
        while (needs_union := parent[a] != parent[b]).any():
            a = parent[a[needs_union]]
            b = parent[b[needs_union]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
    return parent


def find_close_pairs(
    values: np.ndarray, trie_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for values in the same trie that differ in at most `max_distance` bits.

    Subtrees are traversed in pairs. The Hamming distance over the prefix bits fixed in both is a lower bound for
    their descendants, so a pair is pruned as soon as it exceeds `max_distance`.
    """
    first_index, suffix_mask, left_child = _build_tries(values, trie_starts)
    node_values = values[first_index]
    left_siblings = left_child[suffix_mask > 0]
    stack = [(left_siblings, left_siblings + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIRS_PER_BATCH:
            stack.extend(zip(np.array_split(a, 2), np.array_split(b, 2)))
            continue
        wildcard_mask = suffix_mask[a] | suffix_mask[b]
        is_close = (
            np.bitwise_count((node_values[a] ^ node_values[b]) & ~wildcard_mask)
            <= max_distance
        )
        is_leaf_match = is_close & (wildcard_mask == 0)
        yield first_index[a[is_leaf_match]], first_index[b[is_leaf_match]]
        a = a[is_close & ~is_leaf_match]
        b = b[is_close & ~is_leaf_match]
        if len(a):
            a_is_higher = suffix_mask[a] >= suffix_mask[b]
            child = left_child[np.where(a_is_higher, a, b)]
            other = np.where(a_is_higher, b, a)
            stack.append(
                (np.concatenate([child, child + 1]), np.concatenate([other, other]))
            )


def _build_tries(values: np.ndarray, trie_starts: np.ndarray) -> _TrieNodes:
    """Build the tries breadth-first. Each node covers a range of `values`, and its right child is at `left + 1`."""
    low = trie_starts
    high = np.append(trie_starts[1:], len(values)) - 1
    levels, num_nodes = [], 0
    while len(low):
        suffix_mask = values[low] ^ values[high]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        is_internal = suffix_mask > 0
        num_nodes += len(low)
        levels.append((low, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1)))
        low = low[is_internal]
        high = high[is_internal]
        split_bit = (suffix_mask ^ (suffix_mask >> 1))[is_internal]
        last_zero, first_one = low, high
        while (first_one - last_zero > 1).any():
            middle = (last_zero + first_one) // 2
            is_one = values[middle] & split_bit > 0
            last_zero = np.where(is_one, last_zero, middle)
            first_one = np.where(is_one, middle, first_one)
        low = np.column_stack([low, first_one]).ravel()
        high = np.column_stack([last_zero, high]).ravel()
    return _TrieNodes(*map(np.concatenate, zip(*levels)))
