"""Multikey quicksort (Bentley and Sedgewick, 1997) over numpy arrays."""

import numpy as np

from bateia.llm.tasks import start_offsets

WORD_BYTES = 8


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return the rank of each string `data[start : start + length]`: the number of strings that sort before it.

    Strings are ordered by their group id in `groups` first. Equal strings within a group share a rank. `length` must
    be at least 8, because keys are 8-byte words. Each iteration splits all active partitions three ways, and only
    the items equal to their pivot advance to the next word.
    """
    ranks = np.empty(len(starts), np.int64)
    if not len(starts):
        return ranks
    words = np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=(1,))
    # Each partition uses its last item as the pivot, so shuffling once up front randomises every pivot.
    indices = np.random.default_rng(0).permutation(len(starts))
    keys = words[starts[indices]].astype(np.uint64)
    partition_ids = (
        np.zeros(len(indices), np.int64) if groups is None else groups[indices]
    )
    sizes = np.bincount(partition_ids)
    offsets = start_offsets(sizes)
    depth = np.zeros(len(sizes), np.int64)
    while True:
        is_active = (sizes > 1) & (depth < length)
        is_pending = is_active[partition_ids]
        done = np.flatnonzero(~is_pending)
        ranks[indices[done]] = offsets[partition_ids[done]]
        if len(done) == len(indices):
            return ranks
        indices = indices[is_pending]
        keys = keys[is_pending]
        partition_ids = (np.cumsum(is_active) - 1)[partition_ids[is_pending]]
        offsets = offsets[is_active]
        depth = depth[is_active]

        pivots = np.empty(len(offsets), np.uint64)
        pivots[partition_ids] = keys
        pivots = pivots[partition_ids]
        equal = np.flatnonzero(keys == pivots)
        partition_ids = 3 * partition_ids + 2 * (keys > pivots)
        partition_ids[equal] += 1
        sizes = np.bincount(partition_ids, minlength=3 * len(offsets))
        offsets = np.repeat(offsets, 3)
        depth = np.repeat(depth, 3)
        offsets[1::3] += sizes[0::3]
        offsets[2::3] = offsets[1::3] + sizes[1::3]
        depth[1::3] += WORD_BYTES
        keys[equal] = words[
            starts[indices[equal]]
            + np.minimum(depth[partition_ids[equal]], length - WORD_BYTES)
        ]
