"""Top-k inner product search over integer vectors using No Random Access (NRA: Fagin, Lotem and Naor, 2003).

Each dimension has a list of the vectors sorted by descending magnitude of that component, which supports both positive
and negative query weights. All lists are scanned in lockstep. The components read so far give a vector's partial score,
and each unread component is no larger in magnitude than the next entry of its list, which gives lower and upper bounds
on the score. A vector is pruned once its upper bound falls below the k-th highest lower bound. Unseen vectors, which
have not yet appeared in any list, share one upper bound and need no per-vector work. The scan stops once they are
pruned and only k candidates remain per query. Exact scores are then computed for those candidates only.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_QUERY_BATCH_SIZE = 48
# Bounds are checked when magnitudes drop to these fractions of the first entries, and at the end of the lists.
_LEVELS = np.array([1 / 16, 1 / 128, 1 / 1024, 0])
_CANDIDATES_PER_RANK = 8


@dataclass(frozen=True)
class _ScanState:
    """State after scanning the lists to `depth`.

    `frontier` holds the next magnitude in each list, and `newcomers` the indices of vectors first seen in this step.
    """

    depth: int
    seen: np.ndarray
    unread: np.ndarray
    frontier: np.ndarray
    newcomers: np.ndarray

    def contenders(
        self,
        queries: np.ndarray,
        k: int,
        allowed: np.ndarray,
        max_magnitudes: np.ndarray,
    ) -> np.ndarray:
        """Prefilter the newly seen vectors, keeping those that could reach the top k for at least one query.

        The k-th highest lower bound of any subset is a valid pruning threshold, so upper bounds are computed for all
        new vectors but lower bounds only for the best one in each of a few chunks. Both use float32, with a margin
        above the worst-case rounding error derived from `max_magnitudes`, the largest magnitude in each list.
        """
        n_chunks = _CANDIDATES_PER_RANK * k
        if not (chunk_size := len(self.newcomers) // n_chunks):
            return self.newcomers
        unread_bounds = np.abs(queries) * self.frontier
        upper_weights, lower_weights = (
            np.hstack([queries, sign * unread_bounds]).astype(np.float32)
            for sign in (1, -1)
        )
        upper = upper_weights @ self._shown.T
        best_idx = upper[:, : n_chunks * chunk_size].reshape(
            -1, n_chunks, chunk_size
        ).argmax(axis=2) + chunk_size * np.arange(n_chunks)
        lower = np.einsum("qld,qd->ql", self._shown[best_idx], lower_weights)
        lower[~np.take_along_axis(allowed, self.newcomers[best_idx], axis=1)] = -np.inf
        margin = (
            4
            * (queries.shape[1] + 2)
            * np.finfo(np.float32).eps
            * (np.abs(queries) @ max_magnitudes)
        )
        threshold = (np.partition(lower, -k, axis=1)[:, -k] - margin).astype(np.float32)
        return self.newcomers[(upper >= threshold[:, None]).any(axis=0)]

    @cached_property
    def _shown(self) -> np.ndarray:
        return np.hstack(
            [self.seen[self.newcomers], self.unread[self.newcomers]], dtype=np.float32
        )


class SortedLists:
    """Per-dimension sorted lists over `vectors`, given as integer-valued doubles. Ties are broken by lowest index."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.owners = np.argsort(-np.abs(vectors), axis=0)
        self.values = np.take_along_axis(vectors, self.owners, axis=0)
        mean_magnitudes = (np.abs(self.values) / vectors.shape[1]).sum(axis=1)
        depths = np.searchsorted(
            -mean_magnitudes, -_LEVELS * mean_magnitudes.max(initial=0)
        )
        self._depths = sorted({*depths.tolist(), len(vectors)})
        self._readings: list[_ScanState] = []

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ranges: tuple[np.ndarray, np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query index, vector index, score) arrays with the top `k` vectors for each query.

        `excluded_ranges` holds the [start, end) range of vector indices to skip for each query.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            indices = np.arange(len(self.vectors))
            allowed = (indices < excluded_ranges[0][batch, None]) | (
                indices >= excluded_ranges[1][batch, None]
            )
            to_exact = self._exact_form(queries[batch])
            query_idx, vector_idx, _ = self.winners(queries[batch], k, allowed)
            yield start + query_idx, vector_idx, (
                to_exact(queries[batch][query_idx]) * to_exact(self.vectors[vector_idx])
            ).sum(axis=1)

    def winners(
        self, queries: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the query and vector indices of each query's top `k` `allowed` vectors, and the final scan depth."""
        to_exact = self._exact_form(queries)
        # Break ties by scaling scores by the number of vectors and subtracting the vector index.
        weights = len(self.vectors) * to_exact(queries)
        candidates = np.zeros(0, np.int64)
        is_active = np.zeros((len(queries), 0), bool)
        unseen_can_qualify = np.ones((len(queries), 1), bool)
        for state in self._read():
            if unseen_can_qualify.any():
                new_candidates = state.newcomers
                if weights.dtype != object:
                    new_candidates = state.contenders(
                        queries, k, allowed, np.abs(self.values[0])
                    )
                candidates = np.r_[candidates, new_candidates]
                is_active = np.hstack(
                    [
                        is_active,
                        allowed.take(new_candidates, axis=1) & unseen_can_qualify,
                    ]
                )
            if len(candidates) < k:
                continue
            unread_bounds = np.abs(weights) * to_exact(state.frontier)
            partial_scores = weights @ to_exact(state.seen[candidates]).T - candidates
            slack = unread_bounds @ state.unread[candidates].T.astype(weights.dtype)
            threshold = np.partition(
                np.where(is_active, partial_scores - slack, -np.inf), -k, axis=1
            )[:, [-k]]
            is_active &= partial_scores + slack >= threshold
            unseen_can_qualify &= unread_bounds.sum(axis=1, keepdims=True) >= threshold
            keep_mask = is_active.any(axis=0)
            candidates = candidates[keep_mask]
            is_active = is_active[:, keep_mask]
            if not unseen_can_qualify.any() and (is_active.sum(axis=1) <= k).all():
                break
        query_idx, candidate_idx = np.nonzero(is_active)
        return query_idx, candidates[candidate_idx], state.depth

    def _read(self) -> Iterator[_ScanState]:
        """Yield the scan state at each depth. States are computed lazily and cached for later queries."""
        for step, depth in enumerate(self._depths):
            if step == len(self._readings):
                self._readings.append(self._read_down_to(depth))
            yield self._readings[step]

    def _read_down_to(self, depth: int) -> _ScanState:
        n_vectors, n_dims = shape = self.vectors.shape
        start = 0
        seen = np.zeros(shape)
        unread = np.ones(shape, bool)
        if self._readings:
            prev_state = self._readings[-1]
            start = prev_state.depth
            seen = prev_state.seen.copy()
            unread = prev_state.unread.copy()
        was_unseen = unread.all(axis=1)
        np.put_along_axis(
            seen, self.owners[start:depth], self.values[start:depth], axis=0
        )
        np.put_along_axis(unread, self.owners[start:depth], False, axis=0)
        frontier = np.abs(self.values[depth]) if depth < n_vectors else np.zeros(n_dims)
        return _ScanState(
            depth,
            seen,
            unread,
            frontier,
            np.flatnonzero(was_unseen & ~unread.all(axis=1)),
        )

    def _exact_form(self, queries: np.ndarray):
        """Return a converter that keeps all bounds exact, using doubles if precise enough, else Python integers."""
        max_product = int(np.abs(queries).max(initial=1)) * int(
            np.abs(self.values[:1]).max(initial=1)
        )
        if 2 * max_product * self.vectors.size < 2**53:
            return np.asarray
        return np.frompyfunc(int, 1, 1)
