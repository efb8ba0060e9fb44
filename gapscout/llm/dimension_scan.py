"""Scan vectors one block of dimensions at a time, pruning candidates early (based on Gao and Long 2023).

After a random rotation, the fraction of a squared distance that falls in the first d of D dimensions follows a
Beta(d/2, (D - d)/2) distribution. After each block, an exact test checks the hypothesis that the candidate is as
close as the current k-th nearest neighbour. The candidate is pruned if the hypothesis is rejected.
"""

import itertools
from dataclasses import dataclass
from functools import cache

import numpy as np

_MIN_BLOCK_WIDTH = 16
_MAX_BLOCKS = 16
# Allows for float32 rounding error, so that a candidate tied with the k-th best is never pruned.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SearchSpace:
    """A rotated unit sphere on which maximum inner product search reduces to nearest neighbour search.

    An extra dimension pads each vector to the maximum norm, ``longest`` (Bachrach et al. 2014).
    """

    longest: float
    rotation: np.ndarray

    @classmethod
    def draw(cls, n_dimensions: int, max_norm: float, seed: int) -> "SearchSpace":
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_dimensions + 1,) * 2)
        )
        return cls(max_norm, rotation)

    @property
    def column_blocks(self) -> list[slice]:
        width = len(self.rotation)
        edges = np.linspace(
            0, width, np.clip(width // _MIN_BLOCK_WIDTH, 1, _MAX_BLOCKS) + 1
        ).astype(int)
        return [
            slice(start, stop) for start, stop in itertools.pairwise(edges.tolist())
        ]

    def place_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        norm_padding = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return (np.column_stack([scaled, norm_padding]) @ self.rotation).astype(
            np.float32
        )

    def place_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries
            / np.hypot.reduce(queries, axis=1, initial=0)[:, None]
            @ self.rotation[:-1]
        ).astype(np.float32)


class TopKAccumulator:
    """Track the ``k`` largest inner products for each query, breaking ties by the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = query_ids, queries
        self.scores = np.full((len(queries), k), -np.inf)
        self._ids = np.zeros((len(queries), k), np.int64)

    def offer(
        self,
        query_rows: np.ndarray,
        vector_rows: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score each (``query_rows``, ``vector_rows``) pair and update the top k, skipping pairs with the same id."""
        is_not_self = self.query_ids[query_rows] != ids[vector_rows]
        query_rows = query_rows[is_not_self]
        vector_rows = vector_rows[is_not_self]
        # Sum left to right so that identical vectors get exactly the same score wherever they are processed.
        scores = np.zeros(len(vector_rows))
        for query_column, vector_column in zip(self.queries.T, vectors.T):
            scores += query_column[query_rows] * vector_column[vector_rows]
        updated_rows = np.unique(query_rows)
        k = self.scores.shape[1]
        query_rows = np.concatenate([query_rows, np.repeat(updated_rows, k)])
        scores = np.append(scores, self.scores[updated_rows])
        ids = np.append(ids[vector_rows], self._ids[updated_rows])
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self._ids[updated_rows] = scores[top_k], ids[top_k]

    def offer_all(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score every query against all ``vectors`` and update the top k."""
        approx_scores = np.where(
            self.query_ids[:, None] == ids, -np.inf, self.queries @ vectors.T
        )
        k = self.scores.shape[1]
        threshold = np.partition(np.hstack([approx_scores, self.scores]), -k, axis=1)[
            :, [-k]
        ]
        tolerance = (
            1e-9
            * np.abs(self.queries).sum(axis=1, keepdims=True)
            * np.abs(vectors).max()
        )
        self.offer(*np.nonzero(approx_scores >= threshold - tolerance), ids, vectors)

    def columns(self) -> dict:
        has_result = self.scores > -np.inf
        query_ids = np.repeat(self.query_ids, has_result.sum(axis=1))
        return {
            "query_id": query_ids,
            "vec_id": self._ids[has_result],
            "score": self.scores[has_result],
        }


class DimensionScan:
    """Prune inverted-list candidates for a batch of queries, shrinking each search radius as its top k improves."""

    def __init__(self, space: SearchSpace, top_k: TopKAccumulator, significance: float):
        self._leaders = top_k
        self._scales = np.hypot.reduce(top_k.queries, axis=1, initial=0) * space.longest
        rotated_queries = space.place_queries(top_k.queries)
        self._blocks = [
            np.ascontiguousarray(rotated_queries[:, block])
            for block in space.column_blocks
        ]
        self._critical_shares = [
            critical_share(block.stop, len(space.rotation), significance)
            for block in space.column_blocks
        ]

    def survivors(
        self, query_rows: np.ndarray, blocks: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query row, vector row) pairs that pass the pruning test for all column ``blocks``."""
        radii = 2 - 2 * self._leaders.scores[:, -1] / self._scales
        query_block = self._blocks[0][query_rows]
        first_block = blocks[0]
        distances = (
            (query_block**2).sum(axis=1)[:, None]
            + (first_block**2).sum(axis=1)
            - 2 * query_block @ first_block.T
        )
        positions, vector_rows = np.nonzero(
            distances <= radii[query_rows, None] * self._critical_shares[0] + _TOLERANCE
        )
        query_rows = query_rows[positions]
        distances = distances[positions, vector_rows]
        for query_block, vector_block, critical_value in zip(
            self._blocks[1:], blocks[1:], self._critical_shares[1:]
        ):
            diffs = query_block.take(query_rows, axis=0) - vector_block.take(
                vector_rows, axis=0
            )
            distances = distances + np.einsum("ij,ij->i", diffs, diffs)
            in_range = distances <= radii[query_rows] * critical_value + _TOLERANCE
            query_rows = query_rows[in_range]
            vector_rows = vector_rows[in_range]
            distances = distances[in_range]
        return query_rows, vector_rows


@cache
def critical_share(n_seen: int, n_dimensions: int, significance: float) -> float:
    """Return the fraction of a squared distance that ``n_seen`` dimensions exceed with probability ``significance``."""
    if n_seen == n_dimensions or significance <= 0:
        return 1.0
    fractions = np.linspace(0, 1, 10_001)[1:-1]
    log_density = (n_seen / 2 - 1) * np.log(fractions) + (
        (n_dimensions - n_seen) / 2 - 1
    ) * np.log1p(-fractions)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        fractions[
            np.searchsorted(cumulative_mass, cumulative_mass[-1] * (1 - significance))
        ]
    )
