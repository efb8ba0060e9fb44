"""Exact Jaccard similarity join within a single task, using set relations (Wang, Qin, Lin, Zhang and Chang 2017).

*Index-level skipping.* Each inverted list is split into blocks of equal-size sets, sorted by token position.
Once a position is too late to reach the required overlap, the rest of the block is skipped.

*Answer-level skipping.* A pivot set probes the index with a relaxed threshold. By the triangle inequality, its
candidates then include the matches of every highly similar set. Those neighbours never probe the index: their
overlaps are derived from the pivot's overlaps and the few tokens in which they differ from it.
"""

from collections.abc import Iterator

import numpy as np

from gapscout.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


class SkipIndex:
    """Inverted index over the prefixes of non-empty sets, for a similarity threshold of ``min_percent``."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, min_percent: int):
        self.sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        self._percent = min_percent
        # Assign token IDs in ascending order of frequency, and sort each set's tokens by ID.
        _, inverse, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        set_ids = lengths_to_parent_indices(sizes)
        ranks = np.argsort(np.argsort(counts, kind="stable"))
        self._tokens = np.sort(set_ids << 32 | ranks[inverse]) & 0xFFFFFFFF
        self._place_in_probe = np.full(len(counts), -1)

        positions = np.arange(len(elements)) - self._offsets[set_ids]
        prefix_indices = np.flatnonzero(
            (sizes[set_ids] - positions) * 100 >= sizes[set_ids] * min_percent
        )
        token_and_size = (
            self._tokens[prefix_indices] << 32 | sizes[set_ids[prefix_indices]]
        )
        self._blocks, block_ids = np.unique(token_and_size, return_inverse=True)
        order = np.argsort(
            block_and_position := block_ids << 32 | positions[prefix_indices]
        )
        self._entries = block_and_position[order]
        self._entry_sets = set_ids[prefix_indices][order]

    def candidates(self, probe: int) -> np.ndarray:
        """Return the sets that pass the prefix, size and position filters for ``probe``, including itself."""
        size, percent = self.sizes[probe], self._percent
        min_size = -(-size * percent // 100)
        prefix = self._tokens[
            self._offsets[probe] : self._offsets[probe + 1] - min_size + 1
        ]
        max_sizes = (size - np.arange(len(prefix))) * (100 + percent) // percent - size
        first_blocks = np.searchsorted(self._blocks, prefix << 32 | min_size)
        block_ids = concat_ranges(
            first_blocks,
            np.searchsorted(self._blocks, prefix << 32 | max_sizes, "right"),
        )
        set_sizes = self._blocks[block_ids] & 0xFFFFFFFF
        min_overlaps = -(-(size + set_sizes) * percent // (100 + percent))
        scan_stops = np.searchsorted(
            self._entries, block_ids << 32 | set_sizes - min_overlaps, "right"
        )
        return np.unique(
            self._entry_sets[
                concat_ranges(
                    np.searchsorted(self._entries, block_ids << 32), scan_stops
                )
            ]
        )

    def differences(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's symmetric difference with ``probe``, as indices into ``candidates`` and tokens."""
        probe_tokens = self._tokens[self._offsets[probe] : self._offsets[probe + 1]]
        tokens = self._tokens[
            concat_ranges(self._offsets[candidates], self._offsets[candidates + 1])
        ]
        set_indices = lengths_to_parent_indices(self.sizes[candidates])
        self._place_in_probe[probe_tokens] = np.arange(len(probe_tokens))
        positions = self._place_in_probe[tokens]
        self._place_in_probe[probe_tokens] = -1
        is_extra = positions < 0
        is_missing = np.ones((len(candidates), len(probe_tokens)), bool)
        is_missing[set_indices[~is_extra], positions[~is_extra]] = False
        missing_sets, missing_positions = np.nonzero(is_missing)
        return np.concatenate([set_indices[is_extra], missing_sets]), np.concatenate(
            [tokens[is_extra], probe_tokens[missing_positions]]
        )


def find_similar_sets(
    elements: np.ndarray, sizes: np.ndarray, query_mask: np.ndarray, min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set in ``query_mask`` with all sets at least ``min_percent`` similar to it, including itself."""
    radius = min(100 - min_percent, min_percent // 3)
    index = SkipIndex(elements, sizes, min_percent - radius)
    is_pending = query_mask.copy()

    def is_similar(
        set_id: int, other_ids: np.ndarray, distances: np.ndarray, percent: int
    ) -> np.ndarray:
        size_sums = sizes[set_id] + sizes[other_ids]
        return (size_sums - distances) * 100 >= (size_sums + distances) * percent

    for pivot in np.flatnonzero(query_mask):
        if not is_pending[pivot]:
            continue
        is_pending[pivot] = False
        candidates = index.candidates(pivot)
        set_indices, tokens = index.differences(pivot, candidates)
        distances = np.bincount(set_indices, minlength=len(candidates))
        yield pivot, candidates[is_similar(pivot, candidates, distances, min_percent)]

        neighbours = np.flatnonzero(
            is_pending[candidates]
            & is_similar(pivot, candidates, distances, 100 - radius)
        )
        is_pending[candidates[neighbours]] = False
        for neighbour, n_shared in zip(
            neighbours,
            _count_shared_differences(set_indices, tokens, distances, neighbours),
        ):
            # Two sets differ on a token if and only if exactly one of them differs from the pivot on it.
            neighbour_distances = distances + distances[neighbour] - 2 * n_shared
            yield candidates[neighbour], candidates[
                is_similar(
                    candidates[neighbour], candidates, neighbour_distances, min_percent
                )
            ]


def _count_shared_differences(
    set_indices: np.ndarray,
    tokens: np.ndarray,
    distances: np.ndarray,
    neighbours: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each neighbour, yield how many of its differences from the pivot it shares with each candidate."""
    postings = np.sort(tokens << 32 | set_indices)
    tokens_by_set = tokens[np.argsort(set_indices, kind="stable")]
    offsets = lengths_to_offsets(distances)
    for neighbour in neighbours:
        diff_tokens = tokens_by_set[offsets[neighbour] : offsets[neighbour + 1]]
        matches = concat_ranges(
            np.searchsorted(postings, diff_tokens << 32),
            np.searchsorted(postings, (diff_tokens + 1) << 32),
        )
        yield np.bincount(postings[matches] & 0xFFFFFFFF, minlength=len(distances))
