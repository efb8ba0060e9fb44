"""Sample the small set of suffixes that must be sorted to find every long repeated substring.

A window's *core* is its minimiser (Roberts et al. 2004): the fixed-length substring with the smallest hash.
Identical windows have identical cores at the same offset. Consecutive windows usually share a core and are
grouped into a *segment*, represented by the suffix that starts at that core.
"""

import numpy as np
import pyarrow as pa

from gapscout.llm.arrays import lengths_to_offsets, to_list_array
from gapscout.llm.suffix_runs import common_prefix_length
from gapscout.llm.words import RollingHash

# A segment spans ``length`` bytes from ``start``, with ``n_left`` bytes before its core. ``periodic_to`` is 0, or the
# end offset of a periodic region beginning at ``start``, within which later copies of the segment are omitted.
SEGMENTS_TYPE = (
    "array<struct<start: int, length: int, n_left: int, core: long, periodic_to: int>>"
)
_WINDOWS_PER_BLOCK = 2**16
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def find_segments(texts: list[bytes], window: int, core_length: int) -> pa.Array:
    """Return the segments of each text. Every window is either in a segment or identical to one that is."""
    content = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    run_starts, anchors, core_hashes = _find_minimiser_runs(
        np.frombuffer(content, np.uint8), window, core_length
    )
    has_full_window = np.diff(offsets) >= window
    boundaries = np.union1d(
        run_starts,
        np.append(
            offsets[:-1][has_full_window], offsets[1:][has_full_window] - window + 1
        ),
    )
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window <= offsets[text_indices + 1]
    starts, n_windows, text_indices = (
        boundaries[:-1][in_bounds],
        np.diff(boundaries)[in_bounds],
        text_indices[in_bounds],
    )
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    n_left, core_hashes = anchors[run_indices] - starts, core_hashes[run_indices]

    keep_mask = np.ones(len(starts), bool)
    periodic_to = np.zeros(len(starts), np.int64)
    matches_next = np.all(
        [
            np.diff(values) == 0
            for values in (core_hashes, n_left, n_windows, text_indices)
        ],
        axis=0,
    )
    for first, last in (
        np.flatnonzero(np.diff(matches_next, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        start = starts[first]
        period = n_windows[first]
        end = starts[last] + n_windows[last] + window - 1
        prefix_length = common_prefix_length(
            content[start : end - period], content[start + period : end]
        )
        if prefix_length >= window:
            periodic_to[first] = (
                start + period + prefix_length - offsets[text_indices[first]]
            )
            keep_mask[
                first + 1 : first + 1 + (prefix_length - window + 1) // period
            ] = False

    fields = {
        "start": (starts - offsets[text_indices]).astype(np.int32),
        "length": (n_windows + window - 1).astype(np.int32),
        "n_left": n_left.astype(np.int32),
        "core": core_hashes.view(np.int64),
        "periodic_to": periodic_to.astype(np.int32),
    }
    segments = pa.StructArray.from_arrays(
        [values[keep_mask] for values in fields.values()], list(fields)
    )
    return to_list_array(
        segments, np.bincount(text_indices[keep_mask], minlength=len(texts))
    )


def _find_minimiser_runs(
    content: np.ndarray, window: int, core_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset, core position and core hash of each run of windows that share a core."""
    n_cores = window - core_length + 1
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    last_anchor = -1
    for block_start in range(0, len(content) - window + 1, _WINDOWS_PER_BLOCK):
        block = content[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1]
        hashes = RollingHash(block).between(
            slice(len(block) - core_length + 1), slice(core_length, None)
        )
        # Pack the position into the low bits so the minimum also gives its position and ties go to the leftmost core.
        min_keys = (
            hashes * _HASH_MULTIPLIER
        ) >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < n_cores:
            step = min(span, n_cores - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        starts = np.append(0, np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1)
        positions = (min_keys[starts] & (2**_POSITION_BITS - 1)).astype(np.int64)
        is_new_run = block_start + positions != last_anchor
        runs.append(
            (
                block_start + starts[is_new_run],
                block_start + positions[is_new_run],
                hashes[positions[is_new_run]],
            )
        )
        last_anchor = block_start + positions[-1]
    return tuple(np.concatenate(column) for column in zip(*runs))
