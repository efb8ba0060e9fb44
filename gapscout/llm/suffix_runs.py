"""Front coding, longest common prefix (LCP) aware merging, and duplicate detection for sorted runs of suffixes."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_EXHAUSTED = -1


def common_prefix_length(a: bytes, b: bytes, start: int = 0) -> int:
    """Return the common prefix length of two strings, assuming their first ``start`` bytes are equal."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[start:length]) ^ int.from_bytes(b[start:length])
    return length - (difference.bit_length() + 7) // 8


def front_encode(strings: Iterable[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode each string as its common prefix length with the previous string and its remaining bytes."""
    lcps, tails, previous = [], [], b""
    for string in strings:
        lcps.append(common_prefix_length(previous, string))
        tails.append(string[lcps[-1] :])
        previous = string
    return lcps, tails


def front_decode(lcps: Iterable[int], tails: Iterable[bytes]) -> Iterator[bytes]:
    string = b""
    for lcp, tail in zip(lcps, tails):
        yield (string := string[:lcp] + tail)


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple[int, tuple]]:
    """Merge sorted runs with an LCP-aware loser tree (Bingmann, Eberle and Sanders 2017).

    Each entry starts with ``(lcp, string)``, where ``lcp`` is relative to the previous string in its run. Entries are
    yielded in sorted order, each with its LCP in the merged order. Each run head tracks its LCP with the last string
    it lost to. On the winner's path that is the string just yielded, so the head with the longer LCP is the smaller
    one. Bytes are compared only on a tie, and only beyond the known prefix.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    lcps = [0 if head else _EXHAUSTED for head in heads]

    def compare_heads(i: int, j: int) -> tuple[int, int]:
        if lcps[i] != lcps[j] or lcps[i] == _EXHAUSTED:
            return (i, j) if lcps[i] > lcps[j] else (j, i)
        lcp = common_prefix_length(heads[i][1], heads[j][1], lcps[i])
        if heads[i][1][lcp : lcp + 1] > heads[j][1][lcp : lcp + 1]:
            i, j = j, i
        lcps[j] = lcp
        return i, j

    n = len(runs)
    winners = [0] * n + list(range(n))
    losers = [0] * n
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if n else None
    while winner is not None and heads[winner]:
        yield lcps[winner], heads[winner]
        heads[winner] = head = next(iterators[winner], None)
        lcps[winner] = head[0] if head else _EXHAUSTED
        node = (n + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2


def find_repeated_windows(
    lcps: np.ndarray, left_contexts: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the suffixes whose start is covered by a ``window``-byte substring shared with another suffix.

    Suffixes must be sorted. ``lcps`` holds the LCPs of adjacent suffixes, and ``left_contexts`` the bytes before each
    suffix, reversed. Two suffixes share the window at left offset k if they match for k bytes to the left and
    ``window - k`` bytes to the right. Returns the matching suffixes' indices and the maximum and minimum k of each.
    """
    n = len(left_contexts)
    left_order = np.array(sorted(range(n), key=left_contexts.__getitem__), np.int64)
    left_lcps = np.array(front_encode(left_contexts[i] for i in left_order)[0])
    left_group_ids = np.empty(n, np.int64)
    max_offsets = np.full(n, -1)
    min_offsets = np.full(n, window)
    for offset in range(max(window - lcps.max(), 0), left_lcps.max() + 1):
        left_group_ids[left_order] = np.cumsum(left_lcps < offset)
        group_ids = np.cumsum(lcps < window - offset) << 32 | left_group_ids
        order = np.argsort(group_ids, kind="stable")
        pair_starts = np.flatnonzero(np.diff(group_ids[order]) == 0)
        duplicates = np.append(order[pair_starts], order[pair_starts + 1])
        max_offsets[duplicates], min_offsets[duplicates] = offset, np.minimum(
            min_offsets[duplicates], offset
        )
    indices = np.flatnonzero(max_offsets >= 0)
    return indices, max_offsets[indices], min_offsets[indices]
