"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to tokens, and a UTF-8 state machine.

A token sequence is a valid BPE encoding if and only if each adjacent pair would stay unmerged in isolation
(Berglund, Martens and van der Merwe 2024). A nondeterministic transducer can therefore hypothesize token boundaries
and check each token against the previous one. The full subset construction is far too large to build, but real text
visits only a small part of it, so states are built lazily. A token is emitted as soon as all active hypotheses agree
on it. The required lookahead depends on the vocabulary, not on the text.
"""

import base64
import bisect
import itertools
import math
import struct
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from gapscout.llm.arrays import lengths_to_offsets

# Transitions are cached too, so only lookups shared by many states are worth keeping in worker memory.
_MAX_CACHED_PREFIXES = 2**15
# The tokens read but not yet emitted, and the prefix of the next token.
Hypothesis = tuple[tuple[bytes, ...], bytes]


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    fields = (line.rpartition(b" ") for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in fields}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return ranks


class MergeRules:
    """Rules for which tokens may be adjacent, computed lazily from their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._in_order = sorted(ranks)
        self._merges = cache(self._merges)
        self.may_start = lru_cache(_MAX_CACHED_PREFIXES)(self.may_start)

    def may_follow(self, prev_token: bytes | None, token: bytes) -> bool:
        """Return whether BPE produces ``token`` from its bytes, and both tokens when ``prev_token`` precedes it."""
        right = self._merges(token)
        if right is None or prev_token is None:
            return right is not None
        left, i, j = self._merges(prev_token), 0, 0
        while True:
            (left_rank, _, last_part), (right_rank, first_part, _) = left[i], right[j]
            boundary_rank = self.ranks.get(last_part + first_part, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def may_start(self, prev_token: bytes | None, prefix: bytes) -> bool:
        """Return whether any longer token starting with ``prefix`` may follow ``prev_token``."""
        for index in range(
            bisect.bisect_right(self._in_order, prefix), len(self._in_order)
        ):
            if not self._in_order[index].startswith(prefix):
                break
            if self.may_follow(prev_token, self._in_order[index]):
                return True
        return False

    def _merges(self, token: bytes) -> list[tuple[float, bytes, bytes]] | None:
        """Return the rank and pre-merge first and last parts of each merge building ``token``, or None if unreachable."""
        parts = [token[i : i + 1] for i in range(len(token))]
        merges = []
        while len(parts) > 1:
            rank, pos = min(
                (self.ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(itertools.pairwise(parts))
            )
            if rank == math.inf:
                return None
            merges.append((rank, parts[0], parts[-1]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*merges, (math.inf, token, token)]


class MergeTransducer:
    """A lazily determinised BPE transducer. Its state cache is cleared and rebuilt on reaching ``max_transitions``."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 250_000):
        self._rules = MergeRules(ranks)
        self._max_transitions = max_transitions
        self._forget()

    @property
    def n_states(self) -> int:
        return len(self._states)

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece of text as little-endian 32-bit token ids. A piece that is itself a token is not split."""
        if piece in self._rules.ranks:
            return self._packed([piece])
        transitions = self._transitions
        state = 0
        emitted = []
        for byte in piece:
            try:
                state, ids = transitions[state + byte]
            except KeyError:
                state, ids = self._determinise(state, byte)
                transitions = self._transitions
            emitted.append(ids)
        return b"".join(emitted) + self._states[state][1]

    def _determinise(self, state: int, byte: int) -> tuple[int, bytes]:
        hypotheses = self._states[state][0]
        rules = self._rules
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._number(hypotheses)
        active = []
        for tokens, prefix in hypotheses:
            prev_token, prefix = tokens[-1] if tokens else None, prefix + bytes([byte])
            if rules.may_start(prev_token, prefix):
                active.append((tokens, prefix))
            if prefix in rules.ranks and rules.may_follow(prev_token, prefix):
                # This holds for exactly one hypothesis, because the bytes read so far have a unique encoding.
                complete = (*tokens, prefix)
        n_common = len(complete)
        for tokens, _ in active:
            while tokens[:n_common] != complete[:n_common]:
                n_common -= 1
        next_hypotheses = tuple(
            (tokens[n_common:], prefix) for tokens, prefix in [*active, (complete, b"")]
        )
        self._transitions[state + byte] = transition = self._number(
            next_hypotheses
        ), self._packed(complete[:n_common])
        return transition

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Get or assign the id of a state, keyed by its last hypothesis, which encodes its pending bytes.

        Ids are multiples of 256 so that ``state + byte`` is a unique transition key.
        """
        pending = hypotheses[-1][0]
        if pending not in self._numbers:
            self._numbers[pending] = state_id = self.n_states * 256
            self._states[state_id] = hypotheses, self._packed(pending)
        return self._numbers[pending]

    def _packed(self, tokens: Sequence[bytes]) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *map(self._rules.ranks.get, tokens))

    def _forget(self) -> None:
        self._transitions, self._numbers, self._states = {}, {}, {}
        self._number((((), b""),))


# Well-formed UTF-8 per table 3-7 of the Unicode standard. Maps each lead byte to a state: the valid range of the
# next byte and the number of continuation bytes remaining.
_UTF8_LEAD_BYTE_STATES = {
    **dict.fromkeys(range(0xC2, 0xE0), (0x80, 0xBF, 1)),
    **dict.fromkeys(range(0xE0, 0xF0), (0x80, 0xBF, 2)),
    **dict.fromkeys(range(0xF0, 0xF5), (0x80, 0xBF, 3)),
    0xE0: (0xA0, 0xBF, 2),
    0xED: (0x80, 0x9F, 2),
    0xF0: (0x90, 0xBF, 3),
    0xF4: (0x80, 0x8F, 3),
}
_UTF8_INITIAL_STATE = (0, 0, 0)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class StreamDecoder:
    """Incrementally decode token ids to text, buffering the bytes of an incomplete character until the next token."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        # The last entry is the fallback for out-of-vocabulary ids.
        tokens = [
            tokens_by_id.get(token_id, _REPLACEMENT_CHAR.encode())
            for token_id in range(max(tokens_by_id) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = np.array([len(token) for token in tokens])
        self._waiting = b""

    def feed(self, ids: np.ndarray) -> str:
        """Return the characters completed by ``ids``, with U+FFFD for unknown ids and ill-formed bytes."""
        ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._tokens) - 1
        )
        n_bytes = lengths_to_offsets(self._lengths[ids])[-1]
        data = self._waiting + (
            self._tokens.take(ids).buffers()[2][:n_bytes].to_pybytes()
            if n_bytes
            else b""
        )
        n_complete = len(data) - _count_incomplete_utf8_bytes(data)
        self._waiting = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder for a new stream."""
        buffered, self._waiting = self._waiting, b""
        return _REPLACEMENT_CHAR if buffered else ""


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the trailing bytes of an incomplete character. Only the last three bytes affect the result."""
    (min_byte, max_byte, n_remaining), n_read = _UTF8_INITIAL_STATE, 0
    for byte in data[-3:]:
        if n_remaining and min_byte <= byte <= max_byte:
            (min_byte, max_byte, n_remaining), n_read = (
                0x80,
                0xBF,
                n_remaining - 1,
            ), n_read + 1
        else:
            (min_byte, max_byte, n_remaining), n_read = (
                _UTF8_LEAD_BYTE_STATES.get(byte, _UTF8_INITIAL_STATE),
                1,
            )
    return n_read if n_remaining else 0
