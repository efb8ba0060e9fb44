"""Vectorized word splitting and hashing for batches of texts."""

import hashlib
import sys
import unicodedata
from functools import cache, cached_property

import numpy as np

from gapscout.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_binary_array,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_N_CACHED_POWERS = 2**20
# A polynomial hash modulo 2**64 has known collisions among much longer strings.
_MAX_ROLLING_HASH_WORD_LENGTH = 128
# All letters and digits are in the first four Unicode planes.
_N_CLASSIFIED_CODE_POINTS = 0x40000
# Kana and Han, which are written without spaces.
_UNSPACED_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))


class RollingHash:
    """Polynomial rolling hash over an array of unsigned integers. Hashes any substring in constant time."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        powers, self._inverse_powers = (
            _get_cached_powers() if n <= _N_CACHED_POWERS else _compute_powers(n)
        )
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(
            np.multiply(symbols, powers[:n], out=self._sums[1:]), out=self._sums[1:]
        )

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]


class Characters:
    """The code points of a batch of texts in one flat array, with a newline after each text."""

    def __init__(self, texts: list[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.counts = np.array([len(text) + 1 for text in texts], np.int64)
        self.offsets = lengths_to_offsets(self.counts)


class Words:
    """The words of a batch of texts, in order: their start and stop offsets, and the word count of each text."""

    def __init__(
        self,
        characters: Characters,
        folded: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ):
        self.starts, self.stops = starts, stops
        self.offsets = np.searchsorted(starts, characters.offsets)
        self.counts = np.diff(self.offsets)
        self._folded = folded
        self._rolling = RollingHash(folded)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        hashes = splitmix64(self._rolling.between(self.starts, self.stops))
        for i in np.flatnonzero(
            self.stops - self.starts > _MAX_ROLLING_HASH_WORD_LENGTH
        ):
            digest = hashlib.blake2b(
                self._folded[self.starts[i] : self.stops[i]], digest_size=8
            )
            hashes[i] = int.from_bytes(digest.digest())
        return hashes

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word. These hashes are distinct from whole-word hashes."""
        return splitmix64(
            ~self._rolling.between(
                self.starts, np.minimum(self.stops, self.starts + length)
            )
        )


class ExactWords:
    """The words of encoded texts, split on ``separators`` and stored as ``strings`` instead of hashes.

    ``offsets`` holds the index of each text's first word, and ``stops`` the end offset of each word within its text.
    """

    def __init__(self, texts: list[bytes], separators: bytes):
        content = separators[:1].join([*texts, b""])
        is_in_word = content.translate(
            bytes(byte not in separators for byte in range(256))
        )
        starts, self._stops = _find_token_bounds(np.frombuffer(is_in_word, np.uint8))
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(starts, self._text_starts)
        self.counts = np.diff(self.offsets)
        self.strings = to_binary_array(
            content.translate(None, separators),
            lengths_to_offsets(self._stops - starts),
        )

    @cached_property
    def stops(self) -> np.ndarray:
        return self._stops - np.repeat(self._text_starts[:-1], self.counts)


def split_on_whitespace(characters: Characters) -> Words:
    """Split on ASCII whitespace, lowercasing only A to Z."""
    folded = _build_ascii_fold_table().take(characters.codes)
    return Words(characters, folded, *_find_token_bounds(folded))


def terms(characters: Characters) -> Words:
    """Tokenize into lowercased runs of letters, marks and digits in any script. Each kana or Han character is a term."""
    folded = term_folding().take(characters.codes)
    starts, stops = _find_token_bounds(folded)
    if len(candidates := np.flatnonzero(folded >= _UNSPACED_RANGES[0][0])):
        unspaced = candidates[
            np.any(
                [
                    (first <= folded[candidates]) & (folded[candidates] <= last)
                    for first, last in _UNSPACED_RANGES
                ],
                0,
            )
        ]
        boundaries = np.union1d(unspaced, unspaced + 1)
        boundaries = boundaries[
            (folded[boundaries] != 0) & (folded[boundaries - 1] != 0)
        ]
        starts = np.union1d(starts, boundaries)
        stops = np.union1d(stops, boundaries)
    return Words(characters, folded, starts, stops)


def split_lines(characters: Characters) -> Words:
    """Split into non-empty lines, without normalization."""
    folded = (characters.codes + 1) * (characters.codes != ord("\n"))
    return Words(characters, folded, *_find_token_bounds(folded))


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point, as bytes."""
    categories = np.full(sys.maxunicode + 1, b"Cn")
    categories[:_N_CLASSIFIED_CODE_POINTS] = [
        unicodedata.category(chr(code)) for code in range(_N_CLASSIFIED_CODE_POINTS)
    ]
    return categories


@cache
def term_folding() -> np.ndarray:
    """Return a lookup table mapping each code point to its lowercase form, or to 0 if it can't be part of a term."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    codes = np.flatnonzero(
        np.isin(unicode_categories().astype("S1"), [b"L", b"M", b"N"])
    )
    table[codes] = [ord(chr(code).lower()[0]) for code in codes.tolist()]
    return table


@cache
def _build_ascii_fold_table() -> np.ndarray:
    # Offset code points by one, because 0 marks a separator and NUL is not a separator.
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[list(b" \t\n\v\f\r")] = 0
    return table


def _find_token_bounds(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _compute_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(n, _HASH_BASE, np.uint64)), np.cumprod(
        np.full(n, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_N_CACHED_POWERS)
