"""Encode text to token ids with any tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries, so its input is split at those boundaries and the
library is called once per distinct piece. This produces the same ids several times faster. For other tokenizers,
texts are encoded without splitting.
"""

import json
import re
import string
import struct
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from gapscout.llm.arrays import lengths_to_offsets, to_binary_array
from gapscout.llm.corpus import read_tokenizer_file

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Limits the cache to about 100 MB per worker.
_MAX_REMEMBERED_PIECES = 650_000
_MAX_CACHED_PIECE_LENGTH = 48
# A byte-level vocabulary represents bytes as Latin-1 and maps non-printable bytes to code points from 256 upward.
_BYTE_SYMBOLS = {
    byte: code
    for code, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 256)
}
# Latin, Greek and Cyrillic letters that are classified the same way in every Unicode version.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-žΑ-ΡΣ-ώЀ-џ]+")
_BYTE_VALUES = np.arange(256)
# Excludes the bytes that can start a control or whitespace character in UTF-8.
_IS_VISIBLE = ~np.isin(_BYTE_VALUES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(_BYTE_VALUES, list(string.ascii_letters.encode()))


@dataclass(frozen=True)
class JsonTokenizer:
    definition: bytes = field(repr=False)

    @classmethod
    def load(
        cls, spark: SparkSession, name: str = BYTE_LEVEL_FILE, folder: str | None = None
    ) -> "JsonTokenizer":
        return cls(read_tokenizer_file(spark, name, folder))

    @property
    def largest_id(self) -> int:
        return max(_get_encoder(self.definition).library.get_vocab().values())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Adds no special tokens or padding."""
        encoder = _get_encoder(self.definition)
        utf8_texts = [text.encode() for text in texts]
        content = b"".join(utf8_texts)
        text_offsets = lengths_to_offsets(list(map(len, utf8_texts)))
        is_split = np.zeros(len(content) + 1, bool)
        byte_pairs = _pack_byte_pairs(content)
        is_split[:-2] = encoder.cuts_before.take(byte_pairs)
        # Ignore byte pairs that span two texts.
        is_split[text_offsets - 1] = False
        is_split[1:-1] |= encoder.cuts_within.take(byte_pairs)
        is_split[text_offsets] = True
        pieces = to_binary_array(
            content, splits := np.flatnonzero(is_split)
        ).dictionary_encode()

        packed_ids = list(
            map(encoder.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False))
        )
        _, offsets, ids = (
            pa.array(packed_ids, pa.large_binary()).take(pieces.indices).buffers()
        )
        ends = (
            np.frombuffer(offsets, np.int64, len(splits))[
                np.searchsorted(splits, text_offsets)
            ]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(ids or b"", ID_TYPE, ends[-1]), np.diff(ends)


class _CachingEncoder(dict):
    """Bounded cache that maps text pieces to packed token ids and encodes a piece on a cache miss."""

    def __init__(self, definition: bytes):
        self.library = tokenizers.Tokenizer.from_buffer(definition)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(definition)
        self.cuts_before, self.cuts_within = _find_safe_splits(config)
        self._word_model = (
            self.library.model if _splits_on_word_boundaries(config) else None
        )

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        if self._word_model and _PLAIN_WORD_PATTERN.fullmatch(text):
            # A plain word can skip pre-tokenization, which accounts for most of the cost of the full pipeline.
            ids = [
                token.id
                for token in self._word_model.tokenize(
                    piece.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        else:
            ids = self.library.encode(text, add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_REMEMBERED_PIECES:
                self._forget_newest()
            self[piece] = packed_ids
        return packed_ids

    def _forget_newest(self) -> None:
        """Evict the newest half of the cache, since frequent pieces tend to be inserted early."""
        for _ in range(len(self) // 2):
            self.popitem()


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _CachingEncoder:
    """Return the worker's cached encoder, which is reused across tasks."""
    return _CachingEncoder(definition)


def _pack_byte_pairs(content: bytes) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer."""
    octets = np.frombuffer(content, np.uint8)
    return octets[:-1].astype(np.uint16) << 8 | octets[1:]


def _find_safe_splits(definition: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over all byte pairs: whether splitting before, or within, the pair preserves the token ids."""
    split_before, split_within = np.zeros((2, 256, 256), bool)
    if _splits_on_word_boundaries(definition):
        added_tokens = [
            token["content"].encode() for token in definition.get("added_tokens", [])
        ]
        # Whitespace is split differently before an added token than before a word.
        starts_word = _IS_VISIBLE & ~np.isin(
            _BYTE_VALUES, [added_token[0] for added_token in added_tokens]
        )
        split_before[list(b" \n")] = split_within[ord("\n")] = starts_word
        split_within[_IS_LETTER] = (_BYTE_VALUES < 0x80) & ~_IS_LETTER
        for added_token in added_tokens:
            split_within.flat[_pack_byte_pairs(added_token)] = False
    return split_before.ravel(), split_within.ravel()


def _splits_on_word_boundaries(definition: dict) -> bool:
    """Return whether preprocessing only splits text into runs of letters, digits, symbols and whitespace."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(map(_is_simple_added_token, definition.get("added_tokens", [])))
    )


def _is_simple_added_token(token: dict) -> bool:
    """Return whether an added token is not purely alphabetic, has no whitespace and matches in any context."""
    content = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        content.split() == [content]
        and not content.isalpha()
        and not is_context_sensitive
    )
