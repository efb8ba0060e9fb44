"""Byte-level BPE encoding and decoding of a text column. No shuffle is required."""

from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from gapscout.llm.arrays import lengths_to_offsets, to_list_array
from gapscout.llm.corpus import read_tokenizer_file
from gapscout.llm.split_pattern import SPLIT_PATTERN, pretokenize
from gapscout.llm.tasks import map_arrays, map_texts, map_texts_to_columns
from gapscout.llm.transducer import MergeTransducer, StreamDecoder, parse_ranks

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_MAX_REMEMBERED_PIECES = 100_000
_MAX_CACHED_PIECE_LENGTH = 64
_IDS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Tokenizer:
    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str = MULTILINGUAL_RANKS_FILE,
        directory: str | None = None,
    ) -> "Tokenizer":
        """Load a rank file from any directory accessible to Spark, defaulting to the local ``TOKENIZER_DIR``."""
        return cls(read_tokenizer_file(spark, name, directory))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text to token IDs, without special tokens. Null or empty text yields an empty array."""
        return map_texts(
            lambda texts: _ids_to_arrow([self.ids_of(value) for value in texts]),
            "array<int>",
            text,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text. A null array yields ``""``; null or unknown IDs and invalid UTF-8 yield U+FFFD."""
        return map_arrays(
            lambda id_arrays: pa.array(
                map(self.text_of, _ids_to_numpy(id_arrays)), pa.string()
            ),
            "string",
            ids,
        )

    def ids_of(self, text: str) -> np.ndarray:
        pieces = pretokenize(text, self.pattern)
        return np.frombuffer(
            b"".join(map(self._encoded_pieces.__getitem__, pieces)), "<i4"
        )

    def text_of(self, ids: np.ndarray) -> str:
        chunks = [
            self._decoder.feed(ids[start : start + _IDS_PER_BATCH])
            for start in range(0, len(ids), _IDS_PER_BATCH)
        ]
        return "".join(chunks) + self._decoder.finish()

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.rank_file, self.pattern)

    @cached_property
    def _encoded_pieces(self) -> "_EncodedPieces":
        return _EncodedPieces(_transducer(self.rank_file))

    @cached_property
    def _decoder(self) -> StreamDecoder:
        return StreamDecoder(parse_ranks(self.rank_file))


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``token_ids``, two checksums and ``n_tokens``.

    ``ids_sha256`` is the hash of the IDs as little-endian unsigned 32-bit integers, and ``decoded_sha256`` is the
    hash of the decoded text. Null text is treated as an empty string and has no tokens. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows. Long texts are encoded without
    truncation, so memory usage grows with text length.
    """

    def encode_batch(texts: list[str]) -> dict:
        id_arrays = [tokenizer.ids_of(text) for text in texts]
        return {
            "token_ids": _ids_to_arrow(id_arrays),
            "ids_sha256": [sha256(ids).hexdigest() for ids in id_arrays],
            "decoded_sha256": [
                sha256(tokenizer.text_of(ids).encode()).hexdigest() for ids in id_arrays
            ],
            "n_tokens": [len(ids) for ids in id_arrays],
        }

    schema = (
        "token_ids array<int>, ids_sha256 string, decoded_sha256 string, n_tokens long"
    )
    return map_texts_to_columns(
        documents.select("doc_id", "text"), encode_batch, schema
    )


class _EncodedPieces(dict):
    """Cache of transducer output for recently seen pieces, since most pieces are common words."""

    def __init__(self, transducer: MergeTransducer):
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MAX_REMEMBERED_PIECES:
            self.clear()
        ids = self._transducer.encode(piece.encode())
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _transducer(rank_file: bytes) -> MergeTransducer:
    """Return a transducer cached per Python worker, so tasks reuse the states built by earlier tasks."""
    return MergeTransducer(parse_ranks(rank_file))


def _ids_to_arrow(id_arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(np.concatenate(id_arrays), [len(ids) for ids in id_arrays])


def _ids_to_numpy(id_arrays: pa.Array) -> list[np.ndarray]:
    offsets = lengths_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())
    return np.split(id_arrays.flatten().fill_null(-1).to_numpy(), offsets[1:-1])
