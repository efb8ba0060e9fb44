"""Store a corpus as one compressed stream of token ids, ordered by ``doc_id``, with random access.

The stream is split into segments, one per write task, and each segment into chunks of whole documents. A chunk's ids
are stored as planes (see :mod:`gapscout.llm.planes`). Uncompressed Parquet is only the container format, so that
Spark can commit the files on any storage and a trainer needs only Arrow and Zstandard to read them.

``chunks/``
    One row per chunk: its ``segment``, its ``offset`` within the segment's ids, ``n_ids``, the ``doc_ids`` and
    ``lengths`` of its documents, and the ``frames`` of its blocks.
``index/``
    One row per chunk: its ``start`` in the full stream, ``n_ids``, ``n_documents``, ``first_doc_id``, ``last_doc_id``,
    ``n_bytes``, and its ``file``, ``segment`` and ``offset``.
``manifest/``
    One line of JSON with the codec, the end-of-document id, a digest of the tokenizer and the totals. It is written
    last, so a folder without it is incomplete.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.llm.arrays import (
    lengths_to_offsets,
    slices_by_cost,
    to_binary_array,
    to_list_array,
)
from gapscout.llm.json_tokenizer import ID_TYPE, JsonTokenizer
from gapscout.llm.planes import PlaneCodec
from gapscout.llm.tasks import Batches, clean_text, map_partitions, iter_text_chunks
from gapscout.operators.ranking import with_running_total
from gapscout.operators.skew import size_aware_join
from gapscout.session import get_shuffle_partitions
from gapscout.sources.literals import create_literal_df

_CHUNKS_SCHEMA = "segment int, offset long, n_ids long, n_bytes long, doc_ids array<long>, lengths array<long>, frames array<binary>"
_CHUNK_KEY = ["segment", "offset"]
_TOTAL_COLUMNS = ["n_documents", "n_ids", "n_bytes"]
_MANIFEST_SCHEMA = (
    "id_bits int, plane_bits int, ids_per_block int, level int, "
    "end_id long, tokenizer_sha256 string, n_documents long, n_ids long, n_bytes long"
)
# By default Parquet first checks the row group size after 100 rows, which is far too late for rows this large.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


@dataclass(frozen=True)
class StoreLayout:
    """Layout options. ``end_id`` terminates every document. A chunk ends with the one that reaches ``ids_per_chunk``."""

    end_id: int = 0
    plane_bits: int = PlaneCodec.plane_bits
    ids_per_block: int = PlaneCodec.ids_per_block
    ids_per_chunk: int = 2**19

    def __post_init__(self) -> None:
        if not 0 <= self.end_id < 2**31 or self.ids_per_chunk < 1:
            raise ValueError(
                "end_id must be from 0 to 2**31 - 1, and ids_per_chunk positive"
            )


def write_token_store(
    documents: DataFrame,
    tokenizer: JsonTokenizer,
    folder: str,
    layout: StoreLayout = StoreLayout(),
) -> "TokenStore":
    """Tokenize ``documents`` and write them to a new ``folder``, using one shuffle and one tokenizer pass.

    A null or empty text is stored as just the end id. Null ids sort first, ties on ``doc_id`` are broken by a hash of
    the text, and duplicate rows are kept. Other columns are ignored, and an empty input produces an empty store.
    A very long text is encoded in full and enlarges its chunk, using about 30 bytes of memory per token.
    """
    spark = documents.sparkSession
    codec = PlaneCodec(
        max(tokenizer.largest_id, layout.end_id).bit_length(),
        layout.plane_bits,
        layout.ids_per_block,
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        clean_text().alias("text"),
        F.xxhash64("text").alias("hash"),
    )
    partitioned = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", "hash"
    )
    segments = partitioned.sortWithinPartitions("doc_id", "hash").withColumn(
        "segment", F.spark_partition_id()
    )
    chunks = map_partitions(
        segments,
        lambda batches: _pack_chunks(batches, tokenizer, codec, layout),
        _CHUNKS_SCHEMA,
    )
    return _write(
        chunks,
        folder,
        [
            *asdict(codec).values(),
            layout.end_id,
            sha256(tokenizer.definition).hexdigest(),
        ],
    )


def concatenate_stores(stores: Sequence["TokenStore"], folder: str) -> "TokenStore":
    """Concatenate ``stores`` into a single store in a new ``folder``, for a corpus that is encoded incrementally.

    Chunks are copied as is, with no encoding, decompression or shuffle. The stores must be complete, share the same
    tokenizer, end id and codec, and be in ascending ``doc_id`` order. Empty stores may appear at any position.
    """
    formats = {store.manifest[: -len(_TOTAL_COLUMNS)] for store in stores}
    if len(formats) != 1:
        raise ValueError(
            "there must be one or more stores, all of one tokenizer, end id and codec"
        )
    chunk_dfs, n_segments, id_bounds = [], 0, []
    for store in stores:
        chunk_dfs.append(
            store.chunks().withColumn("segment", F.col("segment") + n_segments)
        )
        if store.manifest.n_documents:
            bound_exprs = F.min_by("first_doc_id", "start"), F.max_by(
                "last_doc_id", "start"
            )
            *doc_ids, last_segment = store.index.agg(
                *bound_exprs, F.max("segment")
            ).first()
            id_bounds += [-math.inf if doc_id is None else doc_id for doc_id in doc_ids]
            n_segments += last_segment + 1
    if id_bounds != sorted(id_bounds):
        raise ValueError("the ids of each store must follow those of the one before")
    return _write(
        reduce(lambda acc, df: acc.union(df), chunk_dfs), folder, formats.pop()
    )


def _write(chunks: DataFrame, folder: str, store_format: Sequence) -> "TokenStore":
    spark = chunks.sparkSession
    chunks.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/chunks")
    _build_chunk_index(
        spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{folder}/chunks")
    ).write.parquet(f"{folder}/index")
    totals = (
        spark.read.parquet(f"{folder}/index").agg(*map(total, _TOTAL_COLUMNS)).first()
    )
    create_literal_df(spark, [[*store_format, *totals]], _MANIFEST_SCHEMA).coalesce(
        1
    ).write.json(f"{folder}/manifest")
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a complete :func:`write_token_store` folder, exposing its ``manifest`` and chunk ``index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest").first()
        )
        self.index = spark.read.parquet(f"{folder}/index")
        self._codec = PlaneCodec(
            **{field.name: self.manifest[field.name] for field in fields(PlaneCodec)}
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return one row per document: ``doc_id``, its ``start`` in the stream, ``n_tokens`` and ``token_ids``.

        The token ids include the end id. They are an array or, with ``as_bytes``, little-endian unsigned 32-bit
        integers. A missing file raises an error, and a corrupt plane fails its checksum.
        """
        return self._unpacked(self.chunks(), as_bytes)

    def chunks(self) -> DataFrame:
        """Return the compressed chunks after validating their total id count against the manifest."""
        chunks = self._chunks()
        if (n_ids := chunks.agg(total("n_ids")).first()[0]) != self.manifest.n_ids:
            raise ValueError(
                f"{self._folder} holds {n_ids} ids instead of {self.manifest.n_ids}"
            )
        return chunks

    def documents_between(
        self, first_id: int, last_id: int, as_bytes: bool = False
    ) -> DataFrame:
        """Return the rows of :meth:`documents` in an inclusive ``doc_id`` range, excluding null ids.

        The index identifies the candidate chunks, and predicate pushdown skips all other Parquet row groups.
        """
        starts_by_last_id = F.col("first_doc_id").isNull() | (
            F.col("first_doc_id") <= last_id
        )
        candidates = self.index.filter(
            starts_by_last_id & (F.col("last_doc_id") >= first_id)
        )
        chunk_key = F.struct(*_CHUNK_KEY)
        first, last = candidates.agg(F.min(chunk_key), F.max(chunk_key)).first()
        in_range = (
            _is_at_or_after(*first) & ~_is_at_or_after(last.segment, last.offset + 1)
            if first
            else F.lit(False)
        )
        chunks = self._chunks().filter(in_range)
        if (n_chunks := chunks.count()) != (n_expected := candidates.count()):
            raise ValueError(
                f"{self._folder} holds {n_chunks} chunks of these documents instead of {n_expected}"
            )
        return self._unpacked(chunks, as_bytes).filter(
            F.col("doc_id").between(first_id, last_id)
        )

    def damaged_chunks(self) -> DataFrame:
        """Return the index rows of damaged chunks, with a ``fault`` of ``missing``, ``repeated`` or ``corrupt``.

        Every plane is decompressed and verified against its checksum, and every document must end with the end id.
        Unlike a normal read, which fails on the first error, this identifies all documents that need re-encoding.
        If Parquet itself can't read a file, its chunks count as missing from the point of failure.
        """
        codec, end_id = self._codec, self.manifest.end_id

        def validate_chunks(batches: Batches) -> Iterator[dict]:
            for chunk in (row for batch in batches for row in batch.to_pylist()):
                yield {name: [chunk[name]] for name in _CHUNK_KEY} | {
                    "is_sound": [_is_valid_chunk(chunk, codec, end_id)]
                }

        chunks = self._chunks(ignoreCorruptFiles="true")
        validated = map_partitions(
            chunks, validate_chunks, "segment int, offset long, is_sound boolean"
        )
        chunk_status = validated.groupBy(*_CHUNK_KEY).agg(
            F.count("*").alias("copies"), F.bool_and("is_sound").alias("is_sound")
        )
        fault = F.when(F.col("copies").isNull(), "missing").when(
            F.col("copies") > 1, "repeated"
        )
        flagged = self.index.join(chunk_status, _CHUNK_KEY, "left").withColumn(
            "fault", fault.when(~F.col("is_sound"), "corrupt")
        )
        return flagged.filter(F.col("fault").isNotNull()).select(
            *self.index.columns, "fault"
        )

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Return a slice of the stream, such as one training sequence. The index limits reads to overlapping chunks."""
        if not 0 <= start < stop <= self.manifest.n_ids:
            raise IndexError(
                f"{start} to {stop} is no stretch of {self.manifest.n_ids} ids"
            )
        overlapping = self.index.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
        )
        parts = []
        for entry in sorted(overlapping.collect(), key=lambda entry: entry.start):
            chunks = self._spark.read.schema(_CHUNKS_SCHEMA).parquet(
                f"{self._folder}/chunks/{entry.file}"
            )
            matches_entry = (F.col("segment") == entry.segment) & (
                F.col("offset") == entry.offset
            )
            (frames,) = chunks.filter(matches_entry).select("frames").first()
            local_range = max(start - entry.start, 0), min(
                stop - entry.start, entry.n_ids
            )
            parts.append(self._codec.decompress(frames, *local_range))
        return np.concatenate(parts)

    def _chunks(self, **options: str) -> DataFrame:
        return (
            self._spark.read.schema(_CHUNKS_SCHEMA)
            .options(**options)
            .parquet(f"{self._folder}/chunks")
        )

    def _unpacked(self, chunks: DataFrame, as_bytes: bool) -> DataFrame:
        codec = self._codec

        def unpack(batches: Batches) -> Iterator[dict]:
            for chunk in (row for batch in batches for row in batch.to_pylist()):
                ids = codec.decompress(chunk["frames"], 0, chunk["n_ids"])
                lengths = chunk["lengths"]
                offsets = lengths_to_offsets(lengths)
                starts = chunk["start"] + chunk["offset"] + offsets[:-1]
                token_ids = (
                    to_binary_array(ids.data, offsets * ids.itemsize)
                    if as_bytes
                    else to_list_array(ids.view("<i4"), lengths)
                )
                yield {
                    "doc_id": chunk["doc_ids"],
                    "start": starts,
                    "n_tokens": lengths,
                    "token_ids": token_ids,
                }

        segment_starts = self.index.filter(F.col("offset") == 0).select(
            "segment", "start"
        )
        schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
        return map_partitions(
            size_aware_join(chunks, segment_starts, "segment"), unpack, schema
        )


def _is_at_or_after(segment: int, offset: int) -> Column:
    """Return a predicate for chunks at or after ``(segment, offset)``, in a form that can be pushed down to Parquet."""
    return (F.col("segment") > segment) | (
        (F.col("segment") == segment) & (F.col("offset") >= offset)
    )


def _is_valid_chunk(chunk: dict, codec: PlaneCodec, end_id: int) -> bool:
    try:
        last_tokens = codec.decompress(chunk["frames"], 0, chunk["n_ids"])[
            np.cumsum(chunk["lengths"]) - 1
        ]
    except (zstandard.ZstdError, IndexError, ValueError):
        return False
    return sum(chunk["lengths"]) == chunk["n_ids"] and bool(
        (last_tokens == end_id).all()
    )


def _pack_chunks(
    batches: Batches, tokenizer: JsonTokenizer, codec: PlaneCodec, layout: StoreLayout
) -> Iterator[dict]:
    offset = 0
    for documents in _rebatch_by_token_count(
        _encode_batches(batches, tokenizer, layout.end_id), layout.ids_per_chunk
    ):
        ids = documents["ids"].flatten().to_numpy()
        frames = codec.compress(ids)
        yield {
            "segment": documents["segment"][:1],
            "offset": [offset],
            "n_ids": [len(ids)],
            "n_bytes": [sum(map(len, frames))],
            "doc_ids": to_list_array(documents["doc_id"], [len(documents)]),
            "lengths": to_list_array(documents["length"], [len(documents)]),
            "frames": [frames],
        }
        offset += len(ids)


def _encode_batches(batches: Batches, tokenizer: JsonTokenizer, end_id: int) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            ids, counts = tokenizer.encode(texts)
            terminated_ids = to_list_array(
                np.insert(ids, np.cumsum(counts), ID_TYPE.type(end_id)), counts + 1
            )
            passthrough_columns = {
                name: batch[name][rows] for name in ("segment", "doc_id")
            }
            yield pa.record_batch(
                passthrough_columns | {"length": counts + 1, "ids": terminated_ids}
            )


def _rebatch_by_token_count(documents: Batches, ids_per_chunk: int) -> Batches:
    """Regroup documents into batches of about ``ids_per_chunk`` token ids."""
    pending = []
    for batch in documents:
        combined = pa.concat_batches([*pending, batch])
        *full_batches, remainder = (
            combined[rows]
            for rows in slices_by_cost(combined["length"].to_numpy(), ids_per_chunk)
        )
        yield from full_batches
        pending = [remainder]
    yield from pending


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Build the index of the stored chunks without reading the ``frames`` column."""
    entries = chunks.select(
        "n_ids",
        F.size("doc_ids").cast("long").alias("n_documents"),
        F.element_at("doc_ids", 1).alias("first_doc_id"),
        F.element_at("doc_ids", -1).alias("last_doc_id"),
        "n_bytes",
        F.col("_metadata.file_name").alias("file"),
        "segment",
        "offset",
    )
    cumulative = with_running_total(
        entries, "stop", F.col("n_ids"), [F.col("segment"), F.col("offset")]
    )
    return cumulative.select(
        (F.col("stop") - F.col("n_ids")).alias("start"), *entries.columns
    )
