"""Removing every long passage that occurs twice (Lee and others 2022), by a distributed sort of suffixes.

1. :mod:`gapscout.llm.anchors` picks about one suffix in 150, so that two equal windows always hold picked suffixes
   at the same offset. Those whose core occurs only once can be in no repeat, and aren't sorted.
2. Each task sorts its suffixes into one run per bucket, and the runs are exchanged front-coded.
3. A loser tree merges the runs of a bucket into a part of the sparse suffix array with its common-prefix lengths,
   from which the repeated windows are read.

Hashes only say where to look: every removed byte has been compared. A core that is too common for one task is
first thinned out by :func:`_disperse`.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.llm.anchors import SEGMENTS_TYPE, find_segments
from gapscout.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_list_array,
)
from gapscout.llm.suffix_runs import (
    front_encode,
    front_decode,
    merge_runs,
    find_repeated_windows,
)
from gapscout.llm.tasks import (
    Batches,
    map_arrays,
    map_groups,
    map_partitions,
    iter_text_chunks,
)
from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize
from gapscout.session import get_shuffle_partitions

# Equal rows have equal keys, and rightly lose the same spans.
_DOCUMENT_KEY = ["id_hash", "text_hash"]
_SPANS_SCHEMA = "id_hash long, text_hash long, start long, stop long"
_RUN_COLUMNS = {
    "shared": "int",
    "tails": "binary",
    "shared_left": "int",
    "left_tails": "binary",
    "id_hash": "long",
    "text_hash": "long",
    "anchor": "int",
}
_SUFFIXES_PER_BUCKET = 20_000
_SUFFIXES_PER_SORT = 50_000


@dataclass(frozen=True)
class SubstringDedupConfig:
    """A byte goes if it is in a string of ``window`` bytes that also starts somewhere else."""

    window: int = 400
    max_suffixes_per_core: int = 10_000

    def __post_init__(self):
        if self.window < 1 or self.max_suffixes_per_core < 1:
            raise ValueError("window and max_suffixes_per_core must be positive")

    @property
    def core_length(self) -> int:
        return max(self.window // 4, 1)


def remove_duplicate_substrings(
    documents: DataFrame, rule: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans in order, and the ``kept`` bytes.

    Texts are taken as UTF-8, and a span (``start``, ``stop``) may cut a character. No string reaches across
    documents, but both occurrences may be in one, and overlap. Every occurrence goes, so repeated rows of at least
    a window lose all their text. Null, empty and shorter texts lose nothing. Other columns are ignored, and an
    empty table gives no rows. A very long text is cut into pieces by one task, which must hold it many times over.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("content")
    rows = documents.select("doc_id", content)
    rows = rows.withColumns(
        {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("content")}
    )
    pieces = _extract_segments(rows, rule)
    cores = materialize(
        pieces.groupBy("core")
        .agg(F.count("*").alias("n_pieces"))
        .filter(F.col("n_pieces") > 1)
    )
    is_crowded = F.col("n_pieces") > rule.max_suffixes_per_core
    n_suffixes, n_crowded = cores.agg(F.sum("n_pieces"), F.count_if(is_crowded)).first()
    n_buckets = max(
        get_shuffle_partitions(documents.sparkSession),
        (n_suffixes or 0) // _SUFFIXES_PER_BUCKET,
    )

    def cut_pieces(wanted: Column) -> DataFrame:
        return _with_segment_bytes(
            skew_join(pieces, cores.filter(wanted).select("core"), "core", "left_semi"),
            rows,
        )

    spans = pieces.filter(F.col("periodic_to") > 0).select(
        *_DOCUMENT_KEY, "start", F.col("periodic_to").alias("stop")
    )
    spans = spans.unionByName(
        _find_duplicate_spans(
            cut_pieces(~is_crowded), rule.core_length, rule.window, n_buckets
        )
    )
    for more in (
        _process_skewed_cores(cut_pieces(is_crowded), rule, n_buckets)
        if n_crowded
        else ()
    ):
        spans = spans.unionByName(more)

    marked = skew_join(rows, _merge_overlapping_spans(spans), _DOCUMENT_KEY, "left")
    marked = marked.withColumn("removed", F.coalesce("removed", F.array()))
    return marked.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        "removed",
        _retained_bytes().alias("kept"),
    )


def _extract_segments(rows: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    def pieces(contents: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(contents)
        return pa.concat_arrays(
            [find_segments(chunk, rule.window, rule.core_length) for _, chunk in chunks]
        )

    listed = rows.select(
        *_DOCUMENT_KEY, map_arrays(pieces, SEGMENTS_TYPE, "content").alias("pieces")
    )
    return materialize(
        listed.select(*_DOCUMENT_KEY, F.inline_outer("pieces")).filter(
            F.col("core").isNotNull()
        )
    )


def _with_segment_bytes(pieces: DataFrame, rows: DataFrame) -> DataFrame:
    """The key, ``start``, ``n_left`` and the bytes of each ``piece``, once for every row that holds it."""
    wanted = pieces.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "length", "n_left")).alias("pieces")
    )
    # Reading doc_id here too makes this shuffle of the texts the same as that of the result, so it is done once.
    found = skew_join(rows, wanted, _DOCUMENT_KEY).withColumn(
        "id_hash", F.xxhash64("doc_id")
    )

    def cut(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for chunk, contents in iter_text_chunks(batch["content"]):
                part, listed = batch[chunk], batch["pieces"][chunk].flatten()
                owners = lengths_to_parent_indices(
                    part["pieces"].value_lengths().to_numpy()
                )
                extents = zip(
                    owners.tolist(),
                    listed.field("start").tolist(),
                    listed.field("length").tolist(),
                )
                yield {
                    **{name: part[name].take(owners) for name in _DOCUMENT_KEY},
                    **{name: listed.field(name) for name in ("start", "n_left")},
                    "piece": [
                        contents[owner][start : start + length]
                        for owner, start, length in extents
                    ],
                }

    schema = "id_hash long, text_hash long, start int, n_left int, piece binary"
    return map_partitions(
        found.select(*_DOCUMENT_KEY, "content", "pieces"), cut, schema
    )


def _find_duplicate_spans(
    pieces: DataFrame, core_length: int, window: int, n_buckets: int
) -> DataFrame:
    """The spans that the repeated windows of ``pieces`` cover. Equal cores share a bucket."""
    bucket = F.pmod(F.xxhash64(_extract_core(core_length)), F.lit(n_buckets)).alias(
        "bucket"
    )
    schema = ", ".join(
        [
            "bucket long",
            *(f"{name} array<{kind}>" for name, kind in _RUN_COLUMNS.items()),
        ]
    )
    runs = map_partitions(
        pieces.select(bucket, "piece", "n_left", *_DOCUMENT_KEY, "start"),
        _build_sorted_runs,
        schema,
    )
    # A stated number of partitions, because front coding hides from adaptive execution how much work they are.
    runs = runs.repartition(n_buckets, "bucket")
    return map_groups(
        runs,
        ["bucket"],
        partial(_merge_and_scan, core_length=core_length, window=window),
        _SPANS_SCHEMA,
    )


def _build_sorted_runs(batches: Batches) -> Iterator[dict]:
    pieces = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    suffixes = (
        (
            bucket,
            piece[n_left:],
            piece[:n_left][::-1],
            id_hash,
            text_hash,
            start + n_left,
        )
        for bucket, piece, n_left, id_hash, text_hash, start in pieces
    )
    while in_order := sorted(itertools.islice(suffixes, _SUFFIXES_PER_SORT)):
        buckets, lengths, columns = [], [], [[] for _ in _RUN_COLUMNS]
        for bucket, run in itertools.groupby(in_order, lambda suffix: suffix[0]):
            _, strings, lefts, *origins = zip(*run)
            buckets.append(bucket)
            lengths.append(len(strings))
            for column, values in zip(
                columns, (*front_encode(strings), *front_encode(lefts), *origins)
            ):
                column.extend(values)
        yield {"bucket": buckets} | {
            name: to_list_array(pa.array(own), lengths)
            for name, own in zip(_RUN_COLUMNS, columns)
        }


def _merge_and_scan(bucket: pa.Table, core_length: int, window: int) -> dict:
    shared, tails, shared_left, left_tails, id_hashes, text_hashes, anchors = (
        flatten_list_array(bucket[name])[0] for name in _RUN_COLUMNS
    )
    runs = []
    for first, last in itertools.pairwise(
        lengths_to_offsets(flatten_list_array(bucket["shared"])[1]).tolist()
    ):
        lengths = shared[first:last].tolist()
        lefts = front_decode(shared_left[first:last].tolist(), left_tails[first:last])
        runs.append(
            zip(
                lengths,
                front_decode(lengths, tails[first:last]),
                lefts,
                range(first, last),
            )
        )
    lengths, lefts, entries = zip(
        *((length, left, entry) for length, (_, _, left, entry) in merge_runs(runs))
    )

    # Less than a core in common is chance: such suffixes only happen to share the bucket.
    lengths = np.where(np.array(lengths) < core_length, 0, lengths)
    places, greatest, least = find_repeated_windows(lengths, list(lefts), window)
    found = np.array(entries)[places]
    return {
        "id_hash": id_hashes[found],
        "text_hash": text_hashes[found],
        "start": anchors[found] - greatest,
        "stop": anchors[found] - least + window,
    }


def _process_skewed_cores(
    pieces: DataFrame, rule: SubstringDedupConfig, n_buckets: int
) -> Iterator[DataFrame]:
    """The spans of pieces whose cores are too common for one task.

    Equal pieces are repeats as a whole, and one goes on for all. If a core still has too many, these are cut into
    bands of fewer windows. The windows of a band have more in common, so its core is longer and rarer. In the end
    a band is one window, which is its own core.
    """
    core_length = rule.core_length
    while not (pieces := materialize(pieces)).isEmpty():
        origin = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("origin")
        distinct = materialize(
            pieces.groupBy("piece", "n_left").agg(F.count("*").alias("copies"), origin)
        )
        copied = skew_join(
            pieces,
            distinct.filter(F.col("copies") > 1),
            ["piece", "n_left"],
            "left_semi",
        )
        yield copied.select(
            *_DOCUMENT_KEY, "start", (F.col("start") + F.length("piece")).alias("stop")
        )

        distinct = distinct.select(
            "origin.*",
            "n_left",
            "piece",
            F.xxhash64(_extract_core(core_length)).alias("core"),
        )
        counted = skew_join(
            distinct,
            distinct.groupBy("core").agg(F.count("*").alias("n_pieces")),
            "core",
        )
        fitting = counted.filter(
            F.col("n_pieces").between(2, rule.max_suffixes_per_core)
        )
        yield _find_duplicate_spans(fitting, core_length, rule.window, n_buckets)

        band = max((rule.window - core_length + 1) // 8, 1)
        pieces = _split_into_bands(
            counted.filter(F.col("n_pieces") > rule.max_suffixes_per_core),
            band,
            rule.window,
        )
        core_length = rule.window - band + 1


def _split_into_bands(pieces: DataFrame, band: int, window: int) -> DataFrame:
    """Cut pieces by how far their windows reach to the left of the core, in steps of ``band``."""
    least_reach = F.col("n_left") - (F.length("piece") - window)
    banded = pieces.withColumn(
        "reach",
        F.explode(F.sequence(least_reach - least_reach % band, "n_left", F.lit(band))),
    )
    greatest = F.least("n_left", F.col("reach") + band - 1)
    least = F.greatest(least_reach, "reach")
    skipped = F.col("n_left") - greatest
    return banded.select(
        *_DOCUMENT_KEY,
        (F.col("start") + skipped).alias("start"),
        (greatest - F.col("reach")).alias("n_left"),
        F.substring("piece", skipped + 1, greatest - least + window).alias("piece"),
    )


def _extract_core(core_length: int) -> Column:
    return F.substring("piece", F.col("n_left") + 1, core_length)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    by_start = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.distinct().withColumn("is_apart", F.col("start") > reached)
    islands = flagged.withColumn(
        "island", F.count_if("is_apart").over(by_start)
    ).groupBy(*_DOCUMENT_KEY, "island")
    merged = islands.agg(
        F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
            "span"
        )
    )
    return merged.groupBy(*_DOCUMENT_KEY).agg(
        F.array_sort(F.collect_list("span")).alias("removed")
    )


def _retained_bytes() -> Column:
    starts = F.array_prepend(F.col("removed.stop"), F.lit(0).cast("long"))
    stops = F.array_append(F.col("removed.start"), F.length("content").cast("long"))
    # Bound once to a variable: every reading of a binary column copies it.
    parts = F.transform(
        F.array("content"),
        lambda content: F.zip_with(
            starts,
            stops,
            lambda a, b: F.substring(content, a + 1, b - a).cast("string"),
        ),
    )
    return F.array_join(parts[0], "").cast("binary")
