"""Helpers for running NumPy code inside Spark tasks on bounded chunks of text.

If the session has no Arrow batch size configured, a small default is set. Results do not depend on the batch size.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapscout.workers import ship_package

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**19
# Per-row overhead, which also bounds the size of chunks made up of very short texts.
_ROW_BYTES = 64
# Each running task holds several off-heap copies of its batch: in Arrow, in a socket buffer and in Python.
_BATCH_BYTES = 2**22
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_LENGTH = 512
_SLICES_SCHEMA = "start long, sums binary"

Batches = Iterable[pa.RecordBatch]


def clean_text(column: Column | str = "text") -> Column:
    """Make text safe to decode in Python, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_digest(column: Column | str = "text") -> Column:
    """Return the text's 16-byte MD5 digest, for use as a join key."""
    return F.unhex(F.md5(F.coalesce(column, F.lit(""))))


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and texts of each chunk. A long text is never split across chunks."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _CHUNK_BYTES, prepend=-1)
    )
    for start, stop in itertools.pairwise([*chunk_starts.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop].to_pylist()
    # Python workers are reused across tasks, and both allocators would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[list[str]], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to a text column in chunks, producing one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    return map_arrays(apply_in_chunks, result_type, clean_text(text))


def map_texts_to_columns(
    df: DataFrame, func: Callable[[list[str]], dict], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``func`` computes from it.

    Unlike :func:`map_texts`, this streams results out of Python chunk by chunk, which suits output larger than the text.
    """
    passthrough_schema = df.drop("text").schema

    def apply_in_chunks(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"]):
                yield {
                    name: batch[name][row_slice] for name in passthrough_schema.names
                } | func(texts)

    return map_partitions(
        df.withColumn("text", clean_text()),
        apply_in_chunks,
        f"{passthrough_schema.toNullable().toDDL()}, {schema}",
    )


def map_arrays(
    func: Callable[[pa.Array], pa.Array], result_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, producing one value per row."""

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    _configure_workers(SparkSession.active())
    return F.arrow_udf(apply, result_type)(column)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield output batches as dictionaries of columns."""
    arrow_schema = _parse_arrow_schema(df, schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in memory."""
    arrow_schema = _parse_arrow_schema(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup, skipping keys that are missing from either side."""
    arrow_schema = _parse_arrow_schema(left, schema)

    def apply(left_group, right_group):
        if not (len(left_group) and len(right_group)):
            return arrow_schema.empty_table()
        return pa.table(func(left_group, right_group), arrow_schema)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


def sum_over_partitions(
    df: DataFrame, accumulate: Callable[[np.ndarray, Batches], None], shape: tuple
) -> np.ndarray:
    """Return the element-wise sum of the per-partition arrays that ``accumulate`` fills in place.

    The arrays are split into slices and each slice is reduced by one task, so only the final sum reaches the driver.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[dict]:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is not None:
            accumulate(sums := np.zeros(shape), itertools.chain([first_batch], batches))
            starts = range(0, sums.size, _SLICE_LENGTH)
            yield {
                "start": starts,
                "sums": [
                    sums.ravel()[start : start + _SLICE_LENGTH].tobytes()
                    for start in starts
                ],
            }

    def reduce_slices(batches: Batches) -> Iterator[dict]:
        totals = defaultdict(float)
        for batch in batches:
            for start, sums in zip(
                batch["start"].to_pylist(), batch["sums"].to_pylist()
            ):
                totals[start] += np.frombuffer(sums)
        yield {
            "start": list(totals),
            "sums": [sums.tobytes() for sums in totals.values()],
        }

    slices = map_partitions(df, compute_partial_sums, _SLICES_SCHEMA).repartition(
        "start"
    )
    total = np.zeros(math.prod(shape))
    for start, sums in map_partitions(slices, reduce_slices, _SLICES_SCHEMA).collect():
        total[start : start + _SLICE_LENGTH] = np.frombuffer(sums)
    return total.reshape(shape)


def _parse_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    _configure_workers(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _configure_workers(spark: SparkSession) -> None:
    ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
