"""Joins and aggregations that handle data skew, where a few hot keys hold much of the data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.scratch import materialize
from gapscout.session import get_shuffle_partitions
from gapscout.tally import ObservedMetrics

ROWS_PER_BLOCK = 500
ROWS_PER_TASK = 2_000_000
_SAMPLED_ROWS_PER_TASK = 100
_GROUPS_PER_TASK = 250_000
# Above this many partitions, Spark buffers and sorts shuffle rows before writing them.
_MAX_UNBUFFERED_TASKS = 200
_PAIRS_PER_TASK = 50_000_000
# Any further keys are joined without tiling; each produces less than a thousandth of the output pairs.
_MAX_TILED_KEYS = 1_000
_MAX_BROADCAST_BYTES = 32 * 2**20
_HASH_ENTRY_BYTES = 32
# A broadcast join keeps the larger side's partitioning, which is sized for its input, so fan-out must stay low.
_MAX_BROADCAST_FAN_OUT = 10
_BITMAP_WORDS = 2**19


def find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> list[int]:
    """Return the ``xxhash64`` of each key that is too large for one task, for choosing between two exact plans.

    Row counts are estimated from a small sample, so very little is shuffled. At most the top 1,000 keys are returned.
    """
    fraction = min(_SAMPLED_ROWS_PER_TASK / rows_per_task, 1.0)
    key_counts = (
        rows.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_keys = key_counts.filter(F.col("count") > fraction * rows_per_task).orderBy(
        F.desc("count")
    )
    return [key.key_hash for key in hot_keys.take(_MAX_TILED_KEYS)]


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation grouped by at least ``keys``, to data where most groups have a single row.

    Map-side aggregation saves nothing on such data, yet makes each task buffer or spill its entire input. The rows are
    instead repartitioned first, into partitions of at most about :data:`ROWS_PER_TASK` rows. Only hot keys are
    aggregated map-side. The input is counted and sampled beforehand, so it should be cheap to recompute.
    """
    if (n_rows := rows.count()) <= _GROUPS_PER_TASK:
        return agg_fn(rows)
    n_small_tasks = min(math.ceil(n_rows / _GROUPS_PER_TASK), _MAX_UNBUFFERED_TASKS)
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        n_small_tasks,
        n_rows // ROWS_PER_TASK,
    )
    if not (
        hot_hashes := find_hot_key_hashes(
            rows, keys, max(n_rows // n_tasks, _GROUPS_PER_TASK)
        )
    ):
        return agg_fn(rows.repartition(n_tasks, *keys))
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return agg_fn(rows.filter(~is_hot).repartition(n_tasks, *keys)).unionByName(
        agg_fn(rows.filter(is_hot))
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to an aggregate that has one or a few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if the join doesn't share its partitioning with
    an upstream or downstream aggregation. Adding a hash of the keys to the join key gives it its own partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*(F.col(key).cast(dict(rows.dtypes)[key]) for key in keys))
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skew_join` with the lookup materialized first, so the planner can broadcast it if it is small."""
    return skew_join(rows, materialize(lookup), keys, how)


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skew_join` on rows that are expensive to shuffle, broadcasting a lookup estimated at up to 32 MB.

    ``lookup`` must already be materialized and have no nested columns.
    """
    return skew_join(
        rows, F.broadcast(lookup) if _fits_broadcast(lookup) else lookup, keys, how
    )


def sparse_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join like :func:`size_aware_join`, optimized for inputs where many rows have no match.

    If the lookup is too large to broadcast, the rows are scanned twice, and only those that pass
    :func:`prefilter_by_bitmap` are shuffled.
    """
    if _fits_broadcast(lookup):
        return skew_join(rows, F.broadcast(lookup), key, "left")
    probed, might_match = _probe_bitmap(rows, lookup, key, _BITMAP_WORDS, "left")
    unmatched = probed.filter(~might_match.eqNullSafe(True)).select("row.*")
    joined = skew_join(prefilter_by_bitmap(rows, lookup, key), lookup, key, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _fits_broadcast(lookup: DataFrame) -> bool:
    (n_bytes,) = lookup.agg(
        total(_estimate_row_bytes(lookup) + _HASH_ENTRY_BYTES)
    ).first()
    return n_bytes <= _MAX_BROADCAST_BYTES


def prefilter_by_bitmap(
    rows: DataFrame, wanted: DataFrame, key: str, n_words: int = _BITMAP_WORDS
) -> DataFrame:
    """Return all rows whose ``key`` is in ``wanted``, plus some false positives, without shuffling ``rows``.

    Use this to avoid expensive work before an exact join. Keys are hashed into a broadcast bitmap of at most
    ``n_words`` times 64 bits. Having more keys than about a tenth of the bits only raises the false positive rate.
    """
    probed, might_match = _probe_bitmap(rows, wanted, key, n_words, "inner")
    return probed.filter(might_match).select("row.*")


def _probe_bitmap(
    rows: DataFrame, wanted: DataFrame, key: str, n_words: int, how: str
) -> tuple[DataFrame, Column]:
    """Return each ``row`` joined to its bitmap word, and a predicate that tests whether its bit is set."""
    key_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
    word = F.pmod(key_hash, F.lit(n_words)).alias("word")
    bit = F.shiftrightunsigned(key_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = F.broadcast(wanted.groupBy(word).agg(F.bit_or(mask).alias("bits")))
    probed = rows.select(word, mask.alias("mask"), F.struct("*").alias("row")).join(
        bitmap, "word", how
    )
    return probed, F.col("bits").bitwiseAND(F.col("mask")) != 0


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_strip: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Run a many-to-many inner join on ``keys``, salting both sides to split each heavy key's output into tiles.

    AQE detects skew from a join's input size, so it misses a key that has a moderate number of rows on
    each side but their product as output. Here such a key's rows are hashed into salt buckets (strips) of
    about ``rows_per_strip`` rows and replicated for every bucket of the other side, so each pair is produced in
    exactly one tile. The remaining keys use a broadcast join if one side is small. Both sides are scanned once
    to collect statistics, so they should be cheap to recompute and have no nested columns.
    """
    stats = _compute_join_stats(left, right, keys, rows_per_strip)
    has_small_side = min(stats.left_bytes, stats.right_bytes) <= _MAX_BROADCAST_BYTES
    n_light_pairs = stats.n_pairs - sum(key.n_pairs for key in stats.heavy_keys)
    small, large = (
        (left, right) if stats.left_bytes < stats.right_bytes else (right, left)
    )
    if (
        not has_small_side
        or n_light_pairs > max(stats.n_left, stats.n_right) * _MAX_BROADCAST_FAN_OUT
    ):
        joined = _join_tiles(left, right, keys, stats, rows_per_strip)
    elif stats.heavy_keys:
        is_heavy = F.xxhash64(*keys).isin([key.key_hash for key in stats.heavy_keys])
        light_pairs = large.filter(~is_heavy).join(
            F.broadcast(small.filter(~is_heavy)), list(keys)
        )
        joined = light_pairs.unionByName(
            _join_tiles(
                left.filter(is_heavy),
                right.filter(is_heavy),
                keys,
                stats,
                rows_per_strip,
            )
        )
    else:
        joined = large.join(F.broadcast(small), list(keys))
    return joined.select(
        *keys, *(name for name in left.columns + right.columns if name not in keys)
    )


@dataclass(frozen=True)
class _JoinStats:
    """Upper bounds on a join's size, plus its heaviest keys with their per-key ``n_left`` and ``n_right``."""

    n_left: int
    n_right: int
    left_bytes: int
    right_bytes: int
    n_pairs: float
    heavy_keys: list[Row]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    byte_lengths = (
        F.octet_length(column)
        for column, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    return sum(
        (F.coalesce(length, F.lit(0)) for length in byte_lengths),
        F.lit(8 * len(rows.columns)),
    )


def _compute_join_stats(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_strip: int
) -> _JoinStats:
    def select_row_sizes(rows: DataFrame, size_col: str) -> DataFrame:
        return rows.select(
            F.xxhash64(*keys).alias("key_hash"),
            _estimate_row_bytes(rows).alias(size_col),
        )

    row_sizes = select_row_sizes(left, "left_bytes").unionByName(
        select_row_sizes(right, "right_bytes"), allowMissingColumns=True
    )
    key_stats = row_sizes.groupBy("key_hash").agg(
        F.count("left_bytes").alias("n_left"),
        F.count("right_bytes").alias("n_right"),
        F.sum("left_bytes").alias("left_bytes"),
        F.sum("right_bytes").alias("right_bytes"),
        (F.count("left_bytes").cast("double") * F.count("right_bytes")).alias(
            "n_pairs"
        ),
    )
    metrics = ObservedMetrics(
        key_stats, **{name: total(name) for name in key_stats.columns[1:]}
    )
    heavy_keys = (
        metrics.rows.filter(F.col("n_pairs") > rows_per_strip**2)
        .orderBy(F.desc("n_pairs"))
        .take(_MAX_TILED_KEYS)
    )
    return _JoinStats(**metrics.figures(), heavy_keys=heavy_keys)


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: _JoinStats,
    rows_per_strip: int,
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    heavy_hashes = [key.key_hash for key in size.heavy_keys]

    def count_buckets(side: str) -> Column:
        counts = [
            math.ceil(key[f"n_{side}"] / rows_per_strip) for key in size.heavy_keys
        ]
        counts_by_hash = F.map_from_arrays(
            F.lit(heavy_hashes).cast("array<long>"), F.lit(counts).cast("array<long>")
        )
        return F.when(key_hash.isin(heavy_hashes), counts_by_hash[key_hash]).otherwise(
            1
        )

    # An explicit partition count prevents AQE from coalescing the tiles.
    n_tasks = max(
        get_shuffle_partitions(left.sparkSession), int(size.n_pairs // _PAIRS_PER_TASK)
    )
    salted_keys = [*keys, "left_strip", "right_strip"]

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*rows.columns), count_buckets(side)).alias(
            f"{side}_strip"
        )
        other_salts = F.explode(
            F.sequence(F.lit(0), count_buckets(other_side) - 1)
        ).alias(f"{other_side}_strip")
        return rows.select("*", salt, other_salts).repartition(n_tasks, *salted_keys)

    joined = (
        salt_and_replicate(left, "left", "right")
        .hint("merge")
        .join(salt_and_replicate(right, "right", "left"), salted_keys)
    )
    return joined.drop("left_strip", "right_strip")
