"""As-of (point-in-time) joins: look up the log entry in effect at each row's timestamp.

Rows and log entries are unioned into one timeline per key, and the latest entry is forward-filled. This takes one
shuffle and one sort, whereas a range join would pair each row with all earlier entries for its key. A hot key's
timeline is split into ordered ranges, and only the last entry of each range is carried over to the next.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

from gapscout.functions.times import utc_midnight
from gapscout.operators.ranking import with_running_max
from gapscout.operators.skew import ROWS_PER_TASK, find_hot_key_hashes, skew_join
from gapscout.scratch import materialize

# A forward lookup is implemented as a backward lookup on negated times.
_TIME_SIGNS = {"backward": [1], "forward": [-1], "either": [1, -1]}


def as_of_join(
    rows: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add to each row the ``log`` entry for its keys as of ``time_col`` (``in_force``) and the ``latest`` entry.

    ``order_cols`` lists the log's time column followed by tie-breakers; the greatest entry wins and applies from
    its own timestamp, inclusive. Both new columns are structs of the log's non-key columns, or null if there is no
    match. Null keys and times never match. All rows are preserved, including duplicates. Both inputs are scanned an
    extra time to detect hot keys (over ``rows_per_task`` rows); that threshold does not affect the result.
    """
    join_key = F.struct(
        *(F.col(name).cast(rows.schema[name].dataType).alias(name) for name in keys)
    ).alias("key")
    entry = F.struct(*order_cols, *log.drop(*keys, *order_cols).columns).alias("entry")
    entries = log.dropna(subset=[*keys, order_cols[0]]).select(
        join_key, F.col(order_cols[0]).alias("moment"), entry
    )
    left_rows = rows.select(
        join_key, F.col(time_col).alias("moment"), F.struct("*").alias("row")
    )
    timeline = entries.unionByName(left_rows, allowMissingColumns=True)

    if hot_key_hashes := find_hot_key_hashes(timeline, ["key"], rows_per_task):
        is_hot = F.xxhash64("key").isin(hot_key_hashes)
        return _as_of_join_unsalted(timeline.filter(~is_hot)).union(
            _in_slices(timeline.filter(is_hot))
        )
    return _as_of_join_unsalted(timeline)


def nearest_join(
    rows: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_cols: Sequence[str],
    direction: str = "either",
    within: timedelta | int | None = None,
    allow_same_time: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add to each row the ``nearest`` log entry for its keys, in direction ``backward``, ``forward`` or ``either``.

    ``within`` is the maximum distance. Times may be timestamps, dates (treated as UTC midnight), or integers on both
    sides. Ties in distance go to the earlier time, then to the greatest entry by ``order_cols``. Nulls, duplicates
    and hot keys are handled as in :func:`as_of_join`, which runs once per direction.
    """
    if direction not in _TIME_SIGNS:
        raise ValueError(f"direction must be one of {', '.join(_TIME_SIGNS)}")
    integral_flags = {
        isinstance(field.dataType, IntegralType)
        for field in (rows.schema[time_col], log.schema[order_cols[0]])
    }
    if (
        len(
            integral_flags
            if within is None
            else integral_flags | {not isinstance(within, timedelta)}
        )
        > 1
    ):
        raise TypeError(
            "the two times and the limit must all be whole numbers, or none of them"
        )
    tolerance = (
        within // timedelta(microseconds=1) if isinstance(within, timedelta) else within
    )

    entry = F.struct(*order_cols, *log.drop(*keys, *order_cols).columns).alias("_entry")
    result = rows.select(
        *keys, _ticks(rows, time_col).alias("_ticks"), F.struct("*").alias("_row")
    )
    for pass_index, sign in enumerate(_TIME_SIGNS[direction]):
        entries = log.select(
            *keys, (sign * _ticks(log, order_cols[0])).alias("_moment"), entry
        )
        row_time = sign * F.col("_ticks")
        left_rows = (materialize(result) if pass_index else result).withColumn(
            "_at", row_time if allow_same_time else row_time - 1
        )
        distance = row_time - F.col("in_force._moment")
        in_range = distance.isNotNull() if tolerance is None else distance <= tolerance
        candidate = F.when(
            in_range,
            F.struct(
                distance.alias("distance"), F.col("in_force._entry").alias("entry")
            ),
        )
        best_match = (F.least("_best", candidate) if pass_index else candidate).alias(
            "_best"
        )
        result = as_of_join(left_rows, entries, keys, "_at", ["_moment"], rows_per_task)
        result = result.select(*keys, "_ticks", "_row", best_match)
    return result.select("_row.*", F.col("_best.entry").alias("nearest"))


def build_validity_periods(
    log: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Collapse the log into SCD Type 2 periods in which :func:`as_of_join` returns the same ``value_cols`` for a key.

    Each period has its keys, the ``held`` struct of values, the ``previous`` struct, ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive, null for the current period). Value comparison is null-safe, and only the greatest entry
    per timestamp is used. Null keys and times, duplicates and hot keys are handled as in :func:`as_of_join`.
    """
    entry = F.struct(
        F.struct(*order_cols).alias("rank"), F.struct(*value_cols).alias("held")
    )
    versions = log.dropna(subset=[*keys, order_cols[0]]).groupBy(
        *keys, F.col(order_cols[0]).alias("valid_from")
    )
    versions = materialize(versions.agg(F.max(entry)["held"].alias("held")))

    def with_adjacent_version(
        rows: DataFrame, direction: str, *columns: str
    ) -> DataFrame:
        lookup = rows.select(*keys, "valid_from", *columns)
        time_col = "valid_from"
        return nearest_join(
            rows,
            lookup,
            keys,
            time_col,
            [time_col],
            direction,
            allow_same_time=False,
            rows_per_task=rows_per_task,
        )

    with_previous = with_adjacent_version(versions, "backward", "held").withColumn(
        "previous", F.col("nearest.held")
    )
    changes = with_previous.filter(~F.col("held").eqNullSafe(F.col("previous")))
    changes = materialize(changes.select(*keys, "held", "previous", "valid_from"))
    return with_adjacent_version(changes, "forward").select(
        *changes.columns, F.col("nearest.valid_from").alias("valid_to")
    )


def _ticks(rows: DataFrame, time_col: str) -> Column:
    data_type = rows.schema[time_col].dataType
    if isinstance(data_type, IntegralType):
        return F.col(time_col).cast("long")
    if not isinstance(data_type, DateType | TimestampType):
        raise TypeError(
            f"{time_col} must be an instant, a date or a whole number, not {data_type.simpleString()}"
        )
    return F.unix_micros(
        utc_midnight(time_col) if isinstance(data_type, DateType) else time_col
    )


def _as_of_join_unsalted(timeline: DataFrame) -> DataFrame:
    entries_first_window = Window.partitionBy("key").orderBy(
        "moment", F.col("entry").isNull()
    )

    def latest_entry(frame_end: int) -> Column:
        return F.max("entry").over(
            entries_first_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    filled = timeline.withColumns(
        {
            "in_force": latest_entry(Window.currentRow),
            "latest": latest_entry(Window.unboundedFollowing),
        }
    )
    return filled.filter(F.col("entry").isNull()).select("row.*", "in_force", "latest")


def _in_slices(timeline: DataFrame) -> DataFrame:
    per_timestamp = materialize(
        timeline.groupBy("key", "moment").agg(F.max("entry").alias("entry"))
    )
    # Keys are scanned in ascending order and null entries sort first, so the running max resets at each new key.
    filled = with_running_max(
        per_timestamp,
        "newest",
        F.struct("key", "entry"),
        [F.col("key"), F.col("moment")],
    )
    in_force = filled.select("key", "moment", F.col("newest.entry").alias("in_force"))
    latest = per_timestamp.groupBy("key").agg(F.max("entry").alias("latest"))
    left_rows = timeline.filter(F.col("entry").isNull())
    # The number of hot keys is bounded, so their latest entries are safe to broadcast.
    joined = skew_join(left_rows, in_force, ["key", "moment"], "left").join(
        F.broadcast(latest), "key"
    )
    return joined.select("row.*", "in_force", "latest")
