"""Alerts for sites whose search API pulls have stopped, using keyed state and event-time timeouts.

Each site's state is a list of intervals during which its pulls arrived on time, so state size grows with the number
of outages, not pulls. A gap between two intervals is a closed outage, and a timeout after the last interval opens a
new one. Timeouts are driven by a heartbeat stream that emits one row per trigger, even when no site sends data. Only
heartbeats carry event time, so responses are never dropped by the watermark: late data can still shorten, split or
retract alerts.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructType, TimestampType

from gapscout.functions.times import MICROS_PER_HOUR, timestamp_lit
from gapscout.settings import Settings
from gapscout.sinks.layers import LayeredSpec, LayeredTable
from gapscout.sinks.views import current_micros_sql
from gapscout.sinks.warehouse import View, Warehouse
from gapscout.streaming.runner import run_stream
from gapscout.workers import ship_package

PULL_OUTAGES = "pull_outages"
PULL_ALERTS = LayeredSpec.upserted(
    "pull_alerts",
    StructType()
    .add("site_url", StringType())
    .add("last_pulled_at", TimestampType())
    .add("alert_at", TimestampType())
    .add("resumed_at", TimestampType()),
    ["site_url", "last_pulled_at"],
)
# Timestamps are passed to Python as epoch microseconds to avoid session time zone conversion.
_STATE_SCHEMA = "firsts array<long>, lasts array<long>, is_silent boolean"
_CHANGES_SCHEMA = (
    "site_url string, last_pull long, next_pull long, is_withdrawn boolean"
)

Intervals = list[tuple[int, int]]


def maintain_pull_outages(
    warehouse: Warehouse,
    responses: DataFrame,
    settings: Settings,
    every: str | None = None,
    state_partitions: int = 8,
) -> View:
    """Maintain one alert for each site and pull that was not followed by another within ``pull_interval_hours``.

    An alert has ``last_pulled_at``, ``alert_at`` (when the next pull was due), ``resumed_at`` (null while the outage
    is open) and ``silent_hours`` (the duration until it resumed, or until now). The clock is the configured run time,
    or wall-clock time for a long-running stream, and never moves backwards. Per-site state is distributed across
    ``state_partitions`` partitions, a number that is fixed when the stream first starts.
    """
    spark = warehouse.spark
    interval = settings.load.pull_interval_hours * MICROS_PER_HOUR
    alerts = LayeredTable(warehouse, PULL_ALERTS)
    duration_sql = f"coalesce(unix_micros(resumed_at), {current_micros_sql(settings)}) - unix_micros(last_pulled_at)"
    outages = warehouse.replace_view(
        PULL_OUTAGES,
        f"SELECT *, ({duration_sql}) / {MICROS_PER_HOUR} AS silent_hours FROM {warehouse.qualified(PULL_ALERTS.name)}",
    )

    ship_package(spark.sparkContext)
    pulls = responses.select("site_url", F.unix_micros("pulled_at").alias("pull"))
    clock = F.current_timestamp() if every else timestamp_lit(settings.run_time)
    heartbeats = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    events = pulls.mapInArrow(_deduplicate_batches, pulls.schema).unionByName(
        heartbeats.select(clock.alias("clock")), True
    )
    changes = (
        events.withWatermark("clock", "0 seconds")
        .groupBy("site_url")
        .applyInPandasWithState(
            partial(_update_site_state, interval=interval),
            _CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamp_columns = {
            "last_pulled_at": F.timestamp_micros("last_pull"),
            "alert_at": F.timestamp_micros(F.col("last_pull") + interval),
            "resumed_at": F.timestamp_micros("next_pull"),
        }
        alerts.upsert(
            batch_df.withColumns(timestamp_columns), batch_id, F.col("is_withdrawn")
        )

    run_stream(
        changes,
        warehouse,
        PULL_ALERTS.name,
        apply_batch,
        every,
        "update",
        state_partitions,
    )
    return outages


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to one row per pull before the shuffle by site."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _update_site_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState, interval: int
) -> Iterator[pd.DataFrame]:
    """Update a site's state on new pulls or a timeout, and yield the added, changed and retracted alerts."""
    pulls = {int(pull) for pdf in arrivals for pull in pdf["pull"].dropna()}
    if not (pulls or state.exists):
        return
    starts, ends, was_overdue = state.get if state.exists else ([], [], False)
    previous_intervals = list(zip(starts, ends))
    intervals = _merge_intervals([*previous_intervals, *zip(pulls, pulls)], interval)
    due_millis = (intervals[-1][1] + interval) // 1000
    is_overdue = due_millis < state.getCurrentWatermarkMs()
    state.update((*map(list, zip(*intervals)), is_overdue))
    if not is_overdue:
        state.setTimeoutTimestamp(max(due_millis, 1))

    old_outages = _find_outages(previous_intervals, was_overdue)
    new_outages = _find_outages(intervals, is_overdue)
    changes = [
        (*key, *outage, False) for outage in new_outages.items() - old_outages.items()
    ]
    changes += [
        (*key, last_pull, None, True)
        for last_pull in old_outages.keys() - new_outages.keys()
    ]
    if changes:
        yield pd.DataFrame(
            changes,
            columns=["site_url", "last_pull", "next_pull", "is_withdrawn"],
            dtype=object,
        )


def _merge_intervals(intervals: Intervals, interval: int) -> Intervals:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1] + interval:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _find_outages(intervals: Intervals, is_overdue: bool) -> dict[int, int | None]:
    """Map the last pull before each outage to the first pull after it, or to None if the outage is still open."""
    closed_outages = {
        end: next_start for (_, end), (next_start, _) in pairwise(intervals)
    }
    return closed_outages | {intervals[-1][1]: None} if is_overdue else closed_outages
