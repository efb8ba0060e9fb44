"""Spark's built-in stream-stream interval join, with watermark-based state eviction and late data reconciliation.

On-time rows are joined in the state store, which evicts a row once no on-time match can arrive. Keys are salted to
spread hot keys across state store partitions: each event is assigned one salt, and each opener (the row that starts
the interval) is replicated to all salts.

Spark drops rows behind the watermark, so every row also bypasses the join and is written to an archive. Only batches
with late rows read the archive, filtered by key and day. Lateness is evaluated in whole days, which is slightly
stricter than Spark's watermark. A pair may therefore be emitted by both paths, but is never missed.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.times import utc_date
from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize
from gapscout.settings import IntervalJoinConfig
from gapscout.sinks.layers import LayeredSpec, LayeredTable, LookupKeys
from gapscout.sinks.warehouse import Warehouse
from gapscout.streaming.runner import run_stream
from gapscout.streaming.watermarks import Watermark, add_days_clamped

log = logging.getLogger(__name__)

OPENER, EVENT = "opener", "event"
# Spark's watermark starts at the Unix epoch, so rows before this date are late even in the first batch.
_MIN_EVENT_DATE = date(1970, 1, 2)


@dataclass(frozen=True)
class EventTimeStream:
    """A streaming DataFrame and the name of its event-time column."""

    rows: DataFrame
    at: str


class WatermarkedJoin:
    """Interval join of ``openers`` to subsequent ``events`` on ``key``. Assumes few openers per key.

    An event matches if its timestamp is between the opener's timestamp and ``rule.max_age_days`` later, inclusive. Rows
    with a null join key or timestamp never match. The ``late_rows`` and ``archive`` table names are prefixed with
    ``name``. ``rule`` must not change while the stream's checkpoint is in use.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        openers: EventTimeStream,
        events: EventTimeStream,
        key: str,
        rule: IntervalJoinConfig,
    ):
        self._warehouse = warehouse
        self._name = name
        self._rule = rule
        self._instants = {
            OPENER: F.col(OPENER)[openers.at],
            EVENT: F.col(EVENT)[events.at],
        }
        self._streams = {
            side: stream.rows.dropna(subset=[key, stream.at]).select(
                F.col(key).alias("key"), F.struct("*").alias(side)
            )
            for side, stream in ((OPENER, openers), (EVENT, events))
        }
        schema = self._dated(self._bypass()).schema.toNullable()
        self.archive, self.late_rows = (
            LayeredTable(
                warehouse,
                LayeredSpec(
                    f"{name}_{suffix}", schema, {}, sought_by="key", dated_by="day"
                ),
            )
            for suffix in ("archive", "late_rows")
        )
        self._watermark = Watermark(warehouse, f"{name}_watermarks", [OPENER, EVENT])

    def run(
        self, apply_pairs: Callable[[DataFrame, int], object], every: str | None = None
    ) -> None:
        """Call ``apply_pairs`` with each batch's joined pairs (``opener`` and ``event`` structs) and the batch ID.

        Delivery is at-least-once, regardless of which side arrives first. ``apply_pairs`` should therefore be
        idempotent, for example by merging on IDs or aggregating with min and max.
        """

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(self._dated(batch_df))
            is_pair = F.col(OPENER).isNotNull() & F.col(EVENT).isNotNull()
            pairs = batch_df.filter(is_pair).select(OPENER, EVENT)
            for late_pairs in self._reconcile(batch_df.filter(~is_pair), batch_id):
                # This union order keeps the warehouse's session; a stateful batch's session cannot split a skewed key.
                pairs = late_pairs.union(pairs)
            apply_pairs(pairs, batch_id)

        run_stream(
            self._timely_pairs().unionByName(self._bypass()),
            self._warehouse,
            self._name,
            apply_batch,
            every,
        )

    def _timely_pairs(self) -> DataFrame:
        def with_watermark(side: str) -> DataFrame:
            stream_df = self._streams[side].withColumn(
                f"{side}_at", self._instants[side]
            )
            return stream_df.withWatermark(
                f"{side}_at", f"{self._rule.grace_days} days"
            )

        n_salts = F.lit(self._rule.n_salts)
        openers = (
            with_watermark(OPENER)
            .dropDuplicates()
            .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        )
        events = with_watermark(EVENT).withColumn(
            "event_salt", F.pmod(F.hash(EVENT), n_salts)
        )
        keys_match = (F.col("key") == F.col("event_key")) & (
            F.col("salt") == F.col("event_salt")
        )
        in_interval = self._follows(F.col(f"{OPENER}_at"), F.col(f"{EVENT}_at"))
        return openers.join(
            events.withColumnRenamed("key", "event_key"), keys_match & in_interval
        ).select("key", OPENER, EVENT)

    def _bypass(self) -> DataFrame:
        return self._streams[OPENER].unionByName(
            self._streams[EVENT], allowMissingColumns=True
        )

    def _reconcile(self, incoming_df: DataFrame, batch_id: int) -> list[DataFrame]:
        """Archive a batch's rows and return the pairs in which either side arrived late."""
        side = F.when(F.col(OPENER).isNull(), EVENT).otherwise(OPENER)
        if not (
            dates_by_side := dict(
                incoming_df.groupBy(side).agg(F.collect_set("day")).collect()
            )
        ):
            return []
        watermark, _ = self._watermark.advance(
            {name: max(days) for name, days in dates_by_side.items()}, batch_id
        )
        late_cutoff = max(
            add_days_clamped(watermark or date.min, 1 - self._rule.grace_days),
            _MIN_EVENT_DATE,
        )
        incoming_df = self.archive.add(incoming_df, batch_id)
        ages = range(self._rule.max_age_days + 1)

        # A late opener never enters the state store but can still match on-time events. The reverse cannot happen.
        prior_late_df = self.late_rows.unmerged(
            since=add_days_clamped(late_cutoff, -ages[-1]), before=batch_id
        )
        late_pair_dfs = [self._pairs(prior_late_df, incoming_df)]
        late_dates = {
            name: [day for day in dates_by_side.get(name, []) if day < late_cutoff]
            for name in (OPENER, EVENT)
        }
        if any(late_dates.values()):
            late_df = self.late_rows.add(
                incoming_df.filter(F.col("day") < late_cutoff.isoformat()), batch_id
            )
            candidate_dates = {
                add_days_clamped(day, age) for day in late_dates[OPENER] for age in ages
            }
            candidate_dates |= {
                add_days_clamped(day, -age) for day in late_dates[EVENT] for age in ages
            }
            archived_df = self.archive.unmerged(
                LookupKeys(late_df, "key"), candidate_dates
            )
            late_pair_dfs += [
                self._pairs(late_df, archived_df),
                self._pairs(archived_df, late_df),
            ]
            log.warning(
                "%s reconciled %d late rows from before %s",
                self._name,
                late_df.count(),
                late_cutoff,
            )
        return late_pair_dfs

    def _pairs(self, openers: DataFrame, events: DataFrame) -> DataFrame:
        joined_df = skew_join(
            events.select("key", EVENT).dropna(),
            openers.select("key", OPENER).dropna(),
            "key",
        )
        return joined_df.filter(
            self._follows(self._instants[OPENER], self._instants[EVENT])
        ).select(OPENER, EVENT)

    def _follows(self, opened_at: Column, event_at: Column) -> Column:
        # Use hours: day intervals follow the session time zone and change length with daylight saving time.
        hours = F.lit(timedelta(days=self._rule.max_age_days) // timedelta(hours=1))
        return (event_at >= opened_at) & (
            event_at <= opened_at + F.make_interval(hours=hours)
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        day = utc_date(F.coalesce(*self._instants.values()))
        return df.withColumn(
            "day",
            F.greatest(
                F.least(day, F.lit(date.max)), F.lit(str(date.min)).cast("date")
            ),
        )
