"""Incrementally update a trend table from new and late-arriving facts, without rescanning old facts.

Each batch is stored as a separate layer of daily sums, so applying a batch is idempotent. Trends are
then recomputed for the queries the batch may have affected: those that appear in the batch, and those
with facts on a date whose baseline window has changed. Only rows for these queries are looked up, and
only changed trends are written.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from gapscout.operators import trends
from gapscout.schemas import TREND_KEY, trend_key_schema
from gapscout.scratch import materialize
from gapscout.settings import Settings, SpikeRule
from gapscout.sinks.layers import LayeredSpec, LayeredTable, LookupKeys
from gapscout.sinks.warehouse import TableSpec, Warehouse
from gapscout.sources.literals import create_literal_df

TRENDS = LayeredSpec.upserted(
    "trends",
    trend_key_schema()
    .add("run_days", IntegerType())
    .add("peak_impressions", LongType())
    .add("spike_ratio", DoubleType()),
    TREND_KEY,
    sought_by="query",
)
_DAILY_TOTALS_SCHEMA = (
    StructType()
    .add("search_date", DateType())
    .add("query", StringType())
    .add("impressions", LongType())
)
# Observed dates in the lookback period as of each of the last two batches, plus a null marker row per batch.
_BATCH_DATES_SCHEMA = (
    StructType().add("batch_id", LongType()).add("search_date", DateType())
)


def update_trends(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int, settings: Settings
) -> DataFrame:
    """Apply a batch of new fact rows and return all previous and current trends with their ``change_kind``.

    Batch IDs must increase, and the run time must never decrease. After a failure, retry the interrupted batch
    before applying the next one; the retry reports the same changes as the first attempt.
    """
    store = TrendStore(warehouse, TRENDS)
    changes_df = store.apply(batch_df, batch_id, settings)
    unaffected_df = store.trends.read().join(changes_df, TREND_KEY, "left_anti")
    return changes_df.unionByName(
        unaffected_df.withColumn("change_kind", F.lit("unchanged"))
    )


class TrendStore:
    """State store for the ``trends`` table and the daily ``sums`` and observed dates it is derived from."""

    def __init__(self, warehouse: Warehouse, spec: LayeredSpec):
        sums_spec = LayeredSpec(
            f"{spec.name}_sums",
            _DAILY_TOTALS_SCHEMA,
            {"impressions": "sum(impressions)"},
            "query",
            "search_date",
        )
        self.trends = LayeredTable(warehouse, spec)
        self.sums = LayeredTable(warehouse, sums_spec)
        self._dates = warehouse.table(
            TableSpec(f"{spec.name}_dates", _BATCH_DATES_SCHEMA, ("batch_id",))
        )
        self._spark = warehouse.spark

    def apply(
        self, batch_df: DataFrame, batch_id: int, settings: Settings
    ) -> DataFrame:
        """Update the trends from ``batch_df`` and return the :func:`compare_trends` diff for the affected queries."""
        previous_dates = self._dates_before(batch_id)
        normalized_df = batch_df.filter(F.col("impressions").isNotNull()).withColumn(
            "query", F.lower("query")
        )
        new_sums_df = self.sums.add(normalized_df, batch_id)
        dates = sorted(
            day
            for day in {*previous_dates, *_collect_distinct_dates(new_sums_df)}
            if day >= settings.first_fact_date
        )
        batch_dates_df = create_literal_df(
            self._spark,
            [(batch_id, day) for day in [None, *dates]],
            _BATCH_DATES_SCHEMA,
        )
        self._dates.replace_partitions(batch_dates_df.coalesce(1), [batch_id])

        changed_baseline_df = self.sums.unmerged(
            dates=_find_changed_baseline_dates(previous_dates, dates, settings.spike),
            before=batch_id,
        )
        affected_keys = LookupKeys(new_sums_df.union(changed_baseline_df), "query")
        detected_df = self._detect(
            self.sums.unmerged(affected_keys, since=settings.first_fact_date),
            dates,
            settings.spike,
        )
        changes_df = materialize(
            compare_trends(
                self.trends.read(affected_keys, before=batch_id), detected_df
            )
        )
        change_kind = F.col("change_kind")
        self.trends.upsert(
            changes_df.filter(change_kind != "unchanged"),
            batch_id,
            is_withdrawn=change_kind == "deleted",
        )
        return changes_df

    def _dates_before(self, batch_id: int) -> list[date]:
        applied_ids = [int(partition) for partition in self._dates.partitions()]
        if batch_id < max(applied_ids, default=batch_id):
            raise ValueError(
                f"batch {batch_id} is out of order, as batch {max(applied_ids)} has been applied"
            )
        *stale_ids, previous_id = sorted(
            applied_id for applied_id in applied_ids if applied_id < batch_id
        ) or [None]
        self._dates.drop_partitions(stale_ids)
        return (
            []
            if previous_id is None
            else _collect_distinct_dates(self._dates.read([previous_id]).dropna())
        )

    def _detect(
        self, sums_df: DataFrame, dates: Sequence[date], rule: SpikeRule
    ) -> DataFrame:
        totals_df = sums_df.groupBy("query", "search_date").agg(
            F.sum("impressions").alias("impressions")
        )
        calendar_df = create_literal_df(
            self._spark, enumerate(dates), "date_no int, search_date date"
        )
        return trends.extract_trends(
            trends.with_baseline(trends.with_date_no(totals_df, calendar_df), rule),
            rule,
        )


def compare_trends(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each trend in either input with its latest measures, marked inserted, deleted, updated or unchanged."""
    old_measures_df = old_df.select(
        *TREND_KEY, F.struct(*trends.TREND_MEASURES).alias("old")
    )
    new_measures_df = new_df.select(
        *TREND_KEY, F.struct(*trends.TREND_MEASURES).alias("new")
    )
    change_kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    joined_df = old_measures_df.join(new_measures_df, TREND_KEY, "full").withColumn(
        "newest", F.coalesce("new", "old")
    )
    return joined_df.select(*TREND_KEY, "newest.*", change_kind.alias("change_kind"))


def _collect_distinct_dates(df: DataFrame) -> list[date]:
    return sorted(day for (day,) in df.select("search_date").distinct().collect())


def _find_changed_baseline_dates(
    previous_dates: Sequence[date], current_dates: Sequence[date], rule: SpikeRule
) -> list[date]:
    """Return the dates whose baseline window gained a late-arriving date or lost one that left the lookback period."""

    def build_baseline_windows(dates: Sequence[date]) -> dict[date, Sequence[date]]:
        return {
            day: dates[max(0, index - rule.baseline_dates) : index]
            for index, day in enumerate(dates)
        }

    old_windows = build_baseline_windows(previous_dates)
    new_windows = build_baseline_windows(current_dates)
    return [
        day
        for day in old_windows | new_windows
        if old_windows.get(day) != new_windows.get(day)
    ]
