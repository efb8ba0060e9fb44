"""Detect lasting level shifts in a query's impressions, which a rolling baseline absorbs in two weeks without reporting.

Each series is split into minimum-cost segments by dynamic programming (optimal partitioning, Jackson et al. 2005).
A segment's cost is the sum of absolute deviations from its median, so a spike of a few days yields no change point,
and each change point adds a penalty. Spark collects one value per query and date and filters out the long tail of
rare queries, which can't have a change point. The remaining series are solved in batches, as the rows of a matrix.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.operators import trends
from gapscout.scratch import materialize
from gapscout.session import get_shuffle_partitions
from gapscout.settings import Settings, ShiftRule
from gapscout.workers import ship_package

_CHANGE_POINT_SCHEMA = "date_no int, n_dates int, level_before long, level_after long"
_COSTS_PER_STEP = 2**21


def detect_level_shifts(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per query and change point: ``shift_date``, ``n_dates``, ``level_before`` and ``level_after``.

    A series holds a query's impressions on every observed date of the lookback period, with 0 for missing dates.
    ``n_dates`` is the length of the segment that starts at ``shift_date``, and a level is a segment's lower median.
    Ties between segmentations of equal cost are broken by the fewest change points, then by the earliest ones.
    """
    spark, rule = facts.sparkSession, settings.shift
    recent_facts = trends.filter_since(facts, settings.first_fact_date).filter(
        F.col("impressions").isNotNull()
    )
    calendar = materialize(trends.get_observed_dates(recent_facts))
    daily_totals = trends.with_date_no(
        trends.daily_totals(recent_facts), calendar
    ).filter(F.col("impressions") != 0)
    # Set the partition count explicitly, because the data size of a series doesn't reflect its compute cost.
    by_query = daily_totals.repartition(get_shuffle_partitions(spark), "query").groupBy(
        "query"
    )
    series = by_query.agg(
        F.collect_list(F.struct("date_no", "impressions")).alias("days")
    )
    # With fewer non-zero values, every segment has a median of 0 and no change point can reduce the cost.
    candidate_series = series.filter(2 * F.size("days") >= rule.min_dates)
    ship_package(spark.sparkContext)
    change_points = candidate_series.mapInArrow(
        partial(_detect_change_points_in_batches, n_dates=calendar.count(), rule=rule),
        f"query string, {_CHANGE_POINT_SCHEMA}",
    )
    shifts = change_points.join(F.broadcast(calendar), "date_no").withColumnRenamed(
        "search_date", "shift_date"
    )
    return shifts.select(
        "query", "shift_date", "n_dates", "level_before", "level_after"
    )


def register_series_cuts(
    spark: SparkSession, rule: ShiftRule = ShiftRule(), name: str = "series_cuts"
) -> None:
    """Offer the same split to SQL, for any array of whole numbers: ``FROM series, LATERAL series_cuts(values)``.

    A row gives the place ``date_no`` of a cut, from 0. Null values count as 0, and a null array has no cuts.
    """

    class SeriesCuts:
        def eval(self, values: list[int | None] | None):
            _, *columns = find_change_points(
                np.array([[value or 0 for value in values or []]], np.int64), rule
            )
            yield from zip(*(column.tolist() for column in columns))

    ship_package(spark.sparkContext)
    spark.udtf.register(
        name, F.udtf(SeriesCuts, returnType=_CHANGE_POINT_SCHEMA, useArrow=False)
    )


def find_change_points(series: np.ndarray, rule: ShiftRule) -> np.ndarray:
    """Return five arrays with one element per change point.

    They hold the row index in ``series``, the position, the next segment's length, and the levels before and after.
    """
    n_dates = series.shape[1]
    change_points = [np.zeros((5, 0), np.int64)]
    if n_dates < 2 * rule.min_dates:
        return change_points[0]
    if (
        np.abs(series, dtype=float).max(initial=0) * n_dates * (rule.penalty_factor + 2)
        >= 2**62
    ):
        series = series.astype(object)
    costs, medians = _absolute_deviation_and_median(series)
    penalties = np.maximum(rule.penalty_factor * medians, rule.min_penalty)
    row_indices = np.flatnonzero(costs > penalties)
    stops, levels = _find_optimal_first_segments(
        series[row_indices], penalties[row_indices], rule.min_dates
    )

    active = np.arange(len(row_indices))
    starts = np.zeros(len(row_indices), np.int64)
    while len(active):
        has_change_point = stops[starts, active] < n_dates
        active = active[has_change_point]
        starts = starts[has_change_point]
        positions = stops[starts, active]
        columns = [
            row_indices[active],
            positions,
            stops[positions, active] - positions,
            levels[starts, active],
            levels[positions, active],
        ]
        change_points.append(np.array(columns, np.int64))
        starts = positions
    return np.hstack(change_points)


def _find_optimal_first_segments(
    series: np.ndarray, penalties: np.ndarray, min_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stop index and median of the optimal segmentation's first segment, by start position and series."""
    n_series, n_dates = series.shape
    stops, n_segments = np.zeros((2, n_dates + 1, n_series), np.int64)
    levels, min_costs = np.zeros((2, n_dates + 1, n_series), series.dtype)
    series_indices = np.arange(n_series)
    positions = range(min_dates, n_dates - min_dates + 1)
    for start in [*reversed(positions), 0]:
        candidate_stops = np.array([*range(start + min_dates, positions.stop), n_dates])
        deviations, medians = np.stack(
            [
                _absolute_deviation_and_median(series[:, start:stop])
                for stop in candidate_stops
            ],
            axis=1,
        )
        costs = deviations + penalties + min_costs[candidate_stops]
        min_costs[start] = costs.min(axis=0)
        # argmin returns the first minimum, so any remaining tie goes to the earliest stop.
        best = np.where(
            costs == min_costs[start], n_segments[candidate_stops], n_dates
        ).argmin(axis=0)
        stops[start], levels[start] = (
            candidate_stops[best],
            medians[best, series_indices],
        )
        n_segments[start] = n_segments[candidate_stops[best], series_indices] + 1
    return stops, levels


def _absolute_deviation_and_median(segments: np.ndarray) -> np.ndarray:
    """Return each row's total absolute deviation (sum of the upper half minus the lower half) and its lower median."""
    sorted_values = np.sort(segments, axis=1)
    length = segments.shape[1]
    deviations = sorted_values[:, length - length // 2 :].sum(axis=1) - sorted_values[
        :, : length // 2
    ].sum(axis=1)
    return np.array([deviations, sorted_values[:, (length - 1) // 2]])


def _detect_change_points_in_batches(
    batches: Iterable[pa.RecordBatch], n_dates: int, rule: ShiftRule
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_COSTS_PER_STEP // (8 * n_dates + 1), 1)
    for chunk in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        days = chunk["days"].flatten()
        series = np.zeros((len(chunk), n_dates), np.int64)
        parent_indices = np.repeat(np.arange(len(chunk)), chunk["days"].value_lengths())
        series[parent_indices, days.field("date_no").to_numpy()] = days.field(
            "impressions"
        ).to_numpy()
        row_indices, positions, lengths, levels_before, levels_after = (
            find_change_points(series, rule)
        )
        columns = [
            chunk["query"].take(row_indices),
            positions.astype(np.int32),
            lengths.astype(np.int32),
            levels_before,
            levels_after,
        ]
        yield pa.record_batch(
            columns, ["query", "date_no", "n_dates", "level_before", "level_after"]
        )
