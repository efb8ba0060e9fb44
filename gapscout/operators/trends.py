"""Trend detection: daily totals, a trailing baseline, spike days, and runs of spike days.

The baseline averages over *observed* dates, those on which any query has impressions, and a query
that is missing on such a date counts as 0. The series are never zero-filled. Instead the observed
dates are indexed, and a range frame over that index sums the existing rows.

Detection takes two shuffles. The first sums facts by date and query, with map-side aggregation
absorbing the skew from hot queries. The second partitions the totals by query, at most one row per date,
and is reused by all subsequent windows and aggregations.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapscout.functions.numbers import divide_and_round, total
from gapscout.settings import Settings, SpikeRule

BY_QUERY = ("query",)
TREND_MEASURES = ["run_days", "peak_impressions", "spike_ratio"]


def filter_since(df: DataFrame, first_date: date) -> DataFrame:
    """Return the rows whose ``search_date`` is on or after ``first_date``."""
    return df.filter(F.col("search_date") >= F.lit(first_date))


def daily_totals(facts: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate clicks, impressions and any extra ``measures`` by date and lowercased query, across all pages."""
    return facts.groupBy("search_date", F.lower("query").alias("query")).agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        *measures,
    )


def traffic_totals() -> list[Column]:
    """Return sum expressions for ``clicks`` and ``impressions``, treating nulls as 0."""
    return [total("clicks").alias("clicks"), total("impressions").alias("impressions")]


def get_observed_dates(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the dates with non-null impressions, indexed from 0 as ``date_no`` within each ``group_cols`` group."""
    dates = (
        df.filter(F.col("impressions").isNotNull())
        .select(*group_cols, "search_date")
        .distinct()
    )
    calendars = dates.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("search_date")).alias("dates")
    )
    return calendars.select(
        *group_cols, F.posexplode("dates").alias("date_no", "search_date")
    )


def with_date_no(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``date_no``, which is null for unobserved dates. ``calendar`` must have one row per date."""
    return series.join(F.broadcast(calendar), "search_date", "left")


def series_window(keys: Sequence[str] = BY_QUERY) -> WindowSpec:
    """Return the window spec shared by every step, so that Spark sorts each series only once."""
    return Window.partitionBy(*keys).orderBy("date_no")


def ratio_to_baseline(
    impressions: Column, prior_total: Column, prior_dates: Column, rule: SpikeRule
) -> Column:
    """Divide impressions by their baseline, or return null without one. A single division keeps comparisons exact."""
    ratio = F.try_divide(impressions.cast("double") * prior_dates, prior_total)
    return F.when(prior_dates >= rule.min_baseline_dates, ratio)


def is_spike(impressions: Column, ratio: Column, rule: SpikeRule) -> Column:
    return F.coalesce(
        (impressions >= rule.min_impressions) & (ratio >= rule.min_ratio), F.lit(False)
    )


def with_baseline(
    series: DataFrame, rule: SpikeRule, keys: Sequence[str] = BY_QUERY
) -> DataFrame:
    """Add ``baseline``, ``spike_ratio`` and ``spiking`` to rows that are unique by ``keys`` and ``date_no``.

    The baseline's numerator and denominator are also added, as ``prior_total`` and ``prior_dates``.
    """

    def lagged_running_total(lag: int) -> Column:
        frame = series_window(keys).rangeBetween(Window.unboundedPreceding, -lag)
        return F.coalesce(F.sum("impressions").over(frame), F.lit(0))

    impressions = F.col("impressions")
    prior_total = F.col("prior_total")
    prior_dates = F.col("prior_dates")
    return (
        series.withColumns(
            {
                # Two running totals are cheaper than a sliding frame, which Spark recomputes for each row.
                "prior_total": lagged_running_total(1)
                - lagged_running_total(rule.baseline_dates + 1),
                "prior_dates": F.least("date_no", F.lit(rule.baseline_dates)),
            }
        )
        .withColumns(
            {
                "baseline": F.when(
                    prior_dates >= rule.min_baseline_dates, prior_total / prior_dates
                ),
                "spike_ratio": ratio_to_baseline(
                    impressions, prior_total, prior_dates, rule
                ),
            }
        )
        .withColumn("spiking", is_spike(impressions, F.col("spike_ratio"), rule))
    )


def score_daily_totals(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compute the daily totals and their baselines for the lookback period."""
    recent_facts = filter_since(facts, settings.first_fact_date)
    return with_baseline(
        with_date_no(daily_totals(recent_facts), get_observed_dates(recent_facts)),
        settings.spike,
    )


def find_spike_runs(
    spike_days: DataFrame, keys: Sequence[str] = BY_QUERY, *measures: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive calendar days, of any length, with any extra ``measures``."""
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
    run_id = F.date_sub("search_date", F.row_number().over(series_window(keys)))
    runs = spike_days.withColumn("run", run_id).groupBy(*keys, "run")
    return runs.agg(
        F.min("search_date").alias("trend_onset_date"),
        F.count("*").cast("int").alias("run_days"),
        F.max("impressions").alias("peak_impressions"),
        F.max("spike_ratio").alias("spike_ratio"),
        *measures,
    ).drop("run")


def extract_trends(
    scored: DataFrame,
    rule: SpikeRule,
    keys: Sequence[str] = BY_QUERY,
    *measures: Column
) -> DataFrame:
    """Return the spike runs that last at least ``rule.min_days``, with the ratio rounded to two decimals."""
    ratio = divide_and_round(
        F.col("impressions").cast("double") * F.col("prior_dates"),
        F.col("prior_total"),
        2,
    )
    spike_days = scored.filter("spiking").withColumn("spike_ratio", ratio)
    return find_spike_runs(spike_days, keys, *measures).filter(
        F.col("run_days") >= rule.min_days
    )


def detect_trends(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per trend in the search facts, with its query, onset, length, peak and maximum spike ratio."""
    return extract_trends(score_daily_totals(facts, settings), settings.spike)


def starts_trend_length_run(rule: SpikeRule) -> Column:
    """Flag the scored days from which the query spikes for at least ``min_days`` consecutive calendar days."""
    lookahead = rule.min_days - 1
    all_spiking = F.bool_and("spiking").over(series_window().rowsBetween(0, lookahead))
    last_date = F.lead("search_date", lookahead).over(series_window())
    return all_spiking & last_date.eqNullSafe(F.date_add("search_date", lookahead))


def explode_trend_days(trends: DataFrame, keys: Sequence[str] = BY_QUERY) -> DataFrame:
    """Explode each trend into one row per ``search_date`` in its run, turning a date range join into an equi-join."""
    last_day = F.date_add("trend_onset_date", F.col("run_days") - 1)
    days = F.explode(F.sequence("trend_onset_date", last_day)).alias("search_date")
    return trends.select(*keys, "trend_onset_date", days)
