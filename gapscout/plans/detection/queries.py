"""Queries for daily totals, trend detection and alternative detectors of rising demand."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.functions.times import utc_midnight
from gapscout.jobs.trend_update import update_trends
from gapscout.operators import detectors, trends
from gapscout.operators.level_shifts import detect_level_shifts
from gapscout.operators.spelling import find_spelling_variants
from gapscout.operators.stories import cluster_stories
from gapscout.plans.snapshot import Snapshot
from gapscout.reports import detection
from gapscout.reports.replay import replay_runs


def query_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate clicks and impressions by date and search query over the lookback period."""
    data = Snapshot(spark, folder)
    return trends.daily_totals(
        trends.filter_since(data.facts(), data.settings.first_fact_date)
    )


def rolling_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing baseline, spike ratio and spike flag for each search query and date."""
    data = Snapshot(spark, folder)
    scored = trends.score_daily_totals(
        data.facts().filter(F.col("impressions").isNotNull()), data.settings
    )
    return scored.select(
        "search_date", "query", "impressions", "baseline", "spike_ratio", "spiking"
    )


def trend_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect trends: search queries that stay well above their baseline for several consecutive days."""
    data = Snapshot(spark, folder)
    return trends.detect_trends(data.facts(), data.settings)


def incremental_trend_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply recently ingested facts to a trend table built from earlier facts and return the changes."""
    data = Snapshot(spark, folder)
    cutoff_date = data.settings.run_date - timedelta(
        days=data.settings.load.reporting_lag_days
    )
    is_recent = (F.col("ingested_at") >= utc_midnight(F.lit(cutoff_date))).eqNullSafe(
        True
    )
    warehouse = data.rehearsal()
    update_trends(warehouse, data.facts().filter(~is_recent), 0, data.settings)
    return update_trends(warehouse, data.facts().filter(is_recent), 1, data.settings)


def trend_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay two weeks of daily runs on point-in-time facts to show when each trend was reported."""
    data = Snapshot(spark, folder)
    return replay_runs(data.facts(), data.settings)


def spike_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trends detected for each combination of spike ratio, noise floor and run length."""
    data = Snapshot(spark, folder)
    return detection.sweep_spike_thresholds(data.facts(), data.settings)


def trend_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trend's peak, excess demand, decay and recurrence."""
    data = Snapshot(spark, folder)
    return detection.compute_trend_lifecycle(data.facts(), data.settings)


def site_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Detect trends independently for each site in the group."""
    data = Snapshot(spark, folder)
    return detectors.site_trends(data.facts(), data.settings)


def keyword_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Detect trending keywords, which reveal topics spread across many low-volume search queries."""
    data = Snapshot(spark, folder)
    return detectors.keyword_trends(data.facts(), data.settings)


def cold_start_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts in search queries with no history, which the main detector can't flag on their first day."""
    data = Snapshot(spark, folder)
    return detectors.cold_start_bursts(data.facts(), data.settings)


def spike_free_baseline_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Detect trends with spike days excluded from the baseline, so long-running stories don't inflate it."""
    data = Snapshot(spark, folder)
    return detectors.spike_free_baseline_trends(data.facts(), data.settings)


def trend_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find misspellings of each trending search query, which the detector counts separately."""
    data = Snapshot(spark, folder)
    return find_spelling_variants(
        trends.filter_since(data.facts(), data.settings.first_fact_date), data.trends()
    )


def trend_story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster trends that are different phrasings of the same story."""
    return cluster_stories(Snapshot(spark, folder).trends())


def query_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the dates of sustained upward or downward level shifts in each search query's demand."""
    data = Snapshot(spark, folder)
    return detect_level_shifts(data.facts(), data.settings)
