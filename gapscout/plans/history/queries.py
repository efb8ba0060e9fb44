"""Queries over the result table for editors and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from gapscout.jobs.compaction import compact_history
from gapscout.jobs.repair import repair_history
from gapscout.plans.snapshot import Snapshot
from gapscout.reports import history, newsroom, timelines
from gapscout.sinks import tables, views


def best_match_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard view of each trend's best-matching article across all stored runs."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal()
    views.replace_best_match_view(warehouse, data.sql_name("gap_history"))
    return warehouse.view(views.BEST_MATCH)


def not_covered_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the editors' view of recent trends for which a run found no article."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal()
    views.replace_not_covered_view(
        warehouse, data.sql_name("gap_history"), data.settings
    )
    return warehouse.view(views.NOT_COVERED)


def gap_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each stored run by gap status."""
    return history.summarize_gap_statuses(Snapshot(spark, folder).read("gap_history"))


def open_gaps_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the recent trends that are still uncovered for the news desk, excluding stale alerts."""
    data = Snapshot(spark, folder)
    return history.rank_open_gaps(data.read("gap_history"), data.settings)


def run_to_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find trends that appeared, disappeared, gained coverage or lost coverage between consecutive runs."""
    return history.find_run_to_run_changes(Snapshot(spark, folder).read("gap_history"))


def gap_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the history into a table of validity intervals for each match."""
    data = Snapshot(spark, folder)
    return compact_history(data.rehearsal(), data.read("gap_history")).read()


def section_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each section's time to first coverage of a trend."""
    return newsroom.compute_section_response_times(
        Snapshot(spark, folder).read("gap_history")
    )


def author_coverage_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the trends each author covered and those they covered first."""
    return newsroom.build_author_scorecard(Snapshot(spark, folder).read("gap_history"))


def weekly_coverage_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly trend coverage rate and missed peak demand."""
    return newsroom.compute_weekly_coverage(Snapshot(spark, folder).read("gap_history"))


def stored_match_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's model verdict as of the time it was stored, alongside the current verdict."""
    data = Snapshot(spark, folder)
    return history.get_match_verdicts(
        data.read("gap_history"), data.read("model_answers")
    )


def failed_call_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recovery time and eventual answer for each failed model call."""
    return timelines.compute_failed_call_recovery(
        Snapshot(spark, folder).read("model_answers")
    )


def match_visibility_at_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each matched article appeared in search within a week of trend onset, and how close to onset."""
    data = Snapshot(spark, folder)
    return timelines.compute_visibility_at_onset(data.read("gap_history"), data.facts())


def gap_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a copy of the history in which withdrawn and redated articles no longer count as coverage."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal()
    repair_history(
        warehouse, data.read("gap_history"), data.read("cms_articles"), data.settings
    )
    return warehouse.read(tables.GAPS)


def author_publishing_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each author's bursts of articles published in quick succession."""
    data = Snapshot(spark, folder)
    return newsroom.find_publishing_bursts(data.eligible_articles(), data.settings)


def time_to_coverage_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative share of trends covered by each day after onset, treating open trends as censored."""
    analysis = Snapshot(spark, folder).classified_analysis()
    matches = analysis.matches
    return newsroom.estimate_coverage_curve(analysis.trends, matches, analysis.settings)


def verdict_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity interval of each model verdict and the verdict it superseded."""
    return timelines.build_verdict_periods(
        Snapshot(spark, folder).read("model_answers")
    )
