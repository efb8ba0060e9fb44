"""Queries for each matching stage, plus reports on found and missed matches."""

from pyspark.sql import DataFrame, SparkSession

from gapscout.jobs.daily_gaps import report_fallback_trends
from gapscout.operators import archive, matching, verdicts
from gapscout.operators.assignments import plan_assignments
from gapscout.operators.rarity import with_weighted_score
from gapscout.operators.stories import cluster_stories
from gapscout.plans.snapshot import Snapshot
from gapscout.reports import matching as reports
from gapscout.reports import newsroom
from gapscout.scratch import materialize


def query_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise every search query into keywords."""
    return matching.build_search_postings(Snapshot(spark, folder).facts())


def article_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Build an inverted index of eligible articles by headline and slug keywords."""
    return matching.build_article_postings(Snapshot(spark, folder).indexed_articles())


def match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each trend with articles published around its onset that meet the keyword overlap threshold."""
    return Snapshot(spark, folder).keyword_analysis().candidates


def classifier_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier prompt for each candidate."""
    return Snapshot(spark, folder).keyword_analysis().prompts


def latest_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest classifier verdict for each search query and article in the answer log."""
    return verdicts.get_latest_verdicts(Snapshot(spark, folder).read("model_answers"))


def confirmed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidates confirmed by the classifier, or by keyword score where the classifier failed."""
    analysis = Snapshot(spark, folder).classified_analysis()
    report_fallback_trends(analysis)
    return analysis.matches


def uncovered_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return trends that have keywords but no confirmed article in today's run."""
    return Snapshot(spark, folder).classified_analysis().uncovered_trends


def trend_match_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report the matching stage at which each trend's articles were filtered out."""
    return reports.build_match_funnel(Snapshot(spark, folder).classified_analysis())


def excluded_article_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find excluded articles that would have covered a trend that has no keyword match."""
    return reports.find_excluded_coverage(Snapshot(spark, folder).keyword_analysis())


def clicked_unmatched_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles that received clicks during a trend but were missed by keyword matching."""
    return reports.find_clicked_unmatched_articles(
        Snapshot(spark, folder).keyword_analysis()
    )


def match_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall for possible fallback thresholds, using classifier verdicts as labels."""
    candidate_verdicts = verdicts.with_verdicts(
        match_candidates(spark, folder), latest_verdicts(spark, folder)
    )
    return reports.sweep_match_thresholds(candidate_verdicts)


def rarity_weighted_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore candidates so that rare shared keywords, such as names, weigh more than common ones."""
    analysis = Snapshot(spark, folder).keyword_analysis()
    return with_weighted_score(analysis.candidates, analysis.trends, analysis.articles)


def classifier_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidates that still need a classifier call."""
    analysis = Snapshot(spark, folder).keyword_analysis()
    return reports.get_classifier_backlog(
        analysis.candidates, analysis.trends, latest_verdicts(spark, folder)
    )


def gap_assignment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Select the twenty keywords that would cover the most missed demand."""
    return plan_assignments(Snapshot(spark, folder).keyword_analysis().uncovered_trends)


def story_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how early each story was covered across all trends in its cluster."""
    analysis = Snapshot(spark, folder).classified_analysis()
    return newsroom.compute_story_coverage(
        materialize(cluster_stories(analysis.trends)), analysis.matches
    )


def approx_archive_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match every search query to highly similar articles, regardless of publish date."""
    data = Snapshot(spark, folder)
    return archive.match_searches(data.facts(), data.indexed_articles())


def near_duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate article pairs, such as republished or lightly edited versions."""
    return archive.near_duplicates(Snapshot(spark, folder).indexed_articles())


def duplicate_article_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group republished articles, returning one row per article regardless of group size."""
    return archive.find_duplicate_groups(Snapshot(spark, folder).indexed_articles())
