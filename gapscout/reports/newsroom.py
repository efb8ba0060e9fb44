"""Newsroom response scorecards. Each stored trend is evaluated using the latest run that contains it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.coverage import TIMELY_THRESHOLD_HOURS, gap_status, is_covered
from gapscout.functions.numbers import is_finite, total
from gapscout.functions.text import normalized
from gapscout.functions.times import week_start
from gapscout.operators.matching import filter_matchable_trends
from gapscout.operators.ranking import with_running_total
from gapscout.operators.sessions import with_sessions
from gapscout.operators.skew import lookup_join
from gapscout.operators.survival import estimate_kaplan_meier_curve
from gapscout.reports.history import get_latest_trend_rows, with_run_date
from gapscout.schemas import TREND_KEY
from gapscout.scratch import materialize
from gapscout.settings import Settings


def compute_section_response_times(results: DataFrame) -> DataFrame:
    """Summarize the hours from trend onset to each section's first matching article.

    The exact median and 90th percentile come from a cumulative histogram, so no single task sorts a whole section.
    """
    matches_with_section = _get_matches_with_gap_hours(results).filter(
        F.col("primary_section").isNotNull()
    )
    response_times = matches_with_section.groupBy("primary_section", *TREND_KEY).agg(
        F.min("gap_hours").alias("hours")
    )
    histogram = materialize(
        response_times.groupBy("primary_section", "hours").agg(F.count("*").alias("n"))
    )
    hours, frequency = F.col("hours"), F.col("n")
    cumulative = with_running_total(
        histogram, "n_so_far", frequency, [hours], within=["primary_section"]
    )
    section_totals = histogram.groupBy("primary_section").agg(
        F.sum(frequency).alias("n_all")
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("n_so_far") * 100 >= F.col("n_all") * percent, hours))

    return (
        cumulative.join(section_totals, "primary_section")
        .groupBy("primary_section")
        .agg(
            F.sum(frequency).alias("n_trends"),
            total(F.when(hours <= TIMELY_THRESHOLD_HOURS, frequency)).alias("n_by_24h"),
            (F.sum(hours * frequency) / F.sum(frequency)).alias("mean_hours"),
            percentile(50).alias("median_hours"),
            percentile(90).alias("p90_hours"),
        )
    )


def build_author_scorecard(results: DataFrame) -> DataFrame:
    """Count each author's matched articles, trends covered and trends covered first."""
    matches = _get_matches_with_gap_hours(results).filter(
        F.col("article_id").isNotNull()
    )
    min_gap_per_trend = matches.groupBy(*TREND_KEY).agg(
        F.min("gap_hours").alias("earliest_hours")
    )
    exploded_bylines = lookup_join(matches, min_gap_per_trend, TREND_KEY).withColumn(
        "name", F.explode(F.split("author_bylines", ","))
    )
    author_matches = exploded_bylines.withColumn("author", normalized("name")).filter(
        F.col("author") != ""
    )
    query_if_first = F.when(
        F.col("gap_hours") == F.col("earliest_hours"), F.col("query")
    )
    return author_matches.groupBy("author").agg(
        F.count_distinct("article_id").alias("n_articles"),
        F.count_distinct(*TREND_KEY).alias("n_trends"),
        F.count_distinct(query_if_first, "trend_onset_date").alias("n_first"),
    )


def compute_weekly_coverage(results: DataFrame) -> DataFrame:
    """Count covered and timely trends per onset week, and sum the peak impressions of uncovered trends."""
    per_run = (
        with_run_date(results)
        .groupBy(*TREND_KEY, "run_date")
        .agg(
            F.bool_or(is_covered()).alias("covered"),
            F.bool_or(
                is_covered() & (F.col("gap_hours") <= TIMELY_THRESHOLD_HOURS)
            ).alias("timely"),
            F.max("peak_impressions").alias("peak"),
        )
    )
    latest_per_trend = per_run.groupBy(*TREND_KEY).agg(
        *(
            F.max_by(name, "run_date").alias(name)
            for name in ("covered", "timely", "peak")
        )
    )
    return latest_per_trend.groupBy(
        week_start("trend_onset_date").alias("week_start")
    ).agg(
        F.count("*").alias("n_trends"),
        F.count_if("covered").alias("n_covered"),
        F.count_if("timely").alias("n_timely"),
        (F.count_if("covered") / F.count("*")).alias("coverage_rate"),
        total(F.when(~F.col("covered"), F.col("peak"))).alias(
            "missed_peak_impressions"
        ),
    )


def compute_story_coverage(stories: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute coverage per story rather than per query. A story is uncovered only if none of its trends matched."""
    story_cols = ["story_query", "story_onset_date", "story_size", "story_peak"]
    hours_since_story_onset = F.col("gap_hours") + 24 * F.datediff(
        "trend_onset_date", "story_onset_date"
    )
    story_matches = matches.join(stories, TREND_KEY).unionByName(
        stories.select(*story_cols), allowMissingColumns=True
    )
    per_story = story_matches.groupBy(*story_cols).agg(
        F.count_distinct(*TREND_KEY).alias("n_covered_trends"),
        F.count_distinct("article_id").alias("n_articles"),
        F.min(hours_since_story_onset).alias("gap_hours"),
    )
    return per_story.withColumn("gap_status", gap_status(F.col("gap_hours")))


def find_publishing_bursts(articles: DataFrame, settings: Settings) -> DataFrame:
    """Sessionize each author's articles into bursts, to distinguish rolling coverage from one-off articles.

    Bylines are split on commas, trimmed and lowercased. Repeated articles and names are deduplicated, so an article
    counts once per author. A hot key such as the shared byline "Staff" is never processed in a single task.
    """
    exploded_bylines = articles.withColumn(
        "name", F.explode(F.split("author_bylines", ","))
    )
    author_articles = exploded_bylines.select(
        normalized("name").alias("author"),
        "article_id",
        "publish_date",
        "primary_section",
    )
    distinct_author_articles = materialize(
        author_articles.filter(F.col("author") != "").distinct()
    )
    session_gap = timedelta(hours=settings.articles.burst_pause_hours)
    bursts = with_sessions(
        distinct_author_articles, ["author"], "publish_date", session_gap
    ).groupBy(
        "author",
        F.col("session_start").alias("burst_start"),
        F.col("session_end").alias("burst_end"),
    )
    return bursts.agg(
        F.count("*").alias("n_articles"),
        F.count_distinct("primary_section").alias("n_sections"),
    )


def estimate_coverage_curve(
    trends: DataFrame, matches: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate the cumulative share of trends covered by each day of the publish window (Kaplan-Meier).

    Trends are right-censored at their current age, so recent ones are not counted as misses. Articles published
    before the onset count as day 0, and those published in the first 24 hours as day 1.
    """
    first_coverage_day = F.greatest(F.ceil(F.min("gap_hours") / 24), F.lit(0)).alias(
        "coverage_day"
    )
    observations = filter_matchable_trends(trends).join(
        matches.groupBy(*TREND_KEY).agg(first_coverage_day), TREND_KEY, "left"
    )
    age_days = F.datediff(F.lit(settings.run_date), "trend_onset_date")
    curve = estimate_kaplan_meier_curve(
        observations, age_days, F.col("coverage_day"), settings.match.days_after
    )
    return curve.withColumnsRenamed({"n_events": "n_covered", "share": "covered_share"})


def _get_matches_with_gap_hours(results: DataFrame) -> DataFrame:
    return get_latest_trend_rows(with_run_date(results)).filter(
        is_covered() & is_finite("gap_hours")
    )
