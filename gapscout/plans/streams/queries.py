"""Queries that stream snapshot tables into a temporary warehouse and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from gapscout.plans.snapshot import Snapshot
from gapscout.streaming import (
    classifier_health,
    click_lag,
    coverage,
    facts,
    outages,
    responses,
    verdict_lag,
)


def stream_api_load(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the facts from each date's latest complete pull as API responses arrive."""
    data = Snapshot(spark, folder)
    return responses.maintain_pulled_facts(
        data.rehearsal(), data.stream("api_responses")
    ).read()


def stream_query_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily totals per search query as facts arrive, with no limit on lateness."""
    data = Snapshot(spark, folder)
    return facts.maintain_daily_totals(
        data.rehearsal(), data.stream("search_daily")
    ).read()


def stream_latest_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert facts by date, search query and page, so that restated values replace earlier ones."""
    data = Snapshot(spark, folder)
    return facts.maintain_latest_facts(
        data.rehearsal(), data.stream("search_daily")
    ).read()


def stream_trend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one alert per trend, creating, updating and retracting alerts as facts arrive."""
    data = Snapshot(spark, folder)
    return facts.maintain_trend_alerts(
        data.rehearsal(), data.stream("search_daily"), data.settings
    ).read()


def stream_article_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Update each trend's coverage as articles arrive from the CMS."""
    data = Snapshot(spark, folder)
    articles = data.stream("cms_articles")
    return coverage.maintain_article_coverage(
        data.rehearsal(), articles, data.trends(), data.settings
    ).read()


def stream_current_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each trend's coverage from its latest run as result rows arrive."""
    data = Snapshot(spark, folder)
    return coverage.maintain_current_gaps(
        data.rehearsal(), data.stream("gap_history")
    ).read()


def stream_classifier_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate classifier answers and failures over one-week sliding windows as they are logged."""
    data = Snapshot(spark, folder)
    return classifier_health.maintain_classifier_health(
        data.rehearsal(), data.stream("model_answers")
    ).read()


def stream_article_click_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each article's daily traffic over its first two weeks from the article and fact streams."""
    data = Snapshot(spark, folder)
    streams = data.stream("cms_articles"), data.stream("search_daily")
    return click_lag.maintain_click_lag(
        data.rehearsal(), *streams, data.settings
    ).read()


def stream_pull_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Open an alert for each outage in a site's daily pulls and close it when the pulls resume."""
    data = Snapshot(spark, folder)
    return outages.maintain_pull_outages(
        data.rehearsal(), data.stream("api_responses"), data.settings
    ).read()


def stream_article_verdict_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hours to each article's first model evaluation and confirmation from the article and answer streams."""
    data = Snapshot(spark, folder)
    streams = data.stream("cms_articles"), data.stream("model_answers")
    return verdict_lag.maintain_verdict_lag(
        data.rehearsal(), *streams, data.settings
    ).read()
