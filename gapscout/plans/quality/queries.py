"""Data quality and reconciliation queries for the inputs and stored results."""

from pyspark.sql import DataFrame, SparkSession

from gapscout.operators.lateness import compute_lateness_profile
from gapscout.plans.snapshot import Snapshot
from gapscout.reports import quality
from gapscout.scratch import materialize
from gapscout.sources.api_responses import parse_responses
from gapscout.sources.articles import get_excluded_articles
from gapscout.sources.exports import parse_chart_dates, parse_query_totals


def fact_quality_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, duplicate, late and invalid facts per date, all of which would distort baselines."""
    data = Snapshot(spark, folder)
    return quality.compute_fact_quality_by_date(data.facts(), data.settings)


def fact_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the facts, clicks and impressions that would be late at each delay, to tune a stream's allowed lateness."""
    return compute_lateness_profile(
        Snapshot(spark, folder).facts(),
        "search_date",
        "ingested_at",
        ["clicks", "impressions"],
    )


def fact_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report what would change if each stored date were reloaded from its latest valid pull."""
    data = Snapshot(spark, folder)
    return quality.find_fact_restatements(
        data.facts(), materialize(parse_responses(data.read("api_responses")))
    )


def export_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each search query's impressions in the CSV export with the facts for the same dates."""
    data = Snapshot(spark, folder)
    totals = parse_query_totals(data.read("export_queries"), data.read("brand_terms"))
    return quality.reconcile_export(
        totals, parse_chart_dates(data.read("export_chart")), data.facts()
    )


def article_exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles excluded from matching, with the exclusion reason."""
    data = Snapshot(spark, folder)
    excluded = get_excluded_articles(data.read("cms_articles"), data.settings)
    return excluded.select("article_id", "reason", "publish_date").distinct()


def gap_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the invalid rows in each stored run."""
    return quality.audit_results(Snapshot(spark, folder).read("gap_history"))
