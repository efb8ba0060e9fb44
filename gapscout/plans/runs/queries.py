"""Queries that run a job in a temporary warehouse and return its output from the result table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gapscout.jobs.catch_up import catch_up
from gapscout.jobs.daily_gaps import run_daily_gaps
from gapscout.jobs.export_seed import clear_facts
from gapscout.jobs.flows import load_and_run, seed_and_run
from gapscout.jobs.publish import publish_results, count_published_rows
from gapscout.plans.snapshot import Snapshot
from gapscout.sinks.tables import GAPS
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.literals import create_literal_df


def daily_gap_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job with classifier verdicts, overwriting today's rows, and return the result table."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal(with_results=True)
    run_daily_gaps(
        warehouse,
        data.read("cms_articles"),
        data.settings,
        data.classifier(),
        data.facts(),
    )
    return warehouse.read(GAPS)


def keyword_gap_run(spark: SparkSession, folder: str) -> DataFrame:
    """The result table of a first run that has no classifier and matches by keywords alone."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal()
    run_daily_gaps(
        warehouse, data.read("cms_articles"), data.settings, facts=data.facts()
    )
    return warehouse.read(GAPS)


def load_then_gap_run(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the facts from landed API responses, run the daily job and return today's result rows."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal(with_facts=True, with_results=True)
    responses = data.read("api_responses")
    cms = data.read("cms_articles")
    load_and_run(
        warehouse, responses, cms, data.settings, data.classifier(), backfill=True
    )
    return warehouse.table(GAPS).read([data.settings.run_date])


def export_retrospective_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result table of a retrospective, keyword-only run on facts seeded from the CSV export."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal()
    inputs = map(
        data.read, ("export_queries", "export_chart", "brand_terms", "cms_articles")
    )
    seed_and_run(warehouse, *inputs, data.settings)
    return warehouse.read(GAPS)


def clear_then_gap_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result table after a run on a truncated fact table, which only deletes today's rows."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal(with_facts=True, with_results=True)
    clear_facts(warehouse)
    run_daily_gaps(
        warehouse, data.read("cms_articles"), data.settings, data.classifier()
    )
    return warehouse.read(GAPS)


def missed_run_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill dates in the last two weeks that have no stored results and return the added rows."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal(with_results=True)
    today = data.settings.run_date
    inputs = data.facts(), data.read("cms_articles"), data.read("model_answers")
    backfilled_dates = catch_up(
        warehouse,
        today - timedelta(weeks=2),
        today - timedelta(days=1),
        *inputs,
        data.settings,
    )
    return warehouse.table(GAPS).read(backfilled_dates)


def dashboard_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the results and count rows per run, reopening the warehouse like a new process with an empty catalog."""
    data = Snapshot(spark, folder)
    target = data.rehearsal()
    publish_results(target, data.read("gap_history"), data.settings)
    return count_published_rows(
        Warehouse(spark, target.location, f"{target.database}_reopened"), data.settings
    )


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the health metrics logged by the daily job, such as rows loaded and uncovered trends."""
    counters = Snapshot(spark, folder).classified_analysis().counters()
    return create_literal_df(
        spark, [counters], ", ".join(f"{name} long" for name in counters._fields)
    )
