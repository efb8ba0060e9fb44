"""Queries that return each parsed input and the state of the fact table after each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.jobs.api_load import load_responses, parse_and_quarantine
from gapscout.jobs.export_import import import_export
from gapscout.jobs.export_seed import seed_from_export
from gapscout.operators.seeding import select_boosted_lines
from gapscout.plans.snapshot import Snapshot
from gapscout.sinks.tables import FACTS
from gapscout.sources import api_responses
from gapscout.sources.articles import report_unreadable_dates
from gapscout.sources.exports import parse_query_totals


def articles_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load recent, published, news-driven articles, with dates parsed to UTC timestamps."""
    data = Snapshot(spark, folder)
    report_unreadable_dates(data.read("cms_articles"))
    return data.eligible_articles()


def api_rows_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse API responses into fact rows, quarantining malformed responses."""
    data = Snapshot(spark, folder)
    return api_responses.explode_response_rows(
        parse_and_quarantine(data.rehearsal(), data.read("api_responses"))
    )


def api_pull_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each landed pull is parseable and fully paginated, and so may overwrite its date's facts."""
    return api_responses.audit_pulls(
        api_responses.validate_responses(Snapshot(spark, folder).read("api_responses"))
    )


def api_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load and return the stored facts for the latest finalised date."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal(with_facts=True)
    load_responses(warehouse, data.read("api_responses"), data.settings)
    return warehouse.table(FACTS).read(data.settings.load_dates(backfill=False))


def api_backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a backfill that overwrites every date with a valid pull and return the full fact table."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal(with_facts=True)
    load_responses(warehouse, data.read("api_responses"), data.settings, backfill=True)
    return warehouse.read(FACTS)


def export_queries_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and normalise the CSV export, labelling each line as ok, brand, blank or malformed."""
    data = Snapshot(spark, folder)
    return parse_query_totals(data.read("export_queries"), data.read("brand_terms"))


def export_file_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import both export files as multiline CSV and return an audit of every line."""
    data = Snapshot(spark, folder)
    return import_export(
        data.rehearsal(),
        *map(data.read, ("export_queries", "export_chart", "brand_terms"))
    )


def export_boosted_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export lines that seeding would boost, for review before the facts are overwritten."""
    ok_lines = export_queries_parse(spark, folder).filter(F.col("status") == "ok")
    return select_boosted_lines(ok_lines, Snapshot(spark, folder).settings.seed).select(
        "line_no", "query", "impressions"
    )


def export_seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the fact table from the CSV export and return it."""
    data = Snapshot(spark, folder)
    warehouse = data.rehearsal()
    seed_from_export(
        warehouse,
        *map(data.read, ("export_queries", "export_chart", "brand_terms")),
        data.settings
    )
    return warehouse.read(FACTS)
