"""Pipelines that chain jobs in their scheduled order. Each stage starts only after the previous one has committed."""

from pyspark.sql import DataFrame

from gapscout.jobs.api_load import LoadReport, load_responses
from gapscout.jobs.daily_gaps import RunReport, run_daily_gaps
from gapscout.jobs.export_seed import SeedReport, seed_from_export
from gapscout.operators.verdicts import Classifier
from gapscout.settings import Settings
from gapscout.sinks.warehouse import Warehouse


def load_and_run(
    warehouse: Warehouse,
    responses: DataFrame,
    cms: DataFrame,
    settings: Settings,
    classifier: Classifier | None = None,
    backfill: bool = False,
) -> tuple[LoadReport, RunReport]:
    """Load the landed API responses, then run gap analysis on the updated facts. Rerun it if interrupted."""
    load_report = load_responses(warehouse, responses, settings, backfill)
    return load_report, run_daily_gaps(warehouse, cms, settings, classifier)


def seed_and_run(
    warehouse: Warehouse,
    query_lines: DataFrame,
    chart_lines: DataFrame,
    brand_terms: DataFrame,
    cms: DataFrame,
    settings: Settings,
    classifier: Classifier | None = None,
) -> tuple[SeedReport, RunReport]:
    """Seed the fact table from an export, then find which of its top queries the newsroom covered."""
    seed_report = seed_from_export(
        warehouse, query_lines, chart_lines, brand_terms, settings
    )
    return seed_report, run_daily_gaps(warehouse, cms, settings, classifier)
