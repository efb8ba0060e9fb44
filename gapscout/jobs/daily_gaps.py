"""Daily job that detects trends, matches them to articles and refreshes the results table and its views."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.gaps import GapAnalysis, RunCounters, count_statuses
from gapscout.operators.verdicts import Classifier
from gapscout.scratch import short_lived_scratch
from gapscout.session import run_concurrently
from gapscout.settings import Settings
from gapscout.sinks import tables, views
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.articles import report_unreadable_dates
from gapscout.tally import count_with_examples

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    counters: RunCounters
    rows_per_status: dict[str, int]
    n_unreadable_dates: int


@short_lived_scratch()
def run_daily_gaps(
    warehouse: Warehouse,
    cms: DataFrame,
    settings: Settings,
    classifier: Classifier | None = None,
    facts: DataFrame | None = None,
) -> RunReport:
    """Compute gaps from the current facts and ``cms`` articles, and overwrite the run date's results partition.

    Partitions for other dates are preserved. A run with no results still deletes the rows written by an
    earlier run for the same date. Without a ``classifier``, matching uses keywords only. Pass ``facts``
    if they are stored outside the warehouse. Trends for which the classifier failed are written to a
    separate table.
    """
    facts = warehouse.read(tables.FACTS) if facts is None else facts
    analysis = GapAnalysis(facts, cms, settings, classifier)
    gaps_df, results_table, n_unreadable_dates = run_concurrently(
        warehouse.spark,
        lambda: analysis.rows,
        lambda: views.open_results_table(warehouse, settings),
        lambda: report_unreadable_dates(cms),
    )
    run_concurrently(
        warehouse.spark,
        lambda: results_table.replace_partitions(gaps_df, [settings.run_date]),
        lambda: _write_fallback_trends(warehouse, analysis),
    )

    rows_per_status = count_statuses(results_table.read([settings.run_date]))
    counters = analysis.counters(rows_per_status)
    log.info("Run of %s: %s", settings.run_date, counters)
    log.info("Rows per gap status: %s", rows_per_status)
    if counters.n_fallback_trends:
        report_fallback_trends(analysis)
    return RunReport(counters, rows_per_status, n_unreadable_dates)


def report_fallback_trends(analysis: GapAnalysis) -> None:
    """Log the number of trends that fell back to keyword matching, with the most recent examples."""
    n_trends, latest_trends = count_with_examples(
        analysis.fallback_trends, F.desc("trend_onset_date"), "query"
    )
    if n_trends:
        examples = ", ".join(f"{query!r} ({onset})" for query, onset in latest_trends)
        log.warning(
            "%d trends fell back to keyword matching, most recently %s",
            n_trends,
            examples,
        )


def _write_fallback_trends(warehouse: Warehouse, analysis: GapAnalysis) -> None:
    if analysis.classifier or warehouse.has(tables.FALLBACK_TRENDS):
        run_date = analysis.settings.run_date
        fallback_df = analysis.fallback_trends.withColumn("run_date", F.lit(run_date))
        warehouse.table(tables.FALLBACK_TRENDS).replace_partitions(
            fallback_df, [run_date]
        )
