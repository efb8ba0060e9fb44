"""Seed the fact table from a CSV export, for historical analysis without API access."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.jobs.export_import import EXPORT_DATES, EXPORT_TOTALS
from gapscout.operators.seeding import first_boosted_date, seed_facts
from gapscout.scratch import materialize
from gapscout.settings import Settings
from gapscout.sinks import tables
from gapscout.sinks.warehouse import Table, Warehouse
from gapscout.sources.exports import parse_chart_dates, parse_query_totals

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeedReport:
    first_date: date
    last_date: date
    first_boosted_date: date
    lines_per_status: dict[str, int]
    n_rows: int


def seed_from_export(
    warehouse: Warehouse,
    query_lines: DataFrame,
    chart_lines: DataFrame,
    brand_terms: DataFrame,
    settings: Settings,
) -> SeedReport:
    """Overwrite the fact table with the export's totals, distributed across its dates.

    Raises ``ValueError`` before modifying the table if the export has too few dates.
    """
    lines_per_date = dict(sorted(parse_chart_dates(chart_lines).collect()))
    totals_df = materialize(parse_query_totals(query_lines, brand_terms))
    return _seed_facts(
        warehouse,
        totals_df.filter(F.col("status") == "ok"),
        lines_per_date,
        _report_line_counts(totals_df),
        settings,
    )


def seed_from_import(warehouse: Warehouse, settings: Settings) -> SeedReport:
    """Seed the fact table like :func:`seed_from_export`, using the most recently imported export."""
    totals_df = warehouse.read(EXPORT_TOTALS)
    dates_df = warehouse.read(EXPORT_DATES)
    lines_per_date = dict(sorted(dates_df.groupBy("search_date").count().collect()))
    return _seed_facts(
        warehouse, totals_df, lines_per_date, {"ok": totals_df.count()}, settings
    )


def _seed_facts(
    warehouse: Warehouse,
    valid_df: DataFrame,
    lines_per_date: dict[date, int],
    lines_per_status: dict[str, int],
    settings: Settings,
) -> SeedReport:
    boost_start_date = first_boosted_date(lines_per_date, settings.seed)
    n_queries = lines_per_status.get("ok", 0)
    rows_per_date = {
        day: n_queries * n_lines for day, n_lines in lines_per_date.items()
    }
    _prepare_facts_for_overwrite(warehouse).replace_all(
        seed_facts(valid_df, lines_per_date, settings), rows_per_date
    )

    n_rows = sum(rows_per_date.values())
    report = SeedReport(
        min(lines_per_date),
        max(lines_per_date),
        boost_start_date,
        lines_per_status,
        n_rows,
    )
    log.info(
        "Seeded %d rows for %d queries, %s to %s",
        n_rows,
        n_queries,
        report.first_date,
        report.last_date,
    )
    return report


def clear_facts(warehouse: Warehouse) -> None:
    """Truncate the fact table without reloading it, for example to remove seeded rows."""
    facts_table = _prepare_facts_for_overwrite(warehouse)
    facts_table.clear()
    log.info("Cleared %s", facts_table.name)


def _prepare_facts_for_overwrite(warehouse: Warehouse) -> Table:
    """Clear the load log so a restarted load cannot rely on stale entries, then return the fact table."""
    load_log = warehouse.table(tables.LOAD_LOG)
    if load_log.partitions():
        load_log.clear()
    return warehouse.table(tables.FACTS)


def _report_line_counts(totals_df: DataFrame) -> dict[str, int]:
    status_stats = (
        totals_df.groupBy("status").agg(F.count("*"), F.min("line_no")).collect()
    )
    for status, n_lines, first_line_no in status_stats:
        if status in ("malformed", "blank"):
            log.warning(
                "Skipped %d %s export lines, the first being line %d",
                n_lines,
                status,
                first_line_no,
            )
    return {status: n_lines for status, n_lines, _ in status_stats}
