"""The two views over the results table used by dashboards and editors."""

from gapscout.functions.coverage import NO_COVERAGE
from gapscout.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros
from gapscout.schemas import GAP_ROWS
from gapscout.settings import Settings
from gapscout.sinks.tables import GAPS
from gapscout.sinks.warehouse import Table, Warehouse

BEST_MATCH = "best_match"
NOT_COVERED = "not_covered"


def open_results_table(warehouse: Warehouse, settings: Settings) -> Table:
    """Return the results table, registering or creating it if needed, and recreate both views. No data is modified.

    This is the only setup needed to query the views from a process without a persistent catalog.
    """
    results_table = warehouse.table(GAPS)
    replace_best_match_view(warehouse, results_table.name)
    replace_not_covered_view(warehouse, results_table.name, settings)
    return results_table


def current_micros_sql(settings: Settings) -> str:
    """Return the SQL expression that views use for the current time, in epoch microseconds."""
    return (
        str(epoch_micros(settings.run_time))
        if settings.pin_views
        else "unix_micros(current_timestamp())"
    )


def replace_best_match_view(warehouse: Warehouse, table_name: str) -> None:
    """Create or replace the view of the best-matching article per trend, across all runs in ``table_name``.

    Spark keeps only the top-ranked row per trend before the shuffle, so trends with many
    matches don't cause skew.
    """
    warehouse.replace_view(
        BEST_MATCH,
        f"""
        WITH ranked AS (
            SELECT *, row_number() OVER best_first AS place
            FROM {table_name}
            WHERE gap_status <> '{NO_COVERAGE}'
            WINDOW best_first AS (
                PARTITION BY query, trend_onset_date
                ORDER BY match_score DESC, gap_hours NULLS LAST, article_id NULLS LAST, calculated_at DESC,
                    -- The rest only makes the choice among damaged copies of a row repeatable.
                    publish_date NULLS LAST, headline NULLS LAST, primary_section NULLS LAST,
                    author_bylines NULLS LAST, canonical_url NULLS LAST, gap_status, spike_ratio, peak_impressions
            )
        )
        SELECT {", ".join(GAP_ROWS.names)} FROM ranked WHERE place = 1
        """,
    )


def replace_not_covered_view(
    warehouse: Warehouse, table_name: str, settings: Settings
) -> None:
    """Create or replace the view of recent trends for which a run in ``table_name`` found no coverage."""
    now_sql = current_micros_sql(settings)
    warehouse.replace_view(
        NOT_COVERED,
        f"""
        SELECT query, trend_onset_date, spike_ratio, peak_impressions,
            ({now_sql} - unix_date(trend_onset_date) * {MICROS_PER_DAY}) DIV {MICROS_PER_HOUR}
                AS hours_since_onset,
            calculated_at
        FROM {table_name}
        WHERE gap_status = '{NO_COVERAGE}'
            AND trend_onset_date
                >= date_from_unix_date(int({now_sql} DIV {MICROS_PER_DAY}) - {settings.open_gap_days})
        ORDER BY trend_onset_date DESC, peak_impressions DESC
        """,
    )
