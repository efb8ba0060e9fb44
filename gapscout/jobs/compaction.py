"""Build a compacted copy of the result history, in which nearly every match repeats across daily runs."""

from pyspark.sql import DataFrame

from gapscout.reports.history import match_periods
from gapscout.sinks import tables
from gapscout.sinks.warehouse import Table, Warehouse


def compact_history(warehouse: Warehouse, results_df: DataFrame) -> Table:
    """Rebuild the table of validity periods for each match. The source history is not modified."""
    periods_table = warehouse.table(tables.MATCH_PERIODS)
    periods_table.replace_all(match_periods(results_df))
    return periods_table
