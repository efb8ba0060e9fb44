"""Load landed API responses into the fact table by overwriting whole date partitions."""

import logging
from dataclasses import dataclass, field
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gapscout.functions.times import timestamp_lit
from gapscout.scratch import materialize, short_lived_scratch
from gapscout.settings import Settings
from gapscout.sinks import tables
from gapscout.sinks.warehouse import Table, Warehouse
from gapscout.sources import api_responses
from gapscout.sources.literals import create_literal_df

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    # Dates completed by an earlier attempt of the same run.
    already_loaded: list[date]
    rows_per_date: dict[date, int] = field(default_factory=dict)
    # Number of skipped pulls, keyed by date and status.
    skipped_pulls: dict[tuple[date, str], int] = field(default_factory=dict)


def load_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    settings: Settings,
    backfill: bool = False,
) -> LoadReport:
    """Overwrite the latest finalized date, or every date of a ``backfill``, with its latest valid pull.

    Dates with no valid pull keep their existing rows. Dates are loaded in batches, oldest first, and
    recorded in the load log after they are written. A restart with the same run time skips a date if
    this run loaded it last and its landed responses have not changed since.
    """
    facts_table = warehouse.table(tables.FACTS)
    load_log = warehouse.table(tables.LOAD_LOG)
    in_range_df = responses_df.filter(
        F.col("search_date").between(*settings.load_dates(backfill))
    )
    fingerprint = F.xxhash64(
        F.sum(F.xxhash64("response_id", "pulled_at").cast("decimal(28)"))
    )
    fingerprints = dict(in_range_df.groupBy("search_date").agg(fingerprint).collect())
    latest_loads = _get_latest_loads(load_log, list(fingerprints), settings)
    loaded_dates = (
        day
        for day, load in latest_loads.items()
        if load.is_of_this_run and load.fingerprint == fingerprints[day]
    )
    report = LoadReport(sorted(loaded_dates))
    pending_dates = sorted(fingerprints.keys() - report.already_loaded)
    batch_size = settings.load.dates_per_commit
    entry_numbers = count(
        max((load.entry_no or 0 for load in latest_loads.values()), default=0) + 1
    )

    def append_log_entries(loads: list[tuple]) -> None:
        entries = [
            (day, settings.run_time, *outcome, next(entry_numbers))
            for day, *outcome in loads
        ]
        if entries:
            load_log.append(
                create_literal_df(
                    warehouse.spark, entries, load_log.spec.schema
                ).coalesce(1)
            )

    for start in range(0, len(pending_dates), batch_size):
        dates = pending_dates[start : start + batch_size]
        # Invalidate existing log entries first, so a crash after the write cannot leave a stale entry for the new rows.
        append_log_entries([(day, None, None) for day in dates if day in latest_loads])
        with short_lived_scratch():
            parsed_df = parse_and_quarantine(
                warehouse, responses_df.filter(F.col("search_date").isin(dates))
            )
            rows_written, skipped_pulls = _overwrite_date_partitions(
                facts_table, parsed_df, settings
            )
        append_log_entries(
            [(day, fingerprints[day], n_rows) for day, n_rows in rows_written.items()]
        )
        report.rows_per_date |= rows_written
        report.skipped_pulls |= skipped_pulls
    return report


def parse_and_quarantine(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Parse and materialize the responses for reuse, and record unparseable ones in the quarantine table."""
    parsed_df = materialize(api_responses.parse_responses(responses_df))
    warehouse.table(tables.UNREADABLE_RESPONSES).replace_partitions(
        api_responses.unreadable_responses(parsed_df)
    )
    return parsed_df


def _get_latest_loads(
    load_log: Table, dates: list[date], settings: Settings
) -> dict[date, Row]:
    is_current_run = (F.col("ingested_at") == timestamp_lit(settings.run_time)).alias(
        "is_of_this_run"
    )
    entries_by_date = (
        load_log.read().filter(F.col("search_date").isin(dates)).groupBy("search_date")
    )
    latest_df = entries_by_date.agg(
        F.max(F.struct("entry_no", is_current_run, "fingerprint"))
    )
    return dict(latest_df.collect()) if load_log.partitions() else {}


def _overwrite_date_partitions(
    facts_table: Table, parsed_df: DataFrame, settings: Settings
) -> tuple[dict[date, int], dict[tuple[date, str], int]]:
    """Write the latest valid pull for each date and return the counts of written rows and skipped pulls."""
    audit_df = materialize(api_responses.audit_pulls(parsed_df))
    status_counts_df = audit_df.groupBy("search_date", "status").agg(
        F.count("*"), F.max_by("n_rows", "pulled_at")
    )
    rows_written, skipped_pulls = {}, {}
    for day, status, n_pulls, n_latest_rows in sorted(status_counts_df.collect()):
        if status == "ok":
            rows_written[day] = n_latest_rows
        else:
            skipped_pulls[day, status] = n_pulls
            log.warning("%s: skipped %d %s pull(s)", day, n_pulls, status)
    if rows_written:
        facts_df = api_responses.get_rows_for_pulls(
            parsed_df, api_responses.get_latest_valid_pulls(audit_df)
        )
        facts_table.replace_partitions(
            facts_df.withColumn("ingested_at", timestamp_lit(settings.run_time)),
            list(rows_written),
        )
    for day, n_rows in rows_written.items():
        log.info("%s: wrote %d rows", day, n_rows)
    return rows_written, skipped_pulls
