"""Backfill missed daily runs, each using only the data available as of its run time."""

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.times import timestamp_lit, utc_midnight
from gapscout.operators.gaps import GapAnalysis
from gapscout.operators.verdicts import build_log_backed_classifier
from gapscout.scratch import short_lived_scratch
from gapscout.settings import Settings
from gapscout.sinks import views
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.articles import with_publish_date

log = logging.getLogger(__name__)


def catch_up(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    facts_df: DataFrame,
    cms_df: DataFrame,
    answers_df: DataFrame | None,
    settings: Settings,
) -> dict[date, int]:
    """Backfill each day in the range that has no results and return the row count per backfilled day.

    Each run uses the time of day of ``settings.run_time`` and writes only its own partition in a single step,
    so an interrupted job can simply be restarted. Without ``answers_df``, matching uses keywords only.
    """
    results_table = views.open_results_table(warehouse, settings)
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    rows_per_day = {}
    for day in sorted(
        set(days) - set(results_table.partitions_of(results_table.read(days)))
    ):
        as_of_settings = replace(
            settings, run_time=settings.run_time + (day - settings.run_date)
        )
        with short_lived_scratch():
            results_table.replace_partitions(
                _build_analysis_as_of(
                    facts_df, cms_df, answers_df, as_of_settings
                ).rows,
                [day],
            )
        rows_per_day[day] = results_table.read([day]).count()
        log.info("%s: filled in %d rows", day, rows_per_day[day])
    return rows_per_day


def _build_analysis_as_of(
    facts_df: DataFrame,
    cms_df: DataFrame,
    answers_df: DataFrame | None,
    settings: Settings,
) -> GapAnalysis:
    as_of = timestamp_lit(settings.run_time)
    loaded_at = F.coalesce(
        "ingested_at",
        utc_midnight(F.date_add("search_date", settings.load.reporting_lag_days)),
    )
    published_df = (
        with_publish_date(cms_df)
        .filter(F.col("publish_date") <= as_of)
        .drop("publish_date")
    )
    classifier = (
        None
        if answers_df is None
        else build_log_backed_classifier(
            answers_df.filter(F.col("answered_at") <= as_of)
        )
    )
    return GapAnalysis(
        facts_df.filter(loaded_at <= as_of), published_df, settings, classifier
    )
