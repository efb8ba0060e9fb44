"""Reconcile stored results with the current CMS, so withdrawn or redated articles stop counting as coverage.

A result is the output of one run for one trend. Each of its matches is validated against the current article
record, and is either updated with that article's current attributes or dropped. No new matches are added.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.coverage import (
    NO_COVERAGE,
    gap_status,
    in_publish_window,
    is_covered,
)
from gapscout.functions.numbers import divide_and_round
from gapscout.functions.times import MICROS_PER_HOUR, hours_since, micros_since
from gapscout.operators.skew import size_aware_join
from gapscout.schemas import GAP_ROWS, TREND_KEY
from gapscout.scratch import materialize, short_lived_scratch
from gapscout.settings import Settings
from gapscout.sinks import tables, views
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.articles import with_exclusion_reason

log = logging.getLogger(__name__)

RESULT_KEY = [*TREND_KEY, "spike_ratio", "peak_impressions", "calculated_at"]
_ARTICLE_COLUMNS = [
    "headline",
    "primary_section",
    "author_bylines",
    "canonical_url",
    "publish_date",
]


@dataclass(frozen=True)
class RepairReport:
    n_kept_matches: int
    dropped_per_reason: dict[str, int]


@short_lived_scratch()
def repair_history(
    target: Warehouse, results: DataFrame, cms: DataFrame, settings: Settings
) -> RepairReport:
    """Write a corrected copy of ``results`` to the results table in ``target`` and create both views.

    A match is valid if its article is eligible as coverage, regardless of age, and falls within the trend's publish
    window. Invalid matches are written unchanged to ``dropped_matches`` with a ``reason``. A result with no valid
    matches gets one ``no_coverage`` row. Both tables are fully overwritten, so the job is safe to rerun after a
    failure. Raises ``ValueError`` if ``target`` is the warehouse that ``results`` is read from.
    """
    if target.holds(tables.GAPS, results):
        raise ValueError(
            "the corrected copy needs another warehouse than the history that it is made from"
        )
    validated_df = materialize(_validate_matches(results, cms, settings))
    valid_df, dropped_df = (
        validated_df.filter(is_covered() & (F.col("reason").isNull() == is_valid))
        for is_valid in (True, False)
    )
    target.table(tables.DROPPED_MATCHES).replace_all(dropped_df)
    views.open_results_table(target, settings).replace_all(
        valid_df.unionByName(
            _build_no_coverage_rows(validated_df), allowMissingColumns=True
        )
    )

    counts_by_reason = dict(
        validated_df.filter(is_covered()).groupBy("reason").count().collect()
    )
    report = RepairReport(
        counts_by_reason.pop(None, 0), dict(sorted(counts_by_reason.items()))
    )
    log.info(
        "Kept %d matches and dropped %s",
        report.n_kept_matches,
        report.dropped_per_reason,
    )
    return report


def _validate_matches(
    results: DataFrame, cms: DataFrame, settings: Settings
) -> DataFrame:
    """Return all rows, with valid matches updated and the rest unchanged apart from a non-null ``reason``."""
    articles_df = with_exclusion_reason(cms, settings, any_age=True).select(
        "article_id", *_ARTICLE_COLUMNS, "reason"
    )
    article_lookup_df = materialize(
        articles_df.distinct().withColumn("is_known", F.lit(True))
    )
    stored_df = (
        results.select(*GAP_ROWS.names)
        .withColumn("stored", F.struct("*"))
        .drop(*_ARTICLE_COLUMNS)
    )
    reason = (
        F.when(~is_covered(), NO_COVERAGE)
        .when(F.col("article_id").isNull(), "no_article_id")
        .when(F.col("is_known").isNull(), "not_in_cms")
        .otherwise(
            F.coalesce(
                "reason", F.when(~in_publish_window(settings.match), "outside_window")
            )
        )
    )
    validated_df = size_aware_join(
        stored_df, article_lookup_df, "article_id", "left"
    ).withColumns(
        {
            "reason": reason,
            "gap_hours": divide_and_round(
                micros_since("trend_onset_date", "publish_date"), MICROS_PER_HOUR, 1
            ),
            "gap_status": gap_status(hours_since("trend_onset_date", "publish_date")),
        }
    )
    row_struct = F.when(F.col("reason").isNull(), F.struct(*GAP_ROWS.names)).otherwise(
        F.col("stored")
    )
    return validated_df.select(row_struct.alias("row"), "reason").select(
        "row.*", "reason"
    )


def _build_no_coverage_rows(validated_df: DataFrame) -> DataFrame:
    results_df = validated_df.groupBy(*RESULT_KEY).agg(
        F.bool_or(F.col("reason").isNull()).alias("has_match")
    )
    unmatched_df = results_df.filter(~F.col("has_match")).drop("has_match")
    return unmatched_df.withColumns(
        {"match_score": F.lit(0.0), "gap_status": F.lit(NO_COVERAGE)}
    )
