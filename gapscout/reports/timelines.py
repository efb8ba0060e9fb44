"""Timeline reports: recovery from failed model calls, verdict history and search visibility at trend onset."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.coverage import is_covered
from gapscout.functions.text import bare_url
from gapscout.functions.times import MICROS_PER_HOUR
from gapscout.operators.as_of import nearest_join, build_validity_periods
from gapscout.operators.skew import prefilter_by_bitmap
from gapscout.operators.trends import traffic_totals
from gapscout.operators.verdicts import FAILED, parse_verdict_log
from gapscout.schemas import MATCH_KEY, QUESTION_KEY
from gapscout.scratch import materialize

_IMPRESSION_KEY = ["query", "canonical_url"]


def compute_failed_call_recovery(answers: DataFrame) -> DataFrame:
    """Return each failed model call with the next successful answer for its query and article, and hours to recover.

    Until that answer, the pair's trends fall back to keyword matching. The recovery columns are null if there is none.
    The answer must be strictly later than the failure, and timestamp ties are broken by the highest answer ID.
    """
    verdict_log = parse_verdict_log(answers)
    failures = verdict_log.filter(F.col("verdict") == FAILED).withColumnRenamed(
        "answered_at", "failed_at"
    )
    successes = verdict_log.filter(F.col("verdict") != FAILED)
    order_cols = ["answered_at", "answer_id"]
    recovery_hours = (
        F.unix_micros("nearest.answered_at") - F.unix_micros("failed_at")
    ) / MICROS_PER_HOUR
    return nearest_join(
        failures,
        successes,
        QUESTION_KEY,
        "failed_at",
        order_cols,
        "forward",
        allow_same_time=False,
    ).select(
        "answer_id",
        *QUESTION_KEY,
        "failed_at",
        F.col("nearest.answer_id").alias("next_answer_id"),
        F.col("nearest.verdict").alias("next_verdict"),
        recovery_hours.alias("hours_to_recover"),
    )


def build_verdict_periods(answers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of ``verdict`` for each query and article, including the ``previous_verdict``.

    An unchanged verdict does not start a new period, and timestamp ties are broken by the highest answer ID.
    ``valid_to`` is the start of the next period, or null for the current verdict.
    """
    periods = build_validity_periods(
        parse_verdict_log(answers),
        QUESTION_KEY,
        ["answered_at", "answer_id"],
        ["verdict"],
    )
    previous_verdict = F.col("previous.verdict").alias("previous_verdict")
    return periods.select(
        *QUESTION_KEY, "held.verdict", previous_verdict, "valid_from", "valid_to"
    )


def compute_visibility_at_onset(
    results: DataFrame, facts: DataFrame, max_days: int = 7
) -> DataFrame:
    """Join each stored match to the traffic of the day nearest its onset with impressions for its query and article.

    Only days within ``max_days`` of the onset qualify, and ties go to the earlier day. If none qualifies, the day
    offset and traffic are null: the trend was covered, but the article did not appear in search results in time.
    """
    matches = results.filter(is_covered() & F.col("article_id").isNotNull()).select(
        *MATCH_KEY, "canonical_url"
    )
    matches = materialize(matches.distinct())
    normalized_facts = facts.withColumns(
        {"query": F.lower("query"), "canonical_url": bare_url("page")}
    )
    daily_traffic = (
        prefilter_by_bitmap(normalized_facts, matches, "query")
        .groupBy(*_IMPRESSION_KEY, "search_date")
        .agg(*traffic_totals())
    )
    daily_traffic = materialize(daily_traffic.filter(F.col("impressions") > 0))
    joined = nearest_join(
        matches,
        daily_traffic,
        _IMPRESSION_KEY,
        "trend_onset_date",
        ["search_date"],
        within=timedelta(days=max_days),
    )
    days_after_onset = F.datediff("nearest.search_date", "trend_onset_date").alias(
        "days_after_onset"
    )
    return joined.select(
        *matches.columns, days_after_onset, "nearest.clicks", "nearest.impressions"
    )
