"""Column expressions for coverage status, publish windows and classifier prompts and answers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapscout.functions.text import normalized
from gapscout.functions.times import MICROS_PER_DAY, micros_since
from gapscout.settings import MatchRule, Publication

NO_COVERAGE = "no_coverage"
TIMELY_THRESHOLD_HOURS = 24


def gap_status(gap_hours: Column) -> Column:
    """Bucket the unrounded hours from trend onset to article publication into a status label."""
    # Dashboards group by these labels. Each threshold is the bucket's upper bound in hours.
    return (
        F.when(gap_hours < -72, "ahead_of_trend")
        .when(gap_hours < -24, "proactive")
        .when(gap_hours < 0, "same_day_before")
        .when(gap_hours <= 24, "within_24h")
        .when(gap_hours <= 72, "within_3_days")
        .when(gap_hours <= 168, "within_week")
        .when(gap_hours.isNotNull(), "late")
        .otherwise(NO_COVERAGE)
    )


def is_covered() -> Column:
    """Return whether a gap row has a matching article."""
    return F.col("gap_status") != NO_COVERAGE


def in_publish_window(rule: MatchRule) -> Column:
    """Return whether ``publish_date`` is within the inclusive window around ``trend_onset_date``."""
    gap_micros = micros_since("trend_onset_date", "publish_date")
    return gap_micros.between(
        -rule.days_before * MICROS_PER_DAY, rule.days_after * MICROS_PER_DAY
    )


def classifier_prompt(publication: Publication) -> Column:
    """Build the yes/no classifier prompt from a row's ``query``, ``headline`` and ``primary_section``."""
    # Logged answers were generated with this prompt; changing it makes old and new answers incomparable.
    template = (
        '%1$s is a news publication%2$s. A reader searched for "%3$s". '
        "Did %1$s publish an article specifically about this topic?\n"
        'Headline: "%4$s"\n'
        "Section: %5$s\n"
        "Answer yes or no."
    )
    location_clause = (
        f" based in {publication.location}" if publication.location else ""
    )
    return F.format_string(
        template,
        F.lit(publication.name),
        F.lit(location_clause),
        "query",
        "headline",
        "primary_section",
    )


def answer_starts_with(answer: Column | str, prefix: str) -> Column:
    """Return whether the stripped, lowercased answer starts with ``prefix``; false for a null answer."""
    return F.coalesce(normalized(answer).startswith(prefix), F.lit(False))
