"""Matching diagnostics: funnel drop-off, threshold evaluation and the classifier backlog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.coverage import in_publish_window
from gapscout.functions.numbers import total
from gapscout.functions.text import bare_url, keywords
from gapscout.functions.times import utc_midnight, utc_date
from gapscout.operators.gaps import GapAnalysis
from gapscout.operators.matching import find_keyword_matches
from gapscout.operators.skew import tiled_join
from gapscout.operators.verdicts import FAILED, NO, YES
from gapscout.reports.traffic import facts_of_trends
from gapscout.schemas import MATCH_KEY, QUESTION_KEY, TREND_KEY
from gapscout.scratch import materialize
from gapscout.settings import MatchRule
from gapscout.sources.articles import get_excluded_articles, index_articles


def build_match_funnel(analysis: GapAnalysis) -> DataFrame:
    """Count the articles remaining after each stage per trend. ``outcome`` identifies the first empty stage."""
    stage_outcomes = {
        "n_tokens": "no_tokens",
        "n_in_window": "no_articles",
        "n_candidates": "no_overlap",
        "n_confirmed": "not_confirmed",
    }
    per_onset = count_articles_per_onset(analysis.articles, analysis.settings.match)
    counts = (
        analysis.trends.select(*TREND_KEY, F.size(keywords("query")).alias("n_tokens"))
        .join(F.broadcast(per_onset), "trend_onset_date", "left")
        .join(
            analysis.judged.groupBy(*TREND_KEY).agg(F.count("*").alias("n_candidates")),
            TREND_KEY,
            "left",
        )
        .join(
            analysis.matches.groupBy(*TREND_KEY).agg(F.count("*").alias("n_confirmed")),
            TREND_KEY,
            "left",
        )
        .fillna(0)
    )
    outcome = F.coalesce(
        *(
            F.when(F.col(count_col) == 0, label)
            for count_col, label in stage_outcomes.items()
        ),
        F.lit("covered"),
    )
    return counts.select(*TREND_KEY, *stage_outcomes, outcome.alias("outcome"))


def count_articles_per_onset(articles: DataFrame, rule: MatchRule) -> DataFrame:
    """Count the articles in the publish window of each possible onset date, as ``n_in_window``.

    Articles are pre-aggregated by day and then exploded to onset dates, which avoids generating article-onset pairs.
    """
    publish_day = utc_date("publish_date")
    # Windows end at midnight, so the earliest onset only includes articles published exactly at midnight.
    days_back = rule.days_after - (
        F.col("publish_date") > utc_midnight(publish_day)
    ).cast("int")
    daily_counts = articles.groupBy(
        publish_day.alias("day"), days_back.alias("days_back")
    ).count()
    offsets = F.explode(
        F.sequence(F.lit(-rule.days_after), F.lit(rule.days_before))
    ).alias("offset")
    in_window_counts = daily_counts.select("*", offsets).filter(
        F.col("offset") >= -F.col("days_back")
    )
    onset_date = F.date_add("day", F.col("offset")).alias("trend_onset_date")
    return in_window_counts.groupBy(onset_date).agg(F.sum("count").alias("n_in_window"))


def find_excluded_coverage(analysis: GapAnalysis) -> DataFrame:
    """Find excluded articles (draft, evergreen or without a section) whose keywords match an uncovered trend."""
    rule = analysis.settings.match
    dated_articles = get_excluded_articles(analysis.cms, analysis.settings).filter(
        F.col("publish_date").isNotNull()
    )
    excluded_articles = materialize(
        index_articles(
            dated_articles.select(
                "article_id", "headline", "url_slug", "publish_date", "reason"
            )
        )
    )
    matches = find_keyword_matches(
        materialize(analysis.uncovered_trends), excluded_articles, rule
    )
    with_reason = matches.join(
        excluded_articles.select("article_id", "reason"), "article_id"
    )
    return with_reason.select(*MATCH_KEY, "reason", "match_score", "gap_hours")


def find_clicked_unmatched_articles(analysis: GapAnalysis) -> DataFrame:
    """Find articles that received clicks during a trend but are not among its match candidates."""
    per_url = facts_of_trends(
        analysis.facts.filter(F.col("clicks") != 0), analysis.trends
    ).groupBy(*TREND_KEY, bare_url("page").alias("canonical_url"))
    clicked_urls = materialize(
        per_url.agg(F.sum("clicks").alias("clicks")).filter(F.col("clicks") > 0)
    )
    articles = analysis.articles.select("canonical_url", "article_id", "publish_date")
    clicked_articles = tiled_join(clicked_urls, articles, ["canonical_url"])
    miss_reason = F.when(
        in_publish_window(analysis.settings.match), "low_overlap"
    ).otherwise("outside_window")
    unmatched_articles = clicked_articles.join(
        analysis.candidates, MATCH_KEY, "left_anti"
    )
    return unmatched_articles.select(
        *MATCH_KEY, "clicks", miss_reason.alias("miss_reason")
    )


def sweep_match_thresholds(
    labeled_candidates: DataFrame, threshold_pcts: Sequence[int] = range(5, 55, 5)
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per keyword score threshold, using verdicts as labels."""
    per_score = (
        labeled_candidates.filter(F.col("verdict").isin(YES, NO))
        .groupBy("match_score", "verdict")
        .count()
    )
    # A placeholder row with a null count keeps every threshold in the result when there are no verdicts.
    placeholder = labeled_candidates.sparkSession.range(0, 1, numPartitions=1).drop(
        "id"
    )
    with_thresholds = per_score.unionByName(
        placeholder, allowMissingColumns=True
    ).withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
    meets_threshold = F.col("match_score") >= F.col("threshold_pct") / 100
    is_yes = F.col("verdict") == YES
    cell_conditions = {
        "true_yes": meets_threshold & is_yes,
        "false_yes": meets_threshold & ~is_yes,
        "missed_yes": ~meets_threshold & is_yes,
        "true_no": ~meets_threshold & ~is_yes,
    }
    confusion_matrix = with_thresholds.groupBy("threshold_pct").agg(
        *(
            total(F.when(condition, F.col("count"))).alias(name)
            for name, condition in cell_conditions.items()
        )
    )
    return confusion_matrix.withColumns(
        {
            "precision_rate": F.try_divide(
                "true_yes", F.col("true_yes") + F.col("false_yes")
            ),
            "recall_rate": F.try_divide(
                "true_yes", F.col("true_yes") + F.col("missed_yes")
            ),
        }
    )


def get_classifier_backlog(
    candidates: DataFrame, trends: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return candidate pairs that were never classified or whose latest call failed, with trend priority metrics."""
    with_peak = candidates.join(
        trends.select(*TREND_KEY, "peak_impressions"), TREND_KEY
    )
    candidate_pairs = with_peak.groupBy(*QUESTION_KEY).agg(
        F.max("peak_impressions").alias("peak_impressions"),
        F.max("trend_onset_date").alias("latest_onset_date"),
    )
    with_verdicts = candidate_pairs.join(verdicts, QUESTION_KEY, "left")
    return with_verdicts.filter(
        F.col("verdict").isNull() | (F.col("verdict") == FAILED)
    ).select(
        *QUESTION_KEY,
        F.coalesce("verdict", F.lit("never_asked")).alias("reason"),
        F.coalesce("n_answers", F.lit(0)).alias("n_answers"),
        "peak_impressions",
        "latest_onset_date",
    )
