"""Confirming candidate pairs with a yes-or-no classifier, and doing without it where it fails."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.coverage import answer_starts_with, classifier_prompt
from gapscout.operators.matching import CANDIDATE_COLUMNS
from gapscout.schemas import MATCH_KEY, QUESTION_KEY, TREND_KEY
from gapscout.settings import MatchRule, Publication

YES = "yes"
NO = "no"
FAILED = "failed"
NEVER_ASKED = "never_asked"
BY_MODEL, BY_FALLBACK = "model", "fallback"

# Takes the output of build_prompts and returns an answer log with the schemas.MODEL_ANSWERS schema.
Classifier = Callable[[DataFrame], DataFrame]


def build_log_backed_classifier(answers: DataFrame) -> Classifier:
    """Build a classifier that returns an externally written answer log instead of calling a model."""
    return lambda prompts: answers


def build_prompts(
    candidates: DataFrame, articles: DataFrame, publication: Publication
) -> DataFrame:
    """Build the classifier ``prompt`` for each candidate pair."""
    enriched = candidates.join(
        articles.select("article_id", "headline", "primary_section"), "article_id"
    )
    return enriched.select(*MATCH_KEY, classifier_prompt(publication).alias("prompt"))


def parse_verdict_log(answers: DataFrame) -> DataFrame:
    """Parse each answer into a ``verdict``, dropping the free text to keep it out of sorts and shuffles."""
    verdict = (
        F.when(~F.col("ok"), FAILED)
        .when(answer_starts_with("answer", YES), YES)
        .otherwise(NO)
    )
    return answers.select(
        *QUESTION_KEY, "answered_at", "answer_id", verdict.alias("verdict")
    )


def get_latest_verdicts(answers: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` for each search query and article in the answer log."""
    latest = (
        parse_verdict_log(answers)
        .groupBy(*QUESTION_KEY)
        .agg(
            F.max(F.struct("answered_at", "answer_id", "verdict")).alias("latest"),
            F.count("*").alias("n_answers"),
        )
    )
    return latest.select(
        *QUESTION_KEY, "latest.verdict", "latest.answered_at", "n_answers"
    )


def with_verdicts(pairs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each pair's ``verdict``, or null if the pair was never sent to the classifier."""
    return pairs.join(verdicts.select(*QUESTION_KEY, "verdict"), QUESTION_KEY, "left")


def decide_trends(candidate_verdicts: DataFrame) -> DataFrame:
    """Return one row per trend with candidates, with ``decided_by`` set to model or fallback.

    The whole trend falls back to keyword scores if any of its classifier calls failed or none was answered,
    so that all of its matches use the same criterion.
    """
    use_model = F.bool_and(F.col("verdict") != FAILED)
    return candidate_verdicts.groupBy(*TREND_KEY).agg(
        F.when(use_model, BY_MODEL).otherwise(BY_FALLBACK).alias("decided_by")
    )


def confirm_matches(
    candidate_verdicts: DataFrame, decisions: DataFrame, rule: MatchRule
) -> DataFrame:
    """Filter to candidates with a yes verdict or, for fallback trends, a score that meets the threshold.

    Decisions are joined back rather than computed with a window function, which would put all the
    candidates of a large trend into a single task.
    """
    by_model = F.col("decided_by") == BY_MODEL
    is_match = F.when(by_model, F.col("verdict") == YES).otherwise(
        F.col("match_score") >= rule.fallback_score
    )
    return (
        candidate_verdicts.join(decisions, TREND_KEY)
        .filter(is_match)
        .select(*CANDIDATE_COLUMNS, "decided_by")
    )
