"""Tests for matching trends to articles and building gap rows, with and without a classifier."""

from datetime import datetime

import pytest

from gapscout.operators.gaps import GapAnalysis
from gapscout.operators.verdicts import build_log_backed_classifier
from gapscout.schemas import CMS_ARTICLES, MODEL_ANSWERS, SEARCH_FACTS
from tests.comparing import to_sorted_rows
from tests.rows import (
    ONSET,
    SETTINGS,
    TRENDING_IMPRESSIONS,
    answer,
    article,
    create_df,
    moment,
    make_daily_facts,
)

CLOSE_MATCH_ARTICLE = article("close", "Otters reach final")
LOOSE_MATCH_ARTICLE = article(
    "loose",
    "Several clubs including Otters show interest in veteran keeper before deadline",
)


@pytest.fixture
def analyse(spark):
    def build_analysis(
        articles: list[dict], answers: list[dict] | None = None, queries=("otters",)
    ) -> GapAnalysis:
        facts_df = create_df(
            spark,
            SEARCH_FACTS,
            [
                row
                for query in queries
                for row in make_daily_facts(query, TRENDING_IMPRESSIONS)
            ],
        )
        classifier = (
            None
            if answers is None
            else build_log_backed_classifier(create_df(spark, MODEL_ANSWERS, answers))
        )
        return GapAnalysis(
            facts_df, create_df(spark, CMS_ARTICLES, articles), SETTINGS, classifier
        )

    return build_analysis


def test_publish_window_bounds_are_inclusive(analyse):
    publish_times = {
        "a": moment(-7, microseconds=-1),
        "b": moment(-7),
        "c": moment(14),
        "d": moment(14, microseconds=1),
    }
    candidates_df = analyse(
        [
            article(article_id, "Otters", time)
            for article_id, time in publish_times.items()
        ]
    ).candidates
    assert to_sorted_rows(candidates_df, "article_id", "gap_hours") == [
        ("b", -168.0),
        ("c", 336.0),
    ]


def test_min_score_threshold_is_inclusive(analyse):
    filler_words = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]
    articles = [
        article(str(n), " ".join(["otters", *filler_words[: n - 1]])) for n in (20, 21)
    ]
    assert to_sorted_rows(
        analyse(articles).candidates, "article_id", "match_score"
    ) == [("20", 0.05)]


def test_match_score_uses_slug_and_ignores_dek(analyse):
    articles = [
        article("slug", "Final", url_slug="otters-final"),
        article("dek", "Final", dek="Otters"),
    ]
    assert to_sorted_rows(
        analyse(articles).candidates, "article_id", "match_score"
    ) == [("slug", 0.5)]


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        (None, [("close", "fallback")]),
        ([], [("close", "fallback")]),
        (
            [
                answer(1, "otters", "loose", "Yes, it is."),
                answer(2, "otters", "close", "no"),
            ],
            [("loose", "model")],
        ),
        ([answer(1, "otters", "loose", "yes")], [("loose", "model")]),
        ([answer(1, "otters", "loose", "no"), answer(2, "otters", "close", None)], []),
        (
            [
                answer(1, "otters", "loose", "yes", ok=False),
                answer(2, "otters", "close", "no"),
            ],
            [("close", "fallback")],
        ),
        (
            [
                answer(1, "otters", "loose", None, ok=False),
                answer(2, "otters", "loose", "yes"),
            ],
            [("loose", "model")],
        ),
        (
            [
                answer(1, "otters", "other", None, ok=False),
                answer(2, "otters", "loose", "yes"),
            ],
            [("loose", "model")],
        ),
    ],
    ids=[
        "no classifier",
        "never asked",
        "overruled",
        "partly asked",
        "all no",
        "failed",
        "retried",
        "stray failure",
    ],
)
def test_matches_use_model_verdicts_or_keyword_fallback(analyse, answers, expected):
    assert (
        to_sorted_rows(
            analyse([CLOSE_MATCH_ARTICLE, LOOSE_MATCH_ARTICLE], answers).matches,
            "article_id",
            "decided_by",
        )
        == expected
    )


def test_failed_call_triggers_fallback_only_for_affected_trend(analyse):
    answers = [
        answer(1, "otters", "loose", None, ok=False),
        answer(2, "keeper", "loose", "yes"),
    ]
    analysis = analyse(
        [CLOSE_MATCH_ARTICLE, LOOSE_MATCH_ARTICLE],
        answers,
        queries=("otters", "keeper"),
    )
    assert to_sorted_rows(analysis.matches, "query", "article_id") == [
        ("keeper", "loose"),
        ("otters", "close"),
    ]
    assert to_sorted_rows(analysis.fallback_trends) == [("otters", ONSET)]


@pytest.mark.parametrize(
    ("answers", "n_fallback"),
    [(None, 0), ([], 1)],
    ids=["no classifier", "never asked"],
)
def test_gap_rows_keep_duplicates_flag_unmatched_trends_and_skip_queries_without_keywords(
    analyse, answers, n_fallback
):
    late_article = article("a", "Otters reach final", moment(1, seconds=1))
    analysis = analyse(
        [late_article, late_article], answers, queries=("otters", "herons", "2026")
    )
    run_time = datetime(2025, 7, 1, 12)
    published_at = datetime(2025, 6, 11, 0, 0, 1)
    article_fields = (
        "a",
        "Otters reach final",
        "News",
        "Staff",
        "https://news.example/a",
        published_at,
    )
    # The status is derived from the unrounded gap, which is one second longer than the stored 24 hours.
    matched_row = (
        "otters",
        ONSET,
        5.0,
        100,
        *article_fields,
        24.0,
        0.333,
        "within_3_days",
        run_time,
    )
    unmatched_row = (
        "herons",
        ONSET,
        5.0,
        100,
        *[None] * 7,
        0.0,
        "no_coverage",
        run_time,
    )
    assert to_sorted_rows(analysis.rows) == [unmatched_row, matched_row, matched_row]
    assert analysis.counters() == (48, 2, 3, 3, 2, 1, n_fallback)
