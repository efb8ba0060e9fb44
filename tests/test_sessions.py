"""Tests for sessionization, author publishing bursts and the time-to-coverage curve."""

from datetime import UTC, datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from gapscout import schemas
from gapscout.operators.sessions import find_sessions, with_sessions
from gapscout.reports.newsroom import estimate_coverage_curve, find_publishing_bursts
from gapscout.sources.articles import eligible_articles
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows
from tests.metrics import count_output_rows
from tests.rows import SETTINGS, article, day, create_df, moment

HOUR = timedelta(hours=1)


@pytest.mark.parametrize(
    "origin",
    [datetime(1969, 12, 31), datetime(2025, 11, 1, 12)],
    ids=["across the epoch", "across a change of clocks"],
)
def test_sessions_match_sequential_reference_implementation(spark, origin):
    rng = Random(0)
    offsets = (
        timedelta(minutes=30 * rng.randrange(100), microseconds=rng.randint(-1, 1))
        for _ in range(300)
    )
    events = sorted((rng.choice("aabcde"), origin + offset) for offset in offsets)
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        sessions = []
        for _, time in key_events:
            if not sessions or time - sessions[-1][-1] > HOUR:
                sessions.append([])
            sessions[-1].append(time)
        expected += [
            (key, time, session[0], session[-1])
            for session in sessions
            for time in session
        ]

    rows = [(key, time.replace(tzinfo=UTC)) for key, time in events] + [
        ("a", None),
        (None, moment()),
    ]
    actual_df = with_sessions(
        create_literal_df(spark, rows, "key string, time timestamp"),
        ["key"],
        "time",
        HOUR,
    )
    assert to_sorted_rows(actual_df) == expected


def test_hot_key_is_preaggregated_to_two_timestamps_per_time_bucket(spark):
    events_df = spark.range(360_000).select(
        F.lit("staff").alias("key"), F.timestamp_seconds("id").alias("time")
    )
    sessions_df = find_sessions(events_df, ["key"], "time", HOUR)
    assert len(sessions_df.collect()) == 1
    assert count_output_rows(sessions_df, "Generate") == 2 * 100


def test_session_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        find_sessions(
            create_literal_df(spark, [], "key string, time timestamp"),
            ["key"],
            "time",
            timedelta(0),
        )


def test_burst_counts_each_article_once_per_author(spark):
    duplicated_article = article(
        "a", "One", moment(), author_bylines="Ana,\u00a0ANA , ,Staff"
    )
    rows = [
        duplicated_article,
        duplicated_article,
        article("b", "Two", moment(), author_bylines="ana", primary_section="news"),
        article("c", "Three", moment(hours=6), author_bylines="Ana"),
        article("d", "Four", moment(hours=12, microseconds=1), author_bylines="Ana"),
        article(
            "draft",
            "Five",
            moment(hours=9),
            author_bylines="Ana",
            published_status="DRAFT",
        ),
        article("unsigned", "Six", author_bylines=None),
    ]
    bursts_df = find_publishing_bursts(
        eligible_articles(create_df(spark, schemas.CMS_ARTICLES, rows), SETTINGS),
        SETTINGS,
    )
    first_start = datetime(2025, 6, 10)
    second_start = datetime(2025, 6, 10, 12, 0, 0, 1)
    assert to_sorted_rows(bursts_df) == [
        ("ana", first_start, first_start + 6 * HOUR, 3, 2),
        ("ana", second_start, second_start, 1, 1),
        ("staff", first_start, first_start, 1, 1),
    ]


def collect_coverage_curve(
    spark, trends: list[tuple], matches: list[tuple]
) -> list[tuple]:
    key_schema = "query string, trend_onset_date date"
    input_dfs = create_literal_df(spark, trends, key_schema), create_literal_df(
        spark, matches, f"{key_schema}, gap_hours double"
    )
    return to_sorted_rows(estimate_coverage_curve(*input_dfs, SETTINGS))


def test_coverage_curve_right_censors_recent_trends(spark):
    # The run date is day 21.
    onset_offsets = {
        "early": 0,
        "prompt": 0,
        "slow": 0,
        "missed": 0,
        "2025": 0,
        "recent": 20,
        "future": 22,
    }
    gap_hours = [
        ("early", -50.0),
        ("early", 90.0),
        ("prompt", 24.0),
        ("slow", 24.1),
        ("recent", 30.0),
        ("future", -1.0),
    ]
    trends = [(query, day(offset)) for query, offset in onset_offsets.items()]
    curve = collect_coverage_curve(
        spark,
        trends,
        [(query, day(onset_offsets[query]), gap) for query, gap in gap_hours],
    )
    assert [row[:3] for row in curve] == [
        (0, 5, 1),
        (1, 4, 1),
        (2, 2, 1),
        *((day_no, 1, 0) for day_no in range(3, 15)),
    ]
    assert [row[3] for row in curve] == pytest.approx([0.2, 0.4] + [0.7] * 13)


def test_coverage_curve_includes_all_days_for_empty_input(spark):
    assert collect_coverage_curve(spark, [], []) == [
        (day_no, 0, 0, 0.0) for day_no in range(15)
    ]
