"""Tests for the nearest-in-time (as-of) join and the reports built on it."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from gapscout import schemas
from gapscout.operators.as_of import nearest_join
from gapscout.reports.timelines import (
    compute_failed_call_recovery,
    compute_visibility_at_onset,
)
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows
from tests.rows import answer, day, make_fact, create_df, moment, result

ROWS = "site string, asked_at int, latest int"
LOG = "site string, logged_at int, entry_no int"


def joined(spark, left_rows, log_rows, *options):
    input_dfs = create_literal_df(spark, left_rows, ROWS), create_literal_df(
        spark, log_rows, LOG
    )
    return nearest_join(
        *input_dfs, ["site"], "asked_at", ["logged_at", "entry_no"], *options
    )


@pytest.mark.parametrize(
    "direction, within, allow_same_time, rows_per_task",
    [
        ("backward", 3, False, 10_000),
        ("forward", None, True, 10_000),
        ("either", 0, True, 10_000),
        ("either", None, True, 10_000),
        ("either", 4, False, 100),
    ],
)
def test_nearest_join_matches_brute_force(
    spark, direction, within, allow_same_time, rows_per_task
):
    rng = Random(1)

    def sample_key_and_time() -> tuple:
        return rng.choice(["hot"] * 4 + ["a", "b", "", None]), rng.choice(
            [None, *range(-30, 30)]
        )

    left_rows = [(*sample_key_and_time(), 7) for _ in range(400)] + [
        ("unlogged", 5, 7)
    ] * 2
    log_rows = [
        (*sample_key_and_time(), entry_no) for entry_no in rng.sample(range(900), 80)
    ]

    def find_nearest(site, asked_at) -> tuple | None:
        site_entries = [
            (time - asked_at, entry_no)
            for key, time, entry_no in log_rows
            if key == site and None not in (site, time, asked_at)
        ]
        allowed_signs = {"backward": [-1], "forward": [1], "either": [-1, 1]}[
            direction
        ] + [0] * allow_same_time
        candidates = [
            (delta, entry_no)
            for delta, entry_no in site_entries
            if (delta > 0) - (delta < 0) in allowed_signs
        ]
        sort_keys = [
            (abs(delta), delta, -entry_no)
            for delta, entry_no in candidates
            if within is None or abs(delta) <= within
        ]
        return (asked_at + min(sort_keys)[1], -min(sort_keys)[2]) if sort_keys else None

    joined_df = joined(
        spark, left_rows, log_rows, direction, within, allow_same_time, rows_per_task
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (*row, find_nearest(*row[:2])) for row in left_rows
    )


def test_handles_empty_inputs_and_rejects_invalid_options(spark):
    assert joined(spark, [("a", 1, 7)], []).collect() == [("a", 1, 7, None)]
    assert joined(spark, [], [("a", 1, 1)]).collect() == []
    with pytest.raises(ValueError, match="direction"):
        joined(spark, [], [], "sideways")
    with pytest.raises(TypeError, match="whole numbers"):
        joined(spark, [], [], "either", timedelta(days=1))


def test_failed_call_recovery_uses_next_successful_answer(spark):
    answers = [
        answer(1, "storm", "a", None, ok=False),
        answer(2, "storm", "a", "No"),
        answer(3, "storm", "a", None, ok=False, answered_at=moment(1, hours=1)),
        answer(4, "storm", "a", "No", answered_at=moment(1, hours=2.5)),
        answer(5, "storm", "a", "Yes", answered_at=moment(1, hours=2.5)),
        answer(6, "storm", "b", None, ok=False),
    ]
    recovery_df = compute_failed_call_recovery(
        create_df(spark, schemas.MODEL_ANSWERS, answers)
    )
    assert to_sorted_rows(
        recovery_df, "answer_id", "next_answer_id", "next_verdict", "hours_to_recover"
    ) == [
        (1, 5, "yes", 2.5),
        (3, 5, "yes", 1.5),
        (6, None, None, None),
    ]


def test_visibility_at_onset_uses_nearest_day_with_impressions(spark):
    urls = {article_id: f"https://news.example/{article_id}" for article_id in "abc"}
    gap_rows = [
        result("storm", moment(run_day), article_id, canonical_url=urls[article_id])
        for article_id in urls
        for run_day in (1, 2)
    ]
    facts = [
        make_fact(day(0), "storm", 0, page=urls["a"]),
        make_fact(day(2), "storm", 50, page=urls["a"]),
        make_fact(day(-2), "Storm", 10, page=urls["a"]),
        make_fact(day(-2), "storm", 5, page=urls["a"] + "?feed"),
        make_fact(day(7), "storm", 9, page=urls["b"]),
        make_fact(day(-8), "storm", 9, page=urls["c"]),
        make_fact(day(0), "flood", 9, page=urls["c"]),
    ]
    visibility_df = compute_visibility_at_onset(
        create_df(spark, schemas.GAP_ROWS, gap_rows),
        create_df(spark, schemas.SEARCH_FACTS, facts),
    )
    expected = [("a", -2, 15), ("b", 7, 9), ("c", None, None)]
    assert (
        to_sorted_rows(visibility_df, "article_id", "days_after_onset", "impressions")
        == expected
    )
