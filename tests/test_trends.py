"""Tests for trend detection, using time series whose results can be verified by hand."""

from dataclasses import replace

import pytest

from gapscout import SpikeRule
from gapscout.operators import detectors
from gapscout.operators.trends import detect_trends, score_daily_totals
from gapscout.schemas import SEARCH_FACTS
from tests.comparing import to_sorted_rows
from tests.rows import (
    ONSET,
    SETTINGS,
    TRENDING_IMPRESSIONS,
    day,
    make_fact,
    create_df,
    make_daily_facts,
)

STEADY_FACTS = make_daily_facts("steady", [1] * 25)


@pytest.fixture
def detect(spark):
    def run_detector(
        facts: list[dict], settings=SETTINGS, detector=detect_trends
    ) -> list[tuple]:
        return to_sorted_rows(detector(create_df(spark, SEARCH_FACTS, facts), settings))

    return run_detector


def test_spike_days_raise_baseline_until_trend_ends(spark, detect):
    facts = make_daily_facts("storm", [20] * 14 + [100] * 4)
    ratios = to_sorted_rows(
        score_daily_totals(create_df(spark, SEARCH_FACTS, facts), SETTINGS),
        "search_date",
        "spike_ratio",
    )
    assert [ratio for _, ratio in ratios[:4]] == [None, None, None, 1.0]
    assert [ratio for _, ratio in ratios[-4:]] == pytest.approx(
        [5.0, 3.889, 3.182, 2.692], abs=1e-3
    )
    assert detect(facts) == [("storm", ONSET, 3, 100, 5.0)]


@pytest.mark.parametrize(
    ("impressions", "is_trend"),
    [
        ([10] * 14 + [50, 50], True),
        ([10] * 14 + [49, 50], False),
        ([21] * 14 + [63, 72], True),
        ([21] * 14 + [63, 71], False),
        ([20] * 14 + [100, 20, 100], False),
        ([1, 1, 100, 900], False),
        ([1, 1, 1, 100, 900], True),
    ],
    ids=[
        "floor",
        "under floor",
        "ratio",
        "under ratio",
        "lone days",
        "two prior dates",
        "three prior dates",
    ],
)
def test_thresholds_are_inclusive(detect, impressions, is_trend):
    assert bool(detect(make_daily_facts("storm", impressions))) == is_trend


def test_missing_rows_count_as_zero_and_zero_baseline_never_spikes(detect):
    facts = STEADY_FACTS + make_daily_facts("new", [100, 100, 100], first_offset=0)
    assert detect(facts) == [("new", day(1), 2, 100, 14.0)]
    assert detect(facts, detector=detectors.cold_start_bursts) == [
        ("new", ONSET, 100, None, True)
    ]


def test_query_can_trend_multiple_times(detect):
    trends = detect(make_daily_facts("storm", [1] * 14 + [60, 60, 1, 90, 90, 1, 200]))
    assert [(onset, run_days) for _, onset, run_days, *_ in trends] == [
        (ONSET, 2),
        (day(3), 2),
    ]


def test_unobserved_date_breaks_streak_but_is_excluded_from_baseline(detect):
    assert (
        detect(
            make_daily_facts("storm", [20] * 14 + [100, None, 100])
            + [make_fact(day(1), "storm", None)]
        )
        == []
    )
    assert detect(make_daily_facts("storm", [20] * 7 + [None] * 7 + [100, 100])) == [
        ("storm", ONSET, 2, 100, 5.0)
    ]


def test_aggregates_across_case_and_pages_but_not_whitespace_variants(detect):
    half_impressions = [10] * 14 + [40, 40]
    assert detect(
        make_daily_facts("Storm", half_impressions)
        + make_daily_facts("STORM", half_impressions, page="/b")
    ) == [("storm", ONSET, 2, 80, 4.0)]
    assert (
        detect(
            make_daily_facts("storm", half_impressions)
            + make_daily_facts("storm ", half_impressions)
        )
        == []
    )


def test_spike_rule_is_configurable(detect):
    rule = SpikeRule(
        min_ratio=2.5,
        min_impressions=5,
        min_days=1,
        baseline_dates=2,
        min_baseline_dates=1,
    )
    trends = detect(
        make_daily_facts("storm", [900, 2, 2, 5], first_offset=-3),
        replace(SETTINGS, spike=rule),
    )
    assert trends == [("storm", ONSET, 1, 5, 2.5)]
    assert (
        detect(
            make_daily_facts("storm", TRENDING_IMPRESSIONS),
            replace(SETTINGS, spike=SpikeRule(lookback_days=22)),
        )
        == []
    )


def test_site_trends_use_per_site_observed_dates(detect):
    site_facts = make_daily_facts(
        "storm", [20] * 7 + [None] * 7 + [100, 100], page="https://Small.example/a"
    )
    assert detect(site_facts + STEADY_FACTS, detector=detectors.site_trends) == [
        ("small.example", "storm", ONSET, 2, 100, 5.0)
    ]


def test_low_volume_queries_aggregate_into_keyword_trend(detect):
    facts = make_daily_facts("storm damage", [5] * 14 + [30, 30]) + make_daily_facts(
        "the STORM", [5] * 14 + [30, 30]
    )
    assert detect(facts) == []
    assert detect(facts, detector=detectors.keyword_trends) == [
        ("storm", ONSET, 2, 60, 6.0, 2)
    ]


def test_spike_free_baseline_extends_trend_while_three_non_spike_dates_remain(detect):
    trends = detect(
        make_daily_facts("storm", [20] * 14 + [100] * 15),
        detector=detectors.spike_free_baseline_trends,
    )
    assert trends == [("storm", ONSET, 12, 100, 5.0)]
