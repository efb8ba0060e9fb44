"""Tests for reports on stored results and traffic, using cases that can be verified by hand."""

from datetime import date

import pytest

from gapscout.operators.routing import propagate_sections
from gapscout.reports import history, newsroom
from gapscout.reports.detection import compute_trend_lifecycle
from gapscout.reports.replay import replay_runs
from gapscout.schemas import BRAND_TERMS, CMS_ARTICLES, GAP_ROWS, SEARCH_FACTS
from tests.comparing import to_sorted_rows
from tests.rows import (
    ONSET,
    SETTINGS,
    TRENDING_IMPRESSIONS,
    article,
    day,
    make_fact,
    create_df,
    moment,
    result,
    make_daily_facts,
)


@pytest.fixture
def coming_and_going(spark):
    """Return results for five runs, with a day skipped after the second.

    One trend goes from uncovered to covered, then absent, then covered again.
    """
    run_times = [moment(offset) for offset in (1, 2, 4, 5, 6)]
    storm_rows = [
        result("storm", run_times[0]),
        *(result("storm", run_times[i], "a") for i in (1, 2, 2, 4)),
    ]
    return create_df(
        spark,
        GAP_ROWS,
        storm_rows + [result("steady", run_time) for run_time in run_times],
    )


def test_changes_compare_consecutive_runs_not_calendar_days(coming_and_going):
    changes_df = history.find_run_to_run_changes(coming_and_going)
    assert to_sorted_rows(
        changes_df, "previous_run_date", "run_date", "old_state", "new_state"
    ) == [
        (day(1), day(2), "uncovered", "covered"),
        (day(4), day(5), "covered", "absent"),
        (day(5), day(6), "absent", "covered"),
    ]


def test_match_period_spans_skipped_day_but_not_run_without_match(coming_and_going):
    periods_df = history.match_periods(coming_and_going)
    actual = to_sorted_rows(
        periods_df, "first_run_date", "last_run_date", "n_runs", "is_current"
    )
    assert actual == [(day(2), day(4), 2, False), (day(6), day(6), 1, True)]


def test_open_gaps_include_only_gaps_in_latest_run(spark):
    def make_recent_result(
        query: str, run_offset: int, article_id: str | None = None, peak: int = 100
    ) -> dict:
        return result(
            query,
            moment(run_offset),
            article_id,
            trend_onset_date=date(2025, 6, 17),
            peak_impressions=peak,
        )

    rows = [
        make_recent_result("closed", 19),
        make_recent_result("closed", 20, "a"),
        make_recent_result("stale", 19),
    ]
    rows += [
        make_recent_result("long open", 19),
        make_recent_result("long open", 20),
        make_recent_result("large", 20, peak=900),
    ]
    gaps_df = history.rank_open_gaps(create_df(spark, GAP_ROWS, rows), SETTINGS)
    assert to_sorted_rows(gaps_df, "desk_rank", "query", "n_runs_flagged") == [
        (1, "large", 1),
        (2, "long open", 2),
    ]


def test_response_time_percentiles_are_not_interpolated(spark):
    gap_hours = {"a": -5.0, "b": 24.0, "c": 30.0, "d": 51.0}
    rows = [
        result(query, moment(5), "x", gap_hours=gap, primary_section="News")
        for query, gap in gap_hours.items()
    ]
    rows += [result("a", moment(5), "later", gap_hours=90.0, primary_section="News")]
    assert to_sorted_rows(
        newsroom.compute_section_response_times(create_df(spark, GAP_ROWS, rows))
    ) == [("News", 4, 2, 25.0, 24.0, 51.0)]


def test_trend_counts_as_halved_on_first_observed_date_without_its_query(spark):
    facts = make_daily_facts("storm", [20] * 14 + [100, 120, 61]) + [
        make_fact(day(5), "other", 1)
    ]
    assert to_sorted_rows(
        compute_trend_lifecycle(create_df(spark, SEARCH_FACTS, facts), SETTINGS)
    ) == [("storm", ONSET, day(1), 220, 180.0, 4, None)]


def test_replay_uses_only_facts_ingested_by_run_time(spark):
    *baseline_and_first_spike, second_spike = make_daily_facts(
        "storm", TRENDING_IMPRESSIONS
    )
    late_facts = [
        {**second_spike, "ingested_at": moment(10, hours=12)},
        make_fact(ONSET, "storm", 20, ingested_at=moment(12)),
        make_fact(
            day(-1), "storm", 900, ingested_at=moment(15, hours=12, microseconds=1)
        ),
    ]
    replayed_df = replay_runs(
        create_df(spark, SEARCH_FACTS, baseline_and_first_spike + late_facts), SETTINGS
    )
    assert to_sorted_rows(replayed_df) == [
        ("storm", ONSET, day(10), day(15), 6, 100, 120)
    ]


def test_sections_propagate_through_click_graph_but_not_brand_queries(spark):
    pages_by_query = {
        "first": "ab",
        "second": "bc",
        "third": "c",
        "gazette": "az",
        "beyond the brand": "z",
    }
    facts = [
        make_fact(ONSET, query, 1, clicks=1, page=f"https://news.example/{page}")
        for query, pages in pages_by_query.items()
        for page in pages
    ]
    cms_df = create_df(spark, CMS_ARTICLES, [article("a", "A")])
    brand_terms_df = create_df(spark, BRAND_TERMS, [{"term": "gazette"}])
    assert to_sorted_rows(
        propagate_sections(
            create_df(spark, SEARCH_FACTS, facts), cms_df, brand_terms_df
        )
    ) == [
        ("beyond the brand", None, None),
        ("first", "News", 1),
        ("second", "News", 2),
        ("third", "News", 3),
    ]
