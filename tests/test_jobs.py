"""Tests for the warehouse output of the batch jobs, including reruns and recovery from failures."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gapscout import LoadRule, SeedRule, schemas
from gapscout.jobs.api_fetch import fetch_responses
from gapscout.jobs.api_load import LoadReport, load_responses
from gapscout.jobs.catch_up import catch_up
from gapscout.jobs.daily_gaps import run_daily_gaps
from gapscout.jobs.export_seed import clear_facts, seed_from_export
from gapscout.jobs.flows import load_and_run
from gapscout.jobs.trend_update import TRENDS, update_trends
from gapscout.operators.trends import detect_trends
from gapscout.operators.verdicts import build_log_backed_classifier
from gapscout.scratch import get_scratch_root
from gapscout.sinks import views
from gapscout.sinks.tables import FACTS, FALLBACK_TRENDS, GAPS, UNREADABLE_RESPONSES
from tests.comparing import assert_same_table, to_sorted_rows
from tests.faults import InjectedFailure, stop_after_write
from tests.rows import (
    ONSET,
    SETTINGS,
    TRENDING_IMPRESSIONS,
    answer,
    article,
    body,
    day,
    make_fact,
    create_df,
    make_lines,
    moment,
    make_response,
    result,
    make_daily_facts,
)

LOAD_DATE = date(2025, 6, 28)


@pytest.fixture
def store(spark, warehouse):
    return lambda spec, rows: warehouse.table(spec).replace_all(
        create_df(spark, spec.schema, rows)
    )


def test_daily_job_overwrites_only_its_run_date_and_is_idempotent(
    spark, warehouse, store, caplog
):
    store(
        FACTS,
        make_daily_facts("otters", TRENDING_IMPRESSIONS)
        + make_daily_facts("herons", [20] * 24 + [100, 100]),
    )
    store(
        GAPS,
        [
            result("yesterday", moment(21, seconds=-1)),
            result("this morning", moment(21)),
        ],
    )
    cms_df = create_df(
        spark,
        schemas.CMS_ARTICLES,
        [article("a", "Otters win"), article("b", "Herons", "soon")],
    )
    empty_log_classifier = build_log_backed_classifier(
        create_df(spark, schemas.MODEL_ANSWERS, [])
    )
    scratch_before = set(
        (scratch_dir := Path(get_scratch_root(spark).removeprefix("file:"))).iterdir()
    )
    for _ in range(2):
        report = run_daily_gaps(warehouse, cms_df, SETTINGS, empty_log_classifier)
        stored_rows = to_sorted_rows(warehouse.read(GAPS), "query", "article_id")
        assert stored_rows == [("herons", None), ("otters", "a"), ("yesterday", None)]
    assert report.rows_per_status == {"within_24h": 1, "no_coverage": 1}
    assert report.counters == (42, 1, 2, 2, 1, 1, 1)
    assert report.n_unreadable_dates == 1
    assert "fell back to keyword matching, most recently 'otters'" in caplog.text
    assert to_sorted_rows(warehouse.read(FALLBACK_TRENDS)) == [
        ("otters", ONSET, SETTINGS.run_date)
    ]
    assert set(scratch_dir.glob("gapscout-rows-*")) <= scratch_before
    assert to_sorted_rows(warehouse.view(views.BEST_MATCH), "query") == [("otters",)]
    assert to_sorted_rows(warehouse.view(views.NOT_COVERED), "query") == [("herons",)]


def test_daily_job_clears_its_run_date_when_fact_table_is_missing(
    spark, warehouse, store
):
    store(GAPS, [result("yesterday", moment(20)), result("this morning", moment(21))])
    report = run_daily_gaps(
        warehouse, create_df(spark, schemas.CMS_ARTICLES, []), SETTINGS
    )
    assert to_sorted_rows(warehouse.read(GAPS), "query") == [("yesterday",)]
    assert set(report.counters) == {0}


def test_load_uses_latest_valid_pull_and_reports_skipped_pulls(spark, warehouse, store):
    store(FACTS, [make_fact(LOAD_DATE, "stored", 1), make_fact(day(0), "stored", 1)])
    responses = [
        make_response(1, body("first"), pulled_at=moment(21, hours=1)),
        make_response(
            2, body("second", "second"), pulled_at=moment(21, hours=2), row_limit=5
        ),
        make_response(3, body("cut", "short"), pulled_at=moment(21, hours=3)),
        make_response(4, "<html>", pulled_at=moment(21, hours=4)),
        make_response(5, body("other date"), search_date=day(0)),
    ]
    reports = []
    for _ in range(2):
        reports.append(
            load_responses(
                warehouse, create_df(spark, schemas.API_RESPONSES, responses), SETTINGS
            )
        )
        loaded_row = (LOAD_DATE, "second", datetime(2025, 7, 1, 12))
        stored_rows = to_sorted_rows(
            warehouse.read(FACTS), "search_date", "query", "ingested_at"
        )
        assert stored_rows == [(day(0), "stored", None), loaded_row, loaded_row]
        assert to_sorted_rows(warehouse.read(UNREADABLE_RESPONSES), "response_id") == [
            (4,)
        ]
    skipped_pulls = {(LOAD_DATE, "incomplete"): 1, (LOAD_DATE, "unreadable"): 1}
    assert reports == [
        LoadReport([], {LOAD_DATE: 2}, skipped_pulls),
        LoadReport(already_loaded=[LOAD_DATE]),
    ]


def test_completed_date_is_reloaded_after_new_responses_or_clearing_facts(
    spark, warehouse
):
    def load(*responses: dict) -> list[tuple]:
        load_responses(
            warehouse,
            create_df(spark, schemas.API_RESPONSES, list(responses)),
            SETTINGS,
        )
        return to_sorted_rows(warehouse.read(FACTS), "query")

    first = make_response(1, body("first"))
    second = make_response(2, body("second"), pulled_at=moment(22))
    assert load(first) == [("first",)]
    assert load(first, second) == [("second",)]
    clear_facts(warehouse)
    assert load(first, second) == [("second",)]
    assert load(first, make_response(3, body("corrected"), pulled_at=moment(23))) == [
        ("corrected",)
    ]


@pytest.mark.parametrize("interlude", ["finished", "stopped", "by another run"])
def test_rerun_reverts_pull_removed_from_input(spark, warehouse, interlude):
    def load(*responses: dict, settings=SETTINGS) -> None:
        load_responses(
            warehouse,
            create_df(spark, schemas.API_RESPONSES, list(responses)),
            settings,
        )

    first = make_response(1, body("first"))
    withdrawn = make_response(2, body("withdrawn"), pulled_at=moment(22))
    load(first)
    if interlude == "stopped":
        with stop_after_write(FACTS), pytest.raises(InjectedFailure):
            load(first, withdrawn)
    else:
        hours = 12 if interlude == "finished" else 13
        load(
            first,
            withdrawn,
            settings=replace(SETTINGS, run_time=moment(21, hours=hours)),
        )
    assert to_sorted_rows(warehouse.read(FACTS), "query") == [("withdrawn",)]
    load(first)
    assert to_sorted_rows(warehouse.read(FACTS), "query") == [("first",)]


def test_paginated_fetch_loads_all_rows_and_failed_request_skips_only_its_date(
    spark, warehouse, tmp_path
):
    def fake_api(site: str, request: dict) -> dict:
        if (site, request["startDate"], request["startRow"]) == (
            "large",
            "2025-06-27",
            2,
        ):
            raise TimeoutError
        rows = [
            {"keys": [f"search {i}", site]}
            for i in range({"large": 4, "small": 1, "new": 0}[site])
        ]
        page = rows[request["startRow"] :][: request["rowLimit"]]
        return {"rows": page} if page else {}

    settings = replace(SETTINGS, load=LoadRule(backfill_dates=3, rows_per_request=2))
    landing_path = str(tmp_path / "landed")
    fetch_responses(
        spark,
        fake_api,
        ["large", "small", "new"],
        landing_path,
        moment(21),
        settings,
        backfill=True,
    )
    report = load_responses(
        warehouse, spark.read.parquet(landing_path), settings, backfill=True
    )
    assert report.rows_per_date == {date(2025, 6, 26): 5, LOAD_DATE: 5}
    assert report.skipped_pulls == {(date(2025, 6, 27), "unreadable"): 1}
    assert warehouse.read(FACTS).distinct().count() == 10


def test_empty_pull_preserves_existing_facts(spark, warehouse, store):
    store(FACTS, [make_fact(LOAD_DATE, "stored", 1)])
    load_responses(
        warehouse,
        create_df(spark, schemas.API_RESPONSES, [make_response(1, body())]),
        SETTINGS,
    )
    assert to_sorted_rows(warehouse.read(FACTS), "query") == [("stored",)]


def test_interrupted_backfill_keeps_committed_dates_and_resumes_on_restart(
    spark, warehouse, store
):
    dates = [date(2025, 3, 30), date(2025, 3, 31), LOAD_DATE]
    store(FACTS, [make_fact(search_date, "stored", 1) for search_date in dates])
    responses = [
        make_response(i, body("loaded"), search_date=search_date)
        for i, search_date in enumerate(dates)
    ]
    settings = replace(SETTINGS, load=LoadRule(dates_per_commit=1))

    def run_backfill() -> LoadReport:
        return load_responses(
            warehouse,
            create_df(spark, schemas.API_RESPONSES, responses),
            settings,
            backfill=True,
        )

    def read_queries_by_date() -> list[str]:
        return [
            query
            for _, query in to_sorted_rows(
                warehouse.read(FACTS), "search_date", "query"
            )
        ]

    with stop_after_write(FACTS), pytest.raises(InjectedFailure):
        run_backfill()
    assert read_queries_by_date() == ["stored", "loaded", "stored"]
    with stop_after_write(FACTS, n_writes=2), pytest.raises(InjectedFailure):
        run_backfill()
    assert run_backfill() == LoadReport(
        already_loaded=[dates[1]], rows_per_date={LOAD_DATE: 1}
    )
    assert read_queries_by_date() == ["stored", "loaded", "loaded"]


@pytest.fixture
def seed(spark, warehouse):
    def run_seed(totals: list[str], dates: list[date], settings=SETTINGS):
        chart_lines = make_lines("Date", *map(str, dates))
        export_dfs = (
            create_df(spark, schemas.EXPORT_LINES, rows)
            for rows in (make_lines("q,c,i,r,p", *totals), chart_lines)
        )
        return seed_from_export(
            warehouse,
            *export_dfs,
            create_df(spark, schemas.BRAND_TERMS, [{"term": "gazette"}]),
            settings,
        )

    return run_seed


def test_seed_distributes_totals_and_boosts_top_query_on_last_dates(
    warehouse, store, seed, caplog
):
    store(FACTS, [make_fact(day(-9), "stored", 1)])
    totals = [
        "gazette,9,900,,1",
        "first,6,10,,1",
        "tied,2,10,,1",
        "First,0,0,,1",
        "broken",
    ]
    report = seed(
        totals,
        [day(3), day(0), day(1), day(3)],
        replace(SETTINGS, seed=SeedRule(boosted_queries=1)),
    )
    baseline_rows = [("first", 0, 1), ("first", 2, 2), ("tied", 0, 2)]
    boosted_rows = [("first", 0, 5), ("first", 10, 10), ("tied", 0, 2)]
    expected = [
        (day(offset), *row)
        for offset in (0, 1, 3, 3)
        for row in (boosted_rows if offset else baseline_rows)
    ]
    assert to_sorted_rows(
        warehouse.read(FACTS), "search_date", "query", "clicks", "impressions"
    ) == sorted(expected)
    assert (report.first_boosted_date, report.n_rows) == (day(1), 12)
    assert "1 malformed export lines" in caplog.text


def test_seed_rejects_too_few_dates_without_modifying_table(warehouse, store, seed):
    store(FACTS, [make_fact(day(0), "stored", 1)])
    with pytest.raises(ValueError, match="spans 2 dates"):
        seed(["storm,1,1,,1"], [day(0), day(1)])
    assert to_sorted_rows(warehouse.read(FACTS), "query") == [("stored",)]


def test_late_arriving_date_updates_trends_of_queries_without_new_facts(
    spark, warehouse
):
    def apply_batch(batch_id: int, rows: list[dict]) -> list[tuple]:
        changes_df = update_trends(
            warehouse, create_df(spark, schemas.SEARCH_FACTS, rows), batch_id, SETTINGS
        )
        return to_sorted_rows(changes_df, "query", "spike_ratio", "change_kind")

    impressions_with_missing_day = [20] * 13 + [None, 100, 100]
    first_batch = make_daily_facts(
        "storm", impressions_with_missing_day
    ) + make_daily_facts("derby", impressions_with_missing_day)
    late_batch = [make_fact(day(-1), "derby", 900)]
    assert apply_batch(0, first_batch) == [
        ("derby", 5.0, "inserted"),
        ("storm", 5.0, "inserted"),
    ]
    for _ in range(2):
        assert apply_batch(1, late_batch) == [
            ("derby", 5.0, "deleted"),
            ("storm", 5.38, "updated"),
        ]
    with pytest.raises(ValueError, match="batch 1 has been applied"):
        apply_batch(0, first_batch)
    assert to_sorted_rows(warehouse.view(TRENDS.name)) == [
        ("storm", ONSET, 2, 100, 5.38)
    ]


def test_stored_trends_update_as_lookback_window_advances(spark, warehouse):
    rows = make_daily_facts("old", TRENDING_IMPRESSIONS + [20] * 12) + make_daily_facts(
        "new", [5] * 14 + [20] * 7 + [100, 100]
    )
    facts_df = create_df(spark, schemas.SEARCH_FACTS, rows)
    empty_df = create_df(spark, schemas.SEARCH_FACTS, [])
    later_settings = replace(SETTINGS, run_time=moment() + timedelta(days=93))
    update_trends(warehouse, facts_df, 0, SETTINGS)
    changes_df = update_trends(warehouse, empty_df, 1, later_settings)
    assert to_sorted_rows(changes_df, "query", "change_kind") == [
        ("new", "updated"),
        ("old", "deleted"),
    ]
    assert_same_table(
        warehouse.view(TRENDS.name), detect_trends(facts_df, later_settings)
    )


def test_single_late_row_writes_one_aggregate_and_one_trend_without_rewriting_files(
    spark, warehouse, tmp_path
):
    rows = [
        row
        for i in range(200)
        for row in make_daily_facts(
            f"search {i}", [20] * (i % 2 * 7) + TRENDING_IMPRESSIONS
        )
    ]
    update_trends(warehouse, create_df(spark, schemas.SEARCH_FACTS, rows), 0, SETTINGS)
    files_before = set(tmp_path.glob("warehouse/*_layers/**/*.parquet"))
    changes_df = update_trends(
        warehouse,
        create_df(spark, schemas.SEARCH_FACTS, [make_fact(ONSET, "search 0", 20)]),
        1,
        SETTINGS,
    )
    assert to_sorted_rows(changes_df.groupBy("change_kind").count()) == [
        ("unchanged", 199),
        ("updated", 1),
    ]
    changed_files = files_before ^ set(tmp_path.glob("warehouse/*_layers/**/*.parquet"))
    assert [pq.read_metadata(file).num_rows for file in changed_files] == [1, 1]


def test_pipeline_recovers_from_failures_within_and_between_stages(
    spark, warehouse, store
):
    store(GAPS, [result("yesterday", moment(20)), result("this morning", moment(21))])
    daily_impressions = enumerate(TRENDING_IMPRESSIONS, -14)
    responses = [
        make_response(n, body("otters", impressions=impressions), search_date=day(n))
        for n, impressions in daily_impressions
    ]
    cms_df = create_df(spark, schemas.CMS_ARTICLES, [article("a", "Otters win")])

    def run_pipeline(classifier=None) -> None:
        load_and_run(
            warehouse,
            create_df(spark, schemas.API_RESPONSES, responses),
            cms_df,
            SETTINGS,
            classifier,
            backfill=True,
        )

    def failing_classifier(prompts):
        raise InjectedFailure

    with stop_after_write(FACTS), pytest.raises(InjectedFailure):
        run_pipeline()
    with pytest.raises(InjectedFailure):
        run_pipeline(failing_classifier)
    assert to_sorted_rows(warehouse.read(GAPS), "query") == [
        ("this morning",),
        ("yesterday",),
    ]
    with stop_after_write(GAPS), pytest.raises(InjectedFailure):
        run_pipeline()
    run_pipeline()
    assert to_sorted_rows(warehouse.read(GAPS), "query", "article_id") == [
        ("otters", "a"),
        ("yesterday", None),
    ]
    assert warehouse.read(FACTS).count() == len(TRENDING_IMPRESSIONS)


def test_catch_up_backfills_missed_days_from_point_in_time_inputs(
    spark, warehouse, store
):
    store(GAPS, [result("stored", moment(5))])
    # The second spike day is loaded on day 4, the article is published on day 5 and the model rejects it on day 7.
    input_dfs = (
        create_df(
            spark,
            schemas.SEARCH_FACTS,
            make_daily_facts("otters", TRENDING_IMPRESSIONS),
        ),
        create_df(spark, schemas.CMS_ARTICLES, [article("a", "Otters win", moment(5))]),
        create_df(
            spark,
            schemas.MODEL_ANSWERS,
            [answer(1, "otters", "a", "No", answered_at=moment(7, hours=12))],
        ),
    )
    with stop_after_write(GAPS), pytest.raises(InjectedFailure):
        catch_up(warehouse, day(4), day(7), *input_dfs, SETTINGS)
    assert catch_up(warehouse, day(3), day(7), *input_dfs, SETTINGS) == {
        day(3): 0,
        day(6): 1,
        day(7): 1,
    }
    assert to_sorted_rows(
        warehouse.read(GAPS), "calculated_at", "query", "article_id"
    ) == [
        (datetime(2025, 6, 14, 12), "otters", None),
        (datetime(2025, 6, 15), "stored", None),
        (datetime(2025, 6, 16, 12), "otters", "a"),
        (datetime(2025, 6, 17, 12), "otters", None),
    ]
