"""End-to-end CLI tests, from input files to warehouse tables."""

import sys
from types import SimpleNamespace

import pytest

from gapscout import schemas
from gapscout.cli import main
from gapscout.jobs.trend_update import TRENDS
from gapscout.sinks.tables import FACTS, GAPS, MATCH_PERIODS, MODEL_ANSWERS
from gapscout.streaming.click_lag import CLICK_LAG
from gapscout.streaming.coverage import ARTICLE_COVERAGE
from gapscout.streaming.outages import PULL_OUTAGES
from tests.comparing import to_sorted_rows
from tests.rows import (
    ONSET,
    TRENDING_IMPRESSIONS,
    answer,
    article,
    body,
    day,
    moment,
    make_response,
    make_daily_facts,
    write_parquet,
)


@pytest.fixture
def command(warehouse):
    return lambda *args: main(
        [
            *map(str, args),
            "--warehouse",
            warehouse.location,
            "--run-time",
            "2025-06-14T06:00",
        ]
    )


@pytest.fixture
def articles(tmp_path):
    write_parquet(
        tmp_path / "articles.parquet",
        schemas.CMS_ARTICLES,
        [article("a", "Otters reach final")],
    )
    return tmp_path / "articles.parquet"


def test_historical_run_seeded_from_csv_files(
    command, warehouse, articles, tmp_path, capsys
):
    (tmp_path / "totals.csv").write_text(
        "q,c,i,r,p\nOtters,17,340,5%,2\nHerons,0,510,0%,9\nThe Post,9,900,1%,1\n"
    )
    (tmp_path / "chart.csv").write_text(
        "\n".join(["Date", *(str(day(offset)) for offset in range(-14, 3))])
    )
    command(
        "seed",
        "--queries",
        tmp_path / "totals.csv",
        "--chart",
        tmp_path / "chart.csv",
        "--brand-term",
        "The Post",
    )
    command("run", "--articles", articles)
    gaps = to_sorted_rows(
        warehouse.read(GAPS), "query", "trend_onset_date", "gap_status"
    )
    assert gaps == [("herons", ONSET, "no_coverage"), ("otters", ONSET, "within_24h")]
    command("show", "best_match")
    assert "Otters reach final" in capsys.readouterr().out
    command("compact")
    assert to_sorted_rows(
        warehouse.read(MATCH_PERIODS), "article_id", "first_run_date"
    ) == [("a", day(4))]
    command("seed", "--clear")
    assert warehouse.read(FACTS).isEmpty()


def test_load_then_backfill_run_with_logged_answers(
    command, warehouse, articles, tmp_path
):
    responses = [
        make_response(
            offset, body("otters", impressions=impressions), search_date=day(offset)
        )
        for offset, impressions in enumerate(TRENDING_IMPRESSIONS, -14)
    ]
    write_parquet(tmp_path / "landed.parquet", schemas.API_RESPONSES, responses)
    write_parquet(
        tmp_path / "answers.parquet",
        schemas.MODEL_ANSWERS,
        [answer(1, "otters", "a", "No.")],
    )
    command("load", "--responses", tmp_path / "landed.parquet")
    assert to_sorted_rows(warehouse.read(FACTS), "search_date") == [(day(1),)]
    input_args = [
        "--responses",
        tmp_path / "landed.parquet",
        "--answers",
        tmp_path / "answers.parquet",
    ]
    command("run", "--articles", articles, "--backfill", *input_args)
    assert to_sorted_rows(warehouse.read(GAPS), "query", "gap_status") == [
        ("otters", "no_coverage")
    ]


def test_fetch_and_run_with_custom_clients(
    spark, command, warehouse, articles, tmp_path, monkeypatch
):
    def fake_api(site: str, request: dict) -> dict:
        return {
            "rows": [
                {
                    "keys": ["otters", site],
                    "impressions": 100 if request["endDate"] >= "2025-06-10" else 20,
                }
            ]
        }

    clients = SimpleNamespace(
        api=fake_api, model=lambda prompts: ["Yes."] * len(prompts)
    )
    monkeypatch.setitem(sys.modules, "made_up_clients", clients)
    (tmp_path / "short.toml").write_text(
        "run_time = 2025-06-14T06:00:00Z\n[load]\nbackfill_dates = 12"
    )
    landing_dir = str(tmp_path / "landing")
    backfill_args = ["--backfill", "--settings", str(tmp_path / "short.toml")]
    main(
        [
            "fetch",
            "--api-client",
            "made_up_clients:api",
            "--site",
            "news.example",
            "--landing",
            landing_dir,
            *backfill_args,
        ]
    )
    command(
        "run",
        "--articles",
        articles,
        "--responses",
        landing_dir,
        "--model-client",
        "made_up_clients:model",
        *backfill_args,
    )
    assert to_sorted_rows(
        warehouse.read(GAPS), "query", "trend_onset_date", "article_id"
    ) == [("otters", ONSET, "a")]
    assert to_sorted_rows(warehouse.read(MODEL_ANSWERS), "article_id", "answer") == [
        ("a", "Yes.")
    ]


def test_coverage_stream_reads_trends_stored_with_custom_thresholds(
    command, warehouse, articles, tmp_path
):
    write_parquet(
        tmp_path / "facts.parquet",
        schemas.SEARCH_FACTS,
        make_daily_facts("otters", [2] * 14 + [10, 10]),
    )
    (tmp_path / "small.toml").write_text("[spike]\nmin_impressions = 10")
    batch_args = ["--arrivals", tmp_path / "facts.parquet", "--batch-id", 0]
    command("update-trends", *batch_args, "--settings", tmp_path / "small.toml")
    assert to_sorted_rows(warehouse.view(TRENDS.name)) == [
        ("otters", ONSET, 2, 10, 5.0)
    ]
    command("stream", "article-coverage", "--source", articles)
    assert to_sorted_rows(
        warehouse.view(ARTICLE_COVERAGE), "query", "first_article_id"
    ) == [("otters", "a")]


def test_click_lag_and_outage_streams(command, warehouse, articles, tmp_path):
    facts = make_daily_facts(
        "otters", [7], first_offset=2, page="https://news.example/a"
    )
    write_parquet(tmp_path / "facts.parquet", schemas.SEARCH_FACTS, facts)
    command(
        "stream",
        "click-lag",
        "--source",
        tmp_path / "facts.parquet",
        "--articles",
        articles,
    )
    assert to_sorted_rows(warehouse.view(CLICK_LAG.name)) == [("a", 2, 1, 0, 7)]
    write_parquet(
        tmp_path / "landed.parquet",
        schemas.API_RESPONSES,
        [make_response(1, None, pulled_at=moment())],
    )
    command("stream", "pull-outages", "--source", tmp_path / "landed.parquet")
    assert to_sorted_rows(warehouse.view(PULL_OUTAGES), "site_url", "resumed_at") == [
        ("https://news.example/", None)
    ]


def test_builtin_query_uses_snapshot_run_time(spark, tmp_path):
    write_parquet(
        tmp_path / "search_daily.parquet",
        schemas.SEARCH_FACTS,
        make_daily_facts("otters", TRENDING_IMPRESSIONS, -400),
    )
    (tmp_path / "settings.toml").write_text(f"run_time = {day(-380)}T12:00:00Z")
    main(
        [
            "query",
            "trend_onsets",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("otters", day(-386), 2, 100, 5.0)
    ]


def test_rejects_snapshot_without_run_time(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("GAPSCOUT_SETTINGS")
    with pytest.raises(ValueError, match="needs a settings.toml"):
        main(["query", "trend_onsets", "--tables", str(tmp_path)])
    (tmp_path / "settings.toml").write_text("open_gap_days = 7")
    with pytest.raises(ValueError, match="must state its run_time"):
        main(["query", "trend_onsets", "--tables", str(tmp_path)])


def test_seed_requires_queries_and_chart_files(command, capsys):
    with pytest.raises(SystemExit):
        command("seed", "--queries", "totals.csv")
    assert "--chart" in capsys.readouterr().err
