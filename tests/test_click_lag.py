"""Tests for the article-to-fact stream join: late data, closed articles, batching and failure recovery."""

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gapscout.plans.statements import load_statement
from gapscout.schemas import CMS_ARTICLES, SEARCH_FACTS
from gapscout.sources.inputs import stream_input
from gapscout.streaming.click_lag import (
    CLICK_LAG,
    CLOSED_ARTICLES,
    LATE_ROWS,
    SEEN_ARTICLES,
    maintain_click_lag,
)
from tests.comparing import assert_same_table, to_sorted_rows, run_sql
from tests.faults import stop_after_write
from tests.rows import SETTINGS, article, day, make_fact, moment, write_parquet


@pytest.fixture
def run(spark, warehouse, tmp_path):
    sources = {tmp_path / "articles": CMS_ARTICLES, tmp_path / "facts": SEARCH_FACTS}
    for folder in sources:
        folder.mkdir()

    def write_and_run(articles=(), facts=()):
        for (folder, schema), rows in zip(sources.items(), (articles, facts)):
            if rows:
                write_parquet(
                    folder / f"{len(list(folder.iterdir()))}.parquet", schema, rows
                )
        streams = (
            stream_input(spark, str(folder), schema)
            for folder, schema in sources.items()
        )
        return maintain_click_lag(warehouse, *streams, SETTINGS).read()

    return write_and_run


def make_click_fact(article_id: str, offset: int) -> dict:
    return make_fact(
        day(offset),
        "storm",
        None,
        page=f"https://news.example/{article_id}?a#b",
        clicks=1,
    )


def test_late_rows_are_logged_and_reconciled_and_on_time_rows_skip_closed_partitions(
    run, warehouse, tmp_path
):
    def run_and_get_totals(articles=(), facts=()) -> list[tuple]:
        return to_sorted_rows(run(articles, facts), "article_id", "age_days", "clicks")

    old_article = article("old", "Old", moment(-60, hours=23))
    new_article = article("new", "New", moment())
    click_facts = [
        make_click_fact("old", offset) for offset in (-61, -60, -46, -45)
    ] + [make_click_fact("new", 1), make_click_fact("next", 2)]
    assert run_and_get_totals([old_article, old_article, new_article], click_facts) == [
        ("new", 1, 1),
        ("old", 0, 1),
        ("old", 14, 1),
    ]
    assert to_sorted_rows(warehouse.view(CLOSED_ARTICLES.name)) == [("old", day(-60))]

    state_files = [
        *tmp_path.glob("*/*page_days_layers/**/*.parquet"),
        *tmp_path.glob("*/*lag_articles_layers/**/*.parquet"),
    ]
    closed_files = {
        file: file.read_bytes()
        for file in state_files
        if pq.ParquetFile(file).read()["day"][0].as_py() < day(-30)
    }
    # Corrupt the files so that any read of a closed day's partition fails.
    for file in closed_files:
        file.write_bytes(b"unreadable")
    on_time_totals = run_and_get_totals(
        [new_article, article("next", "Next", moment(2))], [make_click_fact("new", 1)]
    )
    assert len(closed_files) >= 3 and on_time_totals[:2] == [
        ("new", 1, 2),
        ("next", 0, 1),
    ]
    assert warehouse.view(LATE_ROWS.name).isEmpty()
    for file, content in closed_files.items():
        file.write_bytes(content)

    same_url_article = article(
        "namesake",
        "Same address",
        moment(-46),
        canonical_url=old_article["canonical_url"],
    )
    reconciled = set(
        run_and_get_totals(
            [old_article, same_url_article], [make_click_fact("old", -46)]
        )
    ) - set(on_time_totals)
    assert reconciled == {("namesake", 0, 2), ("namesake", 1, 1), ("old", 14, 2)}
    late_rows = to_sorted_rows(warehouse.view(LATE_ROWS.name), "stream", "article_id")
    assert late_rows == [("articles", "namesake"), ("articles", "old"), ("facts", None)]
    assert to_sorted_rows(warehouse.view(CLOSED_ARTICLES.name), "article_id") == [
        ("namesake",),
        ("old",),
    ]


def test_articles_close_only_after_both_streams_advance(run, warehouse):
    assert run(
        [article("a", "Soon"), article("z", "Some day", "9999-12-31T23:00-05:00")]
    ).isEmpty()
    assert to_sorted_rows(
        run(facts=[make_click_fact("a", 14), make_click_fact("a", 17)]), "age_days"
    ) == [(14,)]
    assert warehouse.view(CLOSED_ARTICLES.name).isEmpty()
    run(facts=[make_fact(date(2025, 6, 28), "other", 1)])
    assert to_sorted_rows(warehouse.view(CLOSED_ARTICLES.name), "article_id") == [
        ("a",)
    ]


def test_totals_are_independent_of_arrival_order_and_restarts(
    run, odd_folder, tmp_path
):
    articles, facts = (
        pq.read_table(odd_folder / f"{name}.parquet")
        for name in ("cms_articles", "search_daily")
    )
    is_recent = pc.field("search_date") >= date(2025, 5, 1)
    pq.write_table(facts.filter(is_recent), tmp_path / "facts" / "recent.parquet")
    pq.write_table(articles.slice(0, 100), tmp_path / "articles" / "some.parquet")
    with stop_after_write(SEEN_ARTICLES.layers), pytest.raises(StreamingQueryException):
        run()
    pq.write_table(facts.filter(~is_recent), tmp_path / "facts" / "earlier.parquet")
    pq.write_table(articles.slice(60), tmp_path / "articles" / "overlapping.parquet")
    with stop_after_write(CLICK_LAG.layers, n_writes=2), pytest.raises(
        StreamingQueryException
    ):
        run()
    assert_same_table(
        run(), run_sql(odd_folder, load_statement("stream_article_click_lag"))
    )
