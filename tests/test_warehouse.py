"""Tests for warehouse tables and their views."""

import os
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from gapscout.jobs.publish import publish_results
from gapscout.schemas import GAP_ROWS, SEARCH_FACTS
from gapscout.sinks import views
from gapscout.sinks.tables import FACTS, GAPS
from gapscout.sinks.warehouse import Table, Warehouse
from tests.comparing import assert_same_table, to_sorted_rows
from tests.faults import InjectedFailure
from tests.rows import SETTINGS, day, make_fact, create_df, moment, result


@pytest.fixture
def facts(spark, warehouse):
    table = warehouse.table(FACTS)
    table.replace_all(
        create_df(
            spark,
            SEARCH_FACTS,
            [make_fact(day(offset), "old", 1) for offset in range(3)],
        )
    )
    return table


def stored(table) -> list[tuple]:
    return to_sorted_rows(table.read(), "search_date", "query")


def test_replaces_only_partitions_that_have_new_rows_or_are_listed(spark, facts):
    facts.replace_partitions(create_df(spark, SEARCH_FACTS, []))
    facts.replace_partitions(
        create_df(spark, SEARCH_FACTS, [make_fact(day(0), "new", 1)]), [day(0), day(1)]
    )
    assert stored(facts) == [(day(0), "new"), (day(2), "old")]


def test_replace_all_and_clear(spark, facts):
    facts.replace_all(create_df(spark, SEARCH_FACTS, [make_fact(day(5), "new", 1)]))
    assert stored(facts) == [(day(5), "new")]
    facts.clear()
    assert (stored(facts), facts.read().columns) == ([], SEARCH_FACTS.names)


def test_null_in_required_column_fails_write_and_leaves_table_unchanged(spark, facts):
    rows_before = stored(facts)
    with pytest.raises(PySparkException, match="search_daily.query must not be null"):
        facts.replace_partitions(
            create_df(
                spark,
                SEARCH_FACTS,
                [make_fact(day(0), "new", 1), make_fact(day(1), None, 1)],
            )
        )
    assert stored(facts) == rows_before


def test_table_missing_from_catalog_is_recovered_from_its_location(
    spark, warehouse, facts
):
    reopened = Warehouse(
        spark, warehouse.location, database=f"{warehouse.database}_reopened"
    )
    assert to_sorted_rows(reopened.read(FACTS), "search_date", "query") == stored(facts)


def test_location_supports_relative_paths_and_special_characters(spark, tmp_path):
    folder = tmp_path / "desk's tables"
    table = Warehouse(spark, os.path.relpath(folder)).table(FACTS)
    table.replace_partitions(
        create_df(spark, SEARCH_FACTS, [make_fact(day(0), "new", 1)])
    )
    assert stored(table) == [(day(0), "new")]
    assert (folder / FACTS.name / f"search_date={day(0)}").is_dir()


def test_reading_missing_table_warns_without_creating_database(
    spark, warehouse, caplog
):
    assert warehouse.read(FACTS).count() == 0
    assert "does not exist" in caplog.text
    assert not spark.catalog.databaseExists(warehouse.database)


def test_best_match_view_reflects_later_writes(spark, warehouse):
    results_table = warehouse.table(GAPS)
    views.replace_best_match_view(warehouse, results_table.name)
    tied_matches = [
        result("storm", moment(5), "a", gap_hours=2.0),
        result("storm", moment(5), "b", gap_hours=-3.0),
    ]
    results_table.replace_partitions(
        create_df(spark, GAP_ROWS, [*tied_matches, result("derby", moment(5))])
    )
    assert to_sorted_rows(warehouse.view(views.BEST_MATCH), "query", "article_id") == [
        ("storm", "b")
    ]
    results_table.replace_partitions(
        create_df(spark, GAP_ROWS, [result("storm", moment(6), "c", match_score=0.6)])
    )
    assert to_sorted_rows(warehouse.view(views.BEST_MATCH), "query", "article_id") == [
        ("storm", "c")
    ]


def test_not_covered_view_uses_current_time_when_queried(spark, warehouse):
    results_table = warehouse.table(GAPS)
    views.replace_not_covered_view(
        warehouse, results_table.name, replace(SETTINGS, pin_views=False)
    )
    now = datetime.now(UTC)
    trends = [
        ("stale", 16, 900),
        ("older", 12, 900),
        ("small", 2, 60),
        ("large", 2, 70),
    ]
    rows = [
        result(
            query,
            now,
            trend_onset_date=now.date() - timedelta(days=age_days),
            peak_impressions=peak,
        )
        for query, age_days, peak in trends
    ]
    results_table.replace_partitions(create_df(spark, GAP_ROWS, rows))
    view_rows = warehouse.view(views.NOT_COVERED).collect()
    assert [row.query for row in view_rows] == ["large", "small", "older"]
    assert view_rows[0].hours_since_onset - (48 + now.hour) in (0, 1)


@pytest.mark.parametrize("storage_format", ["orc", "json"])
def test_fresh_catalog_reads_views_of_published_warehouse(
    spark, tmp_path, storage_format
):
    results_df = create_df(
        spark,
        GAP_ROWS,
        [result("storm", moment(5, microseconds=7), "a", headline="")] * 2,
    )
    target = Warehouse(spark, str(tmp_path), storage_format=storage_format)
    for _ in range(2):
        publish_results(target, results_df, SETTINGS)
    assert list(tmp_path.rglob(f"*.{storage_format}"))
    reopened = Warehouse(spark, str(tmp_path), database=f"{target.database}_reopened")
    assert_same_table(views.open_results_table(reopened, SETTINGS).read(), results_df)
    reopened.table(GAPS).append(
        create_df(
            spark, GAP_ROWS, [result("derby", moment(20), trend_onset_date=day(19))]
        )
    )
    assert to_sorted_rows(reopened.view(views.BEST_MATCH), "query") == [("storm",)]
    assert to_sorted_rows(reopened.view(views.NOT_COVERED), "query") == [("derby",)]


def test_interrupted_replace_all_does_not_leave_table_empty(spark, facts):
    with patch.object(
        Table, "drop_partitions", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        facts.replace_all(create_df(spark, SEARCH_FACTS, [make_fact(day(2), "new", 1)]))
    assert stored(facts) == [(day(0), "old"), (day(1), "old"), (day(2), "new")]
