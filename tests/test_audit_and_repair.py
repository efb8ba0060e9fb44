"""Tests for auditing published results and repairing the history. All data quality issues are synthetic."""

import math
from collections import Counter
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from gapscout.cli import main
from gapscout.jobs.audit import audit_copy
from gapscout.jobs.publish import publish_results
from gapscout.jobs.repair import RESULT_KEY, RepairReport, repair_history
from gapscout.operators.differences import count_differences
from gapscout.plans.snapshot import Snapshot
from gapscout.schemas import CMS_ARTICLES, GAP_ROWS
from gapscout.sinks import views
from gapscout.sinks.tables import DROPPED_MATCHES, GAPS
from gapscout.sinks.warehouse import Table, Warehouse
from gapscout.sources.literals import create_literal_df
from tests.comparing import assert_same_table, to_sorted_rows
from tests.faults import InjectedFailure
from tests.metrics import count_output_rows
from tests.rows import SETTINGS, article, day, create_df, moment, result, write_parquet

ROW_SCHEMA = "one string, other string, number double"


@pytest.mark.parametrize("n_buckets", [None, 1, 4_096])
def test_count_differences_matches_multiset_difference(spark, n_buckets):
    rng, texts = Random(0), ["a", "A", "a ", "", None]
    left = [
        (*rng.choices(texts, k=2), rng.choice([0.1, 0.1 + 1e-16, math.nan, None]))
        for _ in range(300)
    ]
    right = rng.sample(left, 280) + left[:5] + [("new", None, None)]
    counts = [Counter(map(str, side)) for side in (left, right)]
    expected = {
        row: (counts[0][row], counts[1][row])
        for row in (counts[0] - counts[1]) + (counts[1] - counts[0])
    }
    reordered_df = create_literal_df(spark, right, ROW_SCHEMA).select(
        "number", "other", "one"
    )
    actual = count_differences(
        create_literal_df(spark, left, ROW_SCHEMA), reordered_df, n_buckets=n_buckets
    ).collect()
    assert (
        len(actual) == len(expected)
        and {str(row[:3]): row[3:] for row in actual} == expected
    )


def test_detects_value_shifted_to_adjacent_column(spark):
    left_df, right_df = (
        create_literal_df(spark, [row], ROW_SCHEMA)
        for row in [("a", None, None), (None, "a", None)]
    )
    assert count_differences(left_df, right_df, n_buckets=1).count() == 2


def test_detects_missing_duplicate_by_comparing_few_rows(spark):
    def make_df(n_rows: int):
        return spark.range(n_rows).select(
            (F.col("id") % 100_000).cast("string").alias("text")
        )

    diff_df = count_differences(make_df(200_000), make_df(199_999))
    assert diff_df.collect() == [("99999", 2, 1)]
    assert count_output_rows(diff_df, "BroadcastHashJoin") < 1_000


def test_rejects_mismatched_column_types(spark):
    with pytest.raises(ValueError, match="'id', 'int'"):
        count_differences(spark.range(1), spark.range(1).selectExpr("int(id) AS id"))


def test_audit_classifies_findings_and_counts_rows(spark, caplog):
    unchanged, missing, extra, duplicated = (
        result(query, moment(5)) for query in ("kept", "lost", "added", "thinned")
    )
    source_df = create_df(
        spark, GAP_ROWS, [unchanged, unchanged, missing, missing, *[duplicated] * 3]
    )
    report = audit_copy(
        source_df,
        create_df(
            spark, GAP_ROWS, [duplicated, unchanged, extra, unchanged, duplicated]
        ),
    )
    assert to_sorted_rows(
        report.findings, "query", "n_source", "n_published", "finding"
    ) == [
        ("added", 0, 1, "extra"),
        ("lost", 2, 0, "missing"),
        ("thinned", 3, 2, "copies_differ"),
    ]
    assert (report.n_lost_rows, report.n_surplus_rows) == (
        3,
        1,
    ) and "lost 3 rows and gained 1" in caplog.text
    assert audit_copy(source_df.limit(0), source_df.limit(0)).is_faithful


def test_audit_command_passes_across_formats_and_fails_on_missing_duplicate(
    spark, tmp_path
):
    rows = [
        result(
            "storm", moment(5, microseconds=7), "a", headline="", match_score=math.nan
        )
    ] * 2
    write_parquet(tmp_path / "source.parquet", GAP_ROWS, rows)
    target = Warehouse(spark, str(tmp_path / "copy"), storage_format="json")
    command = ["audit", "--source", str(tmp_path / "source.parquet"), "--published"]
    publish_results(target, create_df(spark, GAP_ROWS, rows), SETTINGS)
    main([*command, f"json:{tmp_path / 'copy' / GAPS.name}"])
    publish_results(target, create_df(spark, GAP_ROWS, rows[:1]), SETTINGS)
    with pytest.raises(SystemExit, match="1 rows are lost and 0 are surplus"):
        main(
            [
                *command,
                f"table:{target.qualified(GAPS.name)}",
                "--output",
                str(tmp_path / "findings"),
            ]
        )
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "findings")), "finding"
    ) == [("copies_differ",)]


def test_repair_refreshes_matches_from_cms_and_quarantines_invalid_ones(
    spark, warehouse
):
    articles = [
        article("redated", "New headline", moment(1, minutes=2), author_bylines=None),
        article("old", "Archive", moment(-300)),
        article("withdrawn", "Gone", published_status="UNPUBLISHED"),
        article("moved", "Later", moment(14, microseconds=1)),
    ]
    history = [
        *[
            result(
                "storm", moment(20), "redated", author_bylines="Ana", match_score=0.25
            )
        ]
        * 2,
        result("storm", moment(20), "withdrawn"),
        result("storm", moment(20)),
        result("fair", moment(-290), "old", trend_onset_date=day(-300)),
        result("derby", moment(20), "moved"),
        result("derby", moment(20), "deleted"),
        result("relay", moment(20), gap_status="late", trend_onset_date=day(19)),
    ]
    report = repair_history(
        warehouse,
        create_df(spark, GAP_ROWS, history),
        create_df(spark, CMS_ARTICLES, articles * 2),
        SETTINGS,
    )
    columns = [
        "query",
        "headline",
        "author_bylines",
        "publish_date",
        "gap_hours",
        "match_score",
        "gap_status",
    ]
    assert to_sorted_rows(warehouse.read(GAPS), *columns) == [
        ("derby", None, None, None, None, 0.0, "no_coverage"),
        ("fair", "Archive", "Staff", datetime(2024, 8, 14), 0.0, 0.5, "within_24h"),
        ("relay", None, None, None, None, 0.0, "no_coverage"),
        *[
            (
                "storm",
                "New headline",
                None,
                datetime(2025, 6, 11, 0, 2),
                24.0,
                0.25,
                "within_3_days",
            )
        ]
        * 2,
    ]
    reasons = {
        "no_article_id": None,
        "not_in_cms": "deleted",
        "not_published": "withdrawn",
        "outside_window": "moved",
    }
    assert to_sorted_rows(
        warehouse.read(DROPPED_MATCHES), "reason", "article_id"
    ) == list(reasons.items())
    assert report == RepairReport(3, dict.fromkeys(reasons, 1))
    assert to_sorted_rows(warehouse.view(views.BEST_MATCH), "article_id") == [
        ("old",),
        ("redated",),
    ]
    assert to_sorted_rows(warehouse.view(views.NOT_COVERED), "query") == [("relay",)]


def test_repair_recovers_from_failure_preserves_results_and_is_idempotent(
    spark, warehouse, odd_folder, tmp_path, monkeypatch
):
    def inject_failure(*_) -> None:
        raise InjectedFailure

    snapshot = Snapshot(spark, str(odd_folder))
    second_warehouse = Warehouse(spark, str(tmp_path / "second"))
    history_df = snapshot.read("gap_history")
    articles_df = snapshot.read("cms_articles")
    with monkeypatch.context() as patched, pytest.raises(InjectedFailure):
        patched.setattr(Table, "drop_partitions", inject_failure)
        repair_history(warehouse, history_df, articles_df, SETTINGS)
    report = repair_history(warehouse, history_df, articles_df, SETTINGS)
    repaired_df = warehouse.read(GAPS)
    assert_same_table(
        repaired_df.select(*RESULT_KEY).distinct(),
        history_df.select(*RESULT_KEY).distinct(),
    )
    n_matches = history_df.filter("gap_status <> 'no_coverage'").count()
    assert (
        report.n_kept_matches
        and report.n_kept_matches + warehouse.read(DROPPED_MATCHES).count() == n_matches
    )

    command = [
        "repair",
        "--results",
        f"{warehouse.location}/{GAPS.name}",
        "--articles",
        snapshot.path("cms_articles"),
    ]
    main([*command, "--warehouse", second_warehouse.location])
    assert_same_table(second_warehouse.read(GAPS), repaired_df)
    with pytest.raises(ValueError, match="another warehouse"):
        main([*command, "--warehouse", warehouse.location])
