"""Tests for the physical plan properties that determine whether the jobs scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gapscout.operators.skew import lookup_join
from gapscout.plans.detection.queries import trend_onsets
from gapscout.plans.history.queries import best_match_view
from gapscout.plans.ingest.queries import api_pull_audit, articles_load
from gapscout.plans.matching.queries import match_candidates, story_coverage
from gapscout.plans.runs.queries import keyword_gap_run
from gapscout.scratch import (
    run_materialized_stages,
    materialize,
    path_exists,
    get_scratch_root,
    short_lived_scratch,
)


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        query(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_detection_prunes_scan_and_shuffles_series_twice(plan_of):
    plan = plan_of(trend_onsets)
    assert "GreaterThanOrEqual(search_date,2025-03-30)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "search_date:date,query:string,impressions:bigint",
        "search_date:date,impressions:bigint",
    }
    assert (
        len(re.findall(r"hashpartitioning\([^)]*(?:query|_groupingexpression)", plan))
        == 2
    )
    assert len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("query", [match_candidates, keyword_gap_run, story_coverage])
def test_matching_stages_use_only_equi_joins(plan_of, query, monkeypatch):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans = plan_of(query)
    assert plans.count("== Physical Plan ==") > 2 and not re.search(
        "CartesianProduct|NestedLoop|Python", plans
    )


def test_article_filters_are_pushed_down_and_date_is_parsed_once(plan_of):
    plan = plan_of(articles_load)
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*)", plan)
    assert all(
        column in pushed_filters
        for column in ("published_status", "primary_section", "headline")
    )
    assert plan.count("regexp_extract(") == 1


def test_pull_audit_does_not_shuffle_response_bodies(plan_of):
    shuffle_inputs = re.findall(
        r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan_of(api_pull_audit)
    )
    assert shuffle_inputs and not any(
        re.search(r"\b(body|rows)#", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize("query", [best_match_view])
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_skewed_key_is_split_when_aggregate_is_too_large_to_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(0, 100_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1000))
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    aggregated_df = joined_df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.max("id"), F.max("count")
    )
    assert sum(row.n_rows for row in aggregated_df.collect()) == 100_000
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_materialize_writes_to_session_scratch_root(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_scratch_root(spark).removeprefix("file:") in file


def test_short_lived_scratch_deletes_only_files_created_in_its_scope(spark):
    (file_before,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with short_lived_scratch():
        (file_in_scope,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    (file_after,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert [
        path_exists(spark, file) for file in (file_before, file_in_scope, file_after)
    ] == [True, False, True]


def test_materialized_stages_keep_only_input_and_final_result(spark):
    def double_ids(df):
        files.extend(
            [*df.inputFiles(), *(materialized_df := materialize(df)).inputFiles()]
        )
        return materialized_df.withColumn("id", F.col("id") * 2)

    files = []
    assert run_materialized_stages(
        materialize(spark.range(1, 2, numPartitions=1)), [double_ids] * 2
    ).collect() == [(4,)]
    assert [path_exists(spark, file) for file in files] == [True, False, False, False]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
