"""Tests for the drill-down rollup, a hierarchy of ranked nodes."""

import pytest
from pyspark.sql import functions as F

from gapscout.operators import ranking
from gapscout.operators.subtotals import build_drill_down
from gapscout.scratch import materialize
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows

VISITS_SCHEMA = "site string, desk string, clicks long"


def test_null_dimension_value_gets_its_own_node(spark):
    visits = [
        ("a", "x", 2),
        ("a", "x", 2),
        ("a", None, 4),
        ("a", "y", 8),
        (None, "x", 4),
        ("b", "x", None),
    ]
    assert to_sorted_rows(
        build_drill_down(
            create_literal_df(spark, visits, VISITS_SCHEMA),
            ["site", "desk"],
            ["clicks"],
            "clicks",
        )
    ) == [
        (0, None, None, 6, 20, 1, None, None),
        (1, None, None, 1, 4, 2, 0.2, 1.0),
        (1, "a", None, 4, 16, 1, 0.8, 0.8),
        (1, "b", None, 1, 0, 3, 0.0, 1.0),
        (2, None, "x", 1, 4, 1, 1.0, 1.0),
        (2, "a", None, 1, 4, 2, 0.25, 0.75),
        (2, "a", "x", 2, 4, 3, 0.25, 1.0),
        (2, "a", "y", 1, 8, 1, 0.5, 0.5),
        (2, "b", "x", 1, 0, 1, None, None),
    ]


def test_sibling_ranking_is_distributed_across_partitions(spark, monkeypatch):
    session, materialized_dfs = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    leaves_df = build_drill_down(session.range(40_000), ["id"]).filter("depth = 1")
    is_correct = F.expr("rank = id + 1 AND running_share = rank / 40000")
    assert leaves_df.agg(F.count("*"), F.bool_and(is_correct)).first() == (40_000, True)
    assert (
        max(size for _, size in materialized_dfs[0].groupBy("slice").count().collect())
        < 10_000
    )


def test_empty_input_and_unknown_measure(spark):
    assert (
        build_drill_down(
            empty_df := create_literal_df(spark, [], VISITS_SCHEMA), ["site"]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="ranked by"):
        build_drill_down(empty_df, ["site"], by="clicks")
