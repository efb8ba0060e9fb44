"""Tests for the as-of join and the point-in-time lookup of verdicts for stored matches."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gapscout import schemas
from gapscout.operators import ranking
from gapscout.operators.as_of import as_of_join
from gapscout.reports.history import get_match_verdicts
from gapscout.scratch import materialize
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows
from tests.rows import answer, create_df, moment, result

ROWS = "site string, desk int, asked_at int"
LOG = "site string, desk int, logged_at int, entry_no int, note string"


def joined(spark, rows, log, **options):
    input_dfs = create_literal_df(spark, rows, ROWS), create_literal_df(spark, log, LOG)
    return as_of_join(
        *input_dfs, ["site", "desk"], "asked_at", ["logged_at", "entry_no"], **options
    )


@pytest.mark.parametrize(
    "rows_per_task", [10_000, 90, 1], ids=["no hot key", "some", "all"]
)
def test_as_of_join_matches_brute_force_lookup(spark, rows_per_task):
    rng = Random(0)

    def generate_key_and_time() -> tuple:
        site = rng.choice(["hot"] * 6 + ["a", "b", "", None])
        desk = rng.choice([1] * 5 + [2, None])
        return site, desk, rng.choice([None, *range(25)])

    rows = [generate_key_and_time() for _ in range(400)] + [("unlogged", 1, 5)] * 2
    log = [
        (*generate_key_and_time(), entry_no, rng.choice(["yes", "no", None]))
        for entry_no in rng.sample(range(900), 150)
    ]

    def get_latest_entry(site, desk, as_of) -> tuple | None:
        candidates = (
            entry[2:]
            for entry in log
            if entry[:2] == (site, desk) and None not in (*entry[:3], as_of)
        )
        return max((entry for entry in candidates if entry[0] <= as_of), default=None)

    expected = Counter(
        (*row, get_latest_entry(*row), get_latest_entry(*row[:2], 99)) for row in rows
    )
    assert (
        Counter(
            map(tuple, joined(spark, rows, log, rows_per_task=rows_per_task).collect())
        )
        == expected
    )


def test_handles_empty_inputs(spark):
    assert joined(spark, [("a", 1, 1)], []).collect() == [("a", 1, 1, None, None)]
    assert joined(spark, [], [("a", 1, 1, 1, "yes")]).collect() == []


def test_plan_has_one_shuffle_and_no_join_without_hot_keys(spark, capsys):
    joined(spark, [("a", 1, 1)], [("a", 1, 1, 1, "yes")]).explain()
    assert re.findall(r"Exchange|Sort |Join", capsys.readouterr().out) == [
        "Sort ",
        "Exchange",
    ]


def test_hot_key_is_split_across_tasks(spark, monkeypatch):
    session, materialized_dfs = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    events_df = session.range(60_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("pair"), "id"
    )
    log_df = events_df.filter("id % 3000 = 0").withColumnRenamed("id", "logged_at")
    joined_df = as_of_join(
        events_df, log_df, ["pair"], "id", ["logged_at"], rows_per_task=5_000
    )
    is_correct = F.expr("in_force.logged_at <=> if(pair = 0, id - id % 3000, NULL)")
    assert joined_df.agg(F.count("*"), F.bool_and(is_correct)).first() == (60_000, True)
    (sliced_df,) = materialized_dfs
    slice_sizes = [size for _, size in sliced_df.groupBy("slice").count().collect()]
    assert sum(slice_sizes) == 20_000 and max(slice_sizes) < 5_000


def test_match_gets_verdict_as_of_its_run_time(spark):
    run_times = [moment(1, microseconds=-1), moment(1), moment(2), moment(3)]
    results = [result("storm", run_time, "a") for run_time in run_times] * 2 + [
        result("Storm", moment(3), "a"),
        result("storm", moment(3), "b", gap_status="no_coverage"),
        result("storm", moment(3), gap_status="late"),
    ]
    answers = [
        answer(7, "storm", "a", "Yes", answered_at=moment(1)),
        answer(6, "storm", "a", "No", answered_at=moment(1)),
        answer(5, "storm", "a", "Yes", answered_at=moment(2, hours=1), ok=False),
        answer(1, "storm", "a", None, answered_at=moment(9)),
    ]
    verdicts_df = get_match_verdicts(
        create_df(spark, schemas.GAP_ROWS, results),
        create_df(spark, schemas.MODEL_ANSWERS, answers),
    )
    assert [
        row[2:]
        for row in to_sorted_rows(
            verdicts_df,
            "query",
            "calculated_at",
            "answer_id",
            "verdict",
            "current_verdict",
        )
    ] == [
        (None, "never_asked", "never_asked"),
        (None, "never_asked", "no"),
        (7, "yes", "no"),
        (7, "yes", "no"),
        (5, "failed", "no"),
    ]
