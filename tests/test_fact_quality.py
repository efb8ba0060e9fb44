"""Scalability tests for the fact data quality checks. All search queries are synthetic."""

from pyspark.sql import functions as F

from gapscout.operators import skew
from gapscout.reports.quality import compute_fact_quality_by_date
from gapscout.schemas import SEARCH_FACTS
from gapscout.scratch import materialize
from tests.rows import ONSET, SETTINGS, make_fact, create_df


def test_repartitions_by_key_before_aggregating(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "_GROUPS_PER_TASK", 100)
    facts_df = spark.range(10_000, numPartitions=1).crossJoin(
        create_df(spark, SEARCH_FACTS, [make_fact(ONSET, "", 1)])
    )
    quality_df = compute_fact_quality_by_date(
        materialize(facts_df.withColumn("query", (F.col("id") % 9_000).cast("string"))),
        SETTINGS,
    )
    assert [row for row in quality_df.collect() if row.n_rows] == [
        (ONSET, 10_000, 1_000, 0, 0, 0, True)
    ]
    quality_df.explain()
    plan_lines = capsys.readouterr().out.partition("Initial Plan")[0].splitlines()
    first_keyed_operator = next(
        line
        for line in reversed(plan_lines)
        if "page#" in line and ("Exchange" in line or "keys=" in line)
    )
    n_partitions = max(100, spark.sparkContext.defaultParallelism)
    assert (
        "Exchange hashpartitioning" in first_keyed_operator
        and f", {n_partitions})" in first_keyed_operator
    )
