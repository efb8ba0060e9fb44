"""Compare sketch-based subtotals and turnover with exact counts."""

import pytest
from pyspark.sql import functions as F

from gapscout.operators.overlap import build_sketches, estimate_turnover
from gapscout.operators.subtotals import (
    cube,
    compute_approx_subtotals,
    compute_subtotals,
)
from gapscout.plans.statements import load_statement
from gapscout.plans.traffic import queries
from tests.comparing import assert_same_table, to_sorted_rows, run_sql
from tests.metrics import count_output_rows

DIMENSIONS = ["site", "week"]


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_folder):
    return data_root / "sf0.01" if request.param == "sample" else odd_folder


def test_turnover_is_exact_for_small_sets(spark, folder):
    expected = run_sql(folder, load_statement("exact_query_turnover"))
    assert_same_table(queries.approx_query_turnover(spark, str(folder)), expected)


def test_reach_is_exact_for_small_sets(spark, folder):
    reach_df = queries.approx_reach_subtotals(spark, str(folder))
    assert_same_table(
        reach_df.drop("n_pages"), run_sql(folder, load_statement("traffic_subtotals"))
    )
    distinct_page_count = run_sql(
        folder,
        "SELECT count(DISTINCT regexp_extract(page, '^[^?#]*')) FROM search_daily",
    )
    assert to_sorted_rows(
        reach_df.filter("total_level = 7"), "n_pages"
    ) == to_sorted_rows(distinct_page_count)


def test_turnover_is_within_tolerance_for_large_sets(spark):
    id_ranges = {1: (0, 300_000), 2: (200_000, 500_000), 5: (100_000, 550_000)}
    week1_df, week2_df, week5_df = (
        spark.range(*id_range).withColumn("week", F.lit(week))
        for week, id_range in id_ranges.items()
    )
    df = week1_df.union(week2_df).union(week5_df).withColumn("site", F.lit("a"))
    actual = to_sorted_rows(
        estimate_turnover(build_sketches(df, DIMENSIONS, "id"), ["site"], "week")
    )
    expected_thousands = [
        (300, 0, 0, 300, 0),
        (300, 100, 0, 200, 200),
        (450, 300, 100, 50, 0),
    ]
    assert [row[1:3] for row in actual] == [(1, None), (2, 1), (5, 2)]
    for (_, _, _, *sizes), expected in zip(actual, expected_thousands):
        assert sizes == pytest.approx(
            [1_000 * size for size in expected], abs=0.02 * 550_000
        )
        assert sizes[0] == sum(sizes[1:4]) and min(sizes) >= 0


def test_approx_subtotals_expand_only_preaggregated_rows_and_are_within_tolerance(
    spark,
):
    df = spark.range(400_000).selectExpr(
        "nullif(id % 3, 2) AS site", "id % 2 AS week", "id"
    )
    args = (
        DIMENSIONS,
        cube(DIMENSIONS),
        ["id"],
        {"n_ids": F.col("id") % 250_000, "n_none": F.nullif("id", "id")},
    )
    approx_df = compute_approx_subtotals(df, *args)
    assert (
        len(approx_df.collect()) == 12
        and count_output_rows(approx_df, "Expand") == 6 * 4
    )
    for approx_row, exact_row in zip(
        to_sorted_rows(approx_df),
        to_sorted_rows(compute_subtotals(df, *args)),
        strict=True,
    ):
        assert approx_row == (
            *exact_row[:-2],
            pytest.approx(exact_row[-2], rel=0.02),
            0,
        )
    assert compute_approx_subtotals(df.filter("id < 0"), *args).isEmpty()
