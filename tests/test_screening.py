"""Tests for the bitmap prefilter applied before a join."""

import pytest

from gapscout.operators.skew import prefilter_by_bitmap


@pytest.mark.parametrize(
    "n_words, most_rows", [(2**19, 1_010), (256, 2_500), (1, 20_000)]
)
def test_prefilter_has_no_false_negatives_at_any_bitmap_size(spark, n_words, most_rows):
    df = spark.range(20_000).selectExpr("id", "-id AS word", "'kept' AS row")
    filtered_rows = prefilter_by_bitmap(
        df, spark.range(0, 20_000, 20).selectExpr("int(id) AS id"), "id", n_words
    ).collect()
    assert {(key, -key, "kept") for key in range(0, 20_000, 20)} <= set(
        map(tuple, filtered_rows)
    )
    assert len(set(filtered_rows)) == len(filtered_rows) <= most_rows


def test_empty_key_set_filters_out_all_rows(spark):
    assert prefilter_by_bitmap(spark.range(10), spark.range(0), "id").collect() == []
