"""Tests for finding misspellings of trending queries. All queries are synthetic."""

from gapscout.operators.spelling import find_spelling_variants
from gapscout.scratch import materialize
from tests.metrics import count_output_rows


def test_per_character_rows_of_small_materialized_trends_are_not_broadcast(spark):
    trends_df = materialize(
        spark.range(200).selectExpr("sha2(string(id), 256) AS query")
    )
    variants_expr = "explode(array(query, query || 'x', substr(query, 2), 'x' || substr(query, 2), query || 'xx')) AS query"
    variants_df = find_spelling_variants(
        trends_df.selectExpr(variants_expr, "3L AS impressions"), trends_df
    )
    assert sorted(variants_df.collect()) == sorted(
        (query, variant, 3, False)
        for (query,) in trends_df.collect()
        for variant in (f"{query}x", query[1:], f"x{query[1:]}")
    )
    assert count_output_rows(variants_df, "BroadcastExchange") == 0
