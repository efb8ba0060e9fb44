"""Find spelling variants: queries at edit distance 1 from a trending query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.operators.skew import size_aware_join
from gapscout.scratch import materialize
from gapscout.session import get_shuffle_partitions


def find_spelling_variants(facts: DataFrame, trends: DataFrame) -> DataFrame:
    """Return every pair of a trending query and a query in ``facts`` at an edit distance of exactly 1.

    The join key is the text before and after the edit position, so only true pairs match, however many
    queries share a prefix or suffix. Sort-merge joins are forced because the planner estimates the exploded
    per-character rows to be no larger than the materialized texts, and would otherwise broadcast them.
    """
    trending = trends.select("query").distinct()
    totals = facts.groupBy(F.lower("query").alias("variant_query")).agg(
        total("impressions").alias("variant_impressions")
    )
    candidates = materialize(_prefilter_by_half_match(totals, trending))

    # Carry hashes instead of the full texts while each is exploded into a row per character.
    query_signatures = _build_edit_signatures(
        trending, "query", "query_hash"
    ).withColumnRenamed("width", "query_width")
    matches = query_signatures.hint("merge").join(
        _build_edit_signatures(candidates, "variant_query", "variant_hash"),
        "around_gap",
    )
    hash_pairs = matches.filter(F.col("query_width") + F.col("width") > 0).select(
        "query_hash", "variant_hash"
    )
    pairs = (
        hash_pairs.distinct()
        .join(trending.hint("merge"), F.col("query_hash") == F.xxhash64("query"))
        .join(
            candidates.hint("merge"),
            F.col("variant_hash") == F.xxhash64("variant_query"),
        )
        .filter(F.levenshtein("query", "variant_query", threshold=1) == 1)
    )
    trending_flags = trending.select(
        F.col("query").alias("variant_query"), F.lit(True).alias("variant_trends")
    )
    flagged = pairs.join(trending_flags.hint("merge"), "variant_query", "left").fillna(
        {"variant_trends": False}
    )
    return flagged.select(
        "query", "variant_query", "variant_impressions", "variant_trends"
    )


def _prefilter_by_half_match(totals: DataFrame, trending: DataFrame) -> DataFrame:
    """Keep queries that share a first or second half with a trending query, as one edit leaves a half unchanged."""

    def hash_halves(text_col: str, length: Column) -> list[Column]:
        prefix_length = F.floor(length / 2).cast("int")
        prefix = F.left(text_col, prefix_length)
        suffix = F.right(text_col, length - prefix_length)
        return [F.xxhash64(length, prefix), F.xxhash64(suffix, length)]

    trending_halves = trending.select(
        F.explode(F.array(*hash_halves("query", F.length("query")))).alias("half")
    )
    candidate_halves = [
        half
        for length_delta in (-1, 0, 1)
        for half in hash_halves(
            "variant_query", F.length("variant_query") + length_delta
        )
    ]
    probes = totals.withColumn("half", F.explode(F.array(*candidate_halves)))
    return (
        size_aware_join(
            probes, materialize(trending_halves.distinct()), "half", "left_semi"
        )
        .drop("half")
        .distinct()
    )


def _build_edit_signatures(texts: DataFrame, text_col: str, hash_col: str) -> DataFrame:
    """Hash the text around every edit position: between two characters (width 0) or on one character (width 1)."""
    positions = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), text_col
    ).select(
        text_col,
        F.xxhash64(text_col).alias(hash_col),
        F.explode(F.sequence(F.lit(0), F.length(text_col))).alias("place"),
    )
    edits = positions.withColumn("width", F.explode(F.lit([0, 1])))
    suffix_offset = F.col("place") + F.col("width")
    signature = F.xxhash64(
        F.left(text_col, "place"), "place", F.substr(text_col, suffix_offset + 1)
    )
    return edits.filter(suffix_offset <= F.length(text_col)).select(
        hash_col, "width", signature.alias("around_gap")
    )
