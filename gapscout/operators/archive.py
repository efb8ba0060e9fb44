"""Similarity search across the full article archive, regardless of publish date."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.components import connected_components
from gapscout.operators.grouping import build_spanning_edges
from gapscout.operators.matching import get_distinct_searches
from gapscout.operators.similarity import (
    expand_set_pairs,
    similarity_self_join,
    similarity_join,
    with_set_id,
)
from gapscout.operators.skew import lookup_join
from gapscout.scratch import materialize


def match_searches(
    facts: DataFrame, articles: DataFrame, min_score: float = 0.3
) -> DataFrame:
    """Match every query, trending or not, to the indexed articles with a ``match_score`` of at least ``min_score``."""
    pairs = similarity_join(
        materialize(get_distinct_searches(facts)),
        articles.select("article_id", "tokens"),
        min_score,
    )
    return pairs.select("query", "article_id", F.col("similarity").alias("match_score"))


def near_duplicates(articles: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return one row per unordered pair of indexed articles with near-identical keywords.

    Output size is quadratic in the number of copies of a text; use :func:`find_duplicate_groups` for linear output.
    """
    article_sets = with_set_id(articles.select("article_id", "tokens"))
    shared_sets = article_sets.groupBy("set_id").count().filter(F.col("count") > 1)
    set_pairs = similarity_self_join(article_sets, min_similarity).union(
        shared_sets.select("set_id", "set_id", F.lit(1.0))
    )
    pairs = expand_set_pairs(
        article_sets,
        set_pairs,
        article_sets.withColumnRenamed("article_id", "other_article_id"),
    )
    ids = F.col("article_id"), F.col("other_article_id")
    # Pairs with identical token sets appear in both orders; all other pairs appear only once.
    deduped = pairs.filter((F.col("similarity") < 1) | (ids[0] < ids[1]))
    return deduped.select(
        F.least(*ids).alias("article_id"),
        F.greatest(*ids).alias("other_article_id"),
        "similarity",
    )


def find_duplicate_groups(
    articles: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Return each article that has a near duplicate, with the lowest id and the size of its connected component."""
    article_sets = with_set_id(articles.select("article_id", "tokens"))
    nodes = article_sets.select(
        F.col("set_id").alias("node"),
        F.sort_array("tokens").alias("tokens"),
        F.lit(0).alias("day"),
    )
    edges = build_spanning_edges(nodes.distinct(), Fraction(str(min_similarity)))
    labelled = materialize(
        connected_components(
            article_sets.select("article_id", F.col("set_id").alias("node")), edges
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("article_id").alias("group_article_id"), F.count("*").alias("group_size")
    )
    duplicates = lookup_join(
        labelled, groups.filter(F.col("group_size") > 1), "component"
    )
    return duplicates.select("article_id", "group_article_id", "group_size")
