"""Cluster trends with similar queries and nearby onset dates into stories."""

from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import keywords
from gapscout.operators.components import connected_components
from gapscout.operators.grouping import build_spanning_edges
from gapscout.operators.similarity import required_overlap
from gapscout.operators.skew import lookup_join
from gapscout.schemas import TREND_KEY
from gapscout.scratch import materialize
from gapscout.sources.literals import create_literal_df

# Queries with up to this many keywords are joined on their token subsets, of which there are 2 ** n.
_MAX_SHORT_TOKENS = 7


def cluster_stories(
    trends: DataFrame, min_similarity: float = 0.5, max_days_apart: int = 3
) -> DataFrame:
    """Assign each trend to a story: a connected component of trends with similar keywords and nearby onsets.

    A story is identified by its earliest trend, and has a ``story_size`` and a ``story_peak``.
    """
    tokenized = trends.withColumn("tokens", F.sort_array(keywords("query")))
    # Trends with the same keywords and onset share a node; a trend without keywords is an isolated node.
    normalized_query = F.when(
        F.size("tokens") > 0, F.array_join("tokens", " ")
    ).otherwise(F.col("query"))
    members = tokenized.withColumn(
        "node", F.unhex(F.md5(F.concat_ws(" ", "trend_onset_date", normalized_query)))
    )
    nodes = members.select(
        "node", F.unix_date("trend_onset_date").alias("day"), "tokens"
    ).distinct()

    threshold = Fraction(str(min_similarity))
    edges = _build_short_query_edges(nodes, threshold, max_days_apart)
    if not nodes.filter(F.size("tokens") > _MAX_SHORT_TOKENS).isEmpty():
        candidates = nodes.filter(
            F.size("tokens") >= min_similarity * _MAX_SHORT_TOKENS
        )
        edges = edges.unionByName(
            build_spanning_edges(
                candidates, threshold, max_days_apart, _MAX_SHORT_TOKENS + 1
            )
        )

    labelled = materialize(connected_components(members.drop("tokens"), edges))
    stories = labelled.groupBy("component").agg(
        F.min(F.struct("trend_onset_date", "query")).alias("first"),
        F.count("*").alias("story_size"),
        F.max("peak_impressions").alias("story_peak"),
    )
    return lookup_join(labelled, stories, "component").select(
        *TREND_KEY,
        F.col("first.query").alias("story_query"),
        F.col("first.trend_onset_date").alias("story_onset_date"),
        "story_size",
        "story_peak",
    )


def _build_short_query_edges(
    nodes: DataFrame, threshold: Fraction, max_days_apart: int
) -> DataFrame:
    """Build enough edges to connect similar short queries, keeping the edge count linear in the number of queries.

    A large story has thousands of mutually similar queries, so pairwise edges would be quadratic. However,
    queries of the same size and onset that contain a given token subset are all similar to any query for
    which that subset meets the required overlap. Each such group therefore gets one representative node,
    and every query gets an edge to the representatives of the groups it is similar to.
    """
    sizes = range(1, _MAX_SHORT_TOKENS + 1)
    # For each pair of set sizes, bitmasks of the token subsets that have exactly the required overlap.
    subset_masks = create_literal_df(
        nodes.sparkSession,
        [
            (size, partner_size, mask)
            for size, partner_size in product(sizes, sizes)
            for mask in range(2**size)
            if mask.bit_count() == required_overlap(size, partner_size, threshold)
        ],
        "size int, partner_size int, mask int",
    )
    subset = F.filter(
        "tokens", lambda token, position: F.bit_get("mask", position) == 1
    )
    subsets = (
        nodes.withColumn("size", F.size("tokens"))
        .join(F.broadcast(subset_masks), "size")
        .select(
            "node",
            "day",
            "size",
            "partner_size",
            F.array_join(subset, " ").alias("subset"),
        )
    )
    groups = subsets.groupBy("subset", "size", "partner_size", "day").agg(F.min("node"))
    representatives = groups.toDF("subset", "partner_size", "size", "day", "neighbour")
    nearby_days = F.explode(
        F.sequence(F.col("day") - max_days_apart, F.col("day") + max_days_apart)
    )
    edges = lookup_join(
        subsets,
        representatives.withColumn("day", nearby_days),
        ["subset", "size", "partner_size", "day"],
    )
    return edges.select("node", "neighbour")
