"""Exact clustering of similar keyword sets, without enumerating the pairs within a cluster.

Linking thousands of near-duplicates of one text pairwise would be quadratic. Each set is therefore first compared
with one anchor per blocking key, and the verified star edges are contracted into clusters. After that, only sets
in different clusters are compared, and only if enough of one set's tokens occur anywhere in the other's cluster.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.components import connected_components
from gapscout.operators.similarity import (
    are_similar,
    has_required_overlap,
    build_signatures,
    sort_tokens_by_frequency,
)
from gapscout.operators.skew import skew_join, tiled_join
from gapscout.scratch import materialize


def build_spanning_edges(
    nodes: DataFrame, limit: Fraction, max_days_apart: int = 0, min_size: int = 1
) -> DataFrame:
    """Return ``node``-``neighbour`` edges with the same connected components as the full similarity graph.

    ``nodes`` has one row per ``node``, with ``tokens`` and an integer ``day``. Two nodes are similar only if they
    are at most ``max_days_apart`` days apart. Pairs in which both nodes have fewer than ``min_size`` tokens may be
    omitted, and are left to the caller.
    """
    nodes = materialize(
        sort_tokens_by_frequency(nodes).withColumn("size", F.size("tokens"))
    )
    clustered = materialize(
        connected_components(nodes, _build_star_edges(nodes, limit))
    )
    intra_cluster_edges = clustered.select(
        "node", F.col("component").alias("neighbour")
    )
    return intra_cluster_edges.unionByName(
        _build_inter_cluster_edges(clustered, limit, max_days_apart, min_size)
    )


def _build_star_edges(nodes: DataFrame, limit: Fraction) -> DataFrame:
    """Return verified edges to the anchor of each blocking key: signatures, full-set hash and leave-one-out hashes."""
    set_hash = F.aggregate(
        "tokens",
        F.lit(0).cast("long"),
        lambda acc, token: acc.bitwiseXOR(F.xxhash64(token)),
    )
    leave_one_out_hashes = F.transform(
        "tokens", lambda token: F.col("whole").bitwiseXOR(F.xxhash64(token))
    )
    blocking_keys = F.concat(
        build_signatures(limit, is_left=True)["signature"],
        leave_one_out_hashes,
        F.array("whole"),
    )
    node_keys = nodes.withColumn("whole", set_hash).select(
        "node", "day", F.explode(blocking_keys).alias("key")
    )
    anchors = node_keys.groupBy("key", "day").agg(F.min("node").alias("neighbour"))
    pairs = skew_join(node_keys, anchors, ["key", "day"]).filter(
        F.col("node") != F.col("neighbour")
    )
    return _verified(pairs, nodes, limit)


def _build_inter_cluster_edges(
    clustered: DataFrame, limit: Fraction, max_days_apart: int, min_size: int
) -> DataFrame:
    """Return one edge for each pair of clusters that have similar members."""

    def explode_signatures(is_left: bool) -> DataFrame:
        return clustered.select(
            "node",
            "component",
            "day",
            "size",
            F.inline(build_signatures(limit, is_left)),
        )

    members = explode_signatures(is_left=False).withColumnsRenamed(
        {"node": "neighbour", "component": "host", "day": "host_day"}
    )
    group_keys = ["signature", "host", "host_day"]
    cluster_index = members.groupBy(*group_keys).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min("neighbour").alias("neighbour"),
    )
    day_range = F.sequence(
        F.col("host_day") - max_days_apart, F.col("host_day") + max_days_apart
    )
    probes = tiled_join(
        explode_signatures(is_left=True).filter(F.col("size") >= min_size),
        materialize(cluster_index).withColumn("day", F.explode(day_range)),
        ["signature", "day"],
    )
    # Probing in one direction is enough, unless the target cluster has members below min_size, which never probe.
    should_probe = (F.col("host") < F.col("component")) | (
        F.col("least_size") < min_size
    )
    meets_overlap_bound = has_required_overlap(
        F.least("reach", "most_reach"), F.col("size"), F.col("least_size"), limit
    )
    probes = materialize(
        probes.filter(
            (F.col("host") != F.col("component")) & should_probe & meets_overlap_bound
        )
    )
    if probes.isEmpty():
        return probes.select("node", "neighbour")

    # Skip clusters that a sample pair already connects, such as versions of the same story on two days.
    cluster_edges = materialize(
        _verified(probes, clustered, limit, "component", "host").select(
            "component", "host"
        )
    )
    probes = skew_join(
        probes, cluster_edges.distinct(), ["component", "host"], "left_anti"
    )
    postings = clustered.select(
        "node", F.col("component").alias("host"), F.explode("tokens").alias("token")
    )
    probe_tokens = (
        probes.select("node", "host").distinct().join(postings.drop("host"), "node")
    )
    overlap_counts = (
        skew_join(probe_tokens, postings.drop("node").distinct(), ["host", "token"])
        .groupBy("node", "host")
        .count()
    )
    has_min_overlap = has_required_overlap(
        F.col("count"), F.col("size"), F.col("least_size"), limit
    )
    candidates = materialize(
        probes.join(overlap_counts, ["node", "host"])
        .filter(has_min_overlap)
        .select("node", "component", *group_keys)
    )
    pairs = tiled_join(candidates, members.select("neighbour", *group_keys), group_keys)
    cluster_edges = cluster_edges.union(
        _verified(pairs, clustered, limit, "component", "host").select(
            "component", "host"
        )
    )
    return cluster_edges.distinct().toDF("node", "neighbour")


def _verified(
    pairs: DataFrame, nodes: DataFrame, limit: Fraction, *carried: str
) -> DataFrame:
    node_tokens = nodes.select("node", "tokens")
    pair_tokens = (
        pairs.select("node", "neighbour", *carried).distinct().join(node_tokens, "node")
    )
    pair_tokens = skew_join(
        pair_tokens, node_tokens.toDF("neighbour", "other_tokens"), "neighbour"
    )
    return pair_tokens.filter(are_similar("tokens", "other_tokens", limit)).select(
        "node", "neighbour", *carried
    )
