"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.scratch import materialize

# Reusing a ranking for several passes lets one pass's merge targets absorb their new neighbours in the next.
_PASSES_PER_RANKING = 3


def connected_components(
    nodes: DataFrame, input_edges: DataFrame, max_edges: int | None = None
) -> DataFrame:
    """Label each ``node`` with the id of its connected ``component``.

    ``input_edges`` is an undirected edge list with columns ``node`` and ``neighbour``. Each pass merges every node
    into the lowest-ranked node among itself and its neighbours. Each new random ranking shrinks the graph by a
    constant fraction regardless of topology, and no task has to hold an entire component.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    edges = _normalize_edges(input_edges, max_edges)
    n_passes = 0
    while n_edges := edges.count():
        merge_targets = materialize(
            _find_merge_targets(edges, seed=n_passes // _PASSES_PER_RANKING),
            2 * n_edges,
        )
        labelled = _relabel(labelled, "component", merge_targets)
        edges = _normalize_edges(
            _relabel(
                _relabel(edges, "node", merge_targets), "neighbour", merge_targets
            ),
            n_edges,
        )
        n_passes += 1
    return labelled


def _normalize_edges(edges: DataFrame, max_edges: int | None) -> DataFrame:
    ordered = edges.select(
        F.least("node", "neighbour").alias("node"),
        F.greatest("node", "neighbour").alias("neighbour"),
    )
    return materialize(
        ordered.filter(F.col("node") != F.col("neighbour")).distinct(), max_edges
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint_col: str) -> Column:
        # The first ranking uses the node ids, so a star graph centred on its lowest id collapses in one pass.
        rank = F.xxhash64(F.lit(seed), endpoint_col) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint_col).alias("target"))

    min_endpoint = F.least(rank_endpoint("node"), rank_endpoint("neighbour"))
    candidates = edges.select(
        min_endpoint.alias("best"),
        F.explode(F.array("node", "neighbour")).alias("merged"),
    )
    return candidates.groupBy("merged").agg(F.min("best")["target"].alias("target"))


def _relabel(df: DataFrame, column: str, merge_targets: DataFrame) -> DataFrame:
    joined = df.join(merge_targets.withColumnRenamed("merged", column), column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")
