"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index and adaptive dimension scan.

The inverted lists are concatenated and split into shards of bounded size, so a skewed list spans many shards. Each
task processes one shard and a bounded block of the queries that probe it, so a shard is replicated only as often as
its query load requires. The number of lists to probe is tuned against brute-force search, since it depends on how
clustered the vectors are. Outliers with very large norms are indexed separately, as they would otherwise compress
all other vectors into a small region of the search space.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.llm.arrays import lengths_to_offsets, concat_ranges, to_matrix
from gapscout.llm.dimension_scan import DimensionScan, TopKAccumulator, SearchSpace
from gapscout.llm.tasks import (
    Batches,
    map_arrays,
    map_cogroups,
    map_groups,
    map_partitions,
)
from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize
from gapscout.session import get_shuffle_partitions
from gapscout.sources.literals import create_literal_df

log = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEY = ["shard", "block"]
_SAMPLES_PER_LIST = 64
_KMEANS_ITERATIONS = 10
_VECTORS_PER_CELL = 512
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class SearchConfig:
    k: int = 20
    # Target fraction of the true neighbours that the probed lists must contain.
    list_recall: float = 0.97
    # Probability that a single test prunes a candidate that is exactly as close as the k-th best.
    significance: float = 0.005
    # Maximum size (vectors times dimensions) of the sample used to fit the centroids.
    max_sample_values: int = 2**23
    # Maximum number of queries also run by brute force, to tune the search or measure its recall.
    max_trial_queries: int = 200
    # The number of lists is the square root of the vector count, capped here because every task holds all centroids.
    max_lists: int = 16_384
    vectors_per_shard: int = 8_192
    queries_per_task: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class InvertedLists:
    """Index metadata shipped to every task: the centroids and the shard range of each list."""

    space: SearchSpace
    centres: np.ndarray
    first_shards: np.ndarray
    last_shards: np.ndarray

    def ranks(self, queries: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of every list by centroid distance, for each query."""
        chunks = np.array_split(
            self.space.place_queries(queries), len(queries) // _QUERIES_PER_BATCH + 1
        )
        orders = (
            np.argsort(
                _relative_squared_distances(chunk, self.centres), axis=1, kind="stable"
            )
            for chunk in chunks
        )
        return np.vstack(
            [
                np.argsort(order, axis=1).astype(np.min_scalar_type(len(self.centres)))
                for order in orders
            ]
        )


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``vectors``, also packed into ``cells``: chunks of a list with their rotated column blocks."""

    lists: InvertedLists
    vectors: DataFrame
    cells: DataFrame


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, rule: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double precision, ties
    are broken by the smaller id, and a query never matches its own id. Rows are skipped if their id is null, or if
    their vector is null, zero or contains a null or non-finite value. Queries are compared only with vectors of the
    same dimension. For duplicate ids, the vector that sorts last is kept. Other columns are ignored, and empty
    inputs return no rows.
    """
    vectors = materialize(select_valid_vectors(embeddings))
    queries = materialize(select_valid_vectors(queries))
    candidates = create_literal_df(embeddings.sparkSession, [], NEIGHBOURS_SCHEMA)
    for (n_dimensions,) in queries.select(F.size("vector")).distinct().collect():
        dim_queries = queries.filter(has_same_dim := F.size("vector") == n_dimensions)
        for norm_bucket in split_by_norm(vectors.filter(has_same_dim)):
            index = build_index(norm_bucket, rule)
            candidates = candidates.union(
                search(index, dim_queries, tune_probes(index, dim_queries, rule), rule)
            )
    return _best(candidates, rule.k)


def split_by_norm(vectors: DataFrame) -> Iterator[DataFrame]:
    """Split vectors into a few buckets, each capped at twice the 99th percentile norm of the remaining vectors."""
    while True:
        p99_norm, max_norm = vectors.agg(
            F.percentile_approx(_l2_norm(), 0.99), F.max(_l2_norm())
        ).first()
        if max_norm is None:
            return
        yield (
            vectors
            if max_norm <= 2 * p99_norm
            else vectors.filter(_l2_norm() <= 2 * p99_norm)
        )
        vectors = (
            vectors.limit(0)
            if max_norm <= 2 * p99_norm
            else vectors.filter(_l2_norm() > 2 * p99_norm)
        )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one finite, non-zero ``vector`` per ``vec_id``. Single-precision input is not upcast.

    Ids are checked for duplicates first, so the vectors are shuffled only if they need deduplicating.
    """
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes).get("embedding") == "array<float>"
        else "array<double>"
    )
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    df = df.filter(F.col("vec_id").isNotNull())
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(is_finite & F.exists("vector", lambda value: value != 0))
    if df.groupBy("vec_id").count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def build_index(vectors: DataFrame, rule: SearchConfig = SearchConfig()) -> VectorIndex:
    """Build an index on the output of :func:`select_valid_vectors`, which must be non-empty and of one dimension."""
    n_vectors, n_dimensions, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(_l2_norm())
    ).first()
    space = SearchSpace.draw(n_dimensions, max_norm, rule.seed)
    n_lists = min(math.isqrt(n_vectors), rule.max_lists)
    _, sample = _sample_vectors(
        vectors,
        min(n_lists * _SAMPLES_PER_LIST, rule.max_sample_values // n_dimensions),
        rule.seed,
    )
    centroids = _fit_kmeans(space.place_vectors(sample), n_lists)

    def assign_list(batch: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(
                space.place_vectors(_to_float64_matrix(batch)), centroids
            ),
            pa.int32(),
        )

    assigned = materialize(
        vectors.withColumn("list", map_arrays(assign_list, "int", "vector"))
    )
    counts = dict(assigned.groupBy("list").count().collect())
    offsets = lengths_to_offsets(
        list_sizes := [counts.get(list_id, 0) for list_id in range(len(centroids))]
    )
    list_ranges = zip(range(len(centroids)), offsets.tolist(), list_sizes)
    list_ranges = F.broadcast(
        create_literal_df(
            vectors.sparkSession, list_ranges, "list int, first long, size long"
        )
    )
    shard = F.floor(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "size")) / rule.vectors_per_shard
    )
    sharded = assigned.join(list_ranges, "list").select(
        shard.alias("shard"), "list", "vec_id", "vector"
    )
    schema = "shard long, list int, ids binary, vectors binary, blocks array<binary>"
    cells = materialize(
        map_groups(sharded, ["shard"], lambda rows: _build_cells(rows, space), schema)
    )
    first_shards = offsets[:-1] // rule.vectors_per_shard
    last_shards = (offsets[1:] - 1) // rule.vectors_per_shard
    return VectorIndex(
        InvertedLists(space, centroids, first_shards, last_shards), assigned, cells
    )


def tune_probes(
    index: VectorIndex, queries: DataFrame, rule: SearchConfig = SearchConfig()
) -> int:
    """Return the minimum number of lists to probe to reach ``list_recall`` on a sample of the queries.

    If there are too few queries for an estimate, indexed vectors are sampled instead.
    """
    lists, (query_ids, sample_queries) = index.lists, _sample_vectors(
        queries, rule.max_trial_queries, rule.seed
    )
    if len(query_ids) < rule.max_trial_queries / 10:
        query_ids, sample_queries = _sample_vectors(
            index.vectors, rule.max_trial_queries, rule.seed
        )
    ground_truth = F.broadcast(
        _brute_force_search(index.vectors, query_ids, sample_queries, rule.k)
    )
    neighbour_lists = (
        index.vectors.join(ground_truth, "vec_id").select("query_id", "list").collect()
    )
    # There are too few vectors to estimate recall, and probing every list is cheap at this size.
    if len(neighbour_lists) < rule.k * rule.max_trial_queries / 10:
        return len(lists.centres)
    ranks = dict(zip(query_ids.tolist(), lists.ranks(sample_queries)))
    required_probes = [
        ranks[query_id][list_id] + 1 for query_id, list_id in neighbour_lists
    ]
    n_probes = int(np.quantile(required_probes, rule.list_recall, method="higher"))
    log.info("probing %d of %d lists", n_probes, len(lists.centres))
    return n_probes


def search(
    index: VectorIndex,
    queries: DataFrame,
    n_probes: int,
    rule: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the neighbours of ``queries`` (``vec_id``, ``vector``) in their ``n_probes`` nearest lists.

    A query probes additional lists if these contain too few vectors to return ``k`` results.
    """
    lists = index.lists
    list_sizes = np.zeros(len(index.lists.centres), np.int64)
    for list_id, size in index.vectors.groupBy("list").count().collect():
        list_sizes[list_id] = size

    def compute_probe_mask(ranks: np.ndarray) -> np.ndarray:
        n_insufficient = np.array(
            [
                [
                    np.searchsorted(
                        np.cumsum(list_sizes[np.argsort(row)]), rule.k, "right"
                    )
                ]
                for row in ranks
            ]
        )
        return ranks < np.maximum(n_probes, n_insufficient + 1)

    def route_queries(batches: Batches):
        for batch in _split_batches(batches):
            probe_mask = compute_probe_mask(
                lists.ranks(_to_float64_matrix(batch["vector"]))
            )
            for row_idx, is_probed in enumerate(probe_mask):
                shards = np.unique(
                    concat_ranges(
                        lists.first_shards[is_probed], lists.last_shards[is_probed] + 1
                    )
                )
                yield {
                    name: batch[name].slice(row_idx, 1) for name in ("vec_id", "vector")
                } | {"shards": [shards]}

    def scan_shard(cells: pa.Table, query_block: pa.Table) -> dict:
        top_k = TopKAccumulator(
            query_block["vec_id"].to_numpy(),
            _to_float64_matrix(query_block["vector"]),
            rule.k,
        )
        scan = DimensionScan(lists.space, top_k, rule.significance)
        ranks = lists.ranks(top_k.queries)
        is_close = ranks <= n_probes // 8
        cells = cells.to_pylist()
        # Scan the closest lists first to tighten the distance thresholds used to prune the rest.
        for pass_mask in (is_close, compute_probe_mask(ranks) & ~is_close):
            for cell in cells:
                if len(query_indices := np.flatnonzero(pass_mask[:, cell["list"]])):
                    ids = np.frombuffer(cell["ids"], np.int64)
                    blocks = [
                        np.frombuffer(block, np.float32).reshape(len(ids), -1)
                        for block in cell["blocks"]
                    ]
                    itemsize = len(cell["vectors"]) // (
                        len(ids) * top_k.queries.shape[1]
                    )
                    vectors = (
                        np.frombuffer(cell["vectors"], f"f{itemsize}")
                        .reshape(len(ids), -1)
                        .astype(float)
                    )
                    top_k.offer(*scan.survivors(query_indices, blocks), ids, vectors)
        return top_k.columns()

    schema = f"vec_id long, vector {dict(queries.dtypes)['vector']}, shards array<long>"
    routed_queries = materialize(map_partitions(queries, route_queries, schema))
    tiles = assign_tiles(index.cells, routed_queries, rule.queries_per_task)
    return _best(
        map_cogroups(*tiles, _TILE_KEY, scan_shard, _CANDIDATES_SCHEMA), rule.k
    )


def assign_tiles(
    cells: DataFrame, routed_queries: DataFrame, queries_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition ``cells`` and ``routed_queries`` (which list their ``shards``) by ``shard`` and ``block``.

    A shard's cells are replicated once per block of its queries. Shards that no query probes are dropped.
    """
    shard_queries = routed_queries.select(
        "vec_id", "vector", F.explode("shards").alias("shard")
    )
    block_counts = materialize(
        shard_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / queries_per_task).alias("n_blocks")
        )
    )

    def partition_by_tile(df: DataFrame, block: Column) -> DataFrame:
        with_block = (
            skew_join(df, block_counts, "shard")
            .withColumn("block", block)
            .drop("n_blocks")
        )
        # An explicit partition count stops AQE from coalescing tiles, whose size doesn't reflect their compute cost.
        return with_block.repartition(
            get_shuffle_partitions(df.sparkSession), *_TILE_KEY
        )

    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return partition_by_tile(cells, all_blocks), partition_by_tile(
        shard_queries, F.pmod(F.xxhash64("vec_id"), "n_blocks")
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    rule: SearchConfig = SearchConfig(),
) -> float:
    """Return the recall of ``results`` against brute force, on queries sampled independently of the tuning sample."""
    query_ids, sample_queries = _sample_vectors(
        queries, rule.max_trial_queries, rule.seed + 1
    )
    if (
        not len(query_ids)
        or (
            ground_truth := materialize(
                _brute_force_search(vectors, query_ids, sample_queries, rule.k)
            )
        ).isEmpty()
    ):
        return 1.0
    return (
        results.join(
            F.broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        / ground_truth.count()
    )


def _brute_force_search(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    def scan_partition(batches: Batches):
        top_k = TopKAccumulator(query_ids, queries, k)
        for batch in _split_batches(batches):
            top_k.offer_all(
                batch["vec_id"].to_numpy(), _to_float64_matrix(batch["vector"])
            )
        yield top_k.columns()

    return _best(
        map_partitions(
            vectors.select("vec_id", "vector"), scan_partition, _CANDIDATES_SCHEMA
        ),
        k,
    )


def _to_float64_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix. Vectors are transferred in their input precision and upcast before any arithmetic."""
    return to_matrix(vectors).astype(np.float64, copy=False)


def _l2_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), F.hypot)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _sample_vectors(
    vectors: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = (
        vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id")
        .limit(size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), (
        _to_float64_matrix(sample["vector"]) if len(sample) else np.zeros((0, 0))
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_CELL):
            yield batch.slice(start, _VECTORS_PER_CELL)


def _build_cells(shard: pa.Table, space: SearchSpace) -> dict:
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    list_ids, ids, vectors = (
        shard["list"].to_numpy(),
        shard["vec_id"].to_numpy(),
        _to_float64_matrix(shard["vector"]),
    )
    transformed = space.place_vectors(vectors)
    with np.errstate(over="ignore"):
        # Downcast to float32 when it is lossless, which it usually is as most embeddings are single precision.
        vectors = (
            downcast
            if ((downcast := vectors.astype(np.float32)) == vectors).all()
            else vectors
        )
    starts = np.flatnonzero(
        (np.arange(len(ids)) - np.searchsorted(list_ids, list_ids)) % _VECTORS_PER_CELL
        == 0
    )
    cells = [slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(ids)])]
    return {
        "shard": shard["shard"].take(starts),
        "list": list_ids[starts],
        "ids": [ids[cell].tobytes() for cell in cells],
        "vectors": [vectors[cell].tobytes() for cell in cells],
        "blocks": [
            [transformed[cell, block].tobytes() for block in space.column_blocks]
            for cell in cells
        ],
    }


def _fit_kmeans(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Run Lloyd's k-means, initialised with the first distinct points. ``points`` must be in random order."""
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:n_lists]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros(centroids.shape)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points.astype(np.float64))
        centroids = (sums[counts > 0] / counts[counts > 0, None]).astype(np.float32)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _VECTORS_PER_CELL + 1)
    return np.concatenate(
        [
            _relative_squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's own squared norm, which doesn't affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T
