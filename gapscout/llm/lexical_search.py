"""Ranking all documents for each of many search items by BM25, in whole numbers so that ties are exact.

A score depends only on how often a document holds the items' terms, and on its length norm. Documents that agree in
both form a class: copies, but also texts that differ only in other words. Each class is scored once, and only the
leading classes are expanded into their members. With ``N`` documents that have terms, ``L`` terms in all, and
every division rounding down::

    weight = 1000 ln((2 N + 2) / (2 df + 1))
    norm   = 100 - length_percent + length_percent n N / L
    score  = the sum of weight (10^9 tf / (1000 tf + saturation_tenths norm)) over the item's distinct terms
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_cost,
)
from gapscout.llm.tasks import Batches, map_cogroups, map_partitions
from gapscout.llm.term_bags import (
    MAX_BROADCAST_BYTES,
    build_term_bags,
    build_vocabulary,
    extract_terms,
)
from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize
from gapscout.session import get_shuffle_partitions
from gapscout.tally import ObservedMetrics

_PRODUCTS_PER_BATCH = 2**19


@dataclass(frozen=True)
class RankingConfig:
    """Number of hits per item, and the BM25 parameters k1 (in tenths) and b (in percent)."""

    n_hits: int = 10
    saturation_tenths: int = 8
    length_percent: int = 90

    def __post_init__(self) -> None:
        if (
            self.n_hits < 1
            or self.saturation_tenths < 0
            or not 0 <= self.length_percent <= 100
        ):
            raise ValueError(
                "n_hits must be positive, saturation_tenths not negative and length_percent 0 to 100"
            )


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits for item and term bag data. These do not affect the results."""

    vocabulary_bytes: int = MAX_BROADCAST_BYTES
    item_terms_per_block: int = 500_000
    bag_terms_per_strip: int = 4_000_000


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return the top documents for ``items`` (``item_id``, ``text``) as ``item_id``, ``rank``, ``doc_id``, ``score``.

    Only positive scores are returned, so null and empty texts never match on either side, and empty input returns no
    rows. Ranks start at 1, and ties are broken by ascending ``doc_id``, nulls first. Duplicate documents are counted
    and ranked separately, while rows with the same ``item_id`` are merged into one item with all their terms. Extra
    columns are ignored. The corpus is scanned once regardless of the number of items. Long texts are not truncated
    and use about 80 bytes of memory per term.
    """
    return BagOfWordsIndex(documents, items, limits).rank(ranking)


class BagOfWordsIndex:
    """Documents materialized as bags of query terms, so they can be ranked and explained without rereading the text."""

    def __init__(
        self, documents: DataFrame, items: DataFrame, limits: TaskLimits = TaskLimits()
    ):
        item_terms_df = materialize(
            items.select("item_id", F.explode(extract_terms()).alias("term")).distinct()
        )
        vocabulary_df = build_vocabulary(item_terms_df)
        observed_bags = ObservedMetrics(
            build_term_bags(documents, vocabulary_df, limits.vocabulary_bytes),
            n_documents=F.count_if(F.col("n_terms") > 0),
            n_terms=total("n_terms"),
            n_bag_terms=total(F.size("terms")),
        )
        self._bags = materialize(observed_bags.rows)
        self._size = observed_bags.figures()
        self._limits = limits
        weights_df = vocabulary_df.join(
            _compute_idf_weights(self._bags, self._size["n_documents"]), "term_no"
        )
        self._postings = materialize(skew_join(item_terms_df, weights_df, "term"))

    def rank(self, ranking: RankingConfig = RankingConfig()) -> DataFrame:
        """Return the top documents for each item, as described in :func:`rank_documents`."""
        classes_df = group_identical_bags(self._normed(ranking), ranking.n_hits)
        postings_df = self._postings.drop("term")
        top_classes_df = _find_top_classes(
            classes_df, self._size["n_bag_terms"], postings_df, ranking, self._limits
        )
        hits_df = top_classes_df.select(
            "item_id", F.explode("members").alias("doc_id"), "score"
        )
        rank = F.row_number().over(
            Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        )
        return hits_df.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
            F.col("rank") <= ranking.n_hits
        )

    def explain(
        self, pairs: DataFrame, ranking: RankingConfig = RankingConfig()
    ) -> DataFrame:
        """Break down the scores of ``pairs`` (``item_id``, ``doc_id``) into ``term``, ``tf``, ``weight``, ``points``.

        A pair's points sum to its score. Pairs and document rows are deduplicated, while different texts with the same
        id are explained separately. Pairs with a null id, or with no shared term of positive weight, produce no rows.
        """
        pairs = pairs.select("item_id", "doc_id").distinct()
        bags_df = skew_join(
            self._normed(ranking),
            pairs.select("doc_id").distinct(),
            "doc_id",
            "left_semi",
        )
        doc_terms_df = skew_join(pairs, bags_df.distinct(), "doc_id").select(
            "item_id",
            "doc_id",
            "norm",
            F.inline(F.arrays_zip("terms", "counts")).alias("term_no", "tf"),
        )
        tf = F.col("tf").cast("long")
        impact = F.call_function(
            "div", 10**9 * tf, 1000 * tf + ranking.saturation_tenths * F.col("norm")
        )
        matched_df = skew_join(doc_terms_df, self._postings, ["item_id", "term_no"])
        return matched_df.select(
            "item_id",
            "doc_id",
            "term",
            "tf",
            "weight",
            (F.col("weight") * impact).alias("points"),
        )

    def _normed(self, ranking: RankingConfig) -> DataFrame:
        norm = _length_norm(self._size["n_documents"], self._size["n_terms"], ranking)
        return self._bags.filter(F.size("terms") > 0).withColumn("norm", norm)


def group_identical_bags(bags_df: DataFrame, n_members: int) -> DataFrame:
    """Group by ``norm``, ``terms`` and ``counts``, collecting the ``n_members`` smallest ids as ``members``.

    Members always tie on score, so larger ids can never reach the top ``n_members`` hits. Spark drops them before
    the shuffle, which keeps heavily duplicated classes cheap. Rows are sorted by a hash of their bag, and rows with
    equal hashes are compared in full.
    """
    bag_cols = ["norm", "terms", "counts"]
    id_window = Window.partitionBy("bag_hash", *bag_cols).orderBy("doc_id")
    hashed_df = bags_df.select(
        F.col("doc_id").cast("long"), F.xxhash64(*bag_cols).alias("bag_hash"), *bag_cols
    )
    top_members_df = hashed_df.withColumn(
        "place", F.row_number().over(id_window)
    ).filter(F.col("place") <= n_members)
    class_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected_df = top_members_df.withColumn(
        "members", F.collect_list(F.struct("doc_id")).over(class_window)["doc_id"]
    )
    return collected_df.filter(F.col("place") == 1).select(*bag_cols, "members")


def _compute_idf_weights(bags_df: DataFrame, n_documents: int) -> DataFrame:
    doc_freq_df = (
        bags_df.select(F.explode("terms").alias("term_no")).groupBy("term_no").count()
    )
    weight = F.floor(1000 * F.ln(F.lit(2 * n_documents + 2) / (2 * F.col("count") + 1)))
    return doc_freq_df.select("term_no", weight.alias("weight")).filter(
        F.col("weight") > 0
    )


def _length_norm(n_documents: int, n_terms: int, ranking: RankingConfig) -> Column:
    scaled_length = F.col("n_terms").cast("decimal(19)") * (
        ranking.length_percent * n_documents
    )
    return (
        100
        - ranking.length_percent
        + F.call_function("div", scaled_length, F.lit(max(n_terms, 1)))
    )


def _find_top_classes(
    classes_df: DataFrame,
    n_bag_terms: int,
    postings_df: DataFrame,
    ranking: RankingConfig,
    limits: TaskLimits,
) -> DataFrame:
    """Return each task's top classes per item as ``item_id``, ``score`` and ``members``.

    If all items fit in one block, they are broadcast. Otherwise, items are partitioned into blocks and classes into
    strips, and every (strip, block) tile is scored.
    """
    spark = classes_df.sparkSession
    schema = f"item_id {dict(postings_df.dtypes)['item_id']}, score long, members array<long>"
    n_blocks = math.ceil(postings_df.count() / limits.item_terms_per_block)
    if n_blocks <= 1:
        postings_bc = spark.sparkContext.broadcast(postings_df.toArrow())
        return map_partitions(
            classes_df,
            lambda batches: [_BM25Scorer(postings_bc.value, ranking).leaders(batches)],
            schema,
        )

    def score_tile(strip: pa.Table, block: pa.Table) -> dict:
        return _BM25Scorer(block, ranking).leaders(strip.to_batches())

    n_strips = max(
        get_shuffle_partitions(spark),
        math.ceil(n_bag_terms / limits.bag_terms_per_strip),
    )
    n_buckets = {"strip": F.lit(n_strips), "block": F.lit(n_blocks)}

    def assign_tiles(
        df: DataFrame, bucket_col: str, row_hash: Column, replica_col: str
    ) -> DataFrame:
        replicas = F.explode(F.sequence(F.lit(0), n_buckets[replica_col] - 1)).alias(
            replica_col
        )
        return df.select(
            "*", F.pmod(row_hash, n_buckets[bucket_col]).alias(bucket_col), replicas
        ).repartition(n_strips, *n_buckets)

    strips_df = assign_tiles(
        classes_df, "strip", F.hash("norm", "terms", "counts"), "block"
    )
    blocks_df = assign_tiles(postings_df, "block", F.hash("item_id"), "strip")
    return map_cogroups(strips_df, blocks_df, list(n_buckets), score_tile, schema)


class _BM25Scorer:
    """Scores a stream of document classes against an inverted index of one block of items."""

    def __init__(self, postings: pa.Table, ranking: RankingConfig):
        postings = postings.sort_by("term_no")
        items = (
            postings["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self._item_ids = items.dictionary
        self._items = items.indices.to_numpy()
        self._terms = postings["term_no"].to_numpy()
        self._weights = postings["weight"].to_numpy()
        self._ranking = ranking

    def leaders(self, batches: Batches) -> dict:
        """Return each item's top ``n_hits`` classes by score, then smallest member id. These contain all its hits."""
        n_hits = self._ranking.n_hits
        empty = np.zeros(0, np.int64)
        candidates = _build_candidate_table(
            empty, empty, pa.array([], pa.list_(pa.int64()))
        )
        thresholds = np.ones(len(self._item_ids), np.int64)
        for scores, members in self._score(batches):
            if len(scores) >= n_hits:
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -n_hits, axis=0)[-n_hits]
                )
            rows, items = np.nonzero(scores >= thresholds)
            candidates = pa.concat_tables(
                [
                    candidates,
                    _build_candidate_table(
                        items, scores[rows, items], members.take(rows)
                    ),
                ]
            )
            if len(candidates) > 2 * n_hits * len(thresholds):
                candidates, ranks = _top_k_per_item(candidates, n_hits)
                kth_best = candidates.filter(ranks == n_hits - 1)
                thresholds[kth_best["item"].to_numpy()] = kth_best["score"].to_numpy()
        candidates, _ = _top_k_per_item(candidates, n_hits)
        columns = {
            "item_id": self._item_ids.take(candidates["item"]),
            "score": candidates["score"],
            "members": candidates["members"],
        }
        return {
            name: pa.chunked_array(column).combine_chunks()
            for name, column in columns.items()
        }

    def _score(self, batches: Batches) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Yield a (classes, items) score matrix and the class members for each chunk of classes."""
        n_items = len(self._item_ids)
        for batch in batches:
            (terms, sizes), counts = flatten_list_array(
                batch["terms"]
            ), flatten_list_array(batch["counts"])[0].astype(np.int64)
            class_indices = lengths_to_parent_indices(sizes)
            offsets = lengths_to_offsets(sizes)
            damping = self._ranking.saturation_tenths * batch["norm"].to_numpy()
            impacts = 10**9 * counts // (1000 * counts + damping[class_indices])
            starts = np.searchsorted(self._terms, terms)
            stops = np.searchsorted(self._terms, terms, "right")
            for rows in slices_by_cost(
                np.diff(lengths_to_offsets(stops - starts)[offsets]) + n_items,
                _PRODUCTS_PER_BATCH,
            ):
                term_slice = slice(offsets[rows.start], offsets[rows.stop])
                postings = concat_ranges(starts[term_slice], stops[term_slice])
                n_postings = stops[term_slice] - starts[term_slice]
                flat_indices = (
                    np.repeat(
                        (class_indices[term_slice] - rows.start) * n_items, n_postings
                    )
                    + self._items[postings]
                )
                scores = np.zeros((rows.stop - rows.start, n_items), np.int64)
                np.add.at(
                    scores.ravel(),
                    flat_indices,
                    np.repeat(impacts[term_slice], n_postings)
                    * self._weights[postings],
                )
                yield scores, batch["members"][rows]


def _build_candidate_table(
    items: np.ndarray, scores: np.ndarray, members: pa.ListArray
) -> pa.Table:
    members = members.cast(pa.list_(pa.int64()))
    return pa.table(
        {
            "item": items,
            "score": scores,
            "least": pc.list_element(members, 0),
            "members": members,
        }
    )


def _top_k_per_item(candidates: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    """Return the top ``k`` candidates per item and their zero-based ranks within the item."""
    sort_keys = [("item", "ascending"), ("score", "descending"), ("least", "ascending")]
    candidates = candidates.sort_by(sort_keys, null_placement="at_start")
    items = candidates["item"].to_numpy()
    ranks = np.arange(len(items)) - np.searchsorted(items, items)
    return candidates.filter(ranks < k), ranks[ranks < k]
