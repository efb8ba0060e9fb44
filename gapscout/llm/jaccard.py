"""Group near-duplicate documents using an exact Jaccard self-join on word shingles and connected components.

1. Identical texts are deduplicated into one shingle set. Sets with too many unique shingles to match any other
   set are filtered out.
2. The shingles in each remaining set are ordered rarest first. Each set is assigned to the bucket (``family``) of
   one of the most frequent shingles in its prefix. It is also replicated to any higher-ranked bucket where the
   prefix, size and position filters allow a match, so any two similar sets share a bucket.
3. Buckets are split into blocks of bounded size, which are joined by :mod:`gapscout.llm.skip_join`. Each task
   returns a star graph per component rather than all matching pairs.
4. Each bucket's most central set (the anchor) is replicated to all its blocks. This connects the blocks of a very
   large group of near duplicates in linear time.
5. Sets not connected to the anchor (``is_stray``) probe the rest of their bucket in rounds, most central sets
   first. Components are contracted between rounds: sets that have joined the anchor's component stop probing, and
   the rest skip blocks from their own component. Only sets that stay unresolved probe every candidate block.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.llm.arrays import flatten_list_array, splitmix64, to_list_array
from gapscout.llm.skip_join import find_similar_sets
from gapscout.llm.tasks import map_groups, map_texts, map_texts_to_columns, text_digest
from gapscout.llm.words import Characters, split_on_whitespace
from gapscout.operators.components import connected_components
from gapscout.operators.skew import size_aware_join, skew_join
from gapscout.scratch import coalesce_for_row_count, materialize

# Extra fraction of the hash range that the prefilter samples, on top of the fraction by which similar sets may differ.
_PREFILTER_MARGIN = 0.12
# Fixed cost added to each set's shingle count when sizing blocks, which caps the number of tiny sets per block.
_PER_SET_OVERHEAD = 100
# Sentinel ``side`` for sets whose component is too small for dedicated blocks. Never a valid set id.
_MIXED_COMPONENTS = -1


@dataclass(frozen=True)
class ShingleConfig:
    """Two texts are linked if their ``n_words``-word shingle sets have at least ``min_percent`` Jaccard similarity."""

    n_words: int = 5
    min_percent: int = 80
    shingles_per_block: int = 500_000

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("n_words must be positive and min_percent from 1 to 100")


def find_near_duplicate_groups(
    documents: DataFrame,
    rule: ShingleConfig = ShingleConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each document.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``n_words`` words
    produces one shingle. A null text or one with no words has no shingles and is never linked. Duplicate rows are
    linked to each other. Null ids are ignored when labelling components, so ``component_id`` is null only if every
    id in the component is null. Other columns are ignored, and empty input returns no rows. Very long texts are
    processed without chunking, so memory use grows with text length.

    ``count_links`` adds ``n_links``, the number of other documents linked to each document. Counting must visit
    every link, so unlike grouping it takes quadratic time on a group of distinct near duplicates.
    """
    doc_stats = _summarize_documents(documents, rule)
    result = skew_join(
        doc_stats,
        _cluster_texts(documents, doc_stats, rule, count_links),
        "digest",
        "left",
    )
    n_links = [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    return result.select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        *n_links,
    )


def drop_near_duplicates(
    documents: DataFrame, rule: ShingleConfig = ShingleConfig()
) -> DataFrame:
    """Keep one row with the smallest id per :func:`find_near_duplicate_groups` group, preserving all columns."""
    groups = _cluster_texts(
        documents, _summarize_documents(documents, rule), rule, count_links=False
    )
    rows = documents.select(text_digest().alias("digest"), F.struct("*").alias("row"))
    rows = size_aware_join(
        rows, groups.select("digest", "first_id", "first_digest"), "digest", "left"
    )
    is_first = (F.col("digest") == F.col("first_digest")) & F.col(
        "row.doc_id"
    ).eqNullSafe(F.col("first_id"))
    singletons = rows.filter(F.col("first_digest").isNull())
    return singletons.unionByName(
        rows.filter(is_first).dropDuplicates(["digest"])
    ).select("row.*")


def _summarize_documents(documents: DataFrame, rule: ShingleConfig) -> DataFrame:
    def count_shingles(texts: list[str]) -> pa.Array:
        return pa.array(
            [len(shingles) for shingles in _compute_shingle_sets(texts, rule.n_words)],
            pa.int64(),
        )

    n_shingles = map_texts(count_shingles, "long").alias("n_shingles")
    return materialize(
        documents.select("doc_id", text_digest().alias("digest"), n_shingles)
    )


def _cluster_texts(
    documents: DataFrame, doc_stats: DataFrame, rule: ShingleConfig, count_links: bool
) -> DataFrame:
    """Return ``digest``, ``first_id``, ``first_digest`` and ``n_links`` for each text in a group of multiple rows."""
    doc_stats = doc_stats.filter(F.col("n_shingles") > 0)
    sets = _prefilter_shingle_sets(documents, doc_stats, rule)
    assignments = _assign_families(sets, rule)
    if count_links:
        edges = _join_across_blocks(
            assignments, assignments.filter("is_member"), sets, rule
        )
    else:
        edges = _link_unresolved_sets(
            _join_within_blocks(assignments, sets, rule), assignments, sets, rule
        )

    edges = edges.withColumnsRenamed({"set_id": "node", "centre": "neighbour"})
    components = connected_components(
        edges.select("node", "digest", "n_links"), edges, n_edges := edges.count()
    )
    texts = doc_stats.unionByName(components, allowMissingColumns=True).groupBy(
        "digest"
    )
    texts = texts.agg(
        F.min("doc_id").alias("doc_id"),
        F.count("n_shingles").alias("copies"),
        F.max("component").alias("component"),
        (total("n_links") + F.count("n_shingles") - 1).alias("n_links"),
    )
    group_key = F.coalesce(F.col("component").cast("string"), F.hex("digest"))
    members = texts.filter("component IS NOT NULL OR copies > 1").withColumn(
        "group", group_key
    )
    members = materialize(members, n_rows := doc_stats.count() + n_edges)
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    groups = members.groupBy("group").agg(
        first_doc["doc_id"].alias("first_id"),
        first_doc["digest"].alias("first_digest"),
        F.sum("copies").alias("n_rows"),
    )
    grouped = skew_join(members, groups.filter(F.col("n_rows") > 1), "group")
    return materialize(
        grouped.select("digest", "first_id", "first_digest", "n_links"), n_rows
    )


def _prefilter_shingle_sets(
    documents: DataFrame, doc_stats: DataFrame, rule: ShingleConfig
) -> DataFrame:
    """Return the ``shingles`` and a generated ``set_id`` for each text that could match a different text.

    A shingle unique to one text can't be part of any intersection. Counting these in a sample of the hash range is
    enough to rule out most texts. The remaining texts are returned with their full shingle sets.
    """
    texts = documents.select(text_digest().alias("digest"), "text")
    text_hash = F.xxhash64("digest").alias("owner")
    share = min(1.0, 1 - rule.min_percent / 100 + _PREFILTER_MARGIN)
    postings = _with_shingles(texts.select(text_hash, "text"), rule, share).select(
        "owner", F.explode("shingles").alias("shingle")
    )
    shingle_owners = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_shingles = shingle_owners.filter("owner = last_owner").select("owner")
    sizes = doc_stats.select(text_hash, F.hash("digest").alias("check"), "n_shingles")
    by_text = sizes.unionByName(unique_shingles, allowMissingColumns=True).groupBy(
        "owner"
    )
    n_shared = F.max("n_shingles") - F.count_if(F.col("check").isNull())
    # A collision on the owner hash mixes the counts of two texts, so neither can be ruled out.
    may_link = (n_shared * 100 >= F.max("n_shingles") * rule.min_percent) | (
        F.min("check") < F.max("check")
    )
    (n_shingles,) = doc_stats.agg(total("n_shingles")).first()
    candidate_keys = (
        by_text.agg(may_link.alias("may_link")).filter("may_link").select("owner")
    )

    candidates = size_aware_join(
        texts.select("*", text_hash),
        materialize(candidate_keys, int(share * n_shingles)),
        "owner",
        "left_semi",
    )
    candidates = coalesce_for_row_count(
        candidates.groupBy("digest", "text").agg(F.count("*").alias("copies")),
        n_shingles,
    )
    sets = _with_shingles(candidates, rule)
    return materialize(
        sets.withColumns(
            {"size": F.size("shingles"), "set_id": F.monotonically_increasing_id()}
        )
    )


def _assign_families(sets: DataFrame, rule: ShingleConfig) -> DataFrame:
    """Assign each set to its primary bucket (``family``), with replicas (``is_member`` false) in candidate buckets.

    ``reach`` is an upper bound on the set's overlap with any other set. ``centrality`` measures how early the
    shingle of its primary bucket appears in the ordered set.
    """
    postings = sets.select(
        "set_id", F.col("size").cast("long"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") > 1)
    )
    set_window = Window.partitionBy("set_id")
    remaining = (
        F.row_number()
        .over(set_window.orderBy(F.desc("n_sets"), F.desc("shingle")))
        .cast("long")
    )
    ranked = skew_join(postings, shared_shingles, "shingle").withColumn(
        "remaining", remaining
    )
    prefixes = ranked.filter(
        F.col("remaining") * 100 >= F.col("size") * rule.min_percent
    )
    # Among shingles of similar frequency, pick the earliest, because near duplicates agree on that one.
    primary_bucket = F.max(
        F.struct(F.floor(F.log(4.0, "n_sets")).alias("rank"), "remaining", "shingle")
    ).over(set_window)
    prefixes = prefixes.withColumns(
        {"home": primary_bucket, "reach": F.max("remaining").over(set_window)}
    )
    family = F.col("home.shingle").alias("family")
    columns = ["set_id", "size", "reach"]
    centrality = (F.col("home.remaining") / F.col("size")).alias("centrality")
    prefixes = materialize(
        prefixes.select(
            *columns, "shingle", "remaining", "home.rank", family, centrality
        )
    )

    bucket_bounds = prefixes.groupBy(
        "shingle", F.col("rank").alias("host_rank"), F.col("family").alias("host")
    )
    bucket_bounds = bucket_bounds.agg(
        F.min("size").alias("least_size"), F.max("remaining").alias("most_reach")
    )
    is_member = F.col("host") == F.col("family")
    is_replica = (
        F.array("host_rank", "host") > F.array("rank", "family")
    ) & _passes_overlap_filter("remaining", rule)
    assignments = skew_join(prefixes, bucket_bounds, "shingle").filter(
        is_member | is_replica
    )
    assignments = assignments.select(
        *columns,
        "centrality",
        F.col("host").alias("family"),
        is_member.alias("is_member"),
    )
    return materialize(assignments.distinct(), prefixes.count()).withColumn(
        "side", F.lit(_MIXED_COMPONENTS)
    )


def _passes_overlap_filter(reach: str, rule: ShingleConfig) -> Column:
    """Build the size and position filter between a set and a group summarized by ``least_size`` and ``most_reach``."""
    combined_size = F.col("size") + F.col("least_size")
    return (
        F.least(reach, "most_reach") * (100 + rule.min_percent)
        >= combined_size * rule.min_percent
    )


def _join_within_blocks(
    assignments: DataFrame, sets: DataFrame, rule: ShingleConfig
) -> DataFrame:
    anchor = F.max(F.struct("is_member", "centrality", "set_id"))["set_id"].alias(
        "anchor"
    )
    buckets = assignments.groupBy("family").agg(
        F.count("*").alias("n_seats"), _block_count(rule).alias("n_blocks"), anchor
    )
    assignments = skew_join(assignments, buckets.filter(F.col("n_seats") > 1), "family")
    is_anchor = (F.col("set_id") == F.col("anchor")) & (F.col("n_blocks") > 1)
    block_ids = F.when(
        is_anchor, F.sequence(F.lit(0), F.col("n_blocks") - 1)
    ).otherwise(F.array(_hash_block_id()))
    placed = assignments.select(
        "family",
        "set_id",
        "is_member",
        is_anchor.alias("is_anchor"),
        F.explode(block_ids),
    )
    placed = placed.withColumns(
        {"asks": F.lit(True), "answers": F.lit(True)}
    ).withColumnRenamed("col", "block")
    return _join_tiles(placed, ["family", "block"], sets, rule)


def _link_unresolved_sets(
    edges: DataFrame, assignments: DataFrame, sets: DataFrame, rule: ShingleConfig
) -> DataFrame:
    """Extend ``edges`` to connect each unresolved set (``is_stray``) to the sets it matches.

    Each assignment is on the build side in one round, where it is probed by all sets that are still unresolved. A
    link is therefore skipped only if its endpoints are already connected. Replicas are on the build side too, since
    one connected to the anchor may be an unresolved set's only match. The first round has about as many probe rows
    as there are assignments, and the budget doubles each round, which keeps the number of rounds small.
    """
    if (
        unresolved := edges.filter("is_stray").select("family", "set_id", "is_stray")
    ).isEmpty():
        return edges
    budget = n_assignments = assignments.count()
    assignments = assignments.join(unresolved, ["family", "set_id"], "left").fillna(
        {"is_stray": False}
    )
    assignments = materialize(
        assignments.withColumn("is_waiting", F.lit(True)), n_assignments
    )
    # Break ties by hash so that sets with equal centrality aren't all scheduled in the same round.
    priority = F.col("centrality") + F.hash("set_id") / 2.0**52
    while True:
        n_pending_blocks = F.ceil(
            F.sum(F.when(F.col("is_waiting"), F.col("size") + _PER_SET_OVERHEAD))
            / rule.shingles_per_block
        )
        pending_buckets = (
            assignments.groupBy("family")
            .agg((F.count_if("is_stray") * n_pending_blocks).alias("n_asks"))
            .filter("n_asks > 0")
        )
        if not (n_probes := pending_buckets.agg(total("n_asks")).first()[0]):
            return edges
        build_side = skew_join(
            assignments.filter("is_waiting"), pending_buckets, "family", "left_semi"
        )
        if n_probes <= budget:
            return edges.unionByName(
                _join_across_blocks(
                    assignments.filter("is_stray"), build_side, sets, rule
                )
            )

        thresholds = build_side.groupBy("family").agg(
            F.percentile_approx(priority, 1 - budget / n_probes).alias("bar")
        )
        assignments = materialize(
            skew_join(assignments, thresholds, "family"), n_assignments
        )
        is_scheduled = F.col("is_waiting") & (priority >= F.col("bar"))
        edges = edges.unionByName(
            _join_across_blocks(
                assignments.filter("is_stray"),
                assignments.filter(is_scheduled),
                sets,
                rule,
            )
        )
        assignments = assignments.withColumn(
            "is_waiting", F.col("is_waiting") & ~is_scheduled
        ).drop("bar")
        assignments = _contract_components(assignments, edges, rule, n_assignments)
        budget = 2 * budget


def _contract_components(
    assignments: DataFrame, edges: DataFrame, rule: ShingleConfig, n_assignments: int
) -> DataFrame:
    """Clear ``is_stray`` for sets connected to their anchor, and set ``side`` to the id of each large component."""
    links = edges.withColumnsRenamed({"set_id": "node", "centre": "neighbour"})
    labelled = connected_components(
        assignments.withColumn("node", F.col("set_id")), links, edges.count()
    )
    labelled = materialize(labelled.drop("node", "side"), n_assignments)
    side = (
        F.when(_block_count(rule) > 1, F.col("component"))
        .otherwise(_MIXED_COMPONENTS)
        .alias("side")
    )
    components = labelled.groupBy("family", "component").agg(
        F.bool_and("is_stray").alias("is_stray"), side
    )
    contracted = skew_join(
        labelled.drop("is_stray"), components, ["family", "component"]
    )
    return materialize(contracted.drop("component"), n_assignments)


def _join_across_blocks(
    probe_side: DataFrame, build_side: DataFrame, sets: DataFrame, rule: ShingleConfig
) -> DataFrame:
    """Join the two sides per bucket, skipping blocks that fail the overlap filter or are in the probe's component."""

    def assign_blocks(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        block_counts = df.groupBy(*keys).agg(_block_count(rule).alias("n_blocks"))
        return skew_join(df, block_counts, keys).withColumn(
            output_col, _hash_block_id()
        )

    group_keys = ["family", "block_side", "size_class"]
    block_keys = [*group_keys, "block"]
    tile_keys = [*group_keys, "block", "strip"]
    build_side = build_side.withColumns(
        {"block_side": F.col("side"), "size_class": F.floor(F.log(1.02, "size"))}
    )
    build_side = materialize(assign_blocks(build_side, group_keys, "block"))
    bounds = build_side.groupBy(*block_keys).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    probe_rows = skew_join(
        assign_blocks(probe_side, ["family"], "strip"), bounds, "family"
    )
    may_cross_components = (F.col("side") != F.col("block_side")) | (
        F.col("side") == _MIXED_COMPONENTS
    )
    probe_rows = materialize(
        probe_rows.filter(
            _passes_overlap_filter("reach", rule) & may_cross_components
        ).select(*tile_keys, "set_id", "is_member")
    )
    build_rows = skew_join(
        build_side, probe_rows.select(*tile_keys).distinct(), block_keys
    ).select(*probe_rows.columns)
    placed = probe_rows.withColumn("asks", F.lit(True)).unionByName(
        build_rows.withColumn("asks", F.lit(False))
    )
    return _join_tiles(
        placed.withColumns({"answers": ~F.col("asks"), "is_anchor": F.lit(False)}),
        tile_keys,
        sets,
        rule,
    )


def _block_count(rule: ShingleConfig) -> Column:
    return F.least(
        F.count("*"),
        F.ceil(F.sum(F.col("size") + _PER_SET_OVERHEAD) / rule.shingles_per_block),
    )


def _hash_block_id() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))


def _join_tiles(
    placed: DataFrame, tile: list[str], sets: DataFrame, rule: ShingleConfig
) -> DataFrame:
    with_shingles = placed.join(
        sets.select("set_id", "digest", "copies", "shingles"), "set_id"
    )
    schema = "family long, set_id long, digest binary, centre long, is_stray boolean, n_links long"
    return materialize(
        map_groups(
            with_shingles,
            tile,
            partial(_find_tile_components, min_percent=rule.min_percent),
            schema,
        )
    )


def _find_tile_components(tile: pa.Table, min_percent: int) -> dict:
    """Label each set with the smallest id in its component within the tile, and flag those disconnected from the anchor."""
    tile = tile.sort_by("set_id")
    ids, copies, is_probe, is_build, is_member, is_anchor = (
        tile[name].to_numpy()
        for name in ("set_id", "copies", "asks", "answers", "is_member", "is_anchor")
    )
    labels = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for probe_idx, matches in find_similar_sets(
        *flatten_list_array(tile["shingles"]), is_probe, min_percent
    ):
        matched_labels = labels[matches]
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, np.unique(matched_labels))] = matched_labels.min()
        matches = matches[is_build[matches] & (ids[matches] != ids[probe_idx])]
        n_links[probe_idx] += copies[matches].sum()
        if not is_member[probe_idx]:
            n_links[matches] += copies[probe_idx]
    is_unresolved = ~np.isin(labels, labels[is_anchor]) & is_anchor.any()
    result_columns = {"centre": labels, "is_stray": is_unresolved, "n_links": n_links}
    return {
        name: tile[name] for name in ("family", "set_id", "digest")
    } | result_columns


def _with_shingles(
    texts: DataFrame, rule: ShingleConfig, share: float = 1.0
) -> DataFrame:
    """Replace ``text`` with ``shingles``, its distinct shingle hashes in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(int(share * 2**64) - 1)

    def hash_shingles(batch: list[str]) -> dict:
        sets = [
            shingles[shingles <= max_hash]
            for shingles in _compute_shingle_sets(batch, rule.n_words)
        ]
        return {
            "shingles": to_list_array(
                np.concatenate(sets).view(np.int64),
                [len(shingles) for shingles in sets],
            )
        }

    return map_texts_to_columns(texts, hash_shingles, "shingles array<long>")


def _compute_shingle_sets(texts: list[str], n_words: int) -> list[np.ndarray]:
    words = split_on_whitespace(Characters(texts))
    # Zero-pad each text so that one shorter than n_words still produces a single shingle.
    padded = np.zeros(len(words.hashes) + (len(texts) + 1) * n_words, np.uint64)
    padded[np.arange(len(words.hashes)) + words.owners * n_words] = words.hashes
    shingles = np.zeros(len(padded) - n_words, np.uint64)
    for offset in range(n_words):
        shingles = splitmix64(shingles + padded[offset : offset + len(shingles)])
    starts = words.offsets[:-1] + np.arange(len(texts)) * n_words
    stops = starts + np.maximum(words.counts - n_words + 1, words.counts > 0)
    is_first_occurrence = np.ones(len(shingles), bool)
    for start, stop in (bounds := list(zip(starts.tolist(), stops.tolist()))):
        shingles[start:stop].sort()
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[starts] = True
    return [
        shingles[start:stop][is_first_occurrence[start:stop]] for start, stop in bounds
    ]
