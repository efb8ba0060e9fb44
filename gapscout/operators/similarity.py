"""Exact Jaccard similarity joins on keyword sets, without an all-pairs comparison.

Identical sets are deduplicated before comparison. Each set's tokens are sorted in one global order, rarest first,
so similar sets must overlap within their prefixes (prefix filtering, Chaudhuri et al. 2006). Most sets
need at least two shared tokens to be similar, and are joined on *pairs* of prefix tokens (Wang et al.
2012), so even a token that occurs in a third of all texts generates no candidate pairs by itself.
"""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import jaccard
from gapscout.operators.skew import tiled_join
from gapscout.scratch import materialize

# Larger sets are joined on single tokens, because the number of token pairs grows quadratically with set size.
_MAX_PAIRED_TOKENS = 24
# Only this many of the most frequent tokens are broadcast for sorting; the rest are treated as equally rare.
_MAX_RANKED_TOKENS = 200_000


def with_set_id(texts: DataFrame) -> DataFrame:
    """Drop rows without ``tokens`` and add a ``set_id`` hash that is the same for identical sets."""
    set_id = F.unhex(F.md5(F.array_join(F.sort_array("tokens"), " ")))
    return texts.filter(F.size("tokens") > 0).withColumn("set_id", set_id)


def similarity_join(
    left: DataFrame, right: DataFrame, min_similarity: float
) -> DataFrame:
    """Return every pair of left and right rows with similar ``tokens``, along with their ``similarity``.

    Both inputs are scanned several times, and must have no column in common other than ``tokens``.
    """
    left = with_set_id(left)
    right = with_set_id(right)
    tagged = _tag_join_sides(left, on_left=True, on_right=False).union(
        _tag_join_sides(right, on_left=False, on_right=True)
    )
    return expand_set_pairs(
        left, _find_similar_sets(tagged, min_similarity, wanted=F.lit(True)), right
    )


def similarity_self_join(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return each pair of distinct, similar sets in :func:`with_set_id` output, with the lower ID as ``left_id``."""
    is_ordered = F.col("left_id") < F.col("right_id")
    return _find_similar_sets(
        _tag_join_sides(texts, on_left=True, on_right=True),
        min_similarity,
        wanted=is_ordered,
    )


def expand_set_pairs(
    left: DataFrame, set_pairs: DataFrame, right: DataFrame
) -> DataFrame:
    """Join ``left_id`` and ``right_id`` pairs back to the matching rows of :func:`with_set_id` output."""
    left_rows = left.drop("tokens").withColumnRenamed("set_id", "left_id")
    right_rows = right.drop("tokens").withColumnRenamed("set_id", "right_id")
    pairs = tiled_join(
        tiled_join(left_rows, materialize(set_pairs), ["left_id"]),
        right_rows,
        ["right_id"],
    )
    return pairs.drop("left_id", "right_id")


def required_overlap(left_size: int, right_size: int, threshold: Fraction) -> int:
    """Return the number of tokens that two sets of these sizes must share to meet the Jaccard threshold."""
    return math.ceil(threshold / (1 + threshold) * (left_size + right_size))


def has_required_overlap(
    n_shared: Column, n_left: Column, n_right: Column, threshold: Fraction
) -> Column:
    return n_shared / (n_left + n_right) >= float(threshold / (1 + threshold))


def are_similar(left: str, right: str, threshold: Fraction) -> Column:
    return has_required_overlap(
        F.size(F.array_intersect(left, right)), F.size(left), F.size(right), threshold
    )


def sort_tokens_by_frequency(texts: DataFrame) -> DataFrame:
    """Drop rows without ``tokens`` and sort each row's tokens rarest first, as :func:`build_signatures` requires."""
    texts = with_set_id(texts)
    sets = _sort_distinct_sets_by_frequency(
        _tag_join_sides(texts, on_left=True, on_right=True)
    ).select("set_id", "tokens")
    return texts.drop("tokens").join(sets, "set_id").drop("set_id")


def build_signatures(threshold: Fraction, is_left: bool) -> Column:
    """Build a set's join keys, each a ``signature`` with an upper bound on the overlap as ``reach``.

    Similar left and right sets share at least one signature.
    """
    return F.concat(
        _build_pair_signatures(threshold),
        _build_single_token_signatures(threshold, is_left),
    )


def _tag_join_sides(texts: DataFrame, on_left: bool, on_right: bool) -> DataFrame:
    return texts.select(
        "set_id",
        "tokens",
        F.lit(on_left).alias("on_left"),
        F.lit(on_right).alias("on_right"),
    )


def _find_similar_sets(
    tagged: DataFrame, min_similarity: float, wanted: Column
) -> DataFrame:
    """Return the pairs of left and right sets that meet ``min_similarity`` and satisfy the ``wanted`` predicate."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(str(min_similarity))
    sets = materialize(_sort_distinct_sets_by_frequency(tagged))

    def select_side(side: str) -> DataFrame:
        return sets.filter(f"on_{side}").select(
            F.col("set_id").alias(f"{side}_id"), "tokens"
        )

    def explode_signatures(side: str) -> DataFrame:
        signatures = F.inline(
            build_signatures(threshold, is_left=side == "left")
        ).alias("signature", f"{side}_reach")
        return (
            select_side(side)
            .withColumn(f"{side}_size", F.size("tokens"))
            .select(f"{side}_id", f"{side}_size", signatures)
        )

    positional_filter = has_required_overlap(
        F.least("left_reach", "right_reach"),
        F.col("left_size"),
        F.col("right_size"),
        threshold,
    )
    return (
        tiled_join(
            explode_signatures("left"), explode_signatures("right"), ["signature"]
        )
        .filter(wanted & positional_filter)
        .select("left_id", "right_id")
        .distinct()
        .join(select_side("left").withColumnRenamed("tokens", "left_tokens"), "left_id")
        .join(
            select_side("right").withColumnRenamed("tokens", "right_tokens"), "right_id"
        )
        .filter(are_similar("left_tokens", "right_tokens", threshold))
        .select(
            "left_id",
            "right_id",
            jaccard("left_tokens", "right_tokens").alias("similarity"),
        )
    )


def _sort_distinct_sets_by_frequency(tagged: DataFrame) -> DataFrame:
    """Deduplicate the sets and sort each set's tokens by ascending global frequency."""
    counts = (
        tagged.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("frequency"))
    )
    top_tokens = counts.orderBy(F.desc("frequency"), "token").limit(_MAX_RANKED_TOKENS)
    sets = tagged.groupBy("set_id").agg(
        F.bool_or("on_left").alias("on_left"),
        F.bool_or("on_right").alias("on_right"),
        F.any_value("tokens").alias("tokens"),
    )
    # The broadcast join preserves the partitioning by set_id, so regrouping needs no shuffle.
    ranked = sets.withColumn("token", F.explode("tokens")).join(
        F.broadcast(top_tokens), "token", "left"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("frequency", "token")))[
        "token"
    ]
    return ranked.groupBy("set_id", "on_left", "on_right").agg(
        sorted_tokens.alias("tokens")
    )


def _prefix_tokens(threshold: Fraction, n_shared: int) -> Column:
    """Return the prefix that must contain the first ``n_shared`` tokens shared with any similar set."""
    size = F.size("tokens")
    min_overlap = F.ceil(
        size.cast("long") * threshold.numerator / threshold.denominator
    ).cast("int")
    return F.slice("tokens", 1, size - min_overlap + n_shared)


def _build_signature(
    parts: Sequence[Column], n_tokens: int, last_position: Column
) -> Column:
    """Build a join key, with the maximum possible overlap if its tokens are the first shared ones."""
    max_overlap = n_tokens + F.size("tokens") - last_position - 1
    return F.struct(F.xxhash64(*parts).alias("signature"), max_overlap.alias("reach"))


def _build_pair_signatures(threshold: Fraction) -> Column:
    prefix = _prefix_tokens(threshold, 2)

    def pair_with_preceding(token: Column, position: Column) -> Column:
        return F.transform(
            F.slice("tokens", 1, position),
            lambda preceding: _build_signature([preceding, token], 2, position),
        )

    pairs = F.flatten(F.transform(prefix, pair_with_preceding))
    return F.when(F.size("tokens") <= _MAX_PAIRED_TOKENS, pairs).otherwise(F.array())


def _build_single_token_signatures(threshold: Fraction, is_left: bool) -> Column:
    """Build signatures for the sizes that token pairs don't cover: very small sets, and matches with a large set.

    Each signature includes the left and right set sizes, so it only matches sets of the intended size.
    """
    large_size = _MAX_PAIRED_TOKENS + 1

    def needs_single_token(size: int, other_size: int) -> bool:
        passes_length_filter = min(size, other_size) >= threshold * max(
            size, other_size
        )
        return passes_length_filter and (
            large_size in (size, other_size)
            or required_overlap(size, other_size, threshold) == 1
        )

    sizes = range(1, large_size + 1)
    other_sizes_by_size = [
        [other_size for other_size in sizes if needs_single_token(size, other_size)]
        for size in sizes
    ]
    size = F.least(F.size("tokens"), F.lit(large_size))
    other_sizes = F.element_at(
        F.from_json(F.lit(json.dumps(other_sizes_by_size)), "array<array<int>>"), size
    )

    def build_for_size(other_size: Column) -> Column:
        size_pair = (size, other_size) if is_left else (other_size, size)
        return F.transform(
            _prefix_tokens(threshold, 1),
            lambda token, position: _build_signature([token, *size_pair], 1, position),
        )

    return F.flatten(F.transform(other_sizes, build_for_size))
