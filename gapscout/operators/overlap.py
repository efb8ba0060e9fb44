"""Estimate the union and intersection cardinalities of very large sets with theta sketches.

A sketch keeps the smallest hashes of a set, so it has a bounded size, is built map-side and ignores duplicates.
Unlike HyperLogLog sketches, theta sketches can be intersected. They can be stored, for example per day, and merged
over any longer period without rescanning the source rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.operators.skew import tiled_join
from gapscout.scratch import materialize

# Sets of up to 2 ** 15 members are counted exactly. For larger sets, the standard error is at most 0.6% of the
# union, and a sketch stays below 512 KB.
PRECISION = 15
_SKETCHES_PER_BLOCK = 32


def sketch_agg(column: Column | str, precision: int = PRECISION) -> Column:
    """Aggregate the distinct non-null values of ``column`` into a theta sketch."""
    # Hash the values first, because a sketch ignores empty strings.
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), precision
    )


def build_sketches(
    df: DataFrame, keys: Sequence[str], column: Column | str, precision: int = PRECISION
) -> DataFrame:
    """Group by ``keys`` and build a ``sketch`` of the distinct non-null values of ``column``."""
    return df.groupBy(*keys).agg(sketch_agg(column, precision).alias("sketch"))


def merge_sketches(
    sketches: DataFrame, keys: Sequence[Column | str], precision: int = PRECISION
) -> DataFrame:
    """Roll sketches up to coarser ``keys``, returning the ``sketch`` of each group's union."""
    return sketches.groupBy(*keys).agg(
        F.theta_union_agg("sketch", precision).alias("sketch")
    )


def estimate_pairwise_overlap(
    sketches: DataFrame,
    group_keys: Sequence[str],
    id_col: str,
    precision: int = PRECISION,
) -> DataFrame:
    """Estimate four cardinalities for each pair of sets in a group, identified by ``id_col`` < ``other``.

    The estimates ``n_own``, ``n_other``, ``n_either`` and ``n_shared`` are clamped to be consistent: the union lies
    between the larger set and the sum of both, and the intersection is at most the smaller set. A tiled join
    distributes the pairs of a large group across tasks.
    """
    left = materialize(
        sketches.select(
            *group_keys,
            id_col,
            "sketch",
            F.theta_sketch_estimate("sketch").alias("n_own"),
        )
    )
    right = left.toDF(*group_keys, "other", "other_sketch", "n_other")
    pairs = tiled_join(left, right, group_keys, _SKETCHES_PER_BLOCK).filter(
        F.col(id_col) < F.col("other")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "other_sketch", precision)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "other_sketch")
    )
    return pairs.select(
        *group_keys,
        id_col,
        "other",
        "n_own",
        "n_other",
        F.least(
            F.greatest(union_size, "n_own", "n_other"),
            F.col("n_own") + F.col("n_other"),
        ).alias("n_either"),
        F.least(intersection_size, "n_own", "n_other").alias("n_shared"),
    )


def estimate_turnover(
    sketches: DataFrame, group_keys: Sequence[str], period_col: str
) -> DataFrame:
    """Estimate the retained, returning, new and churned members for each group and period.

    Of the ``n_members``, ``n_kept`` were in the group's ``previous`` observed period, ``n_returned`` only in earlier
    periods and ``n_new`` in none. These three sum to ``n_members``, and all members are new in a group's first period.
    ``n_lost`` counts the previous period's members that are now absent. The input must have one sketch per group and
    period, and tasks process only these sketches.
    """
    period_window = Window.partitionBy(*group_keys).orderBy(period_col)
    history_cols = {
        "previous": F.lag(period_col).over(period_window),
        "last": F.lag("sketch").over(period_window),
        "ever": F.theta_union_agg("sketch", PRECISION).over(
            period_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    n_members = F.theta_sketch_estimate("sketch")

    def estimate_or_zero(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))

    n_kept = F.least(
        estimate_or_zero(F.theta_intersection("sketch", "last")),
        n_members,
        estimate_or_zero(F.col("last")),
    )
    n_new = F.least(
        estimate_or_zero(F.theta_difference("sketch", "ever")),
        F.col("n_members") - F.col("n_kept"),
    )
    with_counts = sketches.withColumns(history_cols).withColumns(
        {"n_members": n_members, "n_kept": n_kept}
    )
    return with_counts.withColumn("n_new", n_new).select(
        *group_keys,
        period_col,
        "previous",
        "n_members",
        "n_kept",
        (F.col("n_members") - F.col("n_kept") - F.col("n_new")).alias("n_returned"),
        "n_new",
        (estimate_or_zero(F.col("last")) - F.col("n_kept")).alias("n_lost"),
    )
