"""Aggregate over several grouping sets in one pass, with exact distinct counts at each level.

Grouping sets replicate every row once per level. The input is therefore pre-aggregated map-side to one row per
finest-grain group and counted value, and only those rows are replicated. Before that, the first occurrence of each
value is flagged in every group of every level. A distinct count is then a count of flags, which each task aggregates
locally: the replicated rows are never shuffled, and even the grand total doesn't send its values to a single task.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.operators.overlap import PRECISION, sketch_agg
from gapscout.operators.ranking import with_running_totals
from gapscout.operators.skew import lookup_join
from gapscout.scratch import materialize
from gapscout.session import get_shuffle_partitions

GroupingSets = Sequence[Sequence[str]]


def cube(dimensions: Sequence[str]) -> GroupingSets:
    """Return the grouping sets of a cube: every subset of the dimensions."""
    return [
        grouping_set
        for size in range(len(dimensions) + 1)
        for grouping_set in combinations(dimensions, size)
    ]


def rollup(dimensions: Sequence[str]) -> GroupingSets:
    """Return the grouping sets of a rollup: every prefix of the dimensions, starting with the empty one."""
    return [dimensions[:size] for size in range(len(dimensions) + 1)]


def total_level(dimensions: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Return the grouping ID: one bit set per rolled-up dimension, with the first dimension most significant."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(dimensions))
        if name not in grouping_set
    )


def compute_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: GroupingSets,
    sum_cols: Sequence[str] = (),
    distinct: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group in each grouping set, with ``n_rows``, sums of ``sum_cols`` and ``distinct`` counts.

    A rolled-up dimension is null, and :func:`total_level` distinguishes it from a null in the data, which is grouped
    like any other value. Nulls count as 0 in sums and are excluded from distinct counts. Empty input returns no rows.
    """
    distinct, sets_by_id, counts = (
        distinct or {},
        _index_by_grouping_id(dimensions, grouping_sets),
        {},
    )
    grouped = df.groupBy(
        *dimensions, *(value.alias(name) for name, value in distinct.items())
    )
    partials = grouped.agg(
        F.count("*").alias("n_rows"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    for name in distinct:
        flag_cols = {level: f"_counts_{len(counts)}_at_{level}" for level in sets_by_id}
        # Use an explicit partition count: each sort buffers another copy of a task's rows, which AQE doesn't expect.
        partials = partials.repartition(get_shuffle_partitions(df.sparkSession), name)
        partials = partials.withColumns(
            {
                flag_cols[level]: flag
                for level, flag in _first_occurrence_flags(name, sets_by_id).items()
            }
        )
        is_flagged = F.coalesce(
            *(
                F.when(F.grouping_id() == level, F.col(flag_col))
                for level, flag_col in flag_cols.items()
            )
        )
        counts[name] = F.count_if(is_flagged)
    return _aggregate_grouping_sets(
        partials, dimensions, grouping_sets, sum_cols, counts
    )


def compute_approx_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: GroupingSets,
    sum_cols: Sequence[str],
    distinct: Mapping[str, Column],
    precision: int = PRECISION,
) -> DataFrame:
    """Like :func:`compute_subtotals`, with exact sums but ``distinct`` counts estimated from theta sketches.

    Only one row per finest-grain group is replicated across the grouping sets, regardless of its cardinality or the
    number of counted columns. Counts are exact up to ``2 ** precision``, and never exceed ``n_rows``.
    """
    partials = df.groupBy(*dimensions).agg(
        F.count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in sum_cols),
        *(sketch_agg(value, precision).alias(name) for name, value in distinct.items()),
    )
    estimates = {
        name: F.theta_sketch_estimate(F.theta_union_agg(name, precision))
        for name in distinct
    }
    counts = {
        name: F.least(estimate, total("n_rows")) for name, estimate in estimates.items()
    }
    return _aggregate_grouping_sets(
        partials, dimensions, grouping_sets, sum_cols, counts
    )


def build_drill_down(
    df: DataFrame,
    hierarchy: Sequence[str],
    sum_cols: Sequence[str] = (),
    by: str = "n_rows",
) -> DataFrame:
    """Build the rollup of ``hierarchy`` as a tree, ranking each node among its siblings on the ``by`` measure.

    A node's ``depth`` is the number of dimensions it is grouped by, including those whose value is null. ``rank`` is 1
    for the largest sibling, with ties broken by ascending value, nulls first. ``share`` is the node's fraction of its
    parent, and ``running_share`` is the cumulative share in rank order; both are null for the root and when the
    parent's total is 0. A parent with very many children is ranked in chunks. Empty input returns no rows.
    """
    if by not in ("n_rows", *sum_cols):
        raise ValueError("nodes are ranked by n_rows or by one of the sums")

    def build_path_key(depth: Column) -> Column:
        segments = (
            F.when(depth > position, F.col(name)).alias(name)
            for position, name in enumerate(hierarchy)
        )
        return F.struct(depth.alias("depth"), *segments).alias("parent")

    nodes = compute_subtotals(df, hierarchy, rollup(hierarchy), sum_cols)
    nodes = materialize(
        nodes.select(
            (len(hierarchy) - F.bit_count("total_level")).alias("depth"),
            *nodes.columns[1:],
        )
    )
    running_measures = {"rank": F.lit(1), "so_far": F.col(by)}
    sort_order = [F.desc(by), *map(F.col, hierarchy)]
    ranked = with_running_totals(
        nodes.select("*", build_path_key(F.col("depth") - 1)),
        running_measures,
        sort_order,
        ["parent"],
    )
    parents = nodes.filter(F.col("depth") < len(hierarchy)).select(
        build_path_key(F.col("depth")), F.col(by).alias("of_parent")
    )
    return lookup_join(ranked, parents, "parent", "left").select(
        *nodes.columns,
        "rank",
        F.try_divide(by, "of_parent").alias("share"),
        F.try_divide("so_far", "of_parent").alias("running_share"),
    )


def _index_by_grouping_id(
    dimensions: Sequence[str], grouping_sets: GroupingSets
) -> dict[int, list[str]]:
    if (
        not dimensions
        or not grouping_sets
        or not all(
            set(grouping_set) <= set(dimensions) for grouping_set in grouping_sets
        )
    ):
        raise ValueError("levels must be one or more subsets of at least one dimension")
    return {
        total_level(dimensions, grouping_set): list(grouping_set)
        for grouping_set in grouping_sets
    }


def _first_occurrence_flags(
    value_col: str, sets_by_id: Mapping[int, Sequence[str]]
) -> dict[int, Column]:
    """For each grouping set, flag the first row with each non-null ``value_col`` value in every group.

    Nested grouping sets share a sort order, so a cube of three dimensions needs three sorts.
    """
    sort_orders, order_by_level = [], {}
    for level, grouping_set in sorted(
        sets_by_id.items(), key=lambda item: len(item[1])
    ):
        order = next(
            (
                order
                for order in sort_orders
                if set(order) <= {value_col, *grouping_set}
            ),
            None,
        )
        if order is None:
            sort_orders.append(order := [value_col])
        order += [name for name in grouping_set if name not in order]
        order_by_level[level] = order

    def is_first_occurrence(level: int) -> Column:
        window = Window.partitionBy(value_col).orderBy(
            *order_by_level[level][1:] or [value_col]
        )
        is_group_start = F.row_number().over(window) == 1
        for name in sets_by_id[level]:
            is_group_start |= ~F.col(name).eqNullSafe(F.lag(name).over(window))
        return F.col(value_col).isNotNull() & is_group_start

    return {level: is_first_occurrence(level) for level in sets_by_id}


def _aggregate_grouping_sets(
    partials: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: GroupingSets,
    sum_cols: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    totals = partials.groupingSets(
        list(_index_by_grouping_id(dimensions, grouping_sets).values()), *dimensions
    ).agg(
        F.grouping_id().cast("int").alias("total_level"),
        *(total(name).alias(name) for name in ("n_rows", *sum_cols)),
        *(count.alias(name) for name, count in counts.items()),
    )
    return totals.select("total_level", *dimensions, "n_rows", *sum_cols, *counts)
