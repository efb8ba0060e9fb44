"""Running totals and ranks over groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.scratch import materialize


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the column ``name`` with the inclusive running sum of ``value`` per group, ordered by ``order_by``.

    Rows are range-partitioned and the partitions are summed in parallel, so only one total per partition
    passes through a window over the whole group. The grouping columns ``within`` must not be null.
    """
    return with_running_totals(rows, {name: value}, order_by, within)


def with_running_totals(
    rows: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add several named running sums with a single sort; see :func:`with_running_total`."""
    return _with_running_aggregates(
        rows,
        values,
        order_by,
        within,
        F.sum,
        lambda offset, local_sum: F.coalesce(offset, F.lit(0)) + local_sum,
    )


def with_running_max(
    rows: DataFrame, name: str, value: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add the column ``name`` with the inclusive running maximum of ``value``; see :func:`with_running_total`."""
    return _with_running_aggregates(
        rows, {name: value}, order_by, (), F.max, F.greatest
    )


def _with_running_aggregates(
    rows: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column],
    within: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Materialize because range boundaries are sampled, and both consumers must see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*within, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*within)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"carried_{name}" for name in values}
    partition_totals = partitioned.groupBy(*within, "slice").agg(
        *(aggregate(values[name]).alias(offset_cols[name]) for name in values)
    )
    offsets = partition_totals.withColumns(
        {
            offset_col: aggregate(F.col(offset_col)).over(preceding_partitions)
            for offset_col in offset_cols.values()
        }
    )
    partition_window = (
        Window.partitionBy(*within, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = (
        combine(
            F.col(offset_cols[name]), aggregate(values[name]).over(partition_window)
        ).alias(name)
        for name in values
    )
    return partitioned.join(offsets, [*within, "slice"]).select(
        *rows.columns, *running_cols
    )
