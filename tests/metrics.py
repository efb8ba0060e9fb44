"""Helpers for reading row count metrics from an executed physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_output_rows(df: DataFrame, node_prefix: str) -> int:
    """Sum the output rows of plan nodes whose name starts with ``node_prefix``. Collect ``df`` first."""
    nodes = _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Sum the shuffle records written by all exchanges in the plan. Collect ``df`` first."""
    nodes = _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    for i in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(i))
