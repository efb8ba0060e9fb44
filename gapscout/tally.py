"""Helpers for collecting metrics and example rows from DataFrames."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Row


class ObservedMetrics:
    """Aggregates computed while an action consumes ``rows``, avoiding an extra pass over the data.

    The metrics are exact if no shuffle or global sort follows, because Spark counts retried tasks only
    once in a job's final stage. In earlier stages, sums and counts may be too high.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._source = rows
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    def figures(self) -> dict:
        """Return the metrics by name, blocking until an action on ``rows`` has finished."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Adaptive query execution prunes empty branches from the plan, along with their observations.
            return self._source.agg(*self._aggregates).first().asDict()


def count_with_examples(
    rows: DataFrame, *order_by: Column | str, n_examples: int = 10
) -> tuple[int, list[Row]]:
    """Return the row count and the first ``n_examples`` rows sorted by ``order_by``, for use in log messages."""
    examples = rows.orderBy(*order_by).take(n_examples)
    return rows.count() if len(examples) == n_examples else len(examples), examples
