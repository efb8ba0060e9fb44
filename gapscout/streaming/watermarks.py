"""A multi-stream watermark for handling late rows separately, where Spark's built-in watermark would drop them."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql.types import DateType, StringType, StructType

from gapscout.sinks.layers import LayeredSpec, LayeredTable
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.literals import create_literal_df

_PROGRESS_SCHEMA = (
    StructType().add("stream", StringType()).add("newest_date", DateType())
)


class Watermark:
    """The latest date that all ``streams`` have reached, persisted in the table ``name``.

    It is monotonic, never advances past the slowest stream, and has the same value when a batch is replayed.
    """

    def __init__(self, warehouse: Warehouse, name: str, streams: Sequence[str]):
        self._progress = LayeredTable(
            warehouse,
            LayeredSpec(name, _PROGRESS_SCHEMA, {"newest_date": "max(newest_date)"}),
        )
        self._spark = warehouse.spark
        self._streams = streams

    def advance(
        self, max_dates: Mapping[str, date], batch_id: int
    ) -> tuple[date | None, date | None]:
        """Record a batch's maximum date per stream, and return the watermark before and after the batch.

        The watermark is None until every stream has delivered a row.
        """
        previous = dict(self._progress.read(before=batch_id).collect())
        if updates := {
            stream: day
            for stream, day in max_dates.items()
            if day > previous.get(stream, date.min)
        }:
            self._progress.add(
                create_literal_df(self._spark, updates.items(), _PROGRESS_SCHEMA),
                batch_id,
            )
        return self._slowest(previous), self._slowest(previous | updates)

    def _slowest(self, max_dates: Mapping[str, date]) -> date | None:
        return (
            min(max_dates.values()) if max_dates.keys() >= set(self._streams) else None
        )


def add_days_clamped(day: date, n_days: int) -> date:
    """Add ``n_days`` (which may be negative) to ``day``, clamping the result to the supported date range."""
    return date.fromordinal(min(max(day.toordinal() + n_days, 1), date.max.toordinal()))
