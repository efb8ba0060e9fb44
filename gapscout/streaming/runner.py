"""Run streaming queries that write to warehouse tables."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from gapscout.scratch import short_lived_scratch
from gapscout.sinks.warehouse import Warehouse


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``apply_batch`` with each micro-batch of ``stream_df`` and its ID, resuming from the last checkpoint.

    By default, return once all available input has been processed. With a trigger interval such as
    ``every="5 minutes"``, run until stopped. The checkpoint is stored inside the warehouse because
    batch IDs are only meaningful together with its tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            apply_batch(batch_df, batch_id)

    stream_df = (
        _with_state_partitions(stream_df, state_partitions)
        if state_partitions
        else stream_df
    )
    checkpoint_path = f"{warehouse.location}/_streams/{name}/progress"
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).foreachBatch(process_batch).start().awaitTermination()


def _with_state_partitions(stream_df: DataFrame, n_partitions: int) -> DataFrame:
    """Bind the stream to a new session, since Spark keeps one state store per shuffle partition of the session."""
    session = stream_df.sparkSession.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    stream_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
