"""Monitoring of classifier volume, failures and unusable answers over sliding seven-day windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from gapscout.functions.coverage import answer_starts_with
from gapscout.functions.times import utc_date
from gapscout.sinks.warehouse import Table, TableSpec, Warehouse
from gapscout.streaming.runner import run_stream

_ANSWER_TYPES = ("failed", "yes", "no", "unclear")

CLASSIFIER_HEALTH = TableSpec(
    "classifier_health",
    StructType(
        [StructField("window_start", DateType())]
        + [StructField(f"n_{name}", LongType()) for name in ("answers", *_ANSWER_TYPES)]
    ),
    ("window_month",),
    {"window_month": lambda: F.trunc("window_start", "month")},
)


def weekly_answer_counts(answers: DataFrame) -> DataFrame:
    """Count answers by type in seven-day windows starting at each UTC midnight. Supports batch and streaming input."""
    answer_type = (
        F.when(~F.col("ok"), "failed")
        .when(answer_starts_with("answer", "yes"), "yes")
        .when(answer_starts_with("answer", "no"), "no")
        .otherwise("unclear")
    )
    by_window = answers.select("answered_at", answer_type.alias("kind")).groupBy(
        F.window("answered_at", "7 days", "1 day")
    )
    counts = by_window.agg(
        F.count("*").alias("n_answers"),
        *(
            F.count_if(F.col("kind") == name).alias(f"n_{name}")
            for name in _ANSWER_TYPES
        ),
    )
    return counts.withColumn("window", utc_date("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def maintain_classifier_health(
    warehouse: Warehouse, answers: DataFrame, every: str | None = None
) -> Table:
    """Maintain a table of :func:`weekly_answer_counts`. At one row per day, the state fits in Spark's state store."""
    health_table = warehouse.table(CLASSIFIER_HEALTH)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        health_table.replace_partitions(batch_df)

    counts = weekly_answer_counts(answers)
    run_stream(
        counts,
        warehouse,
        CLASSIFIER_HEALTH.name,
        apply_batch,
        every,
        "complete",
        state_partitions=2,
    )
    return health_table
