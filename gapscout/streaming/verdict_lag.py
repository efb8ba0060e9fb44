"""Latency from an article's publication to the model evaluating and confirming it, via a stream-stream join.

A trend that the article covers is still reported as a gap until the article's first "yes" verdict.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gapscout.functions.times import MICROS_PER_HOUR
from gapscout.operators.verdicts import FAILED, YES, parse_verdict_log
from gapscout.settings import Settings
from gapscout.sinks.layers import LayeredSpec, LayeredTable
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.articles import eligible_articles
from gapscout.streaming.interval_join import EventTimeStream, WatermarkedJoin

_LAG_COLUMNS = ("hours_to_first_call", "hours_to_first_answer", "hours_to_first_yes")

VERDICT_LAG = LayeredSpec(
    "article_verdict_lag",
    StructType(
        [
            StructField("article_id", StringType()),
            StructField("publish_date", TimestampType()),
        ]
        + [StructField(name, DoubleType()) for name in _LAG_COLUMNS]
    ),
    {name: f"min({name})" for name in _LAG_COLUMNS},
)


def maintain_verdict_lag(
    warehouse: Warehouse,
    cms: DataFrame,
    answers: DataFrame,
    settings: Settings,
    every: str | None = None,
) -> LayeredTable:
    """Maintain the hours from each eligible article's publication to its first call, usable answer and "yes" verdict.

    Only calls within ``verdict_lag.max_age_days`` of publication count. Articles with no such call have no row, and a
    lag is null until the corresponding event occurs. The result is independent of batching, order and duplicate rows.
    """
    lag_table = LayeredTable(warehouse, VERDICT_LAG)

    def apply_batch(joined_df: DataFrame, batch_id: int) -> None:
        hours = (
            F.unix_micros("event.answered_at") - F.unix_micros("opener.publish_date")
        ) / MICROS_PER_HOUR
        verdict = F.col("event.verdict")
        lags = hours, F.when(verdict != FAILED, hours), F.when(verdict == YES, hours)
        lag_table.add(
            joined_df.select(
                "opener.*", *(lag.alias(name) for lag, name in zip(lags, _LAG_COLUMNS))
            ),
            batch_id,
        )

    articles = EventTimeStream(
        eligible_articles(cms, settings).select("article_id", "publish_date"),
        "publish_date",
    )
    calls = EventTimeStream(parse_verdict_log(answers).drop("query"), "answered_at")
    join = WatermarkedJoin(
        warehouse, VERDICT_LAG.name, articles, calls, "article_id", settings.verdict_lag
    )
    join.run(apply_batch, every)
    return lag_table
