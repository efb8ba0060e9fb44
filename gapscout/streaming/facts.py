"""Tables maintained incrementally from a stream of search facts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from gapscout.jobs.trend_update import TRENDS, TrendStore
from gapscout.schemas import SEARCH_FACTS
from gapscout.settings import Settings
from gapscout.sinks.layers import LayeredSpec, LayeredTable
from gapscout.sinks.warehouse import Warehouse
from gapscout.streaming.runner import run_stream

DAILY_TOTALS = LayeredSpec(
    "query_day_totals",
    StructType()
    .add("search_date", DateType(), nullable=False)
    .add("query", StringType(), nullable=False)
    .add("clicks", LongType())
    .add("impressions", LongType())
    .add("n_rows", LongType()),
    {name: f"sum({name})" for name in ("clicks", "impressions", "n_rows")},
)
_DEDUP_ORDER_COLUMNS = ("ingested_at", "impressions", "clicks", "ctr", "avg_position")
LATEST_FACTS = LayeredSpec(
    "latest_facts",
    SEARCH_FACTS,
    {
        name: f"max(struct({', '.join(_DEDUP_ORDER_COLUMNS)})).{name}"
        for name in _DEDUP_ORDER_COLUMNS
    },
    dealt_by=("query", "page"),
)
TREND_ALERTS = replace(TRENDS, name="trend_alerts")


def maintain_daily_totals(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> LayeredTable:
    """Maintain total clicks, impressions and fact row counts per date and lowercased query."""
    normalized_df = facts.withColumns({"query": F.lower("query"), "n_rows": F.lit(1)})
    return _maintain_layered_table(warehouse, normalized_df, DAILY_TOTALS, every)


def maintain_latest_facts(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> LayeredTable:
    """Deduplicate facts by date, query and page, keeping the last ingested row. Ties go to the highest traffic."""
    return _maintain_layered_table(warehouse, facts, LATEST_FACTS, every)


def maintain_trend_alerts(
    warehouse: Warehouse, facts: DataFrame, settings: Settings, every: str | None = None
) -> LayeredTable:
    """Maintain one alert per trend, raised on its second spike day and updated or retracted by later facts.

    The start of the lookback period is fixed by ``settings`` and advances only when the stream is restarted.
    """
    store = TrendStore(warehouse, TREND_ALERTS)
    projected_df = facts.select("search_date", "query", "clicks", "impressions")
    run_stream(
        projected_df,
        warehouse,
        TREND_ALERTS.name,
        partial(store.apply, settings=settings),
        every,
    )
    return store.trends


def _maintain_layered_table(
    warehouse: Warehouse, stream_df: DataFrame, spec: LayeredSpec, every: str | None
) -> LayeredTable:
    table = LayeredTable(warehouse, spec)
    projected_df = stream_df.select(*spec.schema.names)
    run_stream(projected_df, warehouse, spec.name, table.add, every)
    return table
