"""Lag between article publication and clicks, computed with an interval join of two streams that keeps late data.

Spark's built-in stream-stream join would put all facts for a hot page in one state store partition and drop rows
behind the watermark. Instead, each batch is first reduced to its articles and one aggregate per URL and day. New
rows on each side are joined with the stored rows of the other side, and the resulting pairs are added to the totals.
Each pair is therefore counted exactly once, in the batch where its second row arrives.

An article is closed once both streams have passed the end of its join window plus a grace period. Its rows and its
daily aggregates then leave the active join state: on-time rows never read them again. A row that could belong to a
closed article is late. It is recorded in ``click_lag_late_rows`` and reconciled against only the affected closed days.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gapscout.functions.text import bare_url
from gapscout.functions.times import utc_date
from gapscout.operators.skew import skew_join
from gapscout.operators.trends import traffic_totals
from gapscout.scratch import materialize
from gapscout.session import run_concurrently
from gapscout.settings import ClickLagRule, Settings
from gapscout.sinks.layers import LayeredSpec, LayeredTable, LookupKeys
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.articles import eligible_articles
from gapscout.streaming.runner import run_stream
from gapscout.streaming.watermarks import Watermark, add_days_clamped

log = logging.getLogger(__name__)

ARTICLES, FACTS = "articles", "facts"
_SUM_AGGREGATES = {name: f"sum({name})" for name in ("n_rows", "clicks", "impressions")}
_ARTICLE_KEY = ["article_id", "canonical_url", "day"]
_PLACE = {"sought_by": "canonical_url", "dated_by": "day"}


def _build_spec(
    name: str, keys: list[str], sums: dict[str, str], **layout: str
) -> LayeredSpec:
    column_types = {"day": DateType(), "age_days": IntegerType()} | dict.fromkeys(
        sums, LongType()
    )
    fields = [
        StructField(column, column_types.get(column, StringType()))
        for column in (*keys, *sums)
    ]
    return LayeredSpec(name, StructType(fields), sums, **layout)


CLICK_LAG = _build_spec(
    "article_click_lag", ["article_id", "age_days"], _SUM_AGGREGATES
)
CLOSED_ARTICLES = _build_spec("click_lag_closed_articles", ["article_id", "day"], {})
LATE_ROWS = _build_spec(
    "click_lag_late_rows",
    ["day", "stream", "article_id", "canonical_url"],
    _SUM_AGGREGATES,
)
SEEN_ARTICLES = _build_spec("click_lag_articles", _ARTICLE_KEY, {}, **_PLACE)
PAGE_DAYS = _build_spec(
    "click_lag_page_days", ["canonical_url", "day"], _SUM_AGGREGATES, **_PLACE
)


def maintain_click_lag(
    warehouse: Warehouse,
    cms_df: DataFrame,
    facts: DataFrame,
    settings: Settings,
    every: str | None = None,
) -> LayeredTable:
    """Maintain fact counts, clicks and impressions per eligible article and days since publication (``age_days``).

    A fact counts toward every article at its normalized URL. Articles are deduplicated, but redelivered facts count
    again. The totals are independent of batch boundaries, arrival order and which stream is ahead.
    """
    articles = eligible_articles(cms_df, settings).select(
        F.lit(ARTICLES).alias("stream"),
        "article_id",
        "canonical_url",
        utc_date("publish_date").alias("day"),
    )
    page_facts = facts.withColumns(
        {
            "stream": F.lit(FACTS),
            "canonical_url": bare_url("page"),
            "day": F.col("search_date"),
        }
    )
    traffic_df = page_facts.select(
        "stream", "canonical_url", "day", "clicks", "impressions"
    )
    combined_df = articles.dropna().unionByName(traffic_df, allowMissingColumns=True)
    interval_join = _IntervalJoin(warehouse, settings.click_lag)
    run_stream(combined_df, warehouse, CLICK_LAG.name, interval_join.apply_batch, every)
    return interval_join.totals


class _IntervalJoin:
    def __init__(self, warehouse: Warehouse, rule: ClickLagRule):
        self.totals, self._closed, self._late, self._articles, self._days = (
            LayeredTable(warehouse, spec)
            for spec in (
                CLICK_LAG,
                CLOSED_ARTICLES,
                LATE_ROWS,
                SEEN_ARTICLES,
                PAGE_DAYS,
            )
        )
        self._watermark = Watermark(
            warehouse, "click_lag_watermarks", [ARTICLES, FACTS]
        )
        self._spark, self._rule = warehouse.spark, rule

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = batch_df.groupBy("stream", *_ARTICLE_KEY).agg(
            F.count("*").alias("n_rows"), *traffic_totals()
        )
        incoming_df = materialize(aggregated_df)
        dates_by_stream = dict(
            incoming_df.groupBy("stream")
            .agg(F.collect_set(F.least("day", F.lit(date.max))))
            .collect()
        )
        watermarks = self._watermark.advance(
            {stream: max(days) for stream, days in dates_by_stream.items()}, batch_id
        )
        previous_cutoff, new_cutoff = map(self._first_open_day, watermarks)

        self._add_pairs(
            incoming_df,
            dates_by_stream.get(ARTICLES, []),
            dates_by_stream.get(FACTS, []),
            batch_id,
        )
        if previous_cutoff > date.min:
            self._list_late_rows(incoming_df, previous_cutoff, batch_id)
        if new_cutoff > date.min:
            self._close(incoming_df, previous_cutoff, new_cutoff, batch_id)

    def _add_pairs(
        self,
        incoming_df: DataFrame,
        article_dates: Collection[date],
        fact_dates: Collection[date],
        batch_id: int,
    ) -> None:
        articles, facts = (
            incoming_df.filter(F.col("stream") == stream)
            for stream in (ARTICLES, FACTS)
        )
        article_keys = LookupKeys(articles, "canonical_url")
        fact_keys = LookupKeys(facts, "canonical_url")
        seen_articles = self._articles.unmerged(
            article_keys, article_dates, before=batch_id
        )
        new_articles, new_traffic = run_concurrently(
            self._spark,
            lambda: self._articles.add(
                articles.join(seen_articles, "article_id", "left_anti"), batch_id
            ),
            lambda: self._days.add(facts, batch_id),
        )
        ages = range(self._rule.max_age_days + 1)
        all_traffic = self._days.read(
            article_keys,
            {add_days_clamped(day, age) for day in article_dates for age in ages},
        )
        candidate_dates = {
            add_days_clamped(day, -age) for day in fact_dates for age in ages
        }
        earlier_articles = self._articles.unmerged(
            fact_keys, candidate_dates, before=batch_id
        )
        self.totals.add(
            self._pairs(new_articles, all_traffic).union(
                self._pairs(earlier_articles, new_traffic)
            ),
            batch_id,
        )

    def _pairs(self, articles: DataFrame, daily_traffic: DataFrame) -> DataFrame:
        joined_df = skew_join(
            articles.withColumnRenamed("day", "publish_day"),
            daily_traffic,
            "canonical_url",
        )
        lag_df = joined_df.select(
            "article_id",
            F.datediff("day", "publish_day").alias("age_days"),
            *_SUM_AGGREGATES,
        )
        return lag_df.filter(F.col("age_days").between(0, self._rule.max_age_days))

    def _list_late_rows(
        self, incoming_df: DataFrame, first_open_day: date, batch_id: int
    ) -> None:
        lookback_days = F.when(
            F.col("stream") == FACTS, self._rule.max_age_days
        ).otherwise(0)
        late_df = incoming_df.filter(
            F.date_sub("day", lookback_days) < first_open_day.isoformat()
        )
        if counts_by_stream := dict(
            late_df.groupBy("stream").agg(F.sum("n_rows")).collect()
        ):
            self._late.add(late_df, batch_id)
            log.warning(
                "Reconciled late rows with articles from before %s: %s",
                first_open_day,
                counts_by_stream,
            )

    def _close(
        self,
        incoming_df: DataFrame,
        previous_cutoff: date,
        new_cutoff: date,
        batch_id: int,
    ) -> None:
        incoming_articles = incoming_df.filter(F.col("stream") == ARTICLES).select(
            *_ARTICLE_KEY
        )
        open_articles = self._articles.unmerged(since=previous_cutoff, before=batch_id)
        self._closed.add(
            open_articles.union(incoming_articles).filter(
                F.col("day") < new_cutoff.isoformat()
            ),
            batch_id,
        )

    def _first_open_day(self, watermark: date | None) -> date:
        """Return the earliest publication date whose articles are still open at the given watermark."""
        return add_days_clamped(
            watermark or date.min, -self._rule.max_age_days - self._rule.grace_days
        )
