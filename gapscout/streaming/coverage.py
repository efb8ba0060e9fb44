"""Dashboard tables of coverage per trend, updated incrementally from new articles and result rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from gapscout.functions.coverage import NO_COVERAGE, gap_status, is_covered
from gapscout.functions.times import utc_date, week_start
from gapscout.operators.matching import find_keyword_matches, filter_matchable_trends
from gapscout.reports.history import get_latest_trend_rows, with_run_date
from gapscout.schemas import TREND_KEY, trend_key_schema
from gapscout.scratch import materialize
from gapscout.settings import MatchRule, Settings
from gapscout.sinks.layers import LayeredSpec, LayeredTable, LookupKeys
from gapscout.sinks.warehouse import Table, TableSpec, View, Warehouse
from gapscout.sources.articles import (
    eligible_articles,
    index_articles,
    report_unreadable_dates,
)
from gapscout.streaming.runner import run_stream

ARTICLE_COVERAGE = "article_coverage"
TRACKED_TRENDS = TableSpec(
    "tracked_trends",
    trend_key_schema(),
    ("onset_week",),
    {"onset_week": lambda: week_start("trend_onset_date")},
)
COVERED_TRENDS = LayeredSpec.upserted(
    "covered_trends",
    trend_key_schema()
    .add("n_articles", LongType())
    .add("first_article_id", StringType())
    .add("gap_hours", DoubleType())
    .add("gap_status", StringType()),
    TREND_KEY,
)
CURRENT_GAPS = LayeredSpec.upserted(
    "current_gaps",
    trend_key_schema()
    .add("run_date", DateType())
    .add("peak_impressions", LongType())
    .add("n_articles", LongType())
    .add("best_article_id", StringType())
    .add("match_score", DoubleType())
    .add("gap_hours", DoubleType()),
    TREND_KEY,
)
# To count distinct articles, each of the two tables above has a state table with one row per trend and article.
COVERING_ARTICLES = LayeredSpec(
    "covering_articles",
    trend_key_schema().add("article_id", StringType()).add("gap_hours", DoubleType()),
    {"gap_hours": "min(gap_hours)"},
    sought_by="query",
)
_LATEST_RUN_BEST_MATCH_SQL = "max(struct(run_date, match_score, isnotnull(gap_hours), !isnan(gap_hours), -gap_hours, gap_hours))"
LATEST_MATCHES = LayeredSpec(
    "latest_matches",
    trend_key_schema()
    .add("article_id", StringType())
    .add("run_date", DateType())
    .add("peak_impressions", LongType())
    .add("match_score", DoubleType())
    .add("gap_hours", DoubleType()),
    {
        "peak_impressions": "max(struct(run_date, peak_impressions)).peak_impressions",
        **{
            name: f"{_LATEST_RUN_BEST_MATCH_SQL}.{name}"
            for name in ("run_date", "match_score", "gap_hours")
        },
    },
    sought_by="query",
)


def maintain_article_coverage(
    warehouse: Warehouse,
    cms_df: DataFrame,
    trends: DataFrame,
    settings: Settings,
    every: str | None = None,
) -> View:
    """Maintain the count of matching articles and the earliest match for each trend in the static ``trends``.

    Every tracked trend has a row from the start. Each batch is matched only against trends with an onset in the weeks
    around its articles' publication dates.
    """
    summary_table = LayeredTable(warehouse, COVERED_TRENDS)
    matches_table = LayeredTable(warehouse, COVERING_ARTICLES)
    trends_table = warehouse.table(TRACKED_TRENDS)
    trends_table.replace_all(filter_matchable_trends(trends))
    coverage_view = warehouse.replace_view(
        ARTICLE_COVERAGE,
        f"""
        SELECT query, trend_onset_date, coalesce(n_articles, 0) AS n_articles, first_article_id, gap_hours,
            coalesce(gap_status, '{NO_COVERAGE}') AS gap_status
        FROM {trends_table.name} LEFT JOIN {warehouse.qualified(COVERED_TRENDS.name)} USING (query, trend_onset_date)
        """,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_unreadable_dates(batch_df)
        articles = materialize(index_articles(eligible_articles(batch_df, settings)))
        matches = find_keyword_matches(
            _read_candidate_trends(articles, trends_table, settings.match),
            articles,
            settings.match,
        )
        affected_keys = LookupKeys(matches_table.add(matches, batch_id), "query")
        summary_table.upsert(
            _aggregate_first_coverage(matches_table.read(affected_keys)), batch_id
        )

    run_stream(cms_df, warehouse, ARTICLE_COVERAGE, apply_batch, every)
    return coverage_view


def maintain_current_gaps(
    warehouse: Warehouse, results: DataFrame, every: str | None = None
) -> LayeredTable:
    """Maintain one row per trend with the match count and best match from its latest run."""
    gaps_table = LayeredTable(warehouse, CURRENT_GAPS)
    matches_table = LayeredTable(warehouse, LATEST_MATCHES)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = LookupKeys(matches_table.add(batch_df, batch_id), "query")
        gaps_table.upsert(
            _get_best_current_match(
                get_latest_trend_rows(matches_table.unmerged(affected_keys))
            ),
            batch_id,
        )

    dated_df = with_run_date(results).withColumn(
        "article_id", F.when(is_covered(), F.col("article_id"))
    )
    run_stream(
        dated_df.select(*LATEST_MATCHES.schema.names),
        warehouse,
        CURRENT_GAPS.name,
        apply_batch,
        every,
    )
    return gaps_table


def _read_candidate_trends(
    articles: DataFrame, trends_table: Table, rule: MatchRule
) -> DataFrame:
    publish_dates = articles.select(utc_date("publish_date").alias("day")).distinct()
    onset_dates = F.sequence(
        F.date_sub("day", rule.days_after), F.date_add("day", rule.days_before)
    )
    onset_weeks = (
        publish_dates.select(F.explode(onset_dates).alias("onset"))
        .select(week_start("onset").cast("string"))
        .distinct()
    )
    return trends_table.read(
        {week for (week,) in onset_weeks.collect()} & set(trends_table.partitions())
    )


def _aggregate_first_coverage(matches: DataFrame) -> DataFrame:
    first_match = F.min(F.struct("gap_hours", "article_id"))
    return matches.groupBy(*TREND_KEY).agg(
        F.count("*").alias("n_articles"),
        first_match["article_id"].alias("first_article_id"),
        first_match["gap_hours"].alias("gap_hours"),
        gap_status(first_match["gap_hours"]).alias("gap_status"),
    )


def _get_best_current_match(matches: DataFrame) -> DataFrame:
    # All fields sort ascending. NaN is the highest score but stays NaN when negated, so a flag sorts it first.
    sort_key = F.struct(
        (~F.isnan("match_score")).alias("is_number"),
        (-F.col("match_score")).alias("negated_score"),
        F.col("gap_hours").isNull().alias("lacks_gap"),
        "gap_hours",
        "article_id",
        "match_score",
    )
    best_match = F.min(F.when(F.col("article_id").isNotNull(), sort_key))
    return matches.groupBy(*TREND_KEY, "run_date").agg(
        F.max("peak_impressions").alias("peak_impressions"),
        F.count_distinct("article_id").alias("n_articles"),
        best_match["article_id"].alias("best_article_id"),
        best_match["match_score"].alias("match_score"),
        best_match["gap_hours"].alias("gap_hours"),
    )
