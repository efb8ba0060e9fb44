"""Build the gap result table from search facts and articles."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.coverage import NO_COVERAGE
from gapscout.functions.numbers import divide_and_round, total
from gapscout.functions.times import MICROS_PER_HOUR, timestamp_lit, micros_since
from gapscout.operators import matching, verdicts
from gapscout.operators.repeat import repeat_rows
from gapscout.operators.trends import (
    BY_QUERY,
    score_daily_totals,
    traffic_totals,
    extract_trends,
)
from gapscout.schemas import GAP_ROWS, TREND_KEY
from gapscout.scratch import materialize
from gapscout.session import run_concurrently
from gapscout.settings import Settings
from gapscout.sources.articles import eligible_articles, index_articles
from gapscout.tally import ObservedMetrics


class RunCounters(NamedTuple):
    n_query_days: int
    n_articles: int
    n_trends: int
    n_trending_queries: int
    n_matched_rows: int
    n_uncovered: int
    n_fallback_trends: int


class GapAnalysis:
    """The pipeline stages of one run. Each is built lazily, and materialized if several other stages read it.

    Without a ``classifier``, every trend is decided by keyword score alone. ``with_traffic`` adds ``clicks`` and
    ``impressions`` to each trend without an extra scan of the facts.
    """

    def __init__(
        self,
        facts: DataFrame,
        cms: DataFrame,
        settings: Settings,
        classifier: verdicts.Classifier | None = None,
        with_traffic: bool = False,
    ):
        self.facts = facts
        self.cms = cms
        self.settings = settings
        self.classifier = classifier
        self._trend_measures = traffic_totals() if with_traffic else []

    @cached_property
    def trends(self) -> DataFrame:
        """The trends in the lookback period, including those without keywords."""
        return materialize(
            extract_trends(
                self._scored_days.rows,
                self.settings.spike,
                BY_QUERY,
                *self._trend_measures
            )
        )

    @cached_property
    def articles(self) -> DataFrame:
        """The eligible articles, deduplicated and tokenized."""
        return materialize(self._indexed_articles.rows)

    @cached_property
    def candidates(self) -> DataFrame:
        """The trend-article pairs that are within the publish window and share enough keywords."""
        return matching.find_match_candidates(*self._both_sides(), self.settings.match)

    @cached_property
    def prompts(self) -> DataFrame:
        """The classifier prompt for each candidate."""
        return verdicts.build_prompts(
            self.candidates, self.articles, self.settings.publication
        )

    @cached_property
    def judged(self) -> DataFrame:
        """The candidates with their verdicts, which are all null without a classifier."""
        if self.classifier is None:
            return self.candidates.withColumn("verdict", F.lit(None).cast("string"))
        latest_verdicts = verdicts.get_latest_verdicts(self.classifier(self.prompts))
        return materialize(verdicts.with_verdicts(self.candidates, latest_verdicts))

    @cached_property
    def decisions(self) -> DataFrame:
        """For each trend with candidates, whether it is decided by the classifier or by keyword score."""
        return materialize(verdicts.decide_trends(self.judged))

    @cached_property
    def fallback_trends(self) -> DataFrame:
        """The trends that have candidates but got no usable verdicts from the classifier."""
        if self.classifier is None:
            return self.trends.select(*TREND_KEY).limit(0)
        return self.decisions.filter(
            F.col("decided_by") == verdicts.BY_FALLBACK
        ).select(*TREND_KEY)

    @cached_property
    def matches(self) -> DataFrame:
        """The candidates that count as coverage."""
        if self.classifier is None:
            keyword_matches = materialize(
                matching.find_keyword_matches(*self._both_sides(), self.settings.match)
            )
            return keyword_matches.withColumn("decided_by", F.lit(verdicts.BY_FALLBACK))
        return verdicts.confirm_matches(
            self.judged, self.decisions, self.settings.match
        )

    @cached_property
    def uncovered_trends(self) -> DataFrame:
        """The trends that have keywords but no match."""
        covered_keys = self.matches.select(*TREND_KEY).distinct()
        return matching.filter_matchable_trends(self.trends).join(
            covered_keys, TREND_KEY, "left_anti"
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The result rows: one per match and copy of its article, plus a ``no_coverage`` row per uncovered trend."""
        matched = self.matches.join(self.articles, "article_id").join(
            self.trends, TREND_KEY
        )
        rounded = matched.withColumns(
            {
                "gap_hours": divide_and_round(
                    micros_since("trend_onset_date", "publish_date"), MICROS_PER_HOUR, 1
                ),
                # bround uses the shortest decimal representation, which is exact whenever there is a rounding tie.
                "match_score": F.bround("match_score", 3),
            }
        )
        covered = repeat_rows(
            rounded,
            F.col("copies"),
            self._indexed_articles.figures()["most_copies"] or 1,
        )
        uncovered = self.uncovered_trends.withColumns(
            {"match_score": F.lit(0.0), "gap_status": F.lit(NO_COVERAGE)}
        )
        combined = covered.unionByName(uncovered, allowMissingColumns=True)
        return combined.withColumn(
            "calculated_at", timestamp_lit(self.settings.run_time)
        ).select(*GAP_ROWS.names)

    def counters(self, rows_per_status: dict[str, int] | None = None) -> RunCounters:
        """Return the run's health metrics. If its rows are already stored, pass their :func:`count_statuses`."""
        rows = (
            self.rows
        )  # Building the rows runs the stages whose observed metrics are read below.
        rows_per_status = (
            count_statuses(rows) if rows_per_status is None else rows_per_status
        )
        n_uncovered = rows_per_status.get(NO_COVERAGE, 0)
        (n_trends, n_trending_queries), n_fallback_trends = run_concurrently(
            self.facts.sparkSession,
            self.trends.agg(F.count("*"), F.count_distinct("query")).first,
            self.fallback_trends.count,
        )
        return RunCounters(
            n_query_days=self._scored_days.figures()["n_rows"],
            n_articles=self._indexed_articles.figures()["n_rows"],
            n_trends=n_trends,
            n_trending_queries=n_trending_queries,
            n_matched_rows=sum(rows_per_status.values()) - n_uncovered,
            n_uncovered=n_uncovered,
            n_fallback_trends=n_fallback_trends,
        )

    def _both_sides(self) -> list[DataFrame]:
        return run_concurrently(
            self.facts.sparkSession, lambda: self.trends, lambda: self.articles
        )

    @cached_property
    def _scored_days(self) -> ObservedMetrics:
        return ObservedMetrics(
            score_daily_totals(self.facts, self.settings), n_rows=F.count("*")
        )

    @cached_property
    def _indexed_articles(self) -> ObservedMetrics:
        indexed = index_articles(eligible_articles(self.cms, self.settings))
        return ObservedMetrics(
            indexed, n_rows=total("copies"), most_copies=F.max("copies")
        )


def count_statuses(gap_rows: DataFrame) -> dict[str, int]:
    """Count a run's rows per gap status, ordered by descending count."""
    return dict(
        sorted(
            gap_rows.groupBy("gap_status").count().collect(),
            key=lambda row: -row["count"],
        )
    )
