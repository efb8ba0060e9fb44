"""Run configuration: thresholds, and the run time from which all date ranges are derived."""

import tomllib
from dataclasses import dataclass, is_dataclass, replace
from datetime import UTC, date, datetime, timedelta


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for flagging a search query as trending. All bounds are inclusive."""

    min_ratio: float = 3.0
    min_impressions: int = 50
    min_days: int = 2
    baseline_dates: int = 14
    min_baseline_dates: int = 3
    lookback_days: int = 93

    def __post_init__(self) -> None:
        if self.min_ratio <= 0 or self.min_impressions < 1 or self.min_days < 1:
            raise ValueError("min_ratio, min_impressions and min_days must be positive")
        if not 1 <= self.min_baseline_dates <= self.baseline_dates:
            raise ValueError("min_baseline_dates must lie between 1 and baseline_dates")


@dataclass(frozen=True)
class ShiftRule:
    """Level shift detection settings. The change point penalty is a multiple of the series median, with a minimum."""

    min_dates: int = 14
    penalty_factor: int = 3
    min_penalty: int = 50

    def __post_init__(self) -> None:
        if self.min_dates < 1 or self.penalty_factor < 0 or self.min_penalty < 0:
            raise ValueError(
                "min_dates must be positive, and the penalties must not be negative"
            )


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for selecting a trend's candidate articles and for confirming a match on keywords alone."""

    days_before: int = 7
    days_after: int = 14
    min_score: float = 0.05
    fallback_score: float = 0.15

    def __post_init__(self) -> None:
        if self.days_before < 0 or self.days_after < 0:
            raise ValueError("days_before and days_after must not be negative")
        if not 0 < self.min_score <= self.fallback_score <= 1:
            raise ValueError("scores must satisfy 0 < min_score <= fallback_score <= 1")


@dataclass(frozen=True)
class ArticleRule:
    """Criteria for which articles count as coverage."""

    published_status: str = "PUBLISHED"
    lookback_days: int = 120
    # Sections with steady daily search traffic regardless of the news.
    evergreen_sections: tuple[str, ...] = (
        "Obituaries",
        "Games",
        "Puzzles",
        "Weather",
        "Wires",
    )
    # Maximum gap between consecutive articles in one author's publishing burst.
    burst_pause_hours: float = 6


@dataclass(frozen=True)
class ClickLagRule:
    """Maximum article age for click tracking, plus a grace period for late-arriving facts."""

    max_age_days: int = 14
    grace_days: int = 3

    def __post_init__(self) -> None:
        if self.max_age_days < 0 or self.grace_days < 0:
            raise ValueError("max_age_days and grace_days must not be negative")


@dataclass(frozen=True)
class IntervalJoinConfig:
    """Time bounds of a stream-stream interval join, and the number of salts used to spread a key over state stores.

    Rows more than ``grace_days`` late take a slower path. Neither that nor ``n_salts`` affects the results.
    """

    max_age_days: int = 14
    grace_days: int = 3
    n_salts: int = 8

    def __post_init__(self) -> None:
        if self.max_age_days < 0 or self.grace_days < 0 or self.n_salts < 1:
            raise ValueError(
                "max_age_days and grace_days must not be negative, and n_salts must be positive"
            )


@dataclass(frozen=True)
class LoadRule:
    """Date range, request settings and commit batch size for loading API responses."""

    reporting_lag_days: int = 3
    backfill_dates: int = 90
    rows_per_request: int = 25_000
    concurrent_requests: int = 8
    dates_per_commit: int = 15
    # A longer gap between a site's pulls counts as an outage.
    pull_interval_hours: int = 24


@dataclass(frozen=True)
class SeedRule:
    """Settings for generating daily facts from the totals in a CSV export."""

    boosted_queries: int = 30
    boost_factor: int = 5
    boosted_dates: int = 3
    page: str = "https://www.site.example/"


@dataclass(frozen=True)
class Publication:
    """Publication details used in the classifier prompt."""

    name: str = "our publication"
    location: str = ""


@dataclass(frozen=True)
class Settings:
    """All inputs to a run other than its tables. Operators never read the wall clock."""

    run_time: datetime
    spike: SpikeRule = SpikeRule()
    match: MatchRule = MatchRule()
    articles: ArticleRule = ArticleRule()
    shift: ShiftRule = ShiftRule()
    click_lag: ClickLagRule = ClickLagRule()
    verdict_lag: IntervalJoinConfig = IntervalJoinConfig()
    load: LoadRule = LoadRule()
    seed: SeedRule = SeedRule()
    publication: Publication = Publication()
    # Number of days after onset that an uncovered trend stays visible to editors.
    open_gap_days: int = 14
    # If true, views use run_time as the current time instead of the time at which they are queried.
    pin_views: bool = False

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time must carry a time zone")

    def overridden_by(self, toml_text: str) -> "Settings":
        """Return a copy with overrides from a TOML string that has one table per rule, such as ``[spike]``."""
        overrides = tomllib.loads(toml_text)
        for name, value in overrides.items():
            current = getattr(self, name, None)
            if is_dataclass(current):
                overrides[name] = replace(current, **value)
        return replace(self, **overrides)

    @property
    def run_date(self) -> date:
        return self.run_time.astimezone(UTC).date()

    @property
    def first_fact_date(self) -> date:
        return self.run_date - timedelta(days=self.spike.lookback_days)

    @property
    def first_article_date(self) -> date:
        return self.run_date - timedelta(days=self.articles.lookback_days)

    @property
    def first_open_gap_date(self) -> date:
        return self.run_date - timedelta(days=self.open_gap_days)

    def load_dates(self, backfill: bool) -> tuple[date, date]:
        """Return the inclusive date range of a load, ending on the latest date with finalized metrics."""
        end_date = self.run_date - timedelta(days=self.load.reporting_lag_days)
        n_dates = self.load.backfill_dates if backfill else 1
        return end_date - timedelta(days=n_dates - 1), end_date
