"""Predict a query's next-day spike continuation and impressions from its daily history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.models.linear import fit_logistic_regression, fit_linear_regression
from gapscout.operators import trends
from gapscout.scratch import materialize
from gapscout.settings import Settings, SpikeRule

# Traffic shifts at the start and end of the weekend. Values follow Spark's weekday() numbering.
_WEEKDAY_INDICATORS = {"is_friday": 4, "is_saturday": 5, "is_sunday": 6}
# Cap on the predicted change in ln(1 + impressions), which keeps the forecast finite for any input.
_MAX_LOG_CHANGE = 20.0


def build_daily_features(facts: DataFrame, settings: Settings) -> DataFrame:
    """Build features and next-day labels for query-days that reach ``min_impressions`` and have a baseline.

    Features use only the current and earlier days. ``continued`` and ``next_impressions`` are
    null when the next calendar day is not observed.
    """
    rule = settings.spike
    calendar = trends.get_observed_dates(
        trends.filter_since(facts, settings.first_fact_date)
    )
    dates_with_next = calendar.select(
        F.date_sub("search_date", 1).alias("search_date"), F.lit(True).alias("has_next")
    )
    scored_days = trends.score_daily_totals(
        facts.filter(F.col("impressions").isNotNull()), settings
    )
    features_df = scored_days.join(
        F.broadcast(dates_with_next), "search_date", "left"
    ).select(
        "query",
        "search_date",
        "impressions",
        "baseline",
        (F.col("spiking") & ~_value_at_day_offset("spiking", -1, absent=False)).alias(
            "starts_spike"
        ),
        F.when(
            F.col("has_next"), _value_at_day_offset("spiking", 1, absent=False)
        ).alias("continued"),
        F.when(
            F.col("has_next"), _value_at_day_offset("impressions", 1, absent=0)
        ).alias("next_impressions"),
        *(value.alias(name) for name, value in _build_history_features(rule).items()),
        *(
            (F.weekday("search_date") == day).alias(name)
            for name, day in _WEEKDAY_INDICATORS.items()
        ),
    )
    return features_df.filter(
        (F.col("impressions") >= rule.min_impressions) & F.col("baseline").isNotNull()
    )


def predict_continuation(
    facts: DataFrame, settings: Settings, first_date: date
) -> DataFrame:
    """Predict ``p_continue``, the probability of a second day, for spikes starting on or after ``first_date``."""
    spike_starts = materialize(
        build_daily_features(facts, settings).filter("starts_spike")
    )
    training_df = _filter_training_days(spike_starts, first_date).filter(
        F.col("continued").isNotNull()
    )
    model = fit_logistic_regression(
        training_df, list(_build_history_features(settings.spike)), "continued"
    )
    scored = model.transform(trends.filter_since(spike_starts, first_date))
    return scored.select(
        "query", "search_date", "continued", F.col("prediction").alias("p_continue")
    )


def forecast_impressions(
    facts: DataFrame, settings: Settings, first_date: date
) -> DataFrame:
    """Return a ``forecast`` of next-day impressions for each eligible query-day on or after ``first_date``."""
    features_df = materialize(build_daily_features(facts, settings))
    training_df = _filter_training_days(features_df, first_date).filter(
        F.col("next_impressions") >= 0
    )
    log_change = F.log1p("next_impressions") - F.log1p("impressions")
    feature_cols = [*_build_history_features(settings.spike), *_WEEKDAY_INDICATORS]
    scored = fit_linear_regression(
        training_df.withColumn("change", log_change), feature_cols, "change"
    ).transform(trends.filter_since(features_df, first_date))
    forecast = F.expm1(
        F.log1p("impressions") + F.least("prediction", F.lit(_MAX_LOG_CHANGE))
    )
    return scored.select(
        "query",
        "search_date",
        "impressions",
        "next_impressions",
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def _filter_training_days(features_df: DataFrame, first_date: date) -> DataFrame:
    """Keep the days whose next-day label was known before ``first_date``, to avoid leakage."""
    return features_df.filter(F.col("search_date") < first_date - timedelta(days=1))


def _value_at_day_offset(column: str, offset: int, absent: bool | int) -> Column:
    """Return the column's value on the previous (-1) or next (1) calendar day, or ``absent`` if it has no row."""
    is_target_day = F.lead("search_date", offset).over(
        trends.series_window()
    ) == F.date_add("search_date", offset)
    return F.when(
        is_target_day, F.lead(column, offset).over(trends.series_window())
    ).otherwise(absent)


def _build_history_features(rule: SpikeRule) -> dict[str, Column]:
    def safe_log1p(value: Column | str) -> Column:
        return F.log1p(F.greatest(value, F.lit(0)))

    def over_date_range(aggregate: Column, start: int, end: int) -> Column:
        return F.coalesce(
            aggregate.over(trends.series_window().rangeBetween(start, end)), F.lit(0)
        )

    def over_baseline(aggregate: Column) -> Column:
        return over_date_range(aggregate, -rule.baseline_dates, -1)

    # Tomorrow's baseline window ends today, so tomorrow's spike threshold is already known.
    next_window_size = F.least(F.col("prior_dates") + 1, F.lit(rule.baseline_dates))
    next_baseline = (
        over_date_range(F.sum("impressions"), 1 - rule.baseline_dates, 0)
        / next_window_size
    )
    next_threshold = F.greatest(
        next_baseline * rule.min_ratio, F.lit(rule.min_impressions)
    )
    return {
        "log_impressions": safe_log1p("impressions"),
        "log_baseline": safe_log1p("baseline"),
        "log_headroom": safe_log1p("impressions") - safe_log1p(next_threshold),
        "log_previous": safe_log1p(over_date_range(F.sum("impressions"), -1, -1)),
        "log_second_previous": safe_log1p(
            over_date_range(F.sum("impressions"), -2, -2)
        ),
        "log_recent_peak": safe_log1p(over_baseline(F.max("impressions"))),
        "typical_log": F.try_divide(
            over_baseline(F.sum(safe_log1p("impressions"))), "prior_dates"
        ),
        "active_share": F.try_divide(over_baseline(F.count("*")), "prior_dates"),
    }
