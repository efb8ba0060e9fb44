"""Spike detection diagnostics: trend lifecycle metrics and threshold sensitivity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.operators import trends
from gapscout.schemas import TREND_KEY
from gapscout.scratch import materialize
from gapscout.settings import Settings


def compute_trend_lifecycle(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compute each trend's peak date, impressions above baseline, half-life and days since the previous onset."""
    has_spike = F.bool_or("spiking").over(Window.partitionBy("query"))
    flagged = trends.score_daily_totals(facts, settings).withColumn(
        "ever_spikes", has_spike
    )
    series = materialize(flagged.filter("ever_spikes").drop("ever_spikes", "clicks"))
    peak_sort_key = F.struct("impressions", -F.col("date_no"))
    detected_trends = trends.extract_trends(
        series,
        settings.spike,
        trends.BY_QUERY,
        F.max_by("search_date", peak_sort_key).alias("peak_date"),
        F.sum("impressions").alias("run_impressions"),
        (F.sum("impressions") - F.count("*") * F.min_by("baseline", "date_no")).alias(
            "excess_impressions"
        ),
    )
    previous_onset = F.lag("trend_onset_date").over(
        Window.partitionBy("query").orderBy("trend_onset_date")
    )
    trend_metrics = detected_trends.withColumn(
        "days_since_previous", F.datediff("trend_onset_date", previous_onset)
    )

    # A query has halved when its impressions drop to half the peak or less, or it has none on the next observed date.
    next_date_no = F.col("date_no") + 1
    daily_totals = series.filter(F.col("impressions").isNotNull()).select(
        "query",
        "search_date",
        "date_no",
        "impressions",
        F.lead("date_no")
        .over(trends.series_window())
        .eqNullSafe(next_date_no)
        .alias("goes_on"),
    )
    halved_date_no = F.when(
        F.col("impressions") <= F.col("peak_impressions") / 2, F.col("date_no")
    ).when(~F.col("goes_on"), next_date_no)
    totals_since_peak = trend_metrics.join(daily_totals, "query").filter(
        F.col("search_date") >= F.col("peak_date")
    )
    with_halving_date = totals_since_peak.groupBy(*trend_metrics.columns).agg(
        F.min(halved_date_no).alias("date_no")
    )
    calendar = trends.get_observed_dates(
        trends.filter_since(facts, settings.first_fact_date)
    )
    return with_halving_date.join(F.broadcast(calendar), "date_no", "left").select(
        *TREND_KEY,
        "peak_date",
        "run_impressions",
        "excess_impressions",
        F.datediff("search_date", "peak_date").alias("days_to_half"),
        "days_since_previous",
    )


def sweep_spike_thresholds(
    facts: DataFrame,
    settings: Settings,
    ratios: Sequence[float] = (2, 3, 5),
    noise_floors: Sequence[int] = (25, 50, 100),
    run_lengths: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Count the trends detected under each combination of thresholds. Baselines are computed once and shared."""
    param_grid = {
        "min_ratio": ratios,
        "min_impressions": noise_floors,
        "min_days": run_lengths,
    }

    def explode_met_thresholds(
        df: DataFrame, threshold_col: str, metric_col: str
    ) -> DataFrame:
        prefiltered = df.filter(F.col(metric_col) >= min(param_grid[threshold_col]))
        return _explode_parameter_values(
            prefiltered, threshold_col, param_grid[threshold_col]
        ).filter(F.col(metric_col) >= F.col(threshold_col))

    days_above_floor = explode_met_thresholds(
        trends.score_daily_totals(facts, settings), "min_impressions", "impressions"
    )
    spike_days = explode_met_thresholds(days_above_floor, "min_ratio", "spike_ratio")
    spike_runs = trends.find_spike_runs(
        spike_days, ("query", "min_ratio", "min_impressions")
    )
    per_query = (
        explode_met_thresholds(spike_runs, "min_days", "run_days")
        .groupBy("query", *param_grid)
        .agg(F.count("*").alias("n_trends"), F.sum("run_days").alias("n_trend_days"))
    )
    combinations = facts.sparkSession.range(0, 1, numPartitions=1).drop("id")
    for threshold_col, values in param_grid.items():
        combinations = _explode_parameter_values(combinations, threshold_col, values)
    return (
        per_query.unionByName(combinations, allowMissingColumns=True)
        .groupBy(*param_grid)
        .agg(
            total("n_trends").alias("n_trends"),
            F.count("query").alias("n_queries"),
            total("n_trend_days").alias("n_trend_days"),
        )
    )


def _explode_parameter_values(
    df: DataFrame, col_name: str, values: Sequence[float]
) -> DataFrame:
    return df.withColumn(col_name, F.explode(F.lit(list(values))))
