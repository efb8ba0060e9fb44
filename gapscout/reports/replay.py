"""Point-in-time replay of past daily runs, using only the facts available to each run."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.times import MICROS_PER_DAY, epoch_micros, utc_midnight
from gapscout.operators import trends
from gapscout.schemas import TREND_KEY
from gapscout.settings import Settings, SpikeRule


def replay_runs(facts: DataFrame, settings: Settings, n_runs: int = 14) -> DataFrame:
    """Replay the latest ``n_runs`` daily runs and report when each trend was first and last detected.

    Facts are aggregated and shuffled once for all runs. Only days that could spike are then
    scored per run, using just the partial sums that can fall within their baseline window.
    """
    rule = settings.spike
    visible_facts = _with_first_run_date(facts, settings, n_runs)
    candidate_days = _find_days_above_noise_floor(visible_facts, settings).join(
        F.broadcast(_compute_baseline_windows(visible_facts, settings)), "search_date"
    )
    sums_in_window = F.filter(
        "sums",
        lambda partial_sum: partial_sum["date"].between(
            F.col("earliest_start"), F.col("search_date")
        ),
    )
    candidate_runs = F.when(_may_spike(rule), F.col("runs"))
    per_run = candidate_days.withColumn("sums", sums_in_window).select(
        "query", "search_date", "sums", F.inline(candidate_runs)
    )

    def sum_visible_impressions(start_date: Column, end_date: Column) -> Column:
        def add_if_visible(acc: Column, partial_sum: Column) -> Column:
            is_included = partial_sum["date"].between(start_date, end_date) & (
                partial_sum["first_run_date"] <= F.col("run_date")
            )
            return F.when(is_included, acc + partial_sum["impressions"]).otherwise(acc)

        return F.aggregate("sums", F.lit(0).cast("long"), add_if_visible)

    # Exploding a single-element array stops the downstream filter from recomputing both sums at every reference.
    totals = F.struct(
        sum_visible_impressions(F.col("search_date"), F.col("search_date")).alias(
            "impressions"
        ),
        sum_visible_impressions(
            F.col("span_start"), F.date_sub("search_date", 1)
        ).alias("prior_total"),
    )
    with_totals = per_run.select(
        *per_run.drop("sums").columns, F.inline(F.array(totals))
    )
    impressions = F.col("impressions")
    ratio = trends.ratio_to_baseline(
        impressions, F.col("prior_total"), F.col("prior_dates"), rule
    )
    scored = with_totals.withColumn(
        "spiking", trends.is_spike(impressions, ratio, rule)
    )
    return (
        trends.extract_trends(scored, rule, ("query", "run_date"))
        .groupBy(*TREND_KEY)
        .agg(
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
            F.count("*").cast("int").alias("n_runs"),
            F.min_by("peak_impressions", "run_date").alias("first_peak"),
            F.max_by("peak_impressions", "run_date").alias("last_peak"),
        )
    )


def _with_first_run_date(
    facts: DataFrame, settings: Settings, n_runs: int
) -> DataFrame:
    """Return the facts visible to any run, with ``first_run_date``. A null ``ingested_at`` is treated as on time."""
    expected_ingested_at = utc_midnight(
        F.date_add("search_date", settings.load.reporting_lag_days)
    )
    age_micros = epoch_micros(settings.run_time) - F.unix_micros(
        F.coalesce("ingested_at", expected_ingested_at)
    )
    runs_ago = F.least(F.floor(age_micros / MICROS_PER_DAY), F.lit(n_runs - 1)).cast(
        "int"
    )
    recent_facts = trends.filter_since(
        facts, settings.first_fact_date - timedelta(days=n_runs - 1)
    )
    visible_facts = recent_facts.filter(
        F.col("impressions").isNotNull() & (age_micros >= 0)
    )
    return visible_facts.withColumn(
        "first_run_date", F.date_sub(F.lit(settings.run_date), runs_ago)
    )


def _find_days_above_noise_floor(
    visible_facts: DataFrame, settings: Settings
) -> DataFrame:
    """Return each query's days that may reach the noise floor in some run, with all of the query's partial ``sums``.

    The array holds at most one sum per date and run, so it stays bounded even for hot keys.
    """
    grouped_facts = visible_facts.groupBy(
        F.lower("query").alias("query"),
        F.col("search_date").alias("date"),
        "first_run_date",
    )
    partial_sum = F.struct("date", "first_run_date", "impressions")
    series = (
        grouped_facts.agg(F.sum("impressions").alias("impressions"))
        .repartition("query")
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(partial_sum)).alias("sums"))
    )

    def may_reach_noise_floor(partial_sum: Column, index: Column) -> Column:
        has_multiple_loads = F.get("sums", index + 1)["date"] == partial_sum["date"]
        return (
            partial_sum["impressions"] >= settings.spike.min_impressions
        ) | has_multiple_loads

    return series.withColumn(
        "search_date",
        F.explode(F.array_distinct(F.filter("sums", may_reach_noise_floor)["date"])),
    )


def _may_spike(rule: SpikeRule) -> Column:
    """Check whether a day could spike in any run, using upper-bound impressions and a lower-bound baseline."""

    def add_margin(acc: Column, partial_sum: Column) -> Column:
        is_current_date = partial_sum["date"] == F.col("search_date")
        is_in_every_baseline = (partial_sum["date"] >= F.col("latest_start")) & (
            partial_sum["first_run_date"] <= F.col("first_run_date")
        )
        return acc + (
            F.when(
                is_current_date,
                F.greatest(partial_sum["impressions"], F.lit(0))
                * float(rule.baseline_dates),
            )
            .when(
                is_in_every_baseline | (partial_sum["impressions"] < 0),
                partial_sum["impressions"] * -rule.min_ratio,
            )
            .otherwise(0.0)
        )

    # Start at 1 to allow for rounding error, so days exactly at the threshold are not dropped.
    return F.aggregate("sums", F.lit(1.0), add_margin) > 0


def _compute_baseline_windows(
    visible_facts: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per date, listing the ``runs`` that observe it and its baseline window start in each."""
    rule = settings.spike
    first_run_per_date = visible_facts.groupBy("search_date").agg(
        F.min("first_run_date").alias("first_run_date")
    )
    observed_dates = first_run_per_date.withColumn(
        "run_date", F.explode(F.sequence("first_run_date", F.lit(settings.run_date)))
    )
    run_window = Window.partitionBy("run_date").orderBy("search_date")
    date_no = F.row_number().over(run_window) - 1
    baseline_windows = observed_dates.filter(
        F.col("search_date") >= F.date_sub("run_date", rule.lookback_days)
    ).withColumns(
        {
            "date_no": date_no,
            "prior_dates": F.least(date_no, F.lit(rule.baseline_dates)),
            "span_start": F.min("search_date").over(
                run_window.rowsBetween(-rule.baseline_dates, 0)
            ),
        }
    )
    return baseline_windows.groupBy("search_date").agg(
        F.collect_list(
            F.struct("run_date", "date_no", "prior_dates", "span_start")
        ).alias("runs"),
        F.min("span_start").alias("earliest_start"),
        F.max("span_start").alias("latest_start"),
        F.min("run_date").alias("first_run_date"),
    )
