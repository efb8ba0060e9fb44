"""Variants of trend detection: per site, per keyword, for new searches, and with a steadier baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.text import keywords, site_of
from gapscout.operators import trends
from gapscout.scratch import materialize
from gapscout.settings import Settings, SpikeRule

_SPIKE_ARRAY_TYPE = (
    "array<struct<date_no int, search_date date, impressions long, spike_ratio double>>"
)


def site_trends(facts: DataFrame, settings: Settings) -> DataFrame:
    """The trends of every site, each judged on its own facts and its own observed dates."""
    recent = trends.filter_since(facts, settings.first_fact_date).filter(
        F.col("impressions").isNotNull()
    )
    per_site = recent.groupBy(
        site_of("page").alias("site"), "search_date", F.lower("query").alias("query")
    )
    # Stored because the calendars need the sites too, and the pages are the bulk of the facts.
    totals = materialize(
        per_site.agg(F.sum("impressions").alias("impressions"))
    ).filter(F.col("site") != "")
    # The calendars grow with the number of sites, so their stored size decides about a broadcast.
    calendars = materialize(trends.get_observed_dates(totals, ["site"]))
    keys = ("site", "query")
    scored = trends.with_baseline(
        totals.join(calendars, ["site", "search_date"]), settings.spike, keys
    )
    return trends.extract_trends(scored, settings.spike, keys)


def keyword_trends(facts: DataFrame, settings: Settings) -> DataFrame:
    """The trends of single keywords, each with the ``n_queries`` searches that fed it."""
    recent = trends.filter_since(facts, settings.first_fact_date).filter(
        F.col("impressions").isNotNull()
    )
    totals = materialize(
        trends.daily_totals(recent)
        .drop("clicks")
        .withColumn("tokens", keywords("query"))
    )
    shares = totals.select(
        "search_date", "query", "impressions", F.explode("tokens").alias("token")
    )
    series = shares.groupBy("token", "search_date").agg(
        F.sum("impressions").alias("impressions")
    )
    keys = ("token",)
    scored = trends.with_baseline(
        trends.with_date_no(series, trends.get_observed_dates(totals)),
        settings.spike,
        keys,
    )
    found = materialize(trends.extract_trends(scored, settings.spike, keys))
    feeding = shares.filter(F.col("impressions") > 0).join(
        trends.explode_trend_days(found, keys), ["token", "search_date"]
    )
    breadth = feeding.groupBy("token", "trend_onset_date").agg(
        F.count_distinct("query").alias("n_queries")
    )
    return found.join(breadth, ["token", "trend_onset_date"])


def cold_start_bursts(facts: DataFrame, settings: Settings) -> DataFrame:
    """The days on which a search is large although its baseline is 0, so that it can't spike.

    ``last_seen_date`` looks back over all the facts, also those before the lookback period.
    """
    rule = settings.spike
    totals = trends.daily_totals(
        facts, F.bool_or(F.col("impressions") > 0).alias("shown")
    )
    earlier = (
        Window.partitionBy("query")
        .orderBy("search_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = totals.withColumn(
        "last_seen_date",
        F.max(F.when(F.col("shown"), F.col("search_date"))).over(earlier),
    )
    calendar = trends.get_observed_dates(
        trends.filter_since(facts, settings.first_fact_date)
    )
    scored = trends.with_baseline(
        trends.with_date_no(
            trends.filter_since(history, settings.first_fact_date), calendar
        ),
        rule,
    )
    large_days = scored.filter(F.col("impressions") >= rule.min_impressions)
    onsets = large_days.withColumn(
        "onset", F.when(trends.starts_trend_length_run(rule), F.col("search_date"))
    )
    followed = (
        F.lead("onset")
        .over(trends.series_window())
        .eqNullSafe(F.date_add("search_date", 1))
    )
    bursts = onsets.withColumn("trend_followed", followed).filter(
        F.col("baseline") == 0
    )
    return bursts.select(
        "query", "search_date", "impressions", "last_seen_date", "trend_followed"
    )


def spike_free_baseline_trends(facts: DataFrame, settings: Settings) -> DataFrame:
    """Trends against a baseline that leaves out earlier spike days; the ratio is unrounded.

    Whether a day spikes depends on the days before it, so each search is folded in date order. Only
    its days above the noise floor take part, at most one per date.
    """
    rule = settings.spike
    large_days = trends.score_daily_totals(facts, settings).filter(
        F.col("impressions") >= rule.min_impressions
    )
    day = F.struct(
        "date_no", "search_date", "impressions", "prior_total", "prior_dates"
    )
    series = large_days.groupBy("query").agg(
        F.sort_array(F.collect_list(day)).alias("days")
    )
    spikes = F.aggregate(
        "days",
        F.array().cast(_SPIKE_ARRAY_TYPE),
        lambda so_far, day: _append_if_spike(so_far, day, rule),
    )
    spike_days = series.select("query", F.inline(spikes))
    return trends.find_spike_runs(spike_days).filter(F.col("run_days") >= rule.min_days)


def _append_if_spike(spikes: Column, day: Column, rule: SpikeRule) -> Column:
    left_out = F.filter(
        spikes, lambda spike: spike["date_no"] >= day["date_no"] - rule.baseline_dates
    )
    calm_total = F.aggregate(
        left_out, day["prior_total"], lambda rest, spike: rest - spike["impressions"]
    )
    ratio = trends.ratio_to_baseline(
        day["impressions"], calm_total, day["prior_dates"] - F.size(left_out), rule
    )
    spike = day.dropFields("prior_total", "prior_dates").withField("spike_ratio", ratio)
    return F.when(
        trends.is_spike(day["impressions"], ratio, rule), F.array_append(spikes, spike)
    ).otherwise(spikes)
