"""Survival analysis: time-to-event estimates for right-censored data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.numbers import total


def estimate_kaplan_meier_curve(
    cases: DataFrame, censor_day: Column, event_day: Column, last_day: int
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the ``share`` of cases that have had their event by each ``day_no``, from 0.

    A case is at risk (counted in ``n_open``) through its ``event_day``, when it is counted in ``n_events``, or
    otherwise through its ``censor_day``. An event after ``censor_day`` is treated as unobserved. There is a row for
    every day through ``last_day``, and the share carries forward on days with no cases at risk. Only the daily counts
    are processed in a single partition.
    """
    exit_day = F.least(censor_day, event_day, F.lit(last_day))
    exits = cases.filter(censor_day.isNotNull()).select(
        exit_day.cast("int").alias("day_no"),
        event_day.eqNullSafe(exit_day).alias("has_event"),
    )
    days = cases.sparkSession.range(last_day + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("day_no")
    )
    per_day = (
        exits.filter(F.col("day_no") >= 0)
        .unionByName(days, allowMissingColumns=True)
        .groupBy("day_no")
    )
    counts = per_day.agg(
        F.count("has_event").alias("n_exits"),
        total(F.col("has_event").cast("int")).alias("n_events"),
    )

    day_window = Window.orderBy("day_no")
    n_at_risk = F.sum("n_exits").over(
        day_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    survival_prob = F.product(
        1 - F.coalesce(F.try_divide("n_events", "n_open"), F.lit(0.0))
    ).over(day_window)
    return counts.select("day_no", n_at_risk.alias("n_open"), "n_events").withColumn(
        "share", 1 - survival_prob
    )
