"""Fit the expected click-through rate (CTR) by search position and estimate missed clicks for uncovered trends."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import is_finite
from gapscout.schemas import TREND_KEY
from gapscout.scratch import materialize

MAX_POSITION = 100


def fit_ctr_curve(facts: DataFrame) -> DataFrame:
    """Fit a non-increasing ``expected_ctr`` per integer position bucket using isotonic regression."""
    valid_facts = facts.filter(
        (F.col("impressions") > 0)
        & F.col("clicks").between(0, F.col("impressions"))
        & is_finite("avg_position")
        & (F.col("avg_position") >= 1)
    )
    bucket = (
        F.least("avg_position", F.lit(MAX_POSITION))
        .cast("int")
        .alias("position_bucket")
    )
    totals = valid_facts.groupBy(bucket).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )
    training_df = materialize(totals).withColumns(
        {
            "position": F.col("position_bucket").cast("double"),
            "ctr": F.col("clicks") / F.col("impressions"),
        }
    )
    regression = IsotonicRegression(
        featuresCol="position",
        labelCol="ctr",
        weightCol="impressions",
        predictionCol="expected_ctr",
        isotonic=False,
    )
    return (
        regression.fit(training_df)
        .transform(training_df)
        .select(*totals.columns, "expected_ctr")
    )


def estimate_missed_clicks(
    uncovered_trends: DataFrame, ctr_curve: DataFrame, position: int = 3
) -> DataFrame:
    """Estimate each uncovered trend's ``missed_clicks`` from its traffic, assuming an article ranks at ``position``."""
    expected_ctr = (
        ctr_curve.filter(F.col("position_bucket") >= position)
        .agg(F.max("expected_ctr"))
        .scalar()
    )
    missed_clicks = F.greatest(
        F.col("impressions") * expected_ctr - F.col("clicks"), F.lit(0.0)
    )
    return uncovered_trends.select(
        *TREND_KEY, "clicks", "impressions", missed_clicks.alias("missed_clicks")
    )
