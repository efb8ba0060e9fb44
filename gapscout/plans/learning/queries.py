"""Model queries. Predictive models train on the snapshot's earlier data and score the later holdout period."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.functions.times import utc_date
from gapscout.models import click_rates, demand, paraphrases
from gapscout.models.sections import SectionModel
from gapscout.models.verdicts import VerdictModel, add_pair_features, get_labelled_pairs
from gapscout.operators.verdicts import get_latest_verdicts
from gapscout.plans.snapshot import Snapshot
from gapscout.schemas import QUESTION_KEY
from gapscout.scratch import materialize, new_scratch_path
from gapscout.sources.articles import with_publish_date

log = logging.getLogger(__name__)

_HELD_OUT_DAYS = 30
_HELD_OUT_VERDICT_DAYS = 21


def verdict_model(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Train and save a model on earlier verdicts, then return recent verdicts with the predicted probability of yes.

    The model is saved to ``model_folder``, which defaults to a new folder under the shared root. The path is logged.
    """
    data = Snapshot(spark, folder)
    pairs = materialize(
        add_pair_features(
            get_labelled_pairs(data.read("model_answers")), data.read("cms_articles")
        )
    )
    is_train = utc_date("answered_at") < _days_before_run(data, _HELD_OUT_VERDICT_DAYS)
    model_folder = model_folder or new_scratch_path(spark, "verdict-model")
    VerdictModel.train(pairs.filter(is_train)).save(model_folder)
    log.info("Saved the verdict model in %s", model_folder)
    return (
        VerdictModel.load(model_folder)
        .score(pairs.filter(~is_train))
        .select(*QUESTION_KEY, "is_yes", "p_yes")
    )


def article_section_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the section of every article that is recent, undated or missing a section."""
    data = Snapshot(spark, folder)
    is_before_cutoff = utc_date("publish_date") < _days_before_run(data, _HELD_OUT_DAYS)
    is_train = (
        (is_before_cutoff & F.col("primary_section").isNotNull())
        .eqNullSafe(True)
        .alias("is_example")
    )
    parsed = with_publish_date(data.read("cms_articles"))
    articles = materialize(
        parsed.select(
            "article_id", "headline", "dek", "primary_section", is_train
        ).distinct()
    )
    predictions = SectionModel.train(articles.filter("is_example")).predict(
        articles.filter(~F.col("is_example"))
    )
    return predictions.select("article_id", "primary_section", "predicted_section")


def spike_continuation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each recent spike becomes a trend, as of its first day."""
    data = Snapshot(spark, folder)
    return demand.predict_continuation(
        data.facts(), data.settings, _days_before_run(data, _HELD_OUT_DAYS)
    )


def impressions_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next-day impressions for each recent day of a high-volume search query."""
    data = Snapshot(spark, folder)
    return demand.forecast_impressions(
        data.facts(), data.settings, _days_before_run(data, _HELD_OUT_DAYS)
    )


def expected_ctr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the expected click-through rate at each search position."""
    return click_rates.fit_ctr_curve(Snapshot(spark, folder).facts())


def missed_click_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the clicks each uncovered trend would have generated with a high-ranking article."""
    analysis = Snapshot(spark, folder).classified_analysis(with_traffic=True)
    return click_rates.estimate_missed_clicks(
        analysis.uncovered_trends, click_rates.fit_ctr_curve(analysis.facts)
    )


def semantic_gap_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles that cover a trend using different wording, with the evidence for each match."""
    data = Snapshot(spark, folder)
    analysis = data.keyword_analysis()
    verdicts = get_latest_verdicts(data.read("model_answers"))
    implications = paraphrases.learn_implications(
        data.eligible_articles(), analysis.articles, data.facts(), verdicts
    )
    return paraphrases.find_semantic_matches(
        analysis.trends, analysis.articles, implications, data.settings.match
    )


def _days_before_run(data: Snapshot, days: int) -> date:
    return data.settings.run_date - timedelta(days=days)
