"""A local surrogate for the hosted language model, trained on its past verdicts."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import jaccard, extract_combined_keywords, keywords
from gapscout.functions.times import timestamp_lit
from gapscout.models.linear import fit_logistic_regression
from gapscout.operators.rarity import IdfWeights, total_weight
from gapscout.operators.skew import lookup_join
from gapscout.operators.verdicts import NO, YES, Classifier, get_latest_verdicts
from gapscout.schemas import QUESTION_KEY
from gapscout.scratch import materialize
from gapscout.settings import Settings


@dataclass(frozen=True)
class VerdictModel:
    pipeline: PipelineModel

    @classmethod
    def train(cls, features_df: DataFrame) -> "VerdictModel":
        """Train on the output of :func:`add_pair_features`, which must include the ``is_yes`` label."""
        return cls(
            fit_logistic_regression(features_df, list(_build_features()), "is_yes")
        )

    @classmethod
    def load(cls, path: str) -> "VerdictModel":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``p_yes``, the probability of a yes verdict, to the output of :func:`add_pair_features`."""
        return self.pipeline.transform(features_df).select(
            *features_df.columns, F.col("prediction").alias("p_yes")
        )

    def as_classifier(self, cms: DataFrame, settings: Settings) -> Classifier:
        """Return a classifier for the daily job that answers yes when ``p_yes`` exceeds 0.5."""

        def classify(prompts: DataFrame) -> DataFrame:
            questions = prompts.select(*QUESTION_KEY).distinct()
            return self.score(add_pair_features(questions, cms)).select(
                F.xxhash64(*QUESTION_KEY).alias("answer_id"),
                *QUESTION_KEY,
                F.when(F.col("p_yes") > 0.5, YES).otherwise(NO).alias("answer"),
                F.lit(True).alias("ok"),
                timestamp_lit(settings.run_time).alias("answered_at"),
            )

        return classify


def get_labelled_pairs(answers: DataFrame) -> DataFrame:
    """Return the pairs whose latest verdict is yes or no, with the ``is_yes`` label and ``answered_at``."""
    valid_verdicts = get_latest_verdicts(answers).filter(F.col("verdict").isin(YES, NO))
    return valid_verdicts.select(
        *QUESTION_KEY, "answered_at", (F.col("verdict") == YES).alias("is_yes")
    )


def add_pair_features(pairs: DataFrame, cms: DataFrame) -> DataFrame:
    """Add the model's feature columns to the pairs whose article is in the CMS, regardless of its status."""
    pairs = materialize(pairs)
    texts = cms.select("article_id", "headline", "url_slug", "dek").distinct()
    tokenized = texts.select(
        "article_id",
        extract_combined_keywords("headline", "url_slug").alias("in_title"),
        keywords("dek").alias("in_dek"),
    )
    articles = materialize(
        tokenized.withColumn("tokens", F.array_union("in_title", "in_dek"))
    )
    searches = pairs.select("query").distinct().withColumn("tokens", keywords("query"))
    query_tokens = IdfWeights(articles).weighted_tokens(searches, "query", "sought")
    joined = lookup_join(pairs, query_tokens, "query", "left").join(
        articles, "article_id"
    )
    return joined.select(
        *pairs.columns,
        *(
            F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
            for name, value in _build_features().items()
        ),
    )


def _build_features() -> dict[str, Column]:
    # An out-of-vocabulary keyword is most likely a typo, so its absence from an article carries no signal.
    known_tokens = F.filter("sought", lambda entry: entry["n_articles"] > 0)
    matched_tokens = F.filter(
        "sought", lambda entry: F.array_contains("tokens", entry["token"])
    )
    missing_tokens = F.array_except(known_tokens, matched_tokens)
    return {
        "keyword_score": jaccard("sought.token", "in_title"),
        "weight_share_found": F.try_divide(
            total_weight(matched_tokens), total_weight(known_tokens)
        ),
        "any_found": F.array_size(matched_tokens) > 0,
        "rarest_found": F.array_max(matched_tokens["weight"]),
        "any_missing": F.array_size(missing_tokens) > 0,
        "n_missing": F.array_size(missing_tokens),
        "rarest_missing": F.array_max(missing_tokens["weight"]),
        "n_unknown": F.array_size("sought") - F.array_size(known_tokens),
        "has_dek": F.array_size("in_dek") > 0,
        "found_in_dek": F.arrays_overlap("sought.token", "in_dek"),
    }
