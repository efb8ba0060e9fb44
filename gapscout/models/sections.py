"""Predict an article's section from its headline and summary.

Each token casts a weighted vote for the sections whose share of its articles exceeds the section prior. The model
is a DataFrame of those votes, so it scales with the vocabulary and is applied with a join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.text import extract_combined_keywords
from gapscout.scratch import materialize

# Votes are scaled to integers so that sums, and therefore ties, do not depend on row order.
_VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class SectionModel:
    votes: DataFrame
    commonest_section: str | None

    @classmethod
    def train(cls, articles: DataFrame) -> "SectionModel":
        """Train on deduplicated articles that all have a ``primary_section``."""
        section_counts = articles.groupBy("primary_section").agg(
            F.count("*").alias("n_section")
        )
        n_articles, most_common_section = section_counts.agg(
            F.sum("n_section"),
            F.min(F.struct(-F.col("n_section"), "primary_section"))["primary_section"],
        ).first()
        token_counts = (
            _explode_keywords(articles, "primary_section")
            .groupBy("token", "primary_section")
            .count()
        )
        # Add 1 to the denominator so that a token seen only once cannot produce full confidence.
        share = F.col("count") / (F.sum("count").over(Window.partitionBy("token")) + 1)
        prior = F.col("n_section") / F.lit(n_articles or 1)
        lifts = (
            token_counts.withColumn("share", share)
            .join(section_counts, "primary_section")
            .withColumn("lift", F.try_divide(F.col("share") - prior, 1 - prior))
        )
        votes = lifts.filter(F.col("lift") > 0).select(
            "token",
            F.col("primary_section").alias("section"),
            F.ceil(F.col("lift") ** 2 * _VOTE_SCALE).alias("vote"),
        )
        return cls(materialize(votes), most_common_section)

    def predict(self, articles: DataFrame) -> DataFrame:
        """Add ``predicted_section`` to deduplicated articles, using the most common section if no token has a vote."""
        grouped = (
            _explode_keywords(articles, "article_id")
            .join(self.votes, "token")
            .groupBy("article_id", "section")
        )
        predictions = (
            grouped.agg(F.sum("vote").alias("votes"))
            .groupBy("article_id")
            .agg(
                F.min(F.struct(-F.col("votes"), "section"))["section"].alias(
                    "predicted_section"
                )
            )
        )
        section_or_default = F.coalesce(
            "predicted_section", F.lit(self.commonest_section)
        )
        return articles.join(predictions, "article_id", "left").withColumn(
            "predicted_section", section_or_default
        )


def _explode_keywords(articles: DataFrame, key_col: str) -> DataFrame:
    return articles.select(
        key_col, F.explode(extract_combined_keywords("headline", "dek")).alias("token")
    )
