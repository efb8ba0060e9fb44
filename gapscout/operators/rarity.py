"""IDF weighting of keywords, so that a shared rare name counts for more than a shared common word."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.operators.matching import (
    get_distinct_searches,
    count_document_frequencies,
)
from gapscout.operators.skew import lookup_join
from gapscout.schemas import MATCH_KEY
from gapscout.scratch import materialize


class IdfWeights:
    """The inverse document frequencies of the ``tokens`` in a corpus of distinct articles."""

    def __init__(self, corpus: DataFrame):
        self._frequencies = materialize(count_document_frequencies(corpus))
        self._n_articles = corpus.count()

    def weighted_tokens(
        self, documents: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        """Return a sorted array of (``token``, ``n_articles``, ``weight``) structs for each document with tokens."""
        tokens = documents.select(key, F.explode("tokens").alias("token"))
        token_frequencies = tokens.join(self._frequencies, "token", "left").fillna(
            {"n_articles": 0}
        )
        weight = 1 + F.ln((1 + self._n_articles) / (1 + F.col("n_articles")))
        entries = F.collect_list(
            F.struct("token", "n_articles", weight.alias("weight"))
        )
        return token_frequencies.groupBy(key).agg(
            F.sort_array(entries).alias(output_col)
        )


def total_weight(entries: Column) -> Column:
    """Sum the weights in an array produced by :meth:`IdfWeights.weighted_tokens`."""
    return F.aggregate(entries["weight"], F.lit(0.0), lambda acc, weight: acc + weight)


def with_weighted_score(
    candidates: DataFrame, trends: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return the candidates with a ``weighted_score``: the IDF-weighted Jaccard similarity of their keywords."""
    idf = IdfWeights(articles)
    query_weights = idf.weighted_tokens(
        get_distinct_searches(trends), "query", "of_query"
    )
    article_weights = idf.weighted_tokens(articles, "article_id", "entries").select(
        "article_id",
        F.col("entries.token").alias("tokens"),
        total_weight(F.col("entries")).alias("article_weight"),
    )
    pairs = lookup_join(
        lookup_join(candidates, query_weights, "query"), article_weights, "article_id"
    )
    shared_weight = total_weight(
        F.filter("of_query", lambda entry: F.array_contains("tokens", entry["token"]))
    )
    query_only_weight = total_weight(
        F.filter("of_query", lambda entry: ~F.array_contains("tokens", entry["token"]))
    )
    weighted_score = shared_weight / (F.col("article_weight") + query_only_weight)
    return pairs.select(
        *MATCH_KEY, "match_score", weighted_score.alias("weighted_score")
    )
