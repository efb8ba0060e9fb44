"""Match trends to articles that share no keyword with them, such as articles that use a nickname.

An article's *subject words* extend its headline with the words of its summary, of the queries that led readers
to it, and of the queries the classifier confirmed for it. A headline word (the cue) *implies* a token if articles
with that cue have the token as a subject word far more often than the base rate. A rule learned from some articles
with a nickname therefore generalizes to others that have no summary or clicks yet. A token that appears in no
article's text must also imply the cue in reverse, which holds for a nickname but not for a generic word like "photos".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import keywords
from gapscout.models.article_words import clicked_searches, subject_words
from gapscout.operators import matching
from gapscout.operators.rarity import IdfWeights, total_weight
from gapscout.operators.skew import lookup_join, tiled_join
from gapscout.operators.verdicts import YES
from gapscout.schemas import MATCH_KEY, TREND_KEY
from gapscout.scratch import materialize
from gapscout.settings import MatchRule


def learn_implications(
    articles: DataFrame,
    indexed_articles: DataFrame,
    facts: DataFrame,
    verdicts: DataFrame,
    min_strength: float = 0.6,
) -> DataFrame:
    """Learn association rules, each with a headline word ``cue``, an implied ``token`` and a ``strength`` below 1.

    ``indexed_articles`` contains the same articles as ``articles``, with their headline tokens.
    """
    confirmed = verdicts.filter(F.col("verdict") == YES).join(
        indexed_articles, "article_id", "left_semi"
    )
    searches = clicked_searches(articles, facts).union(
        confirmed.select("article_id", "query")
    )
    cues = indexed_articles.select("article_id", F.explode("tokens").alias("cue"))
    cooccurrences = find_candidate_implications(
        cues, subject_words(articles, searches), min_strength
    )
    counts = cooccurrences.groupBy(
        "cue", "token", "is_written", "n_cue", "n_about"
    ).count()
    counts = counts.filter(
        F.col("is_written") | (_smoothed_share("count", "n_about") >= min_strength)
    )
    base_rate = F.col("n_about") / indexed_articles.agg(F.count("*")).scalar()
    strength = F.try_divide(
        _smoothed_share("count", "n_cue") - base_rate, 1 - base_rate
    )
    return counts.select("cue", "token", strength.alias("strength")).filter(
        F.col("strength") >= min_strength
    )


def find_candidate_implications(
    cues: DataFrame, subject_tokens: DataFrame, min_strength: float
) -> DataFrame:
    """Return each article's (``cue``, ``token``) pairs whose counts ``n_cue`` and ``n_about`` allow ``min_strength``.

    Words with insufficient support are pruned before the join, so rare words in a long text generate no pairs.
    An article that still has very many words has its pairs distributed across tasks.
    """

    def filter_by_support(words: DataFrame, word_col: str, count_col: str) -> DataFrame:
        counts = words.groupBy(word_col).agg(F.count("*").alias(count_col))
        return lookup_join(
            words,
            counts.filter(_smoothed_share(count_col, count_col) >= min_strength),
            word_col,
        )

    pairs = tiled_join(
        materialize(filter_by_support(subject_tokens, "token", "n_about")),
        filter_by_support(cues, "cue", "n_cue"),
        ["article_id"],
    )
    # A cue cannot imply a token that is much less frequent than the cue itself.
    return pairs.filter(
        (F.col("cue") != F.col("token"))
        & (_smoothed_share("n_about", "n_cue") >= min_strength)
    )


def find_semantic_matches(
    trends: DataFrame,
    indexed_articles: DataFrame,
    implications: DataFrame,
    rule: MatchRule,
    min_score: float = 0.35,
) -> DataFrame:
    """Find trend-article pairs in the publish window that share no keyword but whose headline implies the query.

    ``semantic_score`` is the implied fraction of the query's keyword weight, and ``evidence``
    is the implication with the largest contribution.
    """
    weighted = IdfWeights(indexed_articles).weighted_tokens(
        matching.get_distinct_searches(trends), "query", "sought"
    )
    per_token = trends.join(weighted, "query").select(
        *TREND_KEY,
        total_weight(F.col("sought")).alias("search_weight"),
        F.inline("sought")
    )
    weight_share = F.col("weight") / F.col("search_weight")
    query_tokens = materialize(
        per_token.select(*TREND_KEY, "token", weight_share.alias("share"))
    )

    cues = indexed_articles.select(
        "article_id", "publish_date", F.explode("tokens").alias("cue")
    )
    matched_cues = cues.join(
        materialize(implications.join(query_tokens, "token", "left_semi")), "cue"
    )
    strongest_cue = F.max(F.struct("strength", "cue")).alias("strongest")
    implied_tokens = materialize(
        matched_cues.groupBy("article_id", "publish_date", "token").agg(strongest_cue)
    )

    contribution = F.col("share") * F.col("strongest.strength")
    evidence = F.concat_ws(" -> ", "strongest.cue", "token").alias("evidence")
    scored = (
        matching.join_within_window(query_tokens, implied_tokens, rule)
        .groupBy(*MATCH_KEY)
        .agg(
            F.sum(contribution).alias("semantic_score"),
            F.max(F.struct(contribution, evidence))["evidence"].alias("evidence"),
        )
    )
    candidates = scored.filter(F.col("semantic_score") >= min_score).join(
        indexed_articles, "article_id"
    )
    semantic_only = candidates.filter(~F.arrays_overlap("tokens", keywords("query")))
    return matching.with_gap_columns(semantic_only).select(
        *MATCH_KEY, "semantic_score", "evidence", "gap_hours", "gap_status"
    )


def _smoothed_share(count_col: str, total_col: str) -> Column:
    # Add 1 to the denominator so that a single article cannot produce full confidence.
    return F.col(count_col) / (F.col(total_col) + 1)
