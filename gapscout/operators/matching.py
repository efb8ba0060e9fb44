"""Match trends to articles that share their keywords and were published within their time window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.coverage import gap_status, in_publish_window
from gapscout.functions.text import jaccard, keywords, jaccard_from_sizes
from gapscout.functions.times import hours_since, utc_date
from gapscout.operators.skew import lookup_join, skew_join, tiled_join
from gapscout.schemas import MATCH_KEY, TREND_KEY
from gapscout.scratch import materialize
from gapscout.settings import MatchRule

CANDIDATE_COLUMNS = [*MATCH_KEY, "match_score", "gap_hours", "gap_status"]
# At or above this threshold, 1 / threshold is a tight enough bound on the size of a query that one keyword can match.
_MIN_BOUNDING_SCORE = 0.05


def filter_matchable_trends(trends: DataFrame) -> DataFrame:
    """Keep the trends whose query has keywords. The others can't be matched, so they don't count as gaps."""
    # Spark would propagate a plain filter to any table joined on the query, and tokenize every row of that table.
    return trends.withColumn(
        "first_token", F.explode(F.slice(keywords("query"), 1, 1))
    ).drop("first_token")


def find_match_candidates(
    trends: DataFrame, articles: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return every pair of a trend and an indexed article in its window that scores at least ``rule.min_score``.

    A positive score requires a shared keyword, so pairs are generated by joining on keywords, and the number
    of joined rows per pair is the size of its overlap.
    """
    trend_tokens = _postings(
        trends.withColumn("tokens", keywords("query")), TREND_KEY, "n_query_tokens"
    )
    article_tokens = _postings(
        articles, ["article_id", "publish_date"], "n_article_tokens"
    )
    overlaps = (
        join_within_window(trend_tokens, article_tokens, rule)
        .groupBy(*MATCH_KEY, "publish_date", "n_query_tokens", "n_article_tokens")
        .agg(F.count("*").alias("n_shared"))
    )
    score = jaccard_from_sizes(
        F.col("n_shared"), F.col("n_query_tokens"), F.col("n_article_tokens")
    )
    scored = overlaps.withColumn("match_score", score).filter(
        F.col("match_score") >= rule.min_score
    )
    return with_gap_columns(scored).select(*CANDIDATE_COLUMNS)


def find_keyword_matches(
    trends: DataFrame, articles: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the candidates that score high enough to match without a classifier, without generating all candidates."""
    pairs = prefilter_keyword_pairs(trends, articles, rule).distinct()
    scored = pairs.join(
        articles.select("article_id", "publish_date", "tokens"), "article_id"
    )
    scored = scored.withColumn("match_score", jaccard(keywords("query"), "tokens"))
    return with_gap_columns(
        scored.filter(F.col("match_score") >= _keyword_score_threshold(rule))
    ).select(*CANDIDATE_COLUMNS)


def prefilter_keyword_pairs(
    trends: DataFrame, articles: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the pairs that pass the length and positional filters for :func:`find_keyword_matches`, with duplicates.

    A pair is found through its rarest shared keyword, so its overlap is limited to that keyword and the query's
    more frequent ones. A query's most frequent keyword is therefore only joined to articles that are short enough
    to reach the threshold on that keyword alone.
    """
    threshold = _keyword_score_threshold(rule)
    frequency_window = Window.partitionBy(*TREND_KEY).orderBy(
        F.desc("n_articles"), "token"
    )
    trend_tokens = _postings(
        trends.withColumn("tokens", keywords("query")), TREND_KEY, "n_query_tokens"
    )
    trend_tokens = skew_join(
        trend_tokens, count_document_frequencies(articles), "token"
    )
    trend_tokens = materialize(
        trend_tokens.withColumn("reach", F.row_number().over(frequency_window)).drop(
            "n_articles"
        )
    )
    # Part of the join key: the query's token count if the match depends on a single keyword, otherwise 0.
    trend_tokens = trend_tokens.withColumn(
        "lone_size", F.when(F.col("reach") == 1, F.col("n_query_tokens")).otherwise(0)
    )
    (max_query_size,) = (
        trend_tokens.agg(F.max("n_query_tokens")).first()
        if threshold < _MIN_BOUNDING_SCORE
        else (int(1 / threshold),)
    )
    query_sizes = F.lit(list(range((max_query_size or 0) + 1)))
    eligible_sizes = F.filter(
        query_sizes,
        lambda n: (n == 0)
        | (jaccard_from_sizes(F.lit(1), n, F.col("n_article_tokens")) >= threshold),
    )
    article_tokens = _postings(
        articles, ["article_id", "publish_date"], "n_article_tokens"
    )
    joined = join_within_window(
        trend_tokens,
        article_tokens.withColumn("lone_size", F.explode(eligible_sizes)),
        rule,
        "lone_size",
    )
    score_upper_bound = jaccard_from_sizes(
        F.least("reach", "n_article_tokens"),
        F.col("n_query_tokens"),
        F.col("n_article_tokens"),
    )
    return joined.filter(score_upper_bound >= threshold).select(*MATCH_KEY)


def join_within_window(
    trend_tokens: DataFrame,
    article_tokens: DataFrame,
    rule: MatchRule,
    *extra_keys: str
) -> DataFrame:
    """Join trend and article rows on ``token`` and ``extra_keys``, keeping articles published in the trend's window.

    The publication week is part of the join key, so a trend is never compared with the rest of the archive.
    """
    first_week = _week_no(F.date_sub("trend_onset_date", rule.days_before))
    last_week = _week_no(F.date_add("trend_onset_date", rule.days_after))
    trend_weeks = trend_tokens.withColumn(
        "week", F.explode(F.sequence(first_week, last_week))
    )
    article_weeks = article_tokens.withColumn(
        "week", _week_no(utc_date("publish_date"))
    )
    joined = tiled_join(article_weeks, trend_weeks, ["token", "week", *extra_keys])
    return joined.filter(in_publish_window(rule)).drop("week")


def with_gap_columns(pairs: DataFrame) -> DataFrame:
    """Add ``gap_hours`` and ``gap_status`` to rows with an onset date and a publish date."""
    gap_hours = hours_since("trend_onset_date", "publish_date")
    return pairs.withColumn("gap_hours", gap_hours).withColumn(
        "gap_status", gap_status(F.col("gap_hours"))
    )


def get_distinct_searches(facts: DataFrame) -> DataFrame:
    """Return each distinct lowercased query with its ``tokens``."""
    return (
        facts.select(F.lower("query").alias("query"))
        .distinct()
        .withColumn("tokens", keywords("query"))
    )


def build_search_postings(facts: DataFrame) -> DataFrame:
    """Return one row per distinct lowercased query and ``token``."""
    # Exploding the tokens column instead would make Spark push a keyword filter down to every fact row.
    return get_distinct_searches(facts).select(
        "query", F.explode(keywords("query")).alias("token")
    )


def count_document_frequencies(articles: DataFrame) -> DataFrame:
    """Count the indexed articles that contain each ``token``, as ``n_articles``."""
    tokens = articles.select(F.explode("tokens").alias("token"))
    return tokens.groupBy("token").agg(F.count("*").alias("n_articles"))


def build_article_postings(articles: DataFrame) -> DataFrame:
    """Return one row per indexed article and token, with the article's token count and the document frequency."""
    postings = lookup_join(
        _postings(articles, ["article_id"], "n_tokens"),
        count_document_frequencies(articles),
        "token",
    )
    return postings.select("article_id", "token", "n_tokens", "n_articles")


def _keyword_score_threshold(rule: MatchRule) -> float:
    return max(rule.min_score, rule.fallback_score)


def _postings(documents: DataFrame, columns: list[str], size_col: str) -> DataFrame:
    # Compute the size before exploding, so that the exploded rows don't each carry the whole array.
    with_size = documents.select(*columns, F.size("tokens").alias(size_col), "tokens")
    return with_size.select(*columns, size_col, F.explode("tokens").alias("token"))


def _week_no(day: Column) -> Column:
    return F.floor(F.unix_date(day) / 7)
