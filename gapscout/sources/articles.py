"""Filters that select the CMS articles eligible to count as coverage."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import extract_combined_keywords
from gapscout.functions.times import utc_midnight, parse_iso_instant
from gapscout.settings import Settings
from gapscout.tally import count_with_examples

log = logging.getLogger(__name__)

ARTICLE_COLUMNS = [
    "article_id",
    "headline",
    "dek",
    "url_slug",
    "publish_date",
    "primary_section",
    "author_bylines",
    "canonical_url",
]


def with_publish_date(cms_df: DataFrame) -> DataFrame:
    """Add ``publish_date``: ``display_date`` as a timestamp, or null if it cannot be parsed."""
    if dict(cms_df.dtypes)["display_date"] == "timestamp":
        return cms_df.withColumn("publish_date", F.col("display_date"))
    return cms_df.withColumn(
        "publish_date", parse_iso_instant(F.col("display_date").cast("string"))
    )


def eligible_articles(cms_df: DataFrame, settings: Settings) -> DataFrame:
    """Return published, recent, non-evergreen articles. Duplicate rows are preserved."""
    article_config = settings.articles
    # Apply the simple predicates first so they can be pushed down to the source.
    published_df = cms_df.filter(
        (F.col("published_status") == article_config.published_status)
        & F.col("primary_section").isNotNull()
        & ~F.col("primary_section").isin(*article_config.evergreen_sections)
        & F.col("headline").isNotNull()
    )
    # The explode blocks pushdown of the date filter, which would make Spark parse the date twice.
    dated_df = with_publish_date(published_df).withColumn(
        "publish_date", F.explode(F.array("publish_date"))
    )
    return dated_df.filter(_is_recent(settings)).select(*ARTICLE_COLUMNS)


def get_excluded_articles(cms_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows that :func:`eligible_articles` filters out, each with the first applicable ``reason``."""
    return with_exclusion_reason(cms_df, settings).filter(F.col("reason").isNotNull())


def with_exclusion_reason(
    cms_df: DataFrame, settings: Settings, any_age: bool = False
) -> DataFrame:
    """Return every row with its first applicable exclusion ``reason``, or null if the article is eligible."""
    return with_publish_date(cms_df).select(
        *ARTICLE_COLUMNS, _exclusion_reason(settings, any_age).alias("reason")
    )


def index_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate articles, adding the row count as ``copies`` and the headline and slug keywords as ``tokens``."""
    deduped_df = articles.groupBy(*articles.drop("dek").columns).agg(
        F.count("*").alias("copies")
    )
    return deduped_df.withColumn(
        "tokens", extract_combined_keywords("headline", "url_slug")
    ).drop("url_slug")


def report_unreadable_dates(cms_df: DataFrame) -> int:
    """Log the articles excluded from matching because their date cannot be parsed, and return their count."""
    invalid_df = (
        with_publish_date(cms_df)
        .filter(F.col("publish_date").isNull())
        .select("article_id", "display_date")
    )
    n_articles, examples = count_with_examples(invalid_df.distinct(), "article_id")
    if n_articles:
        log.warning(
            "%d articles have an unreadable date and are left out, such as %s",
            n_articles,
            dict(examples),
        )
    return n_articles


def _is_recent(settings: Settings) -> Column:
    return F.col("publish_date") >= utc_midnight(F.lit(settings.first_article_date))


def _exclusion_reason(settings: Settings, any_age: bool) -> Column:
    article_config = settings.articles
    return (
        F.when(
            ~F.col("published_status").eqNullSafe(article_config.published_status),
            "not_published",
        )
        .when(F.col("publish_date").isNull(), "unreadable_date")
        .when(~(F.lit(any_age) | _is_recent(settings)), "too_old")
        .when(F.col("primary_section").isNull(), "no_section")
        .when(
            F.col("primary_section").isin(*article_config.evergreen_sections),
            "evergreen",
        )
        .when(F.col("headline").isNull(), "no_headline")
    )
