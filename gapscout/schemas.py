"""Explicit schemas for the input tables, and key columns shared by operators. Schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

TREND_KEY = ["query", "trend_onset_date"]
MATCH_KEY = ["query", "trend_onset_date", "article_id"]
QUESTION_KEY = ["query", "article_id"]
FACT_KEY = ["search_date", "query", "page"]

SEARCH_FACTS = (
    StructType()
    .add("search_date", DateType(), nullable=False)
    .add("query", StringType(), nullable=False)
    .add("page", StringType(), nullable=False)
    .add("clicks", LongType())
    .add("impressions", LongType())
    .add("ctr", DoubleType())
    .add("avg_position", DoubleType())
    .add("ingested_at", TimestampType())
)

API_RESPONSES = (
    StructType()
    .add("response_id", LongType(), nullable=False)
    .add("site_url", StringType(), nullable=False)
    .add("search_date", DateType(), nullable=False)
    .add("pulled_at", TimestampType(), nullable=False)
    .add("start_row", LongType(), nullable=False)
    .add("row_limit", LongType(), nullable=False)
    .add("body", StringType())
)

CMS_ARTICLES = (
    StructType()
    .add("article_id", StringType(), nullable=False)
    .add("headline", StringType())
    .add("dek", StringType())
    .add("url_slug", StringType())
    .add("display_date", StringType())
    .add("primary_section", StringType())
    .add("author_bylines", StringType())
    .add("canonical_url", StringType())
    .add("published_status", StringType())
)

EXPORT_LINES = (
    StructType()
    .add("line_no", LongType(), nullable=False)
    .add("line", StringType(), nullable=False)
)

BRAND_TERMS = StructType().add("term", StringType(), nullable=False)

MODEL_ANSWERS = (
    StructType()
    .add("answer_id", LongType(), nullable=False)
    .add("query", StringType(), nullable=False)
    .add("article_id", StringType(), nullable=False)
    .add("answer", StringType())
    .add("ok", BooleanType(), nullable=False)
    .add("answered_at", TimestampType(), nullable=False)
)

GAP_ROWS = (
    StructType()
    .add("query", StringType(), nullable=False)
    .add("trend_onset_date", DateType(), nullable=False)
    .add("spike_ratio", DoubleType(), nullable=False)
    .add("peak_impressions", LongType(), nullable=False)
    .add("article_id", StringType())
    .add("headline", StringType())
    .add("primary_section", StringType())
    .add("author_bylines", StringType())
    .add("canonical_url", StringType())
    .add("publish_date", TimestampType())
    .add("gap_hours", DoubleType())
    .add("match_score", DoubleType(), nullable=False)
    .add("gap_status", StringType(), nullable=False)
    .add("calculated_at", TimestampType(), nullable=False)
)


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a new schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def trend_key_schema() -> StructType:
    """Return a new schema containing only the ``TREND_KEY`` fields."""
    return StructType([GAP_ROWS[name] for name in TREND_KEY])
