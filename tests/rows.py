"""Factories for small input tables. All search queries, headlines and answers in the tests are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapscout.plans.snapshot import parse_snapshot_settings

SETTINGS_FILE = Path(__file__).with_name("sample_settings.toml")
SETTINGS = parse_snapshot_settings(SETTINGS_FILE.read_text())
ONSET = date(2025, 6, 10)
# A two-week baseline followed by a two-day spike, which starts on ONSET with the default first_offset.
TRENDING_IMPRESSIONS = [20] * 14 + [100, 100]


def day(offset: int) -> date:
    return ONSET + timedelta(days=offset)


def moment(offset: int = 0, **delta: float) -> datetime:
    return datetime(2025, 6, 10, tzinfo=UTC) + timedelta(days=offset, **delta)


def make_fact(search_date: date, query: str, impressions: int | None, **other) -> dict:
    defaults = {
        "page": "https://news.example/",
        "clicks": 0,
        "ctr": 0.0,
        "avg_position": 1.0,
        "ingested_at": None,
    }
    return {
        "search_date": search_date,
        "query": query,
        "impressions": impressions,
        **defaults,
        **other,
    }


def make_daily_facts(
    query: str, impressions: list[int | None], first_offset: int = -14, **other
) -> list[dict]:
    """Build one fact row per day, skipping days whose impressions are None."""
    daily_impressions = enumerate(impressions, first_offset)
    return [
        make_fact(day(offset), query, value, **other)
        for offset, value in daily_impressions
        if value is not None
    ]


def article(
    article_id: str,
    headline: str | None,
    published: datetime | str | None = moment(),
    **other,
) -> dict:
    return {
        "article_id": article_id,
        "headline": headline,
        "display_date": (
            published.isoformat() if isinstance(published, datetime) else published
        ),
        "primary_section": "News",
        "author_bylines": "Staff",
        "canonical_url": f"https://news.example/{article_id}",
        "published_status": "PUBLISHED",
        **other,
    }


def answer(
    answer_id: int, query: str, article_id: str, text: str | None, **other
) -> dict:
    pair_key = {"query": query, "article_id": article_id}
    return {
        "answer_id": answer_id,
        **pair_key,
        "answer": text,
        "ok": True,
        "answered_at": moment(1),
        **other,
    }


def body(*queries: str, impressions: int = 10) -> str:
    return json.dumps(
        {
            "rows": [
                {"keys": [query, "/"], "impressions": impressions} for query in queries
            ]
        }
    )


def make_response(response_id: int, content: str | None, **other) -> dict:
    pull_key = {
        "site_url": "https://news.example/",
        "search_date": date(2025, 6, 28),
        "pulled_at": moment(21),
    }
    return {
        "response_id": response_id,
        **pull_key,
        "start_row": 0,
        "row_limit": 2,
        "body": content,
        **other,
    }


def result(
    query: str, calculated_at: datetime, article_id: str | None = None, **other
) -> dict:
    trend_fields = {
        "query": query,
        "trend_onset_date": ONSET,
        "spike_ratio": 5.0,
        "peak_impressions": 100,
    }
    match_fields = {
        "publish_date": moment(hours=1),
        "gap_hours": 1.0,
        "match_score": 0.5,
        "gap_status": "within_24h",
    }
    coverage_fields = (
        match_fields
        if article_id
        else {"match_score": 0.0, "gap_status": "no_coverage"}
    )
    return {
        **trend_fields,
        "article_id": article_id,
        **coverage_fields,
        "calculated_at": calculated_at,
        **other,
    }


def make_lines(*lines: str) -> list[dict]:
    return [{"line_no": 10 + 2 * i, "line": line} for i, line in enumerate(lines)]


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema.toNullable())


def write_parquet(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))
