"""Schemas and partitioning of the tables written by the batch jobs."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from gapscout import schemas
from gapscout.functions.times import utc_date, week_start
from gapscout.sinks.warehouse import TableSpec

FACTS = TableSpec("search_daily", schemas.SEARCH_FACTS, ("search_date",))

# One row per date and load, with a fingerprint of the landed responses and the number of facts written. The highest
# entry_no for a date describes its current state; a null fingerprint there marks a load that may not have completed.
LOAD_LOG = TableSpec(
    "load_log",
    StructType()
    .add("search_date", DateType())
    .add("ingested_at", TimestampType())
    .add("fingerprint", LongType())
    .add("n_rows", LongType())
    .add("entry_no", LongType()),
    ("run_date",),
    {"run_date": lambda: utc_date("ingested_at")},
)

GAPS = TableSpec(
    "coverage_gaps",
    schemas.GAP_ROWS,
    ("run_date",),
    {"run_date": lambda: utc_date("calculated_at")},
)

# Matches removed from the results by a repair, as originally stored, with the reason for removal.
DROPPED_MATCHES = replace(
    GAPS,
    name="dropped_matches",
    schema=StructType([*GAPS.schema]).add("reason", StringType()),
)

# Trends in each run that fell back to matching without the classifier.
FALLBACK_TRENDS = TableSpec(
    "fallback_trends",
    schemas.trend_key_schema().add("run_date", DateType()),
    ("run_date",),
)

MODEL_ANSWERS = TableSpec(
    "model_answers",
    schemas.MODEL_ANSWERS,
    ("answer_date",),
    {"answer_date": lambda: utc_date("answered_at")},
)

UNREADABLE_RESPONSES = TableSpec(
    "unreadable_responses",
    schemas.drop_fields(schemas.API_RESPONSES, "row_limit", "body"),
    ("search_date",),
)

MATCH_PERIODS = TableSpec(
    "match_periods",
    schemas.trend_key_schema()
    .add("article_id", StringType())
    .add("first_run_date", DateType())
    .add("last_run_date", DateType())
    .add("n_runs", IntegerType())
    .add("best_score", DoubleType())
    .add("is_current", BooleanType()),
    ("onset_week",),
    {"onset_week": lambda: week_start("trend_onset_date")},
)
