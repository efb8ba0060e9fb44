"""A fact table that is updated incrementally as API responses arrive.

A pull that looks complete can be invalidated by a later response, so all parsed responses are retained to allow
falling back to the previous valid pull. The audit table has one row per pull. Each batch audits only the pulls
it has responses for, and reads just the audit row of the other pulls on the same dates.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from gapscout.schemas import API_RESPONSES, SEARCH_FACTS, drop_fields
from gapscout.scratch import materialize
from gapscout.sinks import tables
from gapscout.sinks.layers import LayeredSpec, LayeredTable, LookupKeys
from gapscout.sinks.warehouse import Table, TableSpec, Warehouse
from gapscout.sources import api_responses
from gapscout.sources.api_responses import PULL_KEY
from gapscout.streaming.runner import run_stream

PULLED_FACTS = TableSpec(
    "pulled_facts",
    drop_fields(SEARCH_FACTS, "ingested_at").add(API_RESPONSES["pulled_at"]),
    ("search_date",),
)
PULL_AUDIT = LayeredSpec.upserted(
    "pull_audit",
    StructType([API_RESPONSES[name] for name in PULL_KEY])
    .add("n_responses", LongType())
    .add("n_unreadable", LongType())
    .add("n_rows", LongType())
    .add("status", StringType()),
    PULL_KEY,
    dated_by="search_date",
)
PARSED_RESPONSES = LayeredSpec(
    "parsed_responses",
    drop_fields(API_RESPONSES, "body")
    .add("readable", BooleanType())
    .add("n_rows", IntegerType())
    .add(
        "rows",
        ArrayType(drop_fields(SEARCH_FACTS, "search_date", "ingested_at").toNullable()),
    ),
    {"rows": "any_value(rows)"},
    sought_by="pulled_at",
    dated_by="search_date",
)


def maintain_pulled_facts(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> Table:
    """Maintain, for each date, the rows of the latest pull that is currently readable and complete."""
    facts = warehouse.table(PULLED_FACTS)
    unreadable = warehouse.table(tables.UNREADABLE_RESPONSES)
    parsed = LayeredTable(warehouse, PARSED_RESPONSES)
    audit = LayeredTable(warehouse, PULL_AUDIT)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(api_responses.parse_responses(batch_df))
        dates = facts.partitions_of(incoming_df)
        pull_times = LookupKeys(incoming_df, "pulled_at")
        existing_df = parsed.unmerged(pull_times, dates, before=batch_id)
        added_df = parsed.add(
            incoming_df.join(existing_df, "response_id", "left_anti"), batch_id
        )
        if unreadable_dates := unreadable.partitions_of(
            api_responses.unreadable_responses(added_df)
        ):
            unreadable.replace_partitions(
                api_responses.unreadable_responses(
                    parsed.unmerged(dates=unreadable_dates)
                )
            )

        audit.upsert(
            api_responses.audit_pulls(parsed.unmerged(pull_times, dates)), batch_id
        )
        current_pulls = api_responses.get_latest_valid_pulls(audit.read(dates=dates))
        previous_pulls = api_responses.get_latest_valid_pulls(
            audit.read(dates=dates, before=batch_id)
        )
        if changed_dates := _find_changed_dates(current_pulls, previous_pulls):
            responses_df = parsed.unmerged(
                LookupKeys(current_pulls, "pulled_at"), changed_dates
            )
            facts.replace_partitions(
                api_responses.get_rows_for_pulls(responses_df, current_pulls),
                changed_dates,
            )

    run_stream(responses, warehouse, PULLED_FACTS.name, apply_batch, every)
    return facts


def _find_changed_dates(
    current_pulls: DataFrame, previous_pulls: DataFrame
) -> list[date]:
    diff_df = (
        current_pulls.union(previous_pulls)
        .groupBy(*current_pulls.columns)
        .count()
        .filter(F.col("count") == 1)
    )
    return sorted({pull.search_date for pull in diff_df.collect()})
