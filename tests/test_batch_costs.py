"""Tests that I/O for a small micro-batch stays low regardless of how much data the stream has stored."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gapscout import schemas
from gapscout.sinks.layers import LayeredSpec, LayeredTable, LookupKeys
from gapscout.sinks.warehouse import Table
from gapscout.sources.inputs import stream_input
from gapscout.streaming import coverage, facts, responses
from tests.metrics import count_shuffled_rows, count_output_rows
from tests.rows import (
    ONSET,
    SETTINGS,
    article,
    body,
    make_fact,
    create_df,
    moment,
    make_response,
    result,
)

N_STORED, N_CHANGED = 100_000, 5
# Map each id to a unique synthetic word.
WORD_SQL = "concat('w', translate(string(id), '0123456789', 'abcdefghij'))"


def maintain_coverage(warehouse, stream):
    trends_df = warehouse.spark.range(N_STORED).selectExpr(
        f"{WORD_SQL} AS query", f"DATE'{ONSET}' AS trend_onset_date"
    )
    coverage.maintain_article_coverage(warehouse, stream, trends_df, SETTINGS)


STREAMS = {
    "trend alerts": (
        lambda warehouse, stream: facts.maintain_trend_alerts(
            warehouse, stream, SETTINGS
        ),
        (schemas.SEARCH_FACTS, make_fact(ONSET, "", 1)),
        {"query": WORD_SQL},
    ),
    "article coverage": (
        maintain_coverage,
        (schemas.CMS_ARTICLES, article("", "")),
        {"article_id": "string(serial)", "headline": WORD_SQL},
    ),
    "current gaps": (
        coverage.maintain_current_gaps,
        (schemas.GAP_ROWS, result("", moment(5), "a")),
        {"query": WORD_SQL, "article_id": "string(serial)"},
    ),
    "pulled facts": (
        responses.maintain_pulled_facts,
        (schemas.API_RESPONSES, make_response(0, body("storm"))),
        {
            "response_id": "serial",
            "site_url": "string(serial)",
            "pulled_at": "timestamp_seconds(id % 1000)",
        },
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_small_batch_reads_one_parquet_page_per_key_and_rewrites_no_files(
    spark, warehouse, tmp_path, monkeypatch, name
):
    run_stream, (schema, template), column_exprs = STREAMS[name]
    original_unmerged = LayeredTable.unmerged
    scan_counts = []

    def ingest_batch(n_rows: int, first_serial: int) -> set[Path]:
        ids_df = spark.range(n_rows).withColumn("serial", F.col("id") + first_serial)
        batch_df = ids_df.crossJoin(create_df(spark, schema, [template]))
        batch_df = batch_df.withColumns(
            {column: F.expr(expr) for column, expr in column_exprs.items()}
        ).select(*schema.names)
        batch_df.write.mode("append").parquet(str(tmp_path / "landing"))
        run_stream(warehouse, stream_input(spark, str(tmp_path / "landing"), schema))
        return set(tmp_path.glob("warehouse/*_layers/**/*.parquet"))

    def spy_unmerged(*args, **kwargs):
        df = original_unmerged(*args, **kwargs)
        df.collect()
        scan_counts.append(count_output_rows(df, "Scan parquet"))
        return df

    files_before = ingest_batch(N_STORED, 0)
    monkeypatch.setattr(LayeredTable, "unmerged", spy_unmerged)
    files_after = ingest_batch(N_CHANGED, N_STORED)
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_before) >= N_STORED
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 2 * N_CHANGED
    )
    assert 0 < max(scan_counts) <= 1_100 * N_CHANGED


def test_lookup_of_500_keys_avoids_full_scan(spark, warehouse):
    def make_keys_df(*range_args: int):
        return spark.range(*range_args).select(
            F.col("id").cast("string").alias("query")
        )

    table = LayeredTable(
        warehouse,
        LayeredSpec("searches", make_keys_df(0).schema, {}, sought_by="query"),
    )
    table.add(make_keys_df(4_000_000), 0)
    matched_df = table.unmerged(LookupKeys(make_keys_df(500), "query"))
    assert (
        len(matched_df.collect()) == 500
        and count_output_rows(matched_df, "Scan parquet") <= 550_000
    )
    assert (
        table.read(LookupKeys(make_keys_df(3_998_000, 4_001_000), "query")).count()
        == 2_000
    )


@pytest.mark.parametrize("n_restatements", [1, 400_000], ids=["calm", "hot key"])
def test_large_fact_batch_is_shuffled_once_across_write_and_read(
    spark, warehouse, monkeypatch, n_restatements
):
    n_keys = 300_000
    original_replace_partitions = Table.replace_partitions
    shuffle_counts = []

    def spy_replace_partitions(table, df, *partitions):
        df.toArrow()
        shuffle_counts.append(count_shuffled_rows(df))
        original_replace_partitions(table, df, *partitions)

    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    batch_df = spark.range(n_keys + n_restatements).crossJoin(
        create_df(spark, schemas.SEARCH_FACTS, [make_fact(ONSET, "", 1)])
    )
    batch_df = batch_df.withColumns(
        {
            "query": F.least("id", F.lit(n_keys - 1)).cast("string"),
            "impressions": F.col("id"),
        }
    )
    table = LayeredTable(warehouse, facts.LATEST_FACTS)
    table.add(batch_df.drop("id"), 0)
    latest_df = table.read()
    assert sorted(latest_df.toArrow()["impressions"].to_pylist()) == [
        *range(n_keys - 1),
        n_keys + n_restatements - 1,
    ]
    assert (
        n_keys <= sum(shuffle_counts) + count_shuffled_rows(latest_df) < 1.01 * n_keys
    )
