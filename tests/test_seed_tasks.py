"""Tests for how seeding distributes rows across write tasks, using a synthetic export."""

from collections import Counter

import pyarrow.parquet as pq

from gapscout import schemas
from gapscout.jobs.export_seed import seed_from_export
from gapscout.sinks.tables import FACTS
from tests.comparing import to_sorted_rows
from tests.rows import SETTINGS, day, create_df, make_lines


def test_large_date_partition_is_split_across_tasks_of_bounded_size(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("gapscout.sinks.warehouse._ROWS_PER_TASK", 1_000)
    totals_lines = make_lines(
        "query,clicks,impressions,ctr,position",
        *(f"storm {i},4,8,50%,1" for i in range(5_000)),
    )
    chart_lines = make_lines("date", *(str(day(offset)) for offset in (0, 1, 2, 2)))
    export_dfs = (
        create_df(spark, schemas.EXPORT_LINES, lines)
        for lines in (totals_lines, chart_lines)
    )
    seed_from_export(
        warehouse, *export_dfs, create_df(spark, schemas.BRAND_TERMS, []), SETTINGS
    )
    rows_per_date = to_sorted_rows(warehouse.read(FACTS).groupBy("search_date").count())
    assert rows_per_date == [(day(0), 5_000), (day(1), 5_000), (day(2), 10_000)]
    rows_per_task = Counter()
    for file in (tmp_path / "warehouse" / FACTS.name).rglob("*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) < 1_200
