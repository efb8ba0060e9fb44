"""Check that every query expressible in SQL matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest

from gapscout.plans.catalog import discover_queries
from gapscout.plans.snapshot import load_settings_from_env
from gapscout.plans.statements import load_statement, find_statement_files
from tests.comparing import assert_same_table, to_sorted_rows, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_folder):
    """Run the selected comparisons concurrently, since a single small query can't saturate the cores."""
    folders = {"sample": data_root / "sf0.01", "odd": odd_folder}

    def compare(name: str, tables: str) -> None:
        assert_same_table(
            QUERIES[name](spark, str(folders[tables])),
            run_sql(folders[tables], load_statement(name)),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_catchup_backfills_results_of_each_missed_run(spark, data_root):
    folder = data_root / "sf0.01"
    current_settings = load_settings_from_env()
    stored_run_dates = set(
        to_sorted_rows(run_sql(folder, load_statement("dated_results")), "run_date")
    )
    past_runs = (
        replace(
            current_settings,
            run_time=current_settings.run_time - timedelta(days=days_ago),
        )
        for days_ago in range(1, 15)
    )
    missed_results = [
        run_sql(folder, load_statement("gap_rows_as_known", run))
        for run in past_runs
        if (run.run_date,) not in stored_run_dates
    ]
    assert sum(map(len, missed_results))
    assert_same_table(
        QUERIES["missed_run_catchup"](spark, str(folder)),
        pa.concat_tables(missed_results),
    )
