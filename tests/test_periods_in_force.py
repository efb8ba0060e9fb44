"""Tests for validity periods built from a change log, against a row-by-row reference implementation."""

from itertools import groupby
from random import Random

import pytest

from gapscout.operators.as_of import build_validity_periods
from gapscout.operators.skew import ROWS_PER_TASK
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows

CHANGE_LOG_SCHEMA = "key string, at long, serial long, value string"


def reference_periods(entries: list[tuple]) -> list[tuple]:
    periods = []
    valid_entries = sorted(
        (entry for entry in entries if None not in entry[:2]),
        key=lambda entry: entry[:3],
    )
    for key, key_entries in groupby(valid_entries, lambda entry: entry[0]):
        latest_value_by_time = {time: value for _, time, _, value in key_entries}
        starts, values = zip(
            *(
                next(run)
                for _, run in groupby(
                    latest_value_by_time.items(), lambda item: item[1]
                )
            )
        )
        periods += [
            (key, *period)
            for period in zip(starts, [*starts[1:], None], values, [None, *values])
        ]
    return periods


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 25], ids=["whole", "sliced"])
def test_periods_match_reference_with_ties_nulls_duplicates_and_hot_key(
    spark, rows_per_task
):
    rng = Random(2)
    keys = ["hot"] * 12 + ["a", "b", None]
    times = [*range(80), None]
    entries = [
        (rng.choice(keys), rng.choice(times), serial, rng.choice(["x", "y", None]))
        for serial in range(200)
    ]
    change_log_df = create_literal_df(spark, entries + entries[:20], CHANGE_LOG_SCHEMA)
    periods_df = build_validity_periods(
        change_log_df, ["key"], ["at", "serial"], ["value"], rows_per_task
    )
    flattened_df = periods_df.selectExpr(
        "key",
        "valid_from",
        "valid_to",
        "held.value AS held",
        "previous.value AS previous",
    )
    assert to_sorted_rows(flattened_df) == reference_periods(entries)


def test_empty_change_log_returns_no_periods(spark):
    assert build_validity_periods(
        create_literal_df(spark, [], CHANGE_LOG_SCHEMA), ["key"], ["at"], ["value"]
    ).isEmpty()
