"""Tests for the lateness profile, which measures how far behind the watermark rows arrive."""

from random import Random

from gapscout.operators.lateness import compute_lateness_profile
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows
from tests.rows import day

ARRIVALS_SCHEMA = "day date, load int, clicks long"


def test_lateness_profile_matches_row_by_row_reference(spark):
    session, rng = spark.newSession(), Random(3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    loads = [rng.randrange(60) for _ in range(500)]
    valid_rows = [
        (day(load - rng.choice([0, 0, 1, 4, 9])), load, rng.choice([None, 1, 5]))
        for load in loads
    ]
    null_time_rows = [(day(900), None, 2), (None, 3, 4), (None, None, None)]

    def compute_days_late(row_day, row_load) -> int:
        return max(
            [
                0,
                *(
                    (other_day - row_day).days
                    for other_day, load, _ in valid_rows
                    if load < row_load
                ),
            ]
        )

    def compute_totals(delay_range: range) -> tuple:
        click_counts = [
            clicks or 0
            for (*_, clicks), delay in zip(valid_rows, row_delays)
            if delay in delay_range
        ]
        return len(click_counts), sum(click_counts)

    row_delays = [compute_days_late(*row[:2]) for row in valid_rows]
    expected = [
        (
            delay,
            *compute_totals(range(delay, delay + 1)),
            *compute_totals(range(delay + 1, 99)),
        )
        for delay in set(row_delays)
    ]
    profile_df = compute_lateness_profile(
        create_literal_df(session, valid_rows + null_time_rows, ARRIVALS_SCHEMA),
        "day",
        "load",
        ["clicks"],
    )
    assert to_sorted_rows(profile_df) == [(None, 3, 6, None, None), *sorted(expected)]


def test_empty_input_returns_empty_profile(spark):
    assert (
        compute_lateness_profile(
            create_literal_df(spark, [], ARRIVALS_SCHEMA), "day", "load"
        ).collect()
        == []
    )
