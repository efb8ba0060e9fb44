"""Tests for level shift detection against a brute-force search over all segmentations."""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from statistics import median_low

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscout import ShiftRule, schemas
from gapscout.operators.level_shifts import (
    find_change_points,
    detect_level_shifts,
    register_series_cuts,
)
from gapscout.plans.detection.queries import query_level_shifts
from gapscout.plans.statements import load_statement
from tests.comparing import to_sorted_rows, run_sql
from tests.rows import SETTINGS, day, create_df, make_daily_facts


def brute_force_change_points(values: list[int], rule: ShiftRule) -> list[tuple]:
    def iter_segmentations(start: int) -> Iterator[tuple]:
        yield (start, len(values))
        for change_point in range(
            start + rule.min_dates, len(values) - rule.min_dates + 1
        ):
            yield from ((start, *rest) for rest in iter_segmentations(change_point))

    @cache
    def segment_cost(start: int, stop: int) -> int:
        level = median_low(values[start:stop])
        return penalty + sum(abs(value - level) for value in values[start:stop])

    penalty = max(rule.penalty_factor * median_low(values), rule.min_penalty)
    if segment_cost(0, len(values)) <= 2 * penalty:
        return []
    boundaries = min(
        iter_segmentations(0),
        key=lambda bounds: (
            sum(map(segment_cost, bounds, bounds[1:])),
            len(bounds),
            bounds,
        ),
    )
    levels = [median_low(values[start:stop]) for start, stop in pairwise(boundaries)]
    return [
        (start, stop - start, *level_pair)
        for (start, stop), level_pair in zip(pairwise(boundaries[1:]), pairwise(levels))
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.data(),
    st.integers(1, 11),
    st.builds(ShiftRule, st.integers(1, 4), st.integers(0, 2), st.integers(0, 3)),
)
def test_change_points_and_tie_breaking_match_brute_force(data, length, rule):
    row_strategy = st.lists(
        st.sampled_from([-2, 0, 0, 1, 2, 5, 9]), min_size=length, max_size=length
    )
    rows = data.draw(st.lists(row_strategy, min_size=1, max_size=4))
    expected = [
        (i, *shift)
        for i, values in enumerate(rows)
        for shift in brute_force_change_points(values, rule)
    ]
    assert (
        sorted(map(tuple, find_change_points(np.array(rows), rule).T.tolist()))
        == expected
    )


def test_sums_beyond_64_bits_stay_exact():
    values = [1] * 4 + [2**62] * 3 + [2**62 + 1] * 3
    rule = ShiftRule(3, 0, 1)
    assert [
        tuple(shift[1:]) for shift in find_change_points(np.array([values]), rule).T
    ] == brute_force_change_points(values, rule)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_level_shifts_match_brute_force_for_every_query(
    spark, data_root, odd_folder, tables
):
    data_dir = odd_folder if tables == "odd" else data_root / "sf0.001"
    daily_rows = to_sorted_rows(
        run_sql(data_dir, load_statement("dense_series")),
        "query",
        "search_date",
        "impressions",
    )
    dates = sorted({search_date for _, search_date, _ in daily_rows})
    series_by_query = defaultdict(list)
    for query, _, impressions in daily_rows:
        series_by_query[query].append(impressions)
    expected = [
        (query, dates[index], *rest)
        for query, series in series_by_query.items()
        for index, *rest in brute_force_change_points(series, ShiftRule())
    ]
    assert (
        expected
        and to_sorted_rows(query_level_shifts(spark, str(data_dir))) == expected
    )


def test_detects_step_changes_and_ignores_spikes(spark):
    def collect_shifts(rows: list[dict]) -> list[tuple]:
        return to_sorted_rows(
            detect_level_shifts(create_df(spark, schemas.SEARCH_FACTS, rows), SETTINGS)
        )

    rows = make_daily_facts("step", [10] * 14 + [30] * 16) + make_daily_facts(
        "spike", [10] * 14 + [900] * 5 + [10] * 11
    )
    assert collect_shifts(rows + make_daily_facts("Gone", [40] * 15)) == [
        ("gone", day(1), 15, 40, 0),
        ("step", day(0), 16, 10, 30),
    ]
    assert (
        collect_shifts(make_daily_facts("short", [10] * 14 + [900] * 13))
        == collect_shifts([])
        == []
    )


def test_series_cuts_udtf_segments_arbitrary_series_in_sql(spark):
    register_series_cuts(spark, ShiftRule(min_dates=2, min_penalty=1))
    series_table = "VALUES ('a', array(NULL, 0, 0, 7, 7)), ('b', array(1, 1, 1, 1)), ('c', NULL) AS series (name, days)"
    change_points_df = spark.sql(
        f"SELECT name, cuts.* FROM {series_table}, LATERAL series_cuts(days) AS cuts"
    )
    assert change_points_df.collect() == [("a", 3, 2, 0, 7)]
