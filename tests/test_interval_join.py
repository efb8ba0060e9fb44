"""Tests for the watermarked stream-stream join: state, late data, and the verdict lag table built on it."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from gapscout.schemas import CMS_ARTICLES, MODEL_ANSWERS
from gapscout.settings import IntervalJoinConfig
from gapscout.sources.inputs import stream_input
from gapscout.streaming.interval_join import EventTimeStream, WatermarkedJoin
from gapscout.streaming.verdict_lag import VERDICT_LAG, maintain_verdict_lag
from tests.comparing import to_sorted_rows
from tests.faults import stop_after_write
from tests.rows import SETTINGS, answer, article, moment, write_parquet

ROW_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("key", StringType())
    .add("at", TimestampType())
)
JOIN_CONFIG = IntervalJoinConfig(max_age_days=5, grace_days=2, n_salts=16)


@pytest.fixture
def land(spark, tmp_path):
    def write_and_stream(name: str, schema: StructType, rows: list[dict]):
        (folder := tmp_path / name).mkdir(exist_ok=True)
        if rows:
            write_parquet(
                folder / f"{len(list(folder.iterdir()))}.parquet", schema, rows
            )
        return stream_input(spark, str(folder), schema)

    return write_and_stream


@pytest.fixture
def run(warehouse, land):
    """Return a function that writes new rows, restarts the join, and checks all pairs so far against a nested loop join."""
    input_history, actual_pairs = ([], []), set()

    def collect_pairs(pairs_df, batch_id: int) -> None:
        actual_pairs.update(
            id_pairs := to_sorted_rows(
                pairs_df.selectExpr("opener.id AS one", "event.id AS other")
            )
        )
        assert (
            not id_pairs
            or pairs_df._jdf.sparkSession().conf().get("spark.sql.adaptive.enabled")
            == "true"
        )

    def write_and_run(*batches: list[tuple]) -> WatermarkedJoin:
        streams = []
        for name, rows, seen_rows in zip(("openers", "events"), batches, input_history):
            seen_rows += [row for row in rows if None not in row]
            streams.append(
                EventTimeStream(
                    land(
                        name,
                        ROW_SCHEMA,
                        [dict(zip(ROW_SCHEMA.names, row)) for row in rows],
                    ),
                    "at",
                )
            )
        join = WatermarkedJoin(warehouse, "pairs", *streams, "key", JOIN_CONFIG)
        join.run(collect_pairs)
        assert actual_pairs == {
            (opener_id, event_id)
            for opener_id, opener_key, opened_at in input_history[0]
            for event_id, event_key, event_at in input_history[1]
            if opener_key == event_key
            and timedelta(0)
            <= event_at - opened_at
            <= timedelta(days=JOIN_CONFIG.max_age_days)
        }
        return join

    return write_and_run


def test_salts_hot_key_evicts_state_and_joins_late_rows(spark, warehouse, run):
    def read_event_state() -> list:
        state_df = spark.read.load(
            f"{warehouse.location}/_streams/pairs/progress",
            "statestore",
            joinSide="right",
        )
        return state_df.select("value.event.id", "partition_id").collect()

    hot_key_rows = [(100 + i, "hot", moment(1, minutes=i)) for i in range(600)]
    boundary_rows = [
        (10, "hot", moment(5)),
        (11, "hot", moment(5, microseconds=1)),
        (12, "hot", moment(microseconds=-1)),
    ]
    null_rows = [(13, None, moment()), (14, "hot", None)]
    run(
        [(1, "hot", moment())] * 3 + null_rows,
        [*hot_key_rows, *boundary_rows, *null_rows, (15, "missed", moment(2))],
    )
    rows_per_partition = Counter(partition_id for _, partition_id in read_event_state())
    assert rows_per_partition.total() == 604 and max(rows_per_partition.values()) < 250

    join = run([(2, "new", moment(30))], [(20, "new", moment(30))])
    assert [event_id for event_id, _ in read_event_state()] == [
        20
    ] and join.late_rows.read().isEmpty()

    join = run(
        [(3, "missed", moment(1)), (4, "slow", moment(27))], [(30, "hot", moment(2))]
    )
    assert to_sorted_rows(
        join.late_rows.read().selectExpr("coalesce(opener.id, event.id)")
    ) == [(3,), (4,), (30,)]
    run([], [(40, "slow", moment(32)), (41, "new", moment(31))])


def test_joins_out_of_order_rows_across_dst_change_and_before_epoch(run):
    rng = Random(1)

    def make_random_rows(first_id: int, n_rows: int) -> list[tuple]:
        ids = range(first_id, first_id + n_rows)
        return [
            (row_id, rng.choice("abc"), moment(-105, hours=rng.randrange(600)))
            for row_id in ids
        ]

    run(
        [*make_random_rows(0, 20), (-1, "a", moment(-25_000))],
        [*make_random_rows(0, 300), (-1, "a", moment(-24_999))],
    )
    run(make_random_rows(1_000, 20), make_random_rows(1_000, 300))


def test_verdict_lags_after_restart_with_late_article(warehouse, land):
    def run_and_get_lags(articles=(), answers=()) -> list[tuple]:
        streams = land("articles", CMS_ARTICLES, articles), land(
            "answers", MODEL_ANSWERS, answers
        )
        return to_sorted_rows(
            maintain_verdict_lag(warehouse, *streams, SETTINGS)
            .read()
            .drop("publish_date")
        )

    answer_rows = [
        answer(1, "storm", "new", None, ok=False, answered_at=moment(hours=1)),
        answer(2, "storm", "new", "No.", answered_at=moment(hours=2)),
        answer(3, "flood", "new", " Yes", answered_at=moment(hours=3)),
        answer(4, "storm", "old", "no", answered_at=moment(-40, minutes=30)),
        answer(5, "storm", "old", "yes", answered_at=moment(-25)),
    ]
    with stop_after_write(VERDICT_LAG.layers), pytest.raises(StreamingQueryException):
        run_and_get_lags(
            [article("new", "Storm"), article("unasked", "Calm")], answer_rows
        )
    assert run_and_get_lags([article("old", "Storm", moment(-40))]) == [
        ("new", 1.0, 2.0, 3.0),
        ("old", 0.5, 0.5, None),
    ]
