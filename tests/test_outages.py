"""Tests for per-site pull outage alerts: timers firing without input, late pulls and restarts."""

import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from gapscout.schemas import API_RESPONSES
from gapscout.sources.inputs import stream_input
from gapscout.streaming.outages import PULL_ALERTS, maintain_pull_outages
from tests.comparing import to_sorted_rows
from tests.faults import stop_after_write
from tests.rows import SETTINGS, moment, make_response, write_parquet


@pytest.fixture
def alerts_at(spark, warehouse, tmp_path):
    """Return a helper that writes pulls per site, restarts the stream and lists its alerts. All times are in hours."""

    def to_hour_offset(timestamp: datetime | None) -> float | None:
        return timestamp and (timestamp.replace(tzinfo=UTC) - moment()) / timedelta(
            hours=1
        )

    def run_stream(run_hour: float, **pull_hours_by_site: list[float]) -> list[tuple]:
        pulls = [
            (site, moment(hours=hour))
            for site, hours in pull_hours_by_site.items()
            for hour in hours
        ]
        if rows := [
            make_response(1, None, site_url=site, pulled_at=pulled_at)
            for site, pulled_at in pulls
        ]:
            write_parquet(
                tmp_path / "landing" / f"{run_hour}.parquet", API_RESPONSES, rows * 2
            )
        stream_df = stream_input(spark, str(tmp_path / "landing"), API_RESPONSES)
        settings = replace(SETTINGS, run_time=moment(hours=run_hour))
        alerts = to_sorted_rows(
            maintain_pull_outages(
                warehouse, stream_df, settings, state_partitions=2
            ).read()
        )
        assert all(
            due_at - last_pull == timedelta(hours=24)
            for _, last_pull, due_at, _, _ in alerts
        )
        return [
            (site, to_hour_offset(last_pull), to_hour_offset(resumed_at), outage_hours)
            for site, last_pull, _, resumed_at, outage_hours in alerts
        ]

    return run_stream


def test_timer_raises_alert_without_input_and_next_pull_closes_it(alerts_at):
    assert alerts_at(48, a=[0, 24], b=[40]) == []
    with stop_after_write(PULL_ALERTS.layers, n_writes=2), pytest.raises(
        StreamingQueryException
    ):
        alerts_at(49)
    assert alerts_at(49) == [("a", 24, None, 25)]
    assert alerts_at(70, a=[60]) == [("a", 24, 60, 36), ("b", 40, None, 30)]


def test_late_pulls_shorten_split_and_retract_alerts(alerts_at):
    initial_alerts = alerts_at(
        200, short=[0, 100, 190], split=[100, 190], gone=[150, 190], open=[170]
    )
    assert [row[:2] for row in initial_alerts] == [
        ("gone", 150),
        ("open", 170),
        ("short", 0),
        ("short", 100),
        ("split", 100),
    ]
    assert alerts_at(201, short=[10, 80, 300], split=[150], gone=[170], open=[180]) == [
        ("short", 10, 80, 70),
        ("short", 100, 190, 90),
        ("short", 190, 300, 110),
        ("split", 100, 150, 50),
        ("split", 150, 190, 40),
    ]


def test_running_stream_raises_alert_while_source_is_idle(
    spark, warehouse, tmp_path, monkeypatch
):
    def stop_after_first_alert(query: StreamingQuery) -> None:
        commits_dir = (
            tmp_path / f"warehouse/_streams/{PULL_ALERTS.name}/progress/commits"
        )
        deadline = time.monotonic() + 60
        while query.isActive and time.monotonic() < deadline:
            layer_dirs = tmp_path.glob(f"warehouse/{PULL_ALERTS.layers.name}/batches=*")
            if any(
                (commits_dir / layer_dir.name.rpartition("to")[2]).exists()
                for layer_dir in layer_dirs
            ):
                break
            time.sleep(0.05)
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", stop_after_first_alert)
    nearly_overdue_pull_time = datetime.now(UTC) - timedelta(hours=24, seconds=-3)
    write_parquet(
        tmp_path / "landing" / "a.parquet",
        API_RESPONSES,
        [make_response(1, None, pulled_at=nearly_overdue_pull_time)],
    )
    stream_df = stream_input(spark, str(tmp_path / "landing"), API_RESPONSES)
    outages = maintain_pull_outages(
        warehouse, stream_df, SETTINGS, every="2 seconds", state_partitions=2
    )
    assert to_sorted_rows(outages.read(), "last_pulled_at") == [
        (nearly_overdue_pull_time.replace(tzinfo=None),)
    ]
