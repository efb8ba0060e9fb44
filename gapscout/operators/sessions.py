"""Sessionization: group each key's events into sessions separated by a maximum inactivity gap.

A plain session window sorts all events of a key in one task. Here events are first bucketed into time slots as wide
as the gap. Events in the same slot always share a session, so only the slot's min and max timestamps are needed, and
these are aggregated map-side. The window then merges two timestamps per slot, however many events a key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.operators.skew import skew_join


def find_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, max_pause: timedelta
) -> DataFrame:
    """Return one row per key and session, with its first and last timestamps as ``session_start`` and ``session_end``.

    A gap of exactly ``max_pause`` doesn't end a session, and a single event counts as a session. Events with a null
    key or timestamp are dropped.
    """
    valid_events = events.dropna(subset=[*keys, time_col])
    slots = valid_events.groupBy(*keys, _slot(time_col, max_pause)).agg(
        F.array(F.min(time_col), F.max(time_col)).alias("ends")
    )
    endpoints = slots.select(*keys, F.explode("ends").alias("end"))
    sessions = endpoints.groupBy(
        *keys, F.session_window("end", f"{_to_microseconds(max_pause)} microseconds")
    )
    return sessions.agg(
        F.min("end").alias("session_start"), F.max("end").alias("session_end")
    ).drop("session_window")


def with_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, max_pause: timedelta
) -> DataFrame:
    """Join each event to its session's start and end from :func:`find_sessions`. The events are scanned twice."""
    slots = F.sequence(
        _slot("session_start", max_pause), _slot("session_end", max_pause)
    )
    session_slots = find_sessions(events, keys, time_col, max_pause).withColumn(
        "_slot", F.explode(slots)
    )
    return skew_join(
        events.withColumn("_slot", _slot(time_col, max_pause)),
        session_slots,
        [*keys, "_slot"],
    ).drop("_slot")


def _to_microseconds(max_pause: timedelta) -> int:
    if max_pause <= timedelta(0):
        raise ValueError("max_pause must be positive")
    return max_pause // timedelta(microseconds=1)


def _slot(time_col: str, max_pause: timedelta) -> Column:
    micros = F.unix_micros(time_col)
    slot_width = F.lit(_to_microseconds(max_pause))
    return F.call_function("div", micros - F.pmod(micros, slot_width), slot_width)
