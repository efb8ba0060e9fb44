"""Fault injection for testing recovery from mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from gapscout.sinks.warehouse import Table, TableSpec


class InjectedFailure(Exception):
    pass


@contextmanager
def stop_after_write(spec: TableSpec, n_writes: int = 1) -> Iterator[None]:
    """Raise :class:`InjectedFailure` immediately after the table has been written ``n_writes`` times."""
    replace_partitions = Table.replace_partitions
    write_counter = count(1)

    def write_then_fail(table: Table, *args) -> None:
        replace_partitions(table, *args)
        if table.spec is spec and next(write_counter) >= n_writes:
            raise InjectedFailure

    with patch.object(Table, "replace_partitions", write_then_fail):
        yield
