"""Keyed merge-on-read tables in which each batch adds a layer, so update cost is proportional to batch size.

A layer has one row per key, and rows from different layers are merged at read time. Each layer is a partition
named after its batch range, so writes are idempotent and a retried batch can still read the table's prior state.
The newest layers of similar size are periodically compacted into one, which supersedes them as soon as it is
written. Each row is therefore rewritten only a logarithmic number of times.

Tables that support lookups are sorted by a hash of the lookup column and written with small Parquet pages. A
lookup of a few values then reads about one page per value and layer, regardless of table size.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructType

from gapscout.operators.skew import aggregate_high_cardinality, skew_join
from gapscout.scratch import materialize
from gapscout.sinks.warehouse import TableSpec, Warehouse

_MAX_LAYERS = 8
_ROWS_PER_PAGE = 1_000
# Larger lookups skip predicate pushdown and rely on the join alone.
_MAX_PUSHDOWN_VALUES = 1_000
# Parquet pushdown reduces longer IN lists to a min/max range filter.
_VALUES_PER_IN_LIST = 10


@dataclass(frozen=True)
class LayeredSpec:
    """Definition of a layered table. ``merged`` maps each non-key column of ``schema`` to its SQL aggregate.

    ``sought_by`` is the lookup column, and ``dated_by`` is the date column used for weekly partitioning.
    For batches with few duplicate keys, ``dealt_by`` lists the key columns to repartition by before merging.
    This doesn't affect results. Rows with equal values in those columns share a file, which improves compression.
    """

    name: str
    schema: StructType
    merged: Mapping[str, str]
    sought_by: str | None = None
    dated_by: str | None = None
    is_upserted: bool = False
    dealt_by: tuple[str, ...] = ()

    @classmethod
    def upserted(
        cls, name: str, schema: StructType, keys: Sequence[str], **layout: str
    ) -> "LayeredSpec":
        """Build the spec of an upsert table: the latest row per key wins, and ``is_withdrawn`` marks a tombstone."""
        versioned_schema = (
            StructType([*schema])
            .add("is_withdrawn", BooleanType())
            .add("batch_id", LongType())
        )
        agg_exprs = {
            column: f"max_by({column}, batch_id)"
            for column in versioned_schema.names
            if column not in keys
        }
        return cls(name, versioned_schema, agg_exprs, is_upserted=True, **layout)

    @property
    def keys(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.merged]

    @cached_property
    def layers(self) -> TableSpec:
        schema = StructType([*self.schema]).add("sought_hash", LongType())
        schema = schema.add("batches", StringType()).add("week_no", IntegerType())
        options = (
            {"parquet.page.row.count.limit": _ROWS_PER_PAGE} if self.sought_by else {}
        )
        return TableSpec(
            f"{self.name}_layers", schema, ("batches", "week_no"), options=options
        )

    def merge_sql(self, source: str) -> str:
        columns = ", ".join(
            f"{self.merged.get(name, name)} AS {name}" for name in self.schema.names
        )
        return f"SELECT {columns} FROM {source} GROUP BY {', '.join(self.keys)}"

    def shown_sql(self, source: str, n_layers: int) -> str:
        query = (
            self.merge_sql(source)
            if n_layers > 1
            else f"SELECT {', '.join(self.schema.names)} FROM {source}"
        )
        if self.is_upserted:
            return f"SELECT * EXCEPT (is_withdrawn, batch_id) FROM ({query}) WHERE NOT is_withdrawn"
        return query


class LookupKeys:
    """Distinct values of a column, materialized for lookups in tables that use it as their ``sought_by`` column."""

    def __init__(self, rows: DataFrame, column: str):
        self._values = materialize(rows.select(column).distinct())
        self._hashes = [
            value
            for (value,) in self._values.select(F.xxhash64(column)).take(
                _MAX_PUSHDOWN_VALUES + 1
            )
        ]

    def __bool__(self) -> bool:
        return bool(self._hashes)

    def among(self, unmerged_df: DataFrame) -> DataFrame:
        if len(self._hashes) <= _MAX_PUSHDOWN_VALUES:
            unmerged_df = unmerged_df.filter(_build_hash_predicate(self._hashes))
        return skew_join(unmerged_df, self._values, self._values.columns, "left_semi")


class LayeredTable:
    """The stored layers of a :class:`LayeredSpec`, plus a view named after the spec that exposes the merged rows."""

    def __init__(self, warehouse: Warehouse, spec: LayeredSpec):
        self.spec = spec
        self._warehouse = warehouse
        self._layers = warehouse.table(spec.layers)
        self._define_view()

    def read(
        self,
        lookup_keys: LookupKeys | None = None,
        dates: Collection[date] | None = None,
        **filters,
    ) -> DataFrame:
        """Return the merged rows, optionally filtered as in :meth:`unmerged`."""
        layers = self._live_layers(filters.get("before"))
        unmerged_df = self.unmerged(lookup_keys, dates, layers=layers, **filters)
        return self._warehouse.spark.sql(
            self.spec.shown_sql("{rows}", len(layers)), rows=unmerged_df
        )

    def unmerged(
        self,
        lookup_keys: LookupKeys | None = None,
        dates: Collection[date] | None = None,
        *,
        since: date | None = None,
        before: int | None = None,
        layers: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the stored rows without merging, at most one per key and layer.

        Rows can be filtered by ``lookup_keys``, by specific ``dates`` or by the start date ``since``. If ``layers``
        is given, only those are read; otherwise ``before`` restricts the read to layers preceding that batch ID.
        """
        df = self._layers.read(self._live_layers(before) if layers is None else layers)
        if since is not None:
            df = df.filter(
                f"week_no >= {_epoch_week(since)} AND {self.spec.dated_by} >= DATE'{since}'"
            )
        if dates is not None:
            week_filter = _build_in_predicate(
                "week_no", map(str, set(map(_epoch_week, dates)))
            )
            df = df.filter(week_filter).filter(
                _build_in_predicate(
                    self.spec.dated_by, (f"DATE'{day}'" for day in dates)
                )
            )
        return (df if lookup_keys is None else lookup_keys.among(df)).select(
            *self.spec.schema.names
        )

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return its layer. Batch IDs must be increasing."""
        self._compact(self._live_layers(batch_id))
        self._write(rows, layer := f"{batch_id}to{batch_id}")
        return self._layers.read([layer]).select(*self.spec.schema.names)

    def upsert(
        self, rows: DataFrame, batch_id: int, is_withdrawn: Column | bool = False
    ) -> None:
        """Write a batch to an upsert table via :meth:`add`. ``rows`` must have at most one row per key."""
        self.add(
            rows.withColumns(
                {"is_withdrawn": F.lit(is_withdrawn), "batch_id": F.lit(batch_id)}
            ),
            batch_id,
        )

    def _compact(self, committed_layers: list[str]) -> None:
        if len(committed_layers) >= _MAX_LAYERS:
            row_counts = dict(
                self._layers.read(committed_layers).groupBy("batches").count().collect()
            )
            older = committed_layers[:-2]
            to_merge = committed_layers[-2:]
            while older and row_counts[older[-1]] <= 2 * sum(
                row_counts[layer] for layer in to_merge
            ):
                to_merge.insert(0, older.pop())
            if row_counts[to_merge[0]] <= 2 * sum(
                row_counts[layer] for layer in to_merge[1:]
            ):
                self._write(
                    self._layers.read(to_merge),
                    f"{_parse_batch_range(to_merge[0])[0]}to{_parse_batch_range(to_merge[-1])[1]}",
                )
        self._layers.drop_partitions(
            set(self._layers.partitions()) - set(self._live_layers())
        )

    def _write(self, rows: DataFrame, layer: str) -> None:
        spec = self.spec

        def merge_by_key(df: DataFrame) -> DataFrame:
            return df.sparkSession.sql(spec.merge_sql("{rows}"), rows=df)

        merged_df = (
            aggregate_high_cardinality(rows, spec.dealt_by, merge_by_key)
            if spec.dealt_by
            else merge_by_key(rows)
        )
        layer_df = merged_df.withColumns(
            {
                "sought_hash": (
                    F.xxhash64(spec.sought_by) if spec.sought_by else F.lit(None)
                ),
                "batches": F.lit(layer),
                "week_no": (
                    F.floor(F.unix_date(spec.dated_by) / 7).cast("int")
                    if spec.dated_by
                    else F.lit(0)
                ),
            }
        )
        sort_cols = ["batches", "week_no", "sought_hash", *spec.keys]
        sorted_df = (
            layer_df.orderBy(*sort_cols)
            if spec.sought_by
            else layer_df.sortWithinPartitions(*sort_cols)
        )
        self._layers.replace_partitions(sorted_df, [layer])
        self._define_view()

    def _define_view(self) -> None:
        layers = self._live_layers()
        source = f"{self._layers.name} WHERE {_build_in_predicate('batches', map(repr, layers))}"
        self._warehouse.replace_view(
            self.spec.name, self.spec.shown_sql(source, len(layers))
        )

    def _live_layers(self, before: int | None = None) -> list[str]:
        """Return the layers not superseded by a compacted layer, oldest first."""
        ranges = {
            layer: _parse_batch_range(layer) for layer in self._layers.partitions()
        }
        live_layers = []
        for layer in sorted(
            ranges, key=lambda name: (ranges[name][0], -ranges[name][1])
        ):
            if not live_layers or ranges[layer][1] > ranges[live_layers[-1]][1]:
                live_layers.append(layer)
        return [
            layer
            for layer in live_layers
            if before is None or ranges[layer][1] < before
        ]


def _parse_batch_range(layer: str) -> tuple[int, int]:
    first, last = layer.split("to")
    return int(first), int(last)


def _epoch_week(day: date) -> int:
    return (day - date(1970, 1, 1)).days // 7


def _build_in_predicate(column: str, literals: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(literals) or 'NULL'})"


def _build_hash_predicate(hashes: list[int]) -> str:
    if len(hashes) <= _VALUES_PER_IN_LIST:
        return _build_in_predicate("sought_hash", (f"{value}L" for value in hashes))
    mid = len(hashes) // 2
    return f"({_build_hash_predicate(hashes[:mid])} OR {_build_hash_predicate(hashes[mid:])})"
