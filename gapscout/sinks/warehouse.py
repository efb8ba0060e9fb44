"""Partitioned tables in a Spark catalog, written by partition overwrite.

Overwriting makes every job idempotent. Spark stages the new files and swaps them in on commit,
so a write that fails during computation leaves the existing data intact. Assumes a single writer
per table.
"""

import hashlib
import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gapscout.scratch import resolve_hadoop_path, path_exists
from gapscout.sources.literals import create_literal_df, create_empty_placeholder
from gapscout.tally import ObservedMetrics

PartitionValue = date | int | str

_ROWS_PER_TASK = 1_000_000
_FILE_FORMATS = ("parquet", "orc", "json", "avro")
_FORMAT_OPTIONS = {"json": {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}}


@dataclass(frozen=True)
class TableSpec:
    """The schema and partitioning of a table.

    ``derived_dates`` computes the partition columns that aren't in ``schema``; reads can filter on
    them but don't return them. In the table methods, "partitions" refers to the values of the first
    partition column, a date or a batch number. ``options`` are passed to the storage format's writer.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...]
    derived_dates: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    options: Mapping[str, object] = field(default_factory=dict)

    @property
    def stored_fields(self) -> list[StructField]:
        """All fields in Spark's storage order, with partition columns last."""
        fields = {column.name: column for column in self.schema}
        fields |= {name: StructField(name, DateType()) for name in self.derived_dates}
        partition_fields = [fields.pop(name) for name in self.partition_by]
        return [*fields.values(), *partition_fields]


class Warehouse:
    """A database whose tables are stored in directories under ``location``.

    The files are the source of truth: a session without a persistent metastore re-registers tables from
    their directories, and a table already in the catalog is used at its existing location. If ``database``
    is omitted, a name is derived from the location. New tables are created in ``catalog`` using
    ``storage_format``; re-registered tables keep the format of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        catalog: str = "spark_catalog",
        storage_format: str = "parquet",
    ):
        if storage_format.lower() in ("csv", "text"):
            raise ValueError(
                f"{storage_format} can't keep types, nulls and empty texts apart"
            )
        self.spark = spark
        self.catalog = catalog
        self.storage_format = storage_format.lower()
        # Qualify the path, since the catalog would resolve a relative one against its own directory.
        fs, path = resolve_hadoop_path(spark, location)
        self.location = fs.makeQualified(path).toString()
        self.database = (
            database
            or f"gapscout_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def qualified(self, *name_parts: str) -> str:
        return ".".join(
            f"`{part}`" for part in (self.catalog, self.database, *name_parts)
        )

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.qualified()} LOCATION {_quote_sql_string(self.location)}"
        )

    def has(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(self.qualified(spec.name)) or path_exists(
            self.spark, self._folder(spec)
        )

    def holds(self, spec: TableSpec, df: DataFrame) -> bool:
        """Return whether ``df`` reads any file of the given table in this warehouse."""
        return self.has(spec) and not set(
            self.table(spec).read().inputFiles()
        ).isdisjoint(df.inputFiles())

    def table(self, spec: TableSpec) -> "Table":
        """Return the table, creating it if it doesn't exist."""
        table = Table(self.spark, self.qualified(spec.name), spec)
        if not self.spark.catalog.tableExists(table.name):
            self._register(spec)
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table without creating it. If it is missing, warn and return an empty DataFrame."""
        if self.has(spec):
            return self.table(spec).read()
        return create_empty_placeholder(
            self.spark, self.qualified(spec.name), spec.schema
        )

    def replace_view(self, name: str, query: str) -> "View":
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return View(self.spark, self.qualified(name))

    def view(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.name}"

    def _register(self, spec: TableSpec) -> None:
        fs, table_path = resolve_hadoop_path(self.spark, self._folder(spec))
        dir_existed = fs.exists(table_path)
        fs.mkdirs(table_path)
        storage_format = (
            dir_existed
            and _detect_file_format(fs.listFiles(table_path, True))
            or self.storage_format
        )
        options = {**_FORMAT_OPTIONS.get(storage_format, {}), **spec.options}
        options_sql = ", ".join(
            f"{_quote_sql_string(name)} {_quote_sql_string(str(value))}"
            for name, value in options.items()
        )
        self.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} "
            f"({StructType(spec.stored_fields).toDDL()}) USING `{storage_format}` {options_sql and f'OPTIONS ({options_sql})'} "
            f"PARTITIONED BY ({', '.join(spec.partition_by)}) LOCATION {_quote_sql_string(self._folder(spec))}"
        )
        if dir_existed:
            self.spark.catalog.recoverPartitions(self.qualified(spec.name))


@dataclass(frozen=True)
class View:
    """A view registered in the catalog as ``name``."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


@dataclass(frozen=True)
class Table:
    """A table registered in the catalog as ``name``. Writes resolve columns by name."""

    spark: SparkSession
    name: str
    spec: TableSpec

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to ``partitions``."""
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(F.col(self._partition).isin(*partitions))
        return df.select(*self.spec.schema.names)

    def partitions(self) -> list[str]:
        """Return the partition values registered in the catalog, as strings."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            {
                name.split("/")[0].removeprefix(f"{self._partition}=")
                for (name,) in partition_rows
            }
        )

    def partition_of_row(self) -> Column:
        """Return the expression for a row's partition value."""
        derive = self.spec.derived_dates.get(self._partition)
        return derive() if derive else F.col(self._partition)

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values of ``df``. The result is bounded by the number of dates."""
        return sorted(
            value
            for (value,) in df.select(self.partition_of_row()).distinct().collect()
        )

    def append(self, df: DataFrame) -> None:
        self._stored_form(df).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite each partition present in ``df``, and drop any of ``partitions`` that received no rows."""
        output_df = self._stored_form(df)
        if len(partitions) != 1:
            # Rebalance to write few files per partition while still splitting partitions too large for one task.
            output_df = output_df.hint("rebalance", self._partition)
        if not partitions:
            self._overwrite(output_df, "dynamic")
            return
        self.drop_partitions(
            set(map(str, partitions)) - self._write_partitions(output_df)
        )

    def replace_all(
        self, df: DataFrame, row_counts: Mapping[PartitionValue, int] | None = None
    ) -> None:
        """Overwrite the whole table. Old rows are removed only after the new ones are written.

        Each task sorts its output, and tasks are sized by compressed bytes, which is a poor estimate of memory
        use. Pass ``row_counts``, the expected rows per partition, to size tasks by row count instead.
        """
        old_partitions = self.partitions()
        output_df = self._stored_form(df)
        balanced_df = (
            self._in_slices(output_df, row_counts)
            if row_counts
            else output_df.hint("rebalance", self._partition)
        )
        self.drop_partitions(set(old_partitions) - self._write_partitions(balanced_df))

    def drop_partitions(self, partitions: Collection[PartitionValue]) -> None:
        for value in partitions:
            partition_spec = [
                f"{self._partition} = '{value}'",
                *self.spec.partition_by[1:],
            ]
            self._overwrite(
                self._no_rows().drop(self._partition),
                "static",
                f"PARTITION ({', '.join(partition_spec)})",
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({partition_spec[0]})"
            )

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        self._overwrite(self._no_rows(), "static")

    @property
    def _partition(self) -> str:
        return self.spec.partition_by[0]

    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.spark, [], StructType(self.spec.stored_fields))

    def _stored_form(self, df: DataFrame) -> DataFrame:
        derived_df = df.withColumns(
            {name: derive() for name, derive in self.spec.derived_dates.items()}
        )
        return derived_df.select(*map(self._checked, self.spec.stored_fields))

    def _checked(self, column: StructField) -> Column:
        # Spark accepts NOT NULL on a Parquet table but doesn't enforce it.
        if column.nullable:
            return F.col(column.name)
        null_error = F.raise_error(f"{self.spec.name}.{column.name} must not be null")
        return F.coalesce(column.name, null_error).alias(column.name)

    def _in_slices(
        self, df: DataFrame, row_counts: Mapping[PartitionValue, int]
    ) -> DataFrame:
        """Repartition into equal-sized tasks by row position: the partition's cumulative offset plus a hashed offset."""
        *offsets, n_rows = accumulate(row_counts.values(), initial=0)
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / _ROWS_PER_TASK),
        )

        def lookup_by_partition(values: Collection[int]) -> Column:
            partition_map = F.map_from_arrays(
                F.lit(list(row_counts)), F.lit(list(values)).cast("array<long>")
            )
            return F.coalesce(
                F.try_element_at(partition_map, self._partition), F.lit(0)
            )

        partition_size = F.greatest(lookup_by_partition(row_counts.values()), F.lit(1))
        position = lookup_by_partition(offsets) + F.pmod(
            F.xxhash64(*df.columns), partition_size
        )
        return df.repartitionById(
            n_tasks, (position * n_tasks / max(n_rows, 1)).cast("int")
        )

    def _write_partitions(self, df: DataFrame) -> set[str]:
        observed = ObservedMetrics(df, partitions=F.collect_set(self._partition))
        self._overwrite(observed.rows, "dynamic")
        return set(map(str, observed.figures()["partitions"]))

    def _overwrite(self, df: DataFrame, mode: str, partition_clause: str = "") -> None:
        # Set the overwrite mode per statement so that other jobs in the session can't change it.
        target = (
            f"{self.name} WITH ('partitionOverwriteMode' = '{mode}') {partition_clause}"
        )
        df.sparkSession.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
        )
        # A micro-batch runs in its own session; refresh so that its writes are visible in this one.
        self.spark.catalog.refreshTable(self.name)


def _detect_file_format(files) -> str | None:
    """Return the format of the first data file in a Hadoop file listing, or None if there is none."""
    while files.hasNext():
        if (
            suffix := files.next().getPath().getName().rpartition(".")[2]
        ) in _FILE_FORMATS:
            return suffix
    return None


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
