"""Batch and streaming readers for file and catalog inputs with a declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from gapscout.scratch import resolve_hadoop_path

_SOURCE = re.compile(r"(?:(table|parquet|orc|json):)?(.+)", re.DOTALL)


def read_input(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a Parquet path, or ``json:<path>``, ``orc:<path>`` or ``table:<name>``.

    A table or view may be in any catalog configured for the session, such as a cloud warehouse catalog.
    """
    source_type, location = _SOURCE.fullmatch(source).groups()
    if source_type != "table":
        return spark.read.schema(schema).format(source_type or "parquet").load(location)
    df = spark.table(location).select(*schema.names)
    # Skip timestamp-to-string casts: the result would be in the session time zone with no offset.
    casts = {
        expected.name: F.col(expected.name).cast(expected.dataType)
        for expected, actual in zip(schema, df.schema)
        if (actual.dataType, expected.dataType) != (TimestampType(), StringType())
    }
    return df.withColumns(casts)


def read_with_source_schema(
    spark: SparkSession, source: str, expected_schema: StructType
) -> DataFrame:
    """Read a :func:`read_input` source with its own column types, so that casts cannot mask differences.

    If all columns of ``expected_schema`` are present, extra columns such as partition columns are dropped. JSON does
    not store a schema, so it is read with ``expected_schema``.
    """
    source_type, location = _SOURCE.fullmatch(source).groups()
    reader = spark.read.schema(expected_schema) if source_type == "json" else spark.read
    df = (
        spark.table(location)
        if source_type == "table"
        else reader.format(source_type or "parquet").load(location)
    )
    return (
        df.select(*expected_schema.names)
        if set(expected_schema.names) <= set(df.columns)
        else df
    )


def stream_input(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a :func:`read_input` source as a stream that picks up new files. A single file is also supported."""
    source_type, location = _SOURCE.fullmatch(source).groups()
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
    )
    if source_type == "table":
        return reader.table(location).select(*schema.names)
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.isFile(path):
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        location = re.sub(r"([^/]+)$", r"{\1}", location)
    return reader.schema(schema).format(source_type or "parquet").load(location)
