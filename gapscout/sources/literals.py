"""In-memory DataFrames: small lookup tables and empty placeholders for missing tables."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed a few rows in the query plan, so that Spark knows their size and needs no Python worker to read them."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_placeholder(
    spark: SparkSession, name: str, schema: StructType
) -> DataFrame:
    log.warning("%s does not exist yet and is read as empty", name)
    return create_literal_df(spark, [], schema)
