"""Readers for corpus job inputs: tables stored as ``<name>.parquet`` in one directory, and tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.scratch import resolve_hadoop_path


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training and used for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def read_training_labels(spark: SparkSession, directory: str) -> DataFrame:
    return read_table(spark, directory, "labels").filter(~is_held_out())


def read_tokenizer_file(
    spark: SparkSession, name: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file from any directory accessible to Spark, defaulting to the local ``TOKENIZER_DIR``."""
    directory = directory or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    file_system, path = resolve_hadoop_path(spark, f"{directory}/{name}")
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
