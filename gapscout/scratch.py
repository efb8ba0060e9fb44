"""Intermediate results persisted to shared cluster storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_ROWS_PER_TASK = 1_000_000
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gapscout-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/gapscout-{purpose}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Create a directory at a :func:`new_scratch_path` that is deleted on application exit, and return its path."""
    fs, path = resolve_hadoop_path(spark, temp_dir := new_scratch_path(spark, purpose))
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def materialize(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. By default, the table is deleted on application exit.

    Besides truncating the lineage, this gives the planner accurate size statistics: it broadcasts
    the result only if it fits ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.

    ``n_rows`` is an optional row count estimate for the final stage, passed to :func:`coalesce_for_row_count`.
    """
    spark = df.sparkSession
    df = df if n_rows is None else coalesce_for_row_count(df, n_rows)
    scratch_dir = new_scratch_path(spark, "rows")
    fs, path = resolve_hadoop_path(spark, scratch_dir)
    df.write.parquet(scratch_dir)
    if cleanup_stack := _cleanup.get():
        cleanup_stack.callback(fs.delete, path, True)
    else:
        fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def coalesce_for_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce ``df`` to enough partitions for ``n_rows`` small rows, or to the default parallelism if that is higher.

    The shuffle partition count is tuned for the largest tables and would split a small table into many tiny files.
    """
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
    )


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch tables created in this context when it exits. Intended for long-running applications."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def run_materialized_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each stage to the materialized output of the previous one, keeping only the latest output on disk."""
    spark, previous_path = df.sparkSession, None
    for stage in stages:
        fs, path = resolve_hadoop_path(
            spark, stage_dir := new_temp_path(spark, "stage")
        )
        with short_lived_scratch():
            (result_df := stage(df)).write.parquet(f"{stage_dir}/rows")
        if previous_path is not None:
            fs.delete(previous_path, True)
        df = spark.read.schema(result_df.schema).parquet(f"{stage_dir}/rows")
        previous_path = path
    return df


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
