"""Distribute this package to the Python workers of a cluster where it isn't installed."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gapscout.scratch import resolve_hadoop_path, new_scratch_path


@cache
def ship_package(context: SparkContext) -> None:
    """Make this package importable on the workers. Call this before running any of its functions on them."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # Running from an archive, which spark-submit has already distributed.
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    file_system, path = resolve_hadoop_path(
        spark, location := f"{new_scratch_path(spark, 'code')}.zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    context.addPyFile(location)
