"""Expand rows with a count back into duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.session import get_shuffle_partitions

COPIES_PER_BLOCK = 1_000


def repeat_rows(
    df: DataFrame,
    copies: Column,
    max_copies: int,
    copies_per_block: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Repeat each row ``copies`` times, where ``copies`` is between 1 and ``max_copies``.

    If ``max_copies`` exceeds ``copies_per_block``, the counts are split into blocks and repartitioned before they
    are exploded, to avoid skew.
    """
    if max_copies > copies_per_block:
        blocks = F.explode(F.sequence(copies, F.lit(1), F.lit(-copies_per_block)))
        df = df.withColumn("copy_no", blocks).repartition(
            get_shuffle_partitions(df.sparkSession)
        )
        copies = F.least("copy_no", F.lit(copies_per_block))
    return df.withColumn("copy_no", F.explode(F.sequence(F.lit(1), copies))).drop(
        "copy_no"
    )
