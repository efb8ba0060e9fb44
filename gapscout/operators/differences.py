"""Multiset difference of two tables, which also detects a missing copy of a duplicated row.

``exceptAll`` in both directions would shuffle both tables twice, even though an audit usually finds them equal.
Instead, rows are hashed into buckets, and each bucket is aggregated map-side to a row count and a checksum. Only
the mismatched buckets are then compared row by row, in a single shuffle for both directions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.operators.skew import size_aware_join
from gapscout.scratch import materialize

N_BUCKETS = 1_024


def count_differences(
    left: DataFrame,
    right: DataFrame,
    partition_cols: Sequence[Column] = (),
    n_buckets: int | None = N_BUCKETS,
) -> DataFrame:
    """Return each distinct row whose count differs between the tables, with the counts ``n_left`` and ``n_right``.

    Columns are matched by name and must have the same types. Values are compared exactly; null equals null and NaN
    equals NaN. Each value of ``partition_cols``, such as a partition date, gets its own ``n_buckets``, so a corrupt
    partition doesn't force a row-level comparison of the others. The probability of a checksum collision in a
    differing bucket is 2 ** -64; pass ``n_buckets=None`` to skip the checksums and compare all rows.
    """
    if dict(left.dtypes) != dict(right.dtypes):
        raise ValueError(
            f"the tables differ in the columns {sorted(set(left.dtypes) ^ set(right.dtypes))}"
        )
    columns = [F.col(f"`{name}`") for name in left.columns]
    signed_df = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    if n_buckets:
        signed_df = _filter_mismatched_buckets(
            signed_df, columns, partition_cols, n_buckets
        )
    row_counts = signed_df.groupBy(*columns).agg(
        F.count_if(F.col("_sign") > 0).alias("n_left"),
        F.count_if(F.col("_sign") < 0).alias("n_right"),
    )
    return row_counts.filter(F.col("n_left") != F.col("n_right"))


def _filter_mismatched_buckets(
    signed_df: DataFrame,
    columns: Sequence[Column],
    partition_cols: Sequence[Column],
    n_buckets: int,
) -> DataFrame:
    # Spark's hash functions skip nulls, so add null flags to detect a value that shifted to an adjacent column.
    hash_inputs = [expr for column in columns for expr in (column.isNull(), column)]
    bucketed = signed_df.withColumn(
        "_bucket",
        F.xxhash64(*partition_cols, F.pmod(F.hash(*hash_inputs), F.lit(n_buckets))),
    )
    checksum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(19)") * F.col("_sign"))
    bucket_diffs = bucketed.groupBy("_bucket").agg(
        ((F.sum("_sign") != 0) | (checksum != 0)).alias("differs")
    )
    return size_aware_join(
        bucketed,
        materialize(bucket_diffs.filter("differs").select("_bucket")),
        "_bucket",
        "left_semi",
    )
