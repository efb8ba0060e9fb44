"""Detection of branded queries: searches for the publisher's own name, which carry no news signal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_brand_searches(
    df: DataFrame, brand_terms: DataFrame, query_col: Column
) -> DataFrame:
    """Add ``is_brand``, true where ``query_col`` equals a brand term. ``query_col`` must already be normalized."""
    joined_df = df.join(
        brand_terms.select("term").distinct(), query_col == F.col("term"), "left"
    )
    return joined_df.withColumn("is_brand", F.col("term").isNotNull()).drop("term")
