import pyarrow.compute as pc
from pyspark.sql import functions as F

from gapscout.llm.tasks import map_groups, map_partitions

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 2**20


def create_long_texts_df(spark):
    """Create a single-partition DataFrame of twenty 1 MiB texts."""
    return spark.range(20, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), MEGABYTE, "x").alias("text")
    )


def collect_batch_sizes(spark) -> list[int]:
    sizes_df = map_partitions(
        create_long_texts_df(spark),
        lambda batches: ({"n": [len(batch)]} for batch in batches),
        "n long",
    )
    return [row.n for row in sizes_df.collect()]


def test_arrow_batches_are_limited_to_a_few_megabytes_by_default(spark):
    sizes = collect_batch_sizes(spark.newSession())
    assert sum(sizes) == 20 and max(sizes) <= 5


def test_respects_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 32 * MEGABYTE)
    assert collect_batch_sizes(session) == [20]


def test_map_groups_does_not_split_groups_larger_than_batch_size(spark):
    def count_bytes(group):
        return {"n_bytes": [pc.sum(pc.binary_length(group["text"])).as_py()]}

    texts_df = create_long_texts_df(spark.newSession()).withColumn(
        "key", F.length("text")
    )
    assert map_groups(texts_df, ["key"], count_bytes, "n_bytes long").collect() == [
        (20 * MEGABYTE,)
    ]
