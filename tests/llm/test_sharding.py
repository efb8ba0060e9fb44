import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gapscout.llm.queries import shard_manifest
from gapscout.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=7)
    positions = permutation.forward(range(size))
    assert sorted(positions) == list(range(size))
    assert permutation.inverse(positions).tolist() == list(range(size))


def test_permutation_is_uncorrelated_across_seeds_and_rejects_out_of_range_input():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        FeistelPermutation(10**15, seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max()
        < 0.04
    )
    with pytest.raises(ValueError):
        FeistelPermutation(3).forward([3])


def reference_position(index: int, size: int) -> int:
    def splitmix(value: int) -> int:
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * multiplier % 2**64
        return value

    half_bits = ((size - 1).bit_length() + 1) // 2
    left, right = divmod(index, 2**half_bits)
    for round_number in range(1, 9):
        left, right = (
            right,
            left ^ splitmix(right ^ splitmix(round_number)) >> 64 - half_bits,
        )
    index = left * 2**half_bits + right
    return index if index < size else reference_position(index, size)


def test_null_text_has_same_size_and_checksum_as_empty_text(spark, tmp_path):
    create_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_multiset(
        shard_manifest(spark, str(tmp_path)).select("size", "text_crc32")
    ) == {(1, 0): 2}


def test_manifest_is_reproducible_from_doc_ids(spark, sample):
    documents = sorted(read_sample_rows(sample), key=lambda row: row["doc_id"])
    positions = [reference_position(i, len(documents)) for i in range(len(documents))]
    assert collect_multiset(
        shard_manifest(spark, str(sample)).drop("row_number")
    ) == Counter(
        (
            row["doc_id"],
            len(content) + 1,
            zlib.crc32(content),
            "rows",
            position % 16,
            position // 16,
            None,
        )
        for row, position in zip(documents, positions)
        for content in [row["text"].encode()]
    )


def test_edge_case_rows_fill_all_slots_regardless_of_partitioning(odd_documents):
    df = odd_documents.withColumns(
        {"shard": F.lit("old"), "tags": F.create_map(F.lit("a"), F.lit(1))}
    )
    sharded_df = assign_shards(df, 4)
    assert sharded_df.columns == [
        *odd_documents.columns,
        "tags",
        "row_number",
        "shard",
        "slot",
    ]
    assignments = collect_multiset(sharded_df.select("doc_id", "text", "shard", "slot"))
    assert sorted(slot * 4 + shard for _, _, shard, slot in assignments) == list(
        range(len(make_edge_case_rows()))
    )
    assert (
        collect_multiset(
            assign_shards(df.repartition(3), 4).select(
                "doc_id", "text", "shard", "slot"
            )
        )
        == assignments
    )


def test_shard_files_are_sorted_by_slot_with_mostly_duplicate_rows(spark, tmp_path):
    df = spark.range(500).select(F.least("id", F.lit(100)).alias("doc_id"))
    write_shards(assign_shards(df, 3), str(tmp_path / "shards"))
    for shard, n_rows in enumerate([167, 167, 166]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_empty_input_returns_no_assignments(no_documents):
    assert assign_shards(no_documents, 16).collect() == []
