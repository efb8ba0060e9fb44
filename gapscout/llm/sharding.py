"""Deterministic shuffling into shards, where each row's position can be computed from its row number.

Rows are numbered in key order. A Feistel network permutes the row numbers, and cycle walking (Black and
Rogaway 2002) keeps them below the row count. Positions are assigned to shards round-robin, so shard sizes
differ by at most one row and the slots within a shard are contiguous.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.llm.arrays import splitmix64, lengths_to_offsets
from gapscout.llm.tasks import map_arrays
from gapscout.scratch import materialize
from gapscout.sources.literals import create_literal_df

_FEISTEL_ROUNDS = 8
# monotonically_increasing_id() stores the row index within a partition in its low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers from 0 to ``size - 1`` that needs no lookup table."""

    size: int
    seed: int = 0

    def forward(self, row_numbers) -> np.ndarray:
        return self._walk(row_numbers, self._encipher)

    def inverse(self, positions) -> np.ndarray:
        """Return the row numbers at the given positions. A slot's position is ``slot * n_shards + shard``."""
        return self._walk(positions, self._decipher)

    def _walk(self, values, cipher: Callable) -> np.ndarray:
        values = np.array(values, np.int64)
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        # The network's domain is smaller than 4 * size, so cycle walking takes under four steps on average.
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        values, pending = values.view(np.uint64), np.arange(len(values))
        while len(pending):
            left, right = cipher(
                values[pending] >> half_bits,
                values[pending] & (2**half_bits - 1),
                half_bits,
            )
            values[pending] = left << half_bits | right
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encipher(
        self, left: np.ndarray, right: np.ndarray, half_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._round_keys():
            left, right = right, left ^ (splitmix64(right ^ key) >> (64 - half_bits))
        return left, right

    def _decipher(
        self, left: np.ndarray, right: np.ndarray, half_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._round_keys()[::-1]:
            left, right = right ^ (splitmix64(left ^ key) >> (64 - half_bits)), left
        return left, right

    def _round_keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )


def assign_shards(
    df: DataFrame, n_shards: int, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns, replacing any existing ones.

    The result depends on the rows and the seed, not on input order or partitioning. Null keys sort first, ties are
    broken by a hash of the whole row, and each duplicate row gets its own slot. Texts of any length are passed
    through unchanged, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    df = df.drop("row_number", "shard", "slot")
    # Materialize so that task retries can't assign different IDs. The IDs also spread duplicate rows across tasks.
    tagged_df = materialize(
        df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tag")
        )
    )
    row_hash = F.xxhash64(
        F.to_json(
            "row", {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
    )
    row_numbers, n_rows = _compute_row_numbers(
        tagged_df, [*(F.col("row")[key] for key in keys), row_hash]
    )

    permutation = FeistelPermutation(n_rows, seed)
    position = map_arrays(
        lambda values: pa.array(permutation.forward(values)), "long", "row_number"
    )
    joined = tagged_df.join(row_numbers.withColumn("position", position), "tag")
    shard = (F.col("position") % n_shards).cast("int")
    slot = F.expr(f"position div {n_shards:d}")
    return joined.select(
        "row.*", "row_number", shard.alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory partitioned by ``shard``. Files read in name order give rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_row_numbers(
    tagged_df: DataFrame, order_by: list[Column]
) -> tuple[DataFrame, int]:
    """Return the ``row_number`` of each ``tag`` and the total row count. Only per-partition counts are collected."""
    sort_keys = tagged_df.select(
        *(key.alias(f"key_{i}") for i, key in enumerate(order_by)), "tag"
    )
    sorted_df = sort_keys.repartitionByRange(*sort_keys.columns).sortWithinPartitions(
        *sort_keys.columns
    )
    ranked = materialize(
        sorted_df.select("tag", F.monotonically_increasing_id().alias("rank"))
    )
    ranked = ranked.withColumn("part", F.shiftright("rank", _ROW_BITS))
    partition_counts = dict(sorted(ranked.groupBy("part").count().collect()))
    offsets = lengths_to_offsets(list(partition_counts.values())).tolist()
    offsets_df = F.broadcast(
        create_literal_df(
            tagged_df.sparkSession,
            zip(partition_counts, offsets),
            "part long, first long",
        )
    )
    row_number = F.col("first") + F.col("rank") % 2**_ROW_BITS
    return (
        ranked.join(offsets_df, "part").select("tag", row_number.alias("row_number")),
        offsets[-1],
    )
