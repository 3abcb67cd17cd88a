"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

A row's shard and slot depend only on its row number, the row count and a seed, and the mapping is invertible. A
loader can therefore compute which row is at any position, and a new epoch needs a new seed but no renumbering. The
implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from blocktime.llm.corpus import unique_column_name
from blocktime.session import MIN_SLICE_ROWS, get_parallelism, get_setting
from blocktime.storage.scratch import materialize

_FEISTEL_ROUNDS = 6
_MAX_RANGE_BITS = 20


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, size)``.

    The network permutes pairs of digits in base ``ceil(sqrt(size))``. Out-of-range results are permuted again until
    they are in range (cycle walking). A walk visits each out-of-range value at most once, which bounds its length.
    """

    size: int
    seed: int = 0

    @property
    def _base(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(row_number, lambda value: self._network(value, inverse=False))

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""
        return self._walk(position, lambda value: self._network(value, inverse=True))

    def _network(self, value: Column, inverse: bool) -> Column:
        base = lit(self._base).cast("long")

        def apply_round(state: Column, round_index: Column) -> Column:
            high = call_function("div", state, base)
            low = state % base
            if inverse:
                return (
                    pmod(
                        low - pmod(xxhash64(lit(self.seed), round_index, high), base),
                        base,
                    )
                    * base
                    + high
                )
            return (
                low * base
                + (high + pmod(xxhash64(lit(self.seed), round_index, low), base)) % base
            )

        return aggregate(
            lit(sorted(range(_FEISTEL_ROUNDS), reverse=inverse)),
            value.cast("long"),
            apply_round,
        )

    def _walk(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        initial = permute(value)
        retries = array_repeat(
            lit(0), when(initial < self.size, 0).otherwise(self._base**2 - self.size)
        )
        return aggregate(
            retries,
            initial,
            lambda acc, _: when(acc < self.size, acc).otherwise(permute(acc)),
        )


def add_row_numbers(docs: DataFrame, *key_cols: str) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``row_number`` ordered by the hash of ``key_cols``, and also return the row count.

    Rows are numbered within equal-width hash ranges, then offset by the row count of the preceding ranges. A range
    is only skewed when many rows share a key, in which case it is split into slices. There are at most 2**21 ranges
    and slices in total, and the row order does not depend on their number.
    """
    spark = docs.sparkSession
    key_hash = xxhash64(*key_cols)
    range_bits = min(_MAX_RANGE_BITS, get_parallelism(spark).bit_length() + 4)
    num_partitions = min(get_parallelism(spark), 2**range_bits)
    range_col, slice_col, offset_col = (
        unique_column_name(docs, name)
        for name in ("hash_range", "slice", "rows_before")
    )
    bucketed = docs.withColumns(
        {range_col: shiftright(key_hash, 64 - range_bits), slice_col: lit(0)}
    )
    sizes = materialize(bucketed.groupBy(range_col, slice_col).count())
    total_rows, max_range_rows = (
        value or 0 for value in sizes.agg(F.sum("count"), F.max("count")).first()
    )

    if max_range_rows > (
        skew_threshold := max(
            get_setting(spark, MIN_SLICE_ROWS), total_rows // num_partitions
        )
    ):
        skewed_ranges = broadcast(
            sizes.where(col("count") > skew_threshold).select(range_col)
        )
        # Materialize both steps so that a task retry cannot move a row to another slice after the count.
        skewed_rows = materialize(
            bucketed.join(skewed_ranges, range_col, "left_semi").withColumn(
                slice_col, monotonically_increasing_id()
            )
        )
        sliced = skewed_rows.repartitionByRange(
            num_partitions, key_hash, *key_cols, slice_col
        ).withColumn(slice_col, spark_partition_id())
        bucketed = bucketed.join(skewed_ranges, range_col, "left_anti").union(
            materialize(sliced)
        )
        sizes = materialize(bucketed.groupBy(range_col, slice_col).count())

    offsets = sizes.withColumn(
        offset_col,
        F.sum("count").over(Window.orderBy(range_col, slice_col)) - col("count"),
    ).drop("count")
    local_row_number = F.row_number().over(
        Window.partitionBy(range_col, slice_col).orderBy(key_hash, *key_cols)
    )
    numbered = bucketed.join(broadcast(offsets), [range_col, slice_col]).withColumn(
        "row_number", col(offset_col) + local_row_number - 1
    )
    return numbered.drop(range_col, slice_col, offset_col), total_rows


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_cols: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Slots are contiguous from 0; shard sizes differ by at most one row.

    The result depends on ``key_cols`` and the seed, never on partitioning or on the text, which may be null, empty
    or long. A null id is treated like any other. Rows with duplicate keys are spread across tasks and get distinct
    positions in arbitrary order; add key columns to break ties. Empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, total_rows = add_row_numbers(docs, *key_cols)
    position_col = unique_column_name(docs, "position")
    shuffled = numbered.withColumn(
        position_col, FeistelPermutation(total_rows, seed).forward(col("row_number"))
    )
    shard_cols = {
        "shard": (col(position_col) % num_shards).cast("int"),
        "slot": call_function("div", position_col, lit(num_shards)),
    }
    return shuffled.withColumns(shard_cols).drop(position_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, with slots in file name order. Multiple tasks can write each shard."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
