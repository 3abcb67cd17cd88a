"""Null-safe lookup joins that choose a strategy by table size and handle key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from blocktime.session import (
    MAX_BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    get_parallelism,
    get_setting,
    get_shuffle_partitions,
)
from blocktime.storage.scratch import checkpoint

# Target number of salt buckets per task, so that hash partitioning balances the load.
_SALT_BUCKETS_PER_TASK = 4
_SAMPLES_PER_SALT_BUCKET = 64
# Conservative size estimate for a field in a broadcast row, excluding string contents.
_BYTES_PER_FIELD = 16


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left_df``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with scalar columns, few rows per join key and an estimated size.

    Tables up to ``spark.blocktime.maxBroadcastBytes`` are broadcast to avoid shuffling the other side.
    Larger tables use a shuffle join, with skewed keys salted to spread their rows over many tasks.
    If each partition of the table fits within that limit, a shuffle hash join avoids sorting either side.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint ``table`` and estimate its size in bytes."""
        table = checkpoint(table)
        string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
        row_bytes = octet_length(
            concat_ws("", *string_columns)
        ) + _BYTES_PER_FIELD * len(table.columns)
        [[size_bytes]] = table.agg(F.sum(row_bytes)).collect()
        return cls(table, tuple(keys), size_bytes or 0)

    def select(self, column_mapping: Mapping[str, str]) -> LookupTable:
        """Select and rename the columns in ``column_mapping``, which must include the join keys."""
        table = self.table.select(*column_mapping).toDF(*column_mapping.values())
        return replace(
            self, table=table, keys=tuple(column_mapping[key] for key in self.keys)
        )

    def attach(
        self,
        df: DataFrame,
        how: str = "left",
        condition: Column | None = None,
        salt_by: str = "flight_id",
    ) -> DataFrame:
        """Join the lookup table to ``df`` using null-safe equality.

        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``condition`` is an additional
        join predicate. ``salt_by`` is a column of ``df`` that varies within a join key.
        """
        spark = self.table.sparkSession
        max_bytes = get_setting(spark, MAX_BROADCAST_BYTES)
        if self.size_bytes <= max_bytes:
            return join_null_safe(df, broadcast(self.table), self.keys, how, condition)

        skewed_keys = broadcast(_find_skewed_keys(df, self.keys))
        num_buckets = coalesce("_pieces", lit(1))

        def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            return (
                join_null_safe(input_df, skewed_keys, self.keys)
                .withColumn("_salt", salt)
                .drop("_pieces")
            )

        salted_df = with_salt(df, pmod(xxhash64(salt_by), num_buckets))
        replicated_lookup = with_salt(
            self.table, explode(sequence(lit(0), num_buckets - 1))
        )
        strategy = (
            "shuffle_hash"
            if self.size_bytes <= max_bytes * get_shuffle_partitions(spark)
            else "merge"
        )
        return join_null_safe(
            salted_df,
            replicated_lookup.hint(strategy),
            (*self.keys, "_salt"),
            how,
            condition,
        ).drop("_salt")


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one salt bucket, with their bucket count in ``_pieces``.

    Sampling is sufficient because these keys affect task balance but not the join result. The target
    bucket size is at least a fixed fraction of all rows, so the number of skewed keys is bounded by
    cluster parallelism rather than data size.
    """
    spark = df.sparkSession
    min_rows = get_setting(spark, MIN_SLICE_ROWS)
    min_samples = min(_SAMPLES_PER_SALT_BUCKET, min_rows)
    counts = checkpoint(
        df.select(*keys).sample(min_samples / min_rows, seed=0).groupBy(*keys).count()
    )
    target_bucket_size = counts.agg(F.sum("count")).scalar() / (
        _SALT_BUCKETS_PER_TASK * get_parallelism(spark)
    )
    num_buckets = ceil(col("count") / greatest(target_bucket_size, lit(min_samples)))
    return checkpoint(
        counts.select(*keys, num_buckets.alias("_pieces")).where("_pieces > 1")
    )
