"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed. Going from n
to n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, shiftright, xxhash64

from tallyrec.llm.columns import unique_column_name
from tallyrec.operators.skew import get_hashable_columns
from tallyrec.scratch import materialize

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)

# Rows in a shard are numbered in 2**_RANGE_BITS independent hash ranges, so no task sorts a whole shard.
_RANGE_BITS = 12


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized: each key advances until its next jump is out of range."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + np.uint64(1))
        )
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def compute_shard(key: str, num_shards: int) -> Column:
    """Return the zero-based shard for each value of column ``key``, including nulls.

    Keys are hashed as strings, so the key type can be widened without changing the assignment.
    """
    if not 1 <= num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to 2**31 - 1, not {num_shards}"
        )

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(col(key).cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by row hash, which gives each shard a pseudorandom order independent of the input layout and
    spreads the rows of a hot key across many tasks.

    Rows with the same key, including null, share a shard, and duplicate rows get consecutive slots. An empty input
    returns no rows. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    df = df.drop("slot")
    hash_col, range_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("draw", "range", "before")
    )
    sharded = df.withColumns(
        {
            hash_col: xxhash64(*get_hashable_columns(df)),
            "shard": compute_shard(key, num_shards),
        }
    )
    sharded = materialize(
        sharded.withColumn(range_col, shiftright(hash_col, 64 - _RANGE_BITS))
    )

    range_counts = sharded.groupBy("shard", range_col).count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(range_col))
    range_offsets = range_counts.select(
        "shard", range_col, (running_total - col("count")).alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(hash_col, key)
    )
    slot = (col(offset_col) + row_number - 1).alias("slot")
    return (
        sharded.join(range_offsets, ["shard", range_col])
        .select(sharded["*"], slot)
        .drop(hash_col, range_col)
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their old ``shard`` and new ``grown_shard``."""
    sharded = df.withColumns(
        {
            "shard": compute_shard(key, num_shards),
            "grown_shard": compute_shard(key, new_num_shards),
        }
    )
    return sharded.filter(col("shard") != col("grown_shard"))
