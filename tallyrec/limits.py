"""Size limits that control how work is partitioned into tasks. They affect the execution plan, not the result.

Each is an ordinary Spark setting, so ``--conf spark.tallyrec.hotKeyRows=5000000`` tunes a job without a code change.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class LimitConfig:
    """A positive integer setting read from the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# A join or window key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = LimitConfig("spark.tallyrec.hotKeyRows", 1_000_000)

# Compressed input bytes per task, for tasks that hold all their rows in memory. The in-memory size is about 20x this.
TASK_BYTES = LimitConfig("spark.tallyrec.taskBytes", 8 * 2**20)

# Rating products computed per tile of a similarity search. A tile holds at most one compressed entry per product.
TILE_PRODUCTS = LimitConfig("spark.tallyrec.tileProducts", 32_000_000)

# Approximate byte limit for a tile's compressed entries. If they compress poorly, the tile computes fewer products.
TILE_BYTES = LimitConfig("spark.tallyrec.tileBytes", 256 * 2**20)

# An item (or user) with more ratings than this is searched using candidate lists instead of all-pairs comparison.
HOT_FEATURE_RATINGS = LimitConfig("spark.tallyrec.hotFeatureRatings", 10_000)

# Maximum number of factor vectors per task in a nearest-neighbour search.
CELL_VECTORS = LimitConfig("spark.tallyrec.cellVectors", 32_768)

# Rows per batch when a recorded table is replayed as a stream.
SHUFFLE_ROUND_ROWS = LimitConfig("spark.tallyrec.deliveryRows", 200_000_000)

# Minimum number of batches that a replayed table is split into.
MIN_SHUFFLE_ROUNDS = LimitConfig("spark.tallyrec.minDeliveries", 3)
