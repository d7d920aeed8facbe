"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    spark_partition_id,
)

from tallyrec.functions.numeric import hash_bucket, explode_buckets
from tallyrec.limits import HOT_KEY_ROWS

SALT_COUNT_COL = "_ways"

# Caps the number of hot keys, and so the broadcast size. Any key beyond the cap has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 100_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 1_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns that Spark can hash: all except those containing maps or variants."""
    names = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return [col(f"`{name.replace('`', '``')}`") for name in names]


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys too large for one task, with their salt count in ``SALT_COUNT_COL``, or None if there are none.

    Row counts are estimated from a random sample. Estimation errors affect load balancing, but not correctness.
    """
    spark = df.sparkSession
    threshold = HOT_KEY_ROWS.of(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * threshold)).alias(SALT_COUNT_COL))
        .filter(col(SALT_COUNT_COL) > 1)
        .orderBy(desc(SALT_COUNT_COL))
        .limit(MAX_HOT_KEYS)
        .withColumn(
            SALT_COUNT_COL, least(SALT_COUNT_COL, lit(MAX_SALT_BUCKETS)).cast("int")
        )
        .toArrow()
    )
    return broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def _salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    hot_keys: DataFrame,
    join_keys: list[str],
    salt_col: str,
):
    """Assign one salt to each hot-key row of ``skewed``, and replicate the matching rows of ``other`` for every salt.

    The salt hashes the row and its partition id, which spreads out identical rows and is stable across task retries.
    """
    salt_count = coalesce(SALT_COUNT_COL, lit(1))
    salt = hash_bucket(salt_count, spark_partition_id(), *get_hashable_columns(skewed))
    salted = skewed.join(hot_keys, join_keys, "left").withColumn(salt_col, salt)
    replicated = other.join(hot_keys, join_keys, "left").withColumn(
        salt_col, explode_buckets(salt_count)
    )
    return salted.drop(SALT_COUNT_COL), replicated.drop(SALT_COUNT_COL)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    both_sides: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, salting the hot keys of ``left`` to spread their rows across tasks.

    Salting is skipped when no key is hot, when ``right`` is within Spark's broadcast threshold, or when ``left``
    is a stream, whose key frequencies can only be measured per micro-batch.

    :param both_sides: also salt the hot keys of ``right``. Inner joins only.
    :param keys_like: a table with the same key frequencies as ``left`` that is cheaper to scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        both_sides and how != "inner"
    ):
        raise ValueError(f"a {how} join cannot be split this way")
    join_keys = [on] if isinstance(on, str) else list(on)
    if _fits_broadcast(right):
        return left.join(broadcast(right), join_keys, how)
    if left.isStreaming:
        return left.join(right, join_keys, how)

    left_hot_keys = find_hot_keys(left if keys_like is None else keys_like, join_keys)
    right_hot_keys = find_hot_keys(right, join_keys) if both_sides else None
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("_left_salt")
        left, right = _salt_hot_keys(
            left, right, left_hot_keys, join_keys, salt_cols[-1]
        )
    if right_hot_keys is not None:
        salt_cols.append("_right_salt")
        right, left = _salt_hot_keys(
            right, left, right_hot_keys, join_keys, salt_cols[-1]
        )
    return left.join(right, join_keys + salt_cols, how).drop(*salt_cols)
