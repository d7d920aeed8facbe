"""Spark session helpers. Library functions take the caller's session; only the CLI builds one."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallyrec.limits import TASK_BYTES

# Recommended for these jobs on any cluster: split skewed join partitions even if it adds a shuffle, and minimize
# the overhead of short steps. Class isolation would recompile a stream's generated code on every start.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8
_SHUFFLED_ROW_BYTES = 16
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and directories are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, num_rows: int) -> Iterator[None]:
    """Cap scan and shuffle partition sizes within a ``with`` block that processes ``num_rows`` narrow rows.

    Spark sizes tasks by compressed bytes, so by default a single task can receive millions of narrow rows.
    """
    task_bytes = TASK_BYTES.of(spark)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(task_bytes, parse_bytes(spark.conf.get(key)))
        for key in _PARTITION_SIZE_SETTINGS
    }
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    with session_settings(
        spark,
        settings
        | {
            _INITIAL_PARTITIONS_SETTING: max(
                num_partitions, num_rows * _SHUFFLED_ROW_BYTES // task_bytes + 1
            )
        },
    ):
        yield


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def choose_partition_count(spark: SparkSession, num_work_units: int) -> int:
    """Return a partition count of one per equal-sized work unit, capped according to the session's parallelism."""
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * get_task_slots(spark)
    )
    return max(1, min(num_work_units, max_partitions))


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to make use of idle task slots, and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
