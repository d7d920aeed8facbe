"""Replay a static table through a streaming job to backfill its results or audit a live run."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size, unix_micros

from tallyrec import files
from tallyrec.functions.numeric import hash_bucket
from tallyrec.limits import SHUFFLE_ROUND_ROWS, MIN_SHUFFLE_ROUNDS
from tallyrec.scratch import new_scratch_path
from tallyrec.session import session_settings, get_task_slots
from tallyrec.sources.streams import read_parquet_stream
from tallyrec.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

_MIN_ROWS_PER_TASK = 5_000


def make_scratch_job_factory(
    spark: SparkSession, job_class: type[Job], **options
) -> Callable[[], Job]:
    """Return a factory for ``job_class`` instances that all share one new scratch directory."""
    return partial(job_class, spark, new_scratch_path(spark, "job"), **options)


def replay(
    job_factory: Callable[[], StreamJob],
    source_df: DataFrame,
    timestamp_col: str | None = None,
) -> DataFrame:
    """Stream all of ``source_df`` through a new job in several micro-batches and return the job's result.

    The job is restarted for each micro-batch, so it can only rely on persisted state.

    :param timestamp_col: a non-null timestamp column to order micro-batches by. By default the order is arbitrary.
    """
    spark = source_df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"

    n_rows = source_df.count()
    n_batches = max(
        MIN_SHUFFLE_ROUNDS.of(spark), n_rows // SHUFFLE_ROUND_ROWS.of(spark) + 1
    )
    n_tasks = n_rows // n_batches // _MIN_ROWS_PER_TASK + 1
    batch_col = (
        _bucket_by_time_quantile(source_df, timestamp_col, n_batches)
        if timestamp_col
        else hash_bucket(n_batches, *source_df.columns)
    )
    rows_per_file = 1.1 * n_rows / n_batches / min(n_tasks, get_task_slots(spark)) + 1
    writer = source_df.withColumn("delivery", batch_col).write.option(
        "maxRecordsPerFile", int(rows_per_file)
    )
    writer.partitionBy("delivery").parquet(staging_dir)

    files.create_directory(spark, input_dir)
    stream = read_parquet_stream(spark, input_dir, source_df.schema)
    # A streaming query's shuffle partition count is fixed at startup, so size it for the source data up front.
    settings = {
        "spark.sql.shuffle.partitions": min(
            n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
    }
    with session_settings(spark, settings):
        for batch_index in range(n_batches):
            if files.exists(spark, f"{staging_dir}/delivery={batch_index}"):
                files.move(
                    spark,
                    f"{staging_dir}/delivery={batch_index}",
                    f"{input_dir}/{batch_index}",
                )
                job_factory().start(stream).awaitTermination()
    return job_factory().result()


def _bucket_by_time_quantile(
    df: DataFrame, timestamp_col: str, n_buckets: int
) -> Column:
    """Bucket rows by ``timestamp_col`` quantile, ignoring batch interval boundaries. Equal timestamps share a bucket."""
    micros = unix_micros(timestamp_col)
    quantiles = [i / n_buckets for i in range(1, n_buckets + 1)]
    upper_bounds = df.agg(percentile_approx(micros, quantiles)).first()[0] or [0]
    return size(F.filter(lit(upper_bounds), lambda bound: bound < micros))
