"""Base classes for streaming jobs, and a helper for starting streaming queries."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrec import files
from tallyrec.scratch import materialize, scratch_scope
from tallyrec.session import session_settings
from tallyrec.sources.stored import KeyedTable

# Applied unless the session overrides them. RocksDB keeps state off-heap, changelog checkpointing uploads only state
# changes, and a hot key's session windows are merged within each partition before the shuffle.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def write_micro_batches(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    every_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``sink``, resuming from ``checkpoint`` if it exists.

    :param every_seconds: the trigger interval. If omitted, the query processes all available data and stops.
    """
    spark = stream_df.sparkSession

    def process_micro_batch(df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            sink(df, batch_id)

    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with session_settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in STREAM_DEFAULTS.items()},
    ):
        return writer.foreachBatch(process_micro_batch).start()


class StreamJob(ABC):
    """Base class for jobs with a streaming plan (``transform``), an idempotent sink (``deliver``) and a ``result``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, **fixed_settings: int):
        """Open the job in ``folder``. Saved state depends on ``fixed_settings``, so they cannot change between runs."""
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"
        signature = ",".join(
            [
                type(self).__name__,
                *(f"{name}={value}" for name, value in fixed_settings.items()),
            ]
        )
        saved_signatures = [
            path.rpartition("/")[2] for path in files.glob(spark, f"{folder}/job/*")
        ]
        if not saved_signatures:
            files.create_directory(spark, f"{folder}/job/{signature}")
        elif saved_signatures != [signature]:
            raise ValueError(
                f"{folder} belongs to {saved_signatures[0]} and cannot be resumed as {signature}"
            )

    def start(
        self,
        stream_df: DataFrame,
        every_seconds: float | None = None,
        after: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start the job on ``stream_df``, resuming from saved state if there is any.

        :param every_seconds: the trigger interval. If omitted, the job processes all available data and stops.
        :param after: a callback invoked with the ID of each micro-batch once it has been written.
        """

        def sink(df: DataFrame, batch_id: int) -> None:
            self.deliver(df, batch_id)
            if after:
                after(batch_id)

        return write_micro_batches(
            self.transform(stream_df),
            sink,
            self.checkpoint,
            every_seconds,
            self.output_mode,
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def deliver(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, it may be retried with the same ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def _computed_once(self, df: DataFrame) -> DataFrame:
        # Reading back through the job's session also restores adaptive query execution, which stateful streams disable.
        return materialize(df, self.spark)


class AggregationJob(StreamJob, ABC):
    """A streaming aggregation whose changed rows are upserted into ``table`` after each micro-batch."""

    output_mode = "update"
    table: KeyedTable

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The rows are already committed, but Spark saves a micro-batch's state only when it is evaluated.
            df.write.save(format="noop", mode="append")
        else:
            self.table.upsert(df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
