"""Streaming sources with the same schemas as the recorded feeds, so that a job runs unchanged on either."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    current_timestamp,
    lit,
    make_valid_utf8,
    raise_error,
    shiftleft,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tallyrec.sources.tables import SCHEMAS

SOCKET, KAFKA = LIVE_SOURCES = ("socket://", "kafka://")

# Bit layout of a message ID, from high to low: topic index within the subscription, partition, offset.
_TOPIC_BITS = 7
_PARTITION_BITS = 13
_OFFSET_BITS = 43

_SOCKET_IDS_PER_MILLISECOND = 1_000_000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def read_line_stream(
    spark: SparkSession, source: str, topics: str | None = None, **options: str
) -> DataFrame:
    """Read a stream with ``line_id``, ``received_at`` and ``line`` from any supported source.

    :param source: ``socket://host:port``, ``kafka://broker,...``, or a directory of incoming Parquet files.
    :param topics: comma-separated topics to subscribe to. If set, a directory is read as messages rather than lines.
    :param options: Spark reader options, such as starting offsets, credentials or rate limits. Limits such as
        ``maxOffsetsPerTrigger`` and ``maxBytesPerTrigger`` defer rows to later micro-batches without dropping any.
    """
    if source.startswith(SOCKET):
        host, _, port = source.removeprefix(SOCKET).rpartition(":")
        return read_socket_lines(spark, host, int(port), **options)
    if topics is None and source.startswith(KAFKA):
        raise ValueError("a Kafka source needs a list of topics")
    if topics is None:
        return read_parquet_stream(spark, source, SCHEMAS["tab_lines"], **options)
    return messages_to_lines(
        read_message_stream(spark, source, topics, **options)
    ).withColumn("line_id", F.col("message_id"))


def read_message_stream(
    spark: SparkSession, source: str, topics: str, **options: str
) -> DataFrame:
    """Stream messages for a comma-separated list of topics from ``kafka://broker,...`` or a directory."""
    if source.startswith(KAFKA):
        return read_kafka_messages(spark, source.removeprefix(KAFKA), topics, **options)
    return subscribe(
        read_parquet_stream(spark, source, SCHEMAS["topic_messages"], **options), topics
    )


def read_socket_lines(
    spark: SparkSession, host: str, port: int, **options: str
) -> DataFrame:
    """Stream lines from a TCP socket with wall-clock timestamps. A socket cannot replay data after a failure."""
    reader = spark.readStream.format("socket").options(**options)
    return socket_records_to_lines(
        reader.options(
            host=host, port=port, includeTimestamp=True, numPartitions=1
        ).load()
    )


def socket_records_to_lines(records_df: DataFrame) -> DataFrame:
    """Convert socket records to ``line_id``, ``received_at`` and ``line``.

    IDs increment from a base derived from the micro-batch timestamp, so they follow arrival order. Spark buffers the
    single socket connection on one machine, so assigning IDs in one task costs no parallelism.
    """

    def assign_line_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            ids = batch["line_id"].to_numpy() + np.arange(offset, offset + len(batch))
            yield batch.set_column(0, "line_id", pa.array(ids))
            offset += len(batch)

    first_id = unix_millis(current_timestamp()) * _SOCKET_IDS_PER_MILLISECOND
    lines_df = records_df.select(first_id, "timestamp", "value").toDF(
        "line_id", "received_at", "line"
    )
    return lines_df.coalesce(1).mapInArrow(assign_line_ids, SCHEMAS["tab_lines"])


def read_kafka_messages(
    spark: SparkSession, brokers: str, topics: str, **options: str
) -> DataFrame:
    """Stream messages from comma-separated Kafka topics. Requires Spark's ``spark-sql-kafka-0-10`` package."""
    options |= {"kafka.bootstrap.servers": brokers, "subscribe": topics}
    return messages_from_kafka(spark.readStream.load(format="kafka", **options), topics)


def messages_from_kafka(records_df: DataFrame, topics: str) -> DataFrame:
    """Decode Kafka records from the subscribed topics.

    ``received_at`` is the micro-batch timestamp, which Spark preserves on retry. Within a micro-batch, ``message_id``
    orders messages by topic, partition and offset. A value that overflows its bit field fails the job to prevent ID
    collisions.
    """
    message_id = lit(0).cast("bigint")
    topic_idx = (
        array_position(
            lit([topic.strip() for topic in topics.split(",")]), F.col("topic")
        )
        - 1
    )
    for col, bits in (
        (topic_idx, _TOPIC_BITS),
        (F.col("partition"), _PARTITION_BITS),
        (F.col("offset"), _OFFSET_BITS),
    ):
        range_error = raise_error(
            lit("a record's topic, partition or offset doesn't fit a message id")
        )
        message_id = shiftleft(message_id, bits) + when(
            col.between(0, 2**bits - 1), col
        ).otherwise(range_error)
    return records_df.select(
        message_id.alias("message_id"),
        "topic",
        make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
        F.col("timestamp").alias("created_at"),
        current_timestamp().alias("received_at"),
    )


def subscribe(messages_df: DataFrame, topics: str) -> DataFrame:
    """Filter to messages whose topic exactly matches an entry in a comma-separated list."""
    return messages_df.filter(F.col("topic").isin(topics.split(",")))


def messages_to_lines(messages_df: DataFrame) -> DataFrame:
    """Rename the message value to ``line`` and drop the message key."""
    return messages_df.drop("msg_key").withColumnRenamed("msg_value", "line")


def with_heartbeat(lines_df: DataFrame) -> DataFrame:
    """Add a null line every wall-clock second, so that time advances while a live feed is idle."""
    heartbeat_df = (
        lines_df.sparkSession.readStream.format("rate")
        .options(rowsPerSecond=1, numPartitions=1)
        .load()
    )
    return lines_df.unionByName(
        heartbeat_df.select(current_timestamp().alias("received_at")),
        allowMissingColumns=True,
    )
