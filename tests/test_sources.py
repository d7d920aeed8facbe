from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallyrec.session import session_settings
from tallyrec.sources import streams
from tallyrec.sources.lines import (
    parse_duration_lines,
    parse_rating_lines,
    read_text_lines,
)
from tallyrec.sources.tables import SCHEMAS, publish_table, read_ratings_table, run_sql
from tests.support import assert_rows, timestamp_at, make_lines_df, table

KAFKA_RECORDS_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 201)]
    (tmp_path / "b.txt").write_bytes("\r\n".join(lines[50:]).encode())
    (tmp_path / "a.txt").write_text("\n".join(lines[:50]) + "\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_rows(
            read_text_lines(spark, str(tmp_path)), list(enumerate(lines, start=1))
        )


def test_parse_duration_lines_assigns_status(spark):
    # The malformed lines are synthetic test data.
    lines = [
        "+07,2024-02-29,-5,extra",
        "7,,0",
        "7,2023-02-29,1",
        "",
        "7,2024-01-01",
        "7,2024-01-01,",
        '"7",x,1',
    ]
    null_fields = (None,) * 4
    assert_rows(
        parse_duration_lines(make_lines_df(spark, lines)).drop("line"),
        [
            (1, "ok", 7, "2024-02-29", date(2024, 2, 29), -5),
            (2, "ok", 7, "", None, 0),
            (3, "ok", 7, "2023-02-29", None, 1),
            (4, "short", *null_fields),
            (5, "short", *null_fields),
            (6, "bad_number", *null_fields),
            (7, "bad_number", *null_fields),
        ],
    )


def test_parse_rating_lines_assigns_status_and_signed_time_bucket(spark):
    # The malformed lines are synthetic test data.
    lines = [
        "1::20::3.5::1007::mobile",
        "1::2::-1::-8",
        "1::2::3",
        "1:::2::3::4",
        "3000000000::2::3::4",
        "::::::",
    ]
    null_fields = (None,) * 5
    assert_rows(
        parse_rating_lines(make_lines_df(spark, lines)).drop("line"),
        [
            (1, "ok", 1, 20, 3.5, 1007, 2),
            (2, "ok", 1, 2, -1.0, -8, -3),
            (3, "short", *null_fields),
        ]
        + [(line_id, "bad_number", *null_fields) for line_id in (4, 5, 6)],
    )


def test_catalog_table_resolves_columns_by_name_and_timestamp_is_optional(spark):
    reordered_df = table(
        spark,
        [("4", "x", 2, 1)],
        "rating string, note string, item_id int, user_id int",
    )
    assert_rows(
        run_sql(spark, "SELECT note FROM shuffled", shuffled=reordered_df), [("x",)]
    )
    assert_rows(read_ratings_table(spark, "shuffled"), [(1, 2, 4.0, None)])


def test_converts_kafka_records_to_messages(spark):
    records = table(
        spark,
        [
            (b"k", "grün".encode(), "comments", 0, 5, timestamp_at(1)),
            (None, b"a\xff", "comments", 1, 5, timestamp_at(2)),
        ],
        KAFKA_RECORDS_SCHEMA,
    )
    messages = streams.messages_from_kafka(records, "comments")
    assert messages.dtypes == table(spark, [], SCHEMAS["topic_messages"]).dtypes
    assert messages.select("message_id").distinct().count() == 2
    assert_rows(
        messages.select("msg_key", "msg_value", "created_at"),
        [("k", "grün", timestamp_at(1)), (None, "a�", timestamp_at(2))],
    )


def test_kafka_message_ids_are_ordered_by_topic_partition_and_offset(spark):
    positions = [("b", 0, offset) for offset in (0, 1, 2, 3, 2**43 - 1)] + [
        ("b", 1, 0),
        ("a", 0, 0),
    ]
    records = table(
        spark,
        [
            (None, b"%d" % n, *position, timestamp_at(0))
            for n, position in enumerate(positions)
        ],
        KAFKA_RECORDS_SCHEMA,
    )
    ordered = (
        streams.messages_from_kafka(records, "b,a").orderBy("message_id").collect()
    )
    assert [message.msg_value for message in ordered] == list("0123456")
    with pytest.raises(PySparkException, match="doesn't fit"):
        streams.messages_from_kafka(
            records.withColumn("offset", col("offset") + 1), "b,a"
        ).collect()


def test_duplicate_socket_lines_get_increasing_ids_across_batches(spark, tmp_path):
    schema = "value string, timestamp timestamp"
    (tmp_path / "in").mkdir()
    records = streams.socket_records_to_lines(
        streams.read_parquet_stream(spark, f"{tmp_path}/in", schema)
    )
    for batch in ("baa", "aac"):
        table(spark, [(line, timestamp_at(0)) for line in batch], schema).coalesce(
            1
        ).write.parquet(f"{tmp_path}/in", "append")
        writer = records.writeStream.option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        ).trigger(availableNow=True)
        writer.start(f"{tmp_path}/out").awaitTermination()
    lines = (
        spark.read.parquet(f"{tmp_path}/out")
        .dropDuplicates(["line_id"])
        .orderBy("line_id")
        .collect()
    )
    assert [row.line for row in lines] == list("baaaac")


def test_reader_options_are_forwarded_to_kafka():
    session = Mock()
    options = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "9"}
    with patch.object(streams, "messages_from_kafka"):
        streams.read_message_stream(
            session, "kafka://broker.invalid:9092", "a,b", **options
        )
    connection_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
    }
    session.readStream.load.assert_called_once_with(
        format="kafka", **options, **connection_options
    )


def test_failed_publish_leaves_previous_table_readable(spark):
    publish_table(spark.range(1), "published_numbers")
    with pytest.raises(PySparkException):
        publish_table(
            spark.range(5).selectExpr("id div (id - 3) AS id"), "published_numbers"
        )
    with patch.object(spark, "sql", side_effect=ConnectionError), pytest.raises(
        ConnectionError
    ):
        publish_table(spark.range(2), "published_numbers")
    with pytest.raises(ValueError, match="other columns"):
        publish_table(spark.range(2).toDF("other"), "published_numbers")
    assert_rows(spark.table("published_numbers"), [(0,)])
    publish_table(spark.range(7, 8), "published_numbers")
    assert_rows(spark.table("published_numbers"), [(7,)])


def test_socket_stream_schema_matches_recorded_feed(spark):
    # The stream is lazy: no connection is opened until a query starts.
    lines = streams.read_line_stream(spark, "socket://feed.invalid:9999")
    assert (
        lines.isStreaming
        and lines.dtypes == table(spark, [], SCHEMAS["tab_lines"]).dtypes
    )


def test_kafka_source_requires_topics(spark):
    with pytest.raises(ValueError, match="topics"):
        streams.read_line_stream(spark, "kafka://broker.invalid:9092")
