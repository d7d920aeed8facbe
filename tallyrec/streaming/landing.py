"""Ingestion jobs that append rows to a table exactly once and keep no state other than their source offsets."""

from pyspark.sql import DataFrame, SparkSession

from tallyrec.functions.text import Splitter, split_at_tabs
from tallyrec.operators.tokens import drop_blacklisted, tokenize
from tallyrec.sources.stored import StoredTable
from tallyrec.sources.streams import messages_to_lines, subscribe
from tallyrec.streaming.job import StreamJob


class TopicLines(StreamJob):
    """Ingests non-null message values from a comma-separated list of topics as lines, dropping the message keys."""

    def __init__(self, spark: SparkSession, folder: str, topics: str):
        super().__init__(spark, folder)
        self.topics = topics
        schema = "message_id bigint, topic string, received_at timestamp, line string"
        self.lines = StoredTable(spark, f"{folder}/lines", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return messages_to_lines(subscribe(stream_df, self.topics)).dropna(
            subset="line"
        )

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        self.lines.append(df, batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()


class BlockedWordFilter(StreamJob):
    """Writes each word with its line ID and position, excluding those in the ``word`` column of ``blocked``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        blocked: DataFrame,
        splitter: Splitter = split_at_tabs,
    ):
        super().__init__(spark, folder)
        self.blocked, self.split = blocked, splitter
        self.words = StoredTable(
            spark, f"{folder}/words", "line_id bigint, position int, word string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return tokenize(stream_df.select("line_id", "line"), self.split)

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        self.words.append(drop_blacklisted(df, self.blocked), batch_id)

    def result(self) -> DataFrame:
        return self.words.read()
