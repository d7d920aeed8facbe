"""Incremental duration totals over a stream of usage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit, sequence, when

from tallyrec.operators.durations import DAILY_KEYS, is_complete, with_event_day
from tallyrec.sources.stored import SummedTable
from tallyrec.streaming.job import StreamJob


class TrailingDurations(StreamJob):
    """Maintains ``day_duration`` and ``trailing_duration`` per code and reported day.

    The trailing window covers that day and the preceding ``days`` days. Each report is added to every window that
    contains it, so late data is always counted.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 3):
        super().__init__(spark, folder, days=days)
        self.days = days
        schema = "pcode bigint, event_day date, day_duration bigint, trailing_duration bigint"
        self.totals = SummedTable(spark, f"{folder}/totals", schema, DAILY_KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports_df = with_event_day(stream_df).filter(is_complete())
        return reports_df.withColumn(
            "days_on", explode(sequence(lit(0), lit(self.days)))
        ).select(
            "pcode",
            date_add("event_day", "days_on").alias("event_day"),
            when(col("days_on") == 0, col("duration")).alias("day_duration"),
            col("duration").alias("trailing_duration"),
        )

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        self.totals.add(df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().dropna(subset="day_duration")
