"""Running word counts that expire after a number of idle batches, implemented as DataFrame operations.

The *timeline* has one row per word and batch in which it occurs, with the batch count ``n``, the running ``total``, the
``first_batch`` of that total, and the word's ``next_batch``. Every report is derived from it, and a stream only needs
to keep the few rows that affect later batches as state. Even a very frequent word has only one row per batch.

A null word represents a line with no words. It advances the batch clock and is excluded from all reports.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tallyrec.functions.clock import batch_start
from tallyrec.operators.skew import skew_join

TIMELINE_SCHEMA = "word string, batch bigint, n bigint, total bigint, first_batch bigint, next_batch bigint"

# Broadcast threshold, in batches, for a table with one small row per batch.
_SMALL_BATCH_COUNT = 100_000


@dataclass(frozen=True)
class ExpiryPolicy:
    """Expire a word after ``idle_batches`` consecutive batches without it, resetting its count to zero.

    Reports cover batches ``first`` to ``last`` inclusive, including empty batches.
    """

    batch_seconds: int = 10
    idle_batches: int = 6

    def extend(self, state: DataFrame, tokens: DataFrame) -> DataFrame:
        """Build the timeline from previous ``state`` rows and new ``tokens`` with ``word`` and ``batch`` columns."""
        batch, n = col("batch"), col("n")
        counts = (
            state.select(
                "word", batch, n, "first_batch", (col("total") - n).alias("brought")
            )
            .unionByName(
                tokens.select("word", batch, lit(1).alias("n")),
                allowMissingColumns=True,
            )
            .groupBy("word", batch)
            .agg(
                F.sum(n).alias("n"),
                F.min("first_batch").alias("first_batch"),
                F.sum("brought").alias("brought"),
            )
        )
        word_window = Window.partitionBy("word").orderBy(batch)
        running_window = word_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_counts = counts.withColumns(
            {
                "starts": coalesce(
                    batch - lag(batch).over(word_window) > self.idle_batches, lit(True)
                ),
                "next_batch": lead(batch).over(word_window),
                "ever": F.sum(n).over(running_window),
            }
        )

        def get_session_start_value(value: Column) -> Column:
            return F.last(when(col("starts"), value), ignorenulls=True).over(
                running_window
            )

        total_offset = get_session_start_value(col("ever") - n - zeroifnull("brought"))
        first_batch = get_session_start_value(coalesce("first_batch", batch))
        return running_counts.select(
            "word",
            batch,
            n,
            (col("ever") - total_offset).alias("total"),
            first_batch.alias("first_batch"),
            "next_batch",
        )

    def matters_to(self, batch: int) -> Column:
        """Return whether a timeline row is needed for ``batch`` or later. Words that expired earlier are excluded."""
        is_latest = coalesce(col("next_batch") >= batch, lit(True))
        return is_latest & (col("batch") >= batch - self.idle_batches)

    def updates(self, timeline: DataFrame, first: int, last: int) -> DataFrame:
        """Return each word's count ``n`` and updated ``total`` for every batch in which it occurs."""
        updated = self._words(timeline).filter(col("batch").between(first, last))
        return updated.select(
            self._start("batch").alias("batch_start"), "word", "n", "total"
        )

    def expiries(self, timeline: DataFrame, first: int, last: int) -> DataFrame:
        """Return one row per expiry: the ``word``, the end time of its last idle batch, and its final ``total``."""
        expired = self._words(timeline).filter(col("expiry_batch").between(first, last))
        return expired.select(
            "word", self._start(col("expiry_batch") + 1).alias("expired_at"), "total"
        )

    def live_counts(self, timeline: DataFrame, first: int, last: int) -> DataFrame:
        """Count the words that are live after each batch, were added in it, and expired in it."""
        report_batch = col("at")
        counts = (
            self._each_batch(
                timeline,
                first,
                least(coalesce("expiry_batch", "live_through"), lit(last)),
            )
            .groupBy(report_batch)
            .agg(
                count_if(report_batch <= col("live_through")).alias("n_live"),
                count_if(report_batch == col("first_batch")).alias("n_entered"),
                count_if(report_batch == col("expiry_batch")).alias("n_expired"),
            )
        )
        return counts.select(
            self._start(report_batch).alias("batch_start"),
            "n_live",
            "n_entered",
            "n_expired",
        )

    def snapshots(self, timeline: DataFrame, first: int, last: int) -> DataFrame:
        """Return every live ``word`` and its ``total`` after each batch, with the batch's ``live_words`` count."""
        live = self._each_batch(
            timeline, first, least("live_through", lit(last))
        ).select("at", "word", "total")
        counts = live.groupBy("at").agg(count("*").alias("live_words"))
        joined = (
            live.join(broadcast(counts), "at")
            if last - first < _SMALL_BATCH_COUNT
            else skew_join(live, counts, "at")
        )
        return joined.select(
            self._start("at").alias("batch_start"), "word", "total", "live_words"
        )

    def live_words(self, timeline: DataFrame, batch: int) -> DataFrame:
        """Return each word live after ``batch``, its ``total``, and that total's first and last batch start times."""
        live = self._words(timeline).filter(
            lit(batch).between(col("batch"), col("live_through"))
        )
        return live.select(
            "word",
            "total",
            self._start("first_batch").alias("first_batch"),
            self._start("batch").alias("last_batch"),
        )

    def _start(self, batch: Column | str) -> Column:
        return batch_start(
            col(batch) if isinstance(batch, str) else batch, self.batch_seconds
        )

    def _words(self, timeline: DataFrame) -> DataFrame:
        """Drop null words and add ``live_through`` and ``expiry_batch``.

        ``live_through`` is the last batch after which the row's total is still current. ``expiry_batch`` is the batch
        in which that total expires, or null if the word recurs in time.
        """
        deadline = col("batch") + self.idle_batches
        is_renewed = coalesce(col("next_batch") <= deadline, lit(False))
        return timeline.dropna(subset="word").withColumns(
            {
                "live_through": least("next_batch", deadline) - 1,
                "expiry_batch": when(~is_renewed, deadline),
            }
        )

    def _each_batch(self, timeline: DataFrame, first: int, end: Column) -> DataFrame:
        start = greatest("batch", lit(first))
        return (
            self._words(timeline)
            .filter(start <= end)
            .withColumn("at", explode(sequence(start, end)))
        )
