"""Word counts that expire after an idle timeout, measured in ingestion time or event time."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
)

from tallyrec.functions.clock import batch_number
from tallyrec.functions.text import Splitter, split_at_spaces
from tallyrec.operators.expiry import TIMELINE_SCHEMA, ExpiryPolicy
from tallyrec.operators.tokens import tokenize
from tallyrec.session import run_concurrently
from tallyrec.sources.stored import KEY_BUCKETS, KeyedTable, StoredTable
from tallyrec.streaming.job import StreamJob


class ReportSpec(NamedTuple):
    """A report that the counter can emit: the operator that computes it and its output schema."""

    rows: Callable[[ExpiryPolicy, DataFrame, int, int], DataFrame]
    schema: str


REPORTS = {
    "snapshots": ReportSpec(
        ExpiryPolicy.snapshots,
        "batch_start timestamp, word string, total bigint, live_words bigint",
    ),
    "updates": ReportSpec(
        ExpiryPolicy.updates,
        "batch_start timestamp, word string, n bigint, total bigint",
    ),
    "expiries": ReportSpec(
        ExpiryPolicy.expiries, "word string, expired_at timestamp, total bigint"
    ),
    "live_counts": ReportSpec(
        ExpiryPolicy.live_counts,
        "batch_start timestamp, n_live bigint, n_entered bigint, n_expired bigint",
    ),
}

# Spark's watermark starts at the Unix epoch and drops earlier events. Timestamps are shifted forward by the seconds
# from year 1 to 1970 before sessionization, so no valid timestamp is lost.
_EPOCH_OFFSET_SECONDS = 62_135_596_800


class ExpiringWordCounter(StreamJob):
    """Maintains word totals over lines arriving in ``received_at`` order, expiring words idle for ``idle_seconds``.

    The latest batch is *open*, as the next micro-batch may add to it. Each of ``reports`` is appended to its table
    once a batch has closed, so emitted rows are final. The state holds only the words still live in the open batch,
    and each micro-batch writes only the state rows that it inserts, updates or deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reports: Sequence[str] = ("snapshots", "expiries"),
        batch_seconds: int = 10,
        idle_seconds: int = 60,
        splitter: Splitter = split_at_spaces,
    ):
        super().__init__(
            spark,
            folder,
            batch_seconds=batch_seconds,
            idle_seconds=idle_seconds,
            buckets=KEY_BUCKETS,
        )
        self.expiry = ExpiryPolicy(
            batch_seconds, math.ceil(idle_seconds / batch_seconds)
        )
        self.split = splitter
        self.state = KeyedTable(
            spark, f"{folder}/state", TIMELINE_SCHEMA, ["word", "batch"]
        )
        self.outputs = {
            name: StoredTable(spark, f"{folder}/{name}", REPORTS[name].schema)
            for name in reports
        }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            batch_number(col("received_at"), self.expiry.batch_seconds).alias("batch"),
            "line",
        )

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        state_df = self.state.read(before=batch_id)
        batches_df = state_df.select(col("batch").alias("was")).unionByName(
            df.select("batch"), allowMissingColumns=True
        )
        first, latest = batches_df.agg(
            coalesce(F.max("was"), F.min("batch")), F.max(coalesce("was", "batch"))
        ).first()
        if latest is None:
            return
        # If ingestion time moves backwards, count the out-of-order lines in the open batch rather than losing them.
        lines_df = df.withColumn("batch", greatest("batch", lit(first)))
        timeline_df = self._computed_once(
            self.expiry.extend(
                state_df, tokenize(lines_df, self.split, keep_wordless=True)
            )
        )

        def report_closed_batches(name: str) -> None:
            self.outputs[name].append(
                REPORTS[name].rows(self.expiry, timeline_df, first, latest - 1),
                batch_id,
            )

        is_retained = self.expiry.matters_to(latest)
        changed_df = timeline_df.filter(
            is_retained & (coalesce("next_batch", "batch") >= first)
        )
        evicted_df = timeline_df.filter(~is_retained & (col("batch") <= first))
        run_concurrently(
            self.spark,
            partial(self.state.upsert, changed_df, batch_id, delete=evicted_df),
            *[partial(report_closed_batches, name) for name in self.outputs],
        )

    def report(self, name: str) -> DataFrame:
        """Return a report's stored rows, plus provisional rows for the open batch as if it were the last."""
        state_df, latest = self._open_batch()
        return (
            self.outputs[name]
            .read()
            .unionByName(REPORTS[name].rows(self.expiry, state_df, latest, latest))
        )

    def live_words(self) -> DataFrame:
        """Return each live ``word`` in the saved state with its ``total``, ``first_batch`` and ``last_batch``."""
        return self.expiry.live_words(*self._open_batch())

    def result(self) -> DataFrame:
        """Return the first configured report, or the live words if there are no reports."""
        return (
            self.report(next(iter(self.outputs))) if self.outputs else self.live_words()
        )

    def _open_batch(self) -> tuple[DataFrame, int]:
        state_df = self.state.read()
        return state_df, state_df.agg(F.max("batch")).first()[0] or 0


class EventTimeRuns(StreamJob):
    """Counts each word in event-time session windows that close after a gap of more than ``gap_seconds``.

    Lines arrive in ``received_at`` order and have a ``message_id`` and a ``created_at``. The event time is
    ``created_at``, falling back to ``received_at`` if it is null or in the future. Lines received more than
    ``lateness_seconds`` after their event time are routed to the ``late`` table. Spark emits a session and evicts it
    from the state once no on-time message can extend it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 60,
        lateness_seconds: int = 60,
        splitter: Splitter = split_at_spaces,
    ):
        super().__init__(
            spark, folder, gap_seconds=gap_seconds, lateness_seconds=lateness_seconds
        )
        self.gap_seconds = gap_seconds
        self.lateness_seconds = lateness_seconds
        self.split = splitter
        session_schema = (
            "word string, first_at timestamp, last_at timestamp, total bigint"
        )
        late_schema = "message_id bigint, created_at timestamp, received_at timestamp, line string"
        self.finished = StoredTable(spark, f"{folder}/finished", session_schema)
        self.late = StoredTable(spark, f"{folder}/late", late_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.withColumn("time", least("created_at", "received_at"))
        is_late = (
            unix_micros("received_at") - unix_micros("time")
            > self.lateness_seconds * 1_000_000
        )
        on_time_df = events_df.filter(~is_late).select(
            _add_seconds("time", _EPOCH_OFFSET_SECONDS).alias("time"), "line"
        )
        # The extra second keeps the watermark strictly behind every on-time message.
        words_df = tokenize(
            on_time_df.withWatermark("time", f"{self.lateness_seconds + 1} seconds"),
            self.split,
        )
        sessions_df = words_df.groupBy(
            "word", session_window("time", f"{self.gap_seconds} seconds")
        ).count()
        late_df = events_df.filter(is_late).select(
            "message_id", "created_at", "received_at", "line"
        )
        return self._runs(sessions_df).unionByName(late_df, allowMissingColumns=True)

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        df = self._computed_once(df)
        run_concurrently(
            self.spark,
            lambda: self.late.append(df.filter(col("word").isNull()), batch_id),
            lambda: self.finished.append(df.filter(col("word").isNotNull()), batch_id),
        )

    def result(self) -> DataFrame:
        """Return ``word``, ``first_at``, ``last_at`` and ``total`` for closed sessions and those in the state store."""
        if self.finished.is_new:
            return self.finished.read()
        open_sessions_df = (
            self.spark.read.format("statestore").load(self.checkpoint).select("value.*")
        )
        return self.finished.read().unionByName(self._runs(open_sessions_df))

    def _runs(self, sessions_df: DataFrame) -> DataFrame:
        return sessions_df.select(
            "word",
            _add_seconds("session_window.start", -_EPOCH_OFFSET_SECONDS).alias(
                "first_at"
            ),
            _add_seconds(
                "session_window.end", -_EPOCH_OFFSET_SECONDS - self.gap_seconds
            ).alias("last_at"),
            col("count").alias("total"),
        )


def _add_seconds(timestamp_col: str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp_col) + seconds * 1_000_000)
