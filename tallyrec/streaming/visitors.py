"""Visitor metrics over a stream of ``line_id``, ``received_at`` and ``line``, where each word is a visitor name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from tallyrec.functions.clock import batch_number, batch_start
from tallyrec.functions.text import split_at_whitespace
from tallyrec.operators.sketches import distinct_sketch, estimate_cumulative_distinct
from tallyrec.operators.tokens import count_words, tokenize
from tallyrec.operators.windows import (
    add_global_running_total,
    add_running_total_by_row,
)
from tallyrec.session import run_concurrently
from tallyrec.sources.stored import KeyedTable, StoredTable, SummedTable
from tallyrec.streaming.job import AggregationJob, StreamJob

_LINE_COLUMNS = ["line_id", "received_at", "line"]


def _tokenize_visitor_names(lines: DataFrame) -> DataFrame:
    return tokenize(lines.select(*_LINE_COLUMNS), split_at_whitespace)


def _union_lines_with_totals(lines: DataFrame) -> DataFrame:
    """Union each micro-batch's lines with one row per visitor in it, where ``n`` is the updated cumulative count.

    The totals are a standard streaming aggregation backed by Spark's state store. Partial aggregation before the
    shuffle prevents skew, even if a single visitor accounts for a third of the stream.
    """
    return lines.select(*_LINE_COLUMNS).unionByName(
        count_words(_tokenize_visitor_names(lines)), allowMissingColumns=True
    )


def _explode_visitor_occurrences(df: DataFrame) -> DataFrame:
    """Explode lines into one row per visit, keeping the total rows. Re-tokenizing is cheaper than storing tokens."""
    totals = df.filter(col("n").isNotNull()).select("word", "n")
    return _tokenize_visitor_names(df.filter(col("n").isNull())).unionByName(
        totals, allowMissingColumns=True
    )


class VisitorLabels(StreamJob):
    """Assigns each visit a per-visitor ``running_count`` and a ``label``: 'new' for the first, otherwise 'returning'."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "line_id bigint, position int, word string, running_count bigint, label string"
        self.visits = StoredTable(spark, f"{folder}/visits", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _union_lines_with_totals(stream)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each visitor's total row sorts first. Count down from it through their visits in reverse order.
        reverse_sort_keys = {
            "back_time": -unix_micros("received_at"),
            "back_line": bitwise_not("line_id"),
            "back_position": -col("position"),
        }
        batch_df = _explode_visitor_occurrences(self._computed_once(batch_df))
        deltas = batch_df.withColumns(
            {**reverse_sort_keys, "step": coalesce(col("n") + 1, lit(-1))}
        )
        running_counts = add_running_total_by_row(
            deltas, "word", list(reverse_sort_keys), "step", "running_count"
        )
        label = when(col("running_count") == 1, "new").otherwise("returning")
        self.visits.append(
            running_counts.filter(col("n").isNull()).withColumn("label", label),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.visits.read()


class AudiencePerBatch(StreamJob):
    """Counts new visits, returning visits and cumulative distinct visitors for each batch interval.

    Input must be ordered by ``received_at``. Only the latest interval's row is carried over between micro-batches.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, batch_seconds: int = 2):
        super().__init__(spark, folder, batch_seconds=batch_seconds)
        self.batch_seconds = batch_seconds
        schema = (
            "batch_start timestamp, n_new bigint, n_returning bigint, n_known bigint"
        )
        self.closed = StoredTable(spark, f"{folder}/closed", schema)
        self.latest = StoredTable(spark, f"{folder}/latest", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _union_lines_with_totals(stream)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = _explode_visitor_occurrences(self._computed_once(batch_df))
        state_df = self.latest.read(before=batch_id)
        batch_df = batch_df.withColumn(
            "batch", batch_number(col("received_at"), self.batch_seconds)
        )
        state_df = state_df.withColumn(
            "batch", batch_number(col("batch_start"), self.batch_seconds)
        )
        prev_open_batch, n_known_before = state_df.select(
            "batch", col("n_known") - col("n_new")
        ).first() or (None, 0)

        # A visitor is new if all their visits are in this micro-batch. Exclude their first visit from the returning count.
        is_new = F.max("n") == count("batch")
        visitors = batch_df.groupBy("word").agg(
            is_new.alias("is_new"), F.min("batch").alias("batch")
        )
        first_visits = visitors.filter("is_new").select(
            "batch", lit(1).alias("n_new"), lit(-1).alias("n_returning")
        )
        visits = batch_df.dropna(subset="batch").select(
            "batch", lit(0).alias("n_new"), lit(1).alias("n_returning")
        )
        # If the source clock moves backwards, count the late lines in the open interval so they aren't lost.
        counts = self._computed_once(
            visits.union(first_visits)
            .union(state_df.select(visits.columns))
            .groupBy(
                greatest("batch", lit(prev_open_batch).cast("bigint")).alias("batch")
            )
            .agg(
                F.sum("n_new").alias("n_new"), F.sum("n_returning").alias("n_returning")
            )
        )
        is_open = col("batch") == lit(counts.agg(F.max("batch")).first()[0])
        running_totals = add_global_running_total(counts, "batch", "n_new", "n_known")
        start = batch_start(col("batch"), self.batch_seconds)
        interval_stats = running_totals.withColumns(
            {"batch_start": start, "n_known": col("n_known") + n_known_before}
        )
        run_concurrently(
            self.spark,
            lambda: self.closed.append(interval_stats.filter(~is_open), batch_id),
            lambda: self.latest.replace(interval_stats.filter(is_open), batch_id),
        )

    def result(self) -> DataFrame:
        return self.closed.read().union(self.latest.read())


class VisitorRetention(StreamJob):
    """Groups visitors into cohorts by first-seen minute and counts how many are active in each later minute.

    Input must be ordered by ``received_at``. Spark's state store tracks each visitor's cohort and active minutes.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "cohort bigint, minutes_since bigint, n_active bigint"
        self.active = SummedTable(
            spark, f"{folder}/active", schema, ["cohort", "minutes_since"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        visits = _tokenize_visitor_names(stream).select(
            "word", batch_number(col("received_at"), 60).alias("minute")
        )
        # A null minute marks a visitor's rollup row across all minutes. Counting, unlike deduplicating, partially
        # aggregates hot keys before the shuffle.
        exploded = visits.toDF("word", "seen").withColumn(
            "minute", explode(array("seen", lit(None)))
        )
        totals = exploded.groupBy("word", "minute").agg(
            count("*").alias("n"), F.min("seen").alias("cohort")
        )
        return visits.unionByName(totals, allowMissingColumns=True)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._computed_once(batch_df)
        is_rollup = col("minute").isNull()
        # Count each (visitor, minute) once: in the micro-batch that contains all of its visits so far.
        is_first = (F.max("n") == count_if(col("n").isNull())).alias("is_first")
        newly_active = (
            batch_df.filter(~is_rollup)
            .groupBy("word", "minute")
            .agg(is_first)
            .filter("is_first")
        )
        with_cohort = newly_active.join(
            batch_df.filter(is_rollup).select("word", "cohort"), "word"
        )
        activity_cols = {
            "minutes_since": col("minute") - col("cohort"),
            "n_active": lit(1),
        }
        self.active.add(with_cohort.withColumns(activity_cols), batch_id)

    def result(self) -> DataFrame:
        """Return ``cohort_start``, ``minutes_since``, ``n_active``, ``cohort_size`` and ``retention``."""
        cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
        return self.active.read().select(
            batch_start(col("cohort"), 60).alias("cohort_start"),
            "minutes_since",
            "n_active",
            cohort_size.alias("cohort_size"),
            (col("n_active") / cohort_size).alias("retention"),
        )


class VisitorTotals(StreamJob):
    """Maintains visit totals seeded from historical data, so previously seen visitors aren't labelled as new."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "word string, history_count bigint, total bigint",
            ["word"],
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Seed the totals with a batch aggregation of ``history_df``. Do nothing if totals already exist."""
        if self.totals.is_new:
            counts = count_words(_tokenize_visitor_names(history_df))
            self.totals.replace(
                counts.withColumns({"history_count": col("n"), "total": col("n")}),
                "history",
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_words(_tokenize_visitor_names(stream))

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        stream_counts = self._computed_once(batch_df)
        joined = stream_counts.join(
            self.totals.lookup(stream_counts.select("word")), "word", "left"
        )
        history_count = zeroifnull("history_count")
        self.totals.upsert(
            joined.withColumns(
                {"history_count": history_count, "total": history_count + col("n")}
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return counts per visitor, labelled 'new' (stream only), 'absent' (history only) or 'returning' (both)."""
        history_count = col("history_count")
        label = (
            when(history_count == 0, "new")
            .when(history_count == col("total"), "absent")
            .otherwise("returning")
        )
        return self.totals.read().withColumn("label", label)


class DistinctVisitors(AggregationJob):
    """Estimates per-minute and cumulative distinct visitors. State is one small sketch per minute, not visitor names."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "minute bigint, n_tokens bigint, visitors binary"
        self.table = KeyedTable(spark, f"{folder}/minutes", schema, ["minute"])

    def transform(self, stream: DataFrame) -> DataFrame:
        by_minute = _tokenize_visitor_names(stream).groupBy(
            batch_number(col("received_at"), 60).alias("minute")
        )
        return by_minute.agg(
            count("*").alias("n_tokens"), distinct_sketch("word").alias("visitors")
        )

    def result(self) -> DataFrame:
        """Return ``minute_start``, the exact ``n_tokens``, and the estimated ``visitors`` and ``visitors_to_date``."""
        estimates = estimate_cumulative_distinct(
            self.table.read(), "minute", {"visitors": "visitors_to_date"}
        )
        start = batch_start(col("minute"), 60).alias("minute_start")
        return estimates.select(start, "n_tokens", "visitors", "visitors_to_date")
