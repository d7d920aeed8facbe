"""Aggregations over usage reports with ``pcode`` (product code), ``event_date`` (string) and ``duration`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, unix_date, when

from tallyrec.functions.parsing import calendar_date, evaluate_once
from tallyrec.operators.ranking import top_k

DAILY_KEYS = ["pcode", "event_day"]


def with_event_day(reports: DataFrame) -> DataFrame:
    """Add ``event_day``, parsed from ``event_date``, or null if that is not a valid ``yyyy-MM-dd`` date."""
    return reports.drop("event_day").select(
        "*", evaluate_once(event_day=calendar_date(col("event_date")))
    )


def is_complete() -> Column:
    """Return whether a report has the product code, valid date and duration required for daily totals."""
    return (
        col("pcode").isNotNull()
        & col("event_day").isNotNull()
        & col("duration").isNotNull()
    )


def daily_totals(reports: DataFrame) -> DataFrame:
    """Sum durations into ``day_duration`` per product code and day.

    Each code has at most one row per day, so windows partitioned by code are safe from skew.
    """
    complete_reports = with_event_day(reports).filter(is_complete())
    return complete_reports.groupBy(*DAILY_KEYS).agg(
        F.sum("duration").alias("day_duration")
    )


def with_running_duration(totals: DataFrame) -> DataFrame:
    """Add ``running_duration``, the cumulative sum of each product code's daily totals."""
    running_window = Window.partitionBy("pcode").orderBy("event_day")
    return totals.withColumn(
        "running_duration", F.sum("day_duration").over(running_window)
    )


def compute_changed_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the daily and running totals to upsert when ``incoming`` daily totals are added to ``existing`` ones.

    A late-arriving report also changes the running total of every later day. Each product code is recomputed only
    from its earliest incoming day onward. ``outcome`` is 'inserted' or 'updated'.
    """
    start_days = incoming.groupBy("pcode").agg(F.min("event_day").alias("from_day"))
    # Days before the earliest incoming day are aggregated into one row with a null date, which sorts first.
    affected = existing.join(start_days, "pcode").select(
        "pcode",
        when(col("event_day") >= col("from_day"), col("event_day")).alias("event_day"),
        "day_duration",
        col("day_duration").alias("old_day"),
        col("running_duration").alias("old_running"),
    )
    merged = (
        affected.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*DAILY_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("day_duration", "old_day", "old_running")
            ]
        )
    )
    has_changed = (col("day_duration") != col("old_day")) | (
        col("running_duration") != col("old_running")
    )
    outcome = when(col("old_day").isNull(), "inserted").when(has_changed, "updated")
    totals = (
        with_running_duration(merged)
        .withColumn("outcome", outcome)
        .drop("old_day", "old_running")
    )
    return totals.dropna(subset=["event_day", "outcome"])


def rollup(reports: DataFrame) -> DataFrame:
    """Return row counts and total duration at three levels: 'date' (code and raw date string), 'code' and 'all'."""
    level = (
        when(grouping("pcode") == 1, "all")
        .when(grouping("event_date") == 1, "code")
        .otherwise("date")
    )
    return (
        reports.rollup("pcode", "event_date")
        .agg(
            level.alias("level"),
            count("*").alias("n_rows"),
            F.sum("duration").alias("sum_duration"),
        )
        .select("level", "pcode", "event_date", "n_rows", "sum_duration")
    )


def top_codes_per_day(
    reports: DataFrame, lookback_days: int = 3, n: int = 10
) -> DataFrame:
    """Return the top ``n`` codes reported each day, by duration over that day and the previous ``lookback_days``."""
    trailing_window = (
        Window.partitionBy("pcode")
        .orderBy(unix_date("event_day"))
        .rangeBetween(-lookback_days, Window.currentRow)
    )
    trailing_totals = daily_totals(reports).withColumn(
        "trailing_duration", F.sum("day_duration").over(trailing_window)
    )
    ranked = top_k(
        trailing_totals, "event_day", [desc("trailing_duration"), "pcode"], n
    )
    return ranked.select("event_day", "rank", "pcode", "trailing_duration")
