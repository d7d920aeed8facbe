"""Window aggregations and totals over duration records."""

from pyspark.sql import DataFrame, SparkSession

from tallyrec.jobs.loads import load_lines
from tallyrec.jobs.refresh import DurationTotals
from tallyrec.jobs.trailing_report import publish_trailing_report, trailing_sum_in_sql
from tallyrec.operators import durations, windows
from tallyrec.scratch import new_scratch_path
from tallyrec.sources.lines import parse_duration_lines
from tallyrec.sources.tables import read_table
from tallyrec.streaming.durations import TrailingDurations
from tallyrec.streaming.replay import make_scratch_job_factory, replay


def duration_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw duration lines into a typed time series and quarantine malformed lines."""
    return load_lines(
        parse_duration_lines(read_table(spark, data_dir, "duration_lines")),
        new_scratch_path(spark, "load"),
    )


def duration_trailing_sum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines and publish a trailing sum per code over the current and three preceding rows."""
    return publish_trailing_report(
        read_table(spark, data_dir, "duration_lines"), new_scratch_path(spark, "report")
    )


def duration_trailing_sum_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the history as the view ``duration_history`` and compute the four-row trailing sum in SQL."""
    return trailing_sum_in_sql(
        read_table(spark, data_dir, "durations"), "duration_history"
    )


def duration_trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``duration_trailing_sum_sql`` using the DataFrame API, without registering a view."""
    durations_df = read_table(spark, data_dir, "durations")
    return windows.add_trailing_sum(
        durations_df, "pcode", ["event_date", "duration"], "duration", "sum_duration"
    )


def duration_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its code's running total up to and including its date."""
    durations_df = read_table(spark, data_dir, "durations")
    return windows.add_running_total(
        durations_df, "pcode", "event_date", "duration", "sum_duration"
    )


def duration_running_total_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row-by-row running total of duration per code."""
    durations_df = read_table(spark, data_dir, "durations")
    return windows.add_running_total_by_row(
        durations_df, "pcode", ["event_date", "duration"], "duration", "sum_duration"
    )


def duration_trailing_days_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record with a valid date, sum its code's duration over that day and the three preceding calendar days."""
    durations_df = durations.with_event_day(read_table(spark, data_dir, "durations"))
    dated_df = durations_df.select("pcode", "event_day", "duration").dropna(
        subset="event_day"
    )
    return windows.add_trailing_days_sum(
        dated_df, "pcode", "event_day", "duration", "sum_duration"
    )


def duration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals per code and date, per code, and overall."""
    return durations.rollup(read_table(spark, data_dir, "durations"))


def duration_top_codes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten codes by total duration over the last four calendar days."""
    return durations.top_codes_per_day(read_table(spark, data_dir, "durations"))


def duration_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily and running totals from the history, merge the new lines, and return the changed rows."""
    totals = DurationTotals(spark, new_scratch_path(spark, "totals"))
    totals.start_from(read_table(spark, data_dir, "durations"))
    return totals.merge(read_table(spark, data_dir, "duration_lines"))


def stream_duration_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and four-day totals after streaming all records, regardless of arrival order."""
    return replay(
        make_scratch_job_factory(spark, TrailingDurations),
        read_table(spark, data_dir, "durations"),
    )
