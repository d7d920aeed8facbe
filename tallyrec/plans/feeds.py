"""Batch word counts and streaming replays of the three text feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyrec.functions.text import split_at_spaces, split_at_tabs, split_at_whitespace
from tallyrec.operators.tokens import count_words, tokenize
from tallyrec.sources.streams import messages_to_lines
from tallyrec.sources.tables import read_table
from tallyrec.streaming.expiring import EventTimeRuns, ExpiringWordCounter
from tallyrec.streaming.landing import BlockedWordFilter, TopicLines
from tallyrec.streaming.replay import make_scratch_job_factory, replay
from tallyrec.streaming.visitors import (
    AudiencePerBatch,
    DistinctVisitors,
    VisitorLabels,
    VisitorRetention,
    VisitorTotals,
)
from tallyrec.streaming.words import (
    BatchWordCounts,
    HeavyWords,
    TrendingWords,
    WordTotals,
)

ARRIVAL_TIME_COL = "received_at"
SUBSCRIBED_TOPICS = "comments,searches"

# Visitor lines received before this cutoff are backfilled; the rest are streamed.
STREAM_START = "2025-03-05 00:00:00Z"


def _read_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages_to_lines(read_table(spark, data_dir, "topic_messages"))


def feed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each feed with its own delimiter and return every word with its source ID and position."""
    feeds = (
        ("tab", read_table(spark, data_dir, "tab_lines"), "line_id", split_at_tabs),
        (
            "visitor",
            read_table(spark, data_dir, "visitor_lines"),
            "line_id",
            split_at_whitespace,
        ),
        ("topic", _read_topic_lines(spark, data_dir), "message_id", split_at_spaces),
    )
    token_dfs = [
        tokenize(
            lines_df.select(
                lit(feed).alias("feed"), col(id_col).alias("source_id"), "line"
            ),
            split_fn,
        )
        for feed, lines_df, id_col, split_fn in feeds
    ]
    return reduce(DataFrame.unionByName, token_dfs)


def feed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per feed in one batch run, to backfill or audit the streaming counters."""
    return count_words(feed_tokens(spark, data_dir), "feed")


def stream_blacklist_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the tab feed per five-second batch, excluding standalone punctuation marks."""
    return replay(
        make_scratch_job_factory(spark, BatchWordCounts),
        read_table(spark, data_dir, "tab_lines"),
        ARRIVAL_TIME_COL,
    )


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each five-second batch of the tab feed, return the ten most frequent words over the last four batches."""
    return replay(
        make_scratch_job_factory(spark, TrendingWords),
        read_table(spark, data_dir, "tab_lines"),
        ARRIVAL_TIME_COL,
    )


def stream_blocked_word_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in the tab feed that are not in the ``blocked_words`` table."""
    job_factory = make_scratch_job_factory(
        spark, BlockedWordFilter, blocked=read_table(spark, data_dir, "blocked_words")
    )
    return replay(job_factory, read_table(spark, data_dir, "tab_lines"))


def stream_new_or_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each occurrence of a visitor's name as new or returning and add its running count."""
    return replay(
        make_scratch_job_factory(spark, VisitorLabels),
        read_table(spark, data_dir, "visitor_lines"),
        ARRIVAL_TIME_COL,
    )


def stream_new_returning_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning visits per two-second batch, along with cumulative distinct visitors."""
    return replay(
        make_scratch_job_factory(spark, AudiencePerBatch),
        read_table(spark, data_dir, "visitor_lines"),
        ARRIVAL_TIME_COL,
    )


def stream_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute retention for cohorts of visitors first seen in the same minute."""
    return replay(
        make_scratch_job_factory(spark, VisitorRetention),
        read_table(spark, data_dir, "visitor_lines"),
        ARRIVAL_TIME_COL,
    )


def stream_visitors_from_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill visitor totals from the history, then update them from the stream."""
    lines_df = read_table(spark, data_dir, "visitor_lines")
    job_factory = make_scratch_job_factory(spark, VisitorTotals)
    is_history = col(ARRIVAL_TIME_COL) < lit(STREAM_START).cast("timestamp")
    job_factory().start_from(lines_df.filter(is_history))
    return replay(job_factory, lines_df.filter(~is_history))


def stream_distinct_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute and cumulative distinct visitors without storing their names."""
    return replay(
        make_scratch_job_factory(spark, DistinctVisitors),
        read_table(spark, data_dir, "visitor_lines"),
    )


def stream_topic_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest message values from the comment and search topics as lines, exactly once."""
    return replay(
        make_scratch_job_factory(spark, TopicLines, topics=SUBSCRIBED_TOPICS),
        read_table(spark, data_dir, "topic_messages"),
    )


def stream_word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time word totals for the message stream, persisted across restarts."""
    return replay(
        make_scratch_job_factory(spark, WordTotals), _read_topic_lines(spark, data_dir)
    )


def stream_heavy_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of the message stream) using a fixed number of counters."""
    return replay(
        make_scratch_job_factory(spark, HeavyWords), _read_topic_lines(spark, data_dir)
    )


def _replay_expiring_counter(
    spark: SparkSession, data_dir: str, *reports: str
) -> DataFrame:
    return replay(
        make_scratch_job_factory(spark, ExpiringWordCounter, reports=reports),
        _read_topic_lines(spark, data_dir),
        ARRIVAL_TIME_COL,
    )


def stream_expiring_word_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each ten-second batch of messages, snapshot the totals of all words seen in the last 60 seconds."""
    return _replay_expiring_counter(spark, data_dir, "snapshots", "expiries")


def stream_expiring_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each word's updated total once per batch in which it occurs, resetting after 60 seconds of inactivity."""
    return _replay_expiring_counter(spark, data_dir, "updates")


def stream_expired_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each word with its final total when it is evicted from state after 60 seconds of inactivity."""
    return _replay_expiring_counter(spark, data_dir, "expiries")


def stream_live_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, newly added and expired words per batch."""
    return _replay_expiring_counter(spark, data_dir, "live_counts")


def stream_expiring_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active words from the final state of a counter that was restarted mid-stream."""
    return _replay_expiring_counter(spark, data_dir)


def stream_event_time_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each word by event time, excluding messages that arrive more than a minute late."""
    return replay(
        make_scratch_job_factory(spark, EventTimeRuns),
        _read_topic_lines(spark, data_dir),
        ARRIVAL_TIME_COL,
    )
