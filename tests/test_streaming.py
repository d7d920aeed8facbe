import random
import time
from collections import Counter, defaultdict
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import current_timestamp
from tallyrec.session import session_settings
from tallyrec.sources.streams import read_parquet_stream, with_heartbeat
from tallyrec.sources.tables import SCHEMAS
from tallyrec.streaming.durations import TrailingDurations
from tallyrec.streaming.expiring import REPORTS, EventTimeRuns, ExpiringWordCounter
from tallyrec.streaming.landing import BlockedWordFilter, TopicLines
from tallyrec.streaming.ratings import (
    ItemSuggestions,
    RatingsUpsert,
    RecommendationServing,
)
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
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_rows,
    timestamp_at,
    to_sorted_rows,
    table,
)

LINES_SCHEMA = SCHEMAS["tab_lines"]


class StreamJobHarness:
    """Run a job over micro-batches. The second fails between its write and checkpoint commit, forcing a replay."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder / "job")
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def run(self, job_class, micro_batches, schema=LINES_SCHEMA, **options):
        def fail_before_checkpoint(_):
            raise ConnectionError("lost before the checkpoint was written")

        create_job = partial(job_class, self.spark, self.folder, **options)
        stream_df = read_parquet_stream(self.spark, str(self.inbox), schema)
        for batch_id, rows in enumerate(micro_batches):
            pq.write_table(
                make_arrow_table(rows, schema), self.inbox / f"{batch_id}.parquet"
            )
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="lost before"):
                    create_job().start(
                        stream_df, after=fail_before_checkpoint
                    ).awaitTermination()
            create_job().start(stream_df).awaitTermination()
        return create_job()


@pytest.fixture
def feed(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield StreamJobHarness(spark, tmp_path)


def test_batch_counts_merge_across_micro_batches_and_reset_each_interval(feed):
    micro_batches = [
        [(1, timestamp_at(0), "a\tb\ta\t!")],
        [
            (2, timestamp_at(4.9), "a\t\ta!\t"),
            (3, timestamp_at(5), "a\t."),
            (4, timestamp_at(11), "\t"),
        ],
    ]
    expected = [
        (timestamp_at(0), "a", 3),
        (timestamp_at(0), "b", 1),
        (timestamp_at(0), "", 1),
        (timestamp_at(0), "a!", 1),
        (timestamp_at(5), "a", 1),
    ]
    assert_rows(feed.run(BatchWordCounts, micro_batches).result(), expected)


def test_resume_rejects_different_settings_or_job_class(spark, tmp_path):
    BatchWordCounts(spark, str(tmp_path))
    BatchWordCounts(spark, str(tmp_path), blacklist=["free to change"])
    for create_job in (partial(BatchWordCounts, batch_seconds=6), WordTotals):
        with pytest.raises(ValueError, match="batch_seconds=5"):
            create_job(spark, str(tmp_path))


def test_trending_words_are_ranked_for_every_non_empty_batch(feed):
    micro_batches = [
        [(1, timestamp_at(0), "b\tb\ta\tc")],
        [(2, timestamp_at(1), "c\tc"), (3, timestamp_at(15), "?")],
        [(4, timestamp_at(20), "z"), (5, timestamp_at(99), "\t")],
    ]
    ranked = [
        (timestamp_at(start), rank, word, n)
        for start in (0, 15)
        for rank, word, n in ((1, "c", 3), (2, "b", 2))
    ]
    assert_rows(
        feed.run(TrendingWords, micro_batches, top=2).result(),
        ranked + [(timestamp_at(20), 1, "z", 1)],
    )


def test_word_totals_accept_out_of_order_lines(feed):
    micro_batches = [[(1, timestamp_at(9), "a b a")], [(2, timestamp_at(-9999), "a c")]]
    assert_rows(
        feed.run(WordTotals, micro_batches).result(),
        [
            ("a", 3, timestamp_at(9)),
            ("b", 1, timestamp_at(9)),
            ("c", 1, timestamp_at(-9999)),
        ],
    )


def test_heavy_hitters_stay_within_error_bounds_with_limited_counters(feed):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(3000)]
    job = feed.run(
        HeavyWords,
        [[(n, timestamp_at(0), " ".join(words[n::3]))] for n in range(3)],
        one_in=20,
    )
    exact_counts = Counter(words)
    estimates = to_sorted_rows(job.result())
    assert job.counters.read().count() <= 81 < len(exact_counts)
    assert (
        {word for word, _, _ in estimates}
        >= {word for word, n in exact_counts.items() if n >= 150}
        != set()
    )
    assert all(
        total == 3000 and 112 <= n <= exact_counts[word] <= n + 3000 / 80
        for word, n, total in estimates
    )


def test_blocked_word_filter_preserves_original_positions(spark, feed):
    blocked_df = table(spark, [("b",), ("b",), (None,), (" a",)], "word string")
    job = feed.run(
        BlockedWordFilter,
        [[(1, timestamp_at(0), "b\ta")], [(2, timestamp_at(0), "B\tb\t\tc")]],
        blocked=blocked_df,
    )
    assert_rows(job.result(), [(1, 2, "a"), (2, 1, "B"), (2, 3, ""), (2, 4, "c")])


def test_only_exact_topic_matches_are_ingested(feed):
    messages = [
        ("a", "x\ny"),
        ("ab", "no"),
        ("A", "no"),
        ("b", None),
        ("b", ""),
        ("a", "x\ny"),
    ]
    rows = [
        (message_id, topic, "key", value, None, timestamp_at(0))
        for message_id, (topic, value) in enumerate(messages)
    ]
    job = feed.run(
        TopicLines, [rows[:3], rows[3:]], SCHEMAS["topic_messages"], topics="a,b"
    )
    assert_rows(
        job.result(),
        [
            (0, "a", timestamp_at(0), "x\ny"),
            (4, "b", timestamp_at(0), ""),
            (5, "a", timestamp_at(0), "x\ny"),
        ],
    )


def test_visitors_are_counted_by_time_then_line_then_position(feed, any_limits):
    rng = random.Random(6)
    line_ids = rng.sample(range(-40, 40), 80)
    lines = [
        (line_ids[n], timestamp_at(n // 4), f" guest\tv{rng.randrange(9)}  guest")
        for n in range(80)
    ]
    counts, expected = Counter(), []
    for line_id, _, line in sorted(lines, key=lambda row: (row[1], row[0])):
        for position, word in enumerate(line.split(), start=1):
            counts[word] += 1
            expected.append(
                (
                    line_id,
                    position,
                    word,
                    counts[word],
                    "new" if counts[word] == 1 else "returning",
                )
            )
    assert_rows(feed.run(VisitorLabels, [lines[:8], lines[8:]]).result(), expected)


def test_audience_accumulates_across_micro_batches(feed):
    micro_batches = [
        [(1, timestamp_at(0), "a a b")],
        [
            (2, timestamp_at(1), "b c"),
            (3, timestamp_at(2), "c"),
            (4, timestamp_at(9), " "),
        ],
        [(5, timestamp_at(9.5), "a")],
    ]
    assert_rows(
        feed.run(AudiencePerBatch, micro_batches).result(),
        [
            (timestamp_at(0), 3, 2, 3),
            (timestamp_at(2), 0, 1, 3),
            (timestamp_at(8), 1, 1, 4),
        ],
    )


def test_audience_update_does_not_scan_closed_batches(spark, feed, monkeypatch):
    job = feed.run(
        AudiencePerBatch, [[(1, timestamp_at(0), "a"), (2, timestamp_at(9_000), "b")]]
    )
    pq.write_table(
        make_arrow_table(
            [(3, timestamp_at(9_001), "a c"), (4, timestamp_at(20_000), "d")],
            LINES_SCHEMA,
        ),
        feed.inbox / "later.parquet",
    )
    with monkeypatch.context() as patched:
        patched.setattr(job.closed, "_scan", None)
        job.start(
            read_parquet_stream(spark, str(feed.inbox), LINES_SCHEMA)
        ).awaitTermination()
    assert_rows(
        job.closed.read(), [(timestamp_at(0), 1, 0, 1), (timestamp_at(9_000), 2, 1, 3)]
    )
    assert_rows(job.latest.read(), [(timestamp_at(20_000), 1, 0, 4)])


def test_retention_counts_each_visitor_once_per_minute_in_their_cohort(feed):
    micro_batches = [
        [(1, timestamp_at(0), "a a b")],
        [(2, timestamp_at(59), "a c d"), (3, timestamp_at(60), "a e")],
        [(4, timestamp_at(61), "a b"), (5, timestamp_at(180), "e")],
    ]
    expected = [
        (timestamp_at(0), 0, 4, 4, 1.0),
        (timestamp_at(0), 1, 2, 4, 0.5),
        (timestamp_at(60), 0, 1, 1, 1.0),
        (timestamp_at(60), 2, 1, 1, 1.0),
    ]
    assert_rows(feed.run(VisitorRetention, micro_batches).result(), expected)


def test_visitor_totals_continue_from_history(spark, feed):
    VisitorTotals(spark, feed.folder).start_from(
        table(spark, [(1, timestamp_at(-1), "old old back")], LINES_SCHEMA)
    )
    job = feed.run(
        VisitorTotals,
        [[(2, timestamp_at(0), "back fresh")], [(3, timestamp_at(1), "back")]],
    )
    assert_rows(
        job.result(),
        [("old", 2, 2, "absent"), ("back", 1, 3, "returning"), ("fresh", 0, 1, "new")],
    )


def test_distinct_visitors_accept_late_data(feed):
    job = feed.run(
        DistinctVisitors,
        [
            [(1, timestamp_at(60), "a b a")],
            [
                (2, timestamp_at(59), "a"),
                (3, timestamp_at(0), ""),
                (4, timestamp_at(61), "b c"),
            ],
        ],
    )
    assert_rows(job.result(), [(timestamp_at(0), 2, 2, 2), (timestamp_at(60), 5, 3, 4)])


def test_expiring_counter_matches_brute_force_simulation(feed):
    rng = random.Random(8)
    events = [
        (rng.choice([0, 200]) + rng.randrange(90), f"hot w{rng.randrange(12)}")
        for _ in range(60)
    ]
    # One word reappears in the last batch before its idle timeout and one just after. The final line has no words.
    events = sorted(
        events + [(0, "stays leaves"), (60, "hot"), (69, "stays"), (70, "leaves")]
    ) + [(325, None)]
    lines = [
        (line_id, timestamp_at(seconds), line)
        for line_id, (seconds, line) in enumerate(events)
    ]
    boundaries = [-1, 65, 230, 999]
    micro_batches = [
        [row for row in lines if timestamp_at(low) < row[1] <= timestamp_at(high)]
        for low, high in zip(boundaries, boundaries[1:])
    ]
    job = feed.run(ExpiringWordCounter, micro_batches, reports=list(REPORTS))

    words_by_batch = defaultdict(list)
    for seconds, line in events:
        words_by_batch[seconds // 10] += (line or "").split()
    expected = brute_force.simulate_expiring_counter(words_by_batch, idle=6)
    for name in ("updates", "snapshots", "live_counts"):
        assert_rows(
            job.report(name),
            [(timestamp_at(10 * batch), *rest) for batch, *rest in expected[name]],
        )
    assert_rows(
        job.report("expiries"),
        [
            (word, timestamp_at(10 * batch), total)
            for batch, word, total in expected["expiries"]
        ],
    )
    assert_rows(
        job.live_words(),
        [
            (word, n, timestamp_at(10 * a), timestamp_at(10 * b))
            for word, n, a, b in expected["live_words"]
        ],
    )
    assert {row.word for row in job.state.read().collect()} == {
        None,
        *words_by_batch[26],
        *words_by_batch[27],
        *words_by_batch[28],
    }


def test_words_expire_by_processing_time_while_source_is_idle(spark, feed):
    pq.write_table(
        make_arrow_table([(1, timestamp_at(0), "a b a")], LINES_SCHEMA),
        feed.inbox / "0.parquet",
    )
    lines_df = read_parquet_stream(spark, str(feed.inbox), LINES_SCHEMA).withColumn(
        "received_at", current_timestamp()
    )
    job = ExpiringWordCounter(
        spark, feed.folder, ["expiries"], batch_seconds=1, idle_seconds=2
    )
    expired = []

    def collect_expiries(batch_id: int) -> None:
        expired.extend(
            to_sorted_rows(
                job.outputs["expiries"].written_by(batch_id).select("word", "total")
            )
        )

    query = job.start(with_heartbeat(lines_df), every_seconds=1, after=collect_expiries)
    deadline = time.monotonic() + 90
    try:
        while not expired and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert expired == [("a", 2), ("b", 1)]


def test_sessions_use_event_time(feed):
    schema = (
        "message_id bigint, created_at timestamp, received_at timestamp, line string"
    )
    micro_batches = [
        [
            (1, timestamp_at(0), timestamp_at(0), "a b"),
            (2, None, timestamp_at(120), "a"),
        ],
        # Message 3 is at the lateness limit and merges two sessions, 4 is just too late, and 5 has a future event time.
        [
            (3, timestamp_at(60), timestamp_at(120), "a a"),
            (4, timestamp_at(59.999), timestamp_at(120), "b"),
            (5, timestamp_at(9999), timestamp_at(121), "c"),
        ],
        [
            (6, timestamp_at(60.001), timestamp_at(120.001), "b"),
            (7, timestamp_at(400), timestamp_at(400), "a"),
        ],
    ]
    job = feed.run(EventTimeRuns, micro_batches, schema)
    sessions = [
        ("a", 0, 120, 4),
        ("b", 0, 0, 1),
        ("b", 60.001, 60.001, 1),
        ("c", 121, 121, 1),
    ]
    finished_sessions = [
        (word, timestamp_at(first), timestamp_at(last), total)
        for word, first, last, total in sessions
    ]
    assert_rows(job.finished.read(), finished_sessions)
    assert_rows(
        job.result(),
        finished_sessions + [("a", timestamp_at(400), timestamp_at(400), 1)],
    )
    assert_rows(job.late.read(), [micro_batches[1][1]])


def test_sessions_before_unix_epoch_are_not_dropped_as_late(feed):
    schema = (
        "message_id bigint, created_at timestamp, received_at timestamp, line string"
    )
    pre_epoch = timestamp_at(-2e9)
    assert_rows(
        feed.run(EventTimeRuns, [[(1, None, pre_epoch, "a")]], schema).result(),
        [("a", pre_epoch, pre_epoch, 1)],
    )


def test_late_report_updates_subsequent_trailing_sums(feed):
    micro_batches = [
        [(1, "2024-03-01", 10), (1, "2024-03-03", 1)],
        [(1, "2024-02-28", 100), (1, "2024-03-02", None)],
    ]
    expected = [
        (1, date(2024, 2, 28), 100, 100),
        (1, date(2024, 3, 1), 10, 110),
        (1, date(2024, 3, 3), 1, 11),
    ]
    assert_rows(
        feed.run(TrailingDurations, micro_batches, SCHEMAS["durations"]).result(),
        expected,
    )


def test_upsert_keeps_latest_rating_and_updates_aggregates(feed):
    micro_batches = [
        [(1, 9, 5.0, 10), (2, 9, 4.0, 10)],
        [(1, 9, 3.0, 11), (2, 9, 1.0, 9), (2, 9, 4.0, 10), (3, 9, None, 1)],
    ]
    job = feed.run(RatingsUpsert, micro_batches, SCHEMAS["ratings"])
    assert_rows(job.ratings.read(), [(1, 9, 3.0, 11), (2, 9, 4.0, 10)])
    assert_rows(job.result(), [(9, 2, 3.5, 5.0)])


def test_suggestions_exclude_only_items_in_user_history(spark, feed):
    history_df = table(
        spark, [(1, 10, 3.0, 0), (1, 20, 1.0, 0), (2, 10, 4.0, 0)], SCHEMAS["ratings"]
    )
    ItemSuggestions(spark, feed.folder).start_from(history_df)
    micro_batches = [
        [(1, 10, 5.0, 7), (3, 20, 5.0, 7)],
        [(3, 10, 1.0, 8), (3, 10, 1.0, 8), (3, 99, 1.0, 8)],
    ]
    expected = [(3, 20, 7, 10, 3.0), (3, 10, 8, 20, 0.6), (3, 10, 8, 20, 0.6)]
    assert_rows(
        feed.run(ItemSuggestions, micro_batches, SCHEMAS["ratings"]).result(), expected
    )


@pytest.mark.parametrize("order", [1, -1], ids=["outliers first", "corrections first"])
def test_corrected_outlier_does_not_affect_aggregates(feed, order):
    outliers = [(1, 8, 1e9, 10), (2, 8, 4.0, 10), (1, 9, 1e200, 10), (2, 9, 4.0, 10)]
    job = feed.run(
        RatingsUpsert,
        [outliers, [(1, 8, 3.0, 11), (1, 9, 3.0, 11)]][::order],
        SCHEMAS["ratings"],
    )
    assert_rows(job.result(), [(8, 2, 3.5, 5.0), (9, 2, 3.5, 5.0)], tolerance=0)


def test_served_recommendations_are_added_reranked_and_removed(spark, feed):
    history_df = table(
        spark, [(1, 10, 3.0, 0), (1, 20, 1.0, 0), (2, 10, 4.0, 0)], SCHEMAS["ratings"]
    )
    job = RecommendationServing(spark, feed.folder)
    job.start_from(history_df)
    assert_rows(job.result(), [(2, 20, 2.4, 1)])
    micro_batches = [
        [(3, 20, 5.0, 7), (4, 99, 1.0, 7)],
        [(2, 20, 0.0, 8), (3, 20, 1.0, 8), (3, 20, 2.0, 6)],
    ]
    assert_rows(
        feed.run(RecommendationServing, micro_batches, SCHEMAS["ratings"]).result(),
        [(3, 10, 0.6, 1)],
    )
