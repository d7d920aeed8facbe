import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyrec.cli import main
from tallyrec.jobs.refresh import ItemNeighbours
from tallyrec.sources.tables import SCHEMAS
from tallyrec.streaming.expiring import ExpiringWordCounter
from tallyrec.streaming.visitors import VisitorLabels
from tallyrec.streaming.words import BatchWordCounts
from tests.support import (
    RATINGS_SCHEMA,
    make_arrow_table,
    assert_rows,
    timestamp_at,
    data_dir,
    table,
)


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark)


def test_query_command_prints_and_writes_result(spark, run, tmp_path, capsys):
    run(f"query ratings_profile --data {data_dir('sf0.001')} --output {tmp_path}/out")
    assert "n_pairs" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1


def test_recommend_overwrites_previous_results(spark, run):
    ratings = [(1, 10, 3.0), (2, 10, 4.0), (2, 20, 1.0), (2, 30, 1.0)]
    table(spark, ratings, RATINGS_SCHEMA).write.saveAsTable("films_rated")
    run("recommend --source films_rated --target films_offered --by users")
    assert spark.table("films_offered").count() == 2
    run("recommend --source films_rated --target films_offered --length 1")
    assert_rows(spark.table("films_offered"), [(1, 20, 2.4, 1)])


def test_builds_model_and_neighbours_from_catalog_table(spark, run, tmp_path):
    ratings = [(1, 10, 3.0, 5), (2, 10, 4.0, 5), (2, 20, 1.0, 9)]
    table(
        spark, ratings, "user_id int, item_id int, rating double, rated_at int"
    ).createTempView("songs_rated")
    run(
        f"fit-model --source songs_rated --output {tmp_path}/model --rank 2 --iterations 2"
    )
    (tmp_path / "offers").mkdir()
    (tmp_path / "offers" / "notes.txt").write_text("not ours to remove")
    run(
        f"recommend --source songs_rated --target songs_offered --model {tmp_path}/model --location {tmp_path}/offers"
    )
    assert_rows(spark.table("songs_offered").drop("score"), [(1, 20, 1)])
    assert (tmp_path / "offers" / "notes.txt").exists()

    run(f"refresh-neighbours --source songs_rated --folder {tmp_path}/near --since 9")
    assert_rows(
        ItemNeighbours(spark, f"{tmp_path}/near").table.read(),
        [(10, 20, 0.8, 1), (20, 10, 0.8, 1)],
    )


def test_trailing_report_reads_text_and_fails_if_output_exists(spark, run, tmp_path):
    (tmp_path / "usage.txt").write_bytes(
        b"pcode,date,duration\r\n8,2016-05-14,20\r\n8,2016-05-13,1\r\n9,2016-05-13,5"
    )
    command = f"trailing-report --input {tmp_path}/usage.txt --output {tmp_path}/out"
    run(command)
    with pytest.raises(AnalysisException, match="already exists"):
        run(command)
    report_df = spark.read.parquet(f"{tmp_path}/out/report")
    assert_rows(report_df.select("line_id", "sum_duration"), [(2, 21), (3, 1), (4, 5)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected"),
        [(1, "bad_number", "pcode,date,duration")],
    )
    assert spark.sql("SELECT * FROM duration_reports").count() == 3


def test_line_streaming_jobs_read_from_source_directory(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table([(1, timestamp_at(4), "a\tb\t!\ta")], SCHEMAS["tab_lines"]),
        tmp_path / "in" / "0.parquet",
    )
    run(
        f"word-counts --source {tmp_path}/in --folder {tmp_path}/words --batch-seconds 3 --blacklist b --once"
    )
    job = BatchWordCounts(spark, f"{tmp_path}/words", batch_seconds=3)
    assert_rows(job.result(), [(timestamp_at(3), "a", 2), (timestamp_at(3), "!", 1)])
    run(f"visitors --source {tmp_path}/in --folder {tmp_path}/visitors --once")
    assert (
        VisitorLabels(spark, f"{tmp_path}/visitors")
        .result()
        .filter("label = 'returning'")
        .first()
        .position
        == 4
    )


def test_rate_limit_defers_lines_without_data_loss(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(2):
        pq.write_table(
            make_arrow_table([(i, timestamp_at(0), "a")], SCHEMAS["tab_lines"]),
            tmp_path / "in" / f"{i}.parquet",
        )
    run(
        f"word-counts --source {tmp_path}/in --folder {tmp_path}/words --option maxBytesPerTrigger=1 --once"
    )
    job = BatchWordCounts(spark, f"{tmp_path}/words")
    assert_rows(job.counts.written_by(1), [(timestamp_at(0), "a", 1)])
    assert_rows(job.result(), [(timestamp_at(0), "a", 2)])


def test_promote_model_publishes_first_model_then_evaluates_challenger(
    spark, run, tmp_path, capsys
):
    ratings = [(1, 10, 3.0, 5), (2, 10, 4.0, 5), (2, 20, 1.0, 5), (1, 20, 1.0, 9)]
    table(spark, ratings, SCHEMAS["ratings"]).createTempView("books_rated")
    for reg in (9, 0.01):
        run(
            f"promote-model --source books_rated --folder {tmp_path} --rank 1 --iterations 5 --reg {reg}"
        )
    assert "true|" in capsys.readouterr().out


def test_expiring_counts_reads_only_subscribed_topics(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    messages = [
        (1, "news", "key", "a a", None, timestamp_at(0)),
        (2, "other", None, "b", None, timestamp_at(0)),
    ]
    pq.write_table(
        make_arrow_table(messages, SCHEMAS["topic_messages"]),
        tmp_path / "in" / "0.parquet",
    )
    run(
        f"expiring-counts --source {tmp_path}/in --topics news --folder {tmp_path}/job --once"
    )
    assert_rows(
        ExpiringWordCounter(spark, f"{tmp_path}/job").result(),
        [(timestamp_at(0), "a", 2, 1)],
    )


@pytest.mark.parametrize(
    "command, name, row, printed",
    [
        (
            "stream trailing-durations",
            "durations",
            (7, "2024-01-02", 5),
            "|    7|2024-01-02|",
        ),
        (
            "stream visitor-totals --start-from {inbox}",
            "visitor_lines",
            (1, timestamp_at(0), "ann"),
            "2|returning|",
        ),
        (
            "stream event-time-runs --topics a",
            "topic_messages",
            (1, "a", None, "hello", None, timestamp_at(0)),
            "|hello|2025",
        ),
        (
            "land-topics --topics a,b",
            "topic_messages",
            (1, "b", "key", "hello", None, timestamp_at(0)),
            "00|hello|",
        ),
        (
            "filter-words --blocked {data}/blocked_words.parquet",
            "tab_lines",
            (1, timestamp_at(0), "hello"),
            "1|hello|",
        ),
    ],
)
def test_other_streaming_commands_print_results(
    run, tmp_path, capsys, command, name, row, printed
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    pq.write_table(make_arrow_table([row], SCHEMAS[name]), input_dir / "0.parquet")
    run(
        f"{command.format(inbox=input_dir, data=data_dir('sf0.001'))} --source {input_dir} --folder {tmp_path}/job --once"
    )
    assert printed in capsys.readouterr().out
