"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyrec.jobs.loads import load_lines, write_parquet_dir
from tallyrec.jobs.model_selection import select_model
from tallyrec.jobs.promotion import PublishedModel
from tallyrec.jobs.recommendations import (
    fit_model,
    publish_model_recommendations,
    publish_recommendations,
)
from tallyrec.jobs.refresh import CurrentRatings, DurationTotals, ItemNeighbours
from tallyrec.jobs.trailing_report import publish_trailing_report
from tallyrec.operators import als
from tallyrec.operators.backtest import backtest
from tallyrec.operators.ratings import deduplicate_ratings, rated_since
from tallyrec.operators.similarity import ITEMS, USERS
from tallyrec.operators.splits import TEST, TRAIN, VALIDATION, only, time_split
from tallyrec.operators.tokens import PUNCTUATION
from tallyrec.plans import (
    collaborative,
    durations,
    factors,
    feeds,
    rating_streams,
    ratings,
)
from tallyrec.scratch import materialize
from tallyrec.session import session_builder
from tallyrec.sources.lines import (
    parse_duration_lines,
    parse_rating_lines,
    read_text_lines,
)
from tallyrec.sources.stored import StoredTable
from tallyrec.sources.streams import (
    LIVE_SOURCES,
    read_parquet_stream,
    read_line_stream,
    read_message_stream,
    with_heartbeat,
)
from tallyrec.sources.tables import SCHEMAS, read_ratings_table
from tallyrec.streaming.durations import TrailingDurations
from tallyrec.streaming.expiring import REPORTS, EventTimeRuns, ExpiringWordCounter
from tallyrec.streaming.job import StreamJob
from tallyrec.streaming.landing import BlockedWordFilter, TopicLines
from tallyrec.streaming.ratings import (
    ItemSuggestions,
    ModelMonitor,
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

Options = argparse.Namespace

# Jobs for the "stream" subcommand: name -> (job class, input table name or None for a text stream).
STREAM_JOBS = {
    "trending-words": (TrendingWords, None),
    "word-totals": (WordTotals, None),
    "heavy-words": (HeavyWords, None),
    "event-time-runs": (EventTimeRuns, None),
    "audience": (AudiencePerBatch, None),
    "visitor-totals": (VisitorTotals, None),
    "visitor-retention": (VisitorRetention, None),
    "distinct-visitors": (DistinctVisitors, None),
    "trailing-durations": (TrailingDurations, "durations"),
    "ratings-upsert": (RatingsUpsert, "ratings"),
    "item-suggestions": (ItemSuggestions, "ratings"),
    "model-monitor": (ModelMonitor, "ratings"),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            collaborative,
            durations,
            factors,
            feeds,
            rating_streams,
            ratings,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else read_text_lines(spark, path)
    )


def _open_line_stream(spark: SparkSession, options: Options) -> DataFrame:
    return read_line_stream(
        spark, options.source, options.topics, **dict(options.option)
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _run_stream_job(
    job: StreamJob,
    stream_df: DataFrame,
    output: StoredTable,
    trigger_seconds: float,
    options: Options,
) -> None:
    def show_batch(batch_id: int) -> None:
        output.written_by(batch_id).show(options.show)

    job.start(
        stream_df,
        None if options.once else trigger_seconds,
        show_batch if options.show else None,
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query against a directory of tables."""
    result_df = get_named_queries()[options.name](spark, options.data)
    return write_parquet_dir(result_df, options.output) if options.output else result_df


def _recommend(spark: SparkSession, options: Options) -> DataFrame:
    """Compute recommendations from a catalog table of ratings and publish them to a target table."""
    if options.model:
        return publish_model_recommendations(
            spark,
            options.source,
            options.target,
            options.model,
            options.length,
            options.location,
        )
    axis = (
        ITEMS
        if options.by == "items"
        else replace(USERS, whole_points=not options.keep_fractions)
    )
    return publish_recommendations(
        spark,
        options.source,
        options.target,
        axis,
        options.neighbours,
        options.length,
        options.location,
    )


def _fit_model(spark: SparkSession, options: Options) -> DataFrame:
    """Fit an ALS model on a catalog table of ratings and save it."""
    settings = als.Settings(options.rank, options.reg, options.iterations)
    return fit_model(
        spark, options.source, options.output, settings, options.seed
    ).vectors()


def _promote_model(spark: SparkSession, options: Options) -> DataFrame:
    """Retrain an ALS model and publish it if none exists or it outperforms the current one on held-out ratings."""
    split_df = materialize(
        time_split(deduplicate_ratings(read_ratings_table(spark, options.source)))
    )
    settings = als.Settings(options.rank, options.reg, options.iterations)
    candidate_model = als.fit(only(split_df, TRAIN, VALIDATION), settings, options.seed)
    published_model = PublishedModel(spark, options.folder)
    if published_model.vectors.is_new:
        published_model.publish(candidate_model)
    else:
        published_model.challenge(candidate_model, only(split_df, TEST))
    return published_model.decisions.read()


def _backtest(spark: SparkSession, options: Options) -> DataFrame:
    """Backtest item-based recommendations against a popularity baseline over historical periods."""
    return backtest(
        read_ratings_table(spark, options.source),
        options.bounds,
        options.neighbours,
        options.length,
    )


def _serve(spark: SparkSession, options: Options) -> None:
    """Update each user's stored recommendations as new ratings arrive in a directory."""
    job = RecommendationServing(
        spark, options.folder, options.neighbours, options.length
    )
    job.start_from(spark.read.parquet(options.start_from))
    stream_df = read_parquet_stream(
        spark, options.source, SCHEMAS["ratings"], **dict(options.option)
    )
    _run_stream_job(job, stream_df, job.lists, options.every_seconds, options)


def _select_model(spark: SparkSession, options: Options) -> DataFrame:
    """Select the best ALS model for a file of rating lines by grid search."""
    param_grid = als.grid(options.ranks, options.regs, options.iterations)
    return select_model(
        _read_lines(spark, options.input), options.output, param_grid, options.seed
    )


def _trailing_report(spark: SparkSession, options: Options) -> DataFrame:
    """Compute a rolling sum of durations per product code over the current and preceding rows."""
    return publish_trailing_report(
        _read_lines(spark, options.input), options.output, preceding=options.preceding
    )


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Load text lines into a typed table and quarantine invalid records."""
    parse = parse_rating_lines if options.kind == "ratings" else parse_duration_lines
    return (
        load_lines(parse(_read_lines(spark, options.input)), options.output)
        .groupBy("status")
        .count()
    )


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge text lines into the stored current ratings or duration totals."""
    target_table = (CurrentRatings if options.kind == "ratings" else DurationTotals)(
        spark, options.folder
    )
    if options.history:
        target_table.start_from(spark.read.parquet(options.history))
    return (
        target_table.merge(_read_lines(spark, options.input), options.label)
        .groupBy("outcome")
        .count()
    )


def _refresh_neighbours(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally refresh the stored item neighbours with ratings since a given timestamp."""
    item_neighbours = ItemNeighbours(spark, options.folder, options.neighbours)
    ratings_df = read_ratings_table(spark, options.source)
    is_recent = rated_since(options.since)
    item_neighbours.start_from(ratings_df.filter(~is_recent))
    return item_neighbours.refresh(ratings_df, ratings_df.filter(is_recent))


def _word_counts(spark: SparkSession, options: Options) -> None:
    """Count words per batch in a tab-separated line stream, excluding blacklisted words."""
    job = BatchWordCounts(
        spark, options.folder, options.batch_seconds, options.blacklist
    )
    _run_stream_job(
        job,
        _open_line_stream(spark, options),
        job.counts,
        options.batch_seconds,
        options,
    )


def _visitors(spark: SparkSession, options: Options) -> None:
    """Label each visitor in a line stream as new or returning."""
    job = VisitorLabels(spark, options.folder)
    _run_stream_job(
        job,
        _open_line_stream(spark, options),
        job.visits,
        options.every_seconds,
        options,
    )


def _expiring_counts(spark: SparkSession, options: Options) -> None:
    """Maintain running word counts over a stream and expire idle words. Live sources use processing time."""
    job = ExpiringWordCounter(
        spark,
        options.folder,
        options.reports,
        options.batch_seconds,
        options.idle_seconds,
    )
    lines_df = _open_line_stream(spark, options)
    stream_df = (
        with_heartbeat(lines_df)
        if options.source.startswith(LIVE_SOURCES)
        else lines_df
    )
    _run_stream_job(
        job, stream_df, job.outputs[options.reports[0]], options.batch_seconds, options
    )


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the other streaming jobs with its default settings."""
    job_class, table_name = STREAM_JOBS[options.job]
    if (options.start_from is not None) != hasattr(job_class, "start_from"):
        raise SystemExit(
            f"{options.job} {'takes no' if options.start_from else 'needs'} --start-from"
        )
    job = job_class(spark, options.folder)
    if options.start_from:
        job.start_from(spark.read.parquet(options.start_from))
    if table_name is None:
        stream_df = _open_line_stream(spark, options)
    else:
        stream_df = read_parquet_stream(
            spark, options.source, SCHEMAS[table_name], **dict(options.option)
        )
    job.start(
        stream_df, None if options.once else options.every_seconds
    ).awaitTermination()
    return job.result()


def _land_topics(spark: SparkSession, options: Options) -> None:
    """Ingest message values from the given topics as text lines, exactly once."""
    job = TopicLines(spark, options.folder, options.topics)
    messages_df = read_message_stream(
        spark, options.source, options.topics, **dict(options.option)
    )
    _run_stream_job(job, messages_df, job.lines, options.every_seconds, options)


def _filter_words(spark: SparkSession, options: Options) -> None:
    """Emit the words of a tab-separated line stream, excluding those in a blocklist table."""
    job = BlockedWordFilter(spark, options.folder, spark.read.parquet(options.blocked))
    _run_stream_job(
        job,
        _open_line_stream(spark, options),
        job.words,
        options.every_seconds,
        options,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyrec")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="rows to print, or 0 for none",
        )
        return subparser.add_argument

    def add_model_command(name: str, handler: Callable) -> Callable:
        add_arg = add_command(name, handler)
        add_arg("--source", required=True, help="the catalog table of ratings")
        add_arg("--seed", type=int, default=als.SEED)
        add_arg("--rank", type=int, default=als.Settings.rank)
        add_arg("--reg", type=float, default=als.Settings.reg)
        add_arg("--iterations", type=int, default=als.Settings.iterations)
        return add_arg

    def add_line_command(name: str, handler: Callable) -> Callable:
        add_arg = add_command(name, handler)
        add_arg(
            "--input",
            required=True,
            help="text files, or a *.parquet table of line_id and line",
        )
        return add_arg

    def add_stream_command(
        name: str, handler: Callable, requires_topics: bool = False
    ) -> Callable:
        add_arg = add_command(name, handler)
        add_arg(
            "--source",
            required=True,
            help="socket://HOST:PORT, kafka://BROKERS or a folder of Parquet files",
        )
        add_arg(
            "--topics",
            required=requires_topics,
            help="comma-separated topics to subscribe to",
        )
        add_arg(
            "--folder",
            required=True,
            help="where the job keeps its state and output, and resumes from",
        )
        add_arg(
            "--option",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="for Spark's reader, such as startingOffsets, maxOffsetsPerTrigger or maxBytesPerTrigger",
        )
        add_arg("--once", action="store_true", help="take what has arrived, then stop")
        return add_arg

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("--data", required=True, help="the folder that holds the tables")
    add_arg("--output", help="a new folder for the result")

    add_arg = add_command("recommend", _recommend)
    add_arg(
        "--by",
        choices=("items", "users"),
        default="items",
        help="whose neighbours to go by",
    )
    add_arg(
        "--model",
        help="the folder of a saved factor model, to go by instead of neighbours",
    )
    add_arg("--source", required=True, help="the catalog table of ratings")
    add_arg("--target", required=True, help="the catalog table to replace")
    add_arg("--location", help="where the target keeps its files")
    add_arg("--neighbours", type=int, default=10)
    add_arg("--length", type=int, default=10, help="recommendations per user")
    add_arg(
        "--keep-fractions",
        action="store_true",
        help="compare users on exact ratings instead of whole points",
    )

    add_arg = add_model_command("fit-model", _fit_model)
    add_arg("--output", required=True, help="a new folder for the model")

    add_arg = add_model_command("promote-model", _promote_model)
    add_arg(
        "--folder",
        required=True,
        help="where the model is published and the decisions are recorded",
    )

    add_arg = add_command("backtest", _backtest)
    add_arg("--source", required=True, help="the catalog table of ratings")
    add_arg(
        "--bounds",
        type=int,
        nargs="+",
        required=True,
        help="epoch seconds of each period's start, then of the end",
    )
    add_arg("--neighbours", type=int, default=10)
    add_arg("--length", type=int, default=10, help="recommendations per user")

    add_arg = add_command("refresh-neighbours", _refresh_neighbours)
    add_arg("--source", required=True, help="the catalog table of ratings")
    add_arg("--folder", required=True, help="where the neighbours are stored")
    add_arg(
        "--since",
        type=int,
        required=True,
        help="epoch seconds of the oldest rating that the folder may lack",
    )
    add_arg("--neighbours", type=int, default=10)

    add_arg = add_line_command("select-model", _select_model)
    add_arg(
        "--output",
        required=True,
        help="a new folder for the splits, the model and the report",
    )
    add_arg("--seed", type=int, default=als.SEED)
    add_arg("--ranks", type=int, nargs="+", default=als.RANKS)
    add_arg("--regs", type=float, nargs="+", default=als.REGS)
    add_arg("--iterations", type=int, nargs="+", default=als.ITERATIONS)

    add_arg = add_line_command("trailing-report", _trailing_report)
    add_arg(
        "--output",
        required=True,
        help="a new folder for the report and the rejected lines",
    )
    add_arg("--preceding", type=int, default=3)

    add_arg = add_line_command("load", _load)
    add_arg("kind", choices=("ratings", "durations"))
    add_arg(
        "--output",
        required=True,
        help="a new folder for the accepted and the rejected lines",
    )

    add_arg = add_line_command("merge", _merge)
    add_arg("kind", choices=("ratings", "durations"))
    add_arg("--folder", required=True, help="where the table is stored")
    add_arg("--history", help="a Parquet table to start from, the first time")
    add_arg(
        "--label",
        help="a name for this export; the default is a fingerprint of its lines",
    )

    add_arg = add_stream_command("word-counts", _word_counts)
    add_arg("--batch-seconds", type=int, default=5)
    add_arg("--blacklist", nargs="*", default=PUNCTUATION)

    add_arg = add_stream_command("visitors", _visitors)
    add_arg(
        "--every-seconds", type=float, default=2, help="the time between deliveries"
    )

    add_arg = add_stream_command("expiring-counts", _expiring_counts)
    add_arg("--batch-seconds", type=int, default=10)
    add_arg("--idle-seconds", type=int, default=60)
    add_arg(
        "--reports", nargs="+", choices=list(REPORTS), default=("snapshots", "expiries")
    )

    add_arg = add_stream_command("land-topics", _land_topics, requires_topics=True)
    add_arg(
        "--every-seconds", type=float, default=10, help="the time between deliveries"
    )

    add_arg = add_stream_command("filter-words", _filter_words)
    add_arg("--blocked", required=True, help="a Parquet table with a word column")
    add_arg(
        "--every-seconds", type=float, default=5, help="the time between deliveries"
    )

    add_arg = add_stream_command("serve", _serve)
    add_arg("--start-from", required=True, help="a Parquet table of the ratings so far")
    add_arg("--neighbours", type=int, default=10)
    add_arg("--length", type=int, default=10, help="recommendations per user")
    add_arg(
        "--every-seconds", type=float, default=10, help="the time between deliveries"
    )

    add_arg = add_stream_command("stream", _stream)
    add_arg("job", choices=list(STREAM_JOBS))
    add_arg(
        "--start-from",
        help="a Parquet table of history, for the jobs that continue from one",
    )
    add_arg(
        "--every-seconds", type=float, default=10, help="the time between deliveries"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if none is provided."""
    options = _parser().parse_args(argv)
    result_df = options.run(
        spark
        or session_builder("tallyrec").config("spark.ui.enabled", False).getOrCreate(),
        options,
    )
    if result_df is not None and options.show:
        result_df.show(options.show, truncate=60)
