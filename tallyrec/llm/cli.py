"""Command-line interface for the text operators. Each command reads one directory and writes a new one."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyrec import files
from tallyrec.llm import (
    bpe,
    decontamination,
    line_dedup,
    near_dedup,
    pii,
    quality,
    sharding,
    warc,
)
from tallyrec.llm.lm_scoring import score_texts
from tallyrec.llm.minmax import SimilarityConfig
from tallyrec.llm.site_templates import extract_main_text
from tallyrec.llm.tables import load_pretrained_vocabulary
from tallyrec.session import session_builder

Options = argparse.Namespace


def _redact(spark: SparkSession, options: Options) -> None:
    """Replace the personal data in documents by tags such as [EMAIL]."""
    pii.redact(pii.find_personal_data(spark.read.parquet(options.input))).write.parquet(
        options.output
    )


def _shard(spark: SparkSession, options: Options) -> None:
    """Assign each row a shard and a slot within it, and write the output partitioned by shard."""
    sharded_df = sharding.assign_shards(
        spark.read.parquet(options.input), options.shards, options.key
    )
    sharded_df.write.partitionBy("shard").parquet(options.output)


def _tokenize(spark: SparkSession, options: Options) -> None:
    """Replace each document's text by its byte-level BPE ids."""
    model = (
        bpe.BpeModel.from_file(options.vocabulary)
        if options.vocabulary
        else load_pretrained_vocabulary()
    )
    bpe.encode(spark.read.parquet(options.input), model).drop("text").write.parquet(
        options.output
    )


def _drop_shared_lines(spark: SparkSession, options: Options) -> None:
    """Remove lines that are duplicated across many documents."""
    documents_df = spark.read.parquet(options.input)
    line_dedup.drop_shared_lines(
        documents_df, options.min_documents, options.keep_first
    ).write.parquet(options.output)


def _drop_near_duplicates(spark: SparkSession, options: Options) -> None:
    """Keep one document of each group of near duplicates."""
    similarity_config = SimilarityConfig(options.shingle_words, options.threshold)
    near_dedup.drop_near_duplicates(
        spark.read.parquet(options.input), similarity_config
    ).write.parquet(options.output)


def _filter_quality(spark: SparkSession, options: Options) -> None:
    """Drop documents that are short, repetitive or unlike the trusted ones."""
    documents_df = spark.read.parquet(options.input)
    log_ratios = quality.fit_log_ratios(
        documents_df, spark.read.parquet(options.trusted)
    )
    quality.drop_low_quality(documents_df, log_ratios, options.min_score).write.parquet(
        options.output
    )


def _archive(spark: SparkSession, options: Options) -> None:
    """Write pages to dictionary-compressed WARC archives."""
    warc.write_archives(
        spark.read.parquet(options.input), files.qualify_path(spark, options.output)
    )


def _unarchive(spark: SparkSession, options: Options) -> None:
    """Read a folder of WARC archives into a table of records."""
    warc.read_archives(spark, files.qualify_path(spark, options.input)).write.parquet(
        options.output
    )


def _score(spark: SparkSession, options: Options) -> None:
    """Score each document with a context-tree model fitted on the whole corpus."""
    score_texts(spark.read.parquet(options.input), depth=options.depth).write.parquet(
        options.output
    )


def _extract(spark: SparkSession, options: Options) -> None:
    """Replace each page's html by the text of its article."""
    extract_main_text(spark.read.parquet(options.input), options.min_pages).drop(
        "html"
    ).write.parquet(options.output)


def _decontaminate(spark: SparkSession, options: Options) -> None:
    """Drop documents that contain a benchmark passage, verbatim or with different numbers, names and units."""
    documents_df = spark.read.parquet(options.input)
    leaks_df = decontamination.find_leaks(
        documents_df, spark.read.parquet(options.benchmark), options.window
    )
    decontamination.drop_leaks(documents_df, leaks_df).write.parquet(options.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tallyrec.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="a new folder for the result")
        return subparser.add_argument

    add_command("redact", _redact)
    add_command("archive", _archive)
    add_command("unarchive", _unarchive)

    add_option = add_command("shard", _shard)
    add_option("--shards", type=int, required=True)
    add_option("--key", default="doc_id", help="the column that decides a row's shard")

    add_option = add_command("tokenize", _tokenize)
    add_option(
        "--vocabulary",
        help="a .tiktoken file of ranks; the default is the 50k one in TOKENIZER_DIR",
    )

    add_option = add_command("drop-shared-lines", _drop_shared_lines)
    add_option(
        "--min-documents",
        type=int,
        default=10,
        help="a line goes if this many documents have it",
    )
    add_option(
        "--keep-first",
        action="store_true",
        help="spare the first occurrence of each shared line",
    )

    add_option = add_command("drop-near-duplicates", _drop_near_duplicates)
    add_option("--shingle-words", type=int, default=SimilarityConfig.shingle_words)
    add_option(
        "--threshold",
        type=float,
        default=SimilarityConfig.threshold,
        help="the Jaccard similarity that links two texts",
    )

    add_option = add_command("filter-quality", _filter_quality)
    add_option(
        "--trusted",
        required=True,
        help="a Parquet table with the doc_id of documents known to be good",
    )
    add_option(
        "--min-score", type=float, default=quality.MIN_SCORE, help="in nats per n-gram"
    )

    add_option = add_command("score", _score)
    add_option(
        "--depth",
        type=int,
        default=4,
        help="the most preceding bytes that a prediction uses",
    )

    add_option = add_command("extract", _extract)
    add_option(
        "--min-pages",
        type=int,
        default=5,
        help="a subtree is template if this many pages of its host have it",
    )

    add_option = add_command("decontaminate", _decontaminate)
    add_option("--benchmark", required=True, help="a Parquet table of item_id and text")
    add_option(
        "--window", type=int, default=8, help="the tokens in a row that make a passage"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command in the given Spark session, creating a session if none is provided."""
    options = _parser().parse_args(argv)
    options.run(
        spark
        or session_builder("tallyrec-llm")
        .config("spark.ui.enabled", False)
        .getOrCreate(),
        options,
    )
