"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless
of column names or null values. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyrec.jobs.loads import write_parquet_dir
from tallyrec.llm import bpe, decontamination, line_dedup, near_dedup, quality
from tallyrec.llm.columns import set_arrow_batch_limit, sanitize_text
from tallyrec.llm.tables import (
    load_pretrained_vocabulary,
    read_table,
    repartition_if_small,
    read_trusted_ids,
)
from tallyrec.scratch import new_scratch_path, scratch_scope
from tallyrec.session import session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike the trusted set. Identical texts get the same result."""
    set_arrow_batch_limit(spark)
    docs = repartition_if_small(docs)
    return quality.drop_low_quality(
        docs, quality.fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least ten documents and recompute ``n_chars``. Drop only rows left with no words."""
    cleaned_df = line_dedup.drop_shared_lines(docs).filter(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with no words or a null id are retained.
    """
    set_arrow_batch_limit(spark)
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are retained."""
    return decontamination.drop_leaks(
        docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids and whether they decode back to its text. Null text yields no tokens."""
    set_arrow_batch_limit(spark)
    encoded_df = bpe.encode_and_decode(docs, load_pretrained_vocabulary())
    round_trip = col("decoded") == sanitize_text("text").cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_parquet_dir(stage(spark, docs, sf_dir), stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    session = (
        session_builder("corpus-pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(session, options.data).write.parquet(options.output)
