"""Predefined queries that run each operator on a full table and return digests in place of large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyrec.llm import bpe, decontamination, line_dedup, pii, quality, sharding, warc
from tallyrec.llm.columns import sanitize_text
from tallyrec.llm.lm_scoring import score_texts
from tallyrec.llm.minmax import SimilarityConfig
from tallyrec.llm.near_dedup import find_near_duplicate_groups
from tallyrec.llm.site_templates import extract_main_text
from tallyrec.llm.tables import (
    load_pretrained_vocabulary,
    read_table,
    repartition_if_small,
    read_trusted_ids,
)
from tallyrec.scratch import new_scratch_path

NUM_SHARDS = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the email addresses, IP addresses, card and phone numbers in each document, and list all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(_format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after resharding to nine."""
    text_bytes = sanitize_text("text").cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    with_new_shard = doc_stats.withColumn(
        "grown_shard", sharding.compute_shard("doc_id", NUM_SHARDS + 1)
    )
    sharded = sharding.assign_shards(with_new_shard, NUM_SHARDS)
    return sharded.select(
        *doc_stats.columns, lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded bytes."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), load_pretrained_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned text digest."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = line_dedup.apply_bitmaps(
        documents,
        line_dedup.build_keep_bitmaps(repartition_if_small(documents)),
        counts=True,
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitize_text("text"), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its quality score against the trusted documents, and its kept flag."""
    documents = _read_documents(spark, data_dir)
    log_ratios = quality.fit_log_ratios(documents, read_trusted_ids(spark, data_dir))
    return quality.score_quality(documents, log_ratios).select(
        "doc_id", *quality.QUALITY_RESULT_TYPE.names
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, and read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string")) % 7
    scored = score_texts(
        _read_documents(spark, data_dir), learn_from=fold != 2
    ).withColumn("held_out", ~col("learned"))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site template and other boilerplate."""
    extracted = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_subtrees")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with different numbers, names and units."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        repartition_if_small(documents), read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_leaks(documents, leaks)
