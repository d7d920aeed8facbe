"""Quality filtering with two heuristic rules and a likelihood ratio over hashed n-grams (based on Xie et al., 2023).

Words, punctuation runs and their bigrams are hashed into a fixed number of buckets. One multinomial over the buckets
is fitted to trusted documents and one to the whole corpus. A document's score is its mean log-likelihood ratio per
n-gram. Texts are scanned twice and never shuffled; only each task's bucket counts are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tallyrec.llm import words
from tallyrec.llm.columns import (
    map_texts,
    unique_column_name,
    slice_texts_by_size,
    sanitize_text,
    with_struct_fields,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# In nats per n-gram. Drops texts whose n-grams are, on average, over a fifth rarer in trusted text than in the corpus.
MIN_SCORE = -0.25

QUALITY_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "log_ratio": pa.float64(),
    }
)

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_STARTS_WORD_CHARACTER = bytes(
    words.WHITESPACE_BYTE_CLASSES[byte] and byte & 0xC0 != 0x80 for byte in range(256)
)


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = 16,
    prior: float = 5.0,
    max_trusted: int = 200_000,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in trusted text to its probability in all ``documents``.

    With no trusted text, all log ratios are 0 and only the heuristic rules reject. Duplicate rows are each counted.

    :param trusted_ids: ``doc_id`` values of known high-quality documents. Null, duplicate and unknown ids are allowed.
    :param bucket_bits: the model uses ``2**bucket_bits`` buckets, which determines its size.
    :param prior: smoothing pseudocount added to both the observed and the expected trusted counts, so that rare
        n-grams have little effect on the score.
    :param max_trusted: maximum number of documents used to fit the trusted multinomial, sampled by id hash. This
        bounds the size of the id broadcast. The corpus multinomial always uses every document.
    """
    if not 1 <= bucket_bits <= 22 or prior <= 0:
        raise ValueError("bucket_bits must be from 1 to 22, and the prior positive")
    num_buckets = 1 << bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus_counts, trusted_counts = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            for chunk in slice_texts_by_size(batch["text"]):
                is_trusted = batch["trusted"][chunk].is_valid().to_numpy(False)
                for bucket_ids, offsets in _ngram_buckets(
                    batch["text"][chunk], bucket_bits
                ):
                    corpus_counts += np.bincount(bucket_ids, minlength=num_buckets)
                    trusted_counts += np.bincount(
                        bucket_ids[np.repeat(is_trusted, np.diff(offsets))],
                        minlength=num_buckets,
                    )
        nonzero = np.flatnonzero(corpus_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": corpus_counts[nonzero],
                "target": trusted_counts[nonzero],
            }
        )

    sampled_ids = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    labeled = texts.join(
        broadcast(sampled_ids.withColumn("trusted", lit(True))), "doc_id", "left"
    ).drop("doc_id")
    partial_counts = labeled.mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    buckets, corpus_counts, trusted_counts = (
        column.to_numpy() for column in totals.columns
    )

    log_ratios = np.zeros(num_buckets)
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    log_ratios[buckets] = np.log((trusted_counts + prior) / (expected_counts + prior))
    return log_ratios


def score_quality(
    documents: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add text statistics, a ``log_ratio`` score and a ``kept`` flag, computed over each document's full text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated trigrams. ``base_failed`` flags texts with too few words or too many repeated words. Any other text is
    kept if it scores at least ``min_score``, so identical texts get identical results.

    All rows are preserved. Null or empty texts get all zeros and fail. Existing columns of the same name are
    overwritten.
    """
    return with_struct_fields(documents, _quality_result_column(log_ratios, min_score))


def drop_low_quality(
    documents: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, with the input columns unchanged."""
    result_col = unique_column_name(documents, "verdict")
    return (
        documents.withColumn(result_col, _quality_result_column(log_ratios, min_score))
        .filter(col(result_col)["kept"])
        .drop(result_col)
    )


def _quality_result_column(log_ratios: np.ndarray, min_score: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        ngrams = _ngram_buckets(texts, len(log_ratios).bit_length() - 1)
        log_ratio_sum = sum(
            words.sums(log_ratios[bucket_ids], offsets)
            for bucket_ids, offsets in ngrams
        )
        score = log_ratio_sum / np.maximum(
            sum(np.diff(offsets) for _, offsets in ngrams), 1
        )
        stats = _compute_text_stats(texts)
        n_words = stats["n_words"]
        n_repeated = stats["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        stats |= {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "log_ratio": score,
        }
        return pa.record_batch(stats, pa.schema(QUALITY_RESULT_TYPE)).to_struct_array()

    return map_texts("text", QUALITY_RESULT_TYPE, lambda: score_batch)


def _ngram_buckets(
    texts: pa.Array, bucket_bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(bucket_ids, offsets)`` for the unigrams, then for the bigrams."""
    unigrams, offsets = words.word_hashes(texts, words.WORD_PUNCT_BYTE_CLASSES)
    bigrams, starts = words.ngram_hashes(unigrams, offsets, 2)
    ngrams = [(unigrams, offsets), (bigrams, np.searchsorted(starts, offsets))]
    return [
        ((hashes >> np.uint64(64 - bucket_bits)).view(np.int64), row_offsets)
        for hashes, row_offsets in ngrams
    ]


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    data, byte_offsets = words.flatten_text_bytes(texts)
    hashes, offsets = words.word_hashes(texts)

    def count_bytes(lookup_table: bytes) -> np.ndarray:
        return words.sums(
            np.frombuffer(data.translate(lookup_table), np.uint8), byte_offsets
        )

    def count_duplicate_lines(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    trigrams, starts = words.ngram_hashes(hashes, offsets, 3)
    row_trigram_hashes = words.chain_hash(
        trigrams, words.offsets_to_row_indices(offsets)[starts].view(np.uint64)
    )
    codes = pa.array(row_trigram_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": np.diff(offsets),
        "word_chars": count_bytes(_STARTS_WORD_CHARACTER),
        "n_symbols": count_bytes(_IS_SYMBOL),
        "n_dup_lines": np.array(
            [
                count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ),
        "n_repeat_words": words.sums(is_repeated, offsets),
    }
