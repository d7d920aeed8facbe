"""Line-level deduplication across documents, using only DataFrame functions.

Lines are shuffled as 128-bit hashes. They are range-partitioned by hash and document, then sorted by those keys and
position, so even a line that makes up a third of the corpus is spread over many partitions. A single streaming pass
selects each line's first occurrence per document, and these are counted to get its document frequency. The result is a
run-length encoded keep bitmap per document, which is small enough to store and is applied to the texts on demand.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_prepend,
    broadcast,
    btrim,
    col,
    collect_set,
    count,
    flatten,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tallyrec.limits import LimitConfig
from tallyrec.llm.columns import WHITE_SPACE, once, unique_column_name, sanitize_text
from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize

# Broadcast threshold for the bitmaps' in-memory size. Above it, the join shuffles the texts.
BITMAP_BROADCAST_BYTES = LimitConfig(
    "spark.tallyrec.llm.bitmapBroadcastBytes", 64 << 20
)

# Estimated size of a bitmap in a join's hash table, and the additional size per run.
_BITMAP_BYTES, _RUN_BYTES = 192, 32

# The text hash distinguishes documents with duplicate or null ids.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_KEYS = ["hash_high", "hash_low"]


def build_keep_bitmaps(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing A-Z. A non-blank
    line that occurs in at least ``min_documents`` documents is dropped from all of them.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep``, which lists the bitmap's runs of ones,
    each as a zero-based ``start`` line and a ``length``.

    A null or empty text counts as one blank line. Rows with the same id and text count as one document and produce one
    row, and null is a valid id. Other columns are ignored. Empty input produces no rows.

    :param keep_first: keep the first occurrence of each shared line, ordered by document id and then position.
    """
    if min_documents < 2:
        raise ValueError(
            f"a shared line is in at least 2 documents, not {min_documents}"
        )
    lines = materialize(_explode_line_hashes(documents))
    occurrence_key = struct(*_DOCUMENT_KEYS, "position")

    occurrence_window = Window.partitionBy(*_LINE_KEYS, *_DOCUMENT_KEYS).orderBy(
        "position"
    )
    first_occurrences = (
        lines.filter(col("hash_high").isNotNull())
        .repartitionByRange(*_LINE_KEYS, *_DOCUMENT_KEYS)
        .sortWithinPartitions(*_LINE_KEYS, *_DOCUMENT_KEYS, "position")
        .withColumn("previous", lag("position").over(occurrence_window))
        .filter(col("previous").isNull())
    )
    keep_first_aggs = [F.min(occurrence_key).alias("spared")] if keep_first else []
    doc_frequencies = first_occurrences.groupBy(*_LINE_KEYS).agg(
        count("*").alias("n_documents"), *keep_first_aggs
    )
    shared_lines = materialize(
        doc_frequencies.filter(col("n_documents") >= min_documents).drop("n_documents")
    )

    dropped_lines = skew_join(
        lines.filter(col("hash_high").isNotNull()), shared_lines, _LINE_KEYS
    )
    if keep_first:
        dropped_lines = dropped_lines.filter(occurrence_key != col("spared"))
    # A sentinel after the last line closes the final run and ensures documents with no dropped lines still get a row.
    sentinels = lines.filter("is_last").select(
        *_DOCUMENT_KEYS, (col("position") + 1).alias("position")
    )
    gaps = (
        dropped_lines.select(sentinels.columns)
        .union(sentinels)
        .groupBy(*_DOCUMENT_KEYS)
    )
    return gaps.agg(sort_array(collect_set("position")).alias("gaps")).select(
        *_DOCUMENT_KEYS,
        array_max("gaps").cast("long").alias("n_lines"),
        (size("gaps") - 1).cast("long").alias("n_dropped"),
        _runs_between(col("gaps")).alias("keep"),
    )


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, counts: bool = False
) -> DataFrame:
    """Filter the lines of each text using its keep bitmap.

    All rows and columns are preserved. A null text stays null, a text with every line dropped becomes empty, and a text
    without a bitmap is unchanged.

    :param counts: also add or replace the ``n_lines`` and ``n_dropped`` columns.
    """
    temp_name = unique_column_name(documents, "bitmap")
    bitmap = col(temp_name)
    join_condition = col("doc_id").eqNullSafe(bitmap["doc_id"]) & (
        xxhash64("text") == bitmap["text_hash"]
    )
    joined = documents.join(
        bitmaps.select(struct("*").alias(temp_name)), join_condition, "left"
    )

    def rebuild_text(lines: Column) -> Column:
        runs = transform(
            bitmap["keep"], lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    text = when(bitmap["n_dropped"] > 0, once(_split_lines(), rebuild_text)).otherwise(
        col("text")
    )
    count_cols = {name: bitmap[name] for name in ("n_lines", "n_dropped") if counts}
    return joined.withColumns({"text": text, **count_cols}).drop(temp_name)


def drop_shared_lines(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove lines shared across documents, using :func:`build_keep_bitmaps` and :func:`apply_bitmaps`.

    The bitmaps are broadcast if they fit in ``BITMAP_BROADCAST_BYTES``, to avoid shuffling the much larger texts.
    """
    bitmaps = materialize(
        build_keep_bitmaps(documents, min_documents, keep_first).filter(
            col("n_dropped") > 0
        )
    )
    estimated_bytes = (
        bitmaps.agg(
            F.sum(_BITMAP_BYTES + _RUN_BYTES * size("keep").cast("long"))
        ).first()[0]
        or 0
    )
    can_broadcast = estimated_bytes <= BITMAP_BROADCAST_BYTES.of(documents.sparkSession)
    return apply_bitmaps(documents, broadcast(bitmaps) if can_broadcast else bitmaps)


def _split_lines() -> Column:
    return split(sanitize_text("text"), "\n")


def _explode_line_hashes(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per line, with hashes in place of the text. Blank lines have null hashes."""
    split_docs = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), _split_lines().alias("lines")
    )
    with_last_index = split_docs.withColumn("last", size("lines") - 1)
    lines = with_last_index.select(
        *_DOCUMENT_KEYS, "last", posexplode_outer("lines").alias("position", "line")
    )
    normalized_line = translate(
        btrim("line", lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase
    )
    hashes = [
        when(col("key") != "", xxhash64(lit(name), "key")).alias(name)
        for name in _LINE_KEYS
    ]
    is_last = (col("position") == col("last")).alias("is_last")
    return lines.withColumn("key", normalized_line).select(
        *_DOCUMENT_KEYS, "position", is_last, *hashes
    )


def _runs_between(gaps: Column) -> Column:
    def build_run(prev_gap: Column, next_gap: Column) -> Column:
        return struct(
            (prev_gap + 1).alias("start"), (next_gap - prev_gap - 1).alias("length")
        )

    return F.filter(
        zip_with(array_prepend(gaps, -1), gaps, build_run),
        lambda run: run["length"] > 0,
    )
