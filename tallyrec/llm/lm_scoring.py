"""Document scoring with a byte-level context-tree language model and a word unigram baseline.

Both models are tables that grow with the corpus, so neither is collected or broadcast. Instead, the texts are split
into blocks, and each block emits its distinct grams and words with their training counts. These counts are aggregated
into the models, which are joined back so that each block is scored with only the entries it needs. A word produces one
row per block regardless of its frequency. Texts are shuffled in compressed form and decompressed one slice at a time.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyrec.limits import LimitConfig
from tallyrec.llm import context_tree, words
from tallyrec.llm.columns import (
    ARROW_SLICE_BYTES,
    arrow_batch_limit,
    low_memory_reads,
    release_memory,
    slice_texts_by_size,
    sanitize_text,
)
from tallyrec.scratch import materialize

# Maximum text size per block. Larger blocks duplicate fewer model entries. A block never spans input partitions.
BLOCK_BYTES = LimitConfig("spark.tallyrec.llm.blockBytes", 128 << 20)

# A block also ends at this many distinct grams and words, so high-cardinality text can't exhaust a task's memory.
BLOCK_ENTRIES = LimitConfig("spark.tallyrec.llm.blockEntries", 2_000_000)

_COUNTS_PER_MERGE = 8

# A block is identified by the partition id of the task that created it and its index within that task.
_BLOCK_KEYS = ["task", "block"]

# A block is stored as three row types that populate different columns: serialized texts, gram counts and word counts.
_BLOCK_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "block": pa.int32(),
        "texts": pa.binary(),
        "gram": pa.int64(),
        "word": pa.binary(),
        "count": pa.int64(),
    }
)

# End-of-text token for the unigram model. Words are never empty, so it can't collide with one.
_END_TOKEN = b""


def score_texts(
    documents: DataFrame, learn_from: Column | None = None, depth: int = 4
) -> DataFrame:
    """Train on the selected documents and score every document. Both models lowercase A-Z and predict end-of-text.

    Returns each row's ``doc_id``, whether it was used for training (``learned``), and:

    - ``score``, the text's log10 probability under the context-tree model, and its code length ``bits_per_byte``;
    - ``base_score``, its log10 probability under word unigrams with add-one smoothing and one out-of-vocabulary entry;
    - ``n_tokens``, its word count plus the end token; ``n_known``, how many were seen in training; and ``train_tokens``.

    A null or empty text consists of just the end token. Duplicate rows are not deduplicated for training or scoring,
    and the integer ids may be null. With no training data, every byte costs eight bits. Other columns are ignored.
    Empty input produces no rows.

    :param learn_from: predicate that selects the training rows, with null treated as false. Defaults to all rows.
    :param depth: maximum context length in bytes.
    """
    if depth not in context_tree.DEPTHS:
        raise ValueError(f"the depth must be in {context_tree.DEPTHS}, not {depth}")
    is_training = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    texts = documents.select(
        col("doc_id").cast("long"),
        is_training.alias("learned"),
        sanitize_text("text").alias("text"),
    )
    with arrow_batch_limit(documents.sparkSession), low_memory_reads(
        documents.sparkSession
    ):
        return materialize(_train_and_score(texts, depth))


def _train_and_score(texts: DataFrame, depth: int) -> DataFrame:
    blocks = materialize(_split_into_blocks(texts, depth))

    def select_block_rows(*columns: str) -> DataFrame:
        return blocks.where(col(columns[0]).isNotNull()).select(*_BLOCK_KEYS, *columns)

    gram_counts, word_counts = (
        materialize(
            select_block_rows(key, "count")
            .groupBy(key)
            .agg(F.sum("count").alias("count"))
        )
        for key in ("gram", "word")
    )
    known_words = word_counts.where(col("count") > 0)
    train_tokens, vocab_size = known_words.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    gram_entries = select_block_rows("gram").join(
        context_tree.log10_probabilities(gram_counts, depth), "gram"
    )
    entries = gram_entries.unionByName(
        select_block_rows("word").join(known_words, "word"), allowMissingColumns=True
    )
    n_tasks = (blocks.agg(F.max("task")).first()[0] or 0) + 1

    def group_by_block(df: DataFrame) -> GroupedData:
        # Both sides of the cogroup derive from the same table, so re-alias the columns to avoid ambiguous references.
        return (
            df.toDF(*df.columns).repartitionById(n_tasks, "task").groupBy(*_BLOCK_KEYS)
        )

    cogrouped = group_by_block(select_block_rows("texts")).cogroup(
        group_by_block(entries)
    )
    scored = cogrouped.applyInArrow(
        lambda block, block_entries: _score_block(block, block_entries, depth),
        "doc_id long, learned boolean, n_symbols long, score double, n_tokens long, n_known long, log10_counts double",
    )
    base_score = col("log10_counts") - col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return scored.withColumns(
        {
            "train_tokens": lit(train_tokens).cast("long"),
            "base_score": base_score,
            "bits_per_byte": -col("score") * math.log2(10) / col("n_symbols"),
        }
    ).drop("n_symbols", "log10_counts")


def _split_into_blocks(texts: DataFrame, depth: int) -> DataFrame:
    """Split each partition into blocks of serialized texts with their gram and word counts.

    The same task writes the texts and counts, so they stay consistent even if a retry picks different block boundaries.
    """
    max_bytes = BLOCK_BYTES.of(texts.sparkSession)
    max_entries = BLOCK_ENTRIES.of(texts.sparkSession)

    def build_block(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        block_bytes, partial_counts = 0, []
        for batch in slices:
            yield pa.table({"texts": [_serialize_slice(batch)]})
            for is_training in (True, False):
                partial_counts.append(
                    _count_grams_and_words(
                        batch["text"].filter(pc.equal(batch["learned"], is_training)),
                        depth,
                        is_training,
                    )
                )
            if (
                len(partial_counts) > _COUNTS_PER_MERGE
                or _count_entries(partial_counts) >= max_entries
            ):
                partial_counts = [_merge_counts(partial_counts)]
            block_bytes += batch.nbytes
            if (
                block_bytes >= max_bytes
                or _count_entries(partial_counts) >= max_entries
            ):
                break
        yield from _merge_counts(partial_counts)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_size(
                batch["text"], min(max_bytes, ARROW_SLICE_BYTES)
            )
        )
        lowercased = (
            batch.set_column(2, "text", pc.ascii_lower(batch["text"]))
            for batch in slices
        )
        for block_id, first_slice in enumerate(lowercased):
            for table in build_block(chain([first_slice], lowercased)):
                yield from _to_block_batches(
                    table, task=TaskContext.get().partitionId(), block=block_id
                )
        release_memory()

    return texts.mapInArrow(split_partition, from_arrow_schema(_BLOCK_SCHEMA))


def _to_block_batches(table: pa.Table, **block_keys: int) -> list[pa.RecordBatch]:
    """Convert rows of one type to block-schema batches, adding the block keys and filling missing columns with nulls."""
    columns = dict.fromkeys(_BLOCK_SCHEMA.names, pa.nulls(len(table))) | dict(
        zip(table.column_names, table.columns)
    )
    columns |= {
        column: pa.repeat(value, len(table)) for column, value in block_keys.items()
    }
    return pa.table(columns).cast(_BLOCK_SCHEMA).to_batches(max_chunksize=65_536)


def _serialize_slice(batch: pa.RecordBatch) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _count_grams_and_words(
    texts: pa.Array, depth: int, is_training: bool
) -> list[pa.Table]:
    """Count occurrences of each distinct gram and word. All counts are 0 unless ``is_training`` is true."""
    grams, gram_counts = np.unique(
        context_tree.extract_grams(texts, depth)[0], return_counts=True
    )
    tokens, _ = words.split_words(texts)
    distinct_words = pa.concat_arrays(
        [tokens.dictionary, pa.array([_END_TOKEN], tokens.dictionary.type)]
    )
    word_counts = np.append(np.bincount(tokens.indices.to_numpy()), len(texts))
    return [
        pa.table({"gram": grams, "count": gram_counts * is_training}),
        pa.table({"word": distinct_words, "count": word_counts * is_training}),
    ]


def _count_entries(partial_counts: list[list[pa.Table]]) -> int:
    return sum(map(len, chain.from_iterable(partial_counts)))


def _merge_counts(partial_counts: list[list[pa.Table]]) -> list[pa.Table]:
    """Merge results from :func:`_count_grams_and_words` by summing the counts for each gram and word."""
    totals = []
    for key, tables in zip(("gram", "word"), zip(*partial_counts)):
        combined = pa.concat_tables(tables)
        keys = combined[key].combine_chunks().dictionary_encode()
        counts = np.bincount(
            keys.indices.to_numpy(), combined["count"].to_numpy()
        ).astype(np.int64)
        totals.append(pa.table({key: keys.dictionary, "count": counts}))
    return totals


def _score_block(block: pa.Table, entries: pa.Table, depth: int) -> pa.Table:
    gram_entries = entries.select(["gram", "log10_p"]).drop_null().sort_by("gram")
    known_grams, log10_p = (column.to_numpy() for column in gram_entries.columns)
    word_entries = entries.select(["word", "count"]).drop_null()
    word_counts = dict(
        zip(word_entries["word"].to_numpy(), word_entries["count"].to_numpy().tolist())
    )
    end_token_count = word_counts.get(_END_TOKEN, 0)

    def score_batch(batch: pa.RecordBatch) -> pa.Table:
        grams, gram_offsets = context_tree.extract_grams(batch["text"], depth)
        grams = pa.array(grams).dictionary_encode()
        gram_scores = log10_p[
            np.searchsorted(known_grams, grams.dictionary.to_numpy())
        ][grams.indices.to_numpy()]
        tokens, offsets = words.split_words(batch["text"])
        counts = np.array(
            [word_counts.get(word, 0) for word in tokens.dictionary.to_numpy(False)],
            np.int64,
        )
        counts = counts[tokens.indices.to_numpy()]
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "learned": batch["learned"],
                "n_symbols": np.diff(gram_offsets),
                "score": words.sums(gram_scores, gram_offsets),
                "n_tokens": np.diff(offsets) + 1,
                "n_known": words.sums(counts > 0, offsets) + (end_token_count > 0),
                "log10_counts": words.sums(np.log10(counts + 1.0), offsets)
                + math.log10(end_token_count + 1),
            }
        )

    batches = (
        batch
        for serialized in block["texts"]
        for batch in pa.ipc.open_stream(serialized.as_buffer())
    )
    return pa.concat_tables(map(score_batch, batches))
