import math
import random
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyrec.llm import queries
from tallyrec.llm.context_tree import GROUP_GRAMS, log10_probabilities
from tallyrec.llm.lm_scoring import BLOCK_BYTES, BLOCK_ENTRIES, score_texts
from tallyrec.session import session_settings
from tests.llm.support import (
    ascii_lower,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_fixture_rows,
    add_extra_columns,
    split_into_words,
)
from tests.support import assert_rows, data_dir, table


class ReferenceCTWModel:
    """The original context-tree weighting (CTW) algorithm: one sequential update per bit, along one path of the tree."""

    def __init__(self, depth: int, texts: list[str]):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_odds = defaultdict(float)
        for text in texts:
            self.log10_probability(text, learn=True)

    def log10_probability(self, text: str | None, learn: bool = False) -> float:
        data = b"\xff" * self.depth + ascii_lower(text).encode() + b"\xff"
        total = 0.0
        for position in range(self.depth, len(data)):
            bits = f"{data[position]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                probability = None
                for context_length in range(self.depth, -1, -1):
                    node = bits[:bit_index], data[position - context_length : position]
                    estimate = (self.counts[node][bit] + 0.5) / (
                        sum(self.counts[node]) + 1
                    )
                    child_probability = probability or estimate
                    weight = (1 + math.tanh(self.log_odds[node] / 2)) / 2
                    probability = weight * estimate + (1 - weight) * child_probability
                    if learn:
                        self.counts[node][bit] += 1
                        self.log_odds[node] += math.log(estimate / child_probability)
                total += math.log10(probability)
        return total


def reference_unigram_stats(train_texts: list[str], text: str | None) -> tuple:
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*split_into_words(ascii_lower(train_text)), None]
    )
    token_counts = [
        counts[token] for token in [*split_into_words(ascii_lower(text)), None]
    ]
    score = sum(
        math.log10((count + 1) / (counts.total() + len(counts) + 1))
        for count in token_counts
    )
    return (
        len(token_counts),
        sum(count > 0 for count in token_counts),
        counts.total(),
        score,
    )


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_sequential_ctw_regardless_of_partitioning(spark, depth):
    texts = [generate_text(n, 25) for n in range(12)] + [
        "A" * 300,
        None,
        "",
        "É 😀\x00\n x",
        "never seen: zq",
    ]
    train_mask = [doc_id % 4 != 0 for doc_id in range(len(texts))]
    model = ReferenceCTWModel(
        depth, [text for text, is_train in zip(texts, train_mask) if is_train]
    )
    with session_settings(spark, {BLOCK_BYTES.key: 400, GROUP_GRAMS.key: 100}):
        result = score_texts(documents(spark, texts), col("doc_id") % 4 != 0, depth)
        expected = [
            (doc_id, train_mask[doc_id], model.log10_probability(text))
            for doc_id, text in enumerate(texts)
        ]
        assert_rows(result.select("doc_id", "learned", "score"), expected)


def test_block_entry_limit_does_not_change_scores(spark):
    corpus = documents(spark, [generate_text(n, 25) for n in range(40)]).coalesce(1)
    expected = score_texts(corpus).toArrow()
    with session_settings(
        spark,
        {BLOCK_ENTRIES.key: 900, "spark.sql.execution.arrow.maxRecordsPerBatch": 1},
    ):
        assert_rows(score_texts(corpus), expected)


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    rng = random.Random(1)
    max_counts = {5: 9, 6: 10**13}
    counts = [
        (byte << 24 | context, rng.choice([0, 0, 1, max_counts[context]]))
        for context in max_counts
        for byte in range(256)
    ]
    result = log10_probabilities(table(spark, counts, "gram long, count long"), 3)
    assert_rows(
        result.groupBy(col("gram") % 256).agg(F.sum(F.pow(10, "log10_p"))),
        [(5, 1.0), (6, 1.0)],
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = make_edge_case_documents()
    corpus = add_extra_columns(
        documents(spark, rows), "learned", "score", "block", "gram"
    )
    result = score_texts(corpus, col("doc_id") != 6).filter(
        "score < 0 AND bits_per_byte > 0"
    )
    train_texts = [text for doc_id, text in rows if doc_id not in (6, None)]
    expected = [
        (doc_id, *reference_unigram_stats(train_texts, text)) for doc_id, text in rows
    ]
    assert_rows(
        result.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result = score_texts(documents(spark, ["some text", None]), lit(False))
    assert_rows(
        result.select("bits_per_byte", "base_score", "train_tokens"),
        [(8.0, 0.0, 0)] * 2,
    )
    assert score_texts(documents(spark, [])).collect() == []


def test_query_compresses_held_out_text(spark):
    rows_by_id = collect_by_id(
        queries.language_model_scores(spark, data_dir("sf0.001"))
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_fixture_rows("sf0.001", "documents")
    }
    held_out = sorted(
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert (
        rows_by_id.keys() == texts.keys()
        and sorted(key for key, row in rows_by_id.items() if row["held_out"])
        == held_out
    )
    assert mean(rows_by_id[doc_id]["bits_per_byte"] for doc_id in held_out) < 2.8

    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    row = rows_by_id[held_out[0]]
    stats = row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]
    assert stats == pytest.approx(
        reference_unigram_stats(train_texts, texts[held_out[0]])
    )
