import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tallyrec.llm import queries
from tallyrec.llm.quality import (
    QUALITY_RESULT_TYPE,
    drop_low_quality,
    fit_log_ratios,
    score_quality,
)
from tallyrec.llm.tables import read_table
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_fixture_rows,
    add_extra_columns,
    split_into_words,
)
from tests.support import assert_rows, data_dir, table


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def ids(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def test_edge_cases_use_only_base_rules_without_trusted_documents(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    edge_cases = [
        distinct_words,
        distinct_words[:49],
        ["a"] * 25 + distinct_words[:25],
        ["a"] * 26 + distinct_words[:25],
    ]
    edge_cases.append(["#a|\n#a|\n \n \n#a| "])
    rows = make_edge_case_documents() + [
        (20 + n, " ".join(words)) for n, words in enumerate(edge_cases)
    ]
    docs_df = add_extra_columns(documents(spark, rows), "kept", "n_words", "trusted")
    scored_df = score_quality(
        docs_df, fit_log_ratios(docs_df, ids(spark, [None, 12345]))
    )
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
            0.0,
        )
        for doc_id, text in rows
    ]
    assert_rows(scored_df.select("doc_id", *QUALITY_RESULT_TYPE.names), expected)


def test_score_is_mean_ngram_log_ratio(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + list(pairwise(tokens))

    texts = ["the cat sat, the dog sat", "the dog ran", "buy!! buy!! the pills!!"]
    raw_counts, target_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts, texts[:2])
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        [
            math.log((target_counts[ngram] + 0.5) / (raw_counts[ngram] * scale + 0.5))
            for ngram in extract_ngrams(text)
        ]
        for text in texts
    ]
    log_ratios = fit_log_ratios(
        documents(spark, texts), ids(spark, [0, 1, 1]), bucket_bits=18, prior=0.5
    )
    scored_df = score_quality(documents(spark, texts), log_ratios).select(
        "doc_id", "log_ratio"
    )
    assert_rows(
        scored_df,
        [(doc_id, sum(terms) / len(terms)) for doc_id, terms in enumerate(expected)],
    )


def test_drops_low_quality_text_that_passes_base_rules(spark):
    # The low-quality samples are synthetically corrupted prose.
    texts = (
        [generate_text(n, 80) for n in range(60)]
        + [generate_text(n, 80).replace(" ", " ~~ ") for n in range(60, 66)]
        + [None]
    )
    docs_df = add_extra_columns(documents(spark, texts), "kept")
    filtered_df = drop_low_quality(
        docs_df, fit_log_ratios(docs_df, ids(spark, range(40)), max_trusted=25)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(60)])


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(empty_df, fit_log_ratios(empty_df, ids(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predictions_match_held_out_labels(spark, scale):
    labels = read_fixture_rows(scale, "labels")
    random.Random(0).shuffle(labels)
    docs_df = read_table(spark, data_dir(scale), "documents")
    trusted_df = ids(
        spark, [label["doc_id"] for label in labels[::2] if label["quality"]]
    )
    scores_by_id = collect_by_id(
        score_quality(docs_df, fit_log_ratios(docs_df, trusted_df)).drop("text")
    )
    held_out = [
        (label["quality"], scores_by_id[label["doc_id"]]) for label in labels[1::2]
    ]
    matches = [
        row["kept"] == bool(quality)
        for quality, row in held_out
        if not row["base_failed"]
    ]
    assert sum(matches) >= 0.98 * len(matches)


def test_quality_query_matches_reference_metrics(spark):
    result_df = queries.quality_verdicts(spark, data_dir("sf0.001"))
    expected = [
        (row["doc_id"], *reference_quality_metrics(row["text"]))
        for row in read_fixture_rows("sf0.001", "documents")
    ]
    assert_rows(
        result_df.filter("NOT (base_failed AND kept)").drop("kept", "log_ratio"),
        expected,
    )
