"""Decontamination tests. The benchmark questions and people in this file are fictional."""

import re

from tallyrec.llm import queries
from tallyrec.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_fixture_rows,
    add_extra_columns,
)
from tests.support import assert_rows, data_dir, table

QUESTION_TEMPLATE = "{0} walks {2} {3} with {1} and buys {4} apples. Later {5} gives {6} apples to {7}. How far did {8} walk?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mia", "Tom", 3, "km", 12, "Mia", 12, "Tom", "Mia"
)


def benchmark(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def test_question_variants_match_only_with_consistent_substitutions(spark):
    texts = [
        f"one two {ORIGINAL_QUESTION} more",
        QUESTION_TEMPLATE.format(
            "Zoé", "Li", "1,250.5", "miles", 7, "Zoé", 7, "Li", "Zoé"
        ),
        QUESTION_TEMPLATE.format("Zoé", "Li", 5, "miles", 5, "Zoé", 5, "Li", "Zoé"),
        ORIGINAL_QUESTION.upper().replace(" ", " -\n"),
        ORIGINAL_QUESTION.title(),
        QUESTION_TEMPLATE.format("Zoé", "Li", 5, "miles", 7, "Ann", 7, "Li", "Zoé"),
        QUESTION_TEMPLATE.format("Zoé", "Li", 5, "miles", 7, "Zoé", 8, "Li", "Zoé"),
        QUESTION_TEMPLATE.format("Zoé", "Zoé", 5, "miles", 7, "Zoé", 7, "Zoé", "Zoé"),
        QUESTION_TEMPLATE.format(1, 2, "Ann", "dogs", "Bob", 1, "Bob", 2, 1),
    ]
    corpus = documents(spark, texts)
    items = benchmark(spark, [(9, ORIGINAL_QUESTION)])
    leaks = find_leaks(corpus, items).drop("text_hash")
    assert_rows(
        leaks,
        [
            (0, 9, 2, 22, 0),
            (1, 9, 0, 22, 9),
            (2, 9, 0, 22, 9),
            (3, 9, 0, 22, 0),
            (4, 9, 0, 22, 0),
        ],
    )
    assert_rows(
        find_leaks(corpus, items, max_conflicts=1).select("doc_id"),
        [(n,) for n in range(8)],
    )


def test_handles_partial_passages_short_items_and_number_lists(spark):
    words = generate_text(5, 40).split()
    items = [
        (1, " ".join(words)),
        (2, "name the largest blue animal"),
        (3, "Yes"),
        (4, "1 2 3 4 5 6 7 8 9 10"),
    ]
    texts = [
        " ".join(words[10:18]),
        " ".join(words[10:17]),
        "so name the largest blue animal",
        "name the largest blue",
    ]
    texts += ["Yes", "11 12 13 14 15 16 17 18 19 20", "count 1 2 3 4 5 6 7 8 9 10"]
    leaks = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert_rows(
        leaks.select("doc_id", "item_id", "n_tokens"),
        [(0, 1, 8), (2, 2, 5), (6, 4, 10)],
    )


def test_handles_edge_cases_skew_and_column_name_collisions(spark, any_limits):
    contaminated = [
        (None, ORIGINAL_QUESTION),
        (50, f"{generate_text(6, 50_000)} {ORIGINAL_QUESTION}"),
        (51, ORIGINAL_QUESTION),
        (51, ORIGINAL_QUESTION),
        (7, ORIGINAL_QUESTION),
    ]
    contaminated += [
        (100 + n, f"{generate_text(n, 5)} {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}")
        for n in range(30)
    ]
    corpus = add_extra_columns(
        documents(spark, make_edge_case_documents() + contaminated),
        "words",
        "text_hash",
        "item_id",
        "document",
    )
    items = add_extra_columns(
        benchmark(
            spark,
            [(None, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION), (2, None), (3, "")],
        ),
        "doc_id",
        "width",
    )
    leaks = find_leaks(corpus, items)
    expected = [(doc_id, False, 0, 0) for doc_id, _ in make_edge_case_documents()] + [
        (doc_id, True, 1, 22) for doc_id, _ in contaminated
    ]
    assert_rows(flag_leaks(corpus, leaks), expected)
    clean_df = drop_leaks(corpus, leaks)
    assert clean_df.dtypes == corpus.dtypes
    assert_rows(clean_df.select("doc_id", "text"), make_edge_case_documents())


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, ORIGINAL_QUESTION)])
    ).isEmpty()
    assert find_leaks(
        documents(spark, [ORIGINAL_QUESTION]), benchmark(spark, [])
    ).isEmpty()


def test_query_flags_exactly_the_documents_with_8gram_overlap(spark):
    def get_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(
        *(get_ngrams(item["text"]) for item in read_fixture_rows("sf0.01", "benchmark"))
    )
    expected = [
        (row["doc_id"], not benchmark_ngrams.isdisjoint(get_ngrams(row["text"])))
        for row in read_fixture_rows("sf0.01", "documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, data_dir("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
