import random
from collections import defaultdict

import pytest

from tallyrec.llm import queries, queries_sql
from tallyrec.llm.columns import WHITE_SPACE
from tallyrec.llm.line_dedup import (
    BITMAP_BROADCAST_BYTES,
    drop_shared_lines,
    build_keep_bitmaps,
)
from tallyrec.session import session_settings
from tests.llm.support import (
    ascii_lower,
    assert_matches_corpus_sql,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    add_extra_columns,
)
from tests.support import assert_rows, data_dir


def reference_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    docs_by_line = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            docs_by_line[ascii_lower(line).strip(WHITE_SPACE)].add(row)
    docs_by_line[""] = set()

    def should_keep(line):
        return len(docs_by_line[ascii_lower(line).strip(WHITE_SPACE)]) < min_documents

    return [
        (doc_id, text and "\n".join(filter(should_keep, text.split("\n"))))
        for doc_id, text in rows
    ]


def test_bitmaps_run_length_encode_kept_lines(spark):
    texts = ["a\nb\n MENU\t\nc\nmenu\nmenu", "Menu", "twice\ntwice\n\nÉ", "é\n", None]
    assert_rows(
        build_keep_bitmaps(documents(spark, texts), min_documents=2).drop("text_hash"),
        [
            (0, 6, 3, [(0, 2), (3, 1)]),
            (1, 1, 1, []),
            (2, 4, 0, [(0, 4)]),
            (3, 2, 0, [(0, 2)]),
            (4, 1, 0, [(0, 1)]),
        ],
    )


def test_keep_first_preserves_first_occurrence(spark):
    rows = [(5, "x\nshared"), (3, "y\nSHARED\nshared"), (9, "shared\nz")]
    result = drop_shared_lines(documents(spark, rows), min_documents=2, keep_first=True)
    assert_rows(result, [(5, "x"), (3, "y\nSHARED"), (9, "z")])


def test_handles_edge_cases_skew_and_column_name_collisions(spark, any_limits):
    rng = random.Random(5)
    lines = (
        ["hot"] * 30
        + ["", " ", "HOT\r", " hot", "one"]
        + [f"line {n}" for n in range(200)]
    )
    rows = make_edge_case_documents() + [
        (100 + n, "\n".join(rng.choices(lines, k=8))) for n in range(90)
    ]
    rows += [
        (None, "hot\nnameless"),
        (100, "same id\nhot"),
        (99, "\n".join(f"hot\nown {n}" for n in range(10_000))),
    ]
    corpus = add_extra_columns(
        documents(spark, rows),
        "keep",
        "n_dropped",
        "text_hash",
        "position",
        "_bitmap_0",
    )
    result = drop_shared_lines(corpus, min_documents=4)
    assert result.dtypes == corpus.dtypes
    assert_rows(
        result.filter("keep = 'clutter'").select("doc_id", "text"),
        reference_line_dedup(rows, 4),
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_bitmaps_are_broadcast_only_within_size_limit(spark, limit, join):
    rows = [
        (1, "\n".join(f"shared\nown {n}" for n in range(100))),
        (None, "shared\nnameless"),
        (3, None),
    ]
    with session_settings(
        spark,
        {BITMAP_BROADCAST_BYTES.key: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        result = drop_shared_lines(documents(spark, rows), min_documents=2)
        assert join in get_executed_plan(result)
        assert_rows(result, reference_line_dedup(rows, 2))


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError):
        build_keep_bitmaps(documents(spark, []), min_documents=1)


def test_query_matches_reference_sql(spark):
    corpus_dir = data_dir("sf0.01")
    assert_matches_corpus_sql(
        queries.shared_lines(spark, corpus_dir), corpus_dir, queries_sql.SHARED_LINES
    )
