import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyrec.llm import bpe, decontamination, line_dedup
from tallyrec.llm.columns import ARROW_BATCH_BYTES_KEY
from tallyrec.llm.tables import load_pretrained_vocabulary
from tallyrec.scratch import materialize
from tallyrec.session import session_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    add_extra_columns,
)
from tests.support import make_arrow_table, assert_rows

ITEM = generate_text(70, 20)
FOOTER = "all rights reserved"
CLEAN_DOCUMENTS = [(100 + n, generate_text(100 + n, 80)) for n in range(12)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a corpus with content for every stage to remove. The low-quality text is synthetically corrupted prose."""
    rows = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in CLEAN_DOCUMENTS]
    rows += [
        (1, "too short"),
        (2, generate_text(2, 200).replace(" ", " ## ")),
        (200, CLEAN_DOCUMENTS[0][1] + " copied"),
    ]
    rows += [(3, f"{generate_text(3, 80)} {ITEM}")]
    tables = {
        "documents": make_arrow_table(rows, DOCUMENTS_SCHEMA),
        "labels": make_arrow_table(
            [(doc_id, 1) for doc_id, _ in CLEAN_DOCUMENTS] + [(2, 0), (3, None)],
            "doc_id bigint, quality int",
        ),
        "benchmark": make_arrow_table([(0, ITEM)], "item_id bigint, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(rows, path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_df = bpe.decode(tokens_df, load_pretrained_vocabulary()).select(
        "doc_id", "decoded", "round_trip"
    )
    assert_rows(
        decoded_df, [(doc_id, text.encode(), True) for doc_id, text in CLEAN_DOCUMENTS]
    )
    assert all(
        len(np.frombuffer(row.token_ids, bpe.ID_TYPE)) == row.n_tokens
        for row in tokens_df.collect()
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, folder, name, stage
):
    docs_df = add_extra_columns(
        documents(spark, make_edge_case_documents()),
        "kept",
        "n_tokens",
        "decoded",
        "keep",
        "text_hash",
    )
    docs_df = docs_df.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    )
    result_df = stage(spark, docs_df, folder)
    dropped_counts = {"quality_rules": 8, "line_dedup": 3, "minhash_near_dedup": 1}
    assert result_df.count() == len(make_edge_case_documents()) - dropped_counts.get(
        name, 0
    )
    assert name == "byte_level_bpe" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), folder).collect() == []


def test_stage_sets_arrow_batch_size_unless_already_configured(spark, folder):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: "8m"}):
        corpus_pipeline.tokenize(spark, documents(spark, CLEAN_DOCUMENTS), folder)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "8m"
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        corpus_pipeline.tokenize(spark, documents(spark, CLEAN_DOCUMENTS), folder)
        assert int(spark.conf.get(ARROW_BATCH_BYTES_KEY)) == 2 << 20


def test_line_dedup_recomputes_n_chars(spark, folder):
    docs_df = documents(spark, [f"é{n}\n{FOOTER}" for n in range(10)]).withColumn(
        "n_chars", length("text")
    )
    assert_rows(
        corpus_pipeline.remove_shared_lines(spark, docs_df, folder),
        [(n, f"é{n}", 2) for n in range(10)],
    )


@pytest.mark.parametrize(
    ("module", "stage"),
    [
        (line_dedup, corpus_pipeline.remove_shared_lines),
        (decontamination, corpus_pipeline.remove_benchmark_leaks),
    ],
)
def test_native_stages_avoid_python_udfs_and_cross_joins(
    spark, folder, monkeypatch, module, stage
):
    plans = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    plans.append(
        get_executed_plan(
            stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
        )
    )
    assert len(plans) > 2
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "Loop")
    )
