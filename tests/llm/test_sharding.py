import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyrec.llm import queries
from tallyrec.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    compute_shard,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    read_fixture_rows,
    add_extra_columns,
)
from tests.support import assert_rows, data_dir


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key % 2**64, shards) for key in keys.tolist()
    ]


def test_adding_shard_reassigns_rows_evenly_and_only_to_new_shard(spark):
    reassigned_counts = (
        find_reassigned_rows(spark.range(45_000).toDF("doc_id"), 8, 9)
        .groupBy("shard", "grown_shard")
        .count()
        .collect()
    )
    assert {row.grown_shard for row in reassigned_counts} == {8}
    assert len(reassigned_counts) == 8 and all(
        525 < row["count"] < 725 for row in reassigned_counts
    )


def test_handles_edge_cases_hot_key_and_column_collisions(spark):
    rows = make_edge_case_documents() + [(None, f"text {n % 7}") for n in range(40)]
    docs_df = add_extra_columns(documents(spark, rows), "shard", "slot", "_draw_0")
    sharded_df = assign_shards(docs_df, 3)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assignments = sharded_df.drop("text").collect()
    assert_contiguous_slots(assignments)
    assert len({row.shard for row in assignments if row.doc_id is None}) == 1
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_assignment_is_independent_of_partitioning_and_integer_key_width(spark):
    df = spark.range(300).toDF("doc_id")
    assert_rows(assign_shards(df.repartition(5), 4), assign_shards(df, 4))
    int_key_df = df.withColumn("narrow", col("doc_id").cast("int"))
    assert int_key_df.filter(
        compute_shard("doc_id", 4) != compute_shard("narrow", 4)
    ).isEmpty()


def test_rejects_zero_shards():
    with pytest.raises(ValueError):
        compute_shard("doc_id", 0)


def test_document_shards_query_assigns_every_document(spark):
    rows_by_id = collect_by_id(queries.document_shards(spark, data_dir("sf0.001")))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_fixture_rows("sf0.001", "documents")
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows_by_id.items()
    } == {doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()}
    assert_contiguous_slots(rows_by_id.values())
    assert {row["shard"] for row in rows_by_id.values()} == set(range(8))
    assert all(
        row["law"] == "key" and row["grown_shard"] in (row["shard"], 8)
        for row in rows_by_id.values()
    )
