"""Tests for the per-task memory usage and shuffle volume of sparse products."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyrec.functions.arrays import encode
from tallyrec.functions.parcels import Lists, pack_posting_lists
from tallyrec.functions.tiles import CARRIED_COLUMN, Tile
from tallyrec.limits import TILE_PRODUCTS
from tallyrec.operators import sparse_product
from tallyrec.session import session_settings
from tests.support import assert_rows, table
from tests.test_parcels import (
    ENTRY_SCHEMA,
    PACKED_BLOCK_SCHEMA,
    make_index,
    parcels_of,
    make_star_ratings_index,
)

# Keep references to the memory pools: each must outlive every buffer allocated from it.
TRACKING_MEMORY_POOLS = []


def test_large_k_spreads_output_across_more_tiles(spark):
    vectors = spark.range(2_100).selectExpr("id", "id % 100 AS feature", "1d AS value")
    with session_settings(spark, {TILE_PRODUCTS.key: 160_000}):
        result = sparse_product.multiply(vectors, vectors, k=20).select(
            spark_partition_id().alias("task")
        )
        rows_per_task = [
            row_count for _, row_count in result.groupBy("task").count().collect()
        ]
    assert sum(rows_per_task) == 2_100 * 20
    assert max(rows_per_task) <= 10_000


def count_shuffled_rows(plan) -> int:
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the number of rows shuffled by each ``collect()`` call, with automatic broadcast joins disabled."""
    dataframe_cls = type(spark.range(1))
    counts = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        result = original_collect(df)
        counts.append(count_shuffled_rows(df._jdf.queryExecution().executedPlan()))
        return result

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield counts


def test_measure_workload_does_not_shuffle_entries(spark, shuffled):
    vectors = spark.range(0, 20_000, 1, 2).selectExpr(
        "id div 100 AS id", "id % 200 AS feature", "1d AS value"
    )
    workload = sparse_product.measure_workload(vectors, vectors)
    assert 0 < sum(shuffled) < 2_000
    assert (workload.probe_entries, workload.products) == (20_000, 2_000_000)
    assert (workload.heaviest_probe, workload.longest_list) == (10_000, 100)


def measure_peak_memory(func):
    """Call ``func`` and return its result and the sum of its peak NumPy and peak Arrow allocations, in bytes."""
    original_pool = pa.default_memory_pool()
    TRACKING_MEMORY_POOLS.append(pool := pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(pool)
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] + pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)


def count_products(probes: pa.Table, posting_lists: Lists) -> int:
    return sum(
        pairs.n_common.sum()
        for part in Tile.in_parts(probes, posting_lists, True)
        for pairs in part.sums()
    )


def test_encoding_candidate_ids_for_heavy_rater_uses_bounded_memory():
    posting_lists = Lists(parcels_of(make_star_ratings_index(300_000)), ENTRY_SCHEMA)
    ones = np.ones(6_000)
    probes = make_index(np.arange(6_000), [7] * 6_000, ones, ones)
    products, peak_bytes = measure_peak_memory(
        lambda: count_products(probes, posting_lists)
    )
    assert products == 300_000
    assert peak_bytes < 160 * products


@pytest.mark.parametrize(
    "ids",
    [
        pa.array([], pa.int64()),
        pa.array([5, -3, 5, 0, 127, -128], pa.int8()),
        pa.array([7_000_000_001, 4, -9, 4]),
        pa.array([2**61 - 1, 0, 2**61 - 1]),
        pa.array([2**63 - 1, -(2**63), 0, 2**63 - 1]),
        pa.array(["b", "a", "b"]),
    ],
)
def test_encode_builds_sorted_dictionary_for_any_id_width(ids):
    dictionary, indices = encode(ids)
    assert dictionary == pa.array(sorted(set(ids.to_pylist())), ids.type)
    assert dictionary.take(indices) == ids


def test_one_partition_per_tile_for_large_tile_counts(spark):
    vectors = spark.range(10).selectExpr("id", "id % 2 AS feature", "1d AS value")
    workload = sparse_product.Workload(10, 1_000 * TILE_PRODUCTS.default - 1, 5, 5)
    assert (
        sparse_product.multiply(vectors, vectors, load=workload).rdd.getNumPartitions()
        == 1_000
    )


@pytest.fixture
def tiles_dealt(monkeypatch):
    """Record each DataFrame partitioned by tile, with its tile count. A product's probe entries come first."""
    calls = []
    original_grouped = sparse_product._grouped

    def grouped_spy(df, partition_column, num_partitions):
        if partition_column == "tile":
            calls.append((df, num_partitions))
        return original_grouped(df, partition_column, num_partitions)

    monkeypatch.setattr(sparse_product, "_grouped", grouped_spy)
    return calls


def products_per_tile(vectors, partition_calls) -> float:
    sparse_product.multiply(
        vectors, vectors, load=sparse_product.Workload(1_000, 10**10, 50, 50)
    )
    return 10**10 / partition_calls[-1][1]


def test_tile_size_shrinks_with_many_carried_entries(spark, tiles_dealt):
    hot_entries_expr = (
        "transform(sequence(1L, 16L), feature -> struct(feature, 1d AS value))"
    )
    vectors = spark.range(100).selectExpr(
        "id",
        "id % 2 AS feature",
        "1d AS value",
        f"{hot_entries_expr} AS {CARRIED_COLUMN}",
    )
    carried_bytes = vectors.toArrow()[CARRIED_COLUMN].nbytes / 100
    assert 2**27 < carried_bytes * products_per_tile(vectors, tiles_dealt) < 1.1 * 2**28


@pytest.mark.parametrize("ids", ["id * 199", "xxhash64(id)"])
def test_tile_size_shrinks_with_incompressible_values(spark, tiles_dealt, ids):
    column_exprs = f"{ids} AS id", "rand(1) AS value", "1 + rand(99) AS norm"
    vectors = spark.range(20_000).selectExpr("id % 400 AS feature", *column_exprs)
    entry_bytes = parcels_of(make_index(*vectors.toArrow().columns)).nbytes / 20_000
    assert 2**27 < entry_bytes * products_per_tile(vectors, tiles_dealt) < 1.1 * 2**28


def test_tile_with_many_ratings_and_short_posting_lists_copies_ratings_once():
    index, n = make_star_ratings_index(500), 200_000
    index = index.set_column(0, "feature", pa.array(np.arange(500) % 100))
    ratings = make_index(
        np.arange(n) % 100, np.arange(n) % 9_973, np.ones(n), np.ones(n)
    )
    ratings, posting_lists = pa.Table.from_batches(ratings.to_batches(10_000)), Lists(
        parcels_of(index), ENTRY_SCHEMA
    )
    products, peak_bytes = measure_peak_memory(
        lambda: count_products(ratings, posting_lists)
    )
    assert products == 5 * n
    assert peak_bytes < 135 * n


def test_probes_against_single_vector_are_spread_across_tiles(spark, tiles_dealt):
    vectors = spark.range(10_000).selectExpr("id", "id div 2 AS feature", "1d AS value")
    with session_settings(spark, {TILE_PRODUCTS.key: 32_000}):
        result = sparse_product.multiply(
            vectors.filter("id > 0"), vectors.filter("id = 0"), k=3
        )
        assert result.select("id", "other").collect() == [(1, 0)]
    assert (
        max(
            entry_count
            for _, entry_count in tiles_dealt[0][0].groupBy("tile").count().collect()
        )
        < 2_200
    )


def test_posting_list_requests_are_shuffled_once(spark, shuffled):
    vectors = spark.range(0, 4_000, 1, 2).selectExpr(
        "id", "id % 2000 AS feature", "1d AS value"
    )
    result = (
        sparse_product.multiply(vectors.filter("id > 0"), vectors, k=1)
        .select("id", "other", "n_common")
        .collect()
    )
    assert sorted(result) == [
        (probe_id, (probe_id + 2_000) % 4_000, 1) for probe_id in range(1, 4_000)
    ]
    assert shuffled[-1] < 3.1 * 4_000


def test_requests_for_hot_posting_list_are_deduplicated(spark, monkeypatch):
    requests = []
    original_parcels = sparse_product._parcels
    monkeypatch.setattr(
        sparse_product,
        "_parcels",
        lambda *args: requests.append(args[1]) or original_parcels(*args),
    )
    vectors = spark.range(4_000).selectExpr("id", "0L AS feature", "1d AS value")
    with session_settings(spark, {TILE_PRODUCTS.key: 32_000}):
        sparse_product.multiply(vectors, vectors.filter("id < 2"), k=1)
    assert requests[0].count() == 2


def test_unpacking_posting_lists_has_low_memory_overhead():
    posting_lists = Lists(parcels_of(make_star_ratings_index(200_000)), ENTRY_SCHEMA)
    posting_lists.entries(np.arange(1))
    entries, peak_bytes = measure_peak_memory(
        lambda: posting_lists.entries(np.arange(len(posting_lists.length)))
    )
    assert len(entries) == 200_000
    assert peak_bytes < 1.5 * entries.nbytes


def test_self_product_shuffles_no_extra_request_rows(spark, shuffled):
    vectors = spark.range(0, 4_000, 1, 2).selectExpr(
        "id", "nullif(id % 2000, 0) AS feature", "1d AS value"
    )
    result = (
        sparse_product.multiply(vectors, vectors)
        .select("id", "other", "n_common")
        .collect()
    )
    assert sorted(result) == [
        (probe_id, (probe_id + 2_000) % 4_000, 1)
        for probe_id in range(4_000)
        if probe_id % 2_000
    ]
    assert shuffled[-1] < 2.1 * 4_000


def test_self_product_covers_every_chunk_of_long_posting_list(spark):
    vectors = spark.range(2_000).selectExpr(
        "id", "if(id < 40, -1, id div 2) AS feature", "1d AS value"
    )
    expected = [
        (probe_id, other_id, 1)
        for probe_id in range(40)
        for other_id in range(40)
        if probe_id != other_id
    ]
    expected += [(probe_id, probe_id ^ 1, 1) for probe_id in range(40, 2_000)]
    with session_settings(spark, {TILE_PRODUCTS.key: 4_000}):
        assert_rows(
            sparse_product.multiply(vectors, vectors).select("id", "other", "n_common"),
            expected,
        )


def test_selecting_carried_entries_does_not_copy_all_packed_blocks():
    def make_packed_block(feature: int) -> pa.Table:
        hot_entries = [
            [{"feature": feature, "value": float(item)}] * 8 for item in range(500)
        ]
        index = make_index([feature] * 500, np.arange(500), ones, ones).append_column(
            carried_field, [hot_entries]
        )
        request = pa.table({"tile": [0], "feature": [feature], "chunk": [0]})
        schema = PACKED_BLOCK_SCHEMA.append(
            carried_field.with_type(pa.list_(carried_field.type))
        )
        return pa.Table.from_batches(
            pack_posting_lists(
                pa.concat_tables([index, request], promote_options="default"), schema
            )
        )

    carried_field = pa.field(
        CARRIED_COLUMN,
        pa.list_(pa.struct({"feature": pa.int64(), "value": pa.float64()})),
    )
    ones = np.ones(500)
    selected_features = np.array([39, 0, 17])
    packed_blocks = pa.concat_tables(map(make_packed_block, range(40)))
    entries, peak_bytes = measure_peak_memory(
        lambda: Lists(packed_blocks, ENTRY_SCHEMA.append(carried_field)).entries(
            selected_features
        )
    )
    expected = [
        [{"feature": feature, "value": item}] * 8
        for feature in selected_features
        for item in range(500)
    ]
    assert entries[CARRIED_COLUMN].to_pylist() == expected
    assert peak_bytes < packed_blocks.nbytes / 2
