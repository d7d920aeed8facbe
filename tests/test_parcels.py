import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyrec.functions import tiles
from tallyrec.functions.parcels import Lists, pack_posting_lists
from tallyrec.functions.tiles import Tile
from tallyrec.limits import TILE_PRODUCTS
from tallyrec.operators import sparse_product
from tallyrec.session import session_settings, get_task_slots

ENTRY_SCHEMA = pa.schema(
    {"id": pa.int64(), "value": pa.float64(), "norm": pa.float64()}
)
PACKED_BLOCK_SCHEMA = pa.schema(
    {"tile": pa.int32(), "planes": pa.int64(), "numbers": pa.binary()}
    | {name: pa.list_(pa.int64()) for name in ("length", "feature", "chunk")}
)


def make_index(features, ids, values, norms) -> pa.Table:
    return pa.table(
        {
            "feature": features,
            "chunk": [0] * len(ids),
            "id": ids,
            "value": values,
            "norm": norms,
        }
    )


def make_star_ratings_index(n: int) -> pa.Table:
    rng = np.random.default_rng(1)
    ids = rng.choice(1_000_000, n, replace=False)
    norms = np.sqrt(rng.integers(25, 900, n))
    return make_index(
        rng.integers(n // 50, size=n), ids, rng.integers(1, 6, n).astype(float), norms
    )


def parcels_of(index: pa.Table) -> pa.Table:
    features = [*index["feature"].unique().to_pylist(), -1]
    requests = pa.table(
        {"tile": [0] * len(features), "feature": features, "chunk": [0] * len(features)}
    )
    return pa.Table.from_batches(
        pack_posting_lists(
            pa.concat_tables([index, requests], promote_options="default"),
            PACKED_BLOCK_SCHEMA,
        )
    )


def to_bit_patterns(entries: pa.Table, features: np.ndarray) -> list[tuple]:
    return sorted(
        zip(
            features,
            *(entries[name].to_numpy().view(np.int64) for name in ENTRY_SCHEMA.names),
        )
    )


@pytest.mark.parametrize(
    "indexes",
    [
        [make_star_ratings_index(5_000)],
        [make_index([3], [0], [0.0], [0.0])],
        [
            make_index(
                [1, 1, 2],
                [2**63 - 1, -(2**63), -5],
                [float("nan"), -0.0, 0.1],
                [1e300, 1e-300, np.pi],
            ),
            make_index([3], [0], [0.0], [0.0]),
            make_index([4, 4], [9, 7], [1.0, float("-inf")], [2.0, 1e30]),
        ],
    ],
    ids=["stars", "only zeros", "extremes"],
)
def test_posting_list_round_trip_is_bit_exact(indexes):
    posting_lists = Lists(pa.concat_tables(map(parcels_of, indexes)), ENTRY_SCHEMA)
    full_index = pa.concat_tables(indexes)
    list_indices = np.arange(len(posting_lists.length))[::-1]
    features = np.repeat(
        posting_lists.keys["feature"].to_numpy()[list_indices],
        posting_lists.length[list_indices],
    )
    assert to_bit_patterns(
        posting_lists.entries(list_indices), features
    ) == to_bit_patterns(full_index, full_index["feature"].to_numpy())


def test_star_ratings_pack_to_under_five_bytes_each():
    assert parcels_of(make_star_ratings_index(50_000)).nbytes < 5 * 50_000


def test_incremental_tile_unpacking_produces_same_pairs(monkeypatch):
    def compute_pairs_and_max_entries():
        parts = list(Tile.in_parts(index, Lists(parcels_of(index), ENTRY_SCHEMA), True))
        batches = [
            part.rows(pairs, np.arange(len(pairs.dot)))
            for part in parts
            for pairs in part.sums()
        ]
        pairs = pa.Table.from_batches(batches).sort_by(
            [("id", "ascending"), ("other", "ascending")]
        )
        return pairs, max(len(part.index.value) for part in parts)

    index = make_star_ratings_index(5_000)
    expected_pairs, total_entries = compute_pairs_and_max_entries()
    monkeypatch.setattr(tiles, "_ENTRIES_PER_PART", 500)
    actual_pairs, max_entries = compute_pairs_and_max_entries()
    assert (
        actual_pairs == expected_pairs
        and len(expected_pairs) == (np.bincount(index["feature"]) ** 2).sum()
    )
    assert total_entries == 5_000 and max_entries < 600


def test_large_index_is_not_fully_replicated_to_each_tile(spark, monkeypatch):
    packed_dfs = []
    original_pack = sparse_product._parcels
    monkeypatch.setattr(
        sparse_product,
        "_parcels",
        lambda *args: packed_dfs.append(original_pack(*args)) or packed_dfs[-1],
    )
    n = 1_000 * get_task_slots(spark)
    vectors_df = spark.range(n).selectExpr(
        "id", f"id % {n // 20} AS feature", "1d AS value"
    )
    with session_settings(spark, {TILE_PRODUCTS.key: n}):
        assert sparse_product.multiply(vectors_df, vectors_df, k=1).count() == n
    entries_per_tile = (
        packed_dfs[0]
        .selectExpr("tile", "explode(length) AS length")
        .groupBy("tile")
        .sum("length")
        .collect()
    )
    assert max(n_entries for _, n_entries in entries_per_tile) < 0.75 * n


def make_packed_blocks(n: int) -> tuple[pa.Table, pa.Table]:
    """Return ``n`` packed blocks of 20,000 entries each, and one probe entry per posting list."""
    index = make_star_ratings_index(20_000)
    features = index["feature"].to_numpy()
    probe_features = np.arange(400 * n)
    blocks = [
        parcels_of(index.set_column(0, "feature", pa.array(features * n + i)))
        for i in range(n)
    ]
    return pa.concat_tables(blocks), make_index(
        probe_features,
        probe_features // 4,
        np.ones(len(probe_features)),
        np.ones(len(probe_features)),
    )


def test_tile_decompresses_by_section_to_limit_peak_memory(monkeypatch):
    def compute_sums_and_peak_bytes():
        sums = np.zeros(len(probes))
        tracemalloc.start()
        try:
            for part in Tile.in_parts(probes, Lists(blocks, ENTRY_SCHEMA), False):
                for pairs in part.sums():
                    weighted = pairs.dot * part.index.ids.to_numpy()[pairs.partner]
                    np.add.at(sums, part.probes.ids.to_numpy()[pairs.probe], weighted)
            return sums, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    blocks, probes = make_packed_blocks(50)
    expected_sums, _ = compute_sums_and_peak_bytes()
    monkeypatch.setattr(tiles, "_ENTRIES_PER_PART", 5_000)
    monkeypatch.setattr(tiles, "_ENTRIES_PER_SECTION", 50_000, raising=False)
    actual_sums, peak_bytes = compute_sums_and_peak_bytes()
    assert (
        np.array_equal(actual_sums, expected_sums)
        and np.count_nonzero(expected_sums) == len(probes) // 4
    )
    assert peak_bytes < 4 * 50 * 20_000


def test_selecting_posting_list_subset_preserves_entries():
    posting_lists = Lists(make_packed_blocks(3)[0], ENTRY_SCHEMA)
    list_indices = np.array([0, 7, 399, 800, 1_199])
    assert posting_lists.only(list_indices).entries(
        np.array([4, 0, 3])
    ) == posting_lists.entries(list_indices[[4, 0, 3]])
    assert posting_lists.only(list_indices).entries(
        np.arange(5)
    ) == posting_lists.entries(list_indices)


@pytest.fixture
def tiles_planned(spark, monkeypatch):
    """Return a function that reports the planned tile count for a search.

    The workload has 64 million products per task slot and an index too large to replicate to every tile.
    """

    def get_tile_count(id_type: str, k: int | None) -> int:
        vectors_df = spark.range(3_000_000).selectExpr(
            f"{id_type}(id) AS id", "id % 1000 AS feature", "1d AS value"
        )
        workload = sparse_product.Workload(
            1_000, 64_000_000 * get_task_slots(spark) - 1, 1_000_000, 3_000
        )
        sparse_product.multiply(vectors_df, vectors_df, k, load=workload)
        return group_counts["tile"]

    def record_group_count(df, group_column, n_groups):
        group_counts[group_column] = n_groups
        return original_grouped(df, group_column, n_groups)

    group_counts = {}
    original_grouped = sparse_product._grouped
    monkeypatch.setattr(sparse_product, "_grouped", record_group_count)
    return get_tile_count


def test_compressed_lists_use_fewer_tiles_than_lists_with_string_ids(
    spark, tiles_planned
):
    assert tiles_planned("bigint", 10) == 2 * get_task_slots(spark)
    assert tiles_planned("string", 10) == 8 * get_task_slots(spark)


def test_all_pairs_and_top_k_use_same_tile_count(tiles_planned):
    assert tiles_planned("bigint", None) == tiles_planned("bigint", 10)
