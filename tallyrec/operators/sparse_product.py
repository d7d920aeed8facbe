"""Dot products between two tables of sparse vectors, computed as a tiled matrix product.

A vector table has one row per entry: ``id``, ``feature`` and ``value``. *Probes* are the query vectors, and the *index*
holds the candidate vectors. Both similarities and recommendation scores are computed this way.

Joining the two on ``feature`` would shuffle one row for every pair of entries. Instead, the probes are hash-partitioned
into balanced tiles, each tile receives the packed posting lists for the features it needs, and the products are
aggregated within the task. Only the requested pairs, such as each probe's top 10, are emitted as rows.

Tile size stays bounded as the data grows. Long posting lists are split into chunks, and a probe with too many products
for one tile is split into shards whose partial sums Spark aggregates. With a large index, the probes in a tile rarely
share posting lists, so nearly every product needs its own index entry. Posting lists are therefore shuffled in
compressed blocks and decompressed incrementally.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    log2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegralType, StructType

from tallyrec.functions.numeric import hash_bucket, explode_buckets, is_finite
from tallyrec.functions.parcels import (
    POSTING_LIST_KEYS,
    PACKED_BLOCK_COLUMN,
    Lists,
    split_probes_and_blocks,
    pack_posting_lists,
)
from tallyrec.functions.tiles import CARRIED_COLUMN, Tile, top_k_per_probe
from tallyrec.limits import TILE_BYTES, TILE_PRODUCTS
from tallyrec.operators.ranking import order_by_score_desc, top_k
from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize
from tallyrec.session import choose_partition_count, get_task_slots

# Sentinel value that excludes every pair it contributes to.
EXCLUSION_MARKER = float("nan")

# Maximum score-only entries per vector, since they are copied onto each of its rows.
MAX_SCORE_ONLY_ENTRIES = 16

# A task's uncompressed data (rows and plain-array posting lists) is sized for a tile of at most this many products.
_BASE_TILE_SIZE = 8_000_000

_PROBES_PER_TILE = 4
_PRODUCTS_PER_ROW = 16
_CHUNKS_PER_TILE = 1_000
_MIN_TILE_SIZE = 200_000
_LISTS_PER_PACK_GROUP = 10

# A worker keeps one tile in memory while reading the next, so each tile gets its own task.
_GROUPS_PER_TASK = {"packer": 4, "tile": 1}

_TileFunction = Callable[[Tile], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Workload:
    """Size statistics for a sparse matrix product.

    ``heaviest_probe`` is an upper bound on the products for a single probe, ``longest_list`` is the length of the
    longest matched posting list, and ``most_requests`` is the maximum number of probe entries matching one list.
    """

    probe_entries: int
    products: int
    heaviest_probe: int
    longest_list: int
    probes: int = 0
    most_requests: int = 0


def count_posting_list_lengths(index: DataFrame) -> DataFrame:
    """Count the vectors that contain each feature."""
    return index.groupBy("feature").agg(count("*").alias("length"))


def _count_probe_entries(probes: DataFrame) -> DataFrame:
    return probes.groupBy("id").agg(count("*").alias("entries"))


def measure_workload(probes: DataFrame, index: DataFrame) -> Workload:
    """Measure a product's size without computing it. Shuffles only per-feature and per-probe counts, not entries."""

    def collect_aggregates(df: DataFrame, *aggregates: Column) -> list[int]:
        return [value or 0 for value in df.agg(*aggregates).first()]

    request_count = col("asked")
    length = col("length")
    list_stats = (
        count_posting_list_lengths(probes)
        .toDF("feature", "asked")
        .join(count_posting_list_lengths(index), "feature")
    )
    num_products, max_length, max_requests = collect_aggregates(
        list_stats, F.sum(request_count * length), F.max(length), F.max(request_count)
    )
    # Include entries with no matching posting list, since they are still shuffled to a tile.
    num_entries, num_probes, max_entries = collect_aggregates(
        _count_probe_entries(probes), F.sum("entries"), count("*"), F.max("entries")
    )
    return Workload(
        num_entries,
        num_products,
        min(num_products, max_entries * max_length),
        max_length,
        num_probes,
        max_requests,
    )


def multiply(
    probes: DataFrame,
    index: DataFrame,
    k: int | None = None,
    at_least: float = float("-inf"),
    same_ids: bool = True,
    load: Workload | None = None,
) -> DataFrame:
    """Return ``id``, ``other``, ``n_common``, ``dot`` and ``score`` for each probe-index pair that shares a feature.

    If both tables have a ``norm`` column, the score is the cosine similarity; otherwise it is the dot product.
    Score-only entries in a vector's ``carried`` array contribute to the scores of candidate pairs but do not generate
    candidates; see :func:`apply_score_only_entries`.

    :param k: keep only the top ``k`` matches per probe, and add their ``rank``.
    :param at_least: minimum score to keep, inclusive.
    :param same_ids: whether both tables share an id space, in which case self-pairs are excluded.
    :param load: precomputed workload statistics, if available.
    """
    spark = probes.sparkSession
    load = load or measure_workload(probes, index)
    num_index_entries, entry_bytes = index.agg(
        count("*"), _estimate_entry_bytes(index)
    ).first()
    max_products = min(
        TILE_PRODUCTS.of(spark), int(TILE_BYTES.of(spark) / (entry_bytes or 1)) + 1
    )
    base_budget = min(max_products, _BASE_TILE_SIZE)
    task_slots = get_task_slots(spark)
    products_per_tile = base_budget if _get_uncompressed_fields(index) else max_products
    row_budget = base_budget // _PRODUCTS_PER_ROW + 1
    # A tile buffers its ranked pairs until it finishes, and for short probes these outnumber the entries.
    max_ranked_pairs = min(load.products, load.probes * (k or 0))
    min_tiles = max(
        max(load.probe_entries, max_ranked_pairs) // row_budget + 1,
        min(task_slots, load.products // _MIN_TILE_SIZE),
    )
    num_tiles = max(load.products // products_per_tile + 1, min_tiles)
    # A tile stores each posting list once, so a small index allows more probes per tile and fewer shuffled copies.
    num_light_tiles = (
        min_tiles
        if k is not None and num_index_entries <= base_budget // _PROBES_PER_TILE
        else num_tiles
    )

    chunk_size = base_budget // _CHUNKS_PER_TILE + 1
    chunked_probes, chunked_index = _chunk_posting_lists(
        probes, index, chunk_size, load
    )
    num_requests = load.probe_entries + load.products // chunk_size
    num_pack_groups = max(
        (num_index_entries + num_requests) // row_budget + 1, min(task_slots, num_tiles)
    )
    has_request_skew = load.most_requests > row_budget // _LISTS_PER_PACK_GROUP
    product = _TiledProduct(
        chunked_index.select(*POSTING_LIST_KEYS, *_fields(index)),
        num_pack_groups,
        has_request_skew,
        k,
        at_least,
        same_ids,
    )
    heavy_probes = _find_heavy_probes(
        probes, index, base_budget // _PROBES_PER_TILE + 1, load
    )
    if heavy_probes is None:
        return replace(product, with_itself=probes is index).of_light(
            chunked_probes, num_light_tiles
        )
    light_pairs = product.of_light(
        skew_join(chunked_probes, heavy_probes, "id", "left_anti"), num_light_tiles
    )
    return light_pairs.unionByName(
        product.of_heavy(skew_join(chunked_probes, heavy_probes, "id"), num_tiles)
    )


def apply_score_only_entries(
    probes: DataFrame, index: DataFrame, score_only_entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rewrite probes and index so two score-only entries don't generate a candidate, but candidates are fully scored.

    Each feature's score-only entries go in a separate posting list, which only regular entries look up.

    :param score_only_entries: a subset of each ``id``'s entries, as a ``carried`` array of ``feature`` and ``value``.
    """
    is_score_only = coalesce(
        array_contains(col(CARRIED_COLUMN)["feature"], col("feature")), lit(False)
    )

    def assign_posting_lists(vectors: DataFrame, list_id: Column) -> DataFrame:
        assigned = skew_join(
            vectors, score_only_entries.select("id", CARRIED_COLUMN), "id", "left"
        ).withColumn("list", list_id)
        feature = struct("feature", col("list").cast("bigint").alias("list")).alias(
            "feature"
        )
        return assigned.select(feature, *_fields(assigned))

    probe_list_id = explode(when(is_score_only, lit([0])).otherwise(lit([0, 1])))
    return assign_posting_lists(probes, probe_list_id), assign_posting_lists(
        index, is_score_only
    )


def build_blocking_entries(vectors: DataFrame, place: Column) -> DataFrame:
    """Build one zero-valued entry per row, so vectors with the same blocking key ``place`` become candidate pairs."""
    entries = vectors.withColumns(
        {"feature": struct(xxhash64(place).alias("list")), "value": lit(0.0)}
    )
    return entries.select("feature", *_fields(entries))


def _find_heavy_probes(
    probes: DataFrame, index: DataFrame, size: int, load: Workload
) -> DataFrame | None:
    """Return probes with more than ``size`` products and their shard counts (``shares``), or None if there are none."""
    if load.heaviest_probe <= size:
        return None
    candidate_ids = materialize(
        _count_probe_entries(probes)
        .where(col("entries") * load.longest_list > size)
        .select("id")
    )
    entries = skew_join(
        probes.select("id", "feature"), candidate_ids, "id", "left_semi"
    )
    matched_entries = skew_join(entries, count_posting_list_lengths(index), "feature")
    shard_counts = matched_entries.groupBy("id").agg(
        ceil(F.sum("length") / size).alias("shares")
    )
    heavy_probes = materialize(shard_counts.where(col("shares") > 1))
    return None if heavy_probes.isEmpty() else heavy_probes


def _chunk_posting_lists(
    probes: DataFrame, index: DataFrame, size: int, load: Workload
) -> tuple[DataFrame, DataFrame]:
    """Assign each index entry to one ``chunk`` of its posting list, and replicate probe entries to all ``chunks``."""
    if load.longest_list <= size:
        return probes.withColumns(
            {"chunk": lit(0), "chunks": lit(1)}
        ), index.withColumn("chunk", lit(0))
    long_lists = count_posting_list_lengths(index).where(col("length") > size)
    long_lists = materialize(
        long_lists.select(
            "feature", ceil(col("length") / size).cast("int").alias("chunks")
        )
    )
    num_chunks = coalesce("chunks", lit(1))
    return (
        skew_join(probes, long_lists, "feature", "left").withColumn(
            "chunk", explode_buckets(num_chunks)
        ),
        skew_join(index, long_lists, "feature", "left").withColumn(
            "chunk", hash_bucket(num_chunks, "id")
        ),
    )


def _fields(entries: DataFrame) -> list[str]:
    return [
        name
        for name in ("id", "value", "norm", CARRIED_COLUMN)
        if name in entries.columns
    ]


def _get_uncompressed_fields(index: DataFrame) -> list[str]:
    """Return the fields that cannot be compressed in packed blocks."""
    has_non_integral_ids = not isinstance(index.schema["id"].dataType, IntegralType)
    return [
        name
        for name in _fields(index)
        if name == CARRIED_COLUMN or name == "id" and has_non_integral_ids
    ]


def _estimate_entry_bytes(index: DataFrame) -> Column:
    """Return an aggregate expression that estimates the bytes per index entry in a packed block."""
    # Values with few significant bits, such as half-star ratings, leave most planes empty, as do their norms.
    low_precision_bytes, full_precision_bytes = (
        (3, 16) if "norm" in index.columns else (1, 8)
    )
    size = avg(
        when(col("value").cast("float") == col("value"), low_precision_bytes).otherwise(
            full_precision_bytes
        )
    )
    if "id" not in _get_uncompressed_fields(index):
        size += log2(F.max("id").cast("double") - F.min("id") + 1) / 8
    if CARRIED_COLUMN in index.columns:
        size += 4 + 16 * avg(zeroifnull(array_size(CARRIED_COLUMN)))
    return size


def _parcels(index: DataFrame, requests: DataFrame, num_pack_groups: int) -> DataFrame:
    """Pack the posting lists each ``tile`` requests into compressed blocks, using ``num_pack_groups`` hash buckets."""
    entries_and_requests = index.unionByName(
        requests, allowMissingColumns=True
    ).withColumn("packer", hash_bucket(num_pack_groups, *POSTING_LIST_KEYS))
    schema = StructType.fromDDL(
        "tile int, planes bigint, numbers binary, length array<int>"
    )
    for name in (*POSTING_LIST_KEYS, *_get_uncompressed_fields(index)):
        schema.add(name, ArrayType(entries_and_requests.schema[name].dataType))
    schema = schema.toNullable()

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_posting_lists(
            pa.Table.from_batches(batches), to_arrow_schema(schema)
        )

    return _grouped(entries_and_requests, "packer", num_pack_groups).applyInArrow(
        pack_group, schema
    )


def _union_with_packed_blocks(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Union probe entries with packed blocks, giving each probe entry an empty placeholder block."""
    block_schema = blocks.drop("tile").schema
    # Use empty arrays, because Spark takes quadratic time to convert consecutive null arrays to Arrow.
    placeholder_columns = [
        lit([] if isinstance(f.dataType, ArrayType) else None)
        .cast(f.dataType)
        .alias(f.name)
        for f in block_schema
    ]
    blocks = blocks.select(
        "tile", struct(*block_schema.names).alias(PACKED_BLOCK_COLUMN)
    )
    return entries.withColumn(
        PACKED_BLOCK_COLUMN, struct(*placeholder_columns)
    ).unionByName(blocks, allowMissingColumns=True)


def _grouped(df: DataFrame, number: str, num_groups: int) -> GroupedData:
    """Repartition and group by the group id column ``number``, with few enough groups per task to sort in memory."""
    num_partitions = max(
        choose_partition_count(df.sparkSession, num_groups),
        num_groups // _GROUPS_PER_TASK[number],
    )
    # Both sides of a cogroup may derive from one DataFrame, so re-alias the columns to avoid ambiguous references.
    return df.toDF(*df.columns).repartitionById(num_partitions, number).groupBy(number)


@dataclass(frozen=True)
class _TiledProduct:
    index: DataFrame
    packers: int
    crowded: bool
    k: int | None
    at_least: float
    same_ids: bool
    with_itself: bool = False

    def of_light(self, probes: DataFrame, num_tiles: int) -> DataFrame:
        """Score probes that each fit in one tile, applying the score threshold and top-k limit within the tile."""
        k, at_least = self.k, self.at_least

        def score_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
            for pairs in tile.sums():
                pairs = pairs._replace(dot=pairs.dot + tile.carried_dot(pairs))
                score = pairs.dot / tile.norms(pairs)
                valid_indices = np.flatnonzero(
                    tile.are_different(pairs) & np.isfinite(score) & (score >= at_least)
                )
                if k is None:
                    yield tile.rows(pairs, valid_indices, score=score[valid_indices])
                else:
                    top_indices, rank = top_k_per_probe(
                        pairs.probe[valid_indices], score[valid_indices], k
                    )
                    yield tile.rows(
                        pairs,
                        valid_indices[top_indices],
                        score=score[valid_indices[top_indices]],
                        rank=rank,
                    )

        extra_columns_ddl = "score double" if k is None else "score double, rank int"
        return self._run(probes, num_tiles, ["id"], score_tile, extra_columns_ddl)

    def of_heavy(self, probes: DataFrame, num_tiles: int) -> DataFrame:
        """Score heavy probes by splitting each into ``shares`` shards and aggregating the per-tile partial sums."""

        def compute_partial_sums(tile: Tile) -> Iterator[pa.RecordBatch]:
            for pairs in tile.sums():
                valid_indices = np.flatnonzero(tile.are_different(pairs))
                score_only_dot = tile.carried_dot(pairs)[valid_indices]
                norms = tile.norms(pairs)[valid_indices]
                yield tile.rows(
                    pairs, valid_indices, carried_dot=score_only_dot, norms=norms
                )

        shard_id = hash_bucket(col("shares"), *POSTING_LIST_KEYS)
        dot = F.sum("dot") + F.max("carried_dot")
        pairs = (
            self._run(
                probes,
                num_tiles,
                ["id", shard_id],
                compute_partial_sums,
                "carried_dot double, norms double",
            )
            .groupBy("id", "other")
            .agg(
                F.sum("n_common").alias("n_common"),
                dot.alias("dot"),
                (dot / F.max("norms")).alias("score"),
            )
            .where(is_finite(col("score")) & (col("score") >= self.at_least))
        )
        return (
            pairs
            if self.k is None
            else top_k(pairs, "id", order_by_score_desc("score", "other"), self.k)
        )

    def _run(
        self,
        probes: DataFrame,
        num_tiles: int,
        partition_keys: list[Column | str],
        tile_func: _TileFunction,
        extra_columns_ddl: str,
    ) -> DataFrame:
        """Hash probes into tiles by ``partition_keys``, and process each tile with its posting lists in one task."""
        entry_schema = self.index.drop(*POSTING_LIST_KEYS).schema
        id_type = probes.schema["id"].dataType
        other_type = entry_schema["id"].dataType
        id_columns_ddl = (
            f"id {id_type.simpleString()}, other {other_type.simpleString()}"
        )
        schema = StructType.fromDDL(
            f"{id_columns_ddl}, n_common bigint, dot double, {extra_columns_ddl}"
        )
        same_ids = self.same_ids

        def compute_pairs(
            entries: pa.Table, blocks: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            subtiles = (
                Tile.in_parts(
                    entries, Lists(blocks, to_arrow_schema(entry_schema)), same_ids
                )
                if blocks
                else []
            )
            return filter(len, chain.from_iterable(map(tile_func, subtiles)))

        def run_tile(entries: pa.Table, blocks: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                compute_pairs(entries, blocks), to_arrow_schema(schema)
            )

        def stream_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from compute_pairs(*split_probes_and_blocks(batches))

        tile_id = hash_bucket(num_tiles, *partition_keys)
        has_feature = col("feature").isNotNull()
        entries = probes.select(
            tile_id.alias("tile"), *POSTING_LIST_KEYS, *_fields(probes)
        )
        index = self.index
        requesting_probes = probes
        if self.with_itself:
            # In a self-join, each index entry requests its own list, so only multi-chunk lists need extra requests.
            index = index.withColumn("tile", when(has_feature, tile_id))
            requesting_probes = probes.where(col("chunks") > 1)
        requests = requesting_probes.where(has_feature).select(
            tile_id.alias("tile"), *POSTING_LIST_KEYS
        )
        # Packing deduplicates requests, so only pay for a distinct() shuffle when a hot list would overload its group.
        blocks = _parcels(
            index, requests.distinct() if self.crowded else requests, self.packers
        )
        # A cogroup returns all of a tile's pairs at once, and only top-k output is small enough for that.
        if "rank" not in schema.names:
            return _grouped(
                _union_with_packed_blocks(entries, blocks), "tile", num_tiles
            ).applyInArrow(stream_tile, schema)
        return (
            _grouped(entries, "tile", num_tiles)
            .cogroup(_grouped(blocks, "tile", num_tiles))
            .applyInArrow(run_tile, schema)
        )
