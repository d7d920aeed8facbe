"""Near-duplicate detection using banded min-max hash signatures, with every match verified on the full shingle sets.

Candidate pairs are never materialized as rows. Candidates are grouped into *tiles* of bounded size, and a task compares
the shingle sets within a tile and emits only the groups to merge.

1. Deduplicate documents with identical shingle sets.
2. Cluster documents that share an LSH bucket around a hub document, so each lands in roughly one tile. Large clusters
   are split randomly across many tiles. This resolves nearly all candidates at linear cost, and is repeated while it
   makes enough progress.
3. In each bucket that still contains several groups, compare the documents outside the largest group with all other
   members, block by block. Bucket sizes are not capped, so no match between candidates is lost.
"""

import math
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyrec.functions.numeric import hash_bucket
from tallyrec.limits import LimitConfig
from tallyrec.llm import minmax
from tallyrec.llm.columns import (
    arrow_batch_limit,
    low_memory_reads,
    map_texts,
    unique_column_name,
)
from tallyrec.llm.minmax import SimilarityConfig
from tallyrec.operators.components import find_component_roots, remap_nodes
from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize

# Target number of shingles per block of documents. A tile contains one or two blocks.
BLOCK_SHINGLES = LimitConfig("spark.tallyrec.llm.blockShingles", 500_000)

# Per-document overhead added to its shingle count, which also bounds the number of short documents in a block.
_ROW_WEIGHT = 500


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest integer id in the connected component, and that document is the one kept.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing; they are kept and have a
    null component. Duplicate rows get the same result. Other columns are ignored, and an empty input returns no rows.
    """
    with arrow_batch_limit(documents.sparkSession), low_memory_reads(
        documents.sparkSession
    ):
        return _find_groups(documents, config)


def _find_groups(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch = map_texts(
        "text",
        minmax.SKETCH_TYPE,
        lambda: lambda texts: minmax.compute_sketches(texts, config),
    )
    sketches = materialize(
        documents.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)

    distinct_sets = sketches.filter(is_eligible).groupBy("fingerprint", "n_shingles")
    representatives = materialize(
        distinct_sets.agg(
            F.min("doc_id").cast("long").alias("id"), first("buckets").alias("buckets")
        )
    )
    roots = _link_candidates(
        _find_candidate_buckets(representatives), documents, config
    )
    min_ids = roots.groupBy("target").agg(F.min("node").alias("smallest"))
    id_map = materialize(
        skew_join(roots, min_ids, "target").select(
            "node", col("smallest").alias("target")
        )
    )
    components = remap_nodes(
        representatives.select("fingerprint", col("id").alias("component_id")),
        "component_id",
        id_map,
    )

    eligible = skew_join(
        sketches.filter(is_eligible).drop("buckets"), components, "fingerprint"
    )
    ineligible = sketches.filter(~is_eligible).withColumn("component_id", col("doc_id"))
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    ]
    return eligible.select(*columns).union(ineligible.select(*columns))


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, deduplicated on id and text, columns unchanged."""
    id_col = unique_column_name(documents, "id")
    doc_status = find_near_duplicate_groups(documents, config).groupBy(
        col("doc_id").alias(id_col)
    )
    doc_status = doc_status.agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    duplicates = materialize(doc_status.filter(~col("kept") | (col("copies") > 1)))
    join_condition = col("doc_id") == col(id_col)

    unique_rows = documents.join(duplicates.select(id_col), join_condition, "left_anti")
    repeated_ids = duplicates.filter("kept").select(id_col)
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = documents.join(
        materialize(repeated_ids), join_condition, "left_semi"
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"]))


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id``, ``weight`` and group ``label`` for each member of a multi-document bucket."""
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    members = representatives.select(explode("buckets").alias("bucket"), "id", weight)
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    return materialize(
        skew_join(members, shared_buckets, "bucket", "left_semi")
    ).withColumn("label", col("id"))


def _link_candidates(
    members: DataFrame, documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each matched id (``node``) to the root of its connected component (``target``)."""
    block_size = BLOCK_SHINGLES.of(members.sparkSession)
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    texts = texts.join(
        materialize(members.select("id").distinct()), "id", "left_semi"
    ).distinct()
    shingles = map_texts(
        "text",
        pa.list_(pa.int64()),
        lambda: lambda batch: minmax.build_shingle_sets(batch, config.shingle_words),
    )
    shingle_sets = materialize(texts.select("id", shingles.alias("shingles")))

    merges, prev_max_outer_blocks = [], math.inf
    for iteration in count():
        assignments = materialize(_assign_hub_tiles(members, block_size, iteration))
        merges.append(
            find_component_roots(
                _compare_within_tiles(assignments, shingle_sets, config.threshold)
            )
        )
        primary_tiles = remap_nodes(
            assignments.filter("is_home").select("id", "label", "tile"),
            "label",
            merges[-1],
        )
        members = materialize(
            members.select("bucket", "id", "weight").join(primary_tiles, "id")
        )
        unresolved = materialize(_find_unresolved_buckets(members, block_size))
        max_outer_blocks = unresolved.agg(F.max("outer_blocks")).first()[0]
        if max_outer_blocks is None:
            break
        members = skew_join(members.drop("tile"), unresolved, "bucket")
        if max_outer_blocks <= 2 or max_outer_blocks > prev_max_outer_blocks / 2:
            merges.append(
                find_component_roots(
                    _compare_within_tiles(
                        _assign_block_pair_tiles(members),
                        shingle_sets,
                        config.threshold,
                    )
                )
            )
            break
        members = materialize(members.select("bucket", "id", "weight", "label"))
        prev_max_outer_blocks = max_outer_blocks

    roots = merges.pop()
    for earlier_roots in reversed(merges):
        roots = materialize(
            remap_nodes(earlier_roots, "target", roots).unionByName(roots).distinct()
        )
    return roots


def _assign_hub_tiles(members: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Assign each document to a tile of its hub, the document with the lowest seeded hash in any of its buckets.

    A hub that belongs to another hub's cluster is also added to its own cluster.
    """

    def min_by_hash(column: str) -> Column:
        return min_by(column, xxhash64(lit(seed), column)).alias("hub")

    candidate_hubs = skew_join(
        members, members.groupBy("bucket").agg(min_by_hash("id")), "bucket"
    )
    doc_hubs = materialize(
        candidate_hubs.groupBy("id", "label").agg(
            min_by_hash("hub"), F.max("weight").alias("weight")
        )
    )
    spokes = doc_hubs.filter(col("id") != col("hub"))
    hub_replicas = spokes.join(
        spokes.select(col("hub").alias("id")).distinct(), "id"
    ).withColumn("hub", col("id"))
    assignments = doc_hubs.withColumn("is_home", lit(True)).unionByName(
        hub_replicas.withColumn("is_home", lit(False))
    )

    tile_counts = doc_hubs.groupBy("hub").agg(
        ceil(F.sum("weight") / block_size).alias("tiles")
    )
    tile = xxhash64("hub", hash_bucket(col("tiles"), lit(seed), "hub", "id")).alias(
        "tile"
    )
    return skew_join(assignments, tile_counts, "hub", keys_like=doc_hubs).select(
        tile, "id", "label", "is_home"
    )


def _find_unresolved_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets that span multiple groups and multiple tiles, deduplicated by membership.

    ``inner_blocks`` is the block count for the bucket's ``largest`` group, and ``outer_blocks`` for its other members.
    """
    groups = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
        F.sum(xxhash64("id").cast("decimal(20)")).alias("roster"),
    )
    buckets = groups.groupBy("bucket").agg(
        F.max(struct("weight", "label"))["label"].alias("largest"),
        ceil(F.max("weight") / block_size).alias("inner_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_size).alias("outer_blocks"),
        (F.min("low") != F.max("high")).alias("scattered"),
        F.sum("roster").alias("roster"),
    )
    unresolved = buckets.filter(col("scattered") & (col("outer_blocks") > 0))
    identical_buckets = unresolved.groupBy(
        "roster", "largest", "inner_blocks", "outer_blocks"
    )
    return identical_buckets.agg(F.min("bucket").alias("bucket")).drop("roster")


def _assign_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign a tile to each pair of blocks in a bucket, skipping inner-inner pairs, which are already one group."""
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    is_inner = col("label") == col("largest")
    block_id = when(is_inner, n_outer + hash_bucket(n_inner, "id")).otherwise(
        hash_bucket(n_outer, "id")
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    assignments = members.withColumn("own", block_id).withColumn(
        "partner", explode(paired_blocks)
    )
    tile = xxhash64(
        "bucket", least("own", "partner"), greatest("own", "partner")
    ).alias("tile")
    return assignments.filter(col("own") != col("partner")).select(tile, "id", "label")


def _compare_within_tiles(
    assignments: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare shingle sets within each tile and return edges (``a``, ``b``) between labels, at most one per input row."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = minmax.merge_labels(
            tile["shingles"].combine_chunks(), labels, threshold
        )
        return pa.table({"a": merged[merged != labels], "b": labels[merged != labels]})

    tiles = (
        assignments.join(shingle_sets, "id")
        .select("tile", "label", "shingles")
        .groupBy("tile")
    )
    return tiles.applyInArrow(compare_tile, "a long, b long")
