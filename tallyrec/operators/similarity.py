"""Cosine similarity and nearest neighbours among items or among users.

Inputs must have one rating per user and item. Norms cover all of a vector's ratings, ratings are not mean-centred, and
all-zero vectors have no cosine. Two vectors are compared only if they share a feature, even one rated 0. A vector whose
squared norm overflows a double, which takes a rating beyond 1e154, has no cosine either.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, greatest, least, sort_array, struct

from tallyrec.functions.numeric import is_finite, round_for_ranking, truncate
from tallyrec.limits import HOT_FEATURE_RATINGS
from tallyrec.operators.popular_features import nearest_by_shortlists
from tallyrec.operators.ranking import order_by_score_desc, top_k
from tallyrec.operators.ratings import norms
from tallyrec.operators.skew import skew_join
from tallyrec.operators.sparse_product import multiply, measure_workload
from tallyrec.scratch import materialize


@dataclass(frozen=True)
class Axis:
    """Column names for a similarity computation: the vector id, the neighbour's id, and the shared feature.

    If ``whole_points`` is set, ratings are truncated to whole numbers before comparison.
    """

    id: str
    other: str
    feature: str
    whole_points: bool = False

    def named(self, pairs: DataFrame) -> DataFrame:
        return pairs.withColumnsRenamed(
            {"id": self.id, "other": self.other, "score": "cosine"}
        )


ITEMS = Axis("item_id", "item_v", "user_id")
USERS = Axis("user_id", "user_v", "item_id", whole_points=True)


def build_rating_vectors(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Materialize the ratings as sparse vectors: ``id``, ``feature``, ``value`` and a positive ``norm``."""
    value = truncate(col("rating")) if axis.whole_points else col("rating")
    entries = ratings.select(
        col(axis.id).alias("id"),
        col(axis.feature).alias("feature"),
        value.alias("rating"),
    )
    vector_norms = (
        norms(entries, "id")
        .filter((col("norm") > 0) & is_finite(col("norm")))
        .select("id", "norm")
    )
    return materialize(
        skew_join(entries, vector_norms, "id").withColumnRenamed("rating", "value")
    )


def compute_similarity(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Compute ``n_common``, ``dot`` and ``cosine`` for every ordered pair with a feature in common.

    Output size is quadratic in the frequency of the most common feature. Use ``find_nearest_neighbours`` if only the
    top matches are needed.
    """
    vectors = build_rating_vectors(ratings, axis)
    return axis.named(multiply(vectors, vectors))


def find_nearest_neighbours(
    ratings: DataFrame, axis: Axis, k: int = 10, query_ids: DataFrame | None = None
) -> DataFrame:
    """Return each id's ``k`` neighbours with the highest ``cosine``, of any sign, with their ``rank``.

    :param query_ids: a table of the ids to find neighbours for. Defaults to all ids.
    """
    index = queries = build_rating_vectors(ratings, axis)
    if query_ids is not None:
        queries = skew_join(
            index,
            materialize(query_ids.select(col(axis.id).alias("id")).distinct()),
            "id",
            "left_semi",
        )
    return axis.named(find_nearest_vectors(queries, index, k))


def find_nearest_vectors(
    queries: DataFrame, index: DataFrame, k: int, quality: float = 1.0
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``id``, ``other``, ``score`` and ``rank``.

    Every query vector must also be in the index.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    workload = measure_workload(queries, index)
    if workload.longest_list > HOT_FEATURE_RATINGS.of(index.sparkSession):
        return nearest_by_shortlists(queries, index, k, quality)
    return multiply(queries, index, k, load=workload).drop("n_common", "dot")


def refresh_neighbours(
    ratings: DataFrame, axis: Axis, k: int, previous: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Incrementally update a ``previous`` result of ``find_nearest_neighbours`` after changes to ``changed_ids``.

    Cosines between unchanged vectors remain valid, so an unchanged vector is compared only with the changed ones. It
    needs a full search only if its top-``k`` cutoff then drops, since a previously unlisted vector may now qualify.
    """
    vectors = build_rating_vectors(ratings, axis)
    changed_ids = materialize(changed_ids.select(col(axis.id).alias("id")).distinct())
    previous = previous.select(axis.id, axis.other, "cosine", "rank").toDF(
        "id", "other", "score", "rank"
    )
    previous = materialize(previous.join(changed_ids, "id", "left_anti"))

    rescored_pairs = multiply(
        *(
            skew_join(vectors, changed_ids, "id", how)
            for how in ("left_anti", "left_semi")
        ),
        k
    )
    unchanged_pairs = skew_join(
        previous, changed_ids.toDF("other"), "other", "left_anti"
    )
    candidates = unchanged_pairs.unionByName(
        rescored_pairs.select(previous.columns)
    ).drop("rank")
    merged = materialize(
        top_k(candidates, "id", order_by_score_desc("score", "other"), k)
    )

    def get_cutoffs(neighbours: DataFrame, output_col: str) -> DataFrame:
        return neighbours.filter(col("rank") == k).select(
            "id", struct(-round_for_ranking(col("score")), "other").alias(output_col)
        )

    cutoffs = get_cutoffs(previous, "was").join(
        get_cutoffs(merged, "now"), "id", "left"
    )
    stale_ids = materialize(
        cutoffs.filter("now IS NULL OR now > was").select("id").union(changed_ids)
    )
    recomputed = find_nearest_vectors(
        skew_join(vectors, stale_ids, "id", "left_semi"), vectors, k
    )
    return axis.named(recomputed.unionByName(merged.join(stale_ids, "id", "left_anti")))


def collect_neighbour_lists(neighbours: DataFrame, axis: Axis) -> DataFrame:
    """Return one row per id with its ``neighbours`` and their cosines, in rank order."""
    ranked = sort_array(
        collect_list(struct("rank", struct(axis.other, "cosine").alias("neighbour")))
    )
    return neighbours.groupBy(axis.id).agg(ranked["neighbour"].alias("neighbours"))


def find_mutual_neighbours(neighbours: DataFrame, axis: Axis) -> DataFrame:
    """Return the pairs ``a`` < ``b`` that list each other as neighbours with a positive cosine."""
    pair_cols = (
        least(axis.id, axis.other).alias("a"),
        greatest(axis.id, axis.other).alias("b"),
    )
    return (
        neighbours.filter(col("cosine") > 0)
        .groupBy(*pair_cols)
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )
