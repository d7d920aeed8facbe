"""Approximate similarity searches that accept a bounded error to avoid the cost of high-frequency features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from tallyrec.functions.numeric import round_for_ranking
from tallyrec.functions.tiles import CARRIED_COLUMN
from tallyrec.operators.ranking import top_k
from tallyrec.operators.similarity import (
    Axis,
    find_nearest_vectors,
    build_rating_vectors,
)
from tallyrec.operators.skew import skew_join
from tallyrec.operators.sparse_product import (
    MAX_SCORE_ONLY_ENTRIES,
    apply_score_only_entries,
    count_posting_list_lengths,
    multiply,
)
from tallyrec.scratch import materialize


def find_similar_pairs(
    ratings: DataFrame,
    axis: Axis,
    threshold: float = 0.3,
    tolerance: float = 0.09,
    frequency_cutoff: int = 256,
) -> DataFrame:
    """Find pairs whose exact ``cosine`` is at least ``threshold``, with the smaller id first.

    Every pair with a cosine of at least ``threshold + tolerance`` is guaranteed to be found.

    Each vector's entries for the most frequent features are used only for scoring, as long as they account for less
    than ``threshold + tolerance`` of its squared norm. By the Cauchy-Schwarz inequality, two vectors that share only
    such entries have a cosine below that bound, and they never become a candidate pair. This prunes most of the pairs
    that a heavy rater would generate.

    :param frequency_cutoff: features with at most this many ratings are cheap and are searched exhaustively.
    """
    probes = index = vectors = build_rating_vectors(ratings, axis)
    frequent_features = materialize(
        count_posting_list_lengths(vectors).filter(col("length") > frequency_cutoff)
    )
    if not frequent_features.isEmpty():
        top_entries = top_k(
            skew_join(vectors, frequent_features, "feature"),
            "id",
            [desc("length"), "feature"],
            MAX_SCORE_ONLY_ENTRIES,
        )
        cumulative_share = F.sum(F.pow(col("value") / col("norm"), 2)).over(
            Window.partitionBy("id").orderBy("rank")
        )
        prunable = top_entries.withColumn("share", cumulative_share).filter(
            col("share") < threshold + tolerance
        )
        score_only = prunable.groupBy("id").agg(
            collect_list(struct("feature", "value")).alias(CARRIED_COLUMN)
        )
        probes, index = apply_score_only_entries(
            vectors, vectors, materialize(score_only)
        )
    pairs = multiply(probes, index, at_least=threshold)
    return axis.named(
        pairs.filter(col("id") < col("other")).select("id", "other", "score")
    )


def find_approximate_neighbours(
    ratings: DataFrame, axis: Axis, k: int = 10, quality: float = 0.9
) -> DataFrame:
    """Return up to ``k`` neighbours per vector with a positive ``cosine``, and their ``rank``. Cosines are exact.

    This runs the exact search with shorter candidate lists and relaxed pruning bounds. For every vector and rank, the
    cosine is at least ``quality`` times that of the true neighbour at that rank.
    """
    if not 0 < quality <= 1:
        raise ValueError("quality must be above 0 and at most 1")
    vectors = build_rating_vectors(ratings, axis).filter(col("value") != 0)
    return axis.named(
        find_nearest_vectors(vectors, vectors, k, quality).filter(
            round_for_ranking(col("score")) > 0
        )
    )
