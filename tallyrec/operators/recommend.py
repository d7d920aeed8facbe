"""Item-based and user-based collaborative filtering.

Both expect one rating per user and item, and follow the same steps: compute each neighbour's *contribution* (rating
times cosine), sum the contributions into a ``score`` per user and unrated item, and rank each user's top items.
Neighbours are selected before rated items are excluded, so a user may get fewer recommendations than requested, or none.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyrec.functions.numeric import is_finite, round_for_ranking
from tallyrec.operators.metrics import hit_report
from tallyrec.operators.ranking import top_k, with_rank
from tallyrec.operators.ratings import (
    RATING_KEYS,
    paginate_user_histories,
    collect_user_histories,
    with_history,
)
from tallyrec.operators.similarity import USERS, Axis, find_nearest_neighbours
from tallyrec.operators.skew import skew_join
from tallyrec.operators.sparse_product import EXCLUSION_MARKER, multiply
from tallyrec.operators.windows import add_row_number, add_global_running_total
from tallyrec.scratch import materialize
from tallyrec.session import run_concurrently

_RANKS_PER_PAGE = 10_000
_ITEMS_PER_ROW = 1_000


def _build_score_factors(
    ratings: DataFrame, neighbours: DataFrame, axis: Axis
) -> tuple[DataFrame, DataFrame]:
    """Build the sparse user-by-source and item-by-source matrices whose product gives the scores.

    A source is a rated item or a neighbouring user. Each id is also added as its own neighbour with
    ``EXCLUSION_MARKER`` as the cosine, which excludes exactly the pairs that are already rated.
    """
    self_pairs = (
        ratings.select(axis.id)
        .distinct()
        .withColumns({axis.other: col(axis.id), "cosine": lit(EXCLUSION_MARKER)})
    )
    similarities = materialize(
        neighbours.select(*self_pairs.columns).unionByName(self_pairs)
    )

    def to_vectors(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*columns).toDF("id", "feature", "value")

    if axis.id == "item_id":
        return to_vectors(ratings, "user_id", "item_id", "rating"), to_vectors(
            similarities, axis.other, axis.id, "cosine"
        )
    return to_vectors(similarities, axis.id, axis.other, "cosine"), to_vectors(
        ratings, "item_id", "user_id", "rating"
    )


def recommend_from_neighbours(
    ratings: DataFrame, neighbours: DataFrame, axis: Axis, n: int = 10
) -> DataFrame:
    """Return each user's top ``n`` items from the given neighbours: ``user_id``, ``item_id``, ``score`` and ``rank``."""
    top_items = multiply(
        *_build_score_factors(ratings, neighbours, axis), k=n, same_ids=False
    )
    return top_items.select(
        col("id").alias("user_id"), col("other").alias("item_id"), "score", "rank"
    )


def recommend(ratings: DataFrame, axis: Axis, k: int = 10, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` items, using the ``k`` nearest neighbours among ``ITEMS`` or ``USERS``."""
    return recommend_from_neighbours(
        ratings, find_nearest_neighbours(ratings, axis, k), axis, n
    )


def explain_candidates(
    ratings: DataFrame, neighbours: DataFrame, axis: Axis
) -> DataFrame:
    """Return all scored candidates, with ``n_sources`` and the largest contributor as ``best_source``."""
    users, items = _build_score_factors(ratings, neighbours, axis)
    users = users.toDF("user_id", "source", "a")
    items = items.toDF("item_id", "source", "b")
    contribution = col("a") * col("b")
    return (
        skew_join(users, items, "source", both_sides=True)
        .groupBy(*RATING_KEYS)
        .agg(
            F.sum(contribution).alias("score"),
            count("*").alias("n_sources"),
            F.min(struct(-round_for_ranking(contribution), "source"))["source"].alias(
                "best_source"
            ),
        )
        .filter(is_finite(col("score")))
    )


def exclude_seen(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop candidates that the user has already rated, including those with a zero or negative rating."""
    return candidates.join(ratings.select(*RATING_KEYS), RATING_KEYS, "left_anti")


def unseen_items_of_neighbours(ratings: DataFrame, neighbours: DataFrame) -> DataFrame:
    """For each user and neighbour, list the items rated by the neighbour but not by the user as ``unseen``."""
    histories = materialize(collect_user_histories(ratings).withColumn("page", lit(1)))
    raters = histories.select(col("user_id").alias(USERS.other))
    unmatched = skew_join(neighbours, raters, USERS.other, "left_anti").withColumn(
        "unseen", array()
    )
    matched = _unseen(ratings, neighbours, histories).drop("page", "n_seen")
    return matched.unionByName(unmatched.select(matched.columns))


def unseen_pages_of_neighbours(
    ratings: DataFrame, neighbours: DataFrame, size: int = 50
) -> DataFrame:
    """Return each user's ``unseen`` items and ``n_seen`` count for every ``page`` of each neighbour's history."""
    pages = materialize(
        paginate_user_histories(ratings, size).withColumn(
            "page", col("page").cast("int")
        )
    )
    return _unseen(ratings, neighbours, pages)


def _unseen(ratings: DataFrame, neighbours: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute ``n_seen`` and ``unseen`` for each page of each neighbour's history.

    Pages are joined as arrays and filtered against an array of the user's rated items. Only for users with too many
    items for one array are the pages exploded and joined by item.
    """
    group_cols = [USERS.id, USERS.other, "page", "cosine"]
    heavy_users = materialize(
        ratings.groupBy("user_id")
        .count()
        .filter(col("count") > _ITEMS_PER_ROW)
        .drop("count")
    )

    def select_ratings_and_pages(how: str) -> tuple[DataFrame, DataFrame]:
        user_ratings, user_neighbours = (
            skew_join(df, heavy_users, "user_id", how) for df in (ratings, neighbours)
        )
        return user_ratings, with_history(user_neighbours, pages, USERS.other).select(
            *group_cols, "history"
        )

    user_ratings, neighbour_pages = select_ratings_and_pages("left_anti")
    neighbour_pages = neighbour_pages.join(
        user_ratings.groupBy("user_id").agg(collect_list("item_id").alias("own")),
        "user_id",
        "left",
    )
    unseen_entries = F.filter(
        "history",
        lambda entry: ~array_contains("own", entry["item_id"]).eqNullSafe(True),
    )
    n_seen = (F.size("history") - F.size("unseen")).cast("bigint").alias("n_seen")
    filtered = neighbour_pages.withColumn("unseen", unseen_entries).select(
        *group_cols, n_seen, "unseen"
    )
    if heavy_users.isEmpty():
        return filtered

    user_ratings, neighbour_pages = select_ratings_and_pages("left_semi")
    flagged = neighbour_pages.select(*group_cols, inline("history")).join(
        user_ratings.select(*RATING_KEYS, lit(True).alias("seen")), RATING_KEYS, "left"
    )
    unseen = sort_array(
        collect_list(when(col("seen").isNull(), struct("item_id", "rating")))
    )
    return filtered.unionByName(
        flagged.groupBy(*group_cols).agg(
            count("seen").alias("n_seen"), unseen.alias("unseen")
        )
    )


def predict_from_neighbours(
    pairs: DataFrame, ratings: DataFrame, neighbours: DataFrame, axis: Axis
) -> DataFrame:
    """Compute each pair's ``prediction`` as the cosine-weighted mean rating of its neighbours with a positive cosine.

    Pairs without any such rating are omitted.
    """
    pair_neighbours = skew_join(
        pairs.select(*RATING_KEYS), neighbours.filter(col("cosine") > 0), axis.id
    )
    neighbour_ratings = ratings.select(
        col(axis.id).alias(axis.other), axis.feature, "rating"
    )
    weighted_mean = F.sum(col("cosine") * col("rating")) / F.sum("cosine")
    return (
        skew_join(pair_neighbours, neighbour_ratings, [axis.other, axis.feature])
        .groupBy(*RATING_KEYS)
        .agg(weighted_mean.alias("prediction"))
    )


def accuracy_by_neighbour_count(
    ratings: DataFrame,
    held_out: DataFrame,
    axis: Axis,
    neighbour_counts: Sequence[int],
    n: int = 10,
) -> DataFrame:
    """Return one ``hit_report`` per neighbour count ``k``. The search runs once, for the largest count."""
    neighbours = materialize(
        find_nearest_neighbours(ratings, axis, max(neighbour_counts))
    )

    def evaluate(k: int) -> DataFrame:
        recommendations = recommend_from_neighbours(
            ratings, neighbours.filter(col("rank") <= k), axis, n
        )
        return hit_report(recommendations, held_out).select(lit(k).alias("k"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            ratings.sparkSession, *[partial(evaluate, k) for k in neighbour_counts]
        ),
    )


def blend_recommendations(
    item_based: DataFrame, user_based: DataFrame, n: int = 10
) -> DataFrame:
    """Merge two top-``n`` lists per user by rank sum. An item missing from a list gets rank ``n + 1`` in that list."""
    joined = item_based.select(*RATING_KEYS, col("rank").alias("item_rank")).join(
        user_based.select(*RATING_KEYS, col("rank").alias("user_rank")),
        RATING_KEYS,
        "full",
    )
    rank_sum = coalesce("item_rank", lit(n + 1)) + coalesce("user_rank", lit(n + 1))
    return with_rank(joined, "user_id", [rank_sum, "item_id"])


def rank_by_popularity(ratings: DataFrame) -> DataFrame:
    """Return each ``item_id`` with its 1-based rank as ``place``, by rater count descending and then id ascending.

    Items are numbered within each rater count, then offset by the number of items with more raters. A table of r
    ratings has fewer than sqrt(2r) distinct rater counts, which bounds the broadcast size.
    """
    items = materialize(ratings.groupBy("item_id").agg((-count("*")).alias("level")))
    level_totals = add_global_running_total(
        items.groupBy("level").count(), "level", "count", "up_to"
    )
    numbered = add_row_number(items, "level", ["item_id"], "place").join(
        broadcast(level_totals), "level"
    )
    return materialize(
        numbered.select(
            "item_id", (col("up_to") - col("count") + col("place")).alias("place")
        )
    )


def recommend_popular(
    excluded: DataFrame, popularity_ranks: DataFrame, n: int = 10
) -> DataFrame:
    """For each user in ``excluded``, return the ``n`` most popular items not excluded for them, with their ``rank``."""
    # At worst a user's excluded items are the most popular ones, so scanning that many extra ranks is always enough.
    max_rank = col("count") + n
    page_starts = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_PAGE)))
    pages = (
        excluded.groupBy("user_id")
        .count()
        .withColumn("first", page_starts)
        .repartition("user_id", "first")
    )
    ranks = explode(
        sequence("first", least(col("first") + _RANKS_PER_PAGE - 1, max_rank))
    ).alias("place")
    popular = exclude_seen(
        skew_join(pages.select("user_id", ranks), popularity_ranks, "place"), excluded
    )
    return top_k(popular, "user_id", ["place"], n).drop("place")


def fill_with_popular(
    recommendations: DataFrame, ratings: DataFrame, n: int = 10
) -> DataFrame:
    """Pad each user's list to ``n`` with the most-rated items not already rated by or recommended to them.

    ``source`` is 'neighbours' for the input rows and 'popular' for the fallback rows, which have a null score.
    """
    personalized = materialize(recommendations)
    complete_users = personalized.filter(col("rank") == n).select("user_id")
    excluded = skew_join(
        personalized.select(*RATING_KEYS).union(ratings.select(*RATING_KEYS)),
        complete_users,
        "user_id",
        "left_anti",
    )
    popular = recommend_popular(excluded, rank_by_popularity(ratings), n)

    primary = personalized.select(
        *RATING_KEYS,
        "score",
        lit("neighbours").alias("source"),
        col("rank").alias("place"),
    )
    fallback = popular.select(
        *RATING_KEYS, lit("popular").alias("source"), (col("rank") + n).alias("place")
    )
    return top_k(
        primary.unionByName(fallback, allowMissingColumns=True), "user_id", ["place"], n
    ).drop("place")


def compute_item_exposure(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each rated item, count its raters, the users it is recommended to, and the users for whom it ranks first."""
    rank = col("rank")
    combined = recommendations.select("item_id", rank).unionByName(
        ratings.select("item_id"), allowMissingColumns=True
    )
    return combined.groupBy("item_id").agg(
        count_if(rank.isNull()).alias("n_raters"),
        count(rank).alias("n_recommended"),
        count_if(rank == 1).alias("n_first"),
    )
