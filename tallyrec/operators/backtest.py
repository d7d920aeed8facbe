"""Backtest recommendations made at the start of each historical period against the items users rated during it."""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    least,
    lit,
    log2,
    zeroifnull,
)

from tallyrec.operators.ratings import (
    RATING_KEYS,
    deduplicate_ratings,
    is_valid_rating,
    rated_since,
)
from tallyrec.operators.recommend import (
    exclude_seen,
    rank_by_popularity,
    recommend_from_neighbours,
    recommend_popular,
)
from tallyrec.operators.similarity import ITEMS, find_nearest_neighbours
from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize
from tallyrec.session import run_concurrently

_METRIC_COLUMNS = ["n_users", "n_targets", "n_hits", "ndcg"]


def backtest(
    ratings: DataFrame, bounds: Sequence[int], k: int = 10, n: int = 10
) -> DataFrame:
    """Return one :func:`ranking_report` row per ``period`` (numbered from 1) and ``method``.

    The methods are 'item_cf' and 'popular' (the most-rated items). Both recommend ``n`` items using only ratings that
    are undated or precede the period. A period's targets are the items that existing users first rated during it.

    :param ratings: all versions of every rating, so that later updates do not hide the values known at the time.
    :param bounds: the start of each period followed by the end of the last one, in epoch seconds.
    """
    if len(bounds) < 2 or any(start >= end for start, end in pairwise(bounds)):
        raise ValueError("the bounds must be two or more rising times")

    def evaluate_period(period: int, start: int, end: int) -> DataFrame:
        history = materialize(
            deduplicate_ratings(ratings.filter(~rated_since(start))).drop("rated_at")
        )
        test_pairs = (
            ratings.filter(is_valid_rating() & rated_since(start) & ~rated_since(end))
            .select(*RATING_KEYS)
            .distinct()
        )
        known_user_pairs = skew_join(
            materialize(test_pairs),
            history.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        targets = materialize(exclude_seen(known_user_pairs, history))
        test_user_history = materialize(
            skew_join(
                history, targets.select("user_id").distinct(), "user_id", "left_semi"
            )
        )
        recommendations = {
            "item_cf": recommend_from_neighbours(
                test_user_history, find_nearest_neighbours(history, ITEMS, k), ITEMS, n
            ),
            "popular": recommend_popular(
                test_user_history, rank_by_popularity(history), n
            ),
        }
        reports = [
            ranking_report(recommendations[method], targets, n).select(lit(method), "*")
            for method in recommendations
        ]
        return (
            reduce(DataFrame.union, reports)
            .select(lit(period), "*")
            .toDF("period", "method", *_METRIC_COLUMNS)
        )

    tasks = [
        partial(evaluate_period, period, *interval)
        for period, interval in enumerate(pairwise(bounds), start=1)
    ]
    return reduce(DataFrame.union, run_concurrently(ratings.sparkSession, *tasks))


def ranking_report(recommendations: DataFrame, targets: DataFrame, n: int) -> DataFrame:
    """Return one row of ranking metrics over the users that have targets.

    The columns are ``n_users``, ``n_targets``, ``n_hits`` and ``ndcg``, the mean NDCG@n with binary relevance.
    """
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    ranked_targets = targets.join(
        recommendations.select(*RATING_KEYS, "rank"), RATING_KEYS, "left"
    )
    user_metrics = ranked_targets.groupBy("user_id").agg(
        count("*").alias("n_targets"),
        count("rank").alias("n_hits"),
        zeroifnull(F.sum(1 / log2(col("rank") + 1))).alias("gain"),
    )
    return user_metrics.agg(
        count("*").alias("n_users"),
        zeroifnull(F.sum("n_targets")).alias("n_targets"),
        zeroifnull(F.sum("n_hits")).alias("n_hits"),
        avg(
            col("gain") / element_at(ideal_dcg, least("n_targets", lit(n)).cast("int"))
        ).alias("ndcg"),
    )
