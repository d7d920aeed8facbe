"""Collaborative filtering queries: similarities, nearest neighbours, recommendations and evaluation metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyrec.jobs.recommendations import publish_recommendations
from tallyrec.jobs.refresh import ItemNeighbours
from tallyrec.operators import approximate, metrics, recommend
from tallyrec.operators.backtest import backtest
from tallyrec.operators.components import find_connected_components
from tallyrec.operators.ratings import purchases_as_ratings, rated_since
from tallyrec.operators.similarity import (
    ITEMS,
    USERS,
    Axis,
    find_mutual_neighbours,
    find_nearest_neighbours,
    collect_neighbour_lists,
    compute_similarity,
)
from tallyrec.plans.inputs import (
    load_holdout_split,
    ratings_in_catalog,
    materialize_ratings,
)
from tallyrec.scratch import materialize, new_scratch_path
from tallyrec.session import run_concurrently
from tallyrec.sources.tables import drop_table, read_table

# The start of the last week of 2024, in epoch seconds.
LATEST_WEEK_START = 1_735_084_800

# The start of each quarter of 2024 and the end of the year, in epoch seconds.
QUARTER_BOUNDARIES = (
    1_704_067_200,
    1_711_929_600,
    1_719_792_000,
    1_727_740_800,
    1_735_689_600,
)


def _run_publish_job(spark: SparkSession, data_dir: str, axis: Axis) -> DataFrame:
    """Run the publish job with temporary source and target tables. The output files remain after these are dropped."""
    with ratings_in_catalog(spark, data_dir) as source_table:
        target_table = f"recommended_from_{source_table}"
        location = new_scratch_path(spark, "recommendations")
        published = publish_recommendations(
            spark, source_table, target_table, axis, location=location
        )
        drop_table(spark, target_table)
    return published


def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user, based on similarity to the items they rated."""
    return _run_publish_job(spark, data_dir, ITEMS)


def user_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user, based on the ratings of their ten most similar users."""
    return _run_publish_job(spark, data_dir, USERS)


def purchase_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten parts that each customer has not bought, using order lines as implicit ratings."""
    purchase_ratings = purchases_as_ratings(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )
    return recommend.recommend(materialize(purchase_ratings), ITEMS)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every pair of items with a rater in common."""
    return compute_similarity(materialize_ratings(spark, data_dir), ITEMS)


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every pair of users with a rated item in common."""
    return compute_similarity(materialize_ratings(spark, data_dir), USERS)


def item_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with cosine >= 0.3, pruning most pairs from heavy raters. All pairs >= 0.39 are found."""
    return approximate.find_similar_pairs(materialize_ratings(spark, data_dir), ITEMS)


def item_neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each item's ten most similar items into a list, for serving related-item suggestions."""
    return collect_neighbour_lists(
        find_nearest_neighbours(materialize_ratings(spark, data_dir), ITEMS), ITEMS
    )


def user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten most similar users."""
    return find_nearest_neighbours(materialize_ratings(spark, data_dir), USERS)


def user_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate neighbours per user, each at least 90% as similar as the exact neighbour of that rank."""
    return approximate.find_approximate_neighbours(
        materialize_ratings(spark, data_dir), USERS
    )


def user_neighbour_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of a user's ten nearest neighbours, list the items that the neighbour has rated and the user has not."""
    ratings = materialize_ratings(spark, data_dir)
    return recommend.unseen_items_of_neighbours(
        ratings, materialize(find_nearest_neighbours(ratings, USERS))
    )


def user_neighbour_unseen_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the ratings of each user's ten nearest neighbours, 50 per page, then drop items the user has rated."""
    ratings = materialize_ratings(spark, data_dir)
    return recommend.unseen_pages_of_neighbours(
        ratings, materialize(find_nearest_neighbours(ratings, USERS))
    )


def item_cf_explained_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item-based candidates per user, each with the rated item that contributes most to its score."""
    ratings = materialize_ratings(spark, data_dir)
    return recommend.explain_candidates(
        ratings, materialize(find_nearest_neighbours(ratings, ITEMS)), ITEMS
    )


def item_neighbours_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store item neighbours computed without the latest week, refresh them, and return their old and new ranks."""
    ratings = read_table(spark, data_dir, "ratings")
    is_recent = rated_since(LATEST_WEEK_START)
    neighbours = ItemNeighbours(spark, new_scratch_path(spark, "neighbours"))
    neighbours.start_from(ratings.filter(~is_recent))
    return neighbours.refresh(ratings, ratings.filter(is_recent))


def item_neighbour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related items by the connected components of the mutual nearest-neighbour graph."""
    ratings = materialize_ratings(spark, data_dir)
    edges = find_mutual_neighbours(find_nearest_neighbours(ratings, ITEMS), ITEMS)
    return find_connected_components(ratings.select("item_id").distinct(), edges)


def item_cf_neighbour_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision and recall of item-based recommendations with 5, 10 and 20 neighbours."""
    return recommend.accuracy_by_neighbour_count(
        *load_holdout_split(spark, data_dir), ITEMS, (5, 10, 20)
    )


def user_cf_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision and recall of user-based recommendations."""
    train, holdout = load_holdout_split(spark, data_dir)
    return metrics.hit_report(recommend.recommend(train, USERS), holdout)


def _evaluate_rating_predictions(
    spark: SparkSession, data_dir: str, axis: Axis
) -> DataFrame:
    train, holdout = load_holdout_split(spark, data_dir)
    predictions = recommend.predict_from_neighbours(
        holdout, train, materialize(find_nearest_neighbours(train, axis)), axis
    )
    return metrics.prediction_report(predictions, holdout, train)


def item_cf_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of item-based rating predictions and the improvement over a mean-rating baseline."""
    return _evaluate_rating_predictions(spark, data_dir, ITEMS)


def user_cf_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of user-based rating predictions and the improvement over a mean-rating baseline."""
    return _evaluate_rating_predictions(spark, data_dir, USERS)


def cf_blended_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's item-based and user-based recommendations into one list, ordered by the sum of their ranks."""
    ratings = materialize_ratings(spark, data_dir)
    recommendations = run_concurrently(
        spark, *[partial(recommend.recommend, ratings, axis) for axis in (ITEMS, USERS)]
    )
    return recommend.blend_recommendations(*recommendations)


def item_cf_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user, using item-based results first and falling back to the most-rated items."""
    ratings = materialize_ratings(spark, data_dir)
    return recommend.fill_with_popular(recommend.recommend(ratings, ITEMS), ratings)


def item_cf_catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's recommendation count with its rating count to measure popularity bias."""
    ratings = materialize_ratings(spark, data_dir)
    return recommend.compute_item_exposure(recommend.recommend(ratings, ITEMS), ratings)


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest item-based recommendations and a popularity baseline against new ratings in each quarter of 2024."""
    return backtest(
        read_table(spark, data_dir, "ratings"), QUARTER_BOUNDARIES
    ).withColumnRenamed("period", "quarter")
