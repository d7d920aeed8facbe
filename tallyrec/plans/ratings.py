"""Loading, cleaning, profiling and splitting ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyrec.functions.numeric import floor_div
from tallyrec.jobs.loads import load_lines
from tallyrec.jobs.refresh import CurrentRatings
from tallyrec.operators import ratings, splits
from tallyrec.operators.metrics import mean_baseline
from tallyrec.operators.ratings import RATING_KEYS
from tallyrec.operators.sketches import distinct_sketch, estimate_cumulative_distinct
from tallyrec.plans.inputs import (
    kept_ratings,
    ratings_in_catalog,
    materialize_ratings,
    materialize_splits,
)
from tallyrec.scratch import materialize, new_scratch_path
from tallyrec.sources.lines import parse_rating_lines
from tallyrec.sources.tables import read_ratings_table, read_table

SECONDS_PER_WEEK = 7 * 24 * 60 * 60


def rating_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rating lines into a typed table with a time bucket and quarantine malformed lines."""
    return load_lines(
        parse_rating_lines(read_table(spark, data_dir, "rating_lines")),
        new_scratch_path(spark, "load"),
    )


def ratings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating per user and item from the catalog, with its version count."""
    with ratings_in_catalog(spark, data_dir) as view_name:
        return ratings.get_latest_versions(read_ratings_table(spark, view_name))


def rating_lines_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the text export and return the stored ratings, each marked 'inserted', 'updated' or 'kept'."""
    current_ratings = CurrentRatings(spark, new_scratch_path(spark, "ratings"))
    current_ratings.start_from(read_table(spark, data_dir, "ratings"))
    changes_df = current_ratings.merge(read_table(spark, data_dir, "rating_lines"))
    return (
        current_ratings.table.read()
        .join(changes_df.select(*RATING_KEYS, "outcome"), RATING_KEYS, "left")
        .fillna({"outcome": "kept"})
    )


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, valid ratings, users, items and user-item pairs."""
    return ratings.profile_ratings(read_table(spark, data_dir, "ratings"))


def ratings_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact weekly rating counts with weekly and cumulative estimates of distinct users and items."""
    dated_df = read_table(spark, data_dir, "ratings").filter(
        ratings.is_valid_rating() & col("rated_at").isNotNull()
    )
    weekly_df = dated_df.groupBy(
        floor_div(col("rated_at"), SECONDS_PER_WEEK).alias("week")
    ).agg(
        count("*").alias("n_ratings"),
        distinct_sketch("user_id").alias("n_users"),
        distinct_sketch("item_id").alias("n_items"),
    )
    return estimate_cumulative_distinct(
        materialize(weekly_df),
        "week",
        {"n_users": "users_to_date", "n_items": "items_to_date"},
    )


def ratings_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 60/20/20 split into train, validation and test."""
    return splits.random_split(
        kept_ratings(spark, data_dir).drop("rated_at"), RATING_KEYS
    )


def ratings_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings by the last digit of their timestamp: 0-5 train, 6-7 validation, 8-9 test."""
    return splits.time_split(kept_ratings(spark, data_dir))


def ratings_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each time split and how many of its ratings a model fitted on the training set could score."""
    return splits.split_sizes(materialize_splits(spark, data_dir))


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of a baseline that always predicts the mean rating of the train and validation sets."""
    return mean_baseline(
        ratings_time_split(spark, data_dir), col("split") == splits.TEST
    )


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's full rating history into one row."""
    return ratings.collect_user_histories(kept_ratings(spark, data_dir))


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's full rating history into pages of fifty items to keep row size bounded."""
    return ratings.paginate_user_histories(materialize_ratings(spark, data_dir))


def rating_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each user's and each item's rating vector."""
    deduplicated_df = kept_ratings(spark, data_dir)
    return ratings.union_by_kind(
        ratings.norms(deduplicated_df, "user_id"),
        ratings.norms(deduplicated_df, "item_id"),
    )
