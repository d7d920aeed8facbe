"""Queries that replay the ratings table as a stream."""

from pyspark.sql import DataFrame, SparkSession

from tallyrec.operators.ratings import rated_since
from tallyrec.plans.inputs import END_OF_HISTORY
from tallyrec.sources.tables import read_table
from tallyrec.streaming.ratings import (
    ItemSuggestions,
    ModelMonitor,
    RatingsUpsert,
    RecommendationServing,
)
from tallyrec.streaming.replay import make_scratch_job_factory, replay


def _replay_ratings_after_history(
    spark: SparkSession,
    data_dir: str,
    job_cls: type[ItemSuggestions | ModelMonitor | RecommendationServing],
) -> DataFrame:
    ratings_df = read_table(spark, data_dir, "ratings")
    job_factory = make_scratch_job_factory(spark, job_cls)
    job_factory().start_from(ratings_df.filter(~rated_since(END_OF_HISTORY)))
    return replay(job_factory, ratings_df.filter(rated_since(END_OF_HISTORY)))


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's rater count, mean and norm after upserting all ratings, regardless of arrival order."""
    return replay(
        make_scratch_job_factory(spark, RatingsUpsert),
        read_table(spark, data_dir, "ratings"),
    )


def stream_item_cf_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each streamed rating, suggest the item's historical neighbours, excluding items in the user's history."""
    return _replay_ratings_after_history(spark, data_dir, ItemSuggestions)


def stream_als_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily error and coverage of a model trained on historical ratings, to show when it needs retraining."""
    return _replay_ratings_after_history(spark, data_dir, ModelMonitor)


def stream_recommendation_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten stored recommendations after re-ranking with the streamed ratings."""
    return _replay_ratings_after_history(spark, data_dir, RecommendationServing)
