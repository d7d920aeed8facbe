"""Shared query inputs derived from the ratings table."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyrec.operators.ratings import RATING_KEYS, deduplicate_ratings
from tallyrec.operators.splits import TEST, TRAIN, VALIDATION, only, time_split
from tallyrec.scratch import materialize
from tallyrec.sources.tables import read_table

# 1 July 2024 in epoch seconds. Queries that evaluate a model on later ratings train only on those before this cutoff.
END_OF_HISTORY = 1_719_792_000


def kept_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ratings used for training: one valid rating per user and item."""
    return deduplicate_ratings(read_table(spark, data_dir, "ratings"))


def materialize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the deduplicated ratings for reuse by downstream steps."""
    return materialize(kept_ratings(spark, data_dir).drop("rated_at"))


def materialize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the deduplicated ratings with their time split for reuse by downstream steps."""
    return materialize(
        time_split(kept_ratings(spark, data_dir)).select(
            *RATING_KEYS, "rating", "split"
        )
    )


def load_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings as a (train + validation, test) pair."""
    ratings_df = materialize_splits(spark, data_dir)
    return only(ratings_df, TRAIN, VALIDATION), only(ratings_df, TEST)


@contextmanager
def ratings_in_catalog(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Register the ratings as a temporary view, yield its name, and drop it on exit."""
    view_name = f"ratings_{uuid.uuid4().hex}"
    read_table(spark, data_dir, "ratings").createTempView(view_name)
    try:
        yield view_name
    finally:
        spark.catalog.dropTempView(view_name)
