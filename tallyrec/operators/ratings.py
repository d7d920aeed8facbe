"""Cleaning and profiling of a ratings table with ``user_id``, ``item_id``, ``rating`` and ``rated_at``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tallyrec.functions.numeric import floor_div, is_finite
from tallyrec.operators.skew import skew_join
from tallyrec.operators.windows import add_row_number

RATING_KEYS = ["user_id", "item_id"]


def as_ratings(
    df: DataFrame,
    user: str = "user_id",
    item: str = "item_id",
    rating: str = "rating",
    time: str | None = None,
) -> DataFrame:
    """Map the given columns to the ratings schema. Ids keep their type; ``time`` is cast to epoch seconds."""
    rated_at = lit(None) if time is None else col(time)
    return df.select(
        col(user).alias("user_id"),
        col(item).alias("item_id"),
        col(rating).try_cast("double").alias("rating"),
        rated_at.try_cast("bigint").alias("rated_at"),
    )


def is_valid_rating() -> Column:
    """Check that a row has both ids and a finite rating. Zero and negative ratings are valid."""
    return (
        col("user_id").isNotNull()
        & col("item_id").isNotNull()
        & is_finite(col("rating"))
    )


def rated_since(epoch_seconds: int) -> Column:
    """Check that ``rated_at`` is at or after the given time. A missing timestamp yields false, never null."""
    return col("rated_at").isNotNull() & (col("rated_at") >= epoch_seconds)


def version_order() -> Column:
    """Return the sort key for versions of a rating: the later time wins (null is earliest), then the higher rating."""
    return struct("rated_at", "rating")


def get_latest_versions(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and item, with the pair's number of valid rows as ``n_versions``."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*RATING_KEYS)
        .agg(F.max(version_order()).alias("latest"), count("*").alias("n_versions"))
        .select(*RATING_KEYS, "latest.rating", "latest.rated_at", "n_versions")
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep only the latest valid rating per user and item. All recommenders expect deduplicated input."""
    return get_latest_versions(ratings).drop("n_versions")


def get_rating_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` ratings that are new or supersede a ``stored`` one, with the ``old_rating`` they replace.

    Both inputs must have one rating per user and item.
    """
    stored_versions = stored.select(*RATING_KEYS, version_order().alias("old"))
    return (
        incoming.join(stored_versions, RATING_KEYS, "left")
        .filter(col("old").isNull() | (version_order() > col("old")))
        .select(
            *RATING_KEYS, "rating", "rated_at", col("old.rating").alias("old_rating")
        )
    )


def merge_latest_ratings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two sets of valid ratings, keeping the latest per pair. ``is_change`` flags inserts and updates."""
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    latest = combined.groupBy(*RATING_KEYS).agg(
        F.max(struct(version_order().alias("version"), "is_stored")).alias("winner")
    )
    is_change = col("winner.is_stored").isNull().alias("is_change")
    return latest.select(
        *RATING_KEYS, "winner.version.rating", "winner.version.rated_at", is_change
    )


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row of exact counts: all rows, valid ratings, and their distinct users, items and pairs."""
    pair_counts = ratings.groupBy(
        *[when(is_valid_rating(), col(name)).alias(name) for name in RATING_KEYS]
    ).count()
    return pair_counts.agg(
        zeroifnull(F.sum("count")).alias("n_rows"),
        zeroifnull(F.sum(when(col("user_id").isNotNull(), col("count")))).alias(
            "n_ratings"
        ),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        count("user_id").alias("n_pairs"),
    )


def norms(ratings: DataFrame, group_col: str) -> DataFrame:
    """Compute ``n_ratings`` and the Euclidean ``norm`` of the ratings per user or per item."""
    sum_of_squares = F.sum(col("rating") * col("rating"))
    return ratings.groupBy(group_col).agg(
        count("*").alias("n_ratings"), sqrt(sum_of_squares).alias("norm")
    )


def union_by_kind(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union matching per-user and per-item tables, keyed by ``kind`` ('user' or 'item') and ``id``."""

    def tag_with_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumnRenamed(f"{kind}_id", "id").select(
            lit(kind).alias("kind"), "*"
        )

    return tag_with_kind(users, "user").unionByName(tag_with_kind(items, "item"))


def collect_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's full history into one row, sorted by item.

    Row size is unbounded, so prefer ``paginate_user_histories`` if a user may have millions of ratings. Both are
    serving formats: the recommenders use one row per rating.
    """
    return ratings.groupBy("user_id").agg(*_history_aggregates())


def paginate_user_histories(ratings: DataFrame, page_size: int = 50) -> DataFrame:
    """Split each user's history into numbered pages of ``page_size`` items, bounding row and task size for heavy users."""
    numbered = add_row_number(
        ratings.select(*RATING_KEYS, "rating"), "user_id", ["item_id"], "place"
    )
    return numbered.groupBy(
        "user_id", floor_div(col("place") + page_size - 1, page_size).alias("page")
    ).agg(*_history_aggregates())


def _history_aggregates() -> tuple[Column, Column]:
    return count("*").alias("n_items"), sort_array(
        collect_list(struct("item_id", "rating"))
    ).alias("history")


def with_history(
    df: DataFrame,
    histories: DataFrame,
    user_col: str = "user_id",
    output_col: str = "history",
) -> DataFrame:
    """Join each row to the history of the user in ``user_col``. Rows of users without a history are dropped.

    With histories from ``paginate_user_histories``, each row is repeated per ``page``, so row size stays bounded.
    """
    return skew_join(
        df,
        histories.drop("n_items").withColumnsRenamed(
            {"user_id": user_col, "history": output_col}
        ),
        user_col,
    )


def purchases_as_ratings(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Derive a rating per customer and part: the largest quantity purchased, divided by ten and rounded up."""
    lines = order_lines.select(
        col("l_orderkey").alias("order_key"), "l_partkey", "l_quantity"
    )
    customers = orders.select(col("o_orderkey").alias("order_key"), "o_custkey")
    purchases = as_ratings(
        skew_join(lines, customers, "order_key"), "o_custkey", "l_partkey", "l_quantity"
    )
    return (
        purchases.filter(is_valid_rating())
        .groupBy(*RATING_KEYS)
        .agg(ceil(F.max("rating") / 10).cast("double").alias("rating"))
    )
