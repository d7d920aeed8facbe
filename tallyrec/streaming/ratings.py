"""Streaming jobs over ratings, which may arrive out of order."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tallyrec.functions.numeric import floor_div
from tallyrec.operators import als
from tallyrec.operators.factors import MODEL_SCHEMA, FactorModel
from tallyrec.operators.ratings import (
    RATING_KEYS,
    deduplicate_ratings,
    is_valid_rating,
    merge_latest_ratings,
)
from tallyrec.operators.recommend import recommend_from_neighbours
from tallyrec.operators.similarity import ITEMS, find_nearest_neighbours
from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize
from tallyrec.session import run_concurrently
from tallyrec.sources.stored import KEY_BUCKETS, KeyedTable, StoredTable, SummedTable
from tallyrec.sources.tables import SCHEMAS
from tallyrec.streaming.job import StreamJob

SECONDS_PER_DAY = 24 * 60 * 60

_NEIGHBOURS_SCHEMA = "item_id bigint, item_v bigint, cosine double"


class RatingsUpsert(StreamJob):
    """Maintains the latest rating per user and item, and each item's rater count, mean and norm.

    Item subtotals are stored per user bucket. Each micro-batch recomputes the affected subtotals from the current
    ratings, so replaced ratings leave no residual floating-point error.
    """

    _CELL = ["item_id", "user_bucket"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, user_buckets=KEY_BUCKETS)
        self.ratings = KeyedTable(
            spark, f"{folder}/ratings", SCHEMAS["ratings"], RATING_KEYS
        )
        schema = "item_id bigint, user_bucket int, n_raters bigint, points double, squares double"
        self.subtotals = KeyedTable(spark, f"{folder}/subtotals", schema, self._CELL)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_rating())

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        bucket = self.ratings.bucket
        rating = col("rating")
        existing_df = self.ratings.lookup(
            df.select("item_id", bucket.alias("bucket")), before=batch_id
        )
        merged_df = self._computed_once(merge_latest_ratings(existing_df, df))
        subtotals_df = merged_df.groupBy("item_id", bucket.alias("user_bucket")).agg(
            count("*").alias("n_raters"),
            F.sum(rating).alias("points"),
            F.sum(rating * rating).alias("squares"),
        )
        run_concurrently(
            self.spark,
            lambda: self.ratings.upsert(merged_df.filter("is_change"), batch_id),
            lambda: self.subtotals.upsert(subtotals_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return ``n_raters``, ``mean_rating`` and ``norm`` per ``item_id``."""
        n_raters = F.sum("n_raters")
        mean = F.sum("points") / n_raters
        norm = sqrt(F.sum("squares"))
        grouped_by_item = self.subtotals.read().groupBy("item_id")
        return grouped_by_item.agg(
            n_raters.alias("n_raters"), mean.alias("mean_rating"), norm.alias("norm")
        )


class RecommendationServing(StreamJob):
    """Maintains each user's top ``n`` item-based recommendations, using each item's ``k`` neighbours in the history.

    Each micro-batch recomputes recommendations for the users it contains, so an item is no longer recommended once the
    user has rated it.
    """

    _PLACE = ["user_id", "rank"]

    def __init__(self, spark: SparkSession, folder: str, k: int = 10, n: int = 10):
        super().__init__(spark, folder, k=k, n=n)
        self.k, self.n = k, n
        self.ratings = KeyedTable(
            spark, f"{folder}/ratings", SCHEMAS["ratings"], RATING_KEYS
        )
        self.neighbours = KeyedTable(
            spark, f"{folder}/neighbours", _NEIGHBOURS_SCHEMA, [ITEMS.id, ITEMS.other]
        )
        schema = "user_id bigint, item_id bigint, score double, rank int"
        self.lists = KeyedTable(spark, f"{folder}/recommendations", schema, self._PLACE)

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the ratings, neighbours and recommendations from ``history_df``, unless they already exist."""
        if self.lists.is_new:
            deduped_df = materialize(deduplicate_ratings(history_df))
            neighbours_df = materialize(
                find_nearest_neighbours(deduped_df, ITEMS, self.k)
            )
            self.ratings.replace(deduped_df, "history")
            self.neighbours.replace(neighbours_df, "history")
            self.lists.replace(
                recommend_from_neighbours(deduped_df, neighbours_df, ITEMS, self.n),
                "history",
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_rating())

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        if self.lists.is_new:
            raise ValueError(
                "there are no stored recommendations yet; call start_from first"
            )
        merged_df = self._computed_once(
            merge_latest_ratings(
                self.ratings.lookup(df.select("user_id"), before=batch_id), df
            )
        )
        recs_df = self._computed_once(
            recommend_from_neighbours(
                merged_df,
                self.neighbours.lookup(merged_df.select("item_id")),
                ITEMS,
                self.n,
            )
        )
        ranks_df = (
            merged_df.select("user_id")
            .distinct()
            .withColumn("rank", explode(sequence(lit(1), lit(self.n))))
        )
        run_concurrently(
            self.spark,
            lambda: self.ratings.upsert(merged_df.filter("is_change"), batch_id),
            lambda: self.lists.upsert(
                recs_df,
                batch_id,
                delete=ranks_df.join(recs_df, self._PLACE, "left_anti"),
            ),
        )

    def result(self) -> DataFrame:
        return self.lists.read()


class ItemSuggestions(StreamJob):
    """Suggests the rated item's stored neighbours for each incoming rating, excluding items in the user's history."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, user_buckets=KEY_BUCKETS)
        self.history = KeyedTable(
            spark, f"{folder}/history", "user_id bigint, item_id bigint", RATING_KEYS
        )
        self.neighbours = KeyedTable(
            spark, f"{folder}/neighbours", _NEIGHBOURS_SCHEMA, [ITEMS.id, ITEMS.other]
        )
        schema = "user_id bigint, item_id bigint, rated_at bigint, item_v bigint, score double"
        self.suggestions = StoredTable(spark, f"{folder}/suggestions", schema)

    def start_from(self, history_df: DataFrame, k: int = 10) -> None:
        """Store the rating history and each item's ``k`` nearest neighbours, unless they already exist."""
        if self.neighbours.is_new:
            deduped_df = materialize(deduplicate_ratings(history_df))
            self.history.replace(deduped_df, "history")
            self.neighbours.replace(
                find_nearest_neighbours(deduped_df, ITEMS, k), "history"
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_rating())

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        seen_df = self.history.lookup(df.select("user_id"))
        candidates_df = skew_join(
            df, self.neighbours.lookup(df.select("item_id")), "item_id"
        )
        unseen_df = candidates_df.join(
            seen_df.select("user_id", col("item_id").alias("item_v")),
            ["user_id", "item_v"],
            "left_anti",
        )
        self.suggestions.append(
            unseen_df.withColumn("score", col("rating") * col("cosine")), batch_id
        )

    def result(self) -> DataFrame:
        return self.suggestions.read()


class ModelMonitor(StreamJob):
    """Scores incoming ratings with a saved factor model, and tracks its error and coverage per day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "day_number bigint, n_ratings bigint, n_scored bigint, model_error double, baseline_error double"
        self.vectors = StoredTable(spark, f"{folder}/model", MODEL_SCHEMA)
        self.baseline = StoredTable(spark, f"{folder}/baseline", "mean_rating double")
        self.days = SummedTable(spark, f"{folder}/days", schema, ["day_number"])

    def start_from(
        self, history_df: DataFrame, settings: als.Settings = als.Settings()
    ) -> None:
        """Fit and save the model and its mean-rating baseline, unless they already exist."""
        if self.vectors.is_new:
            deduped_df = materialize(deduplicate_ratings(history_df))
            self.baseline.replace(
                deduped_df.agg(avg("rating").alias("mean_rating")), "history"
            )
            self.vectors.replace(als.fit(deduped_df, settings).to_table(), "history")

    @cached_property
    def _model_and_mean(self) -> tuple[FactorModel, float | None]:
        if self.vectors.is_new:
            raise ValueError("there is no saved model yet; call start_from first")
        return (
            FactorModel.from_table(self.vectors.read()),
            self.baseline.read().first().mean_rating,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_rating())

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        model, mean = self._model_and_mean
        is_scored = col("prediction").isNotNull()
        errors_df = model.predict(df, keep_unknown=True).select(
            floor_div(col("rated_at"), SECONDS_PER_DAY).alias("day_number"),
            lit(1).alias("n_ratings"),
            is_scored.cast("int").alias("n_scored"),
            F.pow(col("prediction") - col("rating"), 2).alias("model_error"),
            when(is_scored, F.pow(lit(mean) - col("rating"), 2)).alias(
                "baseline_error"
            ),
        )
        self.days.add(errors_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``n_ratings``, ``n_scored``, ``rmse`` and ``baseline_rmse`` per ``day_number``.

        Both RMSE values are computed over scored ratings only.
        """
        return self.days.read().select(
            "day_number",
            "n_ratings",
            "n_scored",
            sqrt(try_divide("model_error", "n_scored")).alias("rmse"),
            sqrt(try_divide("baseline_error", "n_scored")).alias("baseline_rmse"),
        )
