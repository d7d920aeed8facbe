"""Compute recommendations from a catalog table of ratings and publish them to a target table."""

from pyspark.sql import DataFrame, SparkSession

from tallyrec.operators import als
from tallyrec.operators.factors import FactorModel
from tallyrec.operators.ratings import deduplicate_ratings
from tallyrec.operators.recommend import recommend
from tallyrec.operators.similarity import Axis
from tallyrec.scratch import materialize, scratch_scope
from tallyrec.sources.tables import publish_table, read_ratings_table


def _current(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        deduplicate_ratings(read_ratings_table(spark, source)).drop("rated_at")
    )


def publish_recommendations(
    spark: SparkSession,
    source: str,
    target: str,
    axis: Axis,
    k: int = 10,
    n: int = 10,
    location: str | None = None,
) -> DataFrame:
    """Recommend ``n`` items per user in table ``source`` using ``k`` nearest neighbours, overwriting table ``target``.

    :param location: the storage path of ``target``. Defaults to the catalog's managed location.
    """
    with scratch_scope(spark):
        return publish_table(
            recommend(_current(spark, source), axis, k, n), target, location
        )


def fit_model(
    spark: SparkSession,
    source: str,
    path: str,
    settings: als.Settings,
    seed: int = als.SEED,
) -> FactorModel:
    """Fit a factor model on table ``source`` and save it to a new directory at ``path``."""
    with scratch_scope(spark):
        return als.fit(_current(spark, source), settings, seed, path)


def publish_model_recommendations(
    spark: SparkSession,
    source: str,
    target: str,
    model_path: str,
    n: int = 10,
    location: str | None = None,
) -> DataFrame:
    """Overwrite table ``target`` with a saved model's top ``n`` items per user, excluding those rated in ``source``."""
    with scratch_scope(spark):
        recommendations_df = FactorModel.load(spark, model_path).recommend(
            _current(spark, source), n
        )
        return publish_table(recommendations_df, target, location)
