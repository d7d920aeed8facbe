"""Champion/challenger promotion: replace the published factor model only if a new one has lower holdout error."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyrec.operators.factors import MODEL_SCHEMA, FactorModel
from tallyrec.operators.ratings import RATING_KEYS
from tallyrec.scratch import materialize
from tallyrec.sources.stored import StoredTable


class PublishedModel:
    """The published model in ``<folder>/model``, with a log of promotion decisions in ``<folder>/decisions``.

    A new model is written alongside the old one and activated only once complete, so a failure leaves the old in use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.vectors = StoredTable(spark, f"{folder}/model", MODEL_SCHEMA)
        schema = "label string, n_compared bigint, old_error double, new_error double, promoted boolean"
        self.decisions = StoredTable(spark, f"{folder}/decisions", schema)

    def load(self) -> FactorModel:
        if self.vectors.is_new:
            raise ValueError(f"no model has been published in {self.vectors.path}")
        return FactorModel.from_table(self.vectors.read())

    def publish(self, model: FactorModel, label: str = "first") -> None:
        self.vectors.replace(model.to_table(), label)

    def challenge(self, model: FactorModel, holdout_df: DataFrame) -> DataFrame:
        """Publish ``model`` if its sum of squared errors is strictly lower on the ratings both models can predict.

        Returns each holdout rating with ``old_prediction``, ``new_prediction``, the ``promoted`` flag, and the
        ``served_prediction`` of the model that is published after the decision.
        """

        def add_predictions(
            df: DataFrame, predictor: FactorModel, output_col: str
        ) -> DataFrame:
            return predictor.predict(df, keep_unknown=True).withColumnRenamed(
                "prediction", output_col
            )

        old_predictions_df = materialize(
            add_predictions(
                holdout_df.select(*RATING_KEYS, "rating"), self.load(), "old_prediction"
            )
        )
        predictions_df = materialize(
            add_predictions(old_predictions_df, model, "new_prediction")
        )
        old_error, new_error = (
            F.sum(F.pow(col(f"{version}_prediction") - col("rating"), 2))
            for version in ("old", "new")
        )
        label = f"challenge-{uuid.uuid4().hex}"
        decision_df = materialize(
            predictions_df.filter(
                "old_prediction IS NOT NULL AND new_prediction IS NOT NULL"
            ).agg(
                lit(label).alias("label"),
                count("*").alias("n_compared"),
                old_error.alias("old_error"),
                new_error.alias("new_error"),
                coalesce(new_error < old_error, lit(False)).alias("promoted"),
            )
        )
        promoted = decision_df.first().promoted
        if promoted:
            self.publish(model, label)
        self.decisions.append(decision_df, label)
        return add_predictions(
            predictions_df.withColumn("promoted", lit(promoted)),
            self.load(),
            "served_prediction",
        )
