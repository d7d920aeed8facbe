"""Tune a factor model on raw rating lines and report its improvement over a mean-rating baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tallyrec.jobs.loads import write_parquet_dir
from tallyrec.operators import als
from tallyrec.operators.factors import FactorModel
from tallyrec.operators.metrics import improvement_pct, rmse, rmse_of_mean
from tallyrec.operators.splits import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    only,
    random_split,
)
from tallyrec.sources.lines import select_valid_records, parse_rating_lines, rejected


def select_model(
    lines_df: DataFrame,
    output: str,
    param_grid: Sequence[als.Settings] | None = None,
    seed: int = als.SEED,
) -> DataFrame:
    """Split the ratings randomly, run a grid search, and test the best model by validation RMSE without refitting.

    Writes ``ratings`` (with their split), ``rejected``, ``model`` and ``report`` under ``output``, and returns the
    one-row report. If no trial has a finite validation error, no model is selected and its report columns are null.
    """
    parsed_df = parse_rating_lines(lines_df)
    n_rejected = write_parquet_dir(rejected(parsed_df), f"{output}/rejected").count()
    ratings_df = write_parquet_dir(
        random_split(select_valid_records(parsed_df), ["line_id"], seed=seed),
        f"{output}/ratings",
    )

    train_df = only(ratings_df, TRAIN)
    validation_df = only(ratings_df, VALIDATION)
    trials = als.run_trials(
        train_df, validation_df, param_grid or als.grid(), seed, on_train=False
    )
    best, test_rmse = als.best_trial(trials), None
    if best:
        best.model.save(f"{output}/model")
        predictions_df = FactorModel.load(
            lines_df.sparkSession, f"{output}/model"
        ).predict(only(ratings_df, TEST))
        test_rmse = predictions_df.agg(rmse(col("prediction"), col("rating"))).first()[
            0
        ]

    rating = col("rating")
    is_test = col("split") == TEST
    report_df = ratings_df.agg(
        count("*").alias("n_ratings"),
        lit(n_rejected).cast("bigint").alias("n_rejected"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        *[count_if(col("split") == split).alias(f"n_{split}") for split in SPLITS],
        lit(best and best.settings.rank).cast("int").alias("best_rank"),
        lit(best and best.settings.reg).cast("double").alias("best_reg"),
        lit(best and best.settings.iterations).cast("int").alias("best_iterations"),
        lit(best and best.validation_rmse).cast("double").alias("validation_rmse"),
        lit(test_rmse).cast("double").alias("test_rmse"),
        rmse_of_mean(when(~is_test, rating), when(is_test, rating)).alias(
            "baseline_rmse"
        ),
    ).withColumn(
        "improvement_pct", improvement_pct(col("baseline_rmse"), col("test_rmse"))
    )
    return write_parquet_dir(report_df, f"{output}/report")
