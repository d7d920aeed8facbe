"""Per-group ranking and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from tallyrec.functions.numeric import round_for_ranking


def with_rank(
    df: DataFrame, partition_by: str | Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group. One task sorts a whole group, so groups must be small."""
    window = Window.partitionBy(
        *([partition_by] if isinstance(partition_by, str) else partition_by)
    ).orderBy(*order_by)
    return df.withColumn("rank", row_number().over(window))


def top_k(
    df: DataFrame,
    partition_by: str | Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``rank``.

    Spark also applies the limit before the shuffle, so even a huge group shuffles only ``k`` rows per task. For
    ``k`` above 1,000, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    return with_rank(df, partition_by, order_by).filter(col("rank") <= k)


def order_by_score_desc(score_col: str, tie_break_col: str) -> list[Column]:
    """Return the sort order for all score rankings: score descending, rounded to nine decimals, then id ascending."""
    return [round_for_ranking(col(score_col)).desc(), col(tie_break_col).asc()]
