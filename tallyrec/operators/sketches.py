"""Fixed-size sketches for distinct counts (HyperLogLog) and most frequent words (Misra-Gries)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    when,
    xxhash64,
)

from tallyrec.functions.numeric import floor_div

# A sketch has 2 ** 14 registers: 8 KB, and a standard error of 0.8%.
_LOG_REGISTERS = 14
_PERIODS_PER_BLOCK = 1_024


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch. They are hashed first, as sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64(value), _LOG_REGISTERS)


def estimate_cumulative_distinct(
    periods: DataFrame, period_col: str, sketch_cols: Mapping[str, str]
) -> DataFrame:
    """Replace each period's sketches with distinct-count estimates, and add cumulative estimates through that period.

    Periods are merged within blocks and only the blocks are merged sequentially, so no task processes every period.

    :param periods: one row per integer value of ``period_col``.
    :param sketch_cols: maps each sketch column to the output column for its cumulative estimate.
    """
    blocked = periods.withColumn(
        "_block", floor_div(col(period_col), _PERIODS_PER_BLOCK)
    )
    block_window = Window.orderBy("_block")
    cumulative_sketches = blocked.groupBy("_block").agg(
        *[
            hll_union_agg(hll_union_agg(name)).over(block_window).alias(name)
            for name in sketch_cols
        ]
    )
    prior_sketches = cumulative_sketches.select(
        "_block",
        *[
            lag(name).over(block_window).alias(output_col)
            for name, output_col in sketch_cols.items()
        ],
    )
    period_window = Window.partitionBy("_block").orderBy(period_col)
    estimates = {name: hll_sketch_estimate(name) for name in sketch_cols}
    for name, output_col in sketch_cols.items():
        merged = hll_union(
            hll_union_agg(name).over(period_window), coalesce(output_col, name)
        )
        estimates[output_col] = hll_sketch_estimate(merged)
    return blocked.join(prior_sketches, "_block").withColumns(estimates).drop("_block")


def prune_counters(counts: DataFrame, capacity: int) -> DataFrame:
    """Keep at most ``capacity`` counters (``word``, ``n``) by subtracting the next largest count from all of them.

    Over any number of merges and prunes, a word is undercounted by at most ``1 / (capacity + 1)`` of all occurrences.
    """
    top_counters = counts.orderBy(desc("n"), "word").limit(capacity + 1)
    global_window = Window.partitionBy()
    decrement = when(
        count("*").over(global_window) > capacity, F.min("n").over(global_window)
    ).otherwise(0)
    return top_counters.withColumn("n", col("n") - decrement).filter(col("n") > 0)
