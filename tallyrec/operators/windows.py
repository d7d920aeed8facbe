"""Skew-tolerant running and trailing sums per key.

A standard window sends all rows of a key to one task. Here, a hot key's rows are range-partitioned into *segments*,
each prefixed with *overlap* rows that represent the preceding data: the last few rows for a trailing sum, or one row
with the cumulative total for a running sum. A window partitioned by key and segment then gives exact results, and the
overlap rows are dropped. Without hot keys, each operator is a single standard window.

In all operators, null keys form one group, nulls sort first, null values are ignored, and a sum of only nulls is null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
)

from tallyrec.functions.numeric import floor_div
from tallyrec.limits import HOT_KEY_ROWS
from tallyrec.operators.skew import MAX_SALT_BUCKETS, find_hot_keys, skew_join
from tallyrec.scratch import materialize
from tallyrec.session import get_task_slots

SEGMENT = "segment"
OVERLAP = "lead_in"

_STEPS_PER_BLOCK = 1_000


def _split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return df, None
    hot_key_lookup = hot_keys.select(col(key).alias("_hot_key"))
    join_condition = col(key).eqNullSafe(col("_hot_key"))
    return df.join(hot_key_lookup, join_condition, "left_anti"), df.join(
        hot_key_lookup, join_condition, "left_semi"
    )


def _range_partition_segments(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    # The row id lets a partition boundary fall between identical rows. Materialize it so task retries see the same ids.
    with_row_id = materialize(df.withColumn("_row", monotonically_increasing_id()))
    required_segments = with_row_id.count() // HOT_KEY_ROWS.of(df.sparkSession) + 1
    num_segments = min(
        MAX_SALT_BUCKETS, max(required_segments, 2 * get_task_slots(df.sparkSession))
    )
    partitioned = with_row_id.repartitionByRange(num_segments, key, *order_cols, "_row")
    return materialize(
        partitioned.withColumn(SEGMENT, spark_partition_id()).drop("_row")
    )


def _build_overlapping_segments(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    overlap_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    regular_rows, hot_rows = _split_by_hot_keys(df, key)
    single_segment = regular_rows.withColumns({SEGMENT: lit(0), OVERLAP: lit(False)})
    if hot_rows is None:
        return single_segment
    segments = _range_partition_segments(hot_rows, key, order_cols)
    overlap_rows = overlap_fn(segments).withColumn(OVERLAP, lit(True))
    return single_segment.unionByName(
        segments.withColumn(OVERLAP, lit(False))
    ).unionByName(overlap_rows, allowMissingColumns=True)


def _sum_over_segments(
    segmented: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_col: str,
    frame_start: int,
    output_col: str,
):
    window = (
        Window.partitionBy(key, SEGMENT)
        .orderBy(desc(OVERLAP), *order_cols)
        .rowsBetween(frame_start, Window.currentRow)
    )
    return (
        segmented.withColumn(output_col, F.sum(value_col).over(window))
        .filter(~col(OVERLAP))
        .drop(SEGMENT, OVERLAP)
    )


def add_window_overlap(
    df: DataFrame, key: str, order_cols: Sequence[str], preceding: int
) -> DataFrame:
    """Segment ``df`` and add overlap rows for any SQL or DataFrame window that looks back at most ``preceding`` rows.

    Adds the columns ``segment`` and ``lead_in``. Use ``PARTITION BY key, segment ORDER BY lead_in DESC, order_cols...``
    and keep the rows where ``lead_in`` is false.
    """
    if preceding < 0:
        raise ValueError("preceding must not be negative")

    def get_preceding_rows(segments: DataFrame) -> DataFrame:
        segment_window = Window.partitionBy(key, SEGMENT)
        tail_rows = segments.withColumn(
            "_from_end",
            row_number().over(segment_window.orderBy(*map(desc, order_cols))),
        )
        tail_rows = tail_rows.filter(col("_from_end") <= preceding)
        # A segment may be shorter than the window frame, so overlap rows can come from several earlier segments.
        lookback_window = (
            Window.partitionBy(key)
            .orderBy(SEGMENT, desc("_from_end"))
            .rowsBetween(-max(preceding, 1), -1)
        )
        return (
            tail_rows.withColumn(
                "_before", collect_list(struct(*df.columns)).over(lookback_window)
            )
            .withColumn("_first", F.max("_from_end").over(segment_window))
            .filter(col("_from_end") == col("_first"))
            .select(SEGMENT, inline("_before"))
        )

    return _build_overlapping_segments(df, key, order_cols, get_preceding_rows)


def add_trailing_sum(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    preceding: int = 3,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` over the current row and up to ``preceding`` rows before it."""
    return _sum_over_segments(
        add_window_overlap(df, key, order_cols, preceding),
        key,
        order_cols,
        value_col,
        -preceding,
        output_col,
    )


def add_running_total_by_row(
    df: DataFrame, key: str, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value_col`` per key, up to and including the current row."""

    def compute_segment_offsets(segments: DataFrame) -> DataFrame:
        lookback_window = (
            Window.partitionBy(key)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return segments.groupBy(key, SEGMENT).agg(
            F.sum(F.sum("_amount")).over(lookback_window).alias("_amount")
        )

    segmented = _build_overlapping_segments(
        df.withColumn("_amount", col(value_col)),
        key,
        order_cols,
        compute_segment_offsets,
    )
    return _sum_over_segments(
        segmented, key, order_cols, "_amount", Window.unboundedPreceding, output_col
    ).drop("_amount")


def add_global_running_total(
    df: DataFrame, step_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the global cumulative sum of ``value_col``, ordered by ``step_col`` (distinct integers).

    Each block of steps is summed independently, so the unpartitioned window processes only one total per block.
    """
    df = df.withColumn("_stretch", floor_div(col(step_col), _STEPS_PER_BLOCK))
    block_totals = df.groupBy("_stretch").agg(F.sum(value_col).alias("_total"))
    block_offsets = block_totals.select(
        "_stretch",
        (F.sum("_total").over(Window.orderBy("_stretch")) - col("_total")).alias(
            output_col
        ),
    )
    block_running_total = F.sum(value_col).over(
        Window.partitionBy("_stretch").orderBy(step_col)
    )
    return (
        df.join(block_offsets, "_stretch")
        .withColumn(output_col, col(output_col) + block_running_total)
        .drop("_stretch")
    )


def add_row_number(
    df: DataFrame, key: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each key, as a 64-bit integer."""
    return add_running_total_by_row(
        df.withColumn("_one", lit(1)), key, order_cols, "_one", output_col
    ).drop("_one")


def _sum_over_peers(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    output_col: str,
    window: WindowSpec,
    sum_peer_groups: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a window sum shared by rows with equal key and order value. Hot keys are pre-aggregated, then joined back."""
    regular_rows, hot_rows = _split_by_hot_keys(df, key)
    regular_sums = regular_rows.withColumn(output_col, F.sum(value_col).over(window))
    if hot_rows is None:
        return regular_sums
    join_key = struct(key, order_col).alias("_step")
    peer_sums = materialize(
        sum_peer_groups(
            hot_rows.groupBy(key, order_col).agg(F.sum(value_col).alias(value_col))
        ).select(key, order_col, output_col)
    )
    return regular_sums.unionByName(
        skew_join(
            hot_rows.select("*", join_key),
            peer_sums.select(join_key, output_col),
            "_step",
        ).drop("_step")
    )


def add_running_total(
    df: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value_col`` per key. Rows tied on ``order_col`` share a total."""
    window = Window.partitionBy(key).orderBy(order_col)
    return _sum_over_peers(
        df,
        key,
        order_col,
        value_col,
        output_col,
        window,
        lambda peer_groups: add_running_total_by_row(
            peer_groups, key, [order_col], value_col, output_col
        ),
    )


def add_trailing_days_sum(
    df: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
    output_col: str,
    days: int = 3,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` per key over the row's date and the preceding ``days`` days."""
    window = (
        Window.partitionBy(key)
        .orderBy(unix_date(date_col))
        .rangeBetween(-days, Window.currentRow)
    )
    return _sum_over_peers(
        df,
        key,
        date_col,
        value_col,
        output_col,
        window,
        lambda daily_totals: daily_totals.withColumn(
            output_col, F.sum(value_col).over(window)
        ),
    )
