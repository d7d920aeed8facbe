import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyrec.jobs.trailing_report import trailing_sum_in_sql
from tallyrec.limits import HOT_KEY_ROWS
from tallyrec.operators import durations, windows
from tallyrec.sources.tables import SCHEMAS
from tests.support import assert_rows, table

SCHEMA = "pcode bigint, day date, duration int"
ORDER = ["day", "duration"]


def date_from_offset(days: int) -> date:
    return date(2020, 1, 1) + timedelta(days=days)


def make_skewed_reports() -> list[tuple]:
    """Build reports with two hot keys (one null) and many null durations. A third of the rows are identical."""
    rng = random.Random(1)
    duration_values = [None, None, -5, 0, 1, 7, 2**31 - 1]
    codes = [rng.choice([1, 1, 1, None, None, i]) for i in range(150)]
    rows = [
        (code, date_from_offset(rng.randrange(20)), rng.choice(duration_values))
        for code in codes
    ]
    return (
        rows
        + [(1, date_from_offset(9), 7)] * 90
        + [(None, date_from_offset(-9), None)] * 30
    )


def reference_window_sum(rows: list[tuple], get_frame) -> list[tuple]:
    """Append to each row the duration sum over ``get_frame(sorted partition, row index)``, partitioning by code."""
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    result = []
    for _, partition in groupby(sorted_rows, key=lambda row: row[0]):
        partition = list(partition)
        for index, row in enumerate(partition):
            values = [
                frame_row[2]
                for frame_row in get_frame(partition, index)
                if frame_row[2] is not None
            ]
            result.append((*row, sum(values) if values else None))
    return result


def test_window_frames_differ_on_duplicate_dates_and_gaps(spark):
    df = table(
        spark,
        [(1, date_from_offset(n), 2**i) for i, n in enumerate([0, 1, 1, 2, 3, 9])],
        SCHEMA,
    )
    df = windows.add_trailing_sum(df, "pcode", ORDER, "duration", "four_rows")
    df = windows.add_running_total(df, "pcode", "day", "duration", "by_date")
    df = windows.add_running_total_by_row(df, "pcode", ORDER, "duration", "by_row")
    df = windows.add_trailing_days_sum(df, "pcode", "day", "duration", "four_days")
    expected = [
        (1, 1, 1, 1),
        (3, 7, 3, 7),
        (7, 7, 7, 7),
        (15, 15, 15, 15),
        (30, 31, 31, 31),
        (60, 63, 63, 32),
    ]
    assert_rows(df.select("four_rows", "by_date", "by_row", "four_days"), expected)


@pytest.mark.parametrize("preceding", [0, 3, 45])
def test_trailing_sum_spans_segment_boundaries(spark, any_limits, preceding):
    rows = make_skewed_reports()
    result_df = windows.add_trailing_sum(
        table(spark, rows, SCHEMA), "pcode", ORDER, "duration", "total", preceding
    )
    assert_rows(
        result_df,
        reference_window_sum(
            rows,
            lambda partition, index: partition[max(0, index - preceding) : index + 1],
        ),
    )


def test_trailing_sum_in_sql_matches_reference_and_registers_view(spark, any_limits):
    rows = make_skewed_reports()
    result_df = trailing_sum_in_sql(table(spark, rows, SCHEMA), "usage", ORDER)
    assert_rows(
        result_df,
        reference_window_sum(
            rows, lambda partition, index: partition[max(0, index - 3) : index + 1]
        ),
    )
    assert_rows(spark.sql("SELECT * FROM usage"), rows)


def test_running_total_by_row(spark, any_limits):
    rows = make_skewed_reports()
    result_df = windows.add_running_total_by_row(
        table(spark, rows, SCHEMA), "pcode", ORDER, "duration", "total"
    )
    assert_rows(
        result_df,
        reference_window_sum(rows, lambda partition, index: partition[: index + 1]),
    )


def test_running_total_is_equal_for_rows_with_same_date(spark, any_limits):
    rows = make_skewed_reports()
    result_df = windows.add_running_total(
        table(spark, rows, SCHEMA), "pcode", "day", "duration", "total"
    )
    assert_rows(
        result_df,
        reference_window_sum(
            rows,
            lambda partition, index: [
                row for row in partition if row[1] <= partition[index][1]
            ],
        ),
    )


def test_trailing_days_sum_counts_calendar_days(spark, any_limits):
    def get_four_day_frame(partition, index):
        return [
            row for row in partition if 0 <= (partition[index][1] - row[1]).days <= 3
        ]

    rows = make_skewed_reports()
    result_df = windows.add_trailing_days_sum(
        table(spark, rows, SCHEMA), "pcode", "day", "duration", "total"
    )
    assert_rows(result_df, reference_window_sum(rows, get_four_day_frame))


def test_segment_size_is_bounded_with_duplicate_rows(spark, cramped):
    segments_df = windows.add_window_overlap(
        table(spark, make_skewed_reports(), SCHEMA), "pcode", ORDER, 3
    )
    max_segment_rows = (
        segments_df.groupBy("pcode", windows.SEGMENT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_segment_rows <= 2 * HOT_KEY_ROWS.of(spark)


def test_rollup_distinguishes_null_keys_from_subtotals(spark):
    reports_df = table(
        spark,
        [(1, "a", 2), (1, "a", 3), (1, None, 10), (None, "a", None)],
        SCHEMAS["durations"],
    )
    date_rows = [
        ("date", 1, "a", 2, 5),
        ("date", 1, None, 1, 10),
        ("date", None, "a", 1, None),
    ]
    total_rows = [
        ("code", 1, None, 3, 15),
        ("code", None, None, 1, None),
        ("all", None, None, 4, 15),
    ]
    assert_rows(durations.rollup(reports_df), date_rows + total_rows)


def test_top_codes_per_day_ranks_codes_reported_that_day_by_trailing_four_day_sum(
    spark,
):
    rows = [
        (1, "2020-01-01", 9),
        (1, "2020-01-04", 1),
        (2, "2020-01-04", 5),
        (1, "2020-01-05", 1),
    ]
    rows += [(3, "2020-01-05", 2), (4, "2020-01-05", 2), (5, "someday", 99)]
    expected = [
        (date_from_offset(0), 1, 1, 9),
        (date_from_offset(3), 1, 1, 10),
        (date_from_offset(3), 2, 2, 5),
        (date_from_offset(4), 1, 1, 2),
        (date_from_offset(4), 2, 3, 2),
    ]
    assert_rows(
        durations.top_codes_per_day(table(spark, rows, SCHEMAS["durations"]), n=2),
        expected,
    )
