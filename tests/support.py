"""Helpers for building small tables and comparing results."""

import math
import os
import random
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrec import limits
from tallyrec.sources.tables import SCHEMAS

# Thresholds low enough for a few thousand rows to exercise every code path for large or skewed tables.
LOW_LIMITS_CONFIG = {
    limits.HOT_KEY_ROWS.key: 20,
    limits.TILE_PRODUCTS.key: 3_000,
    limits.HOT_FEATURE_RATINGS.key: 25,
    limits.CELL_VECTORS.key: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def make_edge_case_ratings() -> list[tuple]:
    """Generate edge-case ratings, unique by (user, item).

    Covers hot items, a heavy rater, identical users, zero vectors, a disconnected user-item pair and 64-bit IDs.
    """
    rng = random.Random(7)
    values = [-1.0, 0.0, 0.5, 1.0, 2.5, 3.0, 4.0, 4.5, 5.0]
    pairs = {
        (user, item)
        for user in range(60)
        for item in rng.sample(range(2, 50), rng.randint(1, 5))
    }
    pairs |= {
        (user, item) for user in range(60) for item in (0, 1) if rng.random() < 0.6
    }
    pairs |= {(7_000_000_000, item) for item in range(55)}
    ratings = [(user, item, rng.choice(values)) for user, item in sorted(pairs)]
    identical_ratings = [(user, 0, 4.0) for user in range(100, 120)]
    return (
        ratings
        + identical_ratings
        + [
            (200, 5, 0.5),
            (201, 90, 0.0),
            (202, 91, 3.0),
            (203, 8_000_000_000, -1.0),
            (203, 4, 2.0),
        ]
    )


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on a fixed date."""
    return datetime(2025, 3, 5, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    return table(spark, list(enumerate(lines, start=1)), "line_id bigint, line string")


def run_duckdb(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = os.path.join(input_dir, f"{name}.parquet")
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, (float, tuple))
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return sorted(
        map(_plain, result.to_pylist() if isinstance(result, pa.Table) else result),
        key=_sort_key,
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _values_match(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, input_dir: str, sql: str) -> None:
    expected = run_duckdb(input_dir, sql)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)
