"""Numeric column expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    explode,
    expr,
    lit,
    pmod,
    rint,
    sequence,
    when,
    xxhash64,
)

# Rankings compare values to nine decimal places so that floating-point summation order cannot break a tie.
RANK_SCALE = 1e9


def round_for_ranking(value: Column) -> Column:
    """Scale and round ``value`` to the precision used for ranking."""
    return rint(value * RANK_SCALE)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite.

    Spark orders NaN above infinity, and both predicates can be pushed down to a Parquet scan.
    """
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def truncate(value: Column) -> Column:
    """Truncate a double toward zero."""
    return value - value % 1


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    truncated_quotient = call_function("div", value, lit(divisor))
    return truncated_quotient - (value % divisor < 0).cast("bigint")


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed bucket id from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Emit one row per bucket id from 0 to ``num_buckets - 1``, to join against a side salted with ``hash_bucket``."""
    return explode(sequence(lit(0), lit(num_buckets) - 1))


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two array columns of length ``dim``, unrolled to enable code generation."""
    return expr(
        " + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(dim))
    )
