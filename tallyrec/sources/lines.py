"""Read text lines and parse them into typed rows. Malformed lines get an error ``status`` instead of failing the job."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from tallyrec.functions.parsing import evaluate_once, int32, int64, plain_decimal
from tallyrec.operators.durations import with_event_day
from tallyrec.operators.windows import add_running_total_by_row
from tallyrec.scratch import materialize

OK = "ok"
SHORT = "short"
BAD_NUMBER = "bad_number"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with LF or CRLF line endings into ``line_id`` and ``line`` columns.

    Lines are numbered from 1 across all files in path order, regardless of how Spark splits the input.
    """
    split_keys = ["file_path", "file_block_start"]
    text_df = spark.read.text(path)
    lines_df = materialize(
        text_df.select(
            *[col(f"_metadata.{name}").alias(name) for name in split_keys],
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    file_splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("serial").alias("last"), lit(0).alias("all")
    )
    file_splits_df = add_running_total_by_row(
        file_splits_df, "all", split_keys, "size", "last_line_id"
    )
    line_id = col("last_line_id") - (col("last") - col("serial"))
    return lines_df.join(file_splits_df, split_keys).select(
        line_id.alias("line_id"), "line"
    )


def _parse(
    lines: DataFrame, separator: str, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    fields = col("fields")
    fields_df = lines.select(
        "line_id",
        "line",
        evaluate_once(fields=split("line", separator, len(parsers) + 1)),
    )
    parsed_cols = {
        name: parser(get(fields, index))
        for index, (name, parser) in enumerate(parsers.items())
    }
    typed_df = fields_df.select("*", evaluate_once(**parsed_cols))
    has_parse_error = greatest(*[col(name).isNull() for name in parsers])
    status = (
        when(size(fields) < len(parsers), SHORT)
        .when(has_parse_error, BAD_NUMBER)
        .otherwise(OK)
    )
    value_cols = [when(col("status") == OK, col(name)).alias(name) for name in parsers]
    return typed_df.withColumn("status", status).select(
        "line_id", "line", "status", *value_cols
    )


def parse_duration_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as ``pcode,event_date,duration``. Extra fields are ignored and whitespace is not trimmed.

    ``status`` is 'ok', 'short' or 'bad_number', and the values are null unless it is 'ok'. ``event_date`` keeps the
    raw string; ``event_day`` is null if that string is not a valid date.
    """
    parsed_df = _parse(
        lines, ",", {"pcode": int32, "event_date": lambda text: text, "duration": int32}
    )
    return with_event_day(parsed_df).select(
        "line_id", "line", "status", "pcode", "event_date", "event_day", "duration"
    )


def parse_rating_lines(lines: DataFrame, buckets: int = 5) -> DataFrame:
    """Parse each line as ``user::item::rating::timestamp``, setting ``status`` as in ``parse_duration_lines``.

    ``time_bucket`` is the remainder of the timestamp divided by ``buckets``.
    """
    parsed_df = _parse(
        lines,
        "::",
        {
            "user_id": int32,
            "item_id": int32,
            "rating": plain_decimal,
            "rated_at": int64,
        },
    )
    return parsed_df.withColumn("time_bucket", (col("rated_at") % buckets).cast("int"))


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed values of successfully parsed lines."""
    return parsed_df.filter(col("status") == OK).drop("line", "status")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and status."""
    return parsed_df.filter(col("status") != OK).select("line_id", "status", "line")
