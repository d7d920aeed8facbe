"""Helpers for the media service's Parquet tables, catalog tables and SQL views."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyrec import files
from tallyrec.operators.ratings import as_ratings

# Explicit schemas avoid schema inference. The orders and lineitem schemas list only the columns that are used.
SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at bigint",
    "rating_lines": "line_id bigint, line string",
    "durations": "pcode bigint, event_date string, duration int",
    "duration_lines": "line_id bigint, line string",
    "tab_lines": "line_id bigint, received_at timestamp, line string",
    "visitor_lines": "line_id bigint, received_at timestamp, line string",
    "topic_messages": (
        "message_id bigint, topic string, msg_key string, msg_value string, created_at timestamp, received_at timestamp"
    ),
    "blocked_words": "word string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ratings_table(spark: SparkSession, name: str) -> DataFrame:
    """Read ratings from a catalog table or view, resolving columns by name. ``rated_at`` is optional."""
    df = spark.table(name)
    has_rated_at = "rated_at" in (column.lower() for column in df.columns)
    return as_ratings(df, time="rated_at" if has_rated_at else None)


def publish_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Atomically publish ``df`` as catalog table ``name``, and return that table.

    The data is written to a new directory, then a single catalog update sets the table's location. Readers see either
    the old or the new version, and a failed publish leaves the old one intact. Previous directories are retained for
    active readers and for rollback.

    :param location: the base directory under which each run writes a subdirectory. Defaults to a warehouse path.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.table(name).dtypes != df.dtypes:
        raise ValueError(
            f"table {name} has other columns than the rows to publish; drop it or choose another name"
        )
    location = (
        location or f"{spark.conf.get('spark.sql.warehouse.dir')}/published/{name}"
    )
    path = files.qualify_path(spark, f"{location}/run-{uuid.uuid4().hex}")
    df.write.parquet(path)
    if not exists:
        return spark.catalog.createTable(name, path, "parquet", df.schema)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", {"name": name, "path": path}
    )
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register each keyword argument as a temp view, then run the query ``text``. The views remain registered."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
