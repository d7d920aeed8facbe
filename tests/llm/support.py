"""Helpers for small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import assert_rows, data_dir, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ko ri mu ne lo sta fen dal pir wé ßu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, non-ASCII and very long texts, a duplicate row, and 64-bit, negative and null ids."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "Two WORDS",
        "É é x y \x00 😀 中文\r\n\r\nend\n",
        generate_text(0, 200_000),
    ]
    return [
        *enumerate(texts),
        *[(7, generate_text(1, 70))] * 2,
        (2**40, generate_text(2, 60)),
        (-3, "neg"),
        (None, "no id"),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, or from texts, which are assigned ids from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a dotted name, an unhashable map column and names likely to collide with internal ones."""
    extra_cols = dict.fromkeys(
        [*names, "a.b", "count", "id", "key", "_record_0", "_id_0", "_page_0"],
        lit("clutter"),
    )
    return df.withColumns(extra_cols | {"tags": create_map(lit("k"), lit(1))})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def read_fixture_rows(scale: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_corpus_sql(result: DataFrame, corpus_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(connection.sql(sql).arrow())
    assert result.columns == expected.column_names
    assert_rows(result, expected)
