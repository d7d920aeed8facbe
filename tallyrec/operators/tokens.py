"""Tokenization, token filtering and word counts. All operators support both batch and streaming DataFrames."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, posexplode, posexplode_outer

from tallyrec.functions.text import Splitter
from tallyrec.operators.skew import skew_join

# Punctuation marks excluded from word counts by default.
PUNCTUATION = (",", "?", "!", ".")


def tokenize(
    lines: DataFrame, splitter: Splitter, keep_wordless: bool = False
) -> DataFrame:
    """Replace ``line`` with one row per ``word`` and its 1-based ``position``.

    :param keep_wordless: emit one row with a null word for each line without words, so its timestamp is preserved.
    """
    explode = posexplode_outer if keep_wordless else posexplode
    tokens = lines.select("*", explode(splitter(col("line"))).alias("position", "word"))
    return tokens.withColumn("position", col("position") + 1).drop("line")


def drop_blacklisted(
    tokens: DataFrame, blacklist: Collection[str] | DataFrame = PUNCTUATION
) -> DataFrame:
    """Drop words found in ``blacklist``, either a small collection or a DataFrame with a ``word`` column."""
    if not isinstance(blacklist, DataFrame):
        return tokens.filter(col("word").isNull() | ~col("word").isin(list(blacklist)))
    return skew_join(tokens, blacklist.select("word"), "word", "left_anti").select(
        *tokens.columns
    )


def count_words(tokens: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the occurrences of each word as ``n``, optionally grouped by ``group_cols``."""
    return tokens.groupBy(*group_cols, "word").agg(count("*").alias("n"))
