"""Three tokenizers that split input lines into words, preserving case, punctuation and Unicode normalization form."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, lit, rtrim, split, when

Splitter = Callable[[Column], Column]

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def _split_at(text: Column, separator: str) -> Column:
    trimmed = rtrim(text, lit(separator))
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array()).otherwise(split(trimmed, separator))


def split_at_tabs(text: Column) -> Column:
    """Split on each tab, dropping only trailing empty tokens. An empty string yields one empty token."""
    return _split_at(text, "\t")


def split_at_spaces(text: Column) -> Column:
    """Split on each space, dropping only trailing empty tokens. An empty string yields one empty token."""
    return _split_at(text, " ")


def split_at_whitespace(text: Column) -> Column:
    """Trim spaces and control characters, then split on runs of ASCII whitespace. Blank text yields one empty token."""
    return split(btrim(text, lit(_TRIM_CHARS)), r"\s+")
