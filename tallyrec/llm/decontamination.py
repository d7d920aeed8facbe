"""Benchmark decontamination by template canonicalization, using only DataFrame functions.

Numbers, names and units are replaced by typed placeholders, so "Mia walks 3 km" and "Tom walks 12 miles" share a
template. Sliding windows over the template are hashed and joined with the benchmark's windows. Windows that align with
the same item are then checked for slot consistency: in a reparameterized question, every occurrence of a value is
replaced by the same new value. Windows of the original words are also joined, to find case-insensitive verbatim copies.

A fixed-size Bloom filter discards nearly all windows map-side, which avoids shuffling the corpus.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyrec.llm.columns import unique_column_name, sanitize_text
from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize

# Matches a word, a number with its separators, or a unit symbol. All other characters are delimiters.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[\p{Sc}%°]"

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros
    % ° percent degree degrees
""".split()

# Words that are often capitalized because they start a sentence, and should not be treated as names.
SENTENCE_OPENERS = """
    a after an and as at before but by calculate each find for from given he her his how if in it its of on she so
    suppose that the their then there these they this to we what when where which while who why with you
""".split()

# Tokens are represented as 64-bit hashes, with these sentinel values for the placeholders.
_NUMBER, _NAME, _UNIT = 1, 2, 3

_REPRESENTATIONS = ("words", "template")
_CHUNK_TOKENS = 128

# Maximum number of 64-bit cells in the Bloom filter. The false positive rate is about 1% at ten million keys.
_BLOOM_FILTER_CELLS = 1 << 21


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_item_tokens: int = 4,
    max_conflicts: int = 0,
) -> DataFrame:
    """Find the benchmark items that each document contains, in full or in part.

    A passage is a leak if it matches ``window`` consecutive tokens of an item, ignoring case and punctuation. It is also
    a leak if its template matches, its slots are consistent, and its unchanged token count reaches ``window`` or the
    item's non-slot token count, whichever is smaller. An item shorter than the window must match in full.

    Returns ``doc_id``, ``text_hash``, ``item_id`` and, for the longest matching passage, its zero-based ``first_token``,
    ``n_tokens`` and ``n_changed`` (the number of slots with a different value). Ties are broken by fewest changes, then
    earliest position. Null and empty texts never match. Rows with the same id and text are deduplicated, and null is a
    valid id. Other columns are ignored. If either input is empty, so is the result.

    :param benchmark: a DataFrame with ``item_id`` and ``text`` columns.
    :param min_item_tokens: items with fewer tokens, such as "Yes", are too generic to identify a leak and are skipped.
    :param max_conflicts: maximum number of inconsistent slots in a reparameterized passage.
    """
    if not 1 <= min_item_tokens <= window:
        raise ValueError("min_item_tokens must be from 1 to the window's length")
    items = _canonicalize(
        benchmark.select("item_id", "text").distinct(), "item_id", "item_hash"
    )
    items = items.withColumn("width", least(size("words"), lit(window))).filter(
        col("width") >= min_item_tokens
    )
    items = materialize(
        items.withColumn(
            "n_fixed",
            _count_matching(col("template"), lambda token: ~_is_placeholder(token)),
        )
    )
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [window]

    benchmark_windows = materialize(_build_benchmark_windows(items, widths))
    windows = _explode_windows(_canonicalize(documents, "doc_id", "text_hash"), widths)
    windows = windows.select(
        "doc_id",
        "text_hash",
        "start",
        "key",
        _slice_window("words", lit(window)).alias("found"),
    )
    matches = skew_join(
        materialize(_apply_bloom_filter(windows, benchmark_windows)),
        benchmark_windows,
        "key",
    )

    has_min_overlap = col("n_tokens") - col("n_changed") >= least(
        "n_fixed", lit(window)
    )
    leaks = _merge_into_passages(matches).filter(
        col("verbatim") | has_min_overlap & (col("n_conflicts") <= max_conflicts)
    )
    longest = F.min(
        struct(-col("n_tokens"), "n_changed", "first_token", "n_tokens")
    ).alias("longest")
    group_keys = ["doc_id", "text_hash", "item_id"]
    metric_cols = ["longest.first_token", "longest.n_tokens", "longest.n_changed"]
    return leaks.groupBy(group_keys).agg(longest).select(*group_keys, *metric_cols)


def flag_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (leaked item count) and ``n_leaked_tokens`` for every row."""
    aggregations = [
        count("*").alias("n_items"),
        F.sum("n_tokens").alias("n_leaked_tokens"),
    ]
    summary = leaks.groupBy(struct("doc_id", "text_hash").alias("document")).agg(
        *aggregations
    )
    joined = (
        documents.select(_document_key().alias("document"))
        .join(summary, "document", "left")
        .fillna(0)
    )
    return joined.select(
        "document.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "n_leaked_tokens",
    )


def drop_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that contain a leak, preserving the input columns."""
    key_name = unique_column_name(documents, "leaked")
    leaked_keys = materialize(
        leaks.select(struct("doc_id", "text_hash").alias(key_name)).distinct()
    )
    return documents.join(leaked_keys, _document_key() == col(key_name), "left_anti")


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _is_placeholder(token: Column) -> Column:
    return token.between(_NUMBER, _UNIT)


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _slice_window(tokens_col: str, width: Column) -> Column:
    return F.slice(tokens_col, col("at") + 1, width)


def _canonicalize(df: DataFrame, id_col: str, hash_col: str) -> DataFrame:
    """Tokenize each text into ``words`` (lowercased token hashes) and ``template`` (the same, with placeholders)."""
    units, openers = (
        [xxhash64(lit(word)) for word in word_list]
        for word_list in (UNITS, SENTENCE_OPENERS)
    )

    def to_template_token(token: Column, word_hash: Column) -> Column:
        is_name = (
            (xxhash64(token) != word_hash)
            & ~word_hash.isin(openers)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        )
        is_number = (token >= "0") & (token < ":")
        return (
            when(is_number, _NUMBER)
            .when(word_hash.isin(units), _UNIT)
            .when(is_name, _NAME)
            .otherwise(word_hash)
        )

    tokens = regexp_extract_all(sanitize_text("text"), lit(TOKEN_PATTERN), 0).alias(
        "tokens"
    )
    return (
        df.select(id_col, xxhash64("text").alias(hash_col), tokens)
        .withColumn("words", transform("tokens", lambda token: xxhash64(lower(token))))
        .withColumn("template", zip_with("tokens", "words", to_template_token))
        .drop("tokens")
    )


def _window_hash(tokens_col: str, width: int) -> Column:
    return xxhash64(*(get(tokens_col, col("at") + offset) for offset in range(width)))


def _explode_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Emit two rows per window ``start`` and width, with ``key`` hashing the words in one and the template in the other.

    Texts are first split into overlapping chunks, so window rows don't carry the full text. The ``at`` column is the
    window's token offset within its chunk.
    """
    chunk_starts = sequence(
        lit(0), greatest(size("words") - widths[0], lit(0)), lit(_CHUNK_TOKENS)
    )

    def build_chunk(start: Column) -> Column:
        slices = [
            F.slice(column, start + 1, _CHUNK_TOKENS + widths[-1]).alias(column)
            for column in _REPRESENTATIONS
        ]
        return struct(start.alias("first"), *slices)

    chunks = texts.select(
        *texts.drop(*_REPRESENTATIONS).columns,
        inline(transform(chunk_starts, build_chunk)),
    )
    offsets = sequence(
        lit(0),
        least(greatest(size("words") - widths[0], lit(0)), lit(_CHUNK_TOKENS - 1)),
    )
    keys = [
        _window_hash(column, width) for width in widths for column in _REPRESENTATIONS
    ]
    windows = chunks.withColumn("at", explode(offsets)).withColumn(
        "key", explode(array(*keys))
    )
    return windows.withColumn("start", col("first") + col("at"))


def _build_benchmark_windows(items: DataFrame, widths: list[int]) -> DataFrame:
    """Build the benchmark windows and their join keys.

    A template that is mostly placeholders would match any list of numbers, so those windows are keyed by words only.
    """

    def build_windows(width: int) -> DataFrame:
        windows = _explode_windows(items.filter(col("width") == width), [width])
        is_selective = (
            2
            * _count_matching(_slice_window("template", col("width")), _is_placeholder)
            <= width
        )
        return windows.filter(
            is_selective | (col("key") == _window_hash("words", width))
        )

    windows = reduce(DataFrame.union, map(build_windows, widths))
    tokens = [
        _slice_window("words", col("width")).alias("expected"),
        _slice_window("template", col("width")).alias("kind"),
    ]
    item_start = col("start").alias("item_start")
    return windows.select(
        "key", "item_id", "item_hash", "n_fixed", item_start, *tokens
    ).distinct()


def _apply_bloom_filter(windows: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Keep windows whose key is in the benchmark, plus a few false positives. Each key sets three bits in one cell."""
    cell = shiftrightunsigned("key", 18) % _BLOOM_FILTER_CELLS
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int(key >> {shift} & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = benchmark_windows.groupBy(cell.alias("cell")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (cell == col("cell")) & (bitmask.bitwiseAND(col("bits")) == bitmask)
    return windows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _merge_into_passages(matches: DataFrame) -> DataFrame:
    """Merge windows that align a document with an item at the same offset. Group size is bounded by item length."""
    width = size("expected")
    positions = sequence("start", col("start") + width - 1)
    matches = matches.withColumns(
        {"found": F.slice("found", 1, width), "place": positions}
    )
    aligned = matches.withColumns(
        {
            "offset": col("start") - col("item_start"),
            "verbatim": col("found") == col("expected"),
        }
    ).withColumn("token", explode(arrays_zip("place", "kind", "expected", "found")))
    passages = aligned.groupBy(
        "doc_id", "text_hash", "item_id", "item_hash", "n_fixed", "offset"
    ).agg(
        collect_set("token").alias("tokens"),
        F.max("verbatim").alias("verbatim"),
        F.min("start").alias("first_token"),
    )

    def count_conflicts(tokens: Column, field: str) -> Column:
        """Return the number of distinct (expected, found) pairs minus the number of distinct values of ``field``."""
        pairs = array_distinct(arrays_zip(tokens["expected"], tokens["found"]))
        return size(pairs) - size(array_distinct(tokens[field]))

    # Different quantities may map to the same value by coincidence, but names must map one-to-one.
    slots = F.filter("tokens", lambda token: _is_placeholder(token["kind"]))
    names = F.filter("tokens", lambda token: token["kind"] == _NAME)
    return passages.withColumns(
        {
            "n_tokens": size("tokens"),
            "n_changed": _count_matching(
                col("tokens"), lambda token: token["expected"] != token["found"]
            ),
            "n_conflicts": count_conflicts(slots, "expected")
            + count_conflicts(names, "found"),
        }
    )
