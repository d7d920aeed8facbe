"""Extract the main text of web pages by removing each site's template (boilerplate).

Every block element's subtree is hashed. Spark counts the distinct pages per host that contain each hash, and recurring
subtrees are removed. Only hashes are shuffled, with partial aggregation, so this scales to hosts of any size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyrec.limits import LimitConfig
from tallyrec.llm.article import find_article_blocks, find_content_blocks
from tallyrec.llm.columns import (
    unique_column_name,
    slice_texts_by_size,
    sanitize_text,
    with_struct_fields,
)
from tallyrec.llm.page_tree import HEADING_TAGS, Page
from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize

# Maximum number of template hashes (8 bytes each) to broadcast. Larger sets are joined to the pages instead.
BROADCAST_TEMPLATES = LimitConfig("spark.tallyrec.llm.broadcastTemplates", 4_000_000)

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "li", "p", "pre"}
_OUTLINE_TYPE = pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())})


def extract_main_text(
    pages: DataFrame, min_pages: int = 5, min_page_fraction: float = 0.6
) -> DataFrame:
    """Add each page's article ``text`` and ``n_template_subtrees``, the number of template subtrees removed.

    A subtree belongs to the template if it appears on at least ``min_pages`` pages of its host. Paragraphs and elements
    inside the detected article must also appear on at least ``min_page_fraction`` of the host's pages, because articles
    occasionally share a paragraph. Pages are deduplicated by content before counting, so a duplicated article is never
    mistaken for a template. The rules in :mod:`tallyrec.llm.article` then remove non-recurring boilerplate. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by blank lines.

    All rows are preserved, including duplicates. Null or empty HTML produces empty text. Template removal is skipped
    for pages whose URL is null or has no host. Existing columns with the output names are overwritten.
    """
    spark = pages.sparkSession
    host_name = lower(regexp_extract("url", _HOST_PATTERN, 1))
    host = when(host_name != "", xxhash64(host_name))
    page_hash = xxhash64("page_id", "url", "html")

    outlines = pages.select(page_hash.alias("page"), host.alias("host"), "html").where(
        col("host").isNotNull()
    )
    outlines = outlines.withColumn("outline", _outline_column(col("host"))).select(
        "page", "host", "outline.*"
    )
    outlines = materialize(outlines)
    templates = materialize(
        _find_recurring_subtrees(outlines, min_pages, min_page_fraction)
    )

    join_key = unique_column_name(pages, "page")
    templates_col = unique_column_name(pages, "templates")
    if templates.count() <= BROADCAST_TEMPLATES.of(spark):
        hashes_to_broadcast = np.sort(templates.toArrow()["subtree"].to_numpy())
        pages = pages.withColumn(templates_col, lit(None).cast("array<long>"))
    else:
        hashes_to_broadcast = np.empty(0, np.int64)
        matches = skew_join(
            outlines.select("page", explode("subtrees").alias("subtree")),
            templates,
            "subtree",
        )
        matches = matches.groupBy(col("page").alias(join_key)).agg(
            collect_set("subtree").alias(templates_col)
        )
        pages = pages.join(matches, page_hash == col(join_key), "left")
    templates_broadcast = spark.sparkContext.broadcast(hashes_to_broadcast)

    def extract_page_text(
        host_hash: int | None, html: str, joined_hashes: list[int] | None
    ) -> dict:
        page = Page(html)
        article_blocks, removed = (
            find_article_blocks(page, find_content_blocks(page, [])),
            [],
        )
        if host_hash is not None:
            template_hashes = (
                templates_broadcast.value
                if joined_hashes is None
                else np.sort(joined_hashes)
            )
            hashes = _hash_subtrees(page, host_hash, article_blocks)
            is_template = np.searchsorted(
                template_hashes, hashes, "right"
            ) > np.searchsorted(template_hashes, hashes)
            removed = [page.elements[i] for i in np.flatnonzero(is_template)]
        if removed:
            article_blocks = find_article_blocks(
                page, find_content_blocks(page, removed)
            )
        return {
            "text": "\n\n".join(page.blocks[i] for i in article_blocks),
            "n_template_subtrees": len(removed),
        }

    result_type = pa.struct({"text": pa.string(), "n_template_subtrees": pa.int64()})
    return with_struct_fields(
        pages, _map_pages(extract_page_text, result_type, host, col(templates_col))
    ).drop(join_key, templates_col)


def _map_pages(
    func: Callable[..., dict],
    return_type: pa.StructType,
    host: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func(host, html, *extra_cols)`` in an Arrow UDF, converting one slice of pages to Python at a time."""

    def map_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in slice_texts_by_size(columns[1]):
                yield pa.array(
                    map(func, *(column[row_slice].to_pylist() for column in columns)),
                    return_type,
                )

    return arrow_udf(map_batches, from_arrow_type(return_type)).asNondeterministic()(
        host, sanitize_text("html"), *extra_cols
    )


def _hash_subtrees(page: Page, host_hash: int, article_blocks: list[int]) -> np.ndarray:
    """Return a host-scoped hash for each element. The lowest bit flags possible article content."""
    start, end = (
        (article_blocks[0], article_blocks[-1] + 1) if article_blocks else (0, 0)
    )
    hashes = np.array(
        [element.hasher.intdigest() for element in page.elements], np.uint64
    ).view(np.int64)
    is_article_candidate = [
        element.tag in _PROSE_TAGS or element.first < end and start < element.end
        for element in page.elements
    ]
    return (hashes ^ host_hash) & ~1 | np.array(is_article_candidate, bool)


def _outline_column(host: Column) -> Column:
    def build_outline(host_hash: int, html: str) -> dict:
        page = Page(html)
        content_blocks = find_content_blocks(page, [])
        hashes = _hash_subtrees(
            page, host_hash, find_article_blocks(page, content_blocks)
        )
        digest = xxhash.xxh3_64_intdigest(
            "\n".join(page.blocks[i] for i in content_blocks).encode()
        )
        return {"content": digest >> 1, "subtrees": sorted(set(hashes.tolist()))}

    return _map_pages(build_outline, _OUTLINE_TYPE, host)


def _find_recurring_subtrees(
    outlines: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    """Return the template hashes. Those meeting ``min_page_fraction`` appear both with and without the article bit."""
    unflagged = array_distinct(
        transform("subtrees", lambda subtree: subtree.bitwiseAND(~1))
    )
    unique_pages = materialize(
        outlines.groupBy("host", "content")
        .agg(F.min(unflagged).alias("subtrees"))
        .drop("content")
    )
    counts = (
        unique_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    recurring = materialize(counts.where(col("count") >= min_pages))
    with_host_counts = skew_join(
        recurring,
        unique_pages.groupBy("host").agg(count("*").alias("host_pages")),
        "host",
    )
    frequent = with_host_counts.where(
        col("count") >= min_page_fraction * col("host_pages")
    )
    return recurring.select("subtree").union(
        frequent.select(col("subtree").bitwiseOR(1))
    )
