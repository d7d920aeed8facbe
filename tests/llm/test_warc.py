import base64
import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from tallyrec.llm import queries, queries_sql
from tallyrec.llm.warc import read_archives, write_archives
from tests.llm.support import (
    PAGES_SCHEMA,
    assert_matches_corpus_sql,
    generate_text,
    add_extra_columns,
)
from tests.support import assert_rows, data_dir, table


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_site_pages(n_pages: int) -> list[tuple]:
    return [
        (
            n,
            f"http://a.example/{n}",
            f"<nav>{generate_text(0, 150)}</nav><p>{generate_text(n, 20)}</p>",
        )
        for n in range(n_pages)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path, any_limits):
    responses = [
        (1, None, None),
        (5, "", "é😀\x00"),
        (5, "", "é😀\x00"),
        (None, "u", "nameless"),
        (0, "u", "hot"),
    ]
    responses += [
        (2**40, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"),
        (-4, "u", generate_text(1, 300_000)),
    ]
    revisits = [
        ((2, "u", ""), 1),
        ((None, "u", "hot"), 0),
        *[((100 + n, "u", "hot"), 0) for n in range(60)],
    ]
    pages_df = table(
        spark, [page for page, _ in revisits] + responses, PAGES_SCHEMA
    ).coalesce(3)
    write_archives(
        add_extra_columns(pages_df, "payload", "sha1", "original"), str(tmp_path)
    )

    def make_expected_record(page, original_id):
        payload = (page[2] or "").encode()
        record_type, body = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        return *page[:2], record_type, original_id, digest(page[2]), len(payload), body

    expected = [make_expected_record(page, None) for page in responses] + [
        make_expected_record(*revisit) for revisit in revisits
    ]
    assert_rows(read_archives(spark, str(tmp_path)), expected)


def test_writes_one_frame_per_record_and_dictionary_reduces_size(spark, tmp_path):
    pages = make_site_pages(300)
    index = (
        write_archives(table(spark, pages, PAGES_SCHEMA).coalesce(1), tmp_path.as_uri())
        .orderBy("offset")
        .collect()
    )
    data = (tmp_path / index[0].archive).read_bytes()
    magic, dict_size = struct.unpack_from("<II", data)
    assert (magic, index[0].offset) == (0x184D2A5D, 8 + dict_size)

    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
    )
    records = [
        decompressor.decompress(
            data[entry.offset :][: entry.length], allow_extra_data=False
        )
        for entry in index
    ]
    for entry, record in zip(index, records, strict=True):
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            pages[entry.page_id][2].encode() + b"\r\n\r\n"
        )
    assert len(data) < sum(len(zstandard.compress(record)) for record in records) / 2


def test_archives_roll_over_and_orphan_files_are_ignored(spark, tmp_path):
    pages = [
        *make_site_pages(40),
        (40, "http://x.example/a b\r\nWARC-Type: x", "tiny"),
        (41, "u", "tiny"),
    ]
    pages_df = table(spark, pages, PAGES_SCHEMA).coalesce(1)
    index_df = write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=5, archive_bytes=4_000
    )
    (tmp_path / "abandoned.warc.zst").write_bytes(b"half a file")
    assert index_df.select("archive").distinct().count() > 2
    expected = [
        (n, url.replace(" ", "%20").replace("\r\n", "%0D%0A"), "response")
        for n, url, _ in pages
    ]
    assert_rows(
        read_archives(spark, str(tmp_path)).select("page_id", "url", "record_type"),
        expected,
    )


def test_reads_unindexed_archives_and_detects_corruption(spark, tmp_path):
    entry = write_archives(
        table(spark, make_site_pages(5), PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "own"),
    ).first()
    data = (tmp_path / "own" / entry.archive).read_bytes()
    # The second copy is corrupted on purpose.
    for name, content in [("whole", data), ("damaged", data[:-20] + bytes(20))]:
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc.zst").write_bytes(content)
    assert read_archives(spark, str(tmp_path / "whole")).count() == 5
    with pytest.raises(PythonException):
        read_archives(spark, str(tmp_path / "damaged")).count()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.zst")
    )


def test_archive_round_trip_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_corpus_sql(
        queries.archive_round_trip(spark, input_dir),
        input_dir,
        queries_sql.ARCHIVE_RECORDS,
    )
