"""Read and write WARC 1.1 archives in the IIPC Zstandard format (``.warc.zst``) from Spark tasks.

Each archive has a compression dictionary, trained on its first records and stored in a leading skippable frame. Every
record is compressed as a separate frame, which allows random access by offset, while common markup and headers are
stored only once.

Tasks stream to and from shared storage through ``pyarrow.fs``. Each task attempt writes uniquely named files, and the
index that Spark commits lists only the files of the successful attempt. A lost executor therefore leaves at most an
orphaned file.
"""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    sha1,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyrec import files
from tallyrec.llm.columns import ARROW_SLICE_BYTES, slice_texts_by_size, sanitize_text
from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize
from tallyrec.session import choose_partition_count

DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Written in place of a null URL, because every record requires a target URI.
PLACEHOLDER_URL = "about:invalid"

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_DICTIONARY_BYTES = 110 << 10
_TRAINING_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 3,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to new archives and return the persisted index.

    The index contains each record's ``page_id``, ``archive`` file name, and frame ``offset`` and ``length``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads are deduplicated: the page with the
    smallest id becomes the response record and the others become revisit records without a payload. All rows with that
    smallest id are responses, as are rows with a null id when no row with an id shares their payload. Characters not
    allowed in a URI are percent-encoded. Extra columns are ignored, and empty input produces no archives.

    :param archive_dir: a URI or absolute path accessible to all executors. Must not already contain an index.
    :param min_revisit_bytes: payloads below this size are always stored in full.
    :param archive_bytes: the size at which a task rolls over to a new archive.
    :param fetched_at: the timestamp for all records. Defaults to the current time.
    """
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary")
    df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("sha1", unhex(sha1("payload")))

    digests = materialize(
        df.where(F.length("payload") >= min_revisit_bytes).select("sha1", "page_id")
    )
    digest_counts = digests.groupBy("sha1").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    originals = materialize(digest_counts.where(col("copies") > 1).drop("copies"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_rows = (
            page
            for batch in batches
            for row_slice in slice_texts_by_size(batch["payload"])
            for page in batch[row_slice].to_pylist()
        )
        records = (
            (page["page_id"], _build_page_record(page, warc_date)) for page in page_rows
        )
        for first_record in records:
            yield from _to_record_batches(
                _write_archive(
                    chain([first_record], records), archive_dir, archive_bytes, level
                ),
                INDEX_SCHEMA,
            )

    files.create_directory(pages.sparkSession, archive_dir)
    index = skew_join(df, originals, "sha1", "left", keys_like=digests).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(pages.sparkSession, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read response and revisit records from the indexed archives, or from all archives if there is no index.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. Revisit records have a null
    ``payload`` and the original response's page id in ``refers_to``. A corrupt frame or digest mismatch fails the job.
    """
    if files.exists(spark, f"{archive_dir}/index"):
        archives = (
            read_index(spark, archive_dir)
            .groupBy("archive")
            .agg(F.max(col("offset") + col("length")).alias("size"))
        )
    else:
        file_listing = spark.read.load(
            archive_dir, "binaryFile", pathGlobFilter="*.warc.zst"
        )
        archives = file_listing.select(
            substring_index("path", "/", -1).alias("archive"),
            col("length").alias("size"),
        )
    archives = materialize(archives)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _to_record_batches(
                _read_archive(archive_dir, entry["archive"], entry["size"]),
                RECORD_SCHEMA,
            )

    return archives.repartition(
        choose_partition_count(spark, archives.count())
    ).mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's ``s3a://`` scheme to Arrow's ``s3://``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 256 + len(row.get("payload") or b"")
        if buffer_bytes >= ARROW_SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _format_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')).urn}>"


def _build_page_record(page: dict, warc_date: str) -> bytes:
    digest = base64.b32encode(page["sha1"]).decode()
    is_revisit = page["original"] not in (None, page["page_id"])
    payload = page["payload"]
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            PLACEHOLDER_URL
            if page["url"] is None
            else quote(page["url"], safe=string.punctuation)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(page["original"], digest)
        headers["Refers-To-Page-ID"] = page["original"]
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, repeating the samples if there are too few for the trainer."""
    samples = [record[:_TRAINING_BYTES] for record in records]
    dict_size = min(max(sum(map(len, samples)) // 20, 1024), _DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        dict_size,
        samples * -(-8 // len(samples)),
        k=256,
        d=8,
        split_point=1.0,
        level=level,
    )


def _write_archive(
    records: Iterator[tuple], archive_dir: str, archive_bytes: int, level: int
) -> Iterator[dict]:
    """Write records to one archive until it reaches ``archive_bytes``, yielding an index entry for each."""
    training_records, training_bytes = [], 0
    for record in records:
        training_records.append(record)
        training_bytes += len(record[1])
        if training_bytes >= min(_TRAINING_BYTES, archive_bytes):
            break
    dictionary = _train_dictionary([record for _, record in training_records], level)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)

    fs, path = _resolve_filesystem(archive_dir)
    filename = f"{uuid.uuid4().hex}.warc.zst"
    with fs.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=ARROW_SLICE_BYTES
    ) as archive:
        offset = archive.write(
            DICTIONARY_FRAME_MAGIC
            + struct.pack("<I", len(dictionary))
            + dictionary.as_bytes()
        )
        for n_written, (page_id, record) in enumerate(
            chain(training_records, records), start=1
        ):
            length = archive.write(compressor.compress(record))
            yield {
                "page_id": page_id,
                "archive": filename,
                "offset": offset,
                "length": length,
            }
            offset += length
            if offset >= archive_bytes and n_written >= len(training_records):
                return


def _read_archive(
    archive_dir: str, filename: str, expected_size: int
) -> Iterator[dict]:
    fs, path = _resolve_filesystem(archive_dir)
    with fs.open_input_file(f"{path}/{filename}") as archive:
        if archive.size() != expected_size:
            raise ValueError(
                f"{filename} has {archive.size()} bytes instead of {expected_size}"
            )
        dictionary = None
        if archive.read(4) == DICTIONARY_FRAME_MAGIC:
            dict_data = archive.read(*struct.unpack("<I", archive.read(4)))
            if dict_data.startswith(zstandard.FRAME_HEADER):
                dict_data = zstandard.decompress(dict_data)
            dictionary = zstandard.ZstdCompressionDict(dict_data)
        else:
            archive.seek(0)
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            archive, read_across_frames=True
        )
        stream = io.BufferedReader(reader)
        while version := stream.readline():
            headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
            block = stream.read(int(headers.get("content-length", 0)))
            if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"{filename} holds a malformed record")
            if headers["warc-type"] in ("response", "revisit"):
                yield _parse_record(headers, block)


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers["warc-type"] == "revisit":
        payload = None
        digest = expected_digest
        size = _fields(http_headers.splitlines()[1:]).get("content-length")
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        size = len(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload of record {headers['warc-record-id']} doesn't match its digest"
            )
    int_fields = {
        "page_id": headers.get("page-id"),
        "refers_to": headers.get("refers-to-page-id"),
        "payload_bytes": size,
    }
    return {
        "url": (
            None
            if headers["warc-target-uri"] == PLACEHOLDER_URL
            else headers["warc-target-uri"]
        ),
        "record_type": headers["warc-type"],
        "payload_digest": digest,
        "payload": payload,
        **{
            name: None if value is None else int(value)
            for name, value in int_fields.items()
        },
    }
