"""Read and write web archives: WARC 1.1 files with one gzip member per record.

Tasks stream the files through ``pyarrow.fs``, so a folder may be on a shared disk, HDFS, S3 or GCS.
Reads and writes both return the archive's *index*: one row per record with its ``file``, its
``ordinal``, ``offset`` and ``length`` within that file, and the ``sha256`` of those bytes.
"""

import gzip
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstone.functions.text import text_or_empty
from loadstone.llm.tasks import prepare_workers
from loadstone.session import materialize_as_table, get_shuffle_partitions
from loadstone.sources.folders import Folder

FILE_BYTES = 10**9
READ_BYTES = 2**14
COMPRESSION_LEVEL = 3

_INDEX_SCHEMA = (
    "file string, ordinal bigint, offset bigint, length bigint, sha256 binary"
)
_WRITE_RESULT_SCHEMA = f"{_INDEX_SCHEMA}, page_id bigint, url string"
_READ_RESULT_SCHEMA = f"{_WRITE_RESULT_SCHEMA}, type string, record_id string, date string, payload binary"
_ROWS_PER_BATCH = 256
_BLANK_LINE = b"\r\n\r\n"


class Archive:
    """Executor-side handle to a folder of WARC files."""

    def __init__(self, uri: str) -> None:
        normalized_uri = re.sub(r"^s3[an]:", "s3:", uri)
        self.store, self._root = fs.FileSystem.from_uri(
            quote(normalized_uri, safe=":/@")
        )

    def path(self, filename: str) -> str:
        """Return the path of an archive file on the ``store`` filesystem."""
        return f"{self._root}/{filename}"


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write each row's ``html`` to WARC files, and return the index with ``page_id`` and ``url``.

    There is no shuffle: each task writes files of about ``file_bytes``. A file is renamed to its
    content hash only once complete, so task retries never publish partial files.

    Every row becomes one record, including duplicates. A null ``html`` or ``url`` is written as
    empty, line breaks in a URL are percent-encoded, and a null ID's header is omitted. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    target = Folder(spark, folder)
    target.create()
    uri = target.uri
    schema = StructType.fromDDL(_WRITE_RESULT_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for first_row in rows:
            entries = _write_file(
                Archive(uri), itertools.chain([first_row], rows), file_bytes
            )
            yield from _to_record_batches(entries, schema)

    records = pages.select(
        "page_id", "url", _format_record(captured_at).alias("record")
    )
    return materialize_as_table(records.mapInArrow(write_partition, schema))[0]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the ``*.warc.gz`` files in a folder, along with its index entry.

    Adds ``type``, ``record_id``, ``date``, ``url``, ``page_id`` and ``payload``, which is the body
    without HTTP headers. Missing headers are null, and a corrupt file raises an error.
    """
    prepare_workers(spark)
    uri = Folder(spark, folder).uri
    schema = StructType.fromDDL(_READ_RESULT_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filename in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            yield from _to_record_batches(_read_file(Archive(uri), filename), schema)

    listing = spark.read.load(uri, "binaryFile", pathGlobFilter="*.warc.gz")
    files = listing.select(substring_index("path", "/", -1).alias("file"))
    return files.repartition(get_shuffle_partitions(spark), "file").mapInArrow(
        read_partition, schema
    )


def _format_record(captured_at: datetime) -> Column:
    html = text_or_empty("html")
    url = text_or_empty("url")
    for line_break in "\r\n":
        url = replace(url, lit(line_break), lit(quote(line_break)))
    id_hash = md5(
        concat_ws(" ", url, lit(str(captured_at)), monotonically_increasing_id())
    )
    headers = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": regexp_replace(
            id_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(html, 256)),
        "Page-ID": col("page_id"),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(html),
    }
    lines = (
        concat(lit(f"{key}: "), value.cast("string")) for key, value in headers.items()
    )
    blank = lit("")
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, blank, html, blank, blank).cast(
        "binary"
    )


def _write_file(archive: Archive, rows: Iterable[dict], file_bytes: int) -> list[dict]:
    """Write rows to one file, stopping once it reaches ``file_bytes``, and return index entries."""
    entries = []
    offset = 0
    content_hash = hashlib.sha256()
    temp_path = archive.path(f"{uuid.uuid4().hex}.open")
    with archive.store.open_output_stream(temp_path) as stream:
        for ordinal, row in enumerate(rows):
            member = gzip.compress(row.pop("record"), COMPRESSION_LEVEL, mtime=0)
            stream.write(member)
            entries.append(row | _index_entry(ordinal, offset, member))
            content_hash.update(entries[-1]["sha256"])
            offset += len(member)
            if offset >= file_bytes:
                break
    filename = f"{content_hash.hexdigest()[:32]}.warc.gz"
    archive.store.move(temp_path, archive.path(filename))
    return [entry | {"file": filename} for entry in entries]


def _read_file(archive: Archive, filename: str) -> Iterator[dict]:
    offset = 0
    with archive.store.open_input_stream(
        archive.path(filename), None, 64 * READ_BYTES
    ) as stream:
        for ordinal, (member, record) in enumerate(_members(stream)):
            yield {"file": filename} | _index_entry(ordinal, offset, member) | _parse(
                record
            )
            offset += len(member)


def _members(stream: pa.NativeFile) -> Iterator[tuple[bytes, bytes]]:
    """Yield the compressed and decompressed bytes of each gzip member in a stream."""
    buffer = b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        compressed = []
        decompressed = []
        while not decompressor.eof:
            if not (chunk := buffer or stream.read(READ_BYTES)):
                raise EOFError("the archive file ends inside a record")
            decompressed.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            compressed.append(chunk[: len(chunk) - len(buffer)])
        yield b"".join(compressed), b"".join(decompressed)


def _parse(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")
    )
    headers = {name.lower(): value.removeprefix(" ") for name, _, value in fields}
    content_length = int(headers["content-length"])
    if body[content_length:].strip():
        raise ValueError(
            "each record of an archive file must be a gzip member of its own"
        )
    block = body[:content_length]
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
    }


def _index_entry(ordinal: int, offset: int, member: bytes) -> dict:
    sha256 = hashlib.sha256(member).digest()
    return {
        "ordinal": ordinal,
        "offset": offset,
        "length": len(member),
        "sha256": sha256,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    for batch in itertools.batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), to_arrow_schema(schema))
