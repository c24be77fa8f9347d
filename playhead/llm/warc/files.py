"""Write WARC files and hash the stored bytes of their records.

Tasks stream the files through Arrow's file systems, so a folder may be on a shared mount, HDFS, S3,
GCS or Azure.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.files import Folder
from playhead.runtime import spill

RANGE_BYTES = 64 << 20
WINDOW_BYTES = 4 << 20
HEADER_BYTES = 1024
RECORDS_PER_BATCH = 10_000

_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_TARGET_URI = re.compile(rb"\r\nWARC-Target-URI:[ \t]*([^\r\n]*)", re.IGNORECASE)
_URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"


def write_warc(pages: DataFrame, folder: str, captured_at: datetime) -> DataFrame:
    """Write `(page_id, url, html)` rows as WARC files in a new folder and return a manifest.

    The manifest has the columns `file`, `records` and `bytes`. Each partition becomes a `.warc.gz`
    file with one gzip member per record, written to a temporary path and renamed on completion.
    Null HTML is written as an empty page and a null URL as `about:blank`. Every row becomes a
    record, including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces an empty folder.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    folder_uri = target.uri()
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        if (first_row := next(rows, None)) is None:
            return
        task, (file_system, path) = TaskContext.get(), resolve_file_system(folder_uri)
        name = f"pages-{task.partitionId():06d}.warc.gz"
        temp_path = f"{path}/_{name}.{task.taskAttemptId()}"
        record_count = 0
        with file_system.open_output_stream(temp_path, None, WINDOW_BYTES) as stream:
            for row in chain([first_row], rows):
                record = _serialize_record(*(value.as_py() for value in row), warc_date)
                stream.write(zlib.compress(record, wbits=31))
                record_count += 1
            size = stream.tell()
        file_system.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {"file": [name], "records": [record_count], "bytes": [size]}
        )

    binary_pages = pages.select("page_id", "url", F.col("html").cast("binary"))
    return spill(
        binary_pages.mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )


def hash_records(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the `file`, `offset`, `length`, `digest` and `url` of every record under a folder.

    Reads `.warc` and `.warc.gz` files in splits of `range_bytes` per task. A record spans from one
    readable header to the next, and declared lengths are not trusted. Every stored byte therefore
    belongs to exactly one record, and corruption never hides subsequent records. Empty files are
    treated as absent.
    """
    folder_uri = Folder(spark, folder).uri()
    listing = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    splits = listing.select(
        F.substr("path", F.lit(len(folder_uri) + 2)).alias("file"),
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias(
            "start"
        ),
    )

    def scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_file_system(folder_uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            name, start = split["file"], split["start"]
            with file_system.open_input_file(f"{path}/{name}") as stream:
                record_iter = _iter_records(
                    stream, start, start + range_bytes, name.endswith(".gz")
                )
                for records in batched(record_iter, RECORDS_PER_BATCH):
                    offsets, lengths, digests, urls = zip(*records, strict=True)
                    yield pa.record_batch(
                        {
                            "file": [name] * len(records),
                            "offset": offsets,
                            "length": lengths,
                            "digest": digests,
                            "url": pa.array(urls, pa.string()),
                        }
                    )

    return splits.repartition(max(splits.count(), 1), "file", "start").mapInArrow(
        scan_splits, "file string, offset long, length long, digest string, url string"
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _serialize_record(
    page_id: int | None, url: str | None, html: bytes | None, date: str
) -> bytes:
    block = html or b""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Date": date,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _iter_records(
    stream: pa.NativeFile, start: int, end: int, is_gzip: bool
) -> Iterator[tuple]:
    """Yield the offset, length, digest and URL of each record that starts in `[start, end)`."""
    size = stream.size()
    offset = None
    url = None
    digest = hashlib.sha256()
    for window_start in range(start, size, WINDOW_BYTES):
        if offset is None and window_start >= end:
            return
        window = stream.read_at(WINDOW_BYTES + HEADER_BYTES, window_start)
        hash_start = 0
        # Offset 0 always starts a record, even if its header is unreadable.
        headers = ({0: None} if window_start == 0 else {}) | dict(
            _iter_headers(window, is_gzip)
        )
        for pos, next_url in headers.items():
            if offset is not None:
                digest.update(window[hash_start:pos])
                yield offset, window_start + pos - offset, digest.hexdigest(), url
            if window_start + pos >= end:
                return
            offset = window_start + pos
            url = next_url
            digest = hashlib.sha256()
            hash_start = pos
        digest.update(window[hash_start:WINDOW_BYTES])
    if offset is not None:
        yield offset, size - offset, digest.hexdigest(), url


def _iter_headers(window: bytes, is_gzip: bool) -> Iterator[tuple[int, str | None]]:
    """Yield the relative offset and URL of each readable record header starting in the window."""
    for match in (_GZIP_MEMBER if is_gzip else _VERSION_LINE).finditer(window):
        if match.start() >= WINDOW_BYTES:
            return
        header = window[match.start() : match.start() + HEADER_BYTES]
        if is_gzip:
            try:
                header = zlib.decompressobj(wbits=31).decompress(header, HEADER_BYTES)
            except zlib.error:
                continue
        if _VERSION_LINE.match(header):
            uri_match = _TARGET_URI.search(header.partition(b"\r\n\r\n")[0])
            yield match.start(), uri_match and uri_match[1].decode(errors="replace")
