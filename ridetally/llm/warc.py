"""Read and write web pages as WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so it can be fetched by offset. Archives are streamed one record at a time.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from ridetally.llm.corpus import deduplicate_by_key, text_or_empty
from ridetally.llm.files import committed_file, create_output_folder, open_stream
from ridetally.llm.hot_keys import store_summary
from ridetally.llm.sieve import bloom_left_join
from ridetally.llm.stages import StagedWorkspace

CAPTURE_SCHEMA = (
    "page_id long, url string, date string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, archive string, offset long, length long"
)
# WARC profile URI for a revisit whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_PAGE_RECORD_ID_PATTERN = re.compile(r"<urn:crawl:[^:]*:page:(-?\d+)>")
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _GZIP_LEVEL = 31, 4
_READ_BYTES = 1 << 13
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    crawl: str = "pages",
    fetched_at: str | None = None,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to the empty folder ``path``.

    The payload is the full HTML in UTF-8. Among duplicate payloads of at least ``min_revisit_bytes``, the page with the
    largest id is written as the response and the others as revisits. ``fetched_at`` optionally names a timestamp
    column; missing timestamps default to 1970-01-01. Record ids include ``crawl`` and the page id. Returns one row per
    ``archive`` with its ``records`` and ``bytes`` counts.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control characters in URLs are
    percent-encoded. Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored, and
    empty input writes no archives.
    """
    folder = create_output_folder(pages.sparkSession, path)
    seconds = (
        F.unix_seconds(F.col(fetched_at).cast("timestamp"))
        if fetched_at
        else F.lit(None).cast("long")
    )
    utc_time = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("string")
    date = F.coalesce(
        F.concat(F.translate(utc_time, " ", "T"), F.lit("Z")), F.lit(_UNKNOWN_DATE)
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        date.alias("date"),
        text_or_empty("html").alias("html"),
    )
    pages = deduplicate_by_key(pages, "page_id").withColumn(
        "html", F.col("html").cast("binary")
    )
    with StagedWorkspace() as workspace:
        large_pages = pages.where(F.length("html") >= min_revisit_bytes)
        large_pages = workspace.store(
            large_pages.select(
                "page_id", "url", "date", F.unhex(F.sha2("html", 256)).alias("digest")
            )
        )
        originals = large_pages.groupBy("digest").agg(
            F.max(F.struct("page_id", "url", "date")).alias("original"),
            F.count("*").alias("rows"),
        )
        duplicates = store_summary(
            workspace, originals.where("rows > 1"), "digest"
        ).join(large_pages.select("page_id", "digest"))
        revisits = workspace.store(
            duplicates.where("page_id != original.page_id").select(
                "page_id", "original"
            )
        )
        records = bloom_left_join(pages, revisits, "page_id").sortWithinPartitions(
            "page_id"
        )
        write = partial(_write_archive, folder.path, quote(crawl, safe=""))
        return workspace.keep(
            records.mapInArrow(write, "archive string, records long, bytes long")
        )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of each ``*.warc.gz`` file in a folder, distributed across partitions by file size."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records in a folder's archives as :data:`CAPTURE_SCHEMA` plus ``payload``.

    Revisits have a null payload but report the original payload's size and hex SHA-1. Records from other WARC writers
    have a null ``page_id``. A truncated archive or a payload digest mismatch fails the job.
    """
    schema = DataType.fromDDL(f"{CAPTURE_SCHEMA}, payload binary")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for capture, payload in scan_captures(batches):
            rows.append({**capture, "payload": payload})
            batch_bytes += capture["length"] + len(payload or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return list_archives(spark, path).mapInArrow(read_partition, schema)


def scan_captures(
    path_batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, bytes | None]]:
    """Yield the :data:`CAPTURE_SCHEMA` fields and payload of each capture.

    Runs inside a Spark task, on batches from :func:`list_archives`.
    """
    for archive in chain.from_iterable(
        batch["path"].to_pylist() for batch in path_batches
    ):
        for record in _read_records(archive):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(archive, record)


def escape_url(url: str) -> str:
    """Percent-encode spaces and control characters, which would break a header or an index line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def _sha1(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _encode_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        _GZIP_LEVEL,
        _GZIP,
    )


def _encode_page(crawl: str, page: dict) -> bytes:
    payload, original = page["html"], page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:crawl:{crawl}:page:{page['page_id']}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": escape_url(page["url"] or "about:blank"),
        "WARC-Payload-Digest": _sha1(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<urn:crawl:{crawl}:page:{original['page_id']}>",
            "WARC-Refers-To-Target-URI": escape_url(original["url"] or "about:blank"),
            "WARC-Refers-To-Date": original["date"],
        }
    return _encode_record(fields, http_header.encode() + (b"" if original else payload))


def _write_archive(
    folder: str, crawl: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    info = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:crawl:{crawl}:archive:{name}>",
        "WARC-Date": first_page["date"],
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with committed_file(folder, name) as stream:
        size = stream.write(
            _encode_record(
                info, f"format: WARC File Format 1.1\r\nisPartOf: {crawl}\r\n".encode()
            )
        )
        record_count = 0
        for page in chain([first_page], pages):
            record_count, size = record_count + 1, size + stream.write(
                _encode_page(crawl, page)
            )
    yield pa.record_batch(
        {"archive": [f"{folder}/{name}"], "records": [record_count], "bytes": [size]}
    )


@dataclass(frozen=True)
class _Record:
    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields (keyed by lowercase name) and body, skipping the first line."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _read_records(archive: str) -> Iterator[_Record]:
    with open_stream(archive) as stream:
        offset, buffer = 0, stream.read(_READ_BYTES)
        while buffer:
            decompressor, chunks, length = zlib.decompressobj(_GZIP), [], 0
            while buffer and not decompressor.eof:
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data or stream.read(_READ_BYTES)
            fields, body = _split_header(b"".join(chunks))
            if not decompressor.eof or fields.get("content-length") != str(
                len(body) - len(_BLANK_LINE)
            ):
                raise ValueError(f"{archive} has no whole record at byte {offset}")
            yield _Record(offset, length, fields, body[: -len(_BLANK_LINE)])
            offset += length


def _parse_capture(archive: str, record: _Record) -> tuple[dict, bytes | None]:
    def parse_page_id(field: str) -> int | None:
        match = _PAGE_RECORD_ID_PATTERN.fullmatch(record.fields.get(field, ""))
        return int(match[1]) if match else None

    headers, payload = _split_header(record.block)
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", record.fields.get("warc-payload-digest", "")
    )
    digest = base64.b32decode(digest_match[1]).hex() if digest_match else None
    if record.fields["warc-type"] == "response":
        size = len(payload)
        actual_digest = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
        if digest not in (None, actual_digest) and "transfer-encoding" not in headers:
            raise ValueError(
                f"the payload in {archive} at byte {record.offset} does not match its digest"
            )
        digest = actual_digest
    else:
        payload = None
        size = (
            int(headers["content-length"])
            if headers.get("content-length", "").isdecimal()
            else None
        )
    capture = {
        "page_id": parse_page_id("warc-record-id"),
        "url": record.fields.get("warc-target-uri", ""),
        "date": record.fields.get("warc-date", _UNKNOWN_DATE),
        "record_type": record.fields["warc-type"],
        "refers_to": parse_page_id("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
    }
    return capture, payload
