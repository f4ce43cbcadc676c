"""Write web pages as WARC 1.1 archives with a capture index, and read them back by URL.

Each record is a separate gzip member, so it can be fetched with a single range read. Payloads shared
by several pages are deduplicated: one copy is stored, and revisit records reference it. Executors do
the file I/O directly, so the folder must be accessible to both Spark and Arrow on every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    shiftright,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketmart.llm.arrays import MEGABYTE, iter_text_chunks
from marketmart.llm.capture_index import (
    CaptureLocation,
    IndexReader,
    resolve_folder_uri,
    format_index_line,
    list_shards,
    page_prefix,
    to_target_uri,
    to_surt_key,
    write_index,
)
from marketmart.llm.frames import get_shuffle_partitions, store, text_or_empty
from marketmart.operators.joins import lookup_join
from marketmart.sources.files import exists

# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4
_ROWS_PER_BATCH = 256
# Requests within the same 2 ** 22-byte range of an archive are read by the same task.
_ID_RANGE_BITS = 22

_INDEX_LINE_SCHEMA = pa.schema({"line": pa.string()})
_CAPTURE_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        **dict(zip(_CAPTURE_SCHEMA.names, _CAPTURE_SCHEMA.types)),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = 1024 * MEGABYTE,
    lines_per_block: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row, with the UTF-8 HTML as its payload, and index the records.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    integer id is written as a response and the rest as revisits. Records are timestamped with
    ``captured_at`` (default: now). A task rolls over to a new archive once it reaches
    ``archive_bytes``. ``folder`` must not exist yet. Each task attempt writes its own archives, and
    the index references only those from successful attempts.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows tied
    for the largest id are all written as responses. A page with a null id is never the target of a
    revisit. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    payload = coalesce(col(html_col).cast("string"), lit("")).cast("binary")
    records_df = pages_df.select(
        col(id_col).cast("bigint").alias("id"),
        text_or_empty(url_col).alias("url"),
        payload.alias("text"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    originals_df = (
        records_df.where(length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("id", "url")).alias("original"), count("*").alias("n"))
        .where("n > 1 AND original.id IS NOT NULL")
    )
    records_df = lookup_join(
        records_df, store(originals_df.drop("n")), ["digest"]
    ).drop("digest")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write, resolve_folder_uri(spark, folder), date, archive_bytes
    )
    write_index(
        store(
            records_df.mapInArrow(
                write_partition, from_arrow_schema(_INDEX_LINE_SCHEMA)
            )
        ),
        folder,
        lines_per_block,
    )


def read_captures(
    requests_df: DataFrame, folder: str, url_col: str = "url", id_col: str | None = None
) -> DataFrame:
    """Look up URLs in the index built by ``write_archives`` and read their records by byte range.

    A request matches all captures with its URL's SURT key, or only that page's if ``id_col`` is set.
    Duplicate requests return each record once, and unknown URLs return no rows. The output columns
    are ``page_id``, ``url``, ``record_type``, ``refers_to``, the full ``payload``, and the record's
    ``archive``, ``offset`` and ``length``. A revisit's payload is resolved from its response record
    with a second lookup. The job fails if a payload does not match its recorded digest.
    """
    spark = requests_df.sparkSession
    shards = spark.sparkContext.broadcast(list_shards(spark, folder))
    folder = resolve_folder_uri(spark, folder)

    def build_prefixes(urls: pa.Array, ids: pa.Array) -> pa.Array:
        if id_col is None:
            return pa.array([f"{to_surt_key(url)} " for url in urls.to_pylist()])
        return pa.array(list(map(page_prefix, urls.to_pylist(), ids.to_pylist())))

    def find_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = IndexReader(folder, shards.value)
        prefixes = itertools.chain.from_iterable(
            batch["prefix"].to_pylist() for batch in batches
        )
        return _to_record_batches(
            itertools.chain.from_iterable(map(index.find, prefixes)), _CAPTURE_SCHEMA
        )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            CaptureLocation(**row) for batch in batches for row in batch.to_pylist()
        )
        return _to_record_batches(
            _read(IndexReader(folder, shards.value), captures), _RECORD_SCHEMA
        )

    ids = (col(id_col) if id_col else lit(None)).cast("bigint")
    prefix = arrow_udf(build_prefixes, "string")(text_or_empty(url_col), ids)
    # Sort the requests and byte ranges so the index and each archive are read in one forward pass.
    return (
        requests_df.select(prefix.alias("prefix"))
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(find_captures, from_arrow_schema(_CAPTURE_SCHEMA))
        .repartition(
            get_shuffle_partitions(requests_df),
            "archive",
            shiftright("offset", _ID_RANGE_BITS),
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(fetch_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _write(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_records() -> Iterator[tuple[str]]:
        fs, root = FileSystem.from_uri(folder)
        pages = (
            page
            for chunk in iter_text_chunks(batches, MEGABYTE)
            for page in chunk.to_pylist()
        )
        for first_page in pages:
            fs.create_dir(f"{root}/archives")
            archive_name = f"archives/{uuid.uuid4().hex}.warc.gz"
            with fs.open_output_stream(
                f"{root}/{archive_name}", None, MEGABYTE
            ) as archive:
                warcinfo_headers = {
                    "WARC-Type": "warcinfo",
                    "Content-Type": "application/warc-fields",
                }
                archive.write(
                    _build_gzip_member(
                        warcinfo_headers, date, b"format: WARC File Format 1.1\r\n"
                    )
                )
                for page in itertools.chain([first_page], pages):
                    capture = CaptureLocation(
                        archive_name,
                        archive.tell(),
                        archive.write(_build_page_record(date, **page)),
                    )
                    yield (format_index_line(page["url"], page["id"], capture),)
                    if archive.tell() >= archive_bytes:
                        break

    return _to_record_batches(write_records(), _INDEX_LINE_SCHEMA)


def _build_page_record(
    date: str, id: int | None, url: str, text: bytes, original: Mapping | None
) -> bytes:
    http_header = _HTTP_HEADER_TEMPLATE.format(length=len(text))
    headers = {
        "WARC-Type": "response",
        "WARC-Target-URI": to_target_uri(url),
        "WARC-Payload-Digest": _payload_digest(text),
        "Content-Type": "application/http;msgtype=response",
    }
    if id is not None:
        headers["Page-ID"] = str(id)
    if original is None or original["id"] == id:
        return _build_gzip_member(
            headers, date, http_header.encode() + _BLANK_LINE + text
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To-Target-URI": to_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": str(original["id"]),
    }
    return _build_gzip_member(headers, date, http_header.encode() + _BLANK_LINE)


def _build_gzip_member(headers: Mapping[str, str], date: str, block: bytes) -> bytes:
    """Serialize a complete WARC record as a standalone gzip member."""
    common_headers = {"WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date}
    fields = {**headers, **common_headers, "Content-Length": len(block)}
    warc_header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    )
    return gzip.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _WarcRecord(NamedTuple):
    headers: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, record: bytes) -> _WarcRecord:
        warc_header, _, body = record.partition(_BLANK_LINE)
        headers = dict(
            line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
        )
        return cls(
            headers, body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
        )

    def number(self, name: str) -> int | None:
        return int(self.headers[name]) if name in self.headers else None


def _read(index: IndexReader, captures: Iterable[CaptureLocation]) -> Iterator[tuple]:
    def get_verified_payload(records: Iterable[_WarcRecord], digest: str) -> bytes:
        for record in records:
            if _payload_digest(record.payload) == digest:
                return record.payload
        raise ValueError(
            f"the archives hold no payload with the digest {digest} where expected"
        )

    @lru_cache(16)
    def resolve_revisit(url: str, page_id: int, digest: str) -> bytes:
        candidates = index.find(page_prefix(url, page_id))
        return get_verified_payload(
            (_WarcRecord.parse(index.read(*capture)) for capture in candidates), digest
        )

    for capture in captures:
        record = _WarcRecord.parse(index.read(*capture))
        record_type, url, digest = (
            record.headers[f"WARC-{name}"]
            for name in ("Type", "Target-URI", "Payload-Digest")
        )
        refers_to = record.number("Refers-To-Page-ID")
        if record_type == "revisit":
            payload = resolve_revisit(
                record.headers["WARC-Refers-To-Target-URI"], refers_to, digest
            )
        else:
            payload = get_verified_payload([record], digest)
        yield record.number("Page-ID"), url, record_type, refers_to, payload, *capture
