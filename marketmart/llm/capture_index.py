"""A two-level CDX-style index from URLs to the byte ranges of their captures.

Each capture is a line ``<url key> <page id> <archive> <offset> <length>``. Spark range-partitions
and sorts the lines, writing one shard per task. A shard consists of a file of independently
compressed blocks and a sparse index of each block's first line and byte range. A lookup
binary-searches the sparse index and reads only the blocks that may contain its key.
"""

from __future__ import annotations

import gzip
import itertools
import re
import string
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from marketmart.sources.files import resolve_hadoop_path

_SHARD_MANIFEST_SCHEMA = "first_line string, shard string, n_captures bigint"
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?]*@)?([^/?]*?)(?::(\d*))?(?=[/?]|$)([^?]*)\??(.*)"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
# Index lines are printable ASCII, so appending this gives an upper bound for a prefix scan.
_MAX_ASCII_CHAR = "\x7f"


class CaptureLocation(NamedTuple):
    """The archive file and byte range of a record."""

    archive: str
    offset: int
    length: int


def to_target_uri(url: str | None) -> str:
    """Percent-encode all but printable ASCII in a URL; return ``about:blank`` if it is missing."""
    return quote(url or "about:blank", safe=string.punctuation)


def to_surt_key(url: str | None) -> str:
    """Build a SURT key that sorts a site's pages together, e.g. ``com,example,blog)/post?a=1&b=2``.

    Lowercases the URL, reverses the host labels and sorts the query parameters. Drops the scheme,
    credentials, leading ``www``, default port and fragment.
    """
    normalized_url = to_target_uri(url).lower().partition("#")[0]
    if not (url_match := _URL_PATTERN.fullmatch(normalized_url)):
        return normalized_url or "-"
    scheme, host, port, path, query = url_match.groups()
    key = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        key += f":{port}"
    return f"{key}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def page_prefix(url: str | None, page_id: int | None) -> str:
    """Return the prefix shared by all index lines for a page."""
    return f"{to_surt_key(url)} {'-' if page_id is None else page_id} "


def format_index_line(
    url: str | None, page_id: int | None, capture: CaptureLocation
) -> str:
    """Format the index line for a capture."""
    return page_prefix(url, page_id) + " ".join(map(str, capture))


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so Arrow and Spark resolve the same location."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_index(lines_df: DataFrame, folder: str, lines_per_block: int) -> None:
    """Write the ``line`` column as sorted shards under ``folder``, then the shard manifest.

    Each task attempt writes its own files, and only successful attempts appear in the manifest.
    Lines are unique, so even the captures of a single URL can be distributed across shards.
    """
    sorted_df = (
        lines_df.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    write_partition = partial(
        _write_shard, resolve_folder_uri(lines_df.sparkSession, folder), lines_per_block
    )
    sorted_df.mapInArrow(write_partition, _SHARD_MANIFEST_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def _write_shard(
    folder: str, lines_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = itertools.chain.from_iterable(
        batch["line"].to_pylist() for batch in batches
    )
    if not (block := list(itertools.islice(lines, lines_per_block))):
        return
    file_system, root = FileSystem.from_uri(folder)
    file_system.create_dir(f"{root}/index")
    first_line = block[0]
    shard = f"index/{uuid.uuid4().hex}"
    n_captures = 0
    with (
        file_system.open_output_stream(
            f"{root}/{shard}.cdx.gz", compression=None
        ) as cdx_file,
        file_system.open_output_stream(f"{root}/{shard}.idx") as index_file,
    ):
        while block:
            compressed = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
            )
            index_file.write(
                f"{block[0]}\t{cdx_file.tell()}\t{len(compressed)}\n".encode()
            )
            cdx_file.write(compressed)
            n_captures += len(block)
            block = list(itertools.islice(lines, lines_per_block))
    yield pa.record_batch(
        {"first_line": [first_line], "shard": [shard], "n_captures": [n_captures]}
    )


def list_shards(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return sorted ``(first_line, shard)`` pairs. There is at most one per shuffle partition."""
    manifest_df = (
        spark.read.schema(_SHARD_MANIFEST_SCHEMA)
        .parquet(f"{folder}/shards")
        .select("first_line", "shard")
    )
    return sorted(map(tuple, manifest_df.collect()))


class IndexReader:
    """Index lookups and range reads within a task, with LRU-cached sparse indexes and blocks."""

    def __init__(self, folder: str, shards: Sequence[tuple[str, str]]):
        self._files, self._root = FileSystem.from_uri(folder)
        self._shards = shards
        self._open = lru_cache(16)(self._open_file)
        self._directory = lru_cache(8)(self._read_directory)
        self._block = lru_cache(16)(self._read_block)

    def find(self, prefix: str) -> Iterator[CaptureLocation]:
        """Yield the locations of captures whose index lines start with ``prefix``."""
        for _, shard in _find_parts_for_prefix(self._shards, prefix):
            for _, block_offset, block_length in _find_parts_for_prefix(
                self._directory(shard), prefix
            ):
                lines = self._block(shard, int(block_offset), int(block_length))
                matches = lines[
                    bisect_left(lines, prefix) : bisect_left(
                        lines, prefix + _MAX_ASCII_CHAR
                    )
                ]
                for _, _, archive, record_offset, record_length in map(
                    str.split, matches
                ):
                    yield CaptureLocation(
                        archive, int(record_offset), int(record_length)
                    )

    def read(self, relative_path: str, offset: int, length: int) -> bytes:
        """Read and decompress a byte range of a file under the root folder."""
        return gzip.decompress(self._open(relative_path).read_at(length, offset))

    def _open_file(self, relative_path: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{relative_path}")

    def _read_directory(self, shard: str) -> list[list[str]]:
        with self._open_file(f"{shard}.idx") as index_file:
            return [
                entry.split("\t") for entry in index_file.read().decode().splitlines()
            ]

    def _read_block(self, shard: str, offset: int, length: int) -> list[str]:
        return self.read(f"{shard}.cdx.gz", offset, length).decode().splitlines()


def _find_parts_for_prefix(
    parts: Sequence[Sequence[str]], prefix: str
) -> Sequence[Sequence[str]]:
    """Binary-search shards or blocks, keyed by first line, for those that may contain a prefix."""
    bounds = prefix, prefix + _MAX_ASCII_CHAR
    low, high = (
        bisect_left(parts, bound, key=lambda part: part[0]) for bound in bounds
    )
    return parts[max(low - 1, 0) : high]
