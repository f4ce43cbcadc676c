"""Tests for WARC archives and their capture index, using round trips and direct file reads."""

from __future__ import annotations

import gzip
import re

import pytest
from pyspark.errors import PythonException

from marketmart.llm.capture_index import (
    IndexReader,
    list_shards,
    page_prefix,
    to_surt_key,
)
from marketmart.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from marketmart.llm.warc import read_captures, write_archives
from tests.llm.support import assert_agrees_with_sql, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    sample_data_dir,
    settings,
)

SITE_PAGES = [
    (n, f"http://host{n % 7}.example.com/{n % 90}", f"<p>{n}</p>") for n in range(600)
]
HOT_URL_PAGES = [(n, "https://www.example.org/", "é" * 500) for n in range(600, 900)]


def make_pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("captures") / "with space"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pages_df = make_pages(spark, SITE_PAGES + HOT_URL_PAGES)
        write_archives(pages_df, str(path), archive_bytes=20_000, lines_per_block=10)
    return path


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://Blog.Example.com/A?b=2&a=1#top", "com,example,blog)/a?a=1&b=2"),
        # These credentials are fake.
        ("http://made:up@www.example.com:80", "com,example)/"),
        ("http://example.com:8080?x", "com,example:8080)/?x"),
        ("http://[::1]/é b\n", "[::1])/%c3%a9%20b%0a"),
        ("no url", "no%20url"),
        ("#top", "-"),
        (None, "about:blank"),
    ],
)
def test_converts_url_to_surt_key(url, key):
    assert to_surt_key(url) == key


def test_archives_contain_well_formed_warc_records(folder):
    record_types = []
    for archive in folder.glob("archives/*.warc.gz"):
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types.append(re.search(rb"WARC-Type: (\w+)", header)[1])
            remaining = remaining[length + 4 :]
    assert (record_types.count(b"response"), record_types.count(b"revisit")) == (
        601,
        299,
    )
    assert record_types.count(b"warcinfo") > 8


def test_lookup_reads_at_most_two_blocks_of_sorted_index(spark, folder):
    shards = list_shards(spark, str(folder))
    compressed = b"".join(
        (folder / f"{shard}.cdx.gz").read_bytes() for _, shard in shards
    )
    lines = gzip.decompress(compressed).splitlines()
    assert lines == sorted(lines) and len(lines) == 900
    assert sum(first_key.startswith("org,example)/") for first_key, _ in shards) > 1

    class CountingIndexReader(IndexReader):
        reads = 0

        def read(self, *byte_range):
            self.reads += 1
            return super().read(*byte_range)

    for page_id, url, _ in SITE_PAGES + HOT_URL_PAGES:
        reader = CountingIndexReader(folder.as_uri(), shards)
        assert (
            len(list(reader.find(page_prefix(url, page_id)))) == 1 and reader.reads <= 2
        )


def test_url_lookup_returns_all_captures_without_duplicates(spark, folder):
    urls = [
        "http://example.org",
        "http://example.org/#x",
        "HTTPS://host1.example.com/1",
        "x",
        None,
    ]
    captures_df = read_captures(
        make_df(spark, "url string", [(url,) for url in urls]), str(folder)
    )
    expected = [
        (page_id, html.encode()) for page_id, _, html in [SITE_PAGES[1], *HOT_URL_PAGES]
    ]
    assert_rows_equal(captures_df.select("page_id", "payload"), expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    shared_html = "é" * 500
    short_html = "x" * 999
    long_html = "\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [
        (1, None, None, None),
        (2, "", "", None),
        (3, "http://a/\r\nWARC-Type: x", long_html, None),
        (4, "http://a/", short_html, None),
        (5, "http://a/", short_html, None),
        (6, "http://a/", shared_html, 8),
        (6, "http://a/", "another page", None),
        (None, "http://b/", shared_html, 8),
        (8, "http://c/é", shared_html, None),
        (8, "http://c/é", shared_html, None),
        (None, "http://d/", "y" * 1000, None),
        (None, "http://d/", "y" * 1000, None),
    ]
    pages_df = make_pages(spark, [row[:3] for row in rows])
    write_archives(pages_df, str(tmp_path / "new"))
    captures_df = read_captures(pages_df, str(tmp_path / "new"), id_col="page_id")
    expected = [
        (
            page_id,
            (html or "").encode(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in rows
    ]
    assert_rows_equal(
        captures_df.select("page_id", "payload", "record_type", "refers_to"), expected
    )


def test_empty_input_writes_empty_index_and_overwrite_raises(spark, tmp_path):
    write_archives(make_pages(spark, []), str(tmp_path / "new"))
    assert (
        read_captures(make_pages(spark, SITE_PAGES), str(tmp_path / "new")).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark, SITE_PAGES), str(tmp_path / "new"))


def test_read_raises_on_corrupt_record(spark, tmp_path):
    write_archives(make_pages(spark, SITE_PAGES[:1]), str(tmp_path / "new"))
    (archive,) = tmp_path.glob("new/archives/*")
    # Deliberately corrupt the record by zeroing its last bytes.
    archive.write_bytes(archive.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        collect_rows(
            read_captures(make_pages(spark, SITE_PAGES[:1]), str(tmp_path / "new"))
        )


def test_archived_pages_query_matches_sql(spark):
    input_dir = sample_data_dir("sf0.01")
    assert_agrees_with_sql(
        archived_pages(spark, input_dir), ARCHIVED_PAGES_SQL, "pages", input_dir
    )
