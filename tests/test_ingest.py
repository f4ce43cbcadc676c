"""Test ingestion of CSV directories. All malformed records here are synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, size, when

from marketmart.plans import ingest
from marketmart.plans.delivery import fact_stock_post_delivery
from marketmart.sources import feeds
from marketmart.sources.feeds import COMPANY_FEED, LABOR_FEED
from marketmart.sources.scratch import materialize
from tests.odd_rows import PRICE_HEADER
from tests.support import assert_rows_equal, collect_rows, settings

DAY = dt.date(2024, 1, 2)


def csv_header(feed) -> str:
    return ",".join(field.header for field in feed.fields)


def deliver(tmp_path, file_name: str, *lines: str, line_end: str = "\n") -> str:
    csv_dir = tmp_path / "delivery"
    csv_dir.mkdir(exist_ok=True)
    (csv_dir / file_name).write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    return str(csv_dir)


def test_price_files_are_staged_quarantined_and_logged(
    spark, empty_dir, warehouse, tmp_path
):
    valid = '2024-01-02," A,A",2,,,1,5'
    truncated = '2024-01-02,B,2,,,1,"5'
    deliver(
        tmp_path,
        "a.csv",
        f"\ufeff{PRICE_HEADER}",
        truncated,
        valid,
        valid,
        line_end="\r\n",
    )
    csv_dir = deliver(
        tmp_path, "b +.csv", "Day,Ticker", "2024-01-02,C,NaN,,,1,5", "1,2"
    )

    staged_df = ingest.ingest_price_files(spark, empty_dir, warehouse.root, csv_dir)

    assert_rows_equal(staged_df, [(" A,A", DAY, 1.0, 2.0, 5)] * 2)
    assert_rows_equal(
        warehouse.read(ingest.QUARANTINED_RECORDS).select(
            "file_name", "record_text", "reason"
        ),
        [
            ("a.csv", truncated, "broken_quoting"),
            ("b +.csv", "2024-01-02,C,NaN,,,1,5", "bad_close_price"),
            ("b +.csv", "1,2", "field_count"),
        ],
    )
    assert_rows_equal(
        warehouse.read(ingest.LOADED_FILES).select(*ingest.LOAD_LOG.columns),
        [
            ("prices", "a.csv", 3, 0, 2, 1, PRICE_HEADER, True),
            ("prices", "b +.csv", 2, 0, 0, 2, "Day,Ticker", False),
        ],
    )


def test_file_split_across_partitions_drops_only_header(spark, empty_dir, tmp_path):
    lines = [f"2024-01-02,A,2,,,1,{volume}" for volume in range(500)]
    csv_dir = deliver(tmp_path, "a.csv", PRICE_HEADER, *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        staged_df = ingest.ingest_price_files(spark, empty_dir, csv_dir=csv_dir)
    assert_rows_equal(staged_df.select("volume"), [(volume,) for volume in range(500)])


def test_parses_multiline_company_summaries(spark, empty_dir, warehouse, tmp_path):
    summary = 'Makes "widgets", \\ and\r\nmore.\n' * 3000
    escaped = summary.replace('"', '""')
    records = [
        f'A, a ,,"",,,, 7 ,"{escaped}",1,-2,0.5',
        "B,too,few",
        "C,,,,,,,many,,,,",
    ]
    csv_dir = deliver(tmp_path, "c.csv", csv_header(COMPANY_FEED), *records)

    staged_df = ingest.ingest_company_files(spark, empty_dir, warehouse.root, csv_dir)

    assert_rows_equal(
        staged_df, [("A", " a ", None, None, None, None, None, 7, summary, 1, -2, 0.5)]
    )
    assert_rows_equal(
        warehouse.read(ingest.QUARANTINED_RECORDS).select("record_text", "reason"),
        [(records[1], "field_count"), (records[2], "bad_fulltime_employees")],
    )
    assert collect_rows(warehouse.read(ingest.LOADED_FILES), "header_as_declared") == [
        (True,)
    ]


def test_malformed_company_record_does_not_affect_other_records(
    spark, empty_dir, warehouse, tmp_path
):
    stray_quote = 'A,a"b,,,,,,,,,,'
    truncated = 'B,,,,,,,,"cut off'
    valid = [
        "C,,,,,,,,plain,,,",
        'D,,,,,,,,"two\n\n,lines,",,,',
        'E,"a\nb",,,,,,,"c\nd",,,',
    ]
    csv_dir = deliver(
        tmp_path,
        "c.csv",
        csv_header(COMPANY_FEED),
        stray_quote,
        truncated,
        *valid,
        truncated,
    )
    staged_df = ingest.ingest_company_files(spark, empty_dir, warehouse.root, csv_dir)
    expected = [("C", "plain"), ("D", "two\n\n,lines,"), ("E", "c\nd")]
    assert collect_rows(staged_df, "symbol", "long_business_summary") == expected
    quarantined = collect_rows(
        warehouse.read(ingest.QUARANTINED_RECORDS), "record_text", "reason"
    )
    assert quarantined == [
        (text, "broken_quoting") for text in (stray_quote, truncated, truncated)
    ]


def read_company_records(spark, csv_dir: str) -> list[str]:
    records_df = feeds.read_csv_records(
        spark, csv_dir, COMPANY_FEED, spark.range(0).toDF("stamp")
    )
    return sorted(
        row.record_text for row in records_df.filter("NOT is_header").collect()
    )


def test_company_file_is_read_in_parallel_with_records_spanning_splits(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    long_record = 'A,"a\nb",,,,,,,"' + 'x, ""y""\r\n\n' * 100 + '",,,'
    # The first record's last line could also start a multiline record that ends on the next line.
    ambiguous = ['B,,,,,,,,,,"b\n,","' + ',"', 'c"' + "," * 10]
    malformed = ['C,,,,,,,,"c', 'a"b"c', 'c",,,']
    records = [
        long_record,
        *ambiguous,
        *malformed,
        'D,,,,,,,,"cut off',
        "E,,,,,,,,plain,,,",
    ] * 20
    csv_dir = deliver(
        tmp_path, "c.csv", csv_header(COMPANY_FEED), *records, line_end="\r\n"
    )
    monkeypatch.setattr(feeds, "materialize", materialize_spy)
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_splits_conf):
        assert read_company_records(spark, csv_dir) == sorted(records)
    lines_df = next(df for df in materialized_dfs if "value" in df.columns)
    rows_per_file = [
        row["count"]
        for row in lines_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert max(rows_per_file) < 0.6 * sum(rows_per_file)


def test_lines_after_truncated_record_are_not_collected_into_one_array(
    spark, tmp_path, monkeypatch
):
    def bounded_collect_list(column, collect_list=F.collect_list):
        collected = collect_list(column)
        return when(size(collected) <= 2, collected).otherwise(
            raise_error("a long list")
        )

    truncated_block = ['A,,,,,,,,"cut off', *["B,,,,,,,,plain,,,"] * 200]
    records = [
        *truncated_block,
        'C,,,,,,,,"two\nlines",,,',
        *truncated_block,
        'too few",',
        *truncated_block,
    ]
    csv_dir = deliver(tmp_path, "c.csv", csv_header(COMPANY_FEED), *records)
    monkeypatch.setattr(F, "collect_list", bounded_collect_list)
    assert read_company_records(spark, csv_dir) == sorted(records)


def test_rerun_ingests_only_new_files(spark, empty_dir, warehouse, tmp_path):
    record = '007,Ohio,2024-1-2,"1,234",3,2,1,33.3'
    for count, file_name in enumerate(["first.csv", "second.csv"], start=1):
        csv_dir = deliver(tmp_path, file_name, csv_header(LABOR_FEED), record)
        staged_df = ingest.ingest_labor_files(spark, empty_dir, warehouse.root, csv_dir)
        assert_rows_equal(
            staged_df, [("007", "Ohio", DAY, 1234, 3, 2, 1, 33.3)] * count
        )


def test_unchanged_file_is_not_reread(spark, empty_dir, warehouse, tmp_path):
    path = tmp_path / "delivery" / "a.csv.gz"
    os.mkdir(csv_dir := str(path.parent))
    path.write_bytes(gzip.compress(f"{PRICE_HEADER}\n2024-01-02,A,2,,,1,5\n".encode()))
    assert (
        ingest.ingest_price_files(spark, empty_dir, warehouse.root, csv_dir).count()
        == 1
    )
    # Corrupt the file but preserve its size and mtime, so that rereading it fails the test.
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        ingest.ingest_price_files(spark, empty_dir, warehouse.root, csv_dir).count()
        == 1
    )


def test_previously_staged_files_are_loaded_into_fact_table(
    spark, odd_dir, warehouse, tmp_path
):
    csv_dir = deliver(tmp_path, "a.csv", PRICE_HEADER, "2024-01-02,BBB,3,,,2,5")
    ingest.ingest_price_files(spark, odd_dir, warehouse.root, csv_dir)
    fact_df = fact_stock_post_delivery(spark, odd_dir, warehouse.root, csv_dir)
    symbol_df = fact_df.filter("symbol = 'BBB'").select("load_no", "vwap")
    assert_rows_equal(symbol_df, [(1, 2.0), (1, 2.0), (2, 2.0)])
