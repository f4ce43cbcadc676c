"""Ingest raw CSV records into typed staging tables and track the outcome of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit, when

from marketmart.operators.bags import surplus
from marketmart.operators.joins import lookup_join, semi_join
from marketmart.operators.shaping import union_all
from marketmart.session import run_concurrently
from marketmart.sources.feeds import (
    COMPANY_FEED,
    FEEDS,
    FILE_KEY,
    LABOR_FEED,
    FILE_LOAD_COLUMNS,
    PRICE_FEED,
    Feed,
    read_csv_records,
    read_landing_records,
    parse_records,
    with_outcome,
)
from marketmart.sources.scratch import materialize
from marketmart.sources.staging import LANDING_RECORDS, LATER_LANDING_RECORDS, Staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Transaction, Warehouse

_OUTCOMES = ("skipped", "accepted", "rejected")

LOAD_LOG = Table(
    "load_log",
    {
        "feed": "string",
        "file_name": "string",
        "data_records": "bigint",
        **dict.fromkeys(_OUTCOMES, "bigint"),
        "header": "string",
        "header_as_declared": "boolean",
    },
)
LOADED_FILES = Table(
    "loaded_files",
    {
        **LOAD_LOG.columns,
        **FILE_LOAD_COLUMNS,
        "stamp": "bigint",
        "was_known": "boolean",
    },
)
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    {
        "feed": "string",
        "file_name": "string",
        "record_no": "int",
        "record_text": "string",
        "reason": "string",
        "source": "string",
    },
)


def summarize_files(parsed: DataFrame, *file_columns: str) -> DataFrame:
    """Count records by outcome per feed and file, and flag whether the header is as declared."""
    outcome = col("outcome")
    is_header_valid = bool_and(when(outcome == "header", col("reason").isNull()))
    return parsed.groupBy("feed", *file_columns).agg(
        count_if(outcome.isin(*_OUTCOMES)).alias("data_records"),
        *[count_if(outcome == name).alias(name) for name in _OUTCOMES],
        F.min(when(outcome == "header", col("record_text"))).alias("header"),
        coalesce(is_header_valid, lit(False)).alias("header_as_declared"),
    )


def load_feed(txn: Transaction, feed: Feed, deliveries: list[DataFrame]) -> None:
    """Stage the accepted records of successive deliveries, and quarantine the rejected ones.

    The load is idempotent: a rerun adds nothing, and a partially landed file adds only its
    remaining records. Each file with new records is logged in ``loaded_files``, along with whether
    its header is as declared and whether it was loaded before and has changed (``was_known``).
    """
    seen_table = Table(
        f"seen_{feed.name}_records", {**FILE_LOAD_COLUMNS, "identity": "binary"}
    )
    last_load_no = txn.mark(feed.table, "load_no", 0)
    outcome = col("outcome")
    records = union_all(
        [
            df.withColumns({"feed": lit(feed.name), "load_no": lit(load_no)})
            for load_no, df in enumerate(deliveries, start=last_load_no + 1)
        ]
    )
    known_files = txn.read(LOADED_FILES).select(
        "feed", *FILE_KEY, lit(True).alias("was_known")
    )
    new_records = records
    # Deduplicate only if a file is redelivered, and only against records seen in those files.
    if (
        txn.has(seen_table)
        and not (
            redelivered := materialize(semi_join(known_files, records, FILE_KEY))
        ).isEmpty()
    ):
        new_records = surplus(
            records,
            semi_join(txn.read(seen_table), redelivered, FILE_KEY),
            ["identity"],
        )
    parsed = materialize(
        parse_records(new_records, feed).withColumn(
            "record_text", when(outcome != "accepted", col("record_text"))
        )
    )

    headers = semi_join(
        parse_records(records.filter("is_header"), feed), parsed, FILE_KEY
    )
    summaries = summarize_files(
        parsed.unionByName(headers), *FILE_LOAD_COLUMNS, "stamp"
    )
    log_entries = lookup_join(
        summaries, known_files.distinct(), ["feed", *FILE_KEY]
    ).fillna({"was_known": False})
    run_concurrently(
        txn.spark,
        lambda: txn.append(feed.table, parsed.filter(outcome == "accepted")),
        lambda: txn.append(QUARANTINED_RECORDS, parsed.filter(outcome == "rejected")),
        lambda: txn.append(LOADED_FILES, log_entries),
        lambda: txn.append(seen_table, parsed),
    )
    txn.set_marks(feed.table, load_no=last_load_no + len(deliveries))


def read_deliveries(
    txn: Transaction, staging: Staging, feed: Feed, csv_dir: str | None
) -> list[DataFrame]:
    """Read a feed's records from ``csv_dir`` if given, otherwise from each landing table."""
    feed_filter = col("feed") == feed.name
    if csv_dir:
        return [
            read_csv_records(
                staging.spark, csv_dir, feed, txn.read(LOADED_FILES).filter(feed_filter)
            )
        ]
    landing_tables = [LANDING_RECORDS, *filter(staging.has, [LATER_LANDING_RECORDS])]
    return [
        read_landing_records(staging.raw(table).filter(feed_filter), table.name)
        for table in landing_tables
    ]


def _ingest(
    feed: Feed, staging: Staging, warehouse: Warehouse, csv_dir: str | None
) -> DataFrame:
    with warehouse.change() as txn:
        load_feed(txn, feed, read_deliveries(txn, staging, feed, csv_dir)[:1])
    return txn.read(feed.table).drop(*FILE_LOAD_COLUMNS)


def ingest_company_files(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Stage company records from the landing table, or from the CSV files in ``csv_dir``."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _ingest(COMPANY_FEED, staging, warehouse, csv_dir)


def ingest_price_files(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Stage price records from the landing table, or from the CSV files in ``csv_dir``."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staged = _ingest(PRICE_FEED, staging, warehouse, csv_dir)
    return staged.select("symbol", "trade_date", "open_price", "close_price", "volume")


def ingest_labor_files(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Stage labor records from the landing table, or from the CSV files in ``csv_dir``."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _ingest(LABOR_FEED, staging, warehouse, csv_dir)


def validate_landing_records(landing_records: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``reason`` to each record. Records of unknown feeds are not accepted."""
    records = read_landing_records(landing_records, LANDING_RECORDS.name)
    feed_name = col("feed")
    feed_dfs = [
        parse_records(records.filter(feed_name == feed.name), feed) for feed in FEEDS
    ]
    unknown_feed_records = records.filter(
        ~feed_name.isin(*[feed.name for feed in FEEDS])
    )
    feed_dfs.append(
        with_outcome(unknown_feed_records.withColumn("reason", lit("unknown_feed")))
    )
    return union_all(
        [df.select(*landing_records.columns, "outcome", "reason") for df in feed_dfs]
    )


def ingest_file_report(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each file's accepted, rejected and skipped record counts into the load log."""
    validated = validate_landing_records(Staging(spark, input_dir).raw(LANDING_RECORDS))
    report = summarize_files(validated, "file_name")
    with Warehouse(spark, warehouse_dir).change() as txn:
        txn.upsert(LOAD_LOG, materialize(report), ["feed", "file_name"])
    return txn.read(LOAD_LOG).select("feed", "file_name", "data_records", *_OUTCOMES)


def ingest_rejection_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rejected records by feed and reason, so that data providers know what to fix."""
    return (
        validate_landing_records(Staging(spark, input_dir).raw(LANDING_RECORDS))
        .groupBy("feed", "reason", "file_name")
        .agg(count_if(col("outcome") == "rejected").alias("records"))
        .filter(col("records") > 0)
        .groupBy("feed", "reason")
        .agg(F.sum("records").alias("rejected"), count("*").alias("file_count"))
    )
