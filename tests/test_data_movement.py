"""Shuffle and write volume of the jobs when no table is small enough to be broadcast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import spark_partition_id

from marketmart.operators import constraints, grouping, joins, numbering, updates
from marketmart.operators.versions import ScdType2Spec
from marketmart.sources.staging import PRICE_CORRECTIONS, Staging
from marketmart.sources.tables import DIM_EVENT, FACT_STOCK
from tests.odd_rows import company, correction, price
from tests.support import (
    DATED_JOBS,
    assert_rows_equal,
    make_df,
    collect_rows,
    settings,
    work_done,
    write_staging,
)

SYMBOLS = [f"S{number}" for number in range(50)]
DAYS = [str(dt.date(2022, 1, 1) + dt.timedelta(offset)) for offset in range(500)]
PRICE_ROW_COUNT = len(SYMBOLS) * len(DAYS)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_staging(
        tmp_path_factory.mktemp("many_prices"),
        companies=list(map(company, SYMBOLS[1:])),
        stock_prices=[
            price(symbol, day, 10.0, 11.0) for day in DAYS for symbol in SYMBOLS
        ],
        price_corrections=[
            correction(i, symbol, DAYS[i * 10], 10.0, 12.0, "2024-02-01")
            for i, symbol in enumerate(SYMBOLS)
        ],
    )


@pytest.fixture
def run(spark, folder, warehouse):
    def run_with_metrics(job_name: str):
        with work_done(spark) as metrics:
            DATED_JOBS[job_name](spark, folder, warehouse.root)
        return metrics

    return run_with_metrics


def count_events_in_original_files(warehouse) -> int:
    """Count the events still stored in data files written by the first commit."""
    original_files = warehouse.snapshot(1).read(DIM_EVENT).inputFiles()
    retained_files = set(original_files) & set(warehouse.read(DIM_EVENT).inputFiles())
    return (
        warehouse.spark.read.parquet(*retained_files).count() if retained_files else 0
    )


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    values = [(key,) for key in [None, 3, *range(900)]]
    lookup_keys = [None, *range(0, 900, 30)]
    keys_df = make_df(spark, "k bigint", [(key,) for key in lookup_keys])
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        make_df(spark, "k int", values), keys_df, ["k"], words
    )
    assert_rows_equal(candidates_df.union(unmatched_df), values)
    assert not {row.k for row in unmatched_df.collect()} & set(lookup_keys)


@pytest.mark.parametrize("hot_rows", [0, 50, 1000])
def test_clustered_update_matches_plain_update(spark, hot_rows):
    keys = ["hot"] * 200 + ["a", "a", "b", "absent", None]
    target_df = make_df(
        spark, "n int, k string, v int", [(n, key, n) for n, key in enumerate(keys)]
    )
    values = [
        ("hot", -1, 200),
        ("a", None, 2),
        ("b", -2, 1),
        ("spare", -3, 0),
        (None, -4, 1),
    ]
    source_df = make_df(spark, "k string, v int, _rows int", values)
    expected = collect_rows(
        updates.update_from(target_df, source_df.drop("_rows"), ["k"])
    )
    with settings(spark, NO_COALESCE_CONF):
        updated_df = updates.update_clustered(
            target_df, source_df, ["k"], ["n"], hot_rows
        )
        partitioned_rows = updated_df.withColumn("task", spark_partition_id()).collect()
    assert_rows_equal([row[:3] for row in partitioned_rows], expected)
    assert (len({row.task for row in partitioned_rows if row.k == "hot"}) > 1) == (
        hot_rows < 200
    )


def test_numbering_within_ranges_matches_global_sort(spark):
    values = [(n % 7, n * 37 % 101) for n in range(2000)]
    with settings(spark, NO_COALESCE_CONF):
        df = make_df(spark, "day int, v int", values).repartitionByRange("v")
        numbered_df = numbering.number_rows_within_ranges(df, "id", "day", ["v"], ["v"])
    assert_rows_equal(
        numbered_df, [(row_id, *row) for row_id, row in enumerate(sorted(values), 1)]
    )


@pytest.mark.parametrize("hot_rows", [0, 150, 5000])
def test_numbering_by_day_matches_global_sort_and_splits_skewed_days(spark, hot_rows):
    rows_per_day = {1: 100, 2: 900, 3: 1, 4: 200, 5: 30, None: 160}
    values = [
        (day, n % 37 or None)
        for day, count in rows_per_day.items()
        for n in range(count)
    ]
    sorted_values = sorted(
        values, key=lambda row: [(value is None, value) for value in row]
    )
    with settings(spark, NO_COALESCE_CONF):
        df = make_df(spark, "day int, v int", values)
        numbered_df = numbering.number_rows_by_day(df, "id", ["day", "v"], 11, hot_rows)
        partitioned_rows = numbered_df.withColumn(
            "task", spark_partition_id()
        ).collect()
    assert numbered_df.dtypes[0] == ("id", "bigint")
    assert_rows_equal(
        [row[:3] for row in partitioned_rows],
        [(n, *row) for n, row in enumerate(sorted_values, 11)],
    )
    assert (len({row.task for row in partitioned_rows if row.day == 2}) > 1) == (
        hot_rows < 900
    )


@pytest.mark.parametrize("hot_rows", [0, 1000, 50_000])
def test_max_row_per_key_is_sorted_and_preaggregates_hot_keys(spark, hot_rows):
    values = [(n % 7, n % 11, n) for n in range(300)] + [(3, 5, n) for n in range(5000)]
    max_by_key = {(day, key): value for day, key, value in sorted(values)}
    df = make_df(spark, "day int, k int, v int", values)
    with settings(spark, NO_COALESCE_CONF), work_done(spark) as metrics:
        sorted_df = grouping.max_row_per_key_clustered(
            df, ["day", "k"], ["v"], hot_rows
        )
        numbered_df = numbering.number_sorted_rows(sorted_df, "id")
    assert_rows_equal(
        numbered_df, [(n, *key, max_by_key[key]) for n, key in enumerate(max_by_key, 1)]
    )
    assert (metrics["shuffled"] < 1000) == (hot_rows < 5000)


@pytest.mark.parametrize(("most", "taken"), [(0, 0), (1, 1), (2, 1), (3, 3), (9, 4)])
def test_heavy_hitter_count_never_exceeds_limit(spark, most, taken):
    values = [(9,), (5,), (5,), (1,)]
    heavy_df, light_df = grouping.split_heavy_hitters(
        make_df(spark, "n bigint", values), "n", most
    )
    assert_rows_equal(heavy_df, values[:taken])
    assert_rows_equal(light_df, values[taken:])


def test_stream_backlog_rewrites_only_affected_events(
    spark, folder, warehouse, tmp_path
):
    inbox = str(tmp_path / "inbox")
    Staging(spark, folder).raw(PRICE_CORRECTIONS).repartition(2).write.parquet(inbox)
    history_df = DATED_JOBS["stream_event_scd2"](
        spark, folder, warehouse.root, inbox=inbox
    )
    assert history_df.count() == PRICE_ROW_COUNT + len(SYMBOLS)
    assert warehouse.snapshot().mark(DIM_EVENT, "last_batch") == 1
    assert count_events_in_original_files(warehouse) == PRICE_ROW_COUNT - len(SYMBOLS)


def test_scd2_replay_of_short_histories_gives_same_versions_with_less_shuffle(spark):
    changes_df = spark.range(600).selectExpr(
        "IF(id < 20, id, NULL) AS id",
        "id % 10 AS k",
        "nullif(id DIV 30 % 3, 0) AS v",
        "IF(id < 20, NULL, id) AS turn",
        "date'2024-01-01' + int(id DIV 50) AS valid_from",
    )
    scd_spec = ScdType2Spec("id", ("k",), ("v",))
    with work_done(spark) as short_history_metrics:
        versions = collect_rows(scd_spec.replay(changes_df, ("turn",), 100))
    with work_done(spark) as long_history_metrics:
        assert_rows_equal(
            scd_spec.replay(changes_df, ("turn",), 100, hot_rows=59), versions
        )
    assert len(versions) == 10 * 21
    assert (
        short_history_metrics["shuffled"] < 1.3 * 600 < long_history_metrics["shuffled"]
    )


def test_finds_duplicate_ids_without_shuffling_every_id(spark):
    extra_df = make_df(
        spark, "id bigint", [(63,), (63,), (64,), (-1,), (-1,), (None,), (None,)]
    )
    with work_done(spark) as metrics:
        duplicates = collect_rows(
            constraints.find_duplicate_ids(
                spark.range(PRICE_ROW_COUNT).union(extra_df), "id"
            )
        )
    assert_rows_equal(duplicates, [(-1, 2), (63, 3), (64, 2)])
    assert metrics["shuffled"] < 0.1 * PRICE_ROW_COUNT


def test_large_table_gets_more_and_smaller_partitions(spark, folder, monkeypatch):
    session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    Staging(session, folder).prices()
    assert session.conf.get(split_size_key, None) is None
    monkeypatch.setattr("marketmart.sources.sizing.SCAN_BYTES", 1000)
    assert Staging(session, folder).prices().rdd.getNumPartitions() > 4
    assert (
        int(
            session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        > 16
    )
    session.conf.set(split_size_key, "900b")
    assert DATED_JOBS["check_unique_keys"](session, folder).count() == 0
    assert session.conf.get(split_size_key) == "900b"
