"""Test the guarantees of the warehouse, the shared scratch directory and the staging reader."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from marketmart.sources import scratch
from marketmart.sources.staging import MissingColumnsError, Staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import assert_rows_equal, make_df

COLUMNS = {"id": "bigint", "name": "string", "year": "int"}
MEMBERS = Table("members", COLUMNS, key="id", partition_by=("year",))
OTHERS = Table("others", COLUMNS, key="id")
ROWS = [(1, "a", 2020), (2, "b", 2021), (3, None, None)]


def make_members(spark, rows=ROWS):
    return make_df(spark, "id bigint, name string, year int", rows)


@pytest.fixture
def stored(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "a folder with spaces")
    warehouse.store(MEMBERS, lambda: make_members(spark))
    return warehouse


def test_transaction_is_invisible_until_committed(spark, stored):
    with stored.change() as txn:
        txn.append(MEMBERS, make_members(spark))
        txn.replace(OTHERS, make_members(spark))
        assert txn.read(MEMBERS).count() == 6
        assert (stored.read(MEMBERS).count(), stored.read(OTHERS).count()) == (3, 0)
    assert (stored.read(MEMBERS).count(), stored.read(OTHERS).count()) == (6, 3)


def test_failed_transaction_is_rolled_back(spark, stored):
    with pytest.raises(ZeroDivisionError), stored.change() as txn:
        txn.replace(MEMBERS, make_members(spark, []))
        raise ZeroDivisionError
    assert stored.version() == 1
    assert_rows_equal(stored.read(MEMBERS), ROWS)


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, stored):
    snapshot_df = stored.read(MEMBERS)
    assert stored.store(MEMBERS, lambda: make_members(spark, [])).isEmpty()
    assert_rows_equal(snapshot_df, ROWS)
    assert_rows_equal(stored.snapshot(1).read(MEMBERS), ROWS)


def test_transaction_fails_on_concurrent_write_to_table_it_read(spark, stored):
    with pytest.raises(ConcurrentWriteError, match="members"), stored.change() as txn:
        txn.replace(OTHERS, txn.read(MEMBERS))
        stored.store(MEMBERS, lambda: make_members(spark))


def test_transactions_on_different_tables_do_not_conflict(spark, stored):
    with stored.change() as txn:
        txn.append(MEMBERS, make_members(spark))
        stored.store(OTHERS, lambda: make_members(spark))
    assert (stored.read(MEMBERS).count(), stored.read(OTHERS).count()) == (6, 3)


def test_latest_version_is_resolved_after_each_commit(warehouse):
    for version in range(1, 20):
        with warehouse.change() as txn:
            txn.set_marks(MEMBERS, number=version)
        assert (
            warehouse.version()
            == warehouse.snapshot().mark(MEMBERS, "number")
            == version
        )


def test_upsert_rewrites_only_files_with_matching_keys(spark, stored):
    untouched_files = {
        path for path in stored.read(MEMBERS).inputFiles() if "year=2020" in path
    }
    for rows in ([(2, "B", 2021), (4, "d", 2020)], [(3, "c", None)]):
        with stored.change() as txn:
            txn.upsert(MEMBERS, make_members(spark, rows), ["id"])
    result = stored.read(MEMBERS)
    assert_rows_equal(
        result, [(1, "a", 2020), (2, "B", 2021), (3, "c", None), (4, "d", 2020)]
    )
    assert untouched_files and untouched_files < set(result.inputFiles())


def test_upsert_prunes_partitions_and_next_id_skips_already_scanned_files(
    spark, stored
):
    with stored.change() as txn:
        txn.next_id(MEMBERS)
    (old_file,) = Path(stored.root).glob("members/*/year=2020/*.parquet")
    old_file.write_text("damaged on purpose, so that opening it fails the test")
    with stored.change() as txn:
        txn.upsert(
            MEMBERS,
            make_members(spark, [(2, "B", 2021), (9, "i", 2021)]),
            ["id", "year"],
        )
        assert txn.next_id(MEMBERS) == 10
    assert_rows_equal(
        stored.read(MEMBERS).filter("year = 2021"), [(2, "B", 2021), (9, "i", 2021)]
    )


def test_insert_if_absent_continues_id_sequence_and_is_idempotent(spark, stored):
    source_df = make_df(spark, "name string", [("a",), ("z",), (None,)])
    for _ in range(2):
        with stored.change() as txn:
            txn.insert_if_absent(MEMBERS, source_df, ["name"])
        assert_rows_equal(stored.read(MEMBERS), [*ROWS, (4, "z", None)])


def test_deleted_row_id_is_not_reused(stored):
    with stored.change() as txn:
        assert txn.next_id(MEMBERS) == 4
        txn.rewrite(MEMBERS, lambda df: df.filter("id < 3"))
    with stored.change() as txn:
        assert txn.next_id(MEMBERS) == 4


def test_added_column_is_preserved_after_append_and_compaction(spark, stored):
    with stored.change() as txn:
        txn.rewrite(MEMBERS, lambda df: df.withColumn("flag", lit(True)))
        txn.append(MEMBERS, make_members(spark))
        txn.set_marks(MEMBERS, last_batch=7)
    stored.compact(MEMBERS)
    stored.publish_views()
    assert_rows_equal(
        spark.table("members"), [(*row, flag) for row in ROWS for flag in (True, None)]
    )
    assert len(stored.read(MEMBERS).inputFiles()) == 3
    assert stored.snapshot().mark(MEMBERS, "last_batch") == 7


def test_views_published_to_database_are_visible_to_other_sessions(spark, stored):
    with stored.change() as txn:
        txn.upsert(MEMBERS, make_members(spark, [(2, "B", 2021)]), ["id"])
        txn.clear(OTHERS)
    spark.sql("CREATE DATABASE published")
    stored.publish_views("published")
    other_session = spark.newSession()
    assert_rows_equal(
        other_session.table("published.members"), [ROWS[0], (2, "B", 2021), ROWS[2]]
    )
    assert other_session.table("published.others").dtypes == list(COLUMNS.items())


def test_short_lived_intermediates_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.short_lived_intermediates(spark):
        scratch.materialize(existing_df)
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == 3


def stub_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    cluster_conf = {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch.get_scratch_root(stub_session(cluster_conf)) == "hdfs:///shared"
    assert scratch.get_scratch_root(
        stub_session({"spark.master": "local[2]"})
    ).startswith("file://")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(stub_session({"spark.master": master}))


def test_missing_staging_column_raises_instead_of_reading_nulls(
    spark, odd_dir, tmp_path
):
    Staging(spark, odd_dir).companies().drop("city").write.parquet(
        f"{tmp_path}/companies.parquet"
    )
    with pytest.raises(MissingColumnsError, match="city"):
        Staging(spark, tmp_path).companies()
