"""Test physical plan properties that small results cannot verify, such as data skew handling."""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from marketmart.jobs import JOBS
from marketmart.operators.grouping import top_n_per_group
from marketmart.operators.joins import lookup_join, salted_join
from marketmart.operators.numbering import number_rows
from marketmart.operators.versions import ScdType2Spec
from marketmart.sources.tables import FACT_STOCK
from tests.support import executed_plan, settings

ROW_COUNT = 120_000

# Lower the size thresholds so that Spark plans this small dataset as it would a large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("marketmart.analyses")
]


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    df = spark.range(ROW_COUNT, numPartitions=16).select(
        key.alias("k"), xxhash64("id").alias("v")
    )
    with settings(spark, LARGE_SCALE_CONF):
        yield df


def max_row_share(df, by=None) -> float:
    """Return the fraction of rows in the largest partition, or largest ``by`` group if given."""
    group_key = spark_partition_id() if by is None else by
    group_stats = (
        df.groupBy(group_key).agg(count("*"), *map(F.max, df.columns)).collect()
    )
    return max(row[1] for row in group_stats) / sum(row[1] for row in group_stats)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_hot_key_unlike_plain_join(skewed, how):
    lookup_df = skewed.groupBy("k").count()
    assert max_row_share(skewed.join(lookup_df, "k", how)) > 0.33
    assert max_row_share(lookup_join(skewed, lookup_df, ["k"], how)) < 0.1


def test_lookup_join_handles_skew_before_aggregation_on_join_key(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("k").count(), ["k"])
    assert "skew=true" in executed_plan(
        joined_df.groupBy("k").agg(F.max("v"), F.max("count"))
    )


def test_scd_type2_splits_hot_key_when_expiring_versions(skewed):
    scd_spec = ScdType2Spec("id", ("k",), ("v",))
    effective_date = dt.date(2024, 1, 1)
    changes_df = skewed.groupBy("k").agg(F.max("v").alias("v"))
    history_df = scd_spec.apply(
        scd_spec.begin(skewed, effective_date), changes_df, effective_date, next_id=1
    )
    assert max_row_share(history_df) < 0.1


def test_number_rows_distributes_duplicate_rows_across_tasks(skewed):
    numbered_df = number_rows(skewed.select("k"), "id", ["k"])
    assert max_row_share(numbered_df, by=input_file_name()) < 0.1
    summary = numbered_df.agg(F.min("id"), F.max("id"), count_distinct("id")).first()
    assert tuple(summary) == (1, ROW_COUNT, ROW_COUNT)


def test_number_rows_recovers_from_executor_loss(spark, skewed):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    spark_env = spark.sparkContext._jsc.sc().env()
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": 200,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, many_partitions_conf), ThreadPoolExecutor() as pool:
        future = pool.submit(
            number_rows, skewed.repartition(6, "v").select("k"), "id", ["k"]
        )
        while not (
            future.done()
            or any(checkpoint_dir.glob("intermediate-*/_temporary/0/task_*"))
        ):
            time.sleep(0.01)
        # Some range partitions are already written. Force the rest to recompute their shuffle input.
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert not future.done()
    keys = sorted(row.k for row in skewed.collect())
    assert sorted(future.result().collect()) == list(enumerate(keys, start=1))


def test_salted_join_distributes_high_fanout_key_across_tasks(spark, skewed):
    right_df = spark.range(20).select(lit(0).cast("bigint").alias("k"), "id")
    assert max_row_share(salted_join(skewed, right_df, ["k"], rows_per_slice=100)) < 0.1


def test_salted_join_distributes_duplicate_rows_from_single_partition(spark, skewed):
    df = spark.range(400, numPartitions=1).selectExpr("id DIV 400 AS k")
    joined_df = salted_join(df, df, ["k"], rows_per_slice=20)
    assert joined_df.count() == 400 * 400 and max_row_share(joined_df) < 0.1


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    plan = executed_plan(top_n_per_group(skewed, ["k"], ["v"], 5))
    assert "row_number(), 5, Partial" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_python_udfs_and_nested_loop_joins(spark, odd_dir, name):
    plan = JOBS[name](spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("EvalPython", "CartesianProduct", "NestedLoop")
        if node in plan
    ]


@pytest.mark.parametrize("name", ["price_calendar_gaps", "approx_heavy_symbols"])
def test_reports_that_reuse_prices_scan_them_once(spark, odd_dir, name):
    plan = executed_plan(JOBS[name](spark, odd_dir))
    scans = {line.partition("FileScan")[2] for line in plan.splitlines()}
    assert len([scan for scan in scans if "trade_date" in scan]) == 1
