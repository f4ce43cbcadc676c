"""Consecutive row numbers for surrogate keys and ranks, without a single-partition sort."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from marketmart.operators.shaping import colocate_within_partitions, union_all
from marketmart.sources.scratch import materialize

# monotonically_increasing_id stores the row position in these low bits and the partition ID above.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame, name: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Prepend a row number column ``name`` that counts from ``start`` in ``order_by`` order.

    The rows are range-partitioned, sorted and materialized to shared storage, so each row's
    partition and position survive task retries and executor loss. The row number is the position
    plus the row count of all preceding partitions. Ties get consecutive numbers, so the result is
    deterministic as long as ``order_by`` distinguishes all non-identical rows.
    """
    # Salting with the source partition ID lets a large run of ties span partitions and, unlike a
    # random salt, is stable across retries. The position is included in the shuffle, or duplicate
    # rows would compress so well that AQE would coalesce their partitions again.
    sorted_df = (
        rows.withColumn("_origin", monotonically_increasing_id())
        .repartitionByRange(*order_by, shiftright("_origin", _POSITION_BITS))
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )
    return number_sorted_rows(sorted_df, name, start)


def number_sorted_rows(sorted_df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Number rows that have just been range-partitioned and sorted, without another shuffle."""
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    row_number = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1) + start
    if len(indexed_df.inputFiles()) > 1:
        row_number += _range_row_offset(indexed_df)
    return indexed_df.select(row_number.alias(name), "*").drop("_place")


def number_rows_by_day(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 1,
    hot_rows: int = 1_000_000,
) -> DataFrame:
    """Number rows by a date column and then further columns, nulls last, without materializing.

    Rows are first counted per day so that each day can be numbered independently; the calendar
    bounds the number of days. Only hot days, with more than ``hot_rows`` rows, fall back to
    ``number_rows``, which materializes them and distributes them across tasks. The input is
    scanned more than once, so it must be deterministic and cheap to read.
    """
    day_col = order_by[0]
    is_hot = col("count") > hot_rows
    day_order, *secondary_order = map(asc_nulls_last, order_by)
    daily_counts = materialize(rows.groupBy(day_col).count())
    prior_days_window = Window.orderBy(day_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Row numbers on a hot day already include the rows of earlier hot days.
    prior_regular_count = F.sum(when(~is_hot, col("count"))).over(prior_days_window)
    prior_count = when(is_hot, prior_regular_count).otherwise(
        F.sum("count").over(prior_days_window)
    )
    offset = coalesce(prior_count, lit(0)) + (start - 1)
    offsets = daily_counts.select(col(day_col).alias("_day"), offset.alias("_shift"))
    hot_days = broadcast(daily_counts.filter(is_hot).select(col(day_col).alias("_day")))
    same_day = col(day_col).eqNullSafe(col("_day"))

    regular_df, hot_dfs = rows, []
    if not hot_days.isEmpty():
        regular_df = rows.join(hot_days, same_day, "left_anti")
        hot_dfs = [
            number_rows(
                rows.join(hot_days, same_day, "left_semi"),
                name,
                [day_order, *secondary_order],
            )
        ]
    row_number = F.row_number().over(
        Window.partitionBy(day_col).orderBy(*secondary_order)
    )
    numbered_df = (
        colocate_within_partitions(regular_df, order_by[1])
        .repartitionByRange(day_order)
        .withColumn(name, row_number)
    )
    with_offsets = union_all([numbered_df, *hot_dfs]).join(broadcast(offsets), same_day)
    return with_offsets.select((col(name) + col("_shift")).alias(name), *rows.columns)


def number_rows_within_ranges(
    rows: DataFrame,
    name: str,
    day_col: str,
    then_by: Sequence[Column | str],
    sort_cols: Sequence[str],
) -> DataFrame:
    """Number rows by a non-null ``day_col`` and ``then_by``, without repartitioning them.

    The input must already be range-partitioned so that, within each day, partition order follows
    ``then_by``. Rows are numbered locally for each day and partition, then shifted by a cumulative
    offset. There is one offset per day and partition, regardless of the row count. Each output
    partition is sorted by ``sort_cols``.
    """
    indexed_df = materialize(
        rows.sortWithinPartitions(day_col, *then_by)
        .withColumn("_place", monotonically_increasing_id())
        .sortWithinPartitions(*sort_cols, "_place")
        .withColumn("_range", shiftright("_place", _POSITION_BITS))
    )
    group_keys = [day_col, "_range"]
    group_stats = indexed_df.groupBy(*group_keys).agg(
        count("*").alias("n"), F.max("_place").alias("last")
    )
    cumulative_count = F.sum("n").over(Window.orderBy(*group_keys))
    offsets = group_stats.select(
        *group_keys, (cumulative_count - col("last")).alias("_shift")
    )
    with_offsets = _union_range_scans(indexed_df).join(broadcast(offsets), group_keys)
    return with_offsets.select(
        (col("_place") + col("_shift")).alias(name), *rows.columns
    )


def _union_range_scans(indexed_df: DataFrame, max_scans: int = 32) -> DataFrame:
    """Read adjacent range partitions together, as a single scan would bin-pack files by size."""
    if len(files := sorted(indexed_df.inputFiles())) < 2:
        return indexed_df
    reader = indexed_df.sparkSession.read.schema(indexed_df.schema)
    batch_size = math.ceil(len(files) / max_scans)
    return union_all(
        [
            reader.parquet(*files[i : i + batch_size])
            for i in range(0, len(files), batch_size)
        ]
    )


def _range_row_offset(indexed_df: DataFrame) -> Column:
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    # Collects only one count per shuffle partition, regardless of the row count.
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_counts = (counts.get(i, 0) for i in range(max(counts, default=0)))
    offsets = list(itertools.accumulate(preceding_counts, initial=0))
    return from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
