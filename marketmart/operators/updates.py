"""SQL-style updates implemented as DataFrame transformations.

Updates never insert, delete or duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    lit,
    nth_value,
    struct,
    when,
)

from marketmart.operators.grouping import max_row_per_key
from marketmart.operators.joins import lookup_join, split_by_bloom_filter
from marketmart.operators.shaping import colocate_within_partitions, union_all


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Set columns where ``condition`` is true. All expressions use the pre-update values."""
    return target.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Update matching ``target`` rows with the non-key columns of ``source``, including nulls.

    ``source`` must have one row per key. With ``newer_by``, a row is updated only if the source
    is greater in those columns, compared lexicographically with nulls first.
    """
    update_cols = [name for name in source.columns if name not in on]
    joined = lookup_join(
        target, source.select(*on, struct(*update_cols).alias("_source")), on
    )
    should_update = col("_source").isNotNull()
    if newer_by:
        should_update &= struct(*[f"_source.{name}" for name in newer_by]) > struct(
            *newer_by
        )
    assignments = {name: col("_source")[name] for name in update_cols}
    return update_where(joined, should_update, assignments).drop("_source")


def update_sparse(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Apply ``update_from``, optimized for a ``source`` that covers a small fraction of the keys.

    ``target`` is scanned twice, but rows ruled out by the Bloom filter are not shuffled.
    """
    candidates, unmatched = split_by_bloom_filter(target, source, on)
    return unmatched.unionByName(update_from(candidates, source, on))


def update_clustered(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    then_by: Sequence[str],
    hot_rows: int = 50_000,
) -> DataFrame:
    """Combine ``update_from`` and ``cluster_by_range`` on ``on`` and ``then_by`` in one shuffle.

    Each source row is sorted just before the target rows with its key, which read its values
    through a window. The ``_rows`` column of ``source`` is an upper bound on the number of those
    target rows. The few keys with more than ``hot_rows`` rows use a broadcast join instead, so
    that their rows can span any number of partitions.
    """
    update_cols = [name for name in source.columns if name not in (*on, "_rows")]
    source, is_hot = source.dropna(subset=list(on)), col("_rows") > hot_rows
    source_cols = [*on, struct(*update_cols).alias("_source")]
    hot_key_salt = when(col("_source").isNotNull(), struct(*then_by))
    tagged_target = lookup_join(
        target, broadcast(source.filter(is_hot).select(*source_cols)), on
    )
    tagged_target = tagged_target.withColumns(
        {"_spread": hot_key_salt, "_own": lit(True)}
    )
    key_window = (
        Window.partitionBy(*on, "_spread")
        .orderBy(asc_nulls_first("_own"), *then_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = (
        colocate_within_partitions(
            union_all([tagged_target, source.filter(~is_hot).select(*source_cols)]), *on
        )
        .repartitionByRange(*on, "_spread")
        .withColumn("_source", nth_value("_source", 1).over(key_window))
        .filter("_own")
    )
    assignments = {name: col("_source")[name] for name in update_cols}
    return update_where(merged, col("_source").isNotNull(), assignments).select(
        *target.columns
    )


def update_where_exists(
    target: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, object],
) -> DataFrame:
    """Set columns on the rows whose join key exists in ``other``."""
    existing_keys = other.select(*on).distinct().withColumn("_exists", lit(True))
    return update_where(
        lookup_join(target, existing_keys, on), col("_exists"), assignments
    ).drop("_exists")


def apply_scd_type1(
    target: DataFrame, changes: DataFrame, on: Sequence[str], sequence_by: Sequence[str]
) -> DataFrame:
    """Apply a change feed as a type 1 slowly changing dimension (SCD), keeping no history.

    The latest change per key, ordered by ``sequence_by``, is applied. ``target`` stores those
    columns too, so stale or duplicate changes have no effect. Changes to unknown keys are ignored.
    """
    latest_changes = max_row_per_key(changes.dropna(subset=list(on)), on, sequence_by)
    return update_from(target, latest_changes, on, newer_by=sequence_by)
