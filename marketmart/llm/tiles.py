"""Co-locate the members of each bucket for pairwise comparison, even when buckets are skewed.

A bucket with more than ``block_rows`` members is hash-partitioned into blocks. Each pair of blocks
forms a tile, which Spark can assign to any partition. Every pair of members is then compared in
exactly one tile, without materializing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from marketmart.llm.arrays import segment_sums, rebatch_by_group
from marketmart.llm.frames import get_shuffle_partitions
from marketmart.operators.joins import lookup_join

_TILE_KEY_COLUMNS = ("bucket", "low_block", "high_block")


def assign_blocks(
    members: DataFrame,
    block_rows: int,
    resolved: Column | bool = False,
    row_weight: Column | int = 1,
) -> DataFrame:
    """Assign a block number to each row of ``members``, which needs ``bucket`` and ``id`` columns.

    Each row counts as ``row_weight`` rows toward the block size. Two ``resolved`` members need not
    be compared with each other. Buckets with no pairs to compare are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(
            when(condition, least(lit(row_weight), lit(block_rows))).otherwise(0)
        )
        return ceil(total_weight / block_rows).cast("int")

    members = members.withColumn("_settled", lit(resolved))
    is_resolved = col("_settled")
    block_counts = (
        members.groupBy("bucket")
        .agg(
            count_blocks(~is_resolved).alias("_open"),
            count_blocks(is_resolved).alias("_shut"),
            count("*").alias("n"),
        )
        .filter("n > 1 AND _open > 0")
        .drop("n")
    )
    salt = F.hash("id", "bucket")
    block = when(col("_settled"), col("_open") + pmod(salt, "_shut"))
    n_paired_blocks = col("_open") + when(col("_settled"), 0).otherwise(col("_shut"))
    return (
        lookup_join(members, block_counts, ["bucket"], "inner")
        .withColumns(
            {
                "block": block.otherwise(pmod(salt, "_open")),
                "_partners": n_paired_blocks,
            }
        )
        .drop("_settled", "_open", "_shut")
    )


def replicate_to_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate rows from ``assign_blocks`` to their tiles, sorted as ``read_tiles`` expects."""
    other_block = explode(sequence(lit(0), col("_partners") - 1))
    tile_columns = {
        "low_block": least("block", "_other"),
        "high_block": greatest("block", "_other"),
    }
    return (
        blocks.withColumn("_other", other_block)
        .withColumns(tile_columns)
        .drop("_partners", "_other")
        .repartition(get_shuffle_partitions(blocks), *_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "block", "id")
    )


def read_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, slice]]]]:
    """Yield batches of complete tiles, with the left and right row slices of each tile.

    For a diagonal tile (a block paired with itself), both slices are the same.
    """
    for batch, offsets in rebatch_by_group(batches, _TILE_KEY_COLUMNS):
        low_blocks = batch["low_block"].to_numpy()
        left_ends = offsets[:-1] + segment_sums(
            batch["block"].to_numpy() == low_blocks, offsets
        )
        is_diagonal = (low_blocks == batch["high_block"].to_numpy())[offsets[:-1]]
        right_starts = np.where(is_diagonal, offsets[:-1], left_ends)
        left_slices = map(slice, offsets[:-1].tolist(), left_ends.tolist())
        yield batch, list(
            zip(left_slices, map(slice, right_starts.tolist(), offsets[1:].tolist()))
        )
