"""Group near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Texts with identical shingles are deduplicated to one representative.
2. Representatives whose signatures match in a band share a bucket.
3. Each representative is verified against up to two of its bucket leaders. This links most of a
   near-duplicate group with a number of comparisons linear in its size.
4. Buckets that still contain several groups are verified exhaustively, across groups only.

Verification runs in tiles that each return a spanning forest, so every candidate is covered without
materializing candidate pairs as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    row_number,
    struct,
)
from xxhash import xxh3_128_digest

from marketmart.llm.arrays import (
    GOLDEN_GAMMA,
    MEGABYTE,
    bounded_slices,
    to_byte_buffer,
    to_list_array,
    to_struct_array,
    mix64,
)
from marketmart.llm.frames import (
    apply_text_udf,
    store,
    materialize_with_cleanup,
    text_or_empty,
)
from marketmart.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from marketmart.llm.tiles import assign_blocks, replicate_to_tiles, read_tiles
from marketmart.operators.components import connected_components
from marketmart.operators.joins import lookup_join, semi_join

_SIGNATURE_SCHEMA = "struct<fingerprint: binary, buckets: array<bigint>>"
# A text occupies one block slot per this many bytes, with a minimum of one slot.
_BYTES_PER_SLOT = 8192
# Tolerances so that a similarity exactly at the threshold passes despite floating-point rounding.
_SIMILARITY_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LSHConfig:
    """Settings for near-duplicate matching and LSH candidate generation.

    Attributes:
        threshold: Minimum probability Jaccard similarity for two documents to be linked.
        shingle_words: Words per shingle. A shingle that occurs n times has weight 1 + ln n.
        bands, band_size: A pair with similarity s becomes a candidate with probability
            1 - (1 - s ** band_size) ** bands, by default 0.9998 at the threshold.
        block_rows: Buckets larger than this are split into tiles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_size: int = 7
    block_rows: int = 256

    @property
    def registers(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size


def find_near_duplicate_groups(
    docs: DataFrame,
    banding: LSHConfig = LSHConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per integer id, with its ``group_id`` and a ``kept`` flag.

    A group is a connected component of verified links. Its smallest id is the ``group_id`` and the
    only member marked as ``kept``.

    Null, empty and blank texts are duplicates of each other. A text shorter than a shingle matches
    only texts with the same words, and long texts are not truncated. Rows that share an id count as
    one document with the links of all their texts. Rows with a null id are excluded; other columns
    are ignored.
    """
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    texts = texts.filter(col("id").isNotNull())
    groups = materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_groups(texts, banding)
    )
    is_kept = col("id") == col("group_id")
    return groups.select(col("id").alias(id_col), "group_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame,
    banding: LSHConfig = LSHConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all its columns unchanged.

    The kept row has the group's smallest id, with ties broken by the smallest non-null text.
    Rows with a null id belong to no group and are all kept.
    """
    groups = find_near_duplicate_groups(docs, banding, id_col, text_col)
    duplicate_ids = groups.filter(~col("kept")).select(col(id_col).alias("id"))
    rows = docs.select(col(id_col).alias("id"), struct("*").alias("row"))
    id_window = Window.partitionBy("id").orderBy(col("row")[text_col].asc_nulls_last())
    deduplicated = (
        rows.filter(col("id").isNotNull())
        .withColumn("place", row_number().over(id_window))
        .filter("place = 1")
        .join(duplicate_ids, "id", "left_anti")
    )
    return deduplicated.select("row.*").union(docs.filter(col(id_col).isNull()))


def _compute_groups(texts: DataFrame, banding: LSHConfig) -> DataFrame:
    signature_col = apply_text_udf(
        partial(_compute_signatures, banding), _SIGNATURE_SCHEMA, "text"
    )
    signatures = store(
        texts.select("id", signature_col.alias("of")).select("id", "of.*")
    )

    representatives = signatures.groupBy("fingerprint").agg(
        F.min("id").alias("original")
    )
    signatures = store(
        lookup_join(signatures, representatives, ["fingerprint"], "inner")
    )
    exact_duplicates = signatures.filter("id != original").select("id", "original")
    links = _link_distinct_texts(signatures.filter("id = original"), texts, banding)
    return _with_group_ids(
        signatures.select("id").distinct(),
        connected_components(links.union(exact_duplicates)),
    )


def _compute_signatures(banding: LSHConfig, texts: pa.Array) -> pa.Array:
    shingles = Shingles.of(texts, banding.shingle_words)
    registers = compute_signatures(shingles, banding.registers)
    salted_hashes = mix64(
        registers + np.arange(banding.registers, dtype=np.uint64) * GOLDEN_GAMMA
    )
    buckets = salted_hashes.reshape(-1, banding.band_size).sum(axis=1).view(np.int64)
    digests = [xxh3_128_digest(b"".join(shingles.run(i))) for i in range(len(texts))]
    return to_struct_array(
        fingerprint=pa.array(digests, pa.binary()),
        buckets=to_list_array(buckets, np.arange(len(texts) + 1) * banding.bands),
    )


def _link_distinct_texts(
    signatures: DataFrame, texts: DataFrame, banding: LSHConfig
) -> DataFrame:
    """Return links that give the same connected components as verifying every candidate pair."""
    members = signatures.select("id", explode("buckets").alias("bucket"))
    members = store(_assign_bucket_leaders(members, "id"))
    # Most documents share no bucket with any other, so filter them out early.
    texts = store(semi_join(texts, members, ["id"]).distinct())

    # Compare each document with its smallest leader and the leader it shares the most buckets with.
    shared_bucket_counts = (
        members.filter("id != leader").groupBy("id", "leader").count()
    )
    closest_leader = min_by("leader", struct(-col("count"), "leader"))
    selected_leaders = shared_bucket_counts.groupBy("id").agg(
        array(F.min("leader"), closest_leader).alias("leaders")
    )
    candidates = selected_leaders.select("id", explode("leaders").alias("bucket"))
    candidates = candidates.select(
        "bucket", explode(array("id", "bucket")).alias("id")
    ).distinct()
    candidates = store(candidates.withColumn("group_id", col("id")))
    components = connected_components(
        _verify_candidates(candidates, expr("id != bucket"), texts, banding)
    )

    # A group's buckets overlap heavily, so merge buckets led by the same group before verifying.
    unresolved = _assign_bucket_leaders(
        _with_group_ids(members.drop("leader"), components), "group_id"
    )
    unresolved = store(
        unresolved.select(col("leader").alias("bucket"), "id", "group_id").distinct()
    )
    largest_group = max_by("group_id", struct("count", "group_id")).alias("largest")
    group_sizes = unresolved.groupBy("bucket", "group_id").count()
    unresolved = lookup_join(
        unresolved,
        group_sizes.groupBy("bucket").agg(largest_group),
        ["bucket"],
        "inner",
    )
    return components.union(
        _verify_candidates(unresolved, expr("group_id = largest"), texts, banding)
    )


def _assign_bucket_leaders(members: DataFrame, column: str) -> DataFrame:
    """Keep members of buckets where ``column`` varies, adding the bucket's minimum as ``leader``."""
    min_max_aggs = F.min(column).alias("leader"), F.max(column).alias("last")
    leaders = (
        members.groupBy("bucket")
        .agg(*min_max_aggs)
        .filter("leader < last")
        .drop("last")
    )
    return lookup_join(members, leaders, ["bucket"], "inner")


def _with_group_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", "id"), ["id"])
    return joined.withColumn("group_id", coalesce("root", "id")).drop("root")


def _verify_candidates(
    members: DataFrame, is_settled: Column, texts: DataFrame, banding: LSHConfig
) -> DataFrame:
    """Link the groups of similar bucket members, skipping pairs where both match ``is_settled``."""
    members = lookup_join(members, texts, ["id"], "inner").withColumn(
        "text", text_or_empty("text")
    )
    slots = greatest(octet_length("text") / _BYTES_PER_SLOT, lit(1))
    tiles = replicate_to_tiles(
        assign_blocks(store(members), banding.block_rows, is_settled, slots)
    )
    return store(
        tiles.mapInArrow(partial(_verify_tiles, banding), "one bigint, other bigint")
    )


def _verify_tiles(
    banding: LSHConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in read_tiles(batches):
        group_ids = batch["group_id"].to_numpy()
        links = []
        tile_offsets = [left.start for left, _ in tiles] + [len(batch)]
        for tile_slice in bounded_slices(
            to_byte_buffer(batch["text"])[1][tile_offsets], MEGABYTE
        ):
            start = tile_offsets[tile_slice.start]
            stop = tile_offsets[tile_slice.stop]
            shingles = Shingles.of(batch["text"][start:stop], banding.shingle_words)
            for left, right in tiles[tile_slice]:
                tile_shingles = shingles.texts(left.start - start, right.stop - start)
                links += _find_spanning_links(
                    tile_shingles, group_ids[left.start : right.stop], banding.threshold
                )
        if links:
            yield pa.record_batch(list(zip(*links)), ["one", "other"])


def _find_spanning_links(
    shingles: Shingles, group_ids: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Merge the groups of similar texts and return a link from each merged group to its new root."""
    is_candidate = similarity_upper_bounds(shingles) >= threshold - _BOUND_TOLERANCE
    roots = group_ids.copy()
    for i in range(1, len(group_ids)):
        candidates = np.flatnonzero(is_candidate[i, :i])
        while len(candidates := candidates[roots[candidates] != roots[i]]):
            j, candidates = candidates[0], candidates[1:]
            if (
                probability_jaccard(shingles.run(i), shingles.run(j))
                >= threshold - _SIMILARITY_TOLERANCE
            ):
                new_root, old_root = sorted(roots[[i, j]])
                roots[roots == old_root] = new_root
    return zip(
        group_ids[roots != group_ids].tolist(), roots[roots != group_ids].tolist()
    )
