"""Cluster near-duplicate embeddings using spherical-cap filters.

Exact duplicates are collapsed first. Each distinct vector is list-decoded to all the filters it
passes, the vectors are self-joined on filter id, and candidate pairs are verified by exact cosine
similarity. Each filter's bucket is split into tiles that emit link counts and a spanning forest, so
a dense cluster is spread across tasks and its pairs are never written out. A pair is counted only
in the smallest filter id that both vectors share.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    size,
    when,
)

from marketmart.llm.arrays import (
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from marketmart.llm.cap_filters import SphericalCapFilters
from marketmart.llm.frames import store
from marketmart.llm.tiles import assign_blocks, replicate_to_tiles, read_tiles
from marketmart.operators.components import connected_components
from marketmart.operators.joins import lookup_join

_MAX_SCORES_PER_BATCH = 500_000
_LINK_SUMMARY_SCHEMA = "id bigint, n bigint, root bigint"


def cluster_duplicate_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = 0.95,
    *,
    recall: float = 0.999,
    block_rows: int = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per integer id, with ``n_links``, ``component_id`` and a ``kept`` flag.

    Two vectors are linked if they share a filter and their double-precision cosine similarity is at
    least ``min_cosine``. A pair exactly at the threshold shares a filter with probability
    approximately ``recall``. ``n_links`` is the number of directly linked vectors. ``component_id``
    is the smallest id in the connected component, and only that row is marked ``kept``.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked. Neither are vectors of different dimensions. Rows are deduplicated by id, keeping the
    lexicographically greatest valid vector. Rows with a null id are dropped, and other columns are
    ignored.
    """
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    valid_vector = when(
        is_finite & exists(vector_col, lambda value: value != 0), col(vector_col)
    )
    vectors_df = embeddings_df.select(
        col(id_col).cast("bigint").alias("id"), valid_vector.alias("vector")
    )
    vectors_df = store(
        vectors_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    by_vector = vectors_df.filter("vector IS NOT NULL").groupBy("vector")
    distinct_df = store(
        by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    filters_by_dim = {
        dim: SphericalCapFilters.design(dim, count, min_cosine, recall, seed)
        for dim, count in distinct_df.groupBy(size("vector")).count().collect()
    }

    def compute_filter_ids(vectors: pa.Array) -> pa.Array:
        return _assign_filters(filters_by_dim, vectors)

    filter_ids = arrow_udf(compute_filter_ids, "array<bigint>")("vector")
    indexed_df = store(distinct_df.withColumn("filters", filter_ids))
    members_df = indexed_df.select("id", explode("filters").alias("bucket"))
    members_df = lookup_join(
        assign_blocks(members_df, block_rows), indexed_df, ["id"], "inner"
    )
    smaller_filter_ids = F.filter(
        "filters", lambda filter_id: filter_id < col("bucket")
    )
    tiles_df = replicate_to_tiles(members_df.withColumn("filters", smaller_filter_ids))
    link_summary_df = store(
        tiles_df.mapInArrow(
            partial(_verify_candidates, min_cosine), _LINK_SUMMARY_SCHEMA
        )
    )

    link_counts_df = link_summary_df.groupBy(col("id").alias("node")).agg(
        F.sum("n").alias("n")
    )
    clustered_df = (
        distinct_df.withColumnRenamed("id", "node")
        .join(link_counts_df, "node", "left")
        .join(
            connected_components(link_summary_df.select("id", "root")), "node", "left"
        )
    )
    component_id = coalesce("root", "node", "id")
    return lookup_join(vectors_df, clustered_df, ["vector"]).select(
        col("id").alias(id_col),
        (coalesce("n", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, rescaled vector values as doubles, and their offsets.

    Each vector is scaled by a power of two, which is exact and keeps its squared values in range.
    """
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = list_offsets(vectors)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets


def _assign_filters(
    filters_by_dim: Mapping[int, SphericalCapFilters], vectors: pa.ListArray
) -> pa.Array:
    values, offsets = _rescale_vectors(vectors)
    rows, filter_ids = [], []
    for dim in np.unique(np.diff(offsets)).tolist():
        cap_filters = filters_by_dim[dim]
        dim_rows = np.flatnonzero(np.diff(offsets) == dim)
        for batch_rows in np.array_split(
            dim_rows, 1 + len(dim_rows) * cap_filters.words // _MAX_SCORES_PER_BATCH
        ):
            matrix = values[
                concat_ranges(offsets[batch_rows], np.full(len(batch_rows), dim))
            ]
            matched_rows, matched_filter_ids = cap_filters.passed(
                matrix.reshape(-1, dim)
            )
            rows.append(batch_rows[matched_rows])
            filter_ids.append(matched_filter_ids)
    rows = np.concatenate(rows)
    filter_ids = np.concatenate(filter_ids)
    counts = np.bincount(rows, minlength=len(vectors))
    return to_list_array(
        filter_ids[np.argsort(rows, kind="stable")], lengths_to_offsets(counts)
    )


def _verify_candidates(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, and yield each linked vector's link count and root id per tile."""
    for batch, tiles in read_tiles(batches):
        ids = batch["id"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        values, offsets = _rescale_vectors(batch["vector"])
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        summaries = []
        for left, right in tiles:
            left_vectors, right_vectors = (
                values[offsets[side.start] : offsets[side.stop]].reshape(
                    side.stop - side.start, -1
                )
                for side in (left, right)
            )
            is_linked = (
                left_vectors @ right_vectors.T / (norms[left, None] * norms[right])
                >= min_cosine
            )
            if left == right:
                is_linked &= ids[left, None] < ids[right]
            if is_linked.any():
                is_linked &= ~_pairwise_overlap(
                    batch["filters"][left], batch["filters"][right]
                )
            if is_linked.any():
                rows, columns = np.nonzero(is_linked)
                summaries.append(
                    _summarize_links(
                        rows + left.start, columns + right.start, ids, copy_counts
                    )
                )
        if summaries:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*summaries))), ["id", "n", "root"]
            )


def _pairwise_overlap(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix of whether each left list shares a value with each right list."""
    combined = pa.concat_arrays([left, right])
    dict_encoded = combined.flatten().dictionary_encode()
    multi_hot = np.zeros((len(combined), len(dict_encoded.dictionary)), np.float32)
    multi_hot[
        offsets_to_segment_ids(list_offsets(combined)), dict_encoded.indices.to_numpy()
    ] = 1
    return multi_hot[: len(left)] @ multi_hot[len(left) :].T > 0


def _summarize_links(
    src_rows: np.ndarray, dst_rows: np.ndarray, ids: np.ndarray, copy_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Reduce an edge list to each node's id, weighted degree and smallest connected id."""
    rows, endpoints = np.unique(
        np.concatenate([src_rows, dst_rows]), return_inverse=True
    )
    neighbors = np.roll(endpoints, len(src_rows))
    degrees = np.bincount(endpoints, copy_counts[rows][neighbors]).astype(np.int64)
    roots = ids[rows]
    while (roots[endpoints] != roots[neighbors]).any():
        np.minimum.at(roots, endpoints, roots[neighbors])
    return ids[rows], degrees, roots
