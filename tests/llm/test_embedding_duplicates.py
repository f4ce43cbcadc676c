"""Test spherical-cap filters and embedding deduplication against brute-force references."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from marketmart.llm.cap_filters import SphericalCapFilters
from marketmart.llm.embedding_duplicates import cluster_duplicate_embeddings
from marketmart.llm.queries import near_duplicate_embeddings
from tests.llm.support import (
    read_sample_rows,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, sample_data_dir


def make_embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids, vectors = map(np.array, zip(*rows))
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), degrees)
    ]


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = SphericalCapFilters(dimensions=16, words=7, height=0.45, seed=3)
    code = filters.code(0)
    blocks = [(axes @ directions).T for axes, directions in code]
    directions = np.array(
        [sum(combination) for combination in itertools.product(*blocks)]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 16)))
    expected = np.nonzero(vectors @ directions.T >= filters.height)
    assert len(expected[0]) > 200
    assert np.array_equal(filters.decode(code, vectors), expected)


@pytest.mark.parametrize(
    ("dimensions", "n_vectors"), [(2, 10**6), (64, 500), (64, 10**7), (300, 10**5)]
)
def test_pairs_at_similarity_threshold_share_a_filter(dimensions, n_vectors):
    left, orthogonal = np.random.default_rng(1).exponential(size=(2, 1000, dimensions))
    left = l2_normalize(left)
    orthogonal = l2_normalize(orthogonal - left * np.vecdot(left, orthogonal)[:, None])
    right = 0.95 * left + math.sqrt(1 - 0.95**2) * orthogonal
    filters = SphericalCapFilters.design(dimensions, n_vectors, 0.95, 0.999)
    left_hits, right_hits = (
        set(zip(*filters.passed(vectors))) for vectors in (left, right)
    )
    assert len({row for row, _ in left_hits & right_hits}) >= 990
    assert len(left_hits) < 100 * len(left)


def test_dense_clusters_exact_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + 0.1 * rng.normal(size=(150, 32))
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [cluster, cluster[:1].repeat(60, 0), chain, rng.normal(size=(200, 32))]
    )
    rows = list(enumerate(rng.permutation(vectors).tolist()))
    assert_rows_equal(
        cluster_duplicate_embeddings(make_embeddings(spark, rows), block_rows=40),
        brute_force_duplicates(rows),
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3e300, 4e300]),
        (21, [3e-300, 4e-300]),
        (21, [3e-300, 4e-300]),
        (21, None),
        (22, [3.0, 4.0, 0.0]),
        (23, [-3.0, -4.0]),
        (24, [0.0, 1.0]),
        (25, [-0.0, 1.0]),
        (None, [3.0, 4.0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23]]
    duplicates = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert_rows_equal(
        cluster_duplicate_embeddings(make_embeddings(spark, rows)),
        singletons + duplicates,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_duplicate_embeddings(make_embeddings(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    expected = brute_force_duplicates(
        read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    )
    assert_rows_equal(
        near_duplicate_embeddings(spark, sample_data_dir("sf0.1")), expected
    )
