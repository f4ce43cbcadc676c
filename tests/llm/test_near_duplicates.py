"""Test ProbMinHash and near-duplicate grouping against brute-force references."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, greatest, lit

from marketmart.llm.near_duplicates import (
    LSHConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from marketmart.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from marketmart.llm.tiles import assign_blocks, replicate_to_tiles, read_tiles
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    make_documents,
    random_text,
    read_sample_rows,
    reference_connected_components,
)
from tests.support import assert_rows_equal


def weighted_shingles(text: str) -> dict[tuple, float]:
    words = WORD_PATTERN.findall(text.lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x: dict, y: dict) -> float:
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    )
    return sum(
        count
        / sum(
            n * max(a / x_weight, b / y_weight)
            for (a, b), n in weight_pair_counts.items()
        )
        for (x_weight, y_weight), count in weight_pair_counts.items()
        if x_weight and y_weight
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("seed", range(5))
def test_signature_collision_rate_matches_probability_jaccard(seed):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("aab", k=n)) for n in (20 + 60 * seed, 400)]
    shingles = Shingles.of(pa.array(texts), 5)
    similarity = probability_jaccard(shingles.run(0), shingles.run(1))
    assert similarity == pytest.approx(
        reference_probability_jaccard(*map(weighted_shingles, texts))
    )
    left_signature, right_signature = compute_signatures(shingles, 20_000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_similarity_upper_bound_holds_and_is_tight_for_equal_weights():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aaab", k=rng.randrange(80))) for _ in range(40)]
    shingles = Shingles.of(
        pa.array([*texts, random_text(1, 20_004), random_text(1, 25_004)]), 5
    )
    bounds = similarity_upper_bounds(shingles)
    for i, j in itertools.combinations(range(40), 2):
        similarity = probability_jaccard(shingles.run(i), shingles.run(j))
        assert bounds[i, j] >= similarity - 1e-6
    assert bounds[40, 41] == pytest.approx(0.8, abs=1e-4)


def test_signature_is_independent_of_other_texts_in_chunk():
    texts = pa.array(["", "one", random_text(1, 30), random_text(2, 5000)])
    individual_signatures = [
        compute_signatures(Shingles.of(texts[i : i + 1], 5), 64)[0]
        for i in range(len(texts))
    ]
    assert np.array_equal(
        compute_signatures(Shingles.of(texts, 5), 64), individual_signatures
    )


def test_tiles_are_bounded_and_cover_each_pair_once_unless_both_are_resolved(spark):
    members = spark.range(90).withColumn("bucket", greatest("id", lit(79)))
    tiles = replicate_to_tiles(assign_blocks(members, 8, col("id") >= 20)).toArrow()
    pair_counts = Counter()
    for batch, slice_pairs in read_tiles(tiles.to_batches(7)):
        ids = batch["id"].to_pylist()
        for left, right in slice_pairs:
            assert len(ids[left]) + len(ids[right]) < 40
            pair_counts.update(
                {frozenset((a, b)) for a in ids[left] for b in ids[right] if a != b}
            )
    assert pair_counts == Counter(
        frozenset((a, b)) for a in range(20) for b in range(a + 1, 80)
    )


def test_groups_match_connected_components_of_similar_pairs(spark):
    chain = itertools.accumulate(
        range(12),
        lambda text, seed: apply_random_edits(text, seed, 2),
        initial=random_text(1, 110),
    )
    borderline = [
        apply_random_edits(random_text(2, 100), seed, 1 + seed % 3)
        for seed in range(90)
    ]
    shared_passage = [
        f"{random_text(3, 80)} {random_text(seed, 15)}" for seed in range(100, 130)
    ]
    at_threshold = [
        random_text(4, 44),
        random_text(4, 54),
        random_text(5, 43),
        random_text(5, 54),
    ]
    texts = [
        *chain,
        *borderline,
        *shared_passage,
        *at_threshold,
        *[random_text(6, 50)] * 40,
    ]
    texts += [random_text(6, 50).upper(), "two words", "two  words", "two other words"]
    texts += [text for (text,) in read_sample_rows("documents", "text")]
    random.Random(0).shuffle(texts)

    shingle_weights = list(map(weighted_shingles, texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if not shingle_weights[a].keys().isdisjoint(shingle_weights[b].keys())
        and reference_probability_jaccard(shingle_weights[a], shingle_weights[b])
        > 0.8 - 1e-9
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), LSHConfig(block_rows=16)
    )
    assert_rows_equal(
        groups, [(doc_id, root, doc_id == root) for doc_id, root in roots.items()]
    )


def test_deduplication_keeps_one_row_per_group_of_edge_case_documents(spark):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (30, random_text(70, 121)),
            (31, random_text(9, 29_000)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    dropped_rows = [
        (2, ""),
        EDGE_CASE_DOCUMENTS[2],
        (7, max(random_text(7, 120), random_text(70, 120))),
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        list(set(EDGE_CASE_DOCUMENTS) - set(dropped_rows)),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0
