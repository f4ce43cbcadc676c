"""Tests comparing difference-cover suffix sorting and passage removal with brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmart.llm.difference_cover import build_suffix_array, rank_suffixes
from marketmart.llm.queries import passage_removals
from marketmart.llm.repeated_passages import (
    PassageConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SAMPLE_SCALE,
    make_documents,
    random_text,
    find_repeated_byte_spans,
    read_sample_rows,
)
from tests.support import assert_rows_equal, make_df, sample_data_dir, work_done


def brute_force_passages(rows: list[tuple], min_bytes: int) -> list[tuple]:
    expected = []
    for (doc_id, text), spans in zip(
        rows, find_repeated_byte_spans([row[1] for row in rows], min_bytes)
    ):
        data = (text or "").encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        retained = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append((doc_id, len(data), spans, retained))
    return expected


def assert_matches_brute_force(spark, rows: list[tuple], config: PassageConfig) -> None:
    result_rows = find_repeated_passages(make_documents(spark, rows), config).collect()
    actual = [
        (doc_id, n, list(map(tuple, spans)), bytes(retained))
        for doc_id, n, spans, retained in result_rows
    ]
    assert_rows_equal(actual, brute_force_passages(rows, config.min_bytes))


def random_rows(seed: int, count: int, max_length: int) -> list[tuple]:
    rng = random.Random(seed)
    sizes = [rng.randrange(max_length) for _ in range(count)]
    return list(enumerate("".join(rng.choices("aabé", k=size)) for size in sizes))


@given(st.lists(st.sampled_from([1, 2, 3, 2**31 - 1]), max_size=80))
@settings(deadline=None, database=None, max_examples=400)
def test_local_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert build_suffix_array(np.array(symbols, np.int32)).tolist() == expected


def test_distributed_suffix_ranks_match_naive_sort(spark):
    rng = random.Random(0)
    strings = {n: [*rng.choices([0, 0, 0, 7], k=n % 17), -n] for n in range(1, 40)}
    rows = [
        (n, pos, symbol)
        for n, symbols in strings.items()
        for pos, symbol in enumerate(symbols)
    ]
    ranks = rank_suffixes(
        make_df(spark, "string bigint, position int, symbol bigint", rows)
    )
    rows.sort(key=lambda row: strings[row[0]][row[1] :])
    assert_rows_equal(
        ranks, [(n, pos, rank) for rank, (n, pos, _) in enumerate(rows, 1)]
    )


def test_dense_random_repeats_match_brute_force(spark):
    assert_matches_brute_force(
        spark, random_rows(1, 150, 200), PassageConfig(min_bytes=14)
    )


def test_matches_brute_force_when_task_symbol_limit_is_exceeded(spark):
    assert_matches_brute_force(
        spark, random_rows(2, 60, 120), PassageConfig(min_bytes=12, task_symbols=40)
    )


def test_edge_cases_and_minimum_length_repeats_match_brute_force(spark):
    at_threshold = random_text(20, 99)[:400]
    below_threshold = random_text(21, 99)[:399]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, f"A{at_threshold}B{below_threshold}C"),
        (21, f"D{below_threshold}E{at_threshold}"),
        (22, "x" * 400),
        (23, "y" * 401),
        (24, random_text(22, 99)[:200]),
        (25, random_text(22, 99)[200:]),
        (26, random_text(22, 99)),
        (27, f"{random_text(9, 30_000)[-450:]}!"),
        (28, "z" * 300_000),
    ]
    assert_matches_brute_force(spark, rows, PassageConfig())


def test_lower_min_bytes_matches_brute_force_on_sample_data(spark):
    assert_matches_brute_force(
        spark,
        read_sample_rows("documents", "doc_id", "text"),
        PassageConfig(min_bytes=150),
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = random_text(1, 99)
    docs = make_documents(
        spark, [f"aé{passage}èb", f"cũ{passage}àd", passage, "clean", "", None]
    )
    cleaned = remove_repeated_passages(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = [(0, "ab"), (1, "cd"), (3, "clean"), (4, ""), (5, None)]
    assert_rows_equal(cleaned.select("doc_id", "text"), expected)


def test_writes_no_intermediate_rows_for_text_without_repeats(spark):
    # Synthetic test data: random hex digits.
    texts = [random.Random(seed).randbytes(2000).hex() for seed in range(20)]
    with work_done(spark) as metrics:
        cleaned = remove_repeated_passages(
            make_documents(spark, texts), PassageConfig(min_bytes=101)
        )
        assert_rows_equal(cleaned.select("doc_id", "text"), list(enumerate(texts)))
    assert metrics["shuffled"] > 0 and metrics["written"] == 0


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0


def test_passage_removals_query_matches_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_passages(rows, 400)
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(passage_removals(spark, sample_data_dir(SAMPLE_SCALE)), expected)
