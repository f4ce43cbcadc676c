"""Tests comparing the repetition rules with brute force, hand-computed examples and SQL."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmart.llm.queries import BASE_RULE_MEASURES_SQL, repetition_verdicts
from marketmart.llm.repetition import (
    drop_repetitive,
    find_maximal_repeats,
    measure_repetition,
    build_suffix_and_lcp_arrays,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_agrees_with_sql,
    make_documents,
    random_text,
)
from tests.support import executed_plan, collect_rows, sample_data_dir

SEQUENCE_STRATEGY = st.lists(st.integers(1, 3), max_size=40).map(
    lambda symbols: [*symbols, 0]
)


@given(SEQUENCE_STRATEGY)
@settings(deadline=None, database=None)
def test_builds_correct_suffix_and_lcp_arrays(symbols):
    suffixes, lcp = build_suffix_and_lcp_arrays(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )
    for length, (left, right) in zip(lcp[1:], itertools.pairwise(suffixes)):
        assert symbols[left : left + length] == symbols[right : right + length]
        assert symbols[left + length] != symbols[right + length]


@given(SEQUENCE_STRATEGY, st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_maximal_repeats_match_brute_force(symbols, min_length):
    occurrences = defaultdict(list)
    for start, end in itertools.combinations(range(len(symbols)), 2):
        occurrences[tuple(symbols[start:end])].append(start)
    maximal = {
        ngram: starts
        for ngram, starts in occurrences.items()
        if len(ngram) >= min_length
        and len({symbols[pos - 1] for pos in starts}) > 1
        and len({symbols[pos + len(ngram)] for pos in starts}) > 1
    }
    starts, lengths, examples = find_maximal_repeats(np.array(symbols), min_length)
    assert len(examples) == len(maximal)
    assert {
        tuple(symbols[pos : pos + n]) for pos, n in zip(starts, lengths)
    } == maximal.keys()
    covered = {
        pos + offset
        for ngram, positions in maximal.items()
        for pos in positions
        for offset in range(len(ngram))
    }
    assert {
        pos + offset for pos, n in zip(starts, lengths) for offset in range(n)
    } == covered


def test_rule_threshold_boundaries(spark):
    repeated_phrase = "a b c d e"
    long_words = " ".join(letter * 40 for letter in "abcde")
    texts = [
        random_text(1, 9),
        random_text(1, 10),
        f"{repeated_phrase} {random_text(2, 40)} {repeated_phrase}",
        f"{repeated_phrase} {random_text(2, 39)} {repeated_phrase}",
        f"{long_words} {random_text(3, 90)} {long_words}",
        f"{random_text(4, 200)} {random_text(5, 3000)} {random_text(4, 200)}",
        f"{random_text(4, 201)} {random_text(5, 3000)} {random_text(4, 201)}",
    ]
    metrics_df = measure_repetition(make_documents(spark, texts))
    assert collect_rows(
        metrics_df, "doc_id", "longest_repeat", "base_failed", "kept"
    ) == [
        (0, 0, True, False),
        (1, 0, False, True),
        (2, 5, False, True),
        (3, 5, True, False),
        (4, 5, False, False),
        (5, 200, False, True),
        (6, 201, False, False),
    ]
    assert metrics_df.where("doc_id = 2").first().spans == [(0, 5), (45, 50)]
    assert "Exchange" not in executed_plan(metrics_df)


def test_base_metrics_match_sql_on_sample_data_and_edge_cases(spark, tmp_path):
    multiline_row = (10, "a | b\n\n \na | b\na | b\r\n\n<#>\na | b")
    rows = [*EDGE_CASE_DOCUMENTS, multiline_row]
    make_documents(spark, rows).toPandas().to_parquet(tmp_path / "documents.parquet")
    for input_dir in (sample_data_dir("sf0.01"), str(tmp_path)):
        result_df = repetition_verdicts(spark, input_dir)
        assert_agrees_with_sql(
            result_df, BASE_RULE_MEASURES_SQL, "documents", input_dir
        )


def test_drop_repetitive_preserves_columns_duplicate_rows_and_null_ids(spark):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = drop_repetitive(docs)
    assert filtered_df.columns == docs.columns
    assert [row[0] for row in collect_rows(filtered_df, "doc_id")] == [
        -9,
        5,
        6,
        6,
        7,
        7,
        None,
    ]


def test_measures_full_text_when_longer_than_chunk_size(spark):
    text = f"{random_text(1, 7)} {random_text(2, 250_000)} {random_text(1, 7)}"
    metrics_df = measure_repetition(make_documents(spark, [text, "x " * 200_000]))
    assert collect_rows(metrics_df, "doc_id", "n_repeat_words") == [
        (0, 14),
        (1, 200_000),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert measure_repetition(make_documents(spark, [])).count() == 0
    assert collect_rows(
        measure_repetition(make_documents(spark, [None])), "n_words", "kept"
    ) == [(0, False)]
