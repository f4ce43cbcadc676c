"""Test the context mixer's probabilities, and the unigram baseline against reference counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from marketmart.llm import language_model
from marketmart.llm.context_mixing import ContextCounts, ContextConfig, ContextMixer
from marketmart.llm.language_model import score_texts, train_language_model
from marketmart.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SAMPLE_SCALE,
    make_documents,
    random_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir

CONTEXTS = ContextConfig()
BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def reference_base_scores(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes | None]:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total, scores = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        scores.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return scores


def byte_ngrams(data: bytes) -> np.ndarray:
    return np.array(
        [int.from_bytes(data[i : i + 6]) for i in range(len(data) - 5)], np.uint64
    )


@pytest.fixture(scope="module")
def mixer():
    model = ContextMixer(CONTEXTS, CONTEXTS.blank_state())
    for (text,) in read_sample_rows("documents", "text")[:150]:
        model.learn(*np.unique(byte_ngrams(text.encode()), return_counts=True))
    return model


@pytest.mark.parametrize("context", [b" the ", b"ation", b"\xff\x00\x01\x02\x03"])
def test_next_byte_probabilities_sum_to_one(mixer, context):
    ngrams = np.concatenate(
        [byte_ngrams(context + bytes([byte])) for byte in range(256)]
    )
    assert np.exp2(-mixer.bits(ngrams)).sum() == pytest.approx(1, abs=1e-4)


def test_learned_weights_outperform_uniform_weights_and_are_preserved_by_merge(mixer):
    held_out = byte_ngrams(
        " ".join(
            text for (text,) in read_sample_rows("documents", "text")[150:]
        ).encode()
    )
    merged = ContextMixer(
        CONTEXTS, mixer.state() + CONTEXTS.blank_state(), mixer.counts
    )
    assert merged.bits(held_out) == pytest.approx(mixer.bits(held_out), abs=0.5)
    merged.weights[:] = 1 / len(CONTEXTS.orders)
    assert mixer.bits(held_out).mean() < merged.bits(held_out).mean() < 8


def test_query_matches_reference_base_scores_and_compresses_held_out_texts(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = language_model_scores(spark, sample_data_dir("sf0.01"))
    assert_rows_equal(
        scores.select(*BASE_COLUMNS), reference_base_scores(rows, train_rows)
    )
    held_out = collect_rows(scores.filter("held_out"), "bits_per_byte")
    assert len(held_out) == len(rows) - len(train_rows) and np.median(held_out) < 3


def test_scrambled_text_scores_lower_than_original_after_tree_aggregation(spark):
    *train_rows, (_, text) = read_sample_rows(
        "documents", "doc_id", "text", scale=SAMPLE_SCALE
    )
    model = train_language_model(
        make_documents(spark, train_rows).repartition(66), CONTEXTS
    )
    # The second text is the first, deliberately scrambled.
    texts = [text, "".join(random.Random(0).sample(text, len(text)))]
    scores = score_texts(make_documents(spark, texts), model)
    (_, original_score), (_, scrambled_score) = collect_rows(scores, "doc_id", "score")
    assert 0 > original_score > scrambled_score / 1.5


def test_edge_case_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(spark):
    train_rows = EDGE_CASE_DOCUMENTS[:7]
    model = train_language_model(make_documents(spark, train_rows), CONTEXTS)
    scores = score_texts(
        make_documents(spark, EDGE_CASE_DOCUMENTS), model, max_broadcast_words=2
    )
    assert_rows_equal(
        scores.select(*BASE_COLUMNS),
        reference_base_scores(EDGE_CASE_DOCUMENTS, train_rows),
    )
    assert all(-math.inf < score < 0 for (score,) in collect_rows(scores, "score"))


def test_unseen_contexts_do_not_collide_with_other_context_counts(spark):
    model = train_language_model(
        make_documents(spark, [random_text(seed, 2000) for seed in range(20)])
    )
    # Synthetic data: permutations of the same digits, none of which occur in the training set.
    texts = [
        "0" + "".join(random.Random(seed).sample("0123456789" * 9, 90))
        for seed in range(5)
    ]
    scores = [
        row.score for row in score_texts(make_documents(spark, texts), model).collect()
    ]
    assert scores == pytest.approx(scores[:1] * 5)


@pytest.mark.parametrize("order", [0, 2, 7])
def test_bit_counts_match_brute_force(order):
    # Synthetic data: n-grams over a small alphabet that includes the boundary bytes 0x00 and 0xff.
    data = bytes(random.Random(0).choices(b"\x00ab\xff\xff\xff", k=8 * 900))
    ngrams = np.frombuffer(data + b"\xff" * 8, np.uint64)
    truncated = [ngram % 256 ** (order + 1) for ngram in ngrams.tolist()]
    prefix_counts = Counter(
        (shift, ngram >> shift) for ngram in truncated[300:] for shift in range(8)
    )
    expected = [
        [
            [
                prefix_counts[shift, ngram >> shift & ~1 | bit]
                for shift in range(7, -1, -1)
            ]
            for ngram in truncated
        ]
        for bit in (0, 1)
    ]
    counts = ContextCounts(order, *np.unique(ngrams[300:], return_counts=True))
    assert counts.of_bits(ngrams).tolist() == expected


@pytest.mark.parametrize(
    ("contexts", "max_grams"),
    [(CONTEXTS, 0), (CONTEXTS, 10**6), (ContextConfig((0, 2, 3, 7)), 500)],
)
def test_scores_use_all_counts_regardless_of_broadcast_limit(
    spark, monkeypatch, contexts, max_grams
):
    def encode_ngrams(text: str | None) -> list[int]:
        data = b"\n" * 7 + b" ".join((text or "").encode().lower().split()) + b"\n"
        max_order = contexts.orders[-1]
        return [
            int.from_bytes(data[i - max_order : i + 1]) for i in range(7, len(data))
        ]

    monkeypatch.setattr(language_model, "_GRAMS_PER_LEARNER", 2000)
    rows = [
        *EDGE_CASE_DOCUMENTS[:7],
        *read_sample_rows("documents", "doc_id", "text")[:40],
    ]
    texts = [text for _, text in rows]
    model = train_language_model(make_documents(spark, texts[:30]), contexts)
    expected_counts = Counter(
        ngram for text in texts[:30] for ngram in encode_ngrams(text)
    )
    assert {
        ngram % 2**64: count for ngram, count in model.gram_counts.collect()
    } == expected_counts

    counts = [
        ContextCounts(order, *zip(*expected_counts.items()))
        for order in contexts.orders
    ]
    reference_mixer = ContextMixer(contexts, model.state, counts)
    expected = [
        reference_mixer.bits(np.array(encode_ngrams(text), np.uint64)).mean(dtype=float)
        for text in texts
    ]
    scores = score_texts(
        make_documents(spark, texts), model, max_broadcast_grams=max_grams
    )
    assert [
        row.bits_per_byte for row in scores.sort("doc_id").collect()
    ] == pytest.approx(expected)


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    model = train_language_model(make_documents(spark, []), CONTEXTS)
    scores = score_texts(make_documents(spark, ["Two  words", None]), model)
    assert collect_rows(scores, *BASE_COLUMNS) == [(0, 3, 0, 0, 0), (1, 1, 0, 0, 0)]
    assert [row.bits_per_byte for row in scores.collect()] == pytest.approx([8, 8])
    assert score_texts(make_documents(spark, []), model).count() == 0
