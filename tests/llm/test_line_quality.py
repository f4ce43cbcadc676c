"""Test the linear-chain CRF against brute force, and the classifier on held-out documents."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from marketmart.llm.crf import LinearChainCRF
from marketmart.llm.frames import read_table
from marketmart.llm.line_quality import fit_line_crf, score_lines
from marketmart.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_rows, sample_data_dir

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def field(spark):
    data_dir = sample_data_dir("sf0.01")
    return fit_line_crf(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    offsets = np.array([0, 1, 1, 8, 14])
    expected = []
    for start, end in itertools.pairwise(np.unique(offsets)):
        paths = np.array(list(itertools.product([0, 1], repeat=end - start)))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_weights = np.exp(
            paths @ features[start:end] @ model.weights + transition_scores
        )
        expected += list(path_weights @ paths / path_weights.sum())
    assert model.marginals(features, offsets) == pytest.approx(expected)


def test_fit_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(0, 2, 300), 10)
    features = np.column_stack([np.ones(3000), labels + rng.normal(size=3000)])
    offsets = np.arange(0, 3001, 100)
    model = LinearChainCRF.fit(features, labels, offsets, penalty=1.0)
    assert ((features[:, 1] > 0.5) == labels).mean() < 0.72
    assert ((model.marginals(features, offsets) > 0.5) == labels).mean() > 0.82


def test_held_out_accuracy_meets_threshold(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    rows = document_quality(spark, sample_data_dir("sf0.01")).collect()
    assert len(rows) == len(read_sample_rows("documents", "doc_id", scale="sf0.01"))
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.96


def test_junk_lines_are_flagged_and_score_is_length_weighted(spark, field):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    good_texts = [
        text
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
        if labels.get(doc_id)
    ]
    good_lines = [
        line for text in good_texts for line in text.split("\n") if len(line) > 200
    ][:4]
    junk_line = "Spam### made$$$ up%%% here*** " * 10
    mixed_text = "\n".join([*good_lines, "", junk_line, junk_line[8:]])
    (row,) = score_lines(make_documents(spark, [mixed_text]), field).collect()
    assert [(line.line_no, round(line.good)) for line in row.lines] == [
        *((line_no, 1) for line_no in range(4)),
        (5, 0),
        (6, 0),
    ]
    _, lengths, marginals = zip(*row.lines)
    assert row.score == pytest.approx(np.average(marginals, weights=lengths))


def test_all_edge_case_documents_are_scored(spark, field):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "short line\n" * 120_000)]
    scored = score_lines(make_documents(spark, rows), field).selectExpr(
        "doc_id", "score", "size(lines)"
    )
    scored = collect_rows(scored)
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score, _ in scored)
    assert {(1, 0, 0), (2, 0, 0), (3, 0, 0)} < set(scored)
    assert [n_lines for doc_id, _, n_lines in scored if doc_id == 20] == [120_000]
    assert score_lines(make_documents(spark, []), field).count() == 0


def test_fit_handles_edge_case_labels_and_scores_half_without_training_data(spark):
    train_docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    test_docs = make_documents(spark, [random_text(1, 99), "spam " * 99])
    labels = [
        (1, 1),
        (6, 1),
        (7, 1),
        (4, None),
        (5, 3),
        (None, 0),
        (99, 0),
        (2**62, 1),
        (2**62, 0),
    ]
    trained_model = fit_line_crf(train_docs, make_df(spark, LABELS_SCHEMA, labels))
    assert [
        round(row[1]) for row in collect_rows(score_lines(test_docs, trained_model))
    ] == [1, 0]
    untrained_model = fit_line_crf(
        train_docs, make_df(spark, LABELS_SCHEMA, labels[1:]), max_characters=10
    )
    assert collect_rows(score_lines(test_docs, untrained_model), "score") == [
        (0.5,),
        (0.5,),
    ]
