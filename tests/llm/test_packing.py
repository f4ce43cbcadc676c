"""Tests for harmonic packing: lossless round trip of token IDs and sequence layout."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from marketmart.llm.encoding import TextEncoder
from marketmart.llm.frames import resolve_tokenizer_path
from marketmart.llm.packing import (
    HarmonicPackingConfig,
    pack_sequences,
    pad_sequences,
    explode_pieces,
)
from marketmart.llm.queries import WORD_VOCABULARY_FILE, packed_pieces
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    read_sample_rows,
)
from tests.support import executed_plan, make_df, collect_rows, sample_data_dir

CHARACTER_STRATEGY = st.characters(codec="utf-8") | st.sampled_from("aA éÉİΣ .!'s")


@pytest.fixture(scope="module")
def encoders():
    vocabulary = resolve_tokenizer_path(WORD_VOCABULARY_FILE).read_bytes()
    return [
        TextEncoder(vocabulary, by_word, memory_bytes=2000) for by_word in (True, False)
    ]


def encode_token_ids(
    texts: list[str | None], vocabulary: str = WORD_VOCABULARY_FILE
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(vocabulary)))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def test_config_assigns_harmonic_size_classes_and_splits_by_max_slack():
    config = HarmonicPackingConfig()
    assert list(map(config.size_class, [4096, 2049, 2048, 1366, 1365, 1])) == [
        1,
        1,
        2,
        2,
        3,
        24,
    ]
    assert list(config.cut(2000)) == [2000]
    assert list(config.cut(3048)) == [2048, 1000]
    assert list(config.cut(8193)) == [4096, 4096, 1]
    assert list(HarmonicPackingConfig(max_slack=1).cut(7144)) == [4096, 3048]


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_packed_ids_match_tokenizer_on_edge_cases(spark, vocabulary):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    config = HarmonicPackingConfig(capacity=512)
    by_word = vocabulary == WORD_VOCABULARY_FILE
    pieces = explode_pieces(
        pack_sequences(
            docs, resolve_tokenizer_path(vocabulary), 2, config, by_word=by_word
        )
    )
    expected = Counter()
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    for doc_id, ids in zip(doc_ids, encode_token_ids(texts, vocabulary)):
        ends = np.cumsum(list(config.cut(len(ids)))).tolist()
        expected.update(
            (doc_id, start, ids[start:end].tobytes())
            for start, end in zip([0, *ends], ends)
        )
    assert (
        Counter((p.doc_id, p.start, bytes(p.token_ids)) for p in pieces.collect())
        == expected
    )


def test_packs_fixed_piece_count_per_size_class_without_shuffle(spark):
    docs = make_documents(spark, [random_text(seed, seed % 90) for seed in range(400)])
    config = HarmonicPackingConfig(capacity=256, classes=6, max_slack=1)
    sequences = pack_sequences(
        docs, resolve_tokenizer_path(WORD_VOCABULARY_FILE), 2, config, by_word=True
    )
    assert "Exchange" not in executed_plan(sequences)
    rows = sequences.collect()
    assert {row.size_class for row in rows} == set(range(7))
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        assert row.n_tokens == len(row.token_ids) // 4 <= 256
        if 0 < row.size_class < 6:
            assert [256 // piece.length for piece in row.pieces] == [
                row.size_class
            ] * row.size_class


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(seed, random_text(seed, seed)) for seed in range(60)]
    path = resolve_tokenizer_path(WORD_VOCABULARY_FILE)
    first, second = (
        collect_rows(
            pack_sequences(
                make_documents(spark, ordered_rows).coalesce(1),
                path,
                2,
                HarmonicPackingConfig(128),
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second


def test_by_word_encoding_raises_if_it_would_change_token_ids(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(PythonException, match="other ids by word"):
        pack_sequences(make_documents(spark, ["a b"]), path, 2, by_word=True).collect()


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(length, np.ones(length, "<u4").tobytes()) for length in (2, 3)]
    sequences = pad_sequences(
        make_df(spark, "n_tokens bigint, token_ids binary", rows),
        9,
        HarmonicPackingConfig(5),
    )
    ids = [np.frombuffer(data, "<u4").tolist() for _, data in collect_rows(sequences)]
    assert ids == [[1, 1], [1, 1, 1, 9, 9]]


def test_handles_empty_input_and_null_text(spark):
    path = resolve_tokenizer_path(WORD_VOCABULARY_FILE)
    assert pack_sequences(make_documents(spark, []), path, 2).count() == 0
    packed = pack_sequences(make_documents(spark, [None]), path, 2, by_word=True)
    assert collect_rows(packed, "token_ids") == [(b"\x02\0\0\0",)]


def test_query_packs_every_token_once_with_low_padding(spark):
    doc_ids, texts = zip(
        *read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    )
    ids_by_doc = dict(zip(doc_ids, encode_token_ids(texts)))
    pieces = packed_pieces(spark, sample_data_dir("sf0.01")).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values())
        <= 4096
        < sum(sequence_lengths.values()) / len(sequence_lengths) / 0.98
    )


@given(st.lists(st.text(CHARACTER_STRATEGY, max_size=12)))
@settings(deadline=None, database=None, max_examples=300)
def test_by_word_encoding_matches_full_text_encoding(encoders, texts):
    by_word_ids, full_text_ids = (encode(pa.array(["", *texts])) for encode in encoders)
    assert by_word_ids == full_text_ids
