"""A quality classifier that labels every line good or bad with a conditional random field (CRF).

A line's features come from its own metrics and those of the previous and next lines. A document's
quality score is the length-weighted mean of its lines' forward-backward marginals. The CRF is
fitted on a bounded sample; scoring reads every line of every document and requires no shuffle.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from marketmart.llm.arrays import (
    to_byte_buffer,
    list_offsets,
    to_list_array,
    offsets_to_segment_ids,
    to_struct_array,
    run_start_mask,
    split_words,
    segment_sums,
)
from marketmart.llm.crf import LinearChainCRF
from marketmart.llm.frames import apply_text_udf, store, text_or_empty

# Character classes whose fractions are used as line metrics. All other bytes form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
)
_SENTENCE_END_BYTES = list(b".!?\"')")

_NUM_METRICS = 17
# Each line metric lies in [0, 1] and is expanded into piecewise-linear features at these knots.
_HINGE_KNOTS = np.array([0.0, 0.15, 0.3, 0.5, 0.7, 0.9])
_DOCUMENTS_PER_CHAIN = 4

_SCORES_SCHEMA = """struct<
    score: double, lines: array<struct<line_no: bigint, length: bigint, good: double>>>"""


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6000,
    max_characters: int = 16_000_000,
    penalty: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LinearChainCRF:
    """Fit the CRF on documents labelled 1 (good) or 0 (bad).

    The sample is the first ``max_documents`` labelled ids in hash order, skipping any whose text
    exceeds the remaining ``max_characters`` budget. Lines inherit their document's label. Each
    training chain concatenates several documents, so that the CRF sees transitions between labels.

    Null ids and labels other than 0 and 1 are ignored; an id with both labels counts as bad.
    If there are no labelled lines, the CRF assigns every line a probability of 0.5.
    """
    sample_key = xxhash64("id").alias("draw")
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .join(docs.select(col(id_col).alias("id")), "id", "left_semi")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .select("id", "label", sample_key)
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    candidates = texts.join(broadcast(sampled_labels), "id").groupBy("draw", "label")
    candidates = store(candidates.agg(F.max(text_or_empty("text")).alias("text")))

    selected_keys = []
    remaining_chars = max_characters
    for key, length in sorted(candidates.select("draw", F.length("text")).collect()):
        if length <= remaining_chars:
            selected_keys.append(key)
            remaining_chars -= length
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    metrics_col = apply_text_udf(
        _compute_line_metrics_array, "array<array<double>>", "text"
    ).alias("lines")
    sample = candidates.join(broadcast(keys_df), "draw").select(
        "draw", "label", metrics_col
    )
    sample = sample.toArrow().sort_by("draw")

    lines = sample["lines"].combine_chunks()
    metrics = lines.flatten().flatten().to_numpy().reshape(-1, _NUM_METRICS)
    offsets = list_offsets(lines)
    line_labels = np.repeat(sample["label"].to_numpy(), np.diff(offsets))
    chain_offsets = np.append(offsets[:-1:_DOCUMENTS_PER_CHAIN], offsets[-1])
    return LinearChainCRF.fit(
        _build_features(metrics, chain_offsets), line_labels, chain_offsets, penalty
    )


def score_lines(
    docs: DataFrame, crf: LinearChainCRF, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score each row of ``docs``, returning its id, a ``score`` from 0 to 1 and its ``lines``.

    Each non-blank line is listed with its zero-based ``line_no``, its trimmed ``length`` in code
    points, and the probability that it is ``good``. Scores depend only on the text.

    A null, empty or blank text has no lines and scores 0, and long texts are not truncated. Rows are
    scored independently, so duplicate rows and null ids are preserved; other columns are ignored.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = _compute_line_metrics(texts)
        good_probs = crf.marginals(
            _build_features(lines.measures, lines.offsets), lines.offsets
        )
        weighted_sums = np.bincount(
            offsets_to_segment_ids(lines.offsets),
            good_probs * lines.lengths,
            len(texts),
        )
        line_scores = to_struct_array(
            line_no=lines.numbers, length=lines.lengths, good=good_probs
        )
        return to_struct_array(
            score=(
                weighted_sums
                / np.maximum(segment_sums(lines.lengths, lines.offsets), 1)
            ).clip(0, 1),
            lines=to_list_array(line_scores, lines.offsets),
        )

    scored = docs.select(
        id_col, apply_text_udf(score_batch, _SCORES_SCHEMA, text_col).alias("_of")
    )
    return scored.select(id_col, "_of.*")


class _LineMetrics(NamedTuple):
    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    measures: np.ndarray


def _compute_line_metrics(texts: pa.Array) -> _LineMetrics:
    split_texts = pc.split_pattern(texts, "\n")
    all_offsets = list_offsets(split_texts)
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
    lines = lines.take(non_blank_indices)
    offsets = np.searchsorted(non_blank_indices, all_offsets)
    text_ids = offsets_to_segment_ids(offsets)
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)

    keys = text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    metrics = [
        np.log2(lengths) / 12,
        np.log2(segment_sums(lengths, offsets)[text_ids]) / 12,
        counts[inverse] > 1,
        *_compute_character_metrics(lines),
        *_compute_word_metrics(lines),
    ]
    line_numbers = non_blank_indices - all_offsets[text_ids]
    return _LineMetrics(
        offsets, line_numbers, lengths, np.column_stack(metrics).clip(0, 1)
    )


def _compute_line_metrics_array(texts: pa.Array) -> pa.Array:
    lines = _compute_line_metrics(texts)
    rows = to_list_array(
        lines.measures.ravel(), np.arange(len(lines.measures) + 1) * _NUM_METRICS
    )
    return to_list_array(rows, lines.offsets)


def _compute_character_metrics(lines: pa.Array) -> list[np.ndarray]:
    """Compute character class fractions, and whether each line starts and ends like a sentence."""
    data, offsets = to_byte_buffer(lines)
    n_classes = len(_CHARACTER_CLASSES) + 1
    class_by_byte = np.full(256, n_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES):
        class_by_byte[list(class_bytes)] = class_id
    class_ids = class_by_byte[data]
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_classes + class_ids,
        minlength=len(lines) * n_classes,
    )
    # The square root spreads out small fractions, where prose and low-quality text differ most.
    fractions = np.sqrt(counts.reshape(-1, n_classes).T / np.diff(offsets))
    return [
        *fractions,
        class_ids[offsets[:-1]] == 1,
        np.isin(data[offsets[1:] - 1], _SENTENCE_END_BYTES),
    ]


def _compute_word_metrics(lines: pa.Array) -> list[np.ndarray]:
    """Compute word length statistics and word and bigram repetition rates for each line."""
    words, offsets = split_words(lines)
    line_ids = offsets_to_segment_ids(offsets)
    n_words = np.diff(offsets)
    word_lengths = pc.binary_length(words).to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[offsets[:-1]] = len(word_ids)
    bigram_ids = (
        pa.array(prev_word_ids << 32 | word_ids).dictionary_encode().indices.to_numpy()
    )

    def compute_duplicate_ratio(values: np.ndarray) -> np.ndarray:
        keys = np.sort(line_ids << 32 | values)
        return (
            np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(lines))
            / n_words
        )

    return [
        segment_sums(word_lengths, offsets) / n_words / 12,
        segment_sums(word_lengths <= 3, offsets) / n_words,
        segment_sums(word_ids == prev_word_ids, offsets) / n_words,
        compute_duplicate_ratio(word_ids),
        compute_duplicate_ratio(bigram_ids),
    ]


def _build_features(metrics: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term, each line's hinge features, and the metrics of its two neighbours.

    At either end of a chain, the line's own metrics are used for the missing neighbour.
    """
    indices = np.arange(len(metrics))
    chain_ids = offsets_to_segment_ids(offsets)
    prev_indices = np.maximum(indices - 1, offsets[chain_ids])
    next_indices = np.minimum(indices + 1, offsets[chain_ids + 1] - 1)
    widths = np.diff(_HINGE_KNOTS, append=1.0)
    hinge_features = [
        ((metrics - knot) / width).clip(0, 1)
        for knot, width in zip(_HINGE_KNOTS, widths)
    ]
    return np.column_stack(
        [
            np.ones(len(metrics)),
            *hinge_features,
            metrics[prev_indices],
            metrics[next_indices],
        ]
    )
