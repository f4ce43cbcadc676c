"""Quality rules for intra-document repetition, detected with a word-level suffix array.

The intervals of the longest common prefix (LCP) array are the document's repeated passages. The
spans of the maximal repeats are merged, and the rules limit the fraction of the text they cover and
the length of the longest repeat. Documents are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from marketmart.llm.arrays import (
    to_byte_buffer,
    list_offsets,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
    run_start_mask,
    span_mask,
    split_words,
    segment_sums,
)
from marketmart.llm.frames import apply_text_udf

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,
    n_repeat_words: bigint, n_repeats: bigint, longest_repeat: bigint, covered_fraction: double,
    spans: array<struct<start: bigint, end: bigint>>, base_failed: boolean, kept: boolean>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for detecting repeats and filtering repetitive documents.

    Attributes:
        min_repeat_words: Minimum number of words for a passage to count as a repeat.
        min_words: Minimum number of words in a document (base rule).
        max_repeat_word_percent: Maximum percentage of words inside repeats (base rule).
        max_covered_fraction: Maximum fraction of word characters inside repeats.
        max_repeat_words: Maximum length of a repeated passage, in words.
    """

    min_repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 200


def measure_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, repetition metrics and pass/fail flags for each row of ``docs``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeats``, ``longest_repeat``: distinct maximal repeat count, and maximum length in words.
    - ``spans``: the union of all repeat occurrences, which may overlap, as half-open word ranges.
    - ``n_repeat_words``, ``covered_fraction``: word count and word character fraction in ``spans``.
    - ``base_failed``, ``kept``: whether any base rule fails, and whether all rules pass.

    Null or empty text scores 0 on every metric and fails ``min_words``. Long texts are not
    truncated. Rows are evaluated independently, so duplicate rows and null ids are preserved. Other
    columns are ignored.
    """
    return docs.select(id_col, _metrics_column(rules, text_col).alias("_of")).select(
        id_col, "_of.*"
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``measure_repetition`` flags as ``kept``, with all columns unchanged."""
    return docs.filter(_metrics_column(rules, text_col)["kept"])


def _metrics_column(rules: RepetitionRules, text_col: str) -> Column:
    return apply_text_udf(partial(_compute_metrics, rules), _METRICS_SCHEMA, text_col)


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.Array:
    words, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    # Give each text its own alphabet and end sentinel, so the chunk can share one suffix array.
    offsets = lengths_to_offsets(n_words + 1)
    text_indices = offsets_to_segment_ids(offsets)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    symbols = text_indices << 32 | np.insert(codes + 1, word_offsets[1:], 0)
    char_counts = np.insert(
        pc.utf8_length(encoded.dictionary).to_numpy()[codes], word_offsets[1:], 0
    )

    starts, lengths, distinct_starts = find_maximal_repeats(
        symbols, rules.min_repeat_words
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)
    starts, ends = merge_spans(starts, starts + lengths)
    is_covered = span_mask(starts, ends, len(symbols))
    text_starts = offsets[text_indices[starts]]

    word_chars = segment_sums(char_counts, offsets)
    n_repeat_words = segment_sums(is_covered, offsets)
    covered_fraction = segment_sums(char_counts * is_covered, offsets) / np.maximum(
        word_chars, 1
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_word_percent * n_words
    )
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        longest_repeat <= rules.max_repeat_words
    )
    return to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=_count_symbols(texts),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_repeat_words,
        n_repeats=np.bincount(text_indices[distinct_starts], minlength=len(texts)),
        longest_repeat=longest_repeat,
        covered_fraction=covered_fraction,
        spans=to_list_array(
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
            np.searchsorted(starts, offsets),
        ),
        base_failed=base_failed,
        kept=~base_failed & within_limits,
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    symbol_mask = data.tobytes().translate(
        bytes(byte in SYMBOLS for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(symbol_mask, bool)), offsets)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    keys = (
        offsets_to_segment_ids(list_offsets(line_lists)) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(
        keys[pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0]
    )
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Find the repeats of at least ``min_length`` symbols that cannot be extended on either side.

    Returns the starts and lengths of the occurrences, and one start per distinct repeat. An
    occurrence covered by a longer one may be omitted, which keeps the output size linear.
    """
    suffixes, lcp = build_suffix_and_lcp_arrays(symbols)
    positions = np.flatnonzero(lcp >= min_length)
    first, last = _find_lcp_intervals(positions, lcp[positions])
    # Every LCP interval is right-maximal. It is also left-maximal if its preceding symbols differ.
    left_changes = np.cumsum(run_start_mask(symbols[suffixes - 1]))
    is_maximal = left_changes[last] > left_changes[first]
    positions = positions[is_maximal]
    first = first[is_maximal]
    intervals = np.unique(first << 32 | lcp[positions])
    starts = suffixes[np.concatenate([positions - 1, positions])]
    return starts, np.tile(lcp[positions], 2), suffixes[intervals >> 32]


def build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's common prefix length with its predecessor.

    The last symbol must be unique. Uses prefix doubling and re-sorts only tied suffixes. The ranks
    saved from each pass are then used to compute the LCP values one bit at a time.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    positions = np.arange(size)
    keys = symbols
    ranks, passes = np.empty(size, np.int32), []
    while len(positions):
        order = np.argsort(keys)
        suffixes[positions] = suffixes[positions[order]]
        is_run_start = run_start_mask(keys[order])
        ranks[suffixes[positions]] = np.maximum.accumulate(positions * is_run_start)
        width = 1 << len(passes)
        passes.append((width, ranks.copy(), positions[~is_run_start]))
        positions = positions[~(is_run_start & np.roll(is_run_start, -1))]
        tied = suffixes[positions]
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + width]

    lcp = np.zeros(size, np.int64)
    for width, ranks, positions in reversed(passes):
        matched = lcp[positions]
        is_equal = (
            ranks[suffixes[positions - 1] + matched]
            == ranks[suffixes[positions] + matched]
        )
        lcp[positions] += width * is_equal
    return suffixes, lcp


def _find_lcp_intervals(
    positions: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's inclusive range of sorted suffixes sharing its first ``depth`` symbols."""
    positions = positions.tolist()
    depths = depths.tolist()
    first = [0] * len(positions)
    last = [0] * len(positions)
    stack = []
    for index, (position, depth) in enumerate(zip(positions, depths)):
        is_adjacent = index > 0 and positions[index - 1] == position - 1
        first[index] = position - 1
        while stack and (not is_adjacent or depths[stack[-1]] > depth):
            popped = stack.pop()
            last[popped] = positions[index - 1]
            if is_adjacent:
                first[index] = first[popped]
        if stack and depths[stack[-1]] == depth:
            first[index] = first[stack[-1]]
        stack.append(index)
    for index in stack:
        last[index] = positions[-1]
    return np.array(first, np.int64), np.array(last, np.int64)
