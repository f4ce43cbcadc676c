"""Remove every passage that occurs more than once in the corpus, using difference-cover suffix sorting.

A byte is removed if it lies in a ``min_bytes`` window that also occurs at another position. Sorting
all suffixes would shuffle about a hundred times the corpus size, so the sort input is first reduced
without losing any repeats:

- Each window selects its *minimizer* (the ``core`` column): its ``core_bytes``-long substring with
  the smallest hash. Equal windows select equal minimizers. Consecutive windows with the same
  minimizer form a *segment*.
- A segment whose minimizer occurs only once cannot contain a repeat and is filtered out.
- Identical segments are deduplicated with a copy count, and the minimizer is encoded as one symbol.

Suffixes with different minimizers cannot match, so segments are partitioned by minimizer. Each task
sorts the suffixes in its partition and compares adjacent prefixes. Skewed minimizers with too much
data for one task use a distributed sort instead. Minimizers are identified by a 64-bit hash, and
segments by that hash plus a content hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from marketmart.llm.arrays import (
    GOLDEN_GAMMA,
    MEGABYTE,
    bounded_slices,
    to_byte_buffer,
    list_offsets,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    to_struct_array,
    run_start_mask,
    span_mask,
    iter_text_chunks,
    rebatch_by_group,
)
from marketmart.llm.difference_cover import (
    find_repeated_windows,
    find_repeated_windows_local,
)
from marketmart.llm.frames import (
    get_shuffle_partitions,
    store,
    materialize_with_cleanup,
)
from marketmart.operators.joins import lookup_join
from marketmart.operators.numbering import number_rows

_SEGMENT_KEY_COLUMNS = ["core", "content"]
_REMOVAL_SCHEMA = (
    "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>"
)
_SYMBOLS_PER_SORT = 200_000
# A minimizer this long rarely repeats by chance. Short windows use two thirds of their length instead.
_MAX_ANCHOR_BYTES = 64

_SpanRemover = Callable[[pa.Array, pa.ListArray], pa.Array]


@dataclass(frozen=True)
class PassageConfig:
    """Minimum repeat length and performance settings. Only ``min_bytes`` affects results.

    Attributes:
        min_bytes: Window length in UTF-8 bytes.
        core_choices: Maximum number of candidate minimizer positions per window. Higher values
            produce fewer segments.
        task_symbols: Maximum number of symbols per minimizer to sort in a single task. Minimizers
            above this threshold use the distributed sort.
    """

    min_bytes: int = 400
    core_choices: int = 128
    task_symbols: int = 4_000_000

    @property
    def width(self) -> int:
        """Window length in symbols, counting the minimizer as one symbol."""
        max_width = max(
            (self.min_bytes + 2) // 3, self.min_bytes - _MAX_ANCHOR_BYTES + 1
        )
        return min(self.core_choices, max_width)

    @property
    def core_bytes(self) -> int:
        """Minimizer length in bytes."""
        return self.min_bytes - self.width + 1


@dataclass(frozen=True)
class BoilerplateLimits:
    """Size limits for boilerplate. A repeat qualifies if within both ``max_bytes`` and ``max_words``."""

    max_bytes: int = 0
    max_words: int = 0

    def __contains__(self, repeat: np.ndarray) -> bool:
        return (
            len(repeat) <= self.max_bytes
            and len(repeat.tobytes().split()) <= self.max_words
        )


def find_repeated_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes``, removed ``spans`` and ``kept`` bytes for each row of ``docs``.

    Spans are maximal half-open ranges of removed bytes. All occurrences are removed, including
    overlapping ones and those within a single document. Matches never cross document boundaries
    and are computed on the original input only.

    A null or empty text has zero bytes, and a long text is searched in full. Every row is processed,
    even with a null id, so duplicate rows count as repeats of each other. Other columns are ignored.
    """
    cleaned_df = _with_spans_removed(
        docs.select(id_col, text_col), passages, id_col, text_col, _remove_spans
    )
    return cleaned_df.select(
        col("row")[id_col].alias(id_col), "n_bytes", "spans", "kept"
    )


def remove_repeated_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    spared: BoilerplateLimits = BoilerplateLimits(),
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages``, except those within the ``spared`` limits.

    Spans are expanded to UTF-8 character boundaries, and rows whose text is removed entirely are
    dropped. Null and empty texts, and all other columns, pass through unchanged.
    """
    span_remover = partial(_remove_spans, whole_characters=True, spared=spared)
    cleaned_df = _with_spans_removed(docs, passages, id_col, text_col, span_remover)
    cleaned_text = when(col("row")[text_col].isNotNull(), col("kept").cast("string"))
    columns = [
        (cleaned_text if name == text_col else col("row")[name])
        for name in docs.columns
    ]
    # Drop rows with a generator (inline), since a filter would evaluate the removal UDF twice.
    should_keep = (F.length("kept") > 0) | (col("n_bytes") == 0)
    return cleaned_df.select(inline(when(should_keep, array(struct(*columns))))).toDF(
        *docs.columns
    )


def _with_spans_removed(
    docs: DataFrame,
    passages: PassageConfig,
    id_col: str,
    text_col: str,
    span_remover: _SpanRemover,
) -> DataFrame:
    def to_bytes(text: Column) -> Column:
        return coalesce(text.cast("string"), lit("")).cast("binary")

    # Include the text hash in the join key to distinguish rows with duplicate or null ids.
    join_key = struct(col(id_col).alias("id"), xxhash64(text_col).alias("hash")).alias(
        "key"
    )
    texts = docs.select(join_key, to_bytes(col(text_col)).alias("text"))
    spans_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_repeated_spans(texts, passages)
    )
    joined_df = lookup_join(
        docs.select(join_key, struct("*").alias("row")), spans_df, ["key"]
    )

    def apply_remover(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return span_remover(texts, spans)

    text = to_bytes(col("row")[text_col])
    removal = arrow_udf(apply_remover, _REMOVAL_SCHEMA)(
        when(col("found").isNotNull(), text), "found"
    )
    return joined_df.withColumn("cut", removal).select(
        "row",
        F.length(text).cast("bigint").alias("n_bytes"),
        "cut.spans",
        coalesce("cut.kept", text).alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the repeated byte spans (``found``) for each ``key`` that has any, at most a few per segment.

    The texts are segmented twice, and the first pass only counts minimizers. With short windows,
    materializing all segments would take more space than the corpus itself.
    """
    minimizers = texts.select("text").mapInArrow(
        partial(_emit_minimizers, passages), "core bigint"
    )
    repeated_minimizers = store(
        minimizers.groupBy("core").count().filter("count > 1").select("core")
    )
    segments = texts.mapInArrow(
        partial(_split_into_segments, passages),
        f"key {dict(texts.dtypes)['key']}, core bigint, content bigint, "
        "start int, core_at int, n_windows int, times int",
    )
    segments = store(lookup_join(segments, repeated_minimizers, ["core"], "left_semi"))

    runs = _find_repeated_runs(
        store(_attach_segment_bytes(segments, texts, passages)), passages
    )
    last_window = col("start") + (col("times") - 1) * col("n_windows") + col("last")
    span = struct(
        (col("start") + col("first")).alias("start"),
        (last_window + passages.min_bytes).alias("end"),
    )
    matches = lookup_join(segments, runs, _SEGMENT_KEY_COLUMNS, "inner")
    return matches.groupBy("key").agg(collect_set(span).alias("found"))


def _select_minimizers(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text chunks with each segment's start, window count, minimizer position and minimizer hash."""
    rolling_hash = _RollingHash(passages.core_bytes)
    for chunk in iter_text_chunks(batches, MEGABYTE // 8):
        data, offsets = to_byte_buffer(chunk["text"])
        window_ends = np.maximum(offsets[:-1], offsets[1:] - passages.min_bytes + 1)
        window_starts = np.flatnonzero(span_mask(offsets[:-1], window_ends, len(data)))
        if not len(window_starts):
            continue
        hashes = rolling_hash(data)
        minimizer_positions = _sliding_window_argmin(hashes, passages.width)[
            window_starts
        ]
        run_starts = np.flatnonzero(run_start_mask(minimizer_positions))
        starts = window_starts[run_starts]
        minimizer_positions = minimizer_positions[run_starts]
        n_windows = np.diff(run_starts, append=len(window_starts))
        yield chunk, starts, n_windows, minimizer_positions, hashes[
            minimizer_positions
        ].view(np.int64)


def _emit_minimizers(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimizer hash of every segment."""
    for *_, hashes in _select_minimizers(passages, batches):
        yield pa.record_batch({"core": hashes})


def _split_into_segments(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into segments, run-length encoding identical ones in ``times``."""
    for chunk, starts, n_windows, minimizer_positions, hashes in _select_minimizers(
        passages, batches
    ):
        data, offsets = to_byte_buffer(chunk["text"])
        raw_bytes = data.tobytes()
        ends = starts + n_windows + passages.min_bytes - 1
        segment_bytes = map(
            raw_bytes.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        content_hashes = np.fromiter(
            map(xxh3_64_intdigest, segment_bytes), np.uint64, len(starts)
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        run_starts = np.flatnonzero(run_start_mask(text_indices, content_hashes))
        int_columns = {
            "start": (starts - offsets[text_indices])[run_starts],
            "core_at": (minimizer_positions - starts)[run_starts],
            "n_windows": n_windows[run_starts],
            "times": np.diff(run_starts, append=len(starts)),
        }
        yield pa.record_batch(
            {
                "key": chunk["key"].take(text_indices[run_starts]),
                "core": hashes[run_starts],
                "content": content_hashes[run_starts].view(np.int64),
                **{
                    name: values.astype(np.int32)
                    for name, values in int_columns.items()
                },
            }
        )


class _RollingHash:
    """Polynomial hash modulo 2 ** 64 of every fixed-length substring, computed from prefix sums."""

    def __init__(self, length: int):
        self.length = length
        self.powers = self.inverse_powers = np.empty(0, np.uint64)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self.powers):
            inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
            self.powers = np.cumprod(np.full(len(data), GOLDEN_GAMMA))
            self.inverse_powers = np.cumprod(np.full(len(data), inverse))
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.powers[: len(data)] * data, out=prefix_sums[1:])
        hashes = prefix_sums[self.length :] - prefix_sums[: -self.length]
        hashes *= self.inverse_powers[: len(hashes)]
        hashes *= GOLDEN_GAMMA
        return hashes


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, by upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return minima.astype(np.uint32)


def _attach_segment_bytes(
    segments: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Deduplicate segments and attach their ``copies`` and bytes, with the minimizer collapsed to one byte."""
    source = F.min(struct("key", "start", "core_at", "n_windows")).alias("source")
    distinct_segments = segments.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
        source, F.sum("times").alias("copies")
    )
    segment_struct = struct(
        *_SEGMENT_KEY_COLUMNS,
        "copies",
        "source.start",
        "source.core_at",
        "source.n_windows",
    )
    segments_by_key = distinct_segments.groupBy("source.key").agg(
        collect_list(segment_struct).alias("parts")
    )

    def extract_bytes(segment: Column) -> Column:
        minimizer_end = segment.start + segment.core_at + passages.core_bytes
        segment_bytes = concat(
            substring("text", segment.start + 1, segment.core_at + 1),
            substring(
                "text",
                minimizer_end + 1,
                segment.n_windows + passages.width - 2 - segment.core_at,
            ),
        )
        fields = [
            segment[name].alias(name)
            for name in (*_SEGMENT_KEY_COLUMNS, "copies", "core_at")
        ]
        return struct(*fields, segment_bytes.alias("spelling"))

    source_texts = lookup_join(texts, segments_by_key, ["key"], "inner")
    return source_texts.select(inline(transform("parts", extract_bytes)))


def _find_repeated_runs(segments: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the ``first`` and ``last`` window of each run of repeated windows in each segment."""
    # Duplicate input rows share a join key, so they emit the same segment more than once.
    segments = segments.distinct()
    symbol_counts = segments.groupBy("core").agg(
        F.sum(F.length("spelling")).alias("symbols")
    )
    skewed_keys = store(
        symbol_counts.filter(col("symbols") > passages.task_symbols).select("core")
    )
    runs = (
        lookup_join(segments, skewed_keys, ["core"], "left_anti")
        .repartition(get_shuffle_partitions(segments), "core")
        .sortWithinPartitions("core")
        .mapInArrow(
            partial(_find_runs_local, passages.width),
            "core bigint, content bigint, first bigint, last bigint",
        )
    )
    if skewed_keys.isEmpty():
        return runs
    return runs.union(
        _find_runs_distributed(
            lookup_join(segments, skewed_keys, ["core"], "left_semi"), passages
        )
    )


def _find_runs_local(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, group_offsets in rebatch_by_group(batches, ["core"]):
        symbol_offsets = to_byte_buffer(batch["spelling"])[1][group_offsets]
        for group_slice in bounded_slices(symbol_offsets, _SYMBOLS_PER_SORT):
            chunk = batch[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            data, offsets = to_byte_buffer(chunk["spelling"])
            # Alphabet: 1 to 256 for bytes, then one sentinel per segment, then one symbol per minimizer.
            symbols = data.astype(np.int32) + 1
            minimizer_ids = np.cumsum(run_start_mask(chunk["core"].to_numpy()))
            symbols[offsets[:-1] + chunk["core_at"].to_numpy()] = (
                256 + len(chunk) + minimizer_ids
            )
            symbols = np.insert(symbols, offsets[1:], 257 + np.arange(len(chunk)))
            offsets = offsets + np.arange(len(offsets))

            # A segment's copies would sort as equal adjacent suffixes, so all of its windows are repeats.
            has_duplicates = chunk["copies"].to_numpy() > 1
            is_repeated = find_repeated_windows_local(symbols, width)
            is_repeated |= span_mask(
                offsets[:-1][has_duplicates],
                offsets[1:][has_duplicates] - width,
                len(symbols),
            )
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            row_indices = np.searchsorted(offsets, run_starts, "right") - 1
            runs = {
                "first": run_starts - offsets[row_indices],
                "last": run_ends - 1 - offsets[row_indices],
            }
            yield pa.record_batch(
                {name: chunk[name].take(row_indices) for name in _SEGMENT_KEY_COLUMNS}
                | runs
            )


def _find_runs_distributed(segments: DataFrame, passages: PassageConfig) -> DataFrame:
    def symbol_at(position: Column) -> Column:
        byte = conv(F.hex(substring("spelling", position + 1, 1)), 16, 10).cast(
            "bigint"
        )
        minimizer_symbol = shiftrightunsigned("core", 2) + 256
        return when(position == col("core_at"), minimizer_symbol).otherwise(byte)

    symbols = transform(sequence(lit(0), F.length("spelling") - 1), symbol_at)
    strings = number_rows(segments, "string", _SEGMENT_KEY_COLUMNS)
    matches = find_repeated_windows(
        strings.select("string", symbols.alias("symbols")), passages.width
    )
    all_positions = explode(sequence(lit(0), F.length("spelling") - passages.width))
    repeated_windows = matches.union(
        strings.filter("copies > 1").select("string", all_positions)
    ).distinct()
    run_id = col("position") - row_number().over(
        Window.partitionBy("string").orderBy("position")
    )
    return (
        repeated_windows.withColumn("run", run_id)
        .groupBy("string", "run")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .join(strings, "string")
        .select(*_SEGMENT_KEY_COLUMNS, "first", "last")
    )


def _remove_spans(
    texts: pa.Array,
    found: pa.ListArray,
    whole_characters: bool = False,
    spared: BoilerplateLimits = BoilerplateLimits(),
) -> pa.Array:
    """Merge and remove each text's spans. Texts without spans are passed in and returned as null."""
    offsets = list_offsets(found)
    flat_spans = found.flatten()
    all_starts = flat_spans.field("start").to_numpy()
    all_ends = flat_spans.field("end").to_numpy()
    cleaned_texts: list[bytes | None] = [None] * len(texts)
    span_counts = np.zeros(len(texts), np.int64)
    spans = [(all_starts[:0], all_ends[:0])]
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        data, row_slice = np.frombuffer(texts[row].as_buffer(), np.uint8), slice(
            *offsets[row : row + 2]
        )
        starts, ends = merge_spans(all_starts[row_slice], all_ends[row_slice])
        should_remove = [
            data[start:end] not in spared for start, end in zip(starts, ends)
        ]
        starts, ends = starts[should_remove], ends[should_remove]
        if whole_characters:
            char_offsets = np.flatnonzero(
                np.concatenate([[True], data[1:] >> 6 != 0b10, [True]])
            )
            start_indices = np.searchsorted(char_offsets, starts, "right") - 1
            starts, ends = merge_spans(
                char_offsets[start_indices],
                char_offsets[np.searchsorted(char_offsets, ends)],
            )
        cleaned_texts[row], span_counts[row] = data[
            ~span_mask(starts, ends, len(data))
        ].tobytes(), len(starts)
        spans.append((starts, ends))
    starts, ends = map(np.concatenate, zip(*spans))
    return to_struct_array(
        spans=to_list_array(
            to_struct_array(start=starts, end=ends), lengths_to_offsets(span_counts)
        ),
        kept=pa.array(cleaned_texts, pa.binary()),
    )
