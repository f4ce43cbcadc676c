"""Harmonic packing of tokenized documents into training sequences.

See Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985). A piece longer than 1/(k+1) and at
most 1/k of the capacity belongs to size class k, whose sequences are closed at k pieces.
Each partition is packed independently, so no shuffle is needed.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    inline,
    lit,
    rpad,
    spark_partition_id,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmart.llm.arrays import MEGABYTE, iter_text_chunks
from marketmart.llm.encoding import TOKEN_ID_DTYPE, TextEncoder
from marketmart.llm.frames import text_or_empty

_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Settings for the size classes and for splitting documents to fit them.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        classes: Number of size classes. The last class also takes all smaller pieces, packing as
            many as fit.
        max_slack: Maximum unused fraction of a slot. A piece that would exceed it is split to fill
            the next smaller slot exactly. At 1, only documents longer than the capacity are split.
    """

    capacity: int = 4096
    classes: int = 24
    max_slack: float = 0.05

    def size_class(self, length: int) -> int:
        """Return how many pieces of this length fit in a sequence, capped at ``classes``."""
        return min(self.capacity // length, self.classes)

    def cut(self, n_tokens: int) -> Iterator[int]:
        """Yield the lengths of the consecutive pieces a document is split into."""
        while n_tokens:
            length = min(n_tokens, self.capacity)
            n_slots = self.size_class(length)
            if n_slots < self.classes and length < (1 - self.max_slack) * (
                self.capacity // n_slots
            ):
                length = self.capacity // (n_slots + 1)
            yield length
            n_tokens -= length


class _Piece(NamedTuple):
    doc_id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
    *,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack every token into exactly one sequence.

    Returns one row per sequence with a unique ``sequence_id``, its ``size_class``, ``n_tokens``,
    the unpadded ``token_ids`` as little-endian unsigned 32-bit integers, and its ``pieces``.
    Size class 0 marks the few sequences built by merging a partition's partially filled ones.
    Each partition is sorted by id, so a task retry produces the same sequences.

    ``by_word`` encodes each distinct word once, which is several times faster. Use it only with
    tokenizers that lowercase, drop whitespace and split letters from punctuation.

    A null or empty text encodes to just ``eos_id``, and a long text spans multiple sequences.
    Every row is packed, including duplicates and rows with null ids. Other columns are ignored.
    Empty input produces no sequences.
    """
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = StructType.fromDDL(
        "sequence_id bigint, size_class int, n_tokens bigint, token_ids binary, "
        f"pieces array<struct<doc_id: {dict(texts_df.dtypes)['id']}, start: bigint, length: bigint, "
        "doc_tokens: bigint, offset: bigint>>"
    )
    arrow_schema = to_arrow_schema(schema)
    # Broadcast the tokenizer file. Each worker caches its encoder in this dict to reuse it across tasks.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_bytes()}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, 8 * MEGABYTE)
        if (first_chunk := next(chunks, None)) is None:
            return
        sequence_ids = itertools.count(first_chunk["task"][0].as_py() << 32)
        if "encoder" not in (cache := tokenizer_bc.value):
            cache["encoder"] = TextEncoder(cache["file"], by_word)
        pieces = _split_into_pieces(
            itertools.chain([first_chunk], chunks), cache["encoder"], eos_id, config
        )
        sequences = (
            _build_sequence_row(next(sequence_ids), *packed)
            for packed in _pack_pieces(pieces, config)
        )
        while batch_rows := list(itertools.islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_df = texts_df.sortWithinPartitions("id", "text").withColumn(
        "task", spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its own slice of ``token_ids``."""
    pieces = sequences.select(
        "sequence_id", "size_class", "token_ids", inline("pieces")
    )
    byte_offset, n_bytes = (
        col(name) * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
    )
    return pieces.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, n_bytes)
    )


def pad_sequences(
    sequences: DataFrame,
    pad_id: int,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
) -> DataFrame:
    """Right-pad ``token_ids`` to the capacity, unless the sequence length is a power of two."""
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        config.capacity
    )
    pad_bytes = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    n_bytes = (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int")
    return sequences.withColumn("token_ids", rpad("token_ids", n_bytes, pad_bytes))


def _split_into_pieces(
    chunks: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    config: HarmonicPackingConfig,
) -> Iterator[_Piece]:
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()
    for chunk in chunks:
        for doc_id, encoded in zip(chunk["id"].to_pylist(), encoder(chunk["text"])):
            token_ids = np.frombuffer(encoded + eos_bytes, TOKEN_ID_DTYPE)
            start = 0
            for length in config.cut(len(token_ids)):
                yield _Piece(
                    doc_id,
                    start,
                    length,
                    len(token_ids),
                    token_ids[start : start + length].tobytes(),
                )
                start += length


def _pack_pieces(
    pieces: Iterable[_Piece], config: HarmonicPackingConfig
) -> Iterator[tuple[int, list[_Piece]]]:
    """Yield the size class and pieces of each sequence, keeping one open bin per class."""
    open_bins: dict[int, list[_Piece]] = defaultdict(list)
    last_class_tokens = 0
    for piece in pieces:
        size_class = config.size_class(piece.length)
        if size_class == config.classes:
            if last_class_tokens + piece.length > config.capacity:
                yield size_class, open_bins.pop(size_class)
                last_class_tokens = 0
            last_class_tokens += piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class < config.classes:
            yield size_class, open_bins.pop(size_class)

    remaining = sorted(
        itertools.chain(*open_bins.values()), key=lambda piece: -piece.length
    )
    while remaining:
        packed = []
        deferred = []
        free_tokens = config.capacity
        for piece in remaining:
            fits = piece.length <= free_tokens
            (packed if fits else deferred).append(piece)
            free_tokens -= piece.length * fits
        yield 0, packed
        remaining = deferred


def _build_sequence_row(
    sequence_id: int, size_class: int, pieces: list[_Piece]
) -> dict:
    offsets = list(itertools.accumulate((piece.length for piece in pieces), initial=0))
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": offsets[-1],
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
    }
