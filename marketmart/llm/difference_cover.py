"""Suffix array construction with DC3 (difference cover modulo 3), and repeated window detection.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006):

1. Sort and dense-rank the triples starting at the sampled positions (those not divisible by 3).
2. If there are ties, recurse on the string of triple ranks to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two suffixes both reach sampled positions at a common offset
   of at most two, so each comparison needs at most two symbols and one rank.

Identical windows are then prefixes of adjacent suffixes. There are two equivalent implementations:
Spark sorts and joins for inputs of any total size, and NumPy for data that fits in a single task.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    inline,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from marketmart.llm.arrays import run_start_mask
from marketmart.llm.frames import store
from marketmart.operators.joins import lookup_join
from marketmart.operators.numbering import number_rows

_POSITION_COLUMNS = ["string", "position"]
_TRIPLE_COLUMNS = ["symbol_0", "symbol_1", "symbol_2"]

# Maps a pair of residues modulo 3 to the offset at which both positions are sampled.
_SAMPLE_OFFSETS = {(0, 0): 1, (0, 1): 1, (0, 2): 2, (1, 1): 0, (1, 2): 0, (2, 2): 0}


def find_repeated_windows(strings_df: DataFrame, width: int) -> DataFrame:
    """Return the ``string`` and ``position`` of every repeated window of ``width`` symbols.

    ``strings_df`` must have a unique positive id ``string`` and an array of non-negative ``symbols``.
    """
    with_sentinel = array_append("symbols", -col("string"))
    ranks_df = rank_suffixes(
        strings_df.select(
            "string", posexplode(with_sentinel).alias("position", "symbol")
        )
    )
    prefix = F.slice("symbols", col("position").cast("int") + 1, width)
    suffixes_df = (
        store(ranks_df)
        .join(strings_df, "string")
        .select(
            "rank", prefix.alias("prefix"), struct(*_POSITION_COLUMNS).alias("place")
        )
        .filter(F.size("prefix") == width)
    )
    next_suffixes_df = suffixes_df.select(
        (col("rank") - 1).alias("rank"), "prefix", "place"
    )
    matches_df = suffixes_df.join(
        next_suffixes_df.withColumnRenamed("place", "next"), ["rank", "prefix"]
    )
    return matches_df.select(inline(array("place", "next"))).distinct()


def rank_suffixes(symbols_df: DataFrame) -> DataFrame:
    """Return the 1-based ``rank`` of the suffix at each ``string`` and ``position``.

    Each row holds one ``symbol``, and each string must end in a unique sentinel. Every sort is over
    distinct keys, which avoids partition skew however similar the strings are.
    """
    window = Window.partitionBy("string").orderBy("position")
    triple_cols = [
        lead("symbol", offset).over(window).alias(name)
        for offset, name in enumerate(_TRIPLE_COLUMNS)
    ]
    triples_df = store(symbols_df.select(*_POSITION_COLUMNS, *triple_cols))

    sample_df = triples_df.filter("position % 3 != 0")
    triple_ranks_df = number_rows(
        sample_df.select(*_TRIPLE_COLUMNS).distinct(), "rank", _TRIPLE_COLUMNS
    )
    ranked_df = lookup_join(
        sample_df, triple_ranks_df, _TRIPLE_COLUMNS, "inner", match_nulls=True
    ).select(*_POSITION_COLUMNS, "rank")
    if triple_ranks_df.count() < sample_df.count():
        reduced_df = ranked_df.selectExpr(
            "string * 3 + position % 3 AS string",
            "position DIV 3 AS position",
            "rank AS symbol",
        )
        ranked_df = rank_suffixes(reduced_df).selectExpr(
            "position * 3 + string % 3 AS position", "string DIV 3 AS string", "rank"
        )

    lead_ranks = {
        f"rank_{offset}": lead("rank", offset).over(window) for offset in range(3)
    }
    return _merge_suffix_ranks(
        triples_df.join(ranked_df, _POSITION_COLUMNS, "left").withColumns(lead_ranks)
    )


def _merge_suffix_ranks(suffixes_df: DataFrame) -> DataFrame:
    """Rank all suffixes, given the sampled ranks at offsets 0 to 2 from each.

    No single sort key orders all three residue classes, but one exists for any pair. Each suffix is
    therefore ranked three times: once with each of the other two classes, and once within its own.
    By inclusion-exclusion, its global rank is the sum of the first two ranks minus the third.
    """

    def build_sort_entries(own_residue: int) -> Column:
        def build_sort_entry(other_residue: int) -> Column:
            low, high = sorted((own_residue, other_residue))
            offset = _SAMPLE_OFFSETS[low, high]
            return struct(
                lit(3 * low + high).alias("pairing"),
                array(*_TRIPLE_COLUMNS[:offset], f"rank_{offset}").alias("key"),
                lit(-1 if own_residue == other_residue else 1).alias("sign"),
            )

        return array(*map(build_sort_entry, range(3)))

    residue = col("position") % 3
    sort_entries = when(residue == 0, build_sort_entries(0)).when(
        residue == 1, build_sort_entries(1)
    )
    entries_df = suffixes_df.select(
        *_POSITION_COLUMNS, inline(sort_entries.otherwise(build_sort_entries(2)))
    )
    numbered_df = number_rows(entries_df, "place", ["pairing", "key"])
    offsets_df = numbered_df.groupBy("pairing").agg(
        (F.min("place") - 1).alias("before")
    )
    rank = F.sum(col("sign") * (col("place") - col("before")))
    return (
        numbered_df.join(broadcast(offsets_df), "pairing")
        .groupBy(*_POSITION_COLUMNS)
        .agg(rank.alias("rank"))
    )


def find_repeated_windows_local(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions that start a repeated window of ``width`` positive symbols."""
    suffix_array = build_suffix_array(symbols)
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)])
    windows = sliding_window_view(padded, width)
    # Adjacent suffixes tend to share a prefix, so prefilter on the last symbol of each window.
    last_symbols = padded[suffix_array + width - 1]
    candidates = np.flatnonzero(
        (last_symbols[1:] == last_symbols[:-1]) & (last_symbols[1:] > 0)
    )
    is_repeated = np.zeros(len(symbols), bool)
    for batch in np.array_split(candidates, 1 + len(candidates) * width // 1_000_000):
        lower = suffix_array[batch]
        upper = suffix_array[batch + 1]
        is_match = (windows[lower] == windows[upper]).all(axis=1)
        is_repeated[lower[is_match]] = is_repeated[upper[is_match]] = True
    return is_repeated


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, for positive 32-bit ``symbols``."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(3, symbols.dtype)])
    # An all-zero sentinel triple past the end separates the residue-1 ranks from the residue-2 ranks.
    sample = np.concatenate(
        [np.arange(1, size + 1, 3), np.arange(2, size, 3)], dtype=np.int32
    )
    order, triple_ranks = _dense_rank_keys(
        _pack_sort_keys(padded[sample], padded[sample + 1], padded[sample + 2])
    )
    if triple_ranks.max(initial=0) < len(triple_ranks):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < size]
    ranks = np.zeros(size + 3, np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1)

    def build_sort_keys(positions: np.ndarray, offset: int) -> np.ndarray:
        return _pack_sort_keys(
            *(padded[positions + i] for i in range(offset)), ranks[positions + offset]
        )

    unsampled = np.arange(0, size, 3, dtype=np.int32)
    unsampled = unsampled[np.argsort(build_sort_keys(unsampled, _SAMPLE_OFFSETS[0, 0]))]
    merged_indices = np.arange(len(unsampled))
    residues = sample % 3
    for residue in (1, 2):
        keys = build_sort_keys(
            np.append(unsampled, sample[residues == residue]),
            _SAMPLE_OFFSETS[0, residue],
        )
        merged_indices += np.searchsorted(
            keys[len(unsampled) :], keys[: len(unsampled)]
        )
    suffix_array = np.full(size, -1, np.int32)
    suffix_array[merged_indices] = unsampled
    suffix_array[suffix_array < 0] = sample
    return suffix_array


def _dense_rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and each key's 1-based dense rank."""
    order = np.argsort(keys).astype(np.int32)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.int32)
    return order, ranks


def _pack_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Pack non-negative columns into one integer key per row, preserving lexicographic order."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
            keys = _dense_rank_keys(keys)[1].astype(np.int64)
        keys *= base
        keys += column
    return keys
