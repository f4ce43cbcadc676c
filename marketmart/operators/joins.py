"""Join operators that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from marketmart.operators.shaping import count_copies, expand_slices, split_into_slices

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one or a few rows per key.

    There is no broadcast hint, because lookup tables grow with the data. Spark broadcasts
    ``lookup_df`` while it is below the session's broadcast threshold. Above that, both sides are
    shuffled and adaptive query execution (AQE) splits skewed partitions across tasks.

    AQE only does this when neither shuffle is shared with another operator, and a join directly
    before or after an aggregation on the same key shares one. Adding the key's hash to the join
    condition gives the join its own partitioning without changing the result.
    """
    dtypes = dict(df.dtypes)
    equality_op = "<=>" if match_nulls else "="
    key_aliases = {key: f"_lookup_{key}" for key in on}
    left_keys = ", ".join(f"`{key}`" for key in on)
    right_keys = ", ".join(
        f"try_cast(`{key_aliases[key]}` AS {dtypes[key]})" for key in on
    )
    conditions = [f"xxhash64({left_keys}) = xxhash64({right_keys})"]
    conditions += [f"`{key}` {equality_op} `{key_aliases[key]}`" for key in on]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def semi_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return lookup_join(
        df, other.select(*on).distinct(), on, "left_semi", match_nulls=match_nulls
    )


def anti_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return lookup_join(
        df, other.select(*on).distinct(), on, "left_anti", match_nulls=match_nulls
    )


def split_by_bloom_filter(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``other`` and non-matches.

    Only the possible matches then need to be joined. The Bloom filter has a bounded size, so more
    keys raise the false positive rate, but there are no false negatives. Rows with the same key
    end up on the same side of the split, and key comparison is null-safe.
    """

    def get_word_index_and_mask(*key_cols: Column | str) -> tuple[Column, Column]:
        key_hash = xxhash64(*key_cols)
        one = lit(1).cast("bigint")
        positions = [
            pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (46, 52, 58)
        ]
        bit1, bit2, bit3 = (call_function("shiftleft", one, pos) for pos in positions)
        return pmod(key_hash, num_words), bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    dtypes = dict(df.dtypes)
    word_index, mask = get_word_index_and_mask(
        *[col(key).try_cast(dtypes[key]) for key in on]
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = get_word_index_and_mask(*on)
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").isNotNull() & (
        bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    # Leaves key values unchanged, but stops the optimizer from pushing a later semi or anti join
    # below the Bloom filter.
    guarded_keys = {key: when(col("_bits") != 0, col(key)) for key in on}
    candidates = probed.filter(might_match).withColumns(guarded_keys)
    unmatched = probed.filter(~might_match)
    return candidates.drop(*bloom_filter.columns), unmatched.drop(*bloom_filter.columns)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_slice: int = 1000
) -> DataFrame:
    """Run a many-to-many inner join, using salting to distribute the output evenly across tasks.

    AQE detects skew from a join's input size, so it misses keys with a large fan-out. Here each
    side of a key is salted into slices of about ``rows_per_slice`` rows, and every pair of left
    and right slices gets its own join key. Non-skewed keys have one slice per side, so their rows
    are not replicated. Duplicate rows are counted and distributed round-robin so that they spread
    too, and salts are deterministic across task retries.
    """
    num_slices = ceil(count("*") / rows_per_slice)
    slice_counts = (
        left.groupBy(*on)
        .agg(num_slices.alias("_left_slices"))
        .join(right.groupBy(*on).agg(num_slices.alias("_right_slices")), list(on))
    )
    salted_keys = [*on, "_left", "_right"]
    # Use an explicit count, or AQE would coalesce small, high fan-out inputs into a few tasks.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        sliced = split_into_slices(count_copies(df), rows_per_slice)
        salted = sliced.withColumn(salt_col, F.hash(*df.columns) + col("_slice"))
        return expand_slices(
            lookup_join(salted, slice_counts, on, "inner")
            .withColumn(salt_col, pmod(salt_col, f"{salt_col}_slices"))
            .withColumn(
                other_salt_col,
                explode(sequence(lit(0), col(f"{other_salt_col}_slices") - 1)),
            )
            .drop("_left_slices", "_right_slices")
            .repartition(num_partitions, *salted_keys)
        )

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salted_keys
    )
    return joined.drop("_left", "_right")
