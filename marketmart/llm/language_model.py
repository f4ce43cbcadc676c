"""Score texts with a context-mixing model and an exact add-one smoothed unigram baseline.

Both models tokenize a text into its ASCII-lowercased words followed by one end token. The mixer
encodes the tokens as bytes, with a space between words and a line feed as the end token.

Each task trains its own online model on its partition of the training texts. Spark sums their counts
and maps and averages their weights. N-gram and word counts are exact and grow with the corpus, so
they stay distributed: only a bounded number of the most frequent n-grams and words is broadcast, and
the rest are looked up with joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from marketmart.llm.arrays import (
    MEGABYTE,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
    run_start_mask,
    span_mask,
    split_words,
    segment_sums,
    iter_text_chunks,
    iter_text_slices,
    rebatch_by_group,
)
from marketmart.llm.context_mixing import (
    CodeLengthTable,
    ContextCounts,
    ContextConfig,
    ContextMixer,
    merge_gram_counts,
)
from marketmart.llm.frames import (
    apply_text_udf,
    get_shuffle_partitions,
    store,
    text_or_empty,
)
from marketmart.operators.joins import lookup_join

_END_TOKEN = "\n"
_CHUNK_BYTES = 3 * MEGABYTE
_GRAM_CHUNK_BYTES = MEGABYTE // 8
_INITIAL_TRAIN_BATCH_BYTES = 256
_MAX_TRAIN_BATCH_BYTES = 16 * MEGABYTE
# A mixer that exceeds this many n-grams is flushed to Spark and replaced with a new one.
_GRAMS_PER_LEARNER = 2_000_000
# N-grams are partitioned by context key (the "stem" column): this many bytes before the last byte.
_CONTEXT_KEY_BYTES = 3
_CONTEXT_KEY_MASK = (1 << 8 * _CONTEXT_KEY_BYTES) - 1
_ROWS_PER_BATCH = 1 << 16
_MAX_BROADCAST_WORD_LENGTH = 64

_PARTIAL_SCORES_SCHEMA = """struct<n_tokens: bigint, n_known: bigint, log_counts: double,
    rare_words: array<string>, n_bytes: bigint, bits: double, rare_grams: array<bigint>>"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the mixer ``state`` and the ``count`` of each ``gram`` and ``token``."""

    contexts: ContextConfig
    state: np.ndarray
    gram_counts: DataFrame
    token_counts: DataFrame


def train_language_model(
    docs: DataFrame, contexts: ContextConfig = ContextConfig(), text_col: str = "text"
) -> LanguageModel:
    """Train a language model on the full text of every row.

    Null texts are treated as empty, and an empty input yields a uniform model. Counts do not depend
    on how the rows are partitioned; the mixing weights do, slightly.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count bigint")
    token_counts = store(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    return LanguageModel(contexts, *_train_mixer(texts, contexts), token_counts)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    max_broadcast_words: int = 500_000,
    max_broadcast_grams: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row of ``docs`` without updating the model, returning its id and these columns.

    - ``n_tokens``, ``n_known``: the text's token count, and how many of those were seen in training.
    - ``train_tokens``: N, the total number of training tokens, of which V are distinct.
    - ``base_score``: the sum of log10((c + 1) / (N + V + 1)) over its tokens' training counts c.
    - ``score``, ``bits_per_byte``: the mixer's log10 probability of the text, and its code length.

    A null, empty or blank text consists of just the end token, and long texts are not truncated.
    Rows are scored independently, so duplicate rows and null ids are preserved; other columns are
    ignored. The broadcast limits do not affect the results.
    """
    token_counts = model.token_counts
    contexts = model.contexts
    total_tokens, vocab_size, frequent_words = _summarize_token_counts(
        token_counts, max_broadcast_words
    )
    encode_grams = _build_gram_coder(model)
    frequent_grams = _collect_frequent_code_lengths(
        model.gram_counts, encode_grams, max_broadcast_grams
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"words": frequent_words, "grams": frequent_grams}
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        # Cache the lookup table on the broadcast value so each worker reuses it across tasks.
        if "lengths" not in (cache := broadcast.value):
            cache["lengths"] = CodeLengthTable(*cache["grams"])
        words, offsets = split_words(pc.ascii_lower(texts))
        mixer_scores = _compute_text_bits(
            cache["lengths"], _grams(contexts, words, offsets)
        )
        return to_struct_array(
            **_score_frequent_words(cache["words"], words, offsets), **mixer_scores
        )

    partial_scores = apply_text_udf(
        score_batch, _PARTIAL_SCORES_SCHEMA, text_col, _CHUNK_BYTES
    )
    scored = docs.select(col(id_col).alias("id"), partial_scores.alias("of"))
    scored = store(
        scored.select("id", "of.*", monotonically_increasing_id().alias("row"))
    )
    rare_words = scored.select("row", explode("rare_words").alias("token"))
    rare_word_scores = (
        lookup_join(rare_words, token_counts, ["token"], "inner")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    rare_grams = scored.select("row", explode("rare_grams").alias("gram"))
    rare_gram_bits = (
        lookup_join(
            rare_grams,
            store(encode_grams(rare_grams.select("gram").distinct())),
            ["gram"],
            "inner",
        )
        .groupBy("row")
        .agg(F.sum("bits").alias("rare_bits"))
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    bits = col("bits") + coalesce("rare_bits", lit(0.0))
    scored = scored.join(rare_word_scores, "row", "left").join(
        rare_gram_bits, "row", "left"
    )
    return scored.select(
        col("id").alias(id_col),
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts - col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
        (bits / col("n_bytes")).alias("bits_per_byte"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 4 * _CHUNK_BYTES):
        word_counts = pc.value_counts(split_words(pc.ascii_lower(chunk["text"]))[0])
        yield pa.record_batch(word_counts.flatten(), ["token", "count"])
        yield pa.record_batch({"token": [_END_TOKEN], "count": [len(chunk)]})


def _build_top_k_filter(counts: DataFrame, limit: int) -> tuple[int, int, Column]:
    """Return the sum of counts, the number of rows, and a filter for at most ``limit`` top rows."""
    log_bucket = floor(4 * log2("count"))
    histogram = sorted(
        counts.groupBy(log_bucket).agg(count("*"), F.sum("count")).collect()
    )
    n_distinct, min_bucket = 0, math.inf
    for bucket, size, _ in reversed(histogram):
        n_distinct += size
        if n_distinct <= limit:
            min_bucket = bucket
    return sum(row[2] for row in histogram), n_distinct, log_bucket >= min_bucket


def _summarize_token_counts(
    token_counts: DataFrame, max_words: int
) -> tuple[int, int, pa.Table]:
    """Return the total token count, the vocabulary size and a table of frequent token counts.

    The table holds the end token and at most ``max_words`` words.
    """
    total_tokens, vocab_size, is_frequent = _build_top_k_filter(token_counts, max_words)
    is_short = octet_length("token") <= _MAX_BROADCAST_WORD_LENGTH
    frequent_words = token_counts.filter(
        is_frequent & is_short | (col("token") == _END_TOKEN)
    ).toArrow()
    return total_tokens, vocab_size, frequent_words.combine_chunks()


def _score_frequent_words(
    frequent_words: pa.Table, words: pa.Array, offsets: np.ndarray
) -> dict:
    encoded = words.dictionary_encode()
    tokens = pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN], words.type)])
    indices = (
        pc.index_in(frequent_words["token"], tokens).fill_null(len(tokens)).to_numpy()
    )
    token_counts = np.zeros(len(tokens) + 1, np.int64)
    token_counts[indices] = frequent_words["count"].to_numpy()
    counts = token_counts[encoded.indices.to_numpy()]
    end_count = token_counts[len(tokens) - 1]
    log_counts = np.bincount(
        offsets_to_segment_ids(offsets), np.log10(counts + 1), len(offsets) - 1
    )
    return {
        "n_tokens": np.diff(offsets) + 1,
        "n_known": segment_sums(counts > 0, offsets) + (end_count > 0),
        "log_counts": log_counts + math.log10(end_count + 1),
        "rare_words": to_list_array(
            words.filter(counts == 0), lengths_to_offsets(counts == 0)[offsets]
        ),
    }


def _grams(
    contexts: ContextConfig, words: pa.Array, offsets: np.ndarray
) -> Iterator[tuple]:
    """For each chunk of texts, yield the n-gram ending at each byte and the per-text offsets."""
    # Left-pad each text with seven end tokens so that no context crosses into the previous text.
    texts = pc.binary_join(to_list_array(words.cast(pa.string()), offsets), " ")
    texts = pc.binary_join_element_wise(_END_TOKEN * 7, texts, _END_TOKEN, "")
    for text_slice in iter_text_slices(texts, _GRAM_CHUNK_BYTES):
        data, byte_offsets = to_byte_buffer(texts[text_slice])
        grams = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)
        grams &= np.uint64((1 << 8 * (contexts.orders[-1] + 1)) - 1)
        within_text = span_mask(byte_offsets[:-1], byte_offsets[1:] - 7, len(grams))
        yield grams[within_text], lengths_to_offsets(np.diff(byte_offsets) - 7)


def _compute_text_bits(
    code_lengths: CodeLengthTable, gram_chunks: Iterator[tuple]
) -> dict:
    n_bytes, bits, rare_grams, n_rare = [], [], [], []
    for grams, offsets in gram_chunks:
        gram_bits = code_lengths(grams).astype(np.float64)
        missing = np.flatnonzero(np.isnan(gram_bits))
        gram_bits[missing] = 0
        n_bytes.append(np.diff(offsets))
        bits.append(np.add.reduceat(gram_bits, offsets[:-1]))
        rare_grams.append(grams[missing].view(np.int64))
        n_rare.append(np.diff(np.searchsorted(missing, offsets)))
    n_bytes, bits, rare_grams, n_rare = map(
        np.concatenate, (n_bytes, bits, rare_grams, n_rare)
    )
    return {
        "n_bytes": n_bytes,
        "bits": bits,
        "rare_grams": to_list_array(rare_grams, lengths_to_offsets(n_rare)),
    }


def _build_gram_coder(model: LanguageModel) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes the code length in ``bits`` of each ``gram``, seen or unseen.

    For a context at least as long as the context key, all counts come from n-grams sharing that key,
    so each queried n-gram is shuffled to the same partition as those. The number of shorter contexts
    is bounded by the alphabet size, so their counts are broadcast.
    """
    contexts = model.contexts
    gram_counts = model.gram_counts
    suffix = col("gram").bitwiseAND(_CONTEXT_KEY_MASK).alias("gram")
    suffix_counts = (
        gram_counts.groupBy(suffix).agg(F.sum("count").alias("count")).toArrow()
    )
    broadcast = gram_counts.sparkSession.sparkContext.broadcast(
        (model.state, _to_gram_arrays(suffix_counts, "count"))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, suffix_arrays = broadcast.value
        low_orders = [
            ContextCounts(order, *suffix_arrays)
            for order in contexts.orders
            if order < _CONTEXT_KEY_BYTES
        ]
        for batch, _ in rebatch_by_group(batches, ["stem"]):
            grams, counts = _to_gram_arrays(batch, "count")
            if len(query_grams := grams[counts == 0]):
                high_orders = [
                    ContextCounts(n, grams, counts)
                    for n in contexts.orders[len(low_orders) :]
                ]
                bits = ContextMixer(contexts, state, low_orders + high_orders).bits(
                    query_grams
                )
                yield pa.record_batch(
                    {"gram": query_grams.view(np.int64), "bits": bits}
                )

    def encode_grams(query_df: DataFrame) -> DataFrame:
        # Mark queried n-grams with a sentinel count of 0, which no training n-gram has.
        return (
            gram_counts.unionByName(query_df.select("gram", lit(0).alias("count")))
            .withColumn("stem", shiftright("gram", 8).bitwiseAND(_CONTEXT_KEY_MASK))
            .repartition(get_shuffle_partitions(gram_counts), "stem")
            .sortWithinPartitions("stem")
            .mapInArrow(encode_partition, "gram bigint, bits float")
        )

    return encode_grams


def _collect_frequent_code_lengths(
    gram_counts: DataFrame,
    encode_grams: Callable[[DataFrame], DataFrame],
    max_grams: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``max_grams`` most frequent n-grams and their code lengths, sorted by n-gram."""
    *_, is_frequent = _build_top_k_filter(gram_counts, max_grams)
    grams, bits = _to_gram_arrays(
        encode_grams(gram_counts.filter(is_frequent)).toArrow(), "bits"
    )
    order = np.argsort(grams)
    return grams[order], bits[order]


def _to_gram_arrays(
    table: pa.Table | pa.RecordBatch, value_col: str
) -> tuple[np.ndarray, np.ndarray]:
    return table["gram"].to_numpy().view(np.uint64), table[value_col].to_numpy()


def _train_mixer(
    texts: DataFrame, contexts: ContextConfig
) -> tuple[np.ndarray, DataFrame]:
    """Train mixers per partition and return their merged state and the ``count`` of each ``gram``."""
    partial_results = texts.mapInArrow(
        partial(_train_partition, contexts),
        "of_state boolean, key bigint, amount double",
    )
    totals = store(
        partial_results.groupBy("of_state", "key").agg(F.sum("amount").alias("amount"))
    )
    state = contexts.blank_state()
    state_entries = totals.filter("of_state").toArrow()
    state[state_entries["key"].to_numpy()] = state_entries["amount"].to_numpy()
    return state, totals.filter("NOT of_state").selectExpr(
        "key gram", "bigint(amount) count"
    )


def _train_partition(
    contexts: ContextConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train online on one partition, with mini-batches that start small and grow with bytes read."""
    mixer = ContextMixer(contexts, contexts.blank_state())
    pending_counts = []
    bytes_read = 0
    next_update_at = _INITIAL_TRAIN_BATCH_BYTES
    for batch in batches:
        texts = batch["text"]
        while len(texts):
            text_slice = next(
                iter_text_slices(texts, min(next_update_at - bytes_read, _CHUNK_BYTES))
            )
            gram_chunks = _grams(
                contexts, *split_words(pc.ascii_lower(texts[text_slice]))
            )
            grams = np.concatenate([grams for grams, _ in gram_chunks])
            pending_counts.append(np.unique(grams, return_counts=True))
            texts = texts[text_slice.stop :]
            bytes_read = bytes_read + len(grams)
            if bytes_read >= next_update_at:
                mixer.learn(*merge_gram_counts(pending_counts))
                pending_counts = []
                next_update_at = bytes_read + min(
                    2 * bytes_read, _MAX_TRAIN_BATCH_BYTES
                )
            if len(mixer.counts[-1].grams) > _GRAMS_PER_LEARNER:
                yield from _serialize_mixer(mixer)
                mixer = ContextMixer(contexts, contexts.blank_state())
                bytes_read = 0
                next_update_at = _INITIAL_TRAIN_BATCH_BYTES
    if pending_counts:
        mixer.learn(*merge_gram_counts(pending_counts))
    yield from _serialize_mixer(mixer)


def _serialize_mixer(mixer: ContextMixer) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero state values by index, then the highest-order n-gram counts.

    Lower-order counts are omitted because they can be derived from the highest order.
    """
    state = mixer.state()
    highest_order = mixer.counts[-1]
    indices = np.flatnonzero(state)
    grams = highest_order.grams.view(np.int64)
    for is_state, keys, values in (
        (True, indices, state[indices]),
        (False, grams, highest_order.counts),
    ):
        columns = [np.full(len(keys), is_state), keys, values.astype(np.float64)]
        yield from pa.table(columns, ["of_state", "key", "amount"]).to_batches(
            _ROWS_PER_BATCH
        )
