"""Encode text as token ids with a ``tokenizers`` vocabulary, caching per word where possible."""

from __future__ import annotations

import itertools
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketmart.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    split_words,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_ENCODE_BATCH_SIZE = 200
_PROBE_TEXT = "Plain  words,\nLOUD ones!! it's 42 naïve"


class TextEncoder:
    """Encodes texts as token ids packed into bytes, without special tokens.

    ``by_word`` requires a tokenizer that lowercases, drops whitespace and splits letters from
    punctuation. It caches token ids for the first words seen, up to ``memory_bytes``, without
    eviction.
    """

    def __init__(
        self, vocabulary: bytes, by_word: bool, memory_bytes: int = 48 * MEGABYTE
    ):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        self.memory_bytes = memory_bytes
        self._known = self._known_ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT])
        if by_word and (
            not self.tokenizer.normalizer or self(probe) != self._whole([_PROBE_TEXT])
        ):
            raise ValueError(
                "this tokenizer gives other ids by word than for a whole text"
            )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._whole(texts.to_pylist())
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        data, word_offsets = to_byte_buffer(
            self._words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_binary_array(data, word_offsets[text_offsets]).to_pylist()

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, looking up alphabetic stems and trailing punctuation separately."""
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        prefixes = pc.if_else(
            pc.utf8_is_alpha(stems), pc.ascii_lower(stems), words
        ).cast(pa.binary())
        data, offsets = to_byte_buffer(words)
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(prefixes).to_numpy()
        dict_encoded = pa.concat_arrays(
            [prefixes, to_binary_array(data, split_offsets)[1::2]]
        ).dictionary_encode()
        ids = self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _remembered(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct word fragments, encoding only the cache misses."""
        cache_to_fragment = (
            pc.index_in(self._known, fragments).fill_null(len(fragments)).to_numpy()
        )
        cache_indices = np.full(len(fragments) + 1, -1)
        cache_indices[cache_to_fragment] = np.arange(len(cache_to_fragment))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(cache_to_fragment) + np.arange(len(misses))

        uncached = fragments.take(misses)
        texts = uncached.cast(pa.string()).to_numpy(False)
        encoded = map(
            self._parts, np.array_split(texts, 1 + len(texts) // _ENCODE_BATCH_SIZE)
        )
        ids = pa.concat_arrays([self._known_ids, *encoded])
        if ids.nbytes + self._known.nbytes + uncached.nbytes <= self.memory_bytes:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _parts(self, fragments: np.ndarray) -> pa.Array:
        """Encode word fragments, with a fast path for alphabetic ones.

        Normalization and pre-tokenization cost five times as much as the model. They are skipped
        for lowercase ASCII letters, which they leave unchanged, and batched into a single call for
        other alphabetic fragments.
        """
        tokenizer = self.tokenizer
        alphabetic = list(filter(str.isalpha, fragments))
        non_ascii = list(itertools.filterfalse(str.isascii, alphabetic))
        normalized = tokenizer.normalizer.normalize_str(" ".join(non_ascii))
        pre_tokens = [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        if len(pre_tokens) != len(non_ascii):
            return pa.array(self._whole(fragments), pa.binary())
        model_inputs = map(dict(zip(non_ascii, pre_tokens)).get, alphabetic, alphabetic)
        tokens = list(map(tokenizer.model.tokenize, model_inputs))
        ids = np.fromiter(
            map(attrgetter("id"), itertools.chain.from_iterable(tokens)), TOKEN_ID_DTYPE
        )
        encoded = to_binary_array(
            ids, lengths_to_offsets(list(map(len, tokens))) * TOKEN_ID_DTYPE.itemsize
        )
        if len(alphabetic) == len(fragments):
            return encoded
        fast_path_ids = dict(zip(alphabetic, encoded.to_pylist()))
        return pa.array(
            [
                fast_path_ids.get(fragment) or self._whole([fragment])[0]
                for fragment in fragments
            ],
            pa.binary(),
        )
