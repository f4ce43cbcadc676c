"""Find and redact credentials using a trigram inverted index.

The index is partitioned by document into segments of a few megabytes, so every posting list fits in
a task and no shuffle is needed. Each rule's regex is compiled to a Boolean query over the postings
and runs only on that query's candidate texts. A rule with no required trigram runs on all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from marketmart.llm.arrays import MEGABYTE, to_list_array, iter_text_chunks
from marketmart.llm.frames import apply_text_udf, text_or_empty
from marketmart.llm.trigrams import TRIGRAM_COUNT, TrigramIndex, build_trigram_query

_SEGMENT_BYTES = 2 * MEGABYTE
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost non-overlapping ASCII-mode regex matches.

    A match is dropped if its group ``value_group`` is shorter than ``min_length``, or has fewer
    than ``min_entropy`` bits of entropy per character.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    def accepts(self, match: re.Match[str]) -> bool:
        """Return whether the matched value meets the length and entropy thresholds."""
        value = match[self.value_group] or ""
        probabilities = (count / len(value) for count in Counter(value).values())
        entropy = -sum(p * math.log2(p) for p in probabilities)
        return len(value) >= self.min_length and entropy >= self.min_entropy


# Values assigned to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules, plus well-known token formats and long high-entropy strings.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("forge_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{30,}|glpat-[\w-]{20,})"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)\bbearer +([\w.~+/=-]{20,})", value_group=1, min_entropy=3.5
    ),
    SecretRule("url_password", r"(?<![a-z])[a-z]{2,12}://[^\s:/@]++:[^\s/@]++@"),
    SecretRule("random", r"[A-Za-z0-9+/]{40,}={0,2}", min_entropy=4.5),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and the ``spans`` of detected secrets for each row of ``docs``.

    A span has a ``kind`` and covers the whole match as ``[start, end)``, in code points. Spans are
    sorted by start, then by rule order; spans of different kinds may overlap. Each segment is
    indexed on the fly, for only the trigrams that the rules reference.

    Null or empty text has no spans, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    spans = apply_text_udf(
        _SecretScanner(rules).spans, _SPANS_SCHEMA, text_col, _SEGMENT_BYTES
    )
    return docs.select(id_col, spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``placeholder``, merging overlaps.

    All rows are preserved. Other columns, texts without secrets and null texts are unchanged.
    """
    scanner = _SecretScanner(rules)
    redacted = apply_text_udf(
        lambda texts: scanner.redact(texts, placeholder),
        "string",
        text_col,
        _SEGMENT_BYTES,
    )
    return docs.withColumn(text_col, when(col(text_col).isNotNull(), redacted))


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build a full index to persist as Parquet and query with ``search_index`` when rules change.

    Each row is one segment: the ids and texts of its documents, and the postings of all its trigrams.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _SEGMENT_BYTES):
            index = TrigramIndex.of(chunk["text"])
            columns = {
                "ids": chunk["id"],
                "texts": chunk["text"],
                "trigrams": index.trigrams,
                "offsets": index.offsets,
                "postings": index.postings,
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, [0, len(values)])
                    for name, values in columns.items()
                }
            )

    input_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return input_df.mapInArrow(
        build_segments,
        f"ids array<{dict(input_df.dtypes)['id']}>, texts array<string>, "
        "trigrams array<int>, offsets array<bigint>, postings array<int>",
    )


def search_index(
    index: DataFrame, rules: Sequence[SecretRule] = RULES, id_col: str = "doc_id"
) -> DataFrame:
    """Search a stored index for secrets, returning the same output as ``find_secrets``."""
    scanner = _SecretScanner(rules)

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, *arrays in zip(*batch.columns):
                segment = TrigramIndex(
                    len(ids), *(array.values.to_numpy() for array in arrays)
                )
                spans = pa.array(
                    scanner.verify(texts.values, segment), _SPANS_ARROW_TYPE
                )
                yield pa.record_batch({id_col: ids.values, "spans": spans})

    id_type = index.schema["ids"].dataType.elementType.simpleString()
    segments_df = index.select("ids", "texts", "trigrams", "offsets", "postings")
    return segments_df.mapInArrow(
        search_segments, f"`{id_col}` {id_type}, spans {_SPANS_SCHEMA}"
    )


class _SecretScanner:
    """Scans texts using each rule's compiled regex, prefiltered by its trigram query."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = tuple(rules)
        self.regexes = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.queries = [build_trigram_query(regex) for regex in self.regexes]

    @cached_property
    def wanted(self) -> np.ndarray:
        trigram_mask = np.zeros(TRIGRAM_COUNT, bool)
        for query in self.queries:
            trigram_mask[list(query.trigrams())] = True
        return trigram_mask

    def verify(self, texts: pa.Array, index: TrigramIndex) -> list[list[Span]]:
        strings = texts.to_pylist()
        spans_by_text: list[list[Span]] = [[] for _ in strings]
        for rule, regex, query in zip(self.rules, self.regexes, self.queries):
            for text_index in index.candidates(query).tolist():
                for match in filter(rule.accepts, regex.finditer(strings[text_index])):
                    spans_by_text[text_index].append((rule.kind, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.verify(texts, TrigramIndex.of(texts, self.wanted)), _SPANS_ARROW_TYPE
        )

    def redact(self, texts: pa.Array, placeholder: str) -> pa.Array:
        spans_by_text = self.verify(texts, TrigramIndex.of(texts, self.wanted))
        parts_by_text = map(_split_around_spans, texts.to_pylist(), spans_by_text)
        return pa.array(
            [placeholder.join(parts) for parts in parts_by_text], pa.string()
        )


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after the spans, which must be sorted but may overlap."""
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
