"""Small synthetic corpora and brute-force reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, make_df, sample_data_dir

SAMPLE_SCALE = "sf0.001"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id row key score kept spans bucket group_id place count _of found cut task".split()
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def random_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    word_lengths = (rng.randint(2, 8) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices("ghjklmnopqrstuvwxyz", k=length)) for length in word_lengths
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Ünïcödé ſ K 梦 🙂 no break line \x1c é ▁ <|endoftext|> It's \x00 ΟΔΟΣ"),
    (6, random_text(6, 150)),
    (6, random_text(6, 150)),
    (7, random_text(7, 120)),
    (7, random_text(70, 120)),
    (None, random_text(8, 100)),
    (None, None),
    (-9, random_text(9, 30_000)),
    (2**62, "spam " * 3000),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names and must not affect an operator."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def make_documents(
    spark: SparkSession, rows: Sequence[tuple] | Sequence[str]
) -> DataFrame:
    """Build documents with clashing columns from (id, text) pairs or auto-numbered texts."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", pairs).coalesce(2)
    )


def read_sample_rows(
    table: str, *columns: str, scale: str = SAMPLE_SCALE
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(
        f"{sample_data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_agrees_with_sql(
    result: DataFrame, query: str, table: str, data_dir: str
) -> None:
    """Assert that the result matches a DuckDB query, comparing only the query's columns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(query)
    assert_rows_equal(result.select(*expected.columns), expected.fetchall())


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_repeated_byte_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated windows, using brute force."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    all_spans = []
    for text_windows in windows:
        spans: list[tuple[int, int]] = []
        for start in (i for i, window in enumerate(text_windows) if counts[window] > 1):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + length,
                )
            )
        all_spans.append(spans)
    return all_spans
