"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the ``documents`` schema. Each output is checkpointed to shared storage and
read back, so losing an executor requires recomputing at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from marketmart.llm.frames import (
    limit_arrow_batch_size,
    read_table,
    store,
    resolve_tokenizer_path,
)
from marketmart.llm.near_duplicates import drop_near_duplicates
from marketmart.llm.packing import pack_sequences, explode_pieces
from marketmart.llm.queries import END_OF_DOCUMENT_ID, WORD_VOCABULARY_FILE
from marketmart.llm.repeated_passages import (
    PassageConfig,
    BoilerplateLimits,
    remove_repeated_passages,
)
from marketmart.llm.repetition import drop_repetitive
from marketmart.llm.secret_scan import redact_secrets

# Repeated text that exceeds either limit is treated as a duplicate passage, not boilerplate.
BOILERPLATE_LIMITS = BoilerplateLimits(max_bytes=399, max_words=50)
# The window size is the shortest possible duplicate passage: 51 one-byte words plus 50 spaces.
PASSAGE_CONFIG = PassageConfig(min_bytes=2 * BOILERPLATE_LIMITS.max_words + 1)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are highly repetitive, null, empty or shorter than ten words."""
    return drop_repetitive(limit_arrow_batch_size(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, and all null-ID rows."""
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 400+ bytes or over 50 words, dropping documents left empty.

    Documents whose text is already null or empty pass through unchanged.
    """
    cleaned = remove_repeated_passages(
        limit_arrow_batch_size(docs), PASSAGE_CONFIG, spared=BOILERPLATE_LIMITS
    )
    return _update_char_count(cleaned)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No rows are dropped."""
    return _update_char_count(redact_secrets(limit_arrow_batch_size(docs)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences; return one row per chunk with its token IDs."""
    docs = limit_arrow_batch_size(docs)
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY_FILE)
    return explode_pieces(
        pack_sequences(docs, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the input directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(text_length, "n_chars"))
