"""Queries that run each operator on a full table of an input directory, with production parameters.

Large outputs such as token ids, cleaned texts and payloads are reported as digests. Where a result,
or its model-independent part, can be expressed in SQL, a DuckDB reference query follows for
cross-checking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from marketmart.llm.embedding_duplicates import cluster_duplicate_embeddings
from marketmart.llm.frames import read_table, resolve_tokenizer_path
from marketmart.llm.language_model import score_texts, train_language_model
from marketmart.llm.lattice import Vocabulary
from marketmart.llm.line_quality import fit_line_crf, score_lines
from marketmart.llm.near_duplicates import find_near_duplicate_groups
from marketmart.llm.packing import pack_sequences, explode_pieces
from marketmart.llm.repeated_passages import find_repeated_passages
from marketmart.llm.repetition import measure_repetition
from marketmart.llm.secret_scan import BASE_RULES, find_secrets
from marketmart.llm.segmentation import sample_segmentations
from marketmart.llm.warc import read_captures, write_archives
from marketmart.sources.scratch import new_scratch_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
QUALITY_THRESHOLD = 0.3


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, using a deterministic hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the location of each piece."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY_FILE, tokenizer_dir)
    return explode_pieces(
        pack_sequences(docs, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def sampled_segmentations(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with three distinct sampled segmentations, then decode each one."""
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(PIECE_VOCABULARY_FILE, tokenizer_dir)
    )
    return sample_segmentations(read_table(spark, sf_dir, "documents"), vocabulary)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a line-level CRF, holding out one of five folds from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(0, 5)
    crf = fit_line_crf(docs, read_table(spark, sf_dir, "labels").filter(~is_held_out))
    return score_lines(docs, crf).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("lines").alias("n_lines"),
        size(F.filter("lines", lambda line: line["good"] < 0.5)).alias("n_bad_lines"),
    )


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all 400-byte passages that occur more than once and report removal stats per document."""
    return find_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.95 and its connected component."""
    return cluster_duplicate_embeddings(read_table(spark, sf_dir, "embeddings"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model, holding out one of seven folds from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, 7)
    scores = score_texts(docs, train_language_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the base-rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               body,
               '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)',
               2
           ),
           lambda found: length(found) >= 8
       )) AS n_assign,
       len(list_filter(
           regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 16
       )) AS n_access,
       len(list_filter(
           regexp_extract_all(body, '[0-9a-f]+'), lambda found: length(found) >= 32
       )) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filter rules."""
    return measure_repetition(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_repeats",
        "longest_repeat",
        "covered_fraction",
    )


BASE_RULE_MEASURES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, coalesce(text, '') AS body, md5(body) AS digest,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
), placed AS (
    SELECT digest, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT digest, words FROM bodies)
), windows AS (
    SELECT digest, place, list(word) OVER (
        PARTITION BY digest ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM placed QUALIFY len(five) = 5
), repeated AS (
    SELECT digest, place FROM windows QUALIFY count(*) OVER (PARTITION BY digest, five) > 1
), covered AS (
    SELECT digest, count(DISTINCT word_no) AS n
    FROM (SELECT digest, unnest(range(place, place + 5)) AS word_no FROM repeated)
    GROUP BY digest
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM bodies LEFT JOIN covered USING (digest)
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch storage, then read them back via the index."""
    pages = read_table(spark, sf_dir, "pages")
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(pages, archive_dir)
    return read_captures(pages, archive_dir, id_col="page_id").select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CASE WHEN strlen(payload) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM payloads
"""
