"""End-to-end tests for the five pipeline stages. The credential used here is fake."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

import corpus_pipeline
from marketmart.llm.frames import limit_arrow_batch_size, store
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents, random_text
from tests.support import assert_rows_equal, collect_rows

PASSAGE = random_text(100, 90)
SEEDED_DOCUMENTS = [
    (100, random_text(101, 200)),
    (101, f"{random_text(102, 30)} " * 4),
    (102, random_text(103, 200)),
    (103, random_text(103, 200)),
    (104, random_text(103, 195)),
    (105, f"{random_text(104, 100)}<{PASSAGE}>"),
    (106, f"[{PASSAGE}]{random_text(105, 100)}"),
    (107, f"{random_text(106, 50)} password = made-up-value"),
]


@pytest.fixture(scope="module")
def results(spark):
    docs = make_documents(spark, [*SEEDED_DOCUMENTS, *EDGE_CASE_DOCUMENTS]).withColumn(
        "n_chars", F.length("text")
    )
    by_stage = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = by_stage[name] = store(stage(spark, docs, "unused"))
    return by_stage


def collect_seeded_texts(df) -> dict[int, str]:
    return dict(collect_rows(df.filter("doc_id BETWEEN 100 AND 107"), "doc_id", "text"))


def test_each_stage_changes_only_its_target_documents(results):
    expected = dict(SEEDED_DOCUMENTS)
    del expected[101]
    assert collect_seeded_texts(results["quality_rules"]) == expected
    del expected[103], expected[104]
    assert collect_seeded_texts(results["near_duplicates"]) == expected
    expected |= {105: f"{random_text(104, 100)}<>", 106: f"[]{random_text(105, 100)}"}
    assert collect_seeded_texts(results["repeated_passages"]) == expected
    expected[107] = f"{random_text(106, 50)} [SECRET]"
    assert collect_seeded_texts(results["secret_scan"]) == expected


def test_removes_only_repeats_of_at_least_51_words_or_400_bytes(spark):
    def make_short_words(seed: int, count: int, max_letters: int) -> str:
        return " ".join(word[:max_letters] for word in random_text(seed, count).split())

    removed = [
        make_short_words(1, 51, 2),
        random_text(2, 51),
        random_text(3, 99).replace(" ", "-")[:400],
    ]
    retained = [
        make_short_words(4, 50, 3),
        random_text(5, 50),
        random_text(6, 99).replace(" ", "-")[:399],
    ]
    # Surround each occurrence with different characters so no match extends beyond the passage.
    templates = ["A{}B", "C{}D"]
    texts = [
        template.format(passage)
        for passage in removed + retained
        for template in templates
    ]
    cleaned = corpus_pipeline.repeated_passages(
        spark, make_documents(spark, texts), "unused"
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text"), list(enumerate(["AB", "CD"] * 3 + texts[6:]))
    )


def test_removes_51_word_repeats_regardless_of_word_length(spark):
    def make_passage(seed: int, *word_lengths: int) -> str:
        return " ".join(
            word[:length]
            for word, length in zip(
                random_text(seed, len(word_lengths)).split(), word_lengths
            )
        )

    removed = [make_passage(1, *[1] * 51), make_passage(2, 1, 1, 1, *[2] * 48)]
    retained = [make_passage(3, 2, 2, *[1] * 48), make_passage(4, *[2] * 50)]
    assert list(map(len, removed + retained)) == [101, 149, 101, 149]
    texts = [
        template.format(passage)
        for passage in removed + retained
        for template in ("A{}B", "C{}D")
    ]
    cleaned = corpus_pipeline.repeated_passages(
        spark, make_documents(spark, texts), "unused"
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text"), list(enumerate(["AB", "CD"] * 2 + texts[4:]))
    )


def test_stages_preserve_columns_and_update_n_chars(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == results["input"].dtypes
        assert (
            results[name].filter("n_chars != length(text) OR kept != 'extra'").isEmpty()
        )


def test_packs_all_tokens_of_remaining_documents(results):
    packed = (
        results["packing"]
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum(F.length("token_ids")))
    )
    expected_ids = [-9, 5, 6, 7, None, 100, 102, 105, 106, 107]
    assert_rows_equal(packed.select("doc_id"), [(doc_id,) for doc_id in expected_ids])
    assert all(n_bytes == 4 * n_tokens for _, n_tokens, n_bytes in packed.collect())


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_limits_arrow_batch_size_unless_set_in_session(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def get_max_batch_rows() -> int:
        df = session.range(40, numPartitions=1).select(repeat(lit("x"), 1_000_000))
        batch_sizes = limit_arrow_batch_size(df).mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n bigint",
        )
        return max(row.n for row in batch_sizes.collect())

    assert get_max_batch_rows() < 8
    session.conf.set(config_key, "100m")
    assert get_max_batch_rows() == 40
