"""Predict a company's sector from its business summary."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, pmod, xxhash64

from marketmart.functions.text import match_key
from marketmart.sources.staging import Staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

SECTOR_MODEL = Table(
    "sector_model",
    {
        "model_path": "string",
        "commonest_sector": "string",
        "held_out_rows": "bigint",
        "accuracy": "double",
        "baseline_accuracy": "double",
    },
)

HELD_OUT_PERCENT = 20

_SUMMARY_COLUMN = "long_business_summary"
# Kept small because smoothing is also applied to every unused hash bucket.
_SMOOTHING = 0.2


def build_sector_examples(companies_df: DataFrame) -> DataFrame:
    """Return the profiles that have a symbol and summary, adding ``stated_sector`` and ``held_out``.

    The holdout split is based on a hash of the symbol, so duplicate profiles cannot leak across it.
    """
    stated_sector = match_key("sector")
    is_holdout = pmod(xxhash64("symbol"), 100) < HELD_OUT_PERCENT
    return companies_df.filter(
        col("symbol").isNotNull() & (col(_SUMMARY_COLUMN) != "")
    ).select(
        "symbol",
        stated_sector.alias("stated_sector"),
        (stated_sector.isNotNull() & is_holdout).alias("held_out"),
        _SUMMARY_COLUMN,
    )


def fit_classifier(
    train_df: DataFrame, num_features: int = 1 << 16
) -> tuple[PipelineModel | None, str | None]:
    """Return a model mapping summaries to ``predicted_sector``, and the most frequent sector.

    The model is None if there are fewer than two sectors. Feature hashing avoids a limit on
    vocabulary size. Term frequencies are binary so that long summaries do not outweigh short ones,
    and complement naive Bayes reduces the bias towards large sectors.
    """
    label_indexer = StringIndexer(inputCol="stated_sector", outputCol="label").fit(
        train_df
    )
    majority_sector = next(iter(label_indexer.labels), None)
    if len(label_indexer.labels) < 2:
        return None, majority_sector
    tokenizer = RegexTokenizer(
        inputCol=_SUMMARY_COLUMN, outputCol="words", pattern=r"\p{L}+", gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    encoded_df = label_indexer.transform(
        hashing_tf.transform(tokenizer.transform(train_df))
    )
    nb_model = NaiveBayes(modelType="complement", smoothing=_SMOOTHING).fit(encoded_df)
    label_decoder = IndexToString(inputCol="prediction", outputCol="predicted_sector")
    return (
        PipelineModel(
            [
                tokenizer,
                hashing_tf,
                nb_model,
                label_decoder.setLabels(label_indexer.labels),
            ]
        ),
        majority_sector,
    )


def sector_from_summary_classifier(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a classifier on business summaries to predict sectors for companies that lack one.

    Saves the model under the warehouse root, and records its path and holdout accuracy.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    examples_df = build_sector_examples(Staging(spark, input_dir).companies())
    stated_sector = col("stated_sector")
    model, majority_sector = fit_classifier(
        examples_df.filter(stated_sector.isNotNull() & ~col("held_out"))
    )
    baseline = lit(majority_sector).cast("string")
    if model:
        model_path = f"{warehouse.root}/_models/sector-{uuid.uuid4().hex}"
        model.save(model_path)
        predictions_df = model.transform(examples_df)
    else:
        model_path = None
        predictions_df = examples_df.withColumn("predicted_sector", baseline)

    metrics_df = predictions_df.filter("held_out").agg(
        lit(model_path).cast("string").alias("model_path"),
        baseline.alias("commonest_sector"),
        count("*").alias("held_out_rows"),
        avg((stated_sector == col("predicted_sector")).cast("int")).alias("accuracy"),
        avg((stated_sector == baseline).cast("int")).alias("baseline_accuracy"),
    )
    warehouse.store(SECTOR_MODEL, lambda: metrics_df)
    return predictions_df.select(
        "symbol", "stated_sector", "held_out", "predicted_sector"
    )
