"""Predict the probability that a symbol's next trading day is a high-impact event."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    floor,
    least,
    lit,
    log,
    row_number,
)

from marketmart.functions.prices import HIGH_IMPACT_MOVE, STAGED_PRICE_COLUMNS
from marketmart.models.fitting import TRAINING_CUTOFF_DATE, save_model_table
from marketmart.plans.prices import SYMBOL_DAY, drop_null_keys
from marketmart.sources.scratch import materialize
from marketmart.sources.staging import Staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

TRAILING_DAYS = 10
FEATURES = ("log_recent_move", "log_usual_move")

HIGH_IMPACT_MODEL = Table(
    "high_impact_model",
    dict.fromkeys(
        (
            "intercept",
            *FEATURES,
            "training_share",
            "roc_area",
            "brier_score",
            "baseline_score",
        ),
        "double",
    ),
)

# Cap moves in the features so that one mistyped price cannot dominate the ten-day window.
_MOVE_CEILING = 2 * HIGH_IMPACT_MOVE
# Keeps the logarithm finite for a symbol whose price never moves.
_MOVE_FLOOR = 0.001
_SCORE_BINS = 10_000


def build_event_examples(prices_df: DataFrame) -> DataFrame:
    """Label symbol-days with enough history as ``is_high``, with features from prior days only."""
    is_valid = (col(STAGED_PRICE_COLUMNS.open) > 0) & col(
        STAGED_PRICE_COLUMNS.close
    ).isNotNull()
    by_symbol_day = drop_null_keys(prices_df).filter(is_valid).groupBy(*SYMBOL_DAY)
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    trailing_window = symbol_window.rowsBetween(-TRAILING_DAYS, -1)
    expanding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    capped_move = least("move", lit(_MOVE_CEILING)) + _MOVE_FLOOR
    return (
        by_symbol_day.agg(F.max(STAGED_PRICE_COLUMNS.move()).alias("move"))
        .select(
            *SYMBOL_DAY,
            avg("move").over(trailing_window).alias("trailing_move"),
            (col("move") > HIGH_IMPACT_MOVE).alias("is_high"),
            log(avg(capped_move).over(trailing_window)).alias("log_recent_move"),
            log(avg(capped_move).over(expanding_window)).alias("log_usual_move"),
            row_number().over(symbol_window).alias("day_no"),
        )
        .filter(col("day_no") > TRAILING_DAYS)
        .drop("day_no")
    )


def fit_logistic_regression(train_df: DataFrame) -> dict[str, float]:
    """Return the positive rate (``training_share``) and, if both classes occur, the model weights."""
    labelled_df = train_df.select(
        col("is_high").cast("double").alias("label"),
        array_to_vector(array(*FEATURES)).alias("features"),
    )
    positive_rate = labelled_df.agg(avg("label")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        return {"training_share": positive_rate}
    model = LogisticRegression(family="binomial", tol=1e-5).fit(labelled_df)
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    return {"training_share": positive_rate, "intercept": model.intercept, **weights}


def probability(weights: dict[str, float]) -> Column:
    """Return the event probability given the weights from ``fit_logistic_regression``.

    Falls back to the training set's positive rate if no regression was fitted.
    """
    if weights.get("intercept") is None:
        return lit(weights["training_share"])
    log_odds = sum(
        (col(name) * weights[name] for name in FEATURES), lit(weights["intercept"])
    )
    return 1 / (1 + exp(-log_odds))


def evaluate_forecast(scored_df: DataFrame, base_rate: float) -> dict[str, float]:
    """Compute the ROC AUC and the Brier scores of the model and a constant baseline.

    The ROC curve uses a fixed number of probability bins, so only bin totals reach the driver.
    """
    label = col("is_high").cast("int")
    bins_df = scored_df.groupBy(floor(col("probability") * _SCORE_BINS)).agg(
        F.sum(label), F.sum(1 - label), F.sum((col("probability") - label) ** 2)
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for _, bin_positives, bin_negatives, bin_error in sorted(bins_df.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        squared_error += bin_error

    metrics = {}
    if total := positives + negatives:
        baseline_error = positives * (1 - base_rate) ** 2 + negatives * base_rate**2
        metrics |= {
            "brier_score": squared_error / total,
            "baseline_score": baseline_error / total,
        }
    if positives and negatives:
        metrics["roc_area"] = concordant_pairs / (positives * negatives)
    return metrics


def high_impact_event_classifier(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    training_ends: dt.date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Predict the high-impact event probability of each symbol-day on or after ``training_ends``.

    Saves the model's weights and its evaluation metrics for those days.
    """
    examples_df = materialize(build_event_examples(Staging(spark, input_dir).prices()))
    is_train = col("trade_date") < training_ends
    weights = fit_logistic_regression(examples_df.filter(is_train))
    scored_df = examples_df.filter(~is_train).withColumn(
        "probability", probability(weights)
    )
    metrics = evaluate_forecast(scored_df, weights["training_share"])
    save_model_table(
        Warehouse(spark, warehouse_dir), HIGH_IMPACT_MODEL, weights | metrics
    )
    return scored_df.drop(*FEATURES)
