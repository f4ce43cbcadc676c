"""Forecast an area's monthly unemployment rate from its previous rate and lagged market breadth."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    covar_pop,
    explode,
    lit,
    sqrt,
    trunc,
    when,
)

from marketmart.analyses.unemployment import compute_area_monthly_rates
from marketmart.functions.numbers import has_variation
from marketmart.functions.prices import STAGED_PRICE_COLUMNS
from marketmart.models.fitting import (
    COLLINEARITY_LIMIT,
    TRAINING_CUTOFF_DATE,
    save_model_table,
)
from marketmart.sources.scratch import materialize
from marketmart.sources.staging import Staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

PREDICTORS = ("previous_rate", "breadth_1_month_ago", "breadth_2_months_ago")

FORECAST_MODEL = Table(
    "unemployment_forecast_model",
    dict.fromkeys(("intercept", *PREDICTORS, "rmse", "no_change_rmse"), "double"),
)


def compute_market_breadth(prices_df: DataFrame) -> DataFrame:
    """Compute the monthly share of rows that closed above their open, lagged one and two months."""
    is_gain = (col(STAGED_PRICE_COLUMNS.close) > col(STAGED_PRICE_COLUMNS.open)).cast(
        "int"
    )
    monthly_df = prices_df.groupBy(trunc("trade_date", "month").alias("month")).agg(
        avg(is_gain).alias("breadth")
    )
    lag = col("lag")
    return (
        monthly_df.withColumn("lag", explode(lit([1, 2])))
        .groupBy(add_months("month", lag).alias("month_start"))
        .agg(
            F.max(when(lag == 1, col("breadth"))).alias("breadth_1_month_ago"),
            F.max(when(lag == 2, col("breadth"))).alias("breadth_2_months_ago"),
        )
        .dropna()
    )


def build_forecast_examples(labor_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return one row per area and month where ``actual_rate`` and all predictors are non-null."""
    area_window = Window.partitionBy("state_area").orderBy("month_start")
    is_consecutive = add_months(F.lag("month_start").over(area_window), 1) == col(
        "month_start"
    )
    rates_df = compute_area_monthly_rates(labor_df).select(
        "state_area",
        "month_start",
        when(is_consecutive, F.lag("monthly_rate").over(area_window)).alias(
            "previous_rate"
        ),
        col("monthly_rate").alias("actual_rate"),
    )
    # Safe to broadcast: four-digit years bound the number of months.
    return rates_df.dropna().join(
        broadcast(compute_market_breadth(prices_df)), "month_start"
    )


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> dict[str, float]:
    """Return the OLS ``intercept`` and predictor weights, or an empty dict if the fit is not unique.

    Spark aggregates the rows to means and covariances, and only that small linear system is solved
    on the driver. MLlib is not used because it would silently pick one of many solutions.
    """
    columns = [*predictors, target]
    moments = df.agg(
        array(*[has_variation(name) for name in predictors]),
        array(*[avg(name) for name in columns]),
        array(*[array(*[covar_pop(a, b) for b in columns]) for a in predictors]),
    ).first()
    if not all(moments[0]):
        return {}
    means = np.array(moments[1])
    covariances = np.array(moments[2])
    stddevs = np.sqrt(np.diag(covariances))
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < COLLINEARITY_LIMIT:
        return {}
    weights = np.linalg.solve(correlations, covariances[:, -1] / stddevs) / stddevs
    intercept = float(means[-1] - weights @ means[:-1])
    return {"intercept": intercept, **dict(zip(predictors, weights.tolist()))}


def unemployment_forecast_model(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    training_ends: dt.date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Forecast each area's monthly rate from ``training_ends`` onward, using one pooled model.

    Saves the coefficients along with the RMSE of the forecast and of a no-change baseline.
    """
    staging = Staging(spark, input_dir)
    examples_df = materialize(
        build_forecast_examples(staging.labor(), staging.prices())
    )
    is_train = col("month_start") < training_ends
    weights = fit_least_squares(examples_df.filter(is_train), "actual_rate", PREDICTORS)
    if weights:
        prediction = sum(
            (col(name) * weights[name] for name in PREDICTORS),
            lit(weights["intercept"]),
        )
    else:
        prediction = lit(None).cast("double")
    forecasts_df = (
        examples_df.filter(~is_train)
        .withColumn("predicted_rate", prediction)
        .select(
            "state_area",
            "month_start",
            "previous_rate",
            "actual_rate",
            "predicted_rate",
        )
    )

    metrics_df = forecasts_df.agg(
        sqrt(avg((col("predicted_rate") - col("actual_rate")) ** 2)).alias("rmse"),
        sqrt(avg((col("previous_rate") - col("actual_rate")) ** 2)).alias(
            "no_change_rmse"
        ),
    )
    save_model_table(
        Warehouse(spark, warehouse_dir),
        FORECAST_MODEL,
        weights | metrics_df.first().asDict(),
    )
    return forecasts_df
