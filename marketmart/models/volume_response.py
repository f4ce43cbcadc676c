"""Model how trading volume responds to price rises and falls, with one regression per sector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from marketmart.functions.numbers import has_variation
from marketmart.functions.prices import FACT_PRICE_COLUMNS
from marketmart.models.fitting import COLLINEARITY_LIMIT
from marketmart.plans.prices import filter_calendar_prices, join_totals_to_companies
from marketmart.sources.staging import Staging


def fit_volume_responses(fact_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Fit an OLS regression of demeaned log volume on log rise and log fall for each sector.

    Log volume is demeaned per symbol, so its cross products with the predictors are sums of
    within-symbol covariances. A single pass therefore yields the normal equations for every sector
    without joining the means back. The coefficients are null if the fit is not unique.
    """
    percent_change = FACT_PRICE_COLUMNS.percent_change()
    is_valid = (
        (col(FACT_PRICE_COLUMNS.open) > 0)
        & (col(FACT_PRICE_COLUMNS.close) > 0)
        & (col("volume") > 0)
    )
    features_df = fact_df.filter(is_valid).withColumns(
        {
            "rise": log1p(greatest(percent_change, lit(0.0))),
            "fall": log1p(greatest(-percent_change, lit(0.0))),
            "y": log("volume"),
        }
    )
    rise = col("rise")
    fall = col("fall")
    n = col("row_count")
    symbol_sums_df = features_df.groupBy("symbol").agg(
        count("*").alias("row_count"),
        F.sum(rise).alias("rise"),
        F.sum(fall).alias("fall"),
        F.sum(rise * rise).alias("rise_rise"),
        F.sum(fall * fall).alias("fall_fall"),
        _cross_deviation_with_y(rise).alias("rise_y"),
        _cross_deviation_with_y(fall).alias("fall_y"),
        _cross_deviation_with_y(col("y")).alias("y_y"),
    )
    sector_sums_df = (
        join_totals_to_companies(
            symbol_sums_df, companies_df.filter(col("sector").isNotNull()), "sector"
        )
        .groupBy("sector")
        .agg(*[F.sum(name).alias(name) for name in symbol_sums_df.columns[1:]])
    )

    # No row has both a rise and a fall, so their raw cross product is zero.
    rise_rise = col("rise_rise") - rise * rise / n
    fall_fall = col("fall_fall") - fall * fall / n
    rise_fall = -rise * fall / n
    determinant = rise_rise * fall_fall - rise_fall * rise_fall
    is_full_rank = determinant > COLLINEARITY_LIMIT * col("rise_rise") * col(
        "fall_fall"
    )
    divisor = when(is_full_rank & (col("y_y") > 0), determinant)
    rise_y, fall_y = col("rise_y"), col("fall_y")
    weights_df = sector_sums_df.withColumns(
        {
            "rise_weight": (rise_y * fall_fall - fall_y * rise_fall) / divisor,
            "fall_weight": (fall_y * rise_rise - rise_y * rise_fall) / divisor,
        }
    )

    rise_weight = col("rise_weight")
    fall_weight = col("fall_weight")
    return weights_df.select(
        "sector",
        "row_count",
        (-(rise_weight * rise + fall_weight * fall) / n).alias("intercept"),
        rise_weight,
        fall_weight,
        try_divide(rise_weight * rise_y + fall_weight * fall_y, "y_y").alias(
            "r_squared"
        ),
    )


def _cross_deviation_with_y(value: Column) -> Column:
    return when(has_variation("volume"), covar_pop(value, "y") * count("*")).otherwise(
        0.0
    )


def price_move_volume_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a per-sector regression of trading volume on price rises and price falls."""
    staging = Staging(spark, input_dir)
    return fit_volume_responses(
        filter_calendar_prices(staging.prices()), staging.companies()
    )
