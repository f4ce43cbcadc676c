"""Sigma clipping: iteratively remove outliers that lie far from their group's mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, stddev_samp, when

from marketmart.functions.numbers import has_variation
from marketmart.operators.joins import lookup_join
from marketmart.operators.shaping import union_all
from marketmart.sources.scratch import materialize

# Keeps values that lie exactly on a bound, even if rounding error tightens the bound slightly.
_ROUNDING_TOLERANCE = 1e-11


def compute_sigma_clip_bounds(
    df: DataFrame, key: str, value_col: str, sigma: float, max_iterations: int
) -> DataFrame:
    """Compute the inclusive sigma-clipping bounds ``low`` and ``high`` for each key.

    Each iteration removes values more than ``sigma`` sample standard deviations from the mean of
    the remaining values. Clipping stops when nothing is removed, or after ``max_iterations``. Keys
    and values must be non-null. Each iteration runs one aggregation over the unconverged keys.
    """
    if max_iterations < 1 or sigma < 1:
        raise ValueError("clipping needs at least one pass and at least one deviation")
    # Constant groups get a null margin, since floating-point error can shift their computed mean.
    margin = when(
        has_variation("value"), sigma * (1 + _ROUNDING_TOLERANCE) * stddev_samp("value")
    )
    low = greatest(F.min("value"), avg("value") - margin)
    high = least(F.max("value"), avg("value") + margin)
    has_outliers = (low > F.min("value")) | (high < F.max("value"))
    bound_exprs = [low.alias("low"), high.alias("high"), has_outliers.alias("cuts")]
    in_bounds = col("value").between(col("low"), col("high"))

    remaining_df = values_df = materialize(
        df.select(key, col(value_col).alias("value"))
    )
    converged_dfs = []
    for _ in range(max_iterations):
        bounds_df = materialize(remaining_df.groupBy(key).agg(*bound_exprs))
        converged_dfs.append(bounds_df.filter("NOT cuts"))
        unconverged_df = bounds_df.filter("cuts")
        if unconverged_df.isEmpty():
            break
        remaining_df = lookup_join(values_df, unconverged_df, [key], "inner").filter(
            in_bounds
        )
    return union_all([*converged_dfs, unconverged_df]).drop("cuts")
