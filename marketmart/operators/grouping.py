"""Per-group row selection and order statistics that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    struct,
)

from marketmart.operators.numbering import number_rows
from marketmart.sources.scratch import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's greatest row, comparing ``order_by`` columns in order with nulls lowest.

    The remaining columns break ties, and ``aggregates`` are computed over all of the key's rows.
    This is implemented as an aggregation, so each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    original_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped_df.select(*original_cols, *grouped_df.columns[len(keys) + 1 :])


def max_row_per_key_clustered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    skew_threshold: int = 1_000_000,
) -> DataFrame:
    """Combine ``max_row_per_key`` and ``cluster_by_range`` on the keys in a single shuffle.

    The first key must be a date, which bounds its cardinality. Dates with more than
    ``skew_threshold`` rows are pre-aggregated, so no key sends more rows than that to one task.
    """
    day_counts_df = df.groupBy(col(keys[0]).alias("_day")).count()
    skewed_days_df = broadcast(
        materialize(day_counts_df.filter(col("count") > skew_threshold).select("_day"))
    )
    if not skewed_days_df.isEmpty():
        same_day = col(keys[0]).eqNullSafe(col("_day"))
        preaggregated_df = max_row_per_key(
            df.join(skewed_days_df, same_day, "left_semi"), keys, order_by
        )
        df = df.join(skewed_days_df, same_day, "left_anti").unionByName(
            preaggregated_df
        )
    return max_row_per_key(
        df.repartitionByRange(*keys), keys, order_by
    ).sortWithinPartitions(*keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``rank_no``.

    Filtering directly on the row number lets Spark limit each group to ``n`` rows per task before
    the shuffle. This optimization only applies up to a threshold, so a larger ``n`` is rejected.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(f"raise {conf_key} to take {n} rows per group")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(col("rank_no") <= n)


def split_heavy_hitters(
    df: DataFrame, count_col: str, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split up to ``max_rows`` rows with the highest ``count_col`` from the rest, keeping ties together.

    Only the distinct counts are collected to the driver. There are few of them, since n distinct
    counts require at least n * n / 2 underlying items.
    """
    remaining, threshold = max_rows, 0
    for value, frequency in sorted(
        df.groupBy(count_col).count().collect(), reverse=True
    ):
        if (remaining := remaining - frequency) < 0:
            threshold = value
            break
    return df.filter(col(count_col) > threshold), df.filter(col(count_col) <= threshold)


def exact_percentile(
    df: DataFrame, keys: Sequence[str], column: str, fraction: float, output_col: str
) -> DataFrame:
    """Compute the interpolated percentile of ``column`` per group, as ``output_col``.

    Groups with only nulls are omitted. The built-in ``percentile`` gathers a group's values in one
    task. This instead ranks them with one distributed sort, then joins on rank to fetch the two
    values around the target position.
    """
    values_df = df.select(*keys, column).dropna(subset=[column])
    ranked_df = number_rows(values_df, "_rank", [*keys, column])
    offset = (count("*") - 1) * float(fraction)
    target_ranks_df = ranked_df.groupBy(*keys).agg(
        array(F.min("_rank") + floor(offset), F.min("_rank") + ceil(offset)).alias(
            "_rank"
        ),
        (offset - floor(offset)).alias("_weight"),
    )
    neighbours_df = target_ranks_df.withColumn("_rank", explode("_rank")).join(
        ranked_df.drop(*keys), "_rank"
    )
    lower = F.min(column).cast("double")
    upper = F.max(column).cast("double")
    return neighbours_df.groupBy(*keys).agg(
        (lower + (upper - lower) * F.max("_weight")).alias(output_col)
    )


def flag_extremes(df: DataFrame, column: str) -> DataFrame:
    """Add ``is_highest`` and ``is_lowest`` flags. All tied rows are flagged; nulls never are."""
    df = materialize(df)
    bounds = df.select(array(F.min(column), F.max(column))).scalar()

    def equals_bound(bound: Column) -> Column:
        return coalesce(col(column) == bound, lit(False))

    return df.withColumns(
        {"is_highest": equals_bound(bounds[1]), "is_lowest": equals_bound(bounds[0])}
    )
