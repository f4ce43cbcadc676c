"""DataFrame helpers for schema conformance, duplicate handling and partition layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL_TYPES = ("float", "double", "decimal")


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns of ``schema`` (names to SQL types) in order.

    Missing columns are filled with null. Fractional values are rounded when cast to an integer
    type, and values that overflow a decimal type become null.
    """
    source_types = dict(df.dtypes)

    def build_cast_expr(name: str, data_type: str) -> str:
        value = f"`{name}`" if name in source_types else "NULL"
        if data_type in _INTEGER_TYPES and source_types.get(name, "").startswith(
            _FRACTIONAL_TYPES
        ):
            value = f"round({value})"
        cast_fn = "try_cast" if data_type.startswith("decimal") else "cast"
        return f"{cast_fn}({value} AS {data_type}) AS `{name}`"

    if list(source_types.items()) == list(schema.items()):
        return df
    return df.selectExpr(
        *[build_cast_expr(name, data_type) for name, data_type in schema.items()]
    )


def add_missing_columns(
    df: DataFrame, schema: Mapping[str, str], **defaults: object
) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` lacks, filled with their default or null."""
    missing_cols = {
        name: lit(defaults.get(name)).cast(data_type)
        for name, data_type in schema.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols)


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal values, filling omitted columns with null.

    Unlike ``createDataFrame``, this embeds the values in the plan and starts no Python worker.
    """

    def to_struct(row: Mapping[str, object]) -> Column:
        if unknown_cols := row.keys() - schema.keys():
            raise ValueError(f"unknown columns: {', '.join(sorted(unknown_cols))}")
        values = [
            lit(row.get(name)).cast(data_type).alias(name)
            for name, data_type in schema.items()
        ]
        return struct(*values)

    single_row_df = spark.range(1, numPartitions=1)
    if not rows:
        return conform_to_schema(single_row_df.select().limit(0), schema)
    return single_row_df.select(inline(array(*map(to_struct, rows))))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort for a write, so each file has few keys and each key few files.

    This makes the file layout independent of the upstream plan. End ``columns`` with a unique
    column so that a hot key can span several partitions.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def colocate_within_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Sort each partition by a hash of ``columns`` to improve shuffle compression.

    Sorting by a single integer is much cheaper than sorting by the columns themselves.
    """
    return df.sortWithinPartitions(F.hash(*columns))


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``_copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("_copies"))


def split_into_slices(df: DataFrame, slice_size: int = 1000) -> DataFrame:
    """Split each counted row into slices of up to ``slice_size`` copies, indexed by ``_slice``."""
    slice_ids = sequence(lit(0), ceil(col("_copies") / slice_size) - 1)
    copies_in_slice = least(
        col("_copies") - col("_slice") * slice_size, lit(slice_size)
    )
    return df.withColumn("_slice", explode(slice_ids)).withColumn(
        "_copies", copies_in_slice
    )


def expand_slices(df: DataFrame) -> DataFrame:
    """Restore duplicates by exploding each slice into ``_copies`` rows."""
    exploded = df.withColumn("_copies", explode(sequence(lit(1), "_copies")))
    return exploded.drop("_copies", "_slice")
