"""Audits of company-to-industry matching, in staging or in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_if

from marketmart.analyses.inputs import load_report_inputs
from marketmart.operators.joins import anti_join


def audit_linked_sample(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Return the first ``n`` linked companies with their industry, as a spot check."""
    output_columns = ("symbol", "long_name", "industry_name")
    linked = load_report_inputs(spark, input_dir, warehouse_dir).linked_companies()
    return (
        linked.filter(col("industry_name").isNotNull())
        .select(*output_columns)
        .orderBy(*map(asc_nulls_last, output_columns))
        .limit(n)
    )


def audit_link_counts(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the companies linked to an industry by exact matching and by normalized matching."""
    linked = load_report_inputs(spark, input_dir, warehouse_dir).linked_companies()
    return linked.agg(
        count("*").alias("company_rows"),
        count("exact_industry").alias("linked_exactly"),
        count("industry_name").alias("linked_finally"),
        count_if(col("industry_name").isNull()).alias("unlinked"),
    )


def audit_unlinked_companies(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List companies with no exact industry match, and whether normalized matching recovers them.

    Ids depend only on the profiles, so they match those of a dimension loaded from the same data.
    """
    linked = load_report_inputs(spark, input_dir, warehouse_dir).linked_companies(
        with_ids=True
    )
    return linked.filter(col("exact_industry").isNull()).select(
        "company_id",
        "symbol",
        "long_name",
        col("industry_name").isNotNull().alias("recovered"),
    )


def audit_unmatched_industries(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List industries missing from the dimension: null, and those that never have a sector."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    industry_counts = (
        inputs.companies().groupBy("industry").agg(count("*").alias("company_rows"))
    )
    dim_industry = inputs.industries().withColumnRenamed("industry_name", "industry")
    return anti_join(industry_counts, dim_industry, ["industry"])
