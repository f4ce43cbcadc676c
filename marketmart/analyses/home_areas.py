"""Reports on companies and the unemployment rate of the area they are based in.

A *pair* is a company profile joined to a labor report for its city on the report date. The join is
many-to-many, so the summaries pre-aggregate each side by area and weight by the other side's row
count instead of materializing the pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    desc_nulls_first,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    regr_count,
    sequence,
    sort_array,
    struct,
    year,
)

from marketmart.analyses.inputs import (
    ReportInputs,
    get_fact_with_company_attributes,
    load_report_inputs,
)
from marketmart.functions.numbers import (
    correlation,
    decimal_mean,
    slope,
    to_decimal,
    to_hundredths,
    wide_sum,
)
from marketmart.functions.prices import FACT_PRICE_COLUMNS, HIGH_IMPACT_MOVE
from marketmart.operators.grouping import flag_extremes
from marketmart.operators.joins import lookup_join, salted_join
from marketmart.operators.numbering import number_rows
from marketmart.plans.calendar import FIRST_DAY, LAST_DAY
from marketmart.plans.unemployment_fact import REPORT_DATE, rate_bucket


def _prepare_join_inputs(
    inputs: ReportInputs, report_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Return company profiles and the labor reports for ``report_date``.

    Both have the join key ``state_area``, with measures cast to the warehouse's decimal type.
    """
    growth = col("revenue_growth")
    rate = col("unemployment_rate")
    companies = inputs.companies().withColumnRenamed("city", "state_area")
    return (
        companies.withColumn("revenue_growth", to_decimal(growth, 5, 2)),
        inputs.labor_on(report_date).withColumn(
            "unemployment_rate", to_decimal(rate, 5, 2)
        ),
    )


def fact_unemployment_ranking(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    report_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Rank all companies by their home area's unemployment rate, then by market cap."""
    companies, reports = _prepare_join_inputs(
        load_report_inputs(spark, input_dir, warehouse_dir), report_date
    )
    pairs = salted_join(
        companies.select("symbol", "state_area", "market_cap"),
        reports.select("state_area", "unemployment_rate"),
        ["state_area"],
    ).select("symbol", "state_area", "market_cap", "unemployment_rate")
    sort_order = [
        *map(desc_nulls_first, ("unemployment_rate", "market_cap")),
        *map(asc_nulls_last, ("symbol", "state_area")),
    ]
    return number_rows(pairs, "rank_no", sort_order)


def growth_by_unemployment_bucket(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    report_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Compute mean revenue growth per local unemployment rate bucket."""
    companies, reports = _prepare_join_inputs(
        load_report_inputs(spark, input_dir, warehouse_dir), report_date
    )
    area_growth = companies.groupBy("state_area").agg(
        count("*").alias("companies"),
        count("revenue_growth").alias("with_growth"),
        wide_sum(col("revenue_growth"), 2).alias("growth"),
    )
    bucket = rate_bucket(col("unemployment_rate")).alias("unemployment_rate_bucket")
    bucket_counts = reports.groupBy("state_area", bucket).agg(
        count("*").alias("reports")
    )

    def weighted_sum(col_name: str) -> Column:
        return F.sum(col(col_name) * col("reports"))

    mean_growth = decimal_mean(weighted_sum("growth"), weighted_sum("with_growth"), 2)
    return (
        bucket_counts.join(area_growth, "state_area")
        .groupBy("unemployment_rate_bucket")
        .agg(
            weighted_sum("companies").alias("pair_count"),
            to_decimal(mean_growth, 10, 2).alias("average_revenue_growth"),
        )
        .orderBy(desc_nulls_first("average_revenue_growth"))
    )


def sector_unemployment_extremes(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    report_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Compute each sector's mean local unemployment rate and flag the highest and lowest."""
    companies, reports = _prepare_join_inputs(
        load_report_inputs(spark, input_dir, warehouse_dir), report_date
    )
    sector_counts = (
        companies.filter(col("sector").isNotNull())
        .groupBy("state_area", "sector")
        .agg(count("*").alias("companies"))
    )
    area_rates = reports.groupBy("state_area").agg(
        count("*").alias("reports"),
        count("unemployment_rate").alias("with_rate"),
        wide_sum(col("unemployment_rate"), 2).alias("rate"),
    )

    def weighted_sum(col_name: str) -> Column:
        return F.sum(col(col_name) * col("companies"))

    mean_rate = decimal_mean(weighted_sum("rate"), weighted_sum("with_rate"), 6).cast(
        "double"
    )
    sector_rates = (
        lookup_join(sector_counts, area_rates, ["state_area"], "inner")
        .groupBy("sector")
        .agg(
            weighted_sum("reports").alias("pair_count"),
            mean_rate.alias("avg_unemployment_rate"),
        )
    )
    return flag_extremes(sector_rates, "avg_unemployment_rate")


def growth_unemployment_correlation(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    report_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Correlate revenue growth with the home area's unemployment rate, within each sector.

    Each profile is one observation, paired with its area's mean rate on the report date.
    """
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    area_rates = (
        inputs.labor_on(report_date)
        .groupBy(col("state_area").alias("city"))
        .agg(to_hundredths(avg("unemployment_rate")).alias("rate"))
    )
    growth = col("revenue_growth")
    rate = col("rate")
    return (
        lookup_join(
            inputs.companies().filter(col("sector").isNotNull()),
            area_rates,
            ["city"],
            "inner",
        )
        .groupBy("sector")
        .agg(
            regr_count(growth, rate).alias("company_rows"),
            correlation(growth, rate).alias("correlation"),
            slope(growth, rate).alias("growth_per_point"),
        )
    )


def join_unemployment_rate_as_of(
    df: DataFrame, labor: DataFrame, area_col: str, date_col: str
) -> DataFrame:
    """Add the area's latest ``report_date`` and mean ``unemployment_rate`` as of each row's date.

    Dates must fall within the calendar range. Each report is bucketed into every calendar year in
    which it is effective, so a row scans one year of reports instead of the area's full history.
    """
    reports = (
        labor.dropna(subset=["state_area", "report_date", "unemployment_rate"])
        .groupBy(col("state_area").alias(area_col), "report_date")
        .agg(avg("unemployment_rate").alias("unemployment_rate"))
    )
    valid_to = (
        lead("report_date").over(Window.partitionBy(area_col).orderBy("report_date"))
        - 1
    )
    validity_ranges = reports.withColumns(
        {
            "first_year": greatest(year("report_date"), lit(FIRST_DAY.year)),
            "last_year": least(year(valid_to), lit(LAST_DAY.year)),
        }
    )
    # The array is bounded: at most one report per day, plus one carried over from an earlier year.
    reports_desc = sort_array(
        collect_list(struct("report_date", "unemployment_rate")), False
    )
    reports_by_year = (
        validity_ranges.filter(col("first_year") <= col("last_year"))
        .withColumn("_year", explode(sequence("first_year", "last_year")))
        .groupBy(area_col, "_year")
        .agg(reports_desc.alias("_reports"))
    )
    effective_report = get(
        F.filter("_reports", lambda report: report["report_date"] <= col(date_col)), 0
    )
    joined = lookup_join(
        df.withColumn("_year", year(date_col)), reports_by_year, [area_col, "_year"]
    )
    return joined.withColumn("_report", effective_report).select(
        *df.columns, "_report.*"
    )


def event_local_unemployment(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich high-impact price events with the local unemployment rate as of the event date."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    price_moves = get_fact_with_company_attributes(inputs, "city").select(
        "symbol",
        col("trade_date").alias("event_date"),
        FACT_PRICE_COLUMNS.move().alias("price_move"),
        "city",
    )
    events = price_moves.filter(col("price_move") > HIGH_IMPACT_MOVE)
    return join_unemployment_rate_as_of(events, inputs.labor(), "city", "event_date")
