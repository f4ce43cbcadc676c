"""Schemas of the three CSV feeds, and readers for their records from a table or from files.

Both readers return *records* with ``is_header``, ``record_text``, the file key (``source`` and
``file_name``) and an ``identity`` hash used for deduplication. Records read from CSV files also
have a ``stamp``, a fingerprint of the file's path, size and modification time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    trim,
    unhex,
    url_decode,
    when,
    xxhash64,
)

from marketmart.functions.fields import ends_inside_quotes, parse_value, split_record
from marketmart.operators.joins import lookup_join, semi_join
from marketmart.operators.numbering import number_rows
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import Table

FILE_KEY = ("source", "file_name")
# Identifies the records staged from one file by one load.
FILE_LOAD_COLUMNS = {"source": "string", "file_name": "string", "load_no": "int"}


@dataclass(frozen=True)
class Field:
    """A field in a feed. Fields without a ``column`` are dropped without validation."""

    header: str
    column: str | None = None
    data_type: str = "string"
    thousands_commas: bool = False

    def tidy(self, text: Column) -> Column:
        """Trim non-string fields and strip thousands separators if the field allows them."""
        if self.data_type == "string":
            return text
        return replace(trim(text), lit(",")) if self.thousands_commas else trim(text)


@dataclass(frozen=True)
class Feed:
    """A feed's fields in file order. ``multi_line`` allows line breaks inside quoted fields."""

    name: str
    fields: tuple[Field, ...]
    multi_line: bool = False

    @property
    def table(self) -> Table:
        """The typed staging table for the feed's accepted records."""
        columns = {
            field.column: field.data_type for field in self.fields if field.column
        }
        return Table(f"staged_{self.name}", columns | FILE_LOAD_COLUMNS)


# Header names match the upstream files exactly.
COMPANY_FEED = Feed(
    "companies",
    (
        Field("Symbol", "symbol"),
        Field("Shortname", "short_name"),
        Field("Longname", "long_name"),
        Field("Sector", "sector"),
        Field("Industry", "industry"),
        Field("Exchange", "exchange_name"),
        Field("City", "city"),
        Field("Fulltimeemployees", "fulltime_employees", "int"),
        Field("Longbusinesssummary", "long_business_summary"),
        Field("Marketcap", "market_cap", "bigint"),
        Field("Ebitda", "ebitda", "bigint"),
        Field("Revenuegrowth", "revenue_growth", "double"),
    ),
    multi_line=True,
)

PRICE_FEED = Feed(
    "prices",
    (
        Field("Date", "trade_date", "date"),
        Field("Symbol", "symbol"),
        Field("Close", "close_price", "double"),
        Field("High"),
        Field("Low"),
        Field("Open", "open_price", "double"),
        Field("Volume", "volume", "bigint"),
    ),
)


def _headcount_field(header: str, column: str) -> Field:
    return Field(header, column, "int", thousands_commas=True)


LABOR_FEED = Feed(
    "labor",
    (
        Field("FIPS Code", "fips_code"),
        Field("State/Area", "state_area"),
        Field("Date", "report_date", "date"),
        _headcount_field(
            "Total Civilian Non-Institutional Population in State/Area", "population"
        ),
        _headcount_field("Total Civilian Labor Force in State/Area", "labor_force"),
        _headcount_field("Total Employment in State/Area", "employment"),
        _headcount_field("Total Unemployment in State/Area", "unemployment"),
        Field(
            "Percent (%) of Labor Force Unemployed in State/Area",
            "unemployment_rate",
            "double",
        ),
    ),
)

FEEDS = (COMPANY_FEED, PRICE_FEED, LABOR_FEED)


def _hash_columns(*columns: str) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def read_landing_records(landing_records: DataFrame, source: str) -> DataFrame:
    """Read records from a table with one row per record, where ``record_no`` 0 is the header."""
    source_columns = {"source": lit(source), "stamp": lit(None).cast("bigint")}
    records_df = landing_records.withColumns(source_columns)
    record_hash = _hash_columns(*FILE_KEY, "record_id", "record_no", "record_text")
    return records_df.withColumns(
        {"is_header": col("record_no") <= 0, "identity": record_hash}
    )


def read_csv_records(
    spark: SparkSession, folder: str, feed: Feed, loaded: DataFrame
) -> DataFrame:
    """Read records from the CSV files under ``folder``, each with a header. Skips blank lines.

    A file's source is its parent directory. A record's identity hashes its text, file key and file
    header, so appending to a file leaves existing identities unchanged and only the added records
    count as new. Files whose ``stamp`` is already in ``loaded`` are not opened.
    """
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    fingerprint = xxhash64(*[f"_metadata.{name}" for name in metadata_fields]).alias(
        "stamp"
    )
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        fingerprint
    )
    # Collects at most one hash per file; Spark already lists these files to plan the scan.
    is_pending = ~fingerprint.isin(
        [row.stamp for row in semi_join(files_df, loaded, ["stamp"]).collect()]
    )
    # Spark returns the path as a URI, so escape plus signs to avoid decoding them as spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    source = regexp_replace(path, "/[^/]*$", "").alias("source")
    file_name = substring_index(path, "/", -1).alias("file_name")
    position = struct("_metadata.file_block_start", monotonically_increasing_id())

    def read_lines(condition: Column, **options: str) -> DataFrame:
        text_df = spark.read.text(folder, recursiveFileLookup=True, **options).filter(
            condition
        )
        return text_df.select(
            source, file_name, fingerprint, position.alias("position"), "value"
        )

    headers_df = materialize(
        read_lines(is_pending & (col("_metadata.file_block_start") == 0))
        .groupBy(*FILE_KEY, "stamp")
        .agg(min_by("value", "position").alias("header"))
    )
    if feed.multi_line:
        data_df = _merge_multiline_records(
            read_lines(is_pending, lineSep="\n"), len(feed.fields)
        )
    else:
        raw_line_options = {"sep": "\n", "quote": "", "recursiveFileLookup": True}
        data_df = spark.read.csv(
            folder, "record_text string", header=True, **raw_line_options
        )
        data_df = data_df.filter(is_pending).select(source, file_name, "record_text")
    records_df = lookup_join(data_df, headers_df, FILE_KEY).withColumn(
        "is_header", lit(False)
    )
    records_df = records_df.unionByName(
        headers_df.selectExpr("*", "header record_text", "true is_header")
    )
    record_hash = _hash_columns(*FILE_KEY, "header", "is_header", "record_text")
    return records_df.withColumn("identity", record_hash).drop("header")


def _merge_multiline_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Reassemble data records from files whose quoted fields may contain line breaks.

    A multiline record spans from one line with an odd quote count to the next. Its lines are merged
    only if they form ``num_fields`` correctly quoted fields. Otherwise each line is its own record,
    so a truncated record cannot corrupt its neighbors. Lines are sorted per file split, and only
    the lines of a complete record are ever aggregated into one row.
    """
    lines = _number_lines(lines)
    segment_key = [*FILE_KEY, "stretch"]

    def strip_trailing_cr(text: Column | str) -> Column:
        return regexp_replace(text, r"\r\z", "").alias("record_text")

    def count_fields(*parts: Column | str) -> Column:
        return array_size(split_record(concat(*parts)))

    # Add a line's missing quotes to count the fields that start on it; null if it is malformed.
    quote = lit('"')
    fields_started = when(~col("odd"), count_fields(quote, "value", quote) - 1).when(
        ends_inside_quotes(col("value")), count_fields("value", quote)
    )
    closing_lines_df = lines.filter("odd").withColumns(
        {
            "stretch": col("stretch") - 1,
            "begun": count_fields(quote, strip_trailing_cr("value")) - 1,
        }
    )
    fragments_df = lines.withColumn("begun", fields_started).union(closing_lines_df)
    is_complete = (
        f"count_if(odd) = 2 AND count(begun) = count(*) AND sum(begun) = {num_fields}"
    )
    candidates_df = (
        fragments_df.groupBy(*segment_key)
        .agg(expr(is_complete).alias("whole"))
        .filter("whole")
    )

    # A line cannot both close one record and open the next, so keep every other candidate in each
    # consecutive run (gaps and islands).
    numbered_df = number_rows(candidates_df, "place", segment_key)
    run_position = row_number().over(
        Window.partitionBy(*FILE_KEY, "chain").orderBy("stretch")
    )
    runs_df = numbered_df.withColumn("chain", col("stretch") - col("place")).withColumn(
        "link", run_position
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "value"))).alias("lines")
    merged_df = materialize(
        lookup_join(
            fragments_df,
            runs_df.filter("link % 2 = 1").select(*segment_key),
            segment_key,
            "left_semi",
        )
        .groupBy(*segment_key)
        .agg(sorted_lines)
        .select(
            *segment_key,
            "lines.line_no",
            strip_trailing_cr(array_join("lines.value", "\n")),
        )
    )

    merged_lines_df = merged_df.select(*FILE_KEY, explode("line_no").alias("line_no"))
    unmerged_df = lines.join(
        merged_lines_df, [*FILE_KEY, "line_no"], "left_anti"
    ).select(*FILE_KEY, strip_trailing_cr("value"))
    return unmerged_df.filter("record_text != ''").union(
        merged_df.select(*unmerged_df.columns)
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines with their ``line_no`` and an ``odd`` quote count flag.

    ``stretch`` is the running count of odd lines in the file, including the current line.
    """
    block_key = [*FILE_KEY, "block"]
    block_window = Window.partitionBy(*block_key).orderBy("position")
    is_header = (col("block") == 0) & (col("line_no") == 1)
    lines = materialize(
        lines.withColumn("block", col("position.file_block_start"))
        .withColumn("line_no", row_number().over(block_window))
        .withColumn("odd", ~is_header & (regexp_count("value", lit('"')) % 2 == 1))
        .withColumn("stretch", count_if("odd").over(block_window))
    )
    block_counts_df = lines.groupBy(*block_key).agg(
        count("*").alias("lines"), count_if("odd").alias("odds")
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("block")
    offsets = [
        (F.sum(name).over(file_window) - col(name)).alias(name)
        for name in ("lines", "odds")
    ]
    return (
        lookup_join(
            lines, materialize(block_counts_df.select(*block_key, *offsets)), block_key
        )
        .selectExpr(
            *FILE_KEY,
            "value",
            "odd",
            "line_no + lines line_no",
            "stretch + odds stretch",
        )
        .filter("line_no > 1")
    )


def parse_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns, an ``outcome`` and, for rejected records, a ``reason``.

    The outcome is ``header``, ``skipped`` (null or empty record), ``rejected`` or ``accepted``.
    A header row gets a reason if it does not match the declared header.
    """
    mapped_fields = [
        (position, field) for position, field in enumerate(feed.fields) if field.column
    ]
    text_columns = {
        field.column: field.tidy(get("fields", position))
        for position, field in mapped_fields
    }
    typed_columns = {
        field.column: parse_value(text_columns[field.column], field.data_type)
        for _, field in mapped_fields
    }

    expected_header = array(*[lit(field.header) for field in feed.fields])
    header_error = when(~col("fields").eqNullSafe(expected_header), "unexpected_header")
    reason = (
        when(col("is_header"), header_error)
        .when(col("fields").isNull(), "broken_quoting")
        .when(size("fields") != len(feed.fields), "field_count")
    )
    for column, text in text_columns.items():
        reason = reason.when(col(column).isNull() & (text != ""), f"bad_{column}")
    split_df = records_df.withColumn("fields", split_record(col("record_text")))
    return with_outcome(
        split_df.withColumns(typed_columns).withColumn("reason", reason)
    )


def with_outcome(records_df: DataFrame) -> DataFrame:
    """Derive ``outcome`` for records that already have a nullable rejection ``reason``."""
    outcome = (
        when(col("is_header"), "header")
        .when(coalesce("record_text", lit("")) == "", "skipped")
        .when(col("reason").isNotNull(), "rejected")
        .otherwise("accepted")
    )
    return records_df.withColumn("outcome", outcome).drop("fields", "is_header")
