"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import inspect
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmart.jobs import JOBS
from marketmart.sources import staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Snapshot

STAGING_TABLES = (
    staging.COMPANIES,
    staging.NEW_LISTINGS,
    staging.STOCK_PRICES,
    staging.LABOR_STATS,
    staging.HEADQUARTERS_MOVES,
    staging.PRICE_CORRECTIONS,
    staging.LANDING_RECORDS,
    staging.LATER_LANDING_RECORDS,
    staging.LISTING_PRICES,
)

# Dates assumed by the reference SQL. DATED_JOBS binds each job to the date parameters it accepts.
DATES = {
    "first_load_ends": dt.date(2023, 7, 1),
    "load_date": dt.date(2024, 1, 1),
    "day": dt.date(2024, 3, 15),
    "change_date": dt.date(2024, 6, 1),
    "open_end": dt.date(2025, 12, 31),
}
DATED_JOBS = {
    name: partial(
        job, **{key: DATES[key] for key in DATES.keys() & job.__annotations__.keys()}
    )
    for name, job in JOBS.items()
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(path: Path, table: Table, rows: Sequence[Mapping | tuple]) -> None:
    """Write a staging table to Parquet from tuples or mappings; missing keys become nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [
        dict(zip(table.columns, row)) if isinstance(row, tuple) else row for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_staging(staging_dir: Path, **rows_by_table: Sequence[Mapping | tuple]) -> str:
    """Write a staging directory from rows keyed by table name; omitted tables are empty."""
    for table in STAGING_TABLES:
        write_table(
            staging_dir / f"{table.name}.parquet",
            table,
            rows_by_table.pop(table.name, []),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(staging_dir)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error rarely affects the order."""
    exact_values = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Sequence[tuple]
) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    actual_rows = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows for {len(expected)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, sorted(expected, key=_sort_key)):
        assert actual_row == expected_row or _nearly_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _nearly_equal(actual_row: tuple, expected_row: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual_row, expected_row, strict=True)
    )


def assert_same_tables(actual: Snapshot, expected: Snapshot) -> None:
    """Assert that two snapshots contain the same tables with the same rows."""
    assert actual.manifest.keys() == expected.manifest.keys()
    for name in expected.manifest:
        table = Table(name, {})
        assert_rows_equal(actual.read(table), collect_rows(expected.read(table)))


def run_sql(query: str, input_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query with the staging tables registered as views."""
    connection = duckdb.connect()
    for table in STAGING_TABLES:
        connection.read_parquet(f"{input_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.execute(query)


def assert_matches_sql(df: DataFrame, query: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(query, input_dir)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of the block."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Sum the block's stage metrics on exit: rows ``shuffled`` and ``written``, and peak ``memory``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(status_store.lastStageAttempt, stage_ids):
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.outputRecords()
        metrics["memory"] += stage.peakExecutionMemory()


def overlapped(check: Callable[..., None]):
    """Wrap a check in a fixture that runs a test's selected cases concurrently in a thread pool.

    A single small Spark job leaves most cores idle. The check's arguments are the test's parameters
    and session fixtures. The test calls the fixture with its parameters to wait for its own result.
    """

    @pytest.fixture(scope="module", name=check.__name__)
    def outcomes(request):
        pool = ThreadPoolExecutor(max_workers=5)
        futures = {}
        for item in request.session.items:
            if check.__name__ in item.fixturenames:
                params = item.callspec.params
                fixture_names = (
                    inspect.signature(check).parameters.keys() - params.keys()
                )
                fixture_values = {
                    name: request.getfixturevalue(name) for name in fixture_names
                }
                futures[frozenset(params.items())] = pool.submit(
                    check, **params, **fixture_values
                )
        yield lambda **params: futures[frozenset(params.items())].result()
        pool.shutdown(cancel_futures=True)

    return outcomes
