"""Check each job that has a reference SQL query against it on sample, edge-case and empty data."""

from __future__ import annotations

import pytest

from marketmart import sql_statements
from tests.support import DATED_JOBS, assert_matches_sql, overlapped, sample_data_dir

STATEMENTS = sql_statements.load()


@overlapped
def compare_with_sql(spark, odd_dir, empty_dir, name, tables):
    staging_dir = {
        "sample": sample_data_dir("sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }[tables]
    assert_matches_sql(
        DATED_JOBS[name](spark.newSession(), staging_dir), STATEMENTS[name], staging_dir
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(compare_with_sql, name, tables):
    compare_with_sql(name=name, tables=tables)
