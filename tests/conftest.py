"""Shared fixtures for the Spark session, warehouse and staging directories."""

from __future__ import annotations

import pytest

from marketmart.session import get_spark_session
from marketmart.sources.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_staging


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_staging(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_staging(tmp_path_factory.mktemp("empty"))
