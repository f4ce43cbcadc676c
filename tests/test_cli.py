"""Tests for the command-line interface."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from marketmart.cli import build_parser, main
from marketmart.jobs import JOBS


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (build_parser().format_help(), readme):
        assert [name for name in JOBS if name not in text] == []


def test_writes_output_and_raises_if_path_exists(spark, odd_dir, tmp_path):
    args = ["top_revenue_growth", odd_dir, "--n", "2", "--output", f"{tmp_path}/top"]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    top_rows = spark.read.parquet(f"{tmp_path}/top").orderBy("rank_no").collect()
    assert [row.symbol for row in top_rows] == ["AAA-B", "CCC"]
