"""Test incremental runs: jobs that get new input on a rerun or read a table another job wrote.

The expected rows are computed by hand. All companies and malformed records are synthetic.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketmart.plans.companies import COMPANY_EDITS
from marketmart.plans.ingest import LOADED_FILES
from marketmart.sources import tables
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.runner import InputFileChangedError
from tests.odd_rows import PRICE_HEADER, parse_timestamp, company, price
from tests.support import DATED_JOBS, overlapped, collect_rows, write_staging

DAY, NEXT_DAY = "2023-01-02", "2023-01-03"
ASH_COMPANY = company(
    "A", "Ash", "Fuels", "Coal", "Ohio", market_cap=10, exchange_name="X"
)


class WarehouseHarness:
    """A warehouse and a staging directory whose tables can be overwritten between job runs."""

    def __init__(self, spark, staging_dir):
        self.spark = spark
        self.folder = staging_dir
        self.staged = {}
        self.warehouse = Warehouse(spark, staging_dir / "warehouse")
        self.stage(companies=[ASH_COMPANY])

    def stage(self, **rows_by_table) -> None:
        self.staged |= rows_by_table
        write_staging(self.folder, **self.staged)

    def run(self, name: str, **options):
        return DATED_JOBS[name](
            self.spark, str(self.folder), self.warehouse.root, **options
        )

    def rows(self, table: tables.Table, *columns: str) -> list[tuple]:
        return collect_rows(self.warehouse.read(table), *columns)

    def deliver(self, name: str, *lines: str) -> str:
        path = self.folder / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
        return str(path.parent)


def csv_files_are_known_by_path_and_a_wrong_header_is_not_posted(site):
    def make_price_line(volume: int) -> str:
        return f"{DAY},A,11,,,10,{volume}"

    swapped_header = PRICE_HEADER.replace("Close,High,Low,Open", "Open,High,Low,Close")
    site.deliver("day2/exchanged.csv", swapped_header, make_price_line(9))
    for name, *volumes in [
        ("day1/p.csv", 1),
        ("day2/p.csv", 1, 2),
        ("day1/p.csv", 1, 1, 3),
    ]:
        csv_dir = site.deliver(name, PRICE_HEADER, *map(make_price_line, volumes))
        fact_df = site.run("fact_stock_post_delivery", csv_dir=csv_dir)
    assert collect_rows(fact_df, "volume") == [(1,), (1,), (1,), (2,), (3,)]
    assert site.rows(
        LOADED_FILES, "load_no", "accepted", "header_as_declared", "was_known"
    ) == [
        (1, 1, True, False),
        (2, 1, False, False),
        (2, 2, True, False),
        (3, 2, True, True),
    ]


def the_rest_of_a_half_landed_file_is_taken_and_its_header_releases_it(site):
    lines = [PRICE_HEADER, *[f"{DAY},A,11,,,10,7"] * 3]
    records = [
        (line_no, "prices", "p.csv", line_no, line)
        for line_no, line in enumerate(lines)
    ]
    for batch, expected_count in [
        (records[1:2], 0),
        (records[:3], 2),
        (records[2:], 3),
    ]:
        site.stage(landing_records=batch)
        assert site.run("fact_stock_post_delivery").count() == expected_count
    assert site.run("ingest_price_files").count() == 3


def a_stream_catches_up_after_a_reload_and_refuses_a_changed_file(site):
    move = (1, "A", "Reno", parse_timestamp("2024-03-01"))
    site.stage(headquarters_moves=[move])
    for _ in range(2):
        site.run("dim_company_load")
        assert collect_rows(site.run("stream_headquarters_scd1")) == [("A", "Reno", 1)]
    site.stage(
        headquarters_moves=[move, (2, "A", "Waco", parse_timestamp("2024-04-01"))]
    )
    with pytest.raises(InputFileChangedError):
        site.run("stream_headquarters_scd1")


def an_edit_by_hand_changes_one_row_and_is_logged(site):
    site.stage(
        companies=[ASH_COMPANY, ASH_COMPANY], stock_prices=[price("A", DAY, 10.0, 11.0)]
    )
    edited_df = site.run("company_manual_edit", company_ids=[7, 2], headquarters="Erie")
    assert collect_rows(edited_df) == [
        (1, "A", "Ohio", "Ohio"),
        (2, "A", "Ohio", "Erie"),
    ]
    assert site.rows(COMPANY_EDITS) == [(2, "Erie", 1), (7, "Erie", 0)]

    event_key = {"event_name": "A", "event_date": dt.date.fromisoformat(DAY)}
    events_df = site.run(
        "event_manual_revision",
        event_id=1,
        open_price=10.0,
        close_price=10.1,
        **event_key,
    )
    expected = [(1, "High Impact", False), (2, "Moderate Impact", True)]
    assert collect_rows(events_df, "event_id", "impact", "is_current") == expected


@overlapped
def play(spark, tmp_path_factory, story):
    story(WarehouseHarness(spark.newSession(), tmp_path_factory.mktemp("site")))


@pytest.mark.parametrize(
    "story",
    [
        csv_files_are_known_by_path_and_a_wrong_header_is_not_posted,
        the_rest_of_a_half_landed_file_is_taken_and_its_header_releases_it,
        a_stream_catches_up_after_a_reload_and_refuses_a_changed_file,
        an_edit_by_hand_changes_one_row_and_is_logged,
    ],
)
def test_jobs_in_sequence(play, story):
    play(story=story)
