"""Test boundary cases of reports and audits against hand-computed expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketmart.jobs import JOBS
from tests.odd_rows import parse_timestamp, company, price, labor_report
from tests.support import assert_rows_equal, collect_rows, write_staging

day = dt.date.fromisoformat
LISTED_COMPANIES = [company(symbol, sector="Fuels", city="Ohio") for symbol in "ABC"]


@pytest.fixture
def staged(spark, tmp_path):
    def stage_tables(**rows_by_table):
        staging_dir = write_staging(
            tmp_path, **({"companies": LISTED_COMPANIES} | rows_by_table)
        )
        return lambda job_name, **options: JOBS[job_name](spark, staging_dir, **options)

    return stage_tables


def test_rolling_window_looks_back_29_days_but_not_30(staged):
    prices = [
        price("A", "2023-01-01", 10.0, 11.0, 1),
        price("A", "2023-01-30", 20.0, 23.0, 3),
        price("A", "2023-01-31", 40.0, 45.0, 1),
    ]
    assert_rows_equal(
        staged(stock_prices=prices)("rolling_vwap_volatility"),
        [
            ("A", day("2023-01-01"), 1, 10.0, None),
            ("A", day("2023-01-30"), 2, 17.5, math.sqrt(2) / 17),
            ("A", day("2023-01-31"), 2, 25.0, math.sqrt(2) / 34),
        ],
    )


def test_volume_spike_requires_full_baseline_and_over_three_times_average_volume(
    staged,
):
    volumes = {
        "A": [100] * 20 + [300],
        "B": [100] * 20 + [301],
        "C": [100] * 19 + [900],
    }
    prices = [
        price(symbol, f"2023-01-{day_of_month}", 10.0, 11.0, volume)
        for symbol, daily_volumes in volumes.items()
        for day_of_month, volume in enumerate(daily_volumes, start=1)
    ]
    spikes_df = staged(stock_prices=prices)("volume_spike_days")
    assert_rows_equal(spikes_df, [("B", day("2023-01-21"), 301, 100.0, 0.1)])


def test_calendar_gaps_exclude_weekends_and_non_trading_days(staged):
    # January 6 is a Friday, and no symbol trades on January 11.
    days = {"A": [6, 9, 10, 12], "B": [6, 12], "C": [7]}
    prices = [
        price(symbol, f"2023-01-{n}", 1.0, 1.0) for symbol in days for n in days[symbol]
    ]
    gaps_df = staged(stock_prices=prices)("price_calendar_gaps")
    assert collect_rows(gaps_df) == [("B", day("2023-01-06"), day("2023-01-12"), 2)]


def test_top_movers_use_latest_price_and_break_ties_by_symbol(staged):
    closes = {"A": 15.0, "B": 11.0, "C": 11.0, "unlisted": 19.0}
    prices = [
        price(symbol, "2023-01-02", 10.0, close) for symbol, close in closes.items()
    ]
    prices.append(price("A", "2023-01-02", 10.0, 8.0, received="2023-02-01"))
    movers_df = staged(stock_prices=prices)("daily_top_movers", n=1).drop("trade_date")
    assert collect_rows(movers_df) == [("down", 1, "A", -20.0), ("up", 1, "B", 10.0)]


def test_labor_report_is_effective_from_its_report_date(staged):
    days = ("2022-12-31", "2023-01-31", "2023-02-01")
    prices = [price("A", date, 100.0, 106.0) for date in days] + [
        price("B", days[2], 100.0, 105.0)
    ]
    labor = [
        labor_report("Ohio", "2023-01-01", 3.0),
        *(labor_report("Ohio", days[2], r) for r in (4.0, 5.0)),
    ]
    events_df = staged(stock_prices=prices, labor_stats=labor)(
        "event_local_unemployment"
    )
    expected = list(zip(map(day, days), [None, 3.0, 4.5]))
    assert collect_rows(events_df, "event_date", "unemployment_rate") == expected


def test_unemployment_trend_does_not_fill_missing_months(staged):
    rates = {
        "2022-01-01": 2.0,
        "2022-03-01": 4.0,
        "2023-01-01": 6.0,
        "2023-02-01": 11.0,
    }
    labor = [labor_report("Ohio", month, rate) for month, rate in rates.items()]
    trend_df = staged(labor_stats=labor)("area_unemployment_trend").drop(
        "state_area", "month_start"
    )
    expected = [
        (2.0, None, 2.0, 1),
        (4.0, None, 3.0, 2),
        (6.0, 2.0, 5.0, 2),
        (11.0, None, 7.0, 3),
    ]
    assert_rows_equal(trend_df, expected)


def test_lag_correlation_detects_prices_leading_unemployment_by_one_month(staged):
    # Prices rise by 1, 3 and 2 percent. One month later, unemployment rises by 1, 3 and 2 points.
    prices = [
        price("A", f"2023-{n}-15", 100.0, c)
        for n, c in enumerate([101.0, 103.0, 102.0], 1)
    ]
    labor = [
        labor_report("Ohio", f"2023-{n}-1", None, 100, u)
        for n, u in enumerate([5, 6, 9, 11], 1)
    ]
    run_job = staged(stock_prices=prices, labor_stats=labor)
    correlations_df = run_job("sector_unemployment_lag_correlation", max_lag=3).drop(
        "sector"
    )
    assert_rows_equal(
        correlations_df, [(0, 2, -1.0), (1, 3, 1.0), (2, 2, -1.0), (3, 1, None)]
    )


def test_headquarters_history_is_open_ended_and_effective_from_move_date(staged):
    moves = [
        (1, "A", "Iowa", parse_timestamp("1999-05-01T12:00")),
        (2, "A", "Iowa", parse_timestamp("2000-01-01")),
        (3, "A", "Ohio", parse_timestamp("2031-01-01")),
    ]
    days = ("1999-04-30", "1999-05-01", "2040-01-01")
    rates = {"Ohio": 3.0, "Iowa": 6.0}
    labor = [
        labor_report(area, date, rate) for date in days for area, rate in rates.items()
    ]
    run_job = staged(headquarters_moves=moves, labor_stats=labor)
    history_df = run_job("company_headquarters_history").filter("symbol = 'A'")
    assert collect_rows(
        history_df, "version_no", "headquarters", "valid_from", "valid_to"
    ) == [
        (1, "Ohio", None, day("1999-05-01")),
        (2, "Iowa", day("1999-05-01"), day("2031-01-01")),
        (3, "Ohio", day("2031-01-01"), None),
    ]
    expected = zip(map(day, days), [3, 3, 3], [0, 1, 1], [3.0, 4.0, 3.0])
    assert_rows_equal(
        run_job("sector_unemployment_as_of").drop("sector"), list(expected)
    )


def test_link_audits_report_linked_and_unlinked_companies(staged):
    run_job = staged(
        companies=[
            company("A", "Exact Name", "Fuels", "Coal"),
            company("B", "SHOUTED NAME", "Fuels", "Gas"),
            company("C", "No Sector", None, "Orphans"),
            company("D", None, "Fuels", None),
        ]
    )
    assert collect_rows(run_job("audit_link_counts")) == [(4, 1, 2, 2)]
    assert collect_rows(run_job("audit_linked_sample", n=1)) == [
        ("A", "Exact Name", "Coal")
    ]
    assert collect_rows(run_job("audit_unlinked_companies")) == [
        (2, "B", "Shouted Name", True),
        (3, "C", "No Sector", False),
        (4, "D", None, False),
    ]
    assert collect_rows(run_job("audit_unmatched_industries")) == [
        ("Orphans", 1),
        (None, 1),
    ]


def test_sigma_clipping_keeps_values_at_exactly_three_standard_deviations(staged):
    prices = [
        price(f"S{tenths}", None, 0.0, change)
        for tenths in range(1, 41)
        for change in [0.0] * 17 + [tenths / 10, -tenths / 10]
    ]
    clipped_df = staged(stock_prices=prices)("risk_volatility_clipped")
    assert collect_rows(clipped_df, "kept_rows", "removed_rows") == [(19, 0)] * 40
