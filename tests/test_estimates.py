"""Check that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

import random

import pytest

from marketmart import sql_statements
from marketmart.analyses import estimates
from tests.odd_rows import company, price
from tests.support import run_sql, write_staging


@pytest.fixture(scope="module", params=["many values", "odd", "empty"])
def folder(request, odd_dir, empty_dir, tmp_path_factory):
    """Return a staging directory: edge cases, empty, or more values than the sketches retain."""
    if request.param != "many values":
        return {"odd": odd_dir, "empty": empty_dir}[request.param]
    rng = random.Random(8)
    symbols = [f"S{i}" for i in range(40_000)]
    return write_staging(
        tmp_path_factory.mktemp("many"),
        companies=[
            company(s, market_cap=int(rng.lognormvariate(20, 3))) for s in symbols
        ],
        stock_prices=[
            price(
                symbol,
                f"2023-{rng.randint(1, 5)}-09",
                10.0,
                rng.lognormvariate(2.3, 0.1),
            )
            for symbol in rng.choices(symbols, k=100_000)
        ],
    )


def exact(query: str, staging_dir: str) -> list[tuple]:
    return run_sql(
        sql_statements.with_shared_definitions(query), staging_dir
    ).fetchall()


def assert_is_quantile(estimate: float, fraction: float, values: list[float]) -> None:
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (fraction + 0.001) * len(values) + 1
    )
    assert (
        sum(value > estimate for value in values)
        <= (1.001 - fraction) * len(values) + 1
    )


def test_approx_median_cap_is_within_error_bound(spark, folder):
    caps = dict(
        exact(
            "SELECT sector, list(market_cap::DOUBLE) FROM companies GROUP BY 1", folder
        )
    )
    actual = estimates.approx_sector_median_cap(spark, folder).collect()
    assert len(actual) == len(caps)
    for sector, count, median in actual:
        values = [cap for cap in caps[sector] if cap is not None]
        assert count == len(values) and (median is None) == (not values)
        if values:
            assert_is_quantile(median, 0.5, values)


def test_approx_price_move_quantiles_are_within_error_bound(spark, folder):
    query = "SELECT sector, year(trade_date), list(move) FROM facts WHERE move NOTNULL GROUP BY ALL"
    moves = {(sector, year): values for sector, year, values in exact(query, folder)}
    actual = estimates.approx_price_move_quantiles(spark, folder).collect()
    assert len(actual) == len(moves)
    for sector, year, count, *quantiles in actual:
        assert count == len(moves[sector, year]) and quantiles == sorted(quantiles)
        for estimate, fraction in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, fraction, moves[sector, year])


def test_approx_active_symbols_are_within_error_bound(spark, folder):
    query = """
        SELECT grain, date_trunc(grain, trade_date)::DATE, count(*), count(DISTINCT symbol)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM prices)
        WHERE volume > 0 AND symbol NOTNULL AND trade_date NOTNULL GROUP BY ALL
    """
    expected = {
        (grain, start): counts for grain, start, *counts in exact(query, folder)
    }
    actual = estimates.approx_active_symbols(spark, folder).collect()
    assert len(actual) == len(expected)
    for grain, start, row_count, estimate in actual:
        exact_rows, exact_symbols = expected[grain, start]
        assert row_count == exact_rows and abs(estimate - exact_symbols) <= max(
            2, 0.05 * exact_symbols
        )
