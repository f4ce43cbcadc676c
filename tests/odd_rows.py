"""Small staging tables covering edge cases that are rare in production feeds.

All companies, areas and malformed records here are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import random

from marketmart.sources.feeds import COMPANY_FEED, LABOR_FEED


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def company(
    symbol, long_name=None, sector=None, industry=None, city=None, **others
) -> dict:
    name_fields = {"symbol": symbol, "long_name": long_name, "short_name": long_name}
    return name_fields | {"sector": sector, "industry": industry, "city": city} | others


def price(
    symbol, day, open_price, close_price, volume=100, received="2023-01-01"
) -> tuple:
    return symbol, day, open_price, close_price, volume, parse_timestamp(received)


def labor_report(
    area, day, rate, labor_force=100, unemployment=10, fips_code="01"
) -> tuple:
    return fips_code, area, day, 1000, labor_force, 90, unemployment, rate


def correction(
    correction_id, symbol, day, open_price, close_price, issued_at, volume=100
) -> tuple:
    return (
        correction_id,
        symbol,
        day,
        open_price,
        close_price,
        volume,
        parse_timestamp(issued_at),
    )


def _company_metrics(
    exchange_name, market_cap, revenue_growth, fulltime_employees=None
) -> dict:
    return {
        "exchange_name": exchange_name,
        "market_cap": market_cap,
        "revenue_growth": revenue_growth,
        "fulltime_employees": fulltime_employees,
    }


_ASH_COMPANY = company(
    "AAA", "Ash Inc.", "Technology", "Chips", "Ohio"
) | _company_metrics("NYQ", 10**12, 1.005, 7)

COMPANIES = [
    _ASH_COMPANY,
    _ASH_COMPANY,
    company(
        "AAA",
        " a&b CO-OP 3M x.com ",
        "Fuels",
        "chips ",
        "Iowa",
        **_company_metrics("NYQ", 5, -1.005),
    ),
    company(
        "AAA-B",
        "ASH INC.",
        None,
        "Orphans",
        "Ohio",
        **_company_metrics("NYQX", None, 999.995, 2),
    ),
    company("BBB", "birch\tØRNEBY société", "Healthcare", "Chips", "ohio", ebitda=-4),
    company(
        "CCC",
        None,
        "Healthcare",
        "Pills",
        "Utah",
        **_company_metrics("", 2 * 10**11, 999.994),
    ),
    company("DDD", "", "", "", "", **_company_metrics("N", 0, 0.0)),
    company(
        "EEE",
        "  ",
        "Healthcare",
        "x" * 256,
        "Iowa",
        **_company_metrics("NYQ", 0, None, 2**31 - 1),
    ),
    company(
        "FLAT",
        "𝒜 Astral",
        "￮",
        "Pills",
        None,
        **_company_metrics("N", 0, 0.125, 2**31 - 1),
    ),
    company(
        "LONG",
        "Long Run",
        "𝒜",
        "Pills",
        "Iowa",
        **_company_metrics("NMS", 2**53 + 1, 0.125),
    ),
    company("", "Nameless", "Void", None, "Utah"),
    company(
        None,
        "Ash Inc.",
        "Technology",
        "Boards",
        "Ohio",
        **_company_metrics(None, 10**12, 5.0),
    ),
    company(None),
]

NEW_LISTINGS = [
    company(
        "AAA", "Chain 1", "Space", "Chips", "Iowa", **_company_metrics("NYQ", 9, 0.1)
    ),
    company(
        "N1",
        "chain 1 ",
        "Space",
        "Rockets",
        "Ohio",
        **_company_metrics("NYQ2", None, 0.1),
    ),
    company(
        "N1", "Chain 2", "Fuels", "Rockets", "Iowa", **_company_metrics("NYQ2", 3, 0.2)
    ),
    company(
        "N2", "CHAIN 2", None, "Unplaced", None, **_company_metrics("ZRH", None, None)
    ),
    company("N2", None, None, None, "Utah"),
    company(
        "ZZZ",
        "late lister",
        "Fuels",
        "Chips",
        "Ohio",
        **_company_metrics("NYQ", 4, 0.3),
    ),
    company(
        "ZZZ",
        "late lister",
        "Fuels",
        "Chips",
        "Ohio",
        **_company_metrics("NYQ", 4, 0.3),
    ),
    company("N3", " "),
    company(None, "Long Run", "Ghosts", "Sheets"),
]


def _long_price_history() -> list[tuple]:
    """Generate enough history for trailing windows, with gaps, spikes, duplicate dates and mistyped closes."""
    rng, rows = random.Random(7), []
    for offset in range(150):
        day = dt.date(2022, 10, 1) + dt.timedelta(offset)
        for symbol in ("LONG", "EEE"):
            for _ in range(rng.choice([0, 1, 1, 1, 3])):
                open_price = round(rng.uniform(90, 110), 2)
                close_price = round(
                    open_price * rng.gauss(1, 0.03) * rng.choice([1] * 40 + [10]), 2
                )
                volume = rng.randrange(1000, 2000) * rng.choice([1] * 15 + [9])
                rows.append(
                    price(symbol, str(day), open_price, close_price, volume, str(day))
                )
    return rows


STOCK_PRICES = [
    price("AAA", "2023-01-02", 100.0, 110.0, 1000),
    price("AAA", "2023-01-02", 100.0, 110.0, 1000),
    price("AAA", " 2023-1-2 ", 100.0, 111.0, None, "2023-07-01"),
    price("AAA", "2023-01-03", 100.0, 105.0, 3001, "2023-06-30T23:59:59.999999"),
    price("AAA", "2023-01-04", 200.0, 201.0, 1000, "2023-01-31T23:59:59"),
    price("AAA", "2023-01-07", None, 100.0, 5001, "2023-02-01"),
    price("AAA", "2022-12-30", 200.0, 202.01, None),
    price("AAA", "2021-06-01", 200.0, 197.99, None),
    price("AAA", "2000-01-01", -5.0, 5.0, None),
    price("AAA", "2030-12-31", 1000.0, 999.99, None),
    *[
        price("AAA", day, 10.0, 12.0)
        for day in ("1999-12-31", "2031-01-01", "0001-01-01", None)
    ],
    *[
        price("AAA", day, 10.0, 12.0)
        for day in ("2023-02-29", "2023-01", "2023-01-05 x", "")
    ],
    *[
        price("AAA", day, 10.0, 12.0)
        for day in ("0000-01-01", "2023-01-05\n", "\t2023-01-05")
    ],
    price("BBB", "2023-01-02", 50.0, 49.0, None),
    price("BBB", "2019-05-05", None, None, None),
    price("CCC", "2023-01-02", 0.0, 1.0, 0),
    price("CCC", "2023-01-03", 2.0, -1.0, 0),
    price("DDD", "2023-01-02", 10.0, 11.0, 5),
    price("DDD", "2023-01-03", 10.0, 12.0, -5, "2023-08-01"),
    *[price("FLAT", f"2023-01-{day}", 10.0, 10.1, day) for day in range(1, 29)],
    price("ZZZ", "2023-01-02", 10.0, 12.0),
    price("aaa", "2023-01-02", 10.0, 12.0),
    price("AAA ", "9999-12-31", 10.0, 12.0),
    price("", "2023-01-02", 10.0, 12.0),
    price("S" * 51, "2023-01-02", 10.0, 10.0),
    price(None, "2023-01-02", 10.0, 12.0),
    price(None, None, 10.0, 13.0),
    *_long_price_history(),
]

LABOR_STATS = [
    labor_report("Ohio", "1976-01-01", 5.145),
    labor_report("Ohio", "1976-01-01", 5.145),
    labor_report("Ohio", " 1976-1-1", 1.005, labor_force=101),
    labor_report("Ohio", "2023-01-02", 4.0, labor_force=101),
    labor_report("Ohio", "2023-01-03", 9.0, labor_force=None),
    labor_report("Ohio", "n/a", None, labor_force=None, fips_code="01234567890"),
    labor_report("Iowa", "1976-01-01", 99.95, labor_force=2**31 - 1),
    labor_report("Iowa", "1976-01-01", None, labor_force=2**31 - 1),
    *[
        labor_report("Iowa", f"2022-{m}-01", 3 + m / 8, unemployment=m * m % 17)
        for m in range(1, 13)
    ],
    *[
        labor_report("Iowa", f"2023-{m}-01", 6 - m / 4, unemployment=m * 5 % 7)
        for m in (1, 2, 3, 5, 6)
    ],
    labor_report("Iowa", "2023-02-15", 7.25),
    labor_report("Iowa", "2023-02-20", None),
    labor_report("Iowa", "2031-01-01", 1.0),
    labor_report("Utah", "1976-01-01", 999.995),
    labor_report("Utah", "2021-06-01", -2.675, labor_force=0),
    labor_report("", "1976-01-01", 0.0),
    labor_report("A" * 256, None, 1.0),
    labor_report(None, "1976-01-01", 3.0),
]

HEADQUARTERS_MOVES = [
    (3, "AAA", "Reno", parse_timestamp("2024-03-01")),
    (2, "AAA", "Waco", parse_timestamp("2024-03-01")),
    (9, "AAA", "Erie", parse_timestamp("2024-02-01")),
    (3, "AAA", "Reno", parse_timestamp("2024-03-01")),
    (4, "BBB", None, parse_timestamp("2024-01-05")),
    (5, "bbb", "Kent", parse_timestamp("2024-05-01")),
    (6, None, "Kent", parse_timestamp("2024-05-01")),
    (7, "N1", "Utah", parse_timestamp("2024-05-01")),
    (8, "CCC", "Utah", parse_timestamp("2024-05-01")),
]

PRICE_CORRECTIONS = [
    correction(5, "AAA", "2023-01-02", 100.0, 111.0, "2024-01-10", volume=7),
    correction(4, "AAA", "2023-1-2", 100.0, 120.0, "2024-03-15T08:00"),
    correction(4, "AAA", "2023-1-2", 100.0, 120.0, "2024-03-15T08:00"),
    correction(6, "AAA", "2023-01-02", 100.0, 100.1, "2024-03-15T08:00"),
    correction(1, "AAA", "2023-01-02", 100.0, 111.0, "2024-04-01", volume=None),
    correction(7, "AAA", "2023-01-03", 100.0, 100.0, "2024-03-16"),
    correction(8, "AAA", "2023-01-03", None, 90.0, "2024-05-01"),
    correction(9, "AAA", "2023-01-04", -200.0, 230.0, "2024-01-01"),
    correction(10, "BBB", "2023-01-02", 0.0, 49.0, "2024-02-01"),
    correction(11, "ZZZ", "2023-01-02", 10.0, 15.0, "2023-12-01"),
    correction(12, "NEW", "2031-05-05", 10.0, 15.0, "2024-05-01"),
    correction(13, None, "2023-01-02", 10.0, 15.0, "2024-02-01"),
    correction(14, "AAA", "2023-02-29", 10.0, 15.0, "2024-02-01"),
]

PRICE_HEADER = "Date,Symbol,Close,High,Low,Open,Volume"
COMPANY_HEADER = ",".join(field.header for field in COMPANY_FEED.fields)
LABOR_HEADER = ",".join(field.header for field in LABOR_FEED.fields)

_FILES = {
    ("prices", "p1.csv"): [
        PRICE_HEADER,
        "2024-01-02,AAA,11.5,junk,,10,100",
        "2024-01-02,AAA,11.5,junk,,10,100",
        '" 2024-1-3 "," A""A,A ","-1.50","","", 007 ,"9223372036854775807"',
        ",,,,,,",
        " , ,  ,,, , ",
        "2024-01-02,AAA,1,,,1,9223372036854775808",
        *[
            f"2024-01-02,AAA,{n},,,1,1"
            for n in ("NaN", "1e3", "+1", ".5", "5.", "1d", "٣", "\t1")
        ],
        "2024-01-02,AAA,1,,,1,1.0",
        "2024-02-30,AAA,1,,,1,1",
        "2024-01-02,AAA,1,,,1,1,",
        "2024-01-02,AAA,1",
        '2024-01-02,AAA,1,,,1,"1',
        '2024-01-02,A"A,1,,,1,1',
        '2024-01-02,"A"A,1,,,1,1',
        "2024-01-02,A\nA,1,,,1,1",
        " ",
        "",
        None,
    ],
    ("prices", "header_only.csv"): ["Day,Ticker"],
    ("companies", "c1.csv"): [
        None,
        'NEW, new ,"New, Inc.",Fuels,"",NYQ,Ohio, 12 ,"Says ""hi"",\r\nthen\nleaves \\",5,-3,-0.25',
        'BIG,,,,,,,,"' + 'a ""long"" text, ' * 20_000 + '",,,',
        "NEW,,,,,,,2147483648,,,,",
        'NEW,,,,,,,"1,000",,,,',
        'NEW,,,,,,,1,"cut off, inside',
    ],
    ("labor", "p1.csv"): [
        "FIPS Code",
        '007,Ohio,2024-01-01," 1,234,567 ","1,0",",",-4,3.125',
        ",,,,,,,",
        "08,Texas,2024-1-1,1,1,1,1,1000",
        '007,Ohio,2024-01-01,"2,147,483,648",1,1,1,1',
        '007,Ohio,2024-01-01,1,1,1,1,"3,5"',
    ],
    ("companies", "c2.csv"): [
        COMPANY_HEADER,
        "ZZZ,,z,Fuels,Gas,,,,,,,",
        "AAA,,known,,,,,,,,,",
    ],
    ("labor", "l2.csv"): [
        LABOR_HEADER,
        "007,Ohio,2024-04-01,9,8,7,1,2.5",
        "08,Texas,,,,,,1000",
    ],
    ("weather", "w.csv"): ["Day,Rain", "2024-01-01,3", ""],
}

_LATER_FILES = {
    ("prices", "p1.csv"): [
        PRICE_HEADER,
        "2024-01-02,AAA,11.5,,,11,1",
        "2023-1-2,AAA,9,,,10,1",
    ],
    ("prices", "in/p1.csv"): [
        "Date,Symbol,Open,High,Low,Close,Volume",
        "2024-01-02,AAA,1,,,2,3",
    ],
    ("labor", "l2.csv"): [
        LABOR_HEADER,
        "007,Ohio,2024-04-01,9,8,7,1,2.5",
        "9,Reno,2024-4-1,,,,,7",
    ],
}


def make_landing_rows(files: dict) -> list[tuple]:
    """Build landing table rows from raw records keyed by feed and file name."""
    records = [
        (*file_key, *record)
        for file_key, raw_records in files.items()
        for record in enumerate(raw_records)
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


EDGE_CASE_ROWS = {
    "companies": COMPANIES,
    "new_listings": NEW_LISTINGS,
    "stock_prices": STOCK_PRICES,
    "labor_stats": LABOR_STATS,
    "headquarters_moves": HEADQUARTERS_MOVES,
    "price_corrections": PRICE_CORRECTIONS,
    "landing_records": make_landing_rows(_FILES),
    "later_landing_records": make_landing_rows(_LATER_FILES),
}
