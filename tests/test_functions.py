"""Test column expressions against expected values computed by hand or in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from marketmart.functions import numbers
from marketmart.functions.dates import parse_date
from marketmart.functions.fields import parse_value, split_record
from marketmart.functions.prices import STAGED_PRICE_COLUMNS, impact, risk_level
from marketmart.functions.text import clean_name, match_key
from marketmart.plans.calendar import build_time_dimension
from tests.support import make_df


def evaluate(spark, function, data_type, values) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_cases(spark, function, data_type, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, data_type, cases))) == cases


def test_clean_name_capitalizes_after_any_punctuation(spark):
    cases = {
        " a&b CO-OP 3M x.com ": "A&B Co-Op 3m X.Com",
        "o'NEIL_ØRNEBY\tsociété": "O'Neil_Ørneby\tSociété",
        "\u00a0kept\u00a0": "\u00a0Kept\u00a0",
        "ⓐⒷ": "ⓐⒷ",
        "": "",
        None: None,
    }
    assert_cases(spark, clean_name, "string", cases)


def test_match_key_ignores_only_case_and_surrounding_spaces(spark):
    assert_cases(spark, match_key, "string", {"  a  é ": "A  É", "\ta": "\tA"})


def test_parse_date_accepts_only_valid_year_month_day_dates(spark):
    invalid = [
        "2023-02-29",
        "2020",
        "2020-05",
        "2020-05-06 x",
        "20-1-5",
        "0000-01-01",
        "2020-1-5\n",
    ]
    cases = {" 2020-1-5 ": dt.date(2020, 1, 5), "2024-02-29": dt.date(2024, 2, 29)}
    assert_cases(
        spark, parse_date, "string", cases | dict.fromkeys([*invalid, "", None])
    )


def test_to_decimal_rounds_string_representation_and_overflows_to_null(spark):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        999.995: None,
        1e300: None,
    }
    assert_cases(spark, lambda value: numbers.to_decimal(value, 5, 2), "double", cases)


def test_to_hundredths_matches_decimal_rounding_near_and_far_from_ties(spark):
    rng = random.Random(1)
    ties = [(rng.randrange(-(10**7), 10**7) + 0.5) / 100 for _ in range(300)]
    values = [
        tie + offset
        for tie in ties
        for offset in (0, 1e-12, -1e-12, -1e-9, 2e-5, -2e-5)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 14) for _ in range(2000)]

    def round_half_up(value: float) -> float:
        pre_rounded = Decimal(repr(value)).quantize(Decimal("1e-10"), ROUND_HALF_UP)
        return float(pre_rounded.quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert evaluate(spark, numbers.to_hundredths, "double", values) == list(
        map(round_half_up, values)
    )


def test_to_hundredths_does_not_return_negative_zero(spark):
    (zero,) = evaluate(spark, numbers.to_hundredths, "double", [-0.001])
    assert math.copysign(1, zero) == 1


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([2, 3], 3),
        ([-2, -3], -3),
        ([1, 1, 2], 1),
        ([2**63 - 1, 2**63 - 2], 2**63 - 1),
        ([None], None),
    ],
)
def test_integer_mean_is_exact(spark, values, mean):
    assert evaluate(spark, numbers.integer_mean, "bigint", values) == [mean]


def test_decimal_mean_does_not_round_up_just_below_tie(spark):
    def mean(total):
        return numbers.decimal_mean(total, lit(10**9), 2)

    cases = {
        Decimal("4999999.99"): Decimal("0.00"),
        Decimal("-5000000.00"): Decimal("-0.01"),
    }
    assert_cases(spark, mean, "decimal(32,2)", cases)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 1.0), (3.0, 2.0), (5.0, 3.0), (None, 9.0)], (1.0, 2.0)),
        ([(0.1, 1.0), (0.1, 2.0), (7.0, None)], (None, 0.0)),
        ([(1.0, 0.1), (2.0, 0.1)], (None, None)),
        ([(1.0, 1.0)], (None, None)),
    ],
)
def test_correlation_and_slope_are_never_nan(spark, pairs, expected):
    y, x = col("y"), col("x")
    df = make_df(spark, "y double, x double", pairs)
    actual = df.agg(numbers.correlation(y, x), numbers.slope(y, x)).first()
    assert tuple(actual) == pytest.approx(expected)


def test_tier_upper_bounds_are_inclusive(spark):
    tiers = {0.005: "Low Impact", 0.05: "Moderate Impact", 0.051: "High Impact"}
    assert_cases(spark, impact, "double", tiers)
    assert_cases(
        spark,
        risk_level,
        "double",
        {None: "Low", 0.01: "Low", 0.02: "Moderate", 0.021: "High"},
    )


def test_vwap_and_volatility_of_short_price_history(spark):
    prices = [
        (100.0, 110.0, 1000),
        (100.0, 105.0, 3000),
        (200.0, 201.0, 1000),
        (None, 100.0, 5000),
    ]
    prices_df = make_df(
        spark, "open_price double, close_price double, volume bigint", prices
    )
    vwap, volatility = prices_df.agg(
        STAGED_PRICE_COLUMNS.vwap(), STAGED_PRICE_COLUMNS.volatility()
    ).first()
    assert vwap == 60
    assert volatility == pytest.approx(0.034955, abs=1e-6)


def test_time_dimension_has_iso_weeks_sunday_as_zero_and_padded_names(spark):
    time_dim_df = build_time_dimension(spark)
    row = time_dim_df.filter("date = '2023-01-01'").drop("date").first()
    assert time_dim_df.count() == 11_323
    assert tuple(row) == (8402, 2023, 1, 1, 1, 52, 0, "January  ", "Sunday   ", True)


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('ab ,"\n\r\\é𝒜', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(500)
    ]

    def to_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(spark, split_record, "string", list(map(to_csv_record, records)))
        == records
    )


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Synthetic malformed records.
    assert_cases(
        spark,
        split_record,
        "string",
        dict.fromkeys(['a,"b', 'a"b,c', '"a"b,c', ' "a"', "a\nb"]),
    )


def test_parse_value_accepts_only_plain_in_range_numbers(spark):
    double_cases = {"-01.50": -1.5} | dict.fromkeys(
        ["NaN", "1e3", "+1", ".5", "5.", "1d", "9" * 400]
    )
    assert_cases(
        spark, lambda text: parse_value(text, "double"), "string", double_cases
    )
    int_cases = {"-2147483648": -(2**31), "2147483648": None, "1.0": None}
    assert_cases(spark, lambda text: parse_value(text, "int"), "string", int_cases)
