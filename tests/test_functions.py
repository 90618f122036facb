"""Tests for column expressions, using Python's exact arithmetic and `csv` module as reference implementations."""

import csv
import io
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.functions import dates, money, parsing
from tallylake.functions.identity import mask_id
from tallylake.functions.text import truncate_text
from tallylake.settings import Settings
from tallylake.sources.inputs import from_records
from tests.support import at, sha256, spark_settings, collect_tuples

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, arg_types, rows):
    """Apply a column function to each row of arguments and collect the results."""
    names = [f"arg{index}" for index in range(len(arg_types))]
    df = from_records(
        spark,
        [dict(zip(names, row)) for row in rows],
        ", ".join(map(" ".join, zip(names, arg_types))),
    )
    return [
        value
        for (value,) in collect_tuples(
            df.select(column_fn(*map(F.col, names)).alias("result"))
        )
    ]


def assert_parses_as(spark, column_fn, expected):
    assert (
        dict(
            zip(
                expected,
                evaluate(spark, column_fn, ["string"], [(text,) for text in expected]),
            )
        )
        == expected
    )


def round_half_away(value, scale):
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_parses_only_valid_decimals(spark, ansi):
    valid_cases = {
        "1.25E7": "12500000",
        " 3.5 ": "3.5",
        "-0.125": "-0.13",
        "+.005": "0.01",
        "5.": "5",
        "1e0002": "100",
        "0e50": "0",
        "1e-999999999": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid_cases = [
        None,
        "",
        ".",
        "n/a",
        "12,5",
        "1d",
        "\t3",
        "3\n",
        "１２",
        "NaN",
        "1e16",
        "1e99999",
        "9" * 30 + "e-1",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_cases)
    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parses_as(spark, parsing.money, expected)


def test_whole_number_accepts_at_most_six_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "1.0", "1234567", "0000001", "1 2", "\t1", "٣", "-"]
    )
    assert_parses_as(
        spark,
        parsing.whole_number,
        {"1": 1, " +007 ": 7, "-999999": -999_999} | invalid_cases,
    )


def test_iso_date_requires_valid_yyyy_mm_dd(spark):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-29",
            "2025-1-2",
            "2025-01",
            "2025-01-02 ",
            "2025-01-02T00",
            "0000-01-01",
        ]
    )
    assert_parses_as(
        spark, parsing.iso_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_extract_json_rate_rounds_exactly_and_requires_valid_json(spark):
    expected = {
        '{"USD": 1.1234567849999999999999}': Decimal("1.12345678"),
        '{"USD": 1.123456785}': Decimal("1.12345679"),
        '{"USD": "1.5", "GBP": {"a": 1}}': Decimal("1.5"),
        **dict.fromkeys(
            [
                '{"usd": 1}',
                '{"USD": true}',
                '{"USD": 1',
                '{"USD": 1} x',
                '{"USD": 1}, {}',
                "{'USD': 1}",
            ]
        ),
    }
    assert_parses_as(
        spark, lambda text: parsing.extract_json_rate(text, F.lit("USD")), expected
    )


@few_examples
@given(
    rows=st.lists(
        st.lists(st.text('a", \\é$1', max_size=5), min_size=2, max_size=5), min_size=20
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    parsed_rows = evaluate(
        spark,
        lambda line: F.transform(parsing.split_csv_line(line), parsing.unquote),
        ["string"],
        lines,
    )
    assert parsed_rows == rows


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'a""' * 100_000 + '",b'
    assert evaluate(
        spark,
        lambda text: parsing.unquote(parsing.split_csv_line(text)[0]),
        ["string"],
        [(line,)],
    ) == ['a"' * 100_000]


def test_conversion_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    rows = [
        (Decimal(amount), Decimal("1.03"))
        for amount in ("1.50", "-1.50", "9999999999999999.99")
    ]
    converted = evaluate(
        spark, money.convert, [parsing.MONEY_TYPE, parsing.RATE_TYPE], rows
    )
    assert converted == [Decimal("1.55"), Decimal("-1.55"), None]


@few_examples
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-(10**24), 10**24)),
        min_size=30,
    )
)
def test_rounded_ratio_is_exact_without_double_rounding(spark, pairs):
    edge_cases = [(201, 2_000_000), (4_999_999_999, 10**16), (-1, 2_000_000), (1, 0)]
    cent_pairs = pairs + edge_cases
    rows = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cent_pairs
    ]
    actual = evaluate(
        spark,
        lambda numerator, denominator: money.rounded_ratio(
            numerator, denominator, 4, 100
        ),
        [money.MONEY_TOTAL_TYPE] * 2,
        rows,
    )
    assert actual == [
        (
            round_half_away(Fraction(100 * numerator, denominator), 4)
            if denominator
            else None
        )
        for numerator, denominator in cent_pairs
    ]


def test_step_date_matches_step_timestamp_for_non_midnight_anchor(spark, far_from_utc):
    anchor = datetime(2025, 3, 8, 22, 30)
    steps = [(step,) for step in range(-50, 50)]
    timestamps = evaluate(
        spark, lambda step: dates.step_to_timestamp(step, anchor), ["int"], steps
    )
    assert timestamps[51] == anchor and timestamps[55] == datetime(2025, 3, 9, 2, 30)
    step_dates = evaluate(
        spark, lambda step: dates.step_to_date(step, anchor), ["int"], steps
    )
    assert step_dates == [ts.date() for ts in timestamps]


def test_utc_conversions_ignore_session_time_zone(spark, far_from_utc):
    timestamps = [
        (at("2025-01-01T23:59:59.999999"),),
        (at("2025-01-02"),),
        (at("1969-12-31T23:59:59.5"),),
    ]
    assert evaluate(spark, dates.utc_date, ["timestamp"], timestamps) == [
        ts.date() for (ts,) in timestamps
    ]
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    converted = evaluate(spark, dates.utc_instant, ["timestamp_ntz"], [(dst_gap_ts,)])
    assert converted == [at("2025-03-09T02:30")]


def test_mask_id_distinguishes_null_from_empty_string(spark):
    assert_parses_as(
        spark,
        lambda text: mask_id(text, "salt"),
        {"C1": sha256("saltC1"), "": sha256("salt"), None: None},
    )


def test_salt_is_required_and_excluded_from_repr():
    with pytest.raises(ValueError):
        Settings(salt="")
    assert "made-up" not in repr(Settings(salt="made-up"))


def test_truncate_text_counts_unicode_characters(spark):
    assert_parses_as(
        spark,
        lambda text: truncate_text(text, 5),
        {"😀" * 5: "😀" * 5, "😀" * 6: "😀😀...", None: None},
    )
