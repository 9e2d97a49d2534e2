"""Test column expressions on fixed cases and against Python reference implementations on generated strings."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, unix_seconds

from ledgerloom.functions import amounts, dates, identifiers, sic, text
from ledgerloom.periods import HalfYear, half_of, recent_half_years
from ledgerloom.session import session_settings
from tests import brute_force as slow
from tests.support import evaluate

YEAR_END = date(2024, 3, 31)
INVALID_DATES = (
    *(
        "31/02/2024",
        "29.2.23",
        "31March2024",
        "31  March 2024",
        "1 Sept 2024",
        "31/3.2024",
        "31/03/24",
        "2024-3-31",
    ),
    *(
        "2024-03-31T10:00",
        "2024-03-3131/03/2024",
        "0000-01-01",
        "1/1/0000",
        "２０２４-03-31",
        "2024",
        "n/a",
        "",
        None,
    ),
)
CASES = {
    identifiers.digit_key: {
        "00088092": "88092",
        "SC012345": "12345",
        "0-10-34": "1034",
        "000": None,
        "１２": None,
    },
    identifiers.padded_number: {
        "88092\xa0": "00088092",
        "sc1234": "sc1234",
        "123456789": "123456789",
        " \t": None,
    },
    identifiers.canonical_number: {
        **{
            "sc123456": "SC123456",
            "No. 1234567": "01234567",
            "SC 123456": "00123456",
            "x 12345 654321": "00654321",
        },
        **dict.fromkeys(["88092", "123456789", "R0000123", "_123456", "é123456", None]),
    },
    amounts.parse_amount: {
        **{
            "£1,234.50": 1234.5,
            "\xa0(500)\n": -500.0,
            "(-5)": 5.0,
            "£(5)": 5.0,
            "1e3": 13.0,
            ".5": 0.5,
            "5.": 5.0,
        },
        **dict.fromkeys(["-", ".", "-.", "1.2.3", "5-", "--5", "", None]),
    },
    amounts.value_kind: {
        **dict.fromkeys(
            ["1,234", "1 000", "-1e3", "NaN", "Infinity", "1_0", "\xa0.5"], "numeric"
        ),
        **dict.fromkeys(
            ["(5)", "£5", "1d", "1__0", "1_", "1\xa0000", ".", "", None], "text"
        ),
    },
    dates.parse_date: {
        **dict.fromkeys(
            [
                "2024-03-31",
                "\t2024-03-31\xa0",
                "31 March 2024",
                "31 MAR 2024",
                "31/03/2024",
            ],
            YEAR_END,
        ),
        **{
            "31.3.2024": YEAR_END,
            "31.3.24": YEAR_END,
            "01/02/2024": date(2024, 2, 1),
            "1.1.99": date(2099, 1, 1),
        },
        **{"1 May 0204": date(204, 5, 1), "9999-12-31": date.max},
        **dict.fromkeys(INVALID_DATES),
    },
    sic.sic_section: {
        **{
            "01110": "A",
            "33200": "C",
            "3511": "D",
            " 35110": "D",
            "62020 - IT": "J",
            "99999": "U",
        },
        **dict.fromkeys(["04000", "00110", "620", "620201", "None Supplied", None]),
    },
    sic.section_title: {"C": "Manufacturing", "Z": None, None: None},
    text.plain_name: {
        "A. & B. Ltd.": "A B",
        "café_2 plc llp": "CAFÉ 2 PLC",
        "Unlimited": "UNLIMITED",
        " Ltd": "",
    },
    text.is_blank: {
        "\u2003\xa0\n": True,
        "": True,
        None: True,
        "\u200b": False,
        " a ": False,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "expression", CASES, ids=lambda expression: expression.__name__
)
def test_expressions_return_expected_values(spark, expression, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(CASES[expression], evaluate(spark, expression, CASES[expression])))
            == CASES[expression]
        )


def text_lists(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=7).map("".join),
        min_size=150,
        max_size=150,
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    text_lists("0", "00", "7", "123", "456789", "sc", "SC", " ", "-", "_", "\xa0", "é")
)
def test_number_normalization_matches_reference_and_is_idempotent(spark, numbers):
    normalizers = (
        identifiers.digit_key,
        identifiers.canonical_number,
        identifiers.padded_number,
    )
    results = evaluate(
        spark,
        lambda col: array(*(array(f(col), f(f(col))) for f in normalizers)),
        numbers,
    )
    assert all(once == twice for result in results for once, twice in result)
    assert [(key[0], canonical[0]) for key, canonical, _ in results] == [
        (slow.digit_key(number), slow.canonicalize_number(number)) for number in numbers
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(text_lists("0", "12", "-", "+", ".", ",", " ", "(", ")", "£", "e", "_", "inf"))
def test_amount_parsing_matches_reference(spark, texts):
    assert evaluate(spark, amounts.parse_amount, texts) == list(
        map(slow.read_amount, texts)
    )
    assert evaluate(spark, amounts.value_kind, texts) == list(map(slow.kind_of, texts))


def test_date_parsing_matches_reference(spark):
    texts = [
        first_sep.join([day, month]) + second_sep + year
        for day in ("0", "1", "01", "29", "31", "001", "2024")
        for month in ("0", "2", "02", "12", "13", "feb", "May", "JUNE", "Febr")
        for year in ("23", "00", "2024", "1900", "024", "20245")
        for first_sep, second_sep in ("  ", "//", "..", "--", "./")
    ]
    assert evaluate(spark, dates.parse_date, texts) == list(map(slow.read_date, texts))


def test_parse_date_accepts_custom_formats(spark):
    month_first = {"[0-9]{2}/[0-9]{2}/[0-9]{4}": "MM/dd/yyyy"}
    assert evaluate(
        spark, lambda col: dates.parse_date(col, month_first), ["03/31/2024"]
    ) == [YEAR_END]


def test_parse_amount_normalizes_negative_zero(spark):
    assert [
        math.copysign(1, zero)
        for zero in evaluate(spark, amounts.parse_amount, ["(0)", "-0.0"])
    ] == [1, 1]


def test_timestamps_without_offset_default_to_utc(spark):
    texts = [
        "2024-06-30T23:30:00",
        "2024-06-30T23:30:00.000+00:00",
        "2024-07-01T01:30:00+02:00",
    ]
    seconds = evaluate(
        spark, lambda col: unix_seconds(dates.parse_utc_timestamp(col)), texts
    )
    assert set(seconds) == {datetime(2024, 6, 30, 23, 30, tzinfo=UTC).timestamp()}


def test_combine_codes_preserves_order_and_duplicates(spark):
    combined = evaluate(
        spark,
        lambda code: sic.combine_codes(code, lit(None), lit(""), code),
        [" a\t", " "],
    )
    assert combined == [["a", "a"], None]


def test_half_years(spark):
    days = ["2024-06-30", "2024-07-01", None]
    assert evaluate(spark, lambda day: half_of(day.cast("date")), days) == [
        "H1",
        "H2",
        None,
    ]
    assert list(map(str, recent_half_years(date(2025, 3, 1)))) == [
        "2025-H1",
        "2024-H2",
        "2024-H1",
        "2023-H2",
    ]
    assert HalfYear.parse("2024-H2") == HalfYear.of(date(2024, 7, 1))
    with pytest.raises(ValueError):
        HalfYear.parse("2024-H3")
