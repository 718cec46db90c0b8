"""Tests for parsing, calendar and pack size expressions. The malformed inputs are synthetic."""

import re
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.rows import at, frame
from tillhouse.functions import calendar, parsing
from tillhouse.functions.measures import safe_divide, unit_price
from tillhouse.functions.pack_size import with_pack_size


def evaluate(spark, expression, inputs, data_type="string") -> dict:
    return dict(
        frame(spark, f"x {data_type}", [(value,) for value in inputs])
        .select("x", expression)
        .collect()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_id_parsing_accepts_only_ascii_digits(spark, either_mode):
    expected = {"7": 7, " 007 ": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        [
            None,
            "",
            " ",
            "9" * 19,
            "-1",
            "+1",
            "1.0",
            "1e3",
            "NaN",
            "７",
            "7\n",
            "\t7",
            "1 2",
        ]
    )
    assert evaluate(spark, parsing.read_id("x"), expected) == expected


@pytest.mark.parametrize(
    ("read", "digits"), [(parsing.read_id, 18), (parsing.read_day, 9)]
)
def test_integer_parsing_matches_reference_for_short_strings_and_length_limits(
    spark, either_mode, read, digits
):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("019 \n\0-+.eL５", repeat=size)
    ]
    texts += [
        digit + padding * size
        for size in range(21)
        for digit, padding in ("10", "99", "01", "1 ")
    ]
    expected = {
        text: int(text) if re.fullmatch(f" *[0-9]{{1,{digits}}} *", text) else None
        for text in texts
    }
    assert evaluate(spark, read("x"), expected) == expected


def test_amount_parsing_accepts_at_most_two_decimals(spark, either_mode):
    expected = {
        "3": Decimal(3),
        " -2.5 ": Decimal("-2.5"),
        "999999999.99": Decimal("999999999.99"),
    } | dict.fromkeys(
        [
            None,
            "",
            "2.",
            ".5",
            "2.495",
            "$2.49",
            "2,49",
            "1.23E+09",
            "NaN",
            "1234567890",
        ]
    )
    assert evaluate(spark, parsing.parse_amount("x"), expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(st.text("0123456789 -.\n+e", max_size=6), min_size=50, max_size=200)
)
def test_amount_parsing_matches_reference_for_random_strings(spark, texts):
    def parse_expected_amount(text):
        return (
            Decimal(text) if re.fullmatch(r"-?\d+(\.\d\d?)?", text.strip(" ")) else None
        )

    assert evaluate(spark, parsing.parse_amount("x"), texts) == {
        text: parse_expected_amount(text) for text in texts
    }


def test_hhmm_parsing_accepts_only_valid_times_of_up_to_four_digits(spark, either_mode):
    texts = [
        f"{number:0{width}d}" for width in range(1, 5) for number in range(10**width)
    ]
    expected = {
        t: at(*divmod(int(t), 100)) if int(t) < 2400 and int(t) % 100 < 60 else None
        for t in texts
    }
    expected |= dict.fromkeys(["00930", "9:30", ""])
    assert (
        evaluate(spark, parsing.hhmm_to_timestamp(parsing.parse_hhmm("x")), expected)
        == expected
    )


def test_upcs_are_zero_padded_but_never_truncated(spark):
    expected = {
        0: "0000000000",
        9_999_999_999: "9999999999",
        123_456_789_012: "123456789012",
        None: None,
    }
    assert evaluate(spark, parsing.upc_text(col("x")), expected, "bigint") == expected


def test_weeks_and_quarters_are_one_based(spark):
    weeks = {0: 0, 1: 1, 7: 1, 8: 2, 728: 104, None: None}
    assert evaluate(spark, calendar.week_of_day("x"), weeks, "int") == weeks
    quarters = {1: 1, 13: 1, 14: 2, 104: 8}
    assert evaluate(spark, calendar.quarter_of_week("x"), quarters, "int") == quarters


def test_unit_price_rounds_half_up_and_division_by_zero_is_null(spark, either_mode):
    rows = [(Decimal("0.05"), 2), (Decimal(1), 3), (Decimal(1), 0)]
    df = frame(spark, "dollar_sales decimal(12,2), units int", rows)
    actual = df.select(unit_price(), safe_divide("dollar_sales", "units")).collect()
    assert [tuple(row) for row in actual] == [
        (Decimal("0.03"), 0.025),
        (Decimal("0.33"), 1 / 3),
        (None, None),
    ]


def test_pack_sizes(spark, either_mode):
    variants_16_oz = [
        "16 OZ",
        "16OZ",
        " 16   OZ ",
        "16",
        "16Z",
        "16 OUNCE",
        "16 FL OZ",
        "16 OZ BAG",
        "1 LB",
        "P   1 LB",
    ]
    expected = {
        **dict.fromkeys(
            [*variants_16_oz, "N 16 OZ", "CR 16 OZ", "SO 16 OZ"], (16.0, "16.0 OZ")
        ),
        **dict.fromkeys(
            ["%KH# 12", "CUST REQST", "NO TAG", "##########", "", " ", "N/A"],
            (None, "N/A"),
        ),
        "1 LB 9 OZ": (25.0, "25.0 OZ"),
        "GAL": (128.0, "128.0 OZ"),
        "7 1/4 OZ": (7.25, "7.25 OZ"),
        "7 2/3 OZ": (7 + 2 / 3, "7.6667 OZ"),
        "0.0001 OZ": (0.0001, "0.0001 OZ"),
        "20000000 OZ": (2e7, "20000000.0 OZ"),
        "7 1/0 OZ": (None, "7 1/0 OZ"),
        "12 OZ.": (None, "12 OZ"),
        "12  CT": (None, "12 CT"),
        "12 oz": (None, "12 oz"),
        ".5 OZ": (None, ".5 OZ"),
        # Only the first matching normalization rule is applied.
        "N 16 FL OZ": (None, "16 FL OZ"),
        "P 16 OUNCE": (None, "P 16 OZ"),
    }
    sizes_df = with_pack_size(
        frame(spark, "product_size string", [(text,) for text in expected])
    )
    assert {
        text: (ounces, label) for text, ounces, label in sizes_df.collect()
    } == expected
