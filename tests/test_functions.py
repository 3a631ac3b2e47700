"""Test column expressions against Python's exact arithmetic and Unicode database."""

import math
import random
import re
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from tallystar.functions import parsing
from tallystar.functions.dates import to_calendar_date
from tallystar.functions.money import list_price, prorate
from tallystar.functions.text import folded_label, name_key
from tallystar.model import MONEY
from tests.tables import EDGE_CASE_LABELS, EDGE_CASE_NAMES


def evaluate_expression(spark, function, inputs):
    """Apply a column function to the inputs and return a mapping from each input to its result."""
    results = (
        spark.createDataFrame(pa.table({"x": list(inputs)}))
        .select(function(col("x")))
        .toArrow()
    )
    return dict(zip(inputs, results[0].to_pylist()))


def test_prorate_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(0)
    cases = [
        (1, 1, 2),
        (-1, 1, 2),
        (1, 499_999_999, 10**9),
        (-1, 499_999_999, 10**9),
        (10**16 + 1, 10**17, 2 * 10**17),
    ]
    cases += [
        (rng.randint(-(10**9), 10**9), rng.randint(0, 50), rng.randint(1, 50))
        for _ in range(500)
    ]
    cents, numerators, denominators = zip(*cases)
    amounts = pa.array([Decimal(value) / 100 for value in cents], pa.decimal128(38, 2))
    df = spark.createDataFrame(
        pa.table({"amount": amounts, "part": numerators, "whole": denominators})
    )

    def compute_expected(value, numerator, denominator):
        magnitude = math.floor(
            Fraction(abs(value) * numerator, denominator) + Fraction(1, 2)
        )
        return Decimal(-magnitude if value < 0 else magnitude) / 100

    actual = df.select(prorate(df.amount, df.part, df.whole)).toArrow()[0].to_pylist()
    assert actual == [compute_expected(*case) for case in cases]


def test_list_price_is_not_rounded(spark):
    prices_df = spark.sql("SELECT 9999999999999999.99 AS cost, 33.33 AS markup")
    assert prices_df.select(list_price(prices_df.cost, prices_df.markup)).first()[
        0
    ] == Decimal("13332999999999999.986667")


def test_to_calendar_date_accepts_format_and_rejects_invalid_input(spark):
    df = spark.sql("SELECT '31/01/2024' AS day_first, 'not a date' AS words")
    assert df.select(to_calendar_date("day_first", "dd/MM/yyyy")).first()[0] == date(
        2024, 1, 31
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        df.select(to_calendar_date("words")).collect()


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            IntegerType(),
            {
                "007": 7,
                "-7.00": -7,
                "7.5": None,
                "+7": None,
                "7\n": None,
                "2147483648": None,
            },
        ),
        (LongType(), {"9007199254740993": 2**53 + 1, "1e3": None, "٧": None}),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1.004" + "9" * 60: 1,
                "9" * 17: None,
            },
        ),
        (
            TimestampNTZType(),
            {
                "2024-02-29T10:30": datetime(2024, 2, 29, 10, 30),
                "2023-02-29": None,
                "2024": None,
            },
        ),
    ],
)
def test_parse_text_accepts_only_strict_formats(spark, data_type, cases):
    assert (
        evaluate_expression(
            spark, lambda text: parsing.parse_text(text, data_type), cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            LongType(),
            {
                "7.0": 7,
                "1E3": 1000,
                "7.5": None,
                "9007199254740993": 2**53 + 1,
                "1E+300": None,
            },
        ),
        (
            MONEY,
            {
                "7.7400000000000002": Decimal("7.74"),
                "2.5E-2": Decimal("0.03"),
                "NaN": None,
            },
        ),
        (
            TimestampNTZType(),
            {
                "0": datetime(1899, 12, 30),
                "45201.463762": datetime(2023, 10, 2, 11, 7, 49),
                "45201.999999": datetime(2023, 10, 3),
                "2958465": datetime(9999, 12, 31),
                "2958466": None,
                "-693593": datetime(1, 1, 1),
                "999999999": None,
            },
        ),
    ],
)
def test_parse_spreadsheet_number_casts_to_target_type(spark, data_type, cases):
    assert (
        evaluate_expression(
            spark,
            lambda cell: parsing.parse_spreadsheet_number(cell, data_type, lit(0)),
            cases,
        )
        == cases
    )


def test_label_and_name_normalization_matches_unicodedata(spark):
    texts = [
        *EDGE_CASE_LABELS,
        *EDGE_CASE_NAMES,
        "ÅÅ",
        "ΟΔΟΣ",
        "İ",
        "한글",
        "ﬁ",
        "a b",
        "हिंदी",
    ]
    assert evaluate_expression(spark, folded_label, texts) == {
        text: re.sub("[̀-ͯ]", "", unicodedata.normalize("NFD", text)).lower().strip(" ")
        for text in texts
    }
    assert evaluate_expression(spark, name_key, texts) == {
        text: re.sub(
            r"\s+", " ", unicodedata.normalize("NFC", text).lower(), flags=re.ASCII
        ).strip(" ")
        for text in texts
    }
