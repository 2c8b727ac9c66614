"""Test the cell parsers against pure-Python reference implementations. All malformed cells are synthetic."""

import random
from datetime import date
from decimal import Decimal
from itertools import product

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.frames import create_df, collect_tuples
from tierwatch.functions import cells, labels, percents
from tierwatch.functions.csv import split_fields

REFERENCE_PARSERS = {
    cells.clean_text: plain.code,
    cells.parse_count: plain.count,
    cells.parse_ordinal: plain.ordinal,
    cells.parse_percent: plain.percent,
    cells.parse_date: plain.day,
}
NUMERIC_STRINGS = st.from_regex(
    r"\s?[+-]?[0-9,]{0,19}(\.[0-9]?0{0,9})?([eE][+-]?[0-9]{1,2})?\s?", fullmatch=True
)


def evaluate(spark, expression, values, data_type="string") -> dict:
    input_df = create_df(
        spark, f"x {data_type}", [(value,) for value in values]
    ).repartition(4)
    return dict(collect_tuples(input_df.select("x", expression)))


def assert_parsers_match_reference(spark, texts):
    parsed = evaluate(
        spark, F.struct(*(parser("x") for parser in REFERENCE_PARSERS)), texts
    )
    mismatches = {
        text: actual
        for text, actual in parsed.items()
        if tuple(actual)
        != tuple(reference(text) for reference in REFERENCE_PARSERS.values())
    }
    assert not dict(list(mismatches.items())[:5])


@pytest.mark.parametrize(
    ("parser", "expected"),
    [
        (
            cells.clean_text,
            {
                "\u3000 0056\t\xa0": "0056",
                "合\u3000計 ": "合\u3000計",
                " \n": None,
                "": None,
                None: None,
            },
        ),
        (
            cells.parse_count,
            {
                "1,234": 1234,
                "12.0": 12,
                "1.2E+07": 12_000_000,
                "1E3": 1000,
                "-0.00": 0,
                "\xa0-5,000\u3000": -5000,
                "999,999,999,999,999": 10**15 - 1,
                "0" * 40 + "7": 7,
                **dict.fromkeys(["0e99", "0e100", "-0.0e-99999999999"], 0),
                "0." + "0" * 199 + "5e201": 50,
                **dict.fromkeys(
                    [
                        "1" + "0" * 15,
                        "1.5",
                        "1." + "0" * 30 + "1",
                        "1e-400",
                        "NaN",
                        "１２",
                        "1d",
                        "0x1",
                    ]
                ),
            },
        ),
        (cells.parse_ordinal, {"17.0": 17, "999999999": 10**9 - 1, "1000000000": None}),
        (
            cells.parse_percent,
            {
                "0.005": Decimal("0.01"),
                "-2.675": Decimal("-2.68"),
                **dict.fromkeys(["1e-400", "1e-1000", "0e99999999999"], Decimal(0)),
                "0." + "0" * 1999 + "5e2000": Decimal(5),
                "99999.994": Decimal("99999.99"),
                **dict.fromkeys(
                    ["99999.995", "1２3", "5%", "Infinity", "1e2147483647"]
                ),
            },
        ),
        (
            cells.parse_date,
            {
                **dict.fromkeys(
                    ["20240906", "2024-09-06", " 2024/9/6\u3000", "2024/09/06"],
                    date(2024, 9, 6),
                ),
                "19000101": date(1900, 1, 1),
                **dict.fromkeys(
                    ["20250230", "1131206", "2024-9-6", "2024-09-06 00:00", "2024"]
                ),
                **dict.fromkeys(["18991231", "30000101"]),
            },
        ),
        (
            labels.bucket_lower_bound,
            {
                "400,001-600,000": 400001,
                "1,000,001以上": 1000001,
                "1 - 999": 1,
                "20,001": 20001,
                "其他": 0,
                None: 0,
            },
        ),
        (
            labels.is_summary,
            {
                "合\u3000計": True,
                "差異數調整（註2）": True,
                "1-999": False,
                "合x計": False,
                None: False,
            },
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_known_formats(spark, settings, parser, expected, ansi):
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parser("x"), expected) == expected


def test_parsers_match_reference_on_all_short_strings(spark):
    alphabet = "05,.-e \x01\x7f\u3000１"
    assert_parsers_match_reference(
        spark,
        [
            "".join(chars)
            for length in range(5)
            for chars in product(alphabet, repeat=length)
        ],
    )


def test_parsers_match_reference_on_dates_within_two_edits(spark):
    def generate_single_edits(text):
        edits = product(range(len(text) + 1), ["", *"03-/ T"], (0, 1))
        return {
            text[:pos] + char + text[pos + delete_count :]
            for pos, char, delete_count in edits
        }

    single_edits = set().union(
        *map(
            generate_single_edits, ["20240229", "2024-12-31", "2024/1/9", "1999/10/10"]
        )
    )
    assert_parsers_match_reference(
        spark, single_edits.union(*map(generate_single_edits, single_edits))
    )


@hypothesis.settings(max_examples=8, deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(NUMERIC_STRINGS, min_size=40))
def test_parsers_match_reference_on_long_numbers(spark, texts):
    assert_parsers_match_reference(spark, texts)


def test_format_percent_matches_python_formatting(spark):
    rng = random.Random(1)
    values = [n / 1000 for n in range(-3005, 3006, 5)] + [
        rng.uniform(-1e4, 1e4) for _ in range(500)
    ]
    values += [-1e-9, 99.999, 1e12 + 0.125]
    expected = {value: f"{value:.2f}%" for value in values} | {None: None}
    assert (
        evaluate(spark, percents.format_percent(F.col("x")), expected, "double")
        == expected
    )


def test_capping_and_tier_monotonicity_preserve_nulls(spark):
    tiers_df = create_df(
        spark,
        "a double, b double, c double",
        [(130, 20, 50), (10, None, None), (-5, -9, -7)],
    )
    adjusted_columns = percents.enforce_tier_monotonicity(
        [percents.cap_percent(F.col(name)) for name in "abc"]
    )
    assert collect_tuples(tiers_df.select(*adjusted_columns)) == [
        (100, 50, 50),
        (10, None, None),
        (-5, -7, -7),
    ]


def test_splits_csv_fields(spark):
    expected = {
        'a,"1,234",c': ["a", "1,234", "c"],
        ',"",': ["", "", ""],
        '"say ""x"", y",z': ['say "x", y', "z"],
        'a,"never, closed': ["a", "never, closed"],
        '5" disk,b': ['5" disk', "b"],
        '"' + "long, " * 50_000 + '",b': ["long, " * 50_000, "b"],
        "": [""],
        None: None,
    }
    assert evaluate(spark, split_fields(F.col("x")), expected) == expected
