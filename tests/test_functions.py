"""Table-driven tests for column expressions. The malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careworth.functions import numeric, text
from careworth.functions.geography import region_of
from careworth.functions.literals import sql_double, sql_text
from careworth.operators.staging import local_table
from careworth.plans.scoring.master import is_high_spend

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def evaluate(spark, column, inputs, schema="x STRING"):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    df = local_table(spark, rows, schema)
    return [value for (value,) in df.select(column).collect()]


def check(spark, column, cases, schema="x STRING"):
    assert dict(zip(cases, evaluate(spark, column, cases, schema))) == cases


def test_trimming_removes_only_unicode_whitespace(spark):
    # Python also treats the four ASCII separators as whitespace; Unicode does not.
    whitespace = {chr(code) for code in range(0x3100) if chr(code).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    cases = {}
    for char in map(chr, range(0x3100)):
        for padded in (f"{char}a b", f"a b{char}"):
            cases[padded] = "a b" if char in whitespace else padded
    check(spark, text.trimmed("x"), cases | {"": "", "  ": "", None: None})


def test_blank_markers_are_matched_untrimmed(spark):
    cases = {"NULL": None, "": None, "#N/A": None, " NULL": " NULL", "-": "-", " ": " "}
    check(spark, text.blank_to_null("x"), cases | {"Not Available": "Not Available"})


def test_missing_labels_are_matched_case_sensitively_after_trimming(spark):
    missing = dict.fromkeys([" Not Available ", "-", "", "\t", "null", "1.#IND", None])
    non_missing = {
        "not available": "not available",
        " NULL ": "NULL",
        f"{NO_BREAK_SPACE}é ": "é",
    }
    check(spark, text.cleaned("x"), missing | non_missing)


def test_classify_cell(spark):
    cases = {
        None: "blank",
        "NA": "blank",
        " NA": "label",
        " ": "label",
        " NULL ": "padded",
    }
    check(spark, text.classify_cell("x"), cases | {"é": "plain", "a b": "plain"})


def test_clean_id_strips_one_float_suffix_and_keeps_leading_zeros(spark):
    unchanged = {value: value for value in ("010001", "01014F", "10001.00", "1x0")}
    changed = {
        "10001.0": "10001",
        " 12.0\n": "12",
        "1.0.0": "1.0",
        "1 .0": "1 ",
        ".0": "",
    }
    changed |= {" .0": "", "N/A": None, " -": None}
    check(spark, text.clean_id("x"), unchanged | changed)


def test_only_short_all_digit_ids_are_padded(spark):
    cases = {"123": "000123", "1234567": "1234567", "12F": "12F", "": "", None: None}
    check(spark, text.zero_pad_id("x", 6), cases)


def test_number_parsing(spark):
    valid = {
        " 3 ": 3,
        "+3": 3,
        ".5": 0.5,
        "2.": 2,
        "1e3": 1000,
        f"{NO_BREAK_SPACE}-1.5E-1": -0.15,
    }
    invalid = [*"1,200 12% 1d 1f 1_000 0x1p3 inf NaN 1e999 . 1e".split(), "9" * 400]
    missing = ["\N{FULLWIDTH DIGIT THREE}", "1 2", "-", "", None]
    check(spark, text.number("x"), valid | dict.fromkeys(invalid + missing))


def test_parse_date_accepts_only_three_formats(spark):
    valid = dict.fromkeys(
        ["02/29/2024", " 02-29-2024", "2024-02-29\t"], date(2024, 2, 29)
    )
    invalid = [
        "02/29/2023",
        "2/1/2024",
        "02/01-2024",
        "2024/02/01",
        "2024-02-01T00",
        "01/01/0000",
    ]
    check(spark, text.parse_date("x"), valid | dict.fromkeys([*invalid, "44562", None]))


def test_maps_states_to_regions(spark):
    cases = {
        " TX ": "South",
        "DC": "South",
        "PR": "Territory",
        "tx": "Other",
        None: "Other",
    }
    check(spark, region_of("x"), cases)


def test_inverted_scale(spark):
    cases = {(10, 10, 20): 100, (15, 10, 20): 50, (20, 10, 20): 0}
    cases |= {(None, 1, 2): None, (7, 7, 7): None}
    check(
        spark,
        numeric.scale_inverted("x", "a", "b"),
        cases,
        "x DOUBLE, a DOUBLE, b DOUBLE",
    )


def test_row_mean_skips_nulls_and_their_weights(spark):
    schema = "a DOUBLE, b DOUBLE"
    check(
        spark,
        numeric.row_mean("ab"),
        {(1, 2): 1.5, (None, 2): 2, (None, None): None},
        schema,
    )
    check(spark, numeric.row_mean("ab", [3, 0]), {(1, 2): 1, (None, 2): None}, schema)
    check(
        spark,
        numeric.count_non_null("ab"),
        {(0, 0): 2, (None, 2): 1, (None, None): 0},
        schema,
    )


def test_safe_divide_requires_positive_denominator(spark):
    cases = {(50, 0): None, (50, -1): None, (None, 1): None, (0, 1): 0, (50, 2): 25}
    check(spark, numeric.safe_divide("a", "b"), cases, "a DOUBLE, b DOUBLE")


def test_high_spend_excludes_spending_threshold_and_is_false_on_null(spark):
    cases = {
        (2, 1.11): True,
        (2, 1.10): False,
        (3, 2): False,
        (None, 1.5): False,
        (1, None): False,
    }
    check(spark, is_high_spend(), cases, "experience_star DOUBLE, mspb DOUBLE")


def test_round_scaled_rounds_the_scaled_double(spark):
    cases = {0.0625: 0.062, 0.5015: 0.501, 2.0035: 2.003, -0.1875: -0.188, None: None}
    check(spark, numeric.round_scaled("x", 3), cases, "x DOUBLE")


@pytest.mark.parametrize("places", [1, 2, 3])
def test_exact_means_round_ties_to_even(spark, places):
    groups = [
        (first, first + offset)
        for first in range(-260, 260, 5)
        for offset in (0, 1, 10, 100)
    ]
    rows = [
        (index, value / 1000) for index, group in enumerate(groups) for value in group
    ]
    df = local_table(spark, rows, "id BIGINT, x DOUBLE")
    actual = dict(df.groupBy("id").agg(numeric.exact_mean("x", places)).collect())
    for index, group in enumerate(groups):
        expected = (Decimal(sum(group)) / 2000).quantize(
            Decimal(10) ** -places, ROUND_HALF_EVEN
        )
        assert actual[index] == float(expected)


def test_exact_mean_handles_very_large_values(spark):
    assert evaluate(spark, numeric.exact_mean("x", 1), [1e300, 0.0], "x DOUBLE") == [
        5e299
    ]


@settings(max_examples=30, deadline=None, database=None)
@given(st.text(), st.floats(allow_nan=False))
def test_literals_round_trip_through_sql_parser(spark, text_value, double_value):
    parsed_df = spark.range(1).selectExpr(
        sql_text(text_value), sql_double(double_value)
    )
    assert tuple(parsed_df.first()) == (text_value, double_value)
