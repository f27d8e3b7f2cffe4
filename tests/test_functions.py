"""Column expressions on hand-picked values. The malformed ones are made up for the tests."""

import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from erario import rules
from erario.functions import codes, flags, labels, numbers
from erario.operators.reshape import literal_table
from tests.support import parse_amount, assert_rows_equal, to_tuples, whole


def evaluate_expression(spark, expression, inputs, dtype="string") -> dict:
    df = spark.range(1).select(
        explode(lit(list(inputs)).cast(f"array<{dtype}>")).alias("x")
    )
    return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))


def test_parse_money_rounds_half_away_from_zero(spark):
    cases = {
        "0": "0.00",
        " 12 ": "12.00",
        "+.5": "0.50",
        "5.": "5.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049": "1.00",
        "1.010E+06": "1010000.00",
        "5e-3": "0.01",
        "9999999999999999.99": "9999999999999999.99",
    }
    assert evaluate_expression(spark, numbers.parse_money("x"), cases) == {
        k: Decimal(v) for k, v in cases.items()
    }


def test_parse_money_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        " ",
        "-",
        ".",
        "N/D",
        "NaN",
        "inf",
        "1,200",
        "1.2.3",
        "1 2",
        "5d",
        "0x10",
    ]
    inputs += ["\t5", "5\n", "٣", "1e", "1e16", "9999999999999999.995", "1e999999999"]
    assert set(
        evaluate_expression(spark, numbers.parse_money("x"), inputs).values()
    ) == {None}


def test_whole_number_parses_only_exact_32_bit_integers(spark):
    cases = {"3": 3, " 3.0 ": 3, "1e2": 100, "-2147483648": -(2**31), "0000000007": 7}
    cases |= dict.fromkeys(["2.5", "2147483648", "1e-30", "", "NS", "1,200", None])
    cases |= {
        "1.0000000000000000001e0": None,
        f"0.{'0' * 119}7e120": 7,
        f"5{'0' * 150}e-150": 5,
    }
    assert evaluate_expression(spark, numbers.whole_number("x"), cases) == cases


def test_numeric_parsers_match_decimal_reference_on_random_input(spark):
    rng = random.Random(8)
    inputs = {
        "".join(rng.choices("0000123459..eE+- ", k=1 + n % 12)) for n in range(60_000)
    }
    df = literal_table(
        spark, zip([*inputs, "0e50", "1e-99999999", "-0.0E+999999"]), "x string"
    )
    actual = to_tuples(
        df.select("x", numbers.parse_money("x"), numbers.whole_number("x"))
    )
    assert_rows_equal(
        actual, [(text, parse_amount(text), whole(text)) for text, _, _ in actual]
    )


def test_required_whole_number_raises_on_malformed_input(spark):
    with pytest.raises(PySparkException, match="must be a whole number, found 20x2"):
        evaluate_expression(spark, numbers.required_whole_number("x"), ["2022", "20x2"])


def test_to_cents_is_exact_up_to_max_amount(spark):
    cases = {"0": 0, "-0.01": -1, "9999999999999999.99": 10**18 - 1, None: None}
    assert (
        evaluate_expression(spark, numbers.to_cents("x"), cases, numbers.MONEY) == cases
    )


def test_undefined_ratios_are_null(spark):
    cases = {2: 2.5, 0: None, None: None}
    assert evaluate_expression(spark, numbers.ratio(lit(5), "x"), cases, "int") == cases
    cases = {"1.5": 1.5, "inf": None, "-inf": None, "NaN": None}
    assert (
        evaluate_expression(spark, numbers.finite_or_null("x"), cases, "double")
        == cases
    )


def test_round_to_money_tolerates_floating_point_error(spark):
    actual = evaluate_expression(
        spark, numbers.round_to_money(col("x")), [1.0049999999, -1.005], "double"
    )
    assert list(actual.values()) == [Decimal("1.01"), Decimal("-1.01")]


def test_macro_region_uses_first_matching_prefix(spark):
    cases = {
        "1501": "Lima Metropolitana",
        "0701": "Lima Metropolitana",
        "1505": "Lima Provincias",
        "0201": "Norte",
        "0702": None,
        "9915": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, codes.classify_by_prefix("x", rules.MACRO_REGIONS), cases
        )
        == cases
    )


def test_ubigeo_must_be_six_ascii_digits(spark):
    cases = dict.fromkeys(["10101", "01010A", "010101\n", "٠١٠١٠١", None], True) | {
        "010101": False
    }
    assert evaluate_expression(spark, codes.has_invalid_format("x"), cases) == cases


def test_funding_source_lookup_ignores_only_trailing_spaces(spark):
    name = "IMPUESTOS MUNICIPALES"
    cases = dict.fromkeys([name, f"{name}  "], rules.OWN)
    cases |= dict.fromkeys([f" {name}", name.lower(), None])
    assert (
        evaluate_expression(spark, codes.classify_funding_source("x"), cases) == cases
    )


def test_contains_keyword_is_case_insensitive(spark):
    cases = {"Emisión de Arbitrios": True, "PREDIAL": False, None: False}
    assert (
        evaluate_expression(
            spark, flags.contains_keyword("x", rules.FEE_KEYWORD), cases
        )
        == cases
    )


def test_qualified_name_requires_name_but_not_qualifier(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('X', 'Y'), ('X', NULL), (NULL, 'Y') AS (a, b)"
    )
    actual = df.select(labels.qualified_name("a", "b")).collect()
    assert [row[0] for row in actual] == ["X (Y)", "X", None]
