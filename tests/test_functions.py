from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.functions import dates, money, parsing, text
from salesloom.operators.frames import create_literal_df


def assert_maps(
    spark, expression: Column, cases: dict, schema: str = "value string"
) -> None:
    column_names = [column.split()[0] for column in schema.split(", ")]
    rows = [
        dict(zip(column_names, case if isinstance(case, tuple) else [case]))
        for case in cases
    ]
    results = create_literal_df(spark, rows, schema).select(expression).collect()
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_normalise_code_trims_whitespace_and_uppercases(spark):
    cases = {
        "k1": "K1",
        " \tk1\xa0\u3000": "K1",
        "k 1": "K 1",
        "  ": "",
        "\u200bK1": "\u200bK1",
        None: None,
    }
    assert_maps(spark, text.normalise_code("value"), cases)


def test_null_is_neither_padded_nor_lower_case(spark):
    assert_maps(
        spark,
        text.is_padded("value"),
        {"K1\t": True, "K 1": False, "": False, None: False},
    )
    assert_maps(
        spark, text.has_lower_case("value"), {"Ké": True, "K1": False, None: False}
    )


def test_folding_normalises_case_and_accents_and_preserves_whitespace(spark):
    cases = {
        "ÉmbÑ": "embn",
        "Émber": "ember",
        "K1 ": "k1 ",
        "K1\xa0": "k1\xa0",
        None: None,
    }
    assert_maps(spark, text.fold_case_and_accents("value"), cases)


def test_parse_date_requires_valid_date_in_supported_format(spark):
    invalid_inputs = [
        "2026-02-30",
        "31-Feb-2026",
        "2026-9-1",
        "2026-09",
        " 2026-09-01",
        "2026-09-01\n",
        "0000-01-01",
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "01-Sep-2026": date(2026, 9, 1),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, parsing.parse_date(F.col("value")), cases)


def test_parse_units_requires_integer_in_range(spark):
    invalid_inputs = [
        "3.5",
        "1e3",
        "+3",
        " 3",
        "-",
        ".",
        "12 packs",
        "2147483648",
        "9" * 60,
    ]
    cases = {
        "3": 3,
        "3.00": 3,
        "-2147483648": -(2**31),
        "007": 7,
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, parsing.parse_units(F.col("value")), cases)


def test_parse_amount_rounds_half_up_to_cents(spark):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999": "1.00",
        "7": "7.00",
    }
    invalid_inputs = ["1,5", "1e2", "NaN", "9999999999.995", ""]
    cases = {
        **{raw: Decimal(expected) for raw, expected in valid_cases.items()},
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, parsing.parse_amount(F.col("value")), cases)


def test_header_names_are_unquoted_but_keep_padding(spark):
    cases = {
        '\ufeff"A","b,""c""", d,,\r': ["A", 'b,"c"', " d", "", ""],
        "": [""],
        None: [],
    }
    assert_maps(spark, parsing.parse_header_names("value"), cases)


def test_month_arithmetic_handles_year_boundaries(spark):
    cases = {(202511, 202602): 3, (202601, 202512): -1, (202401, 202601): 24}
    assert_maps(
        spark,
        dates.months_between_keys(F.col("a"), F.col("b")),
        cases,
        "a bigint, b bigint",
    )
    assert dates.month_keys(202511, 202602) == [202511, 202512, 202601, 202602]


def test_ratios_are_null_where_undefined(spark):
    cases = {(1, 3): 1 / 3, (1, 0): None, (None, 3): None, (1, None): None}
    assert_maps(spark, money.ratio("a", "b"), cases, "a decimal(38,2), b decimal(38,2)")


def test_traffic_light_is_exact_at_thresholds(spark):
    cases = {
        (100, 100): "green",
        (Decimal("0.57"), Decimal("0.60")): "amber",
        (Decimal("94.99"), 100): "red",
        (-110, -100): "green",
        (-95, -100): "amber",
        (5, 0): None,
        (None, 100): None,
    }
    assert_maps(
        spark,
        money.traffic_light("a", "b", Decimal("0.05")),
        cases,
        "a decimal(38,2), b decimal(38,2)",
    )
