from datetime import date

import pytest
from pyspark.sql.functions import col

from cuffline.functions import coding, names, parsing
from cuffline.functions.aggregates import money_sum
from tests.building import make_df
from tests.comparing import collect_rows


def evaluate(spark, column, values, data_type="string") -> dict:
    return dict(
        collect_rows(make_df(spark, zip(values), f"x {data_type}").select("x", column))
    )


PARSER_CASES = {
    parsing.read_int: (
        {"7": 7, "+7": 7, "-007": -7, " \t12\r\n": 12, "2147483647": 2**31 - 1},
        [
            "",
            " ",
            "2147483648",
            "120.0",
            "1 2",
            "1e2",
            "-",
            "\xa07",
            "\x007",
            "٣",
            "0x10",
        ],
    ),
    parsing.read_long: (
        {"10200000000": 10_200_000_000, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)},
        [str(2**63), "1.02E+10", "S/N", "1L"],
    ),
    parsing.read_number: (
        {".75": 0.75, "5.": 5.0, " -1.5E2 ": -150.0, "0.0005": 0.0005, "1e-999": 0.0},
        ["", ".", "4,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1e"],
    ),
    parsing.read_date: (
        {
            "20240229": date(2024, 2, 29),
            "15821010": date(1582, 10, 10),
            "00010101": date.min,
        },
        [
            "20230229",
            "20241301",
            "202401",
            " 20240101",
            "20240101\n",
            "00000101",
            "01/02/2024",
        ],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parsers_return_null_for_invalid_input(spark, settings, reader, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid_cases, invalid_inputs = PARSER_CASES[reader]
    expected = valid_cases | dict.fromkeys([None, *invalid_inputs])
    assert evaluate(spark, reader("x"), expected) == expected


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        (
            coding.sex_code,
            {" FEMENINO": "F", "Femenino": "M", "NO INDICA": "M", None: "M"},
        ),
        (
            coding.certainty_code,
            {"PRESUNTIVO/DEFINITIVO": "D", "1-PRESUNTIVO": "P", None: "R"},
        ),
        (
            lambda name: coding.to_flag(name, "SI"),
            {"SI": 1, "SÍ": 0, "si": 0, "SI ": 0, None: 0},
        ),
    ],
)
def test_categorical_encoding(spark, code, expected):
    assert evaluate(spark, code("x"), expected) == expected


def test_normalize_patient_code_uppercases_only_ascii(spark):
    expected = {" a1f ": " A1F ", "añß": "Añß", "ıi": "ıI", "": "", None: None}
    assert evaluate(spark, coding.normalize_patient_code("x"), expected) == expected


def test_age_band_bounds_are_inclusive(spark):
    expected = {
        29: "< 30",
        30: "30-50",
        50: "30-50",
        51: "51-70",
        70: "51-70",
        None: "> 70",
    }
    assert evaluate(spark, coding.age_band("x"), expected, "int") == expected


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            names.extract_column_name,
            {" AÑO  ATENCIÓN*": "AO_ATENCIN", "a\tb\xa0": "A_B"},
        ),
        (names.catalog_column_name, {" AÑO  ATENCIÓN*": "AO__ATENCIN", "a\tb": "AB"}),
        (names.typed_column_name, {" AÑO  ATENCIÓN*": "ano__atencion", "Año": "ao"}),
        (names.table_slug, {"DIAGNÓSTICO ": "diagnostico", "Del Año (1)": "del_ano_1"}),
    ],
)
def test_name_normalization_rules(spark, rule, expected):
    assert evaluate(spark, rule(col("x")), expected) == expected


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = make_df(spark, zip([0.1, 0.2, 1234.567, -0.3] * 250), "x double")
    assert (
        amounts_df.repartition(partitions).agg(money_sum("x")).first()[0] == 308641.75
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [([1e-7, 2e-7], 3e-7), ([1e307, 1.0], 1e307), ([None], None)],
)
def test_money_sum_handles_extreme_and_null_amounts(spark, amounts, expected):
    actual = make_df(spark, zip(amounts), "x double").agg(money_sum("x")).first()[0]
    assert actual == pytest.approx(expected)
