"""Tests for per-column value counts and the column profiles derived from them."""

import re
from datetime import date

from cuffline.operators.statistics import value_counts
from cuffline.quality import values
from tests.building import make_df
from tests.comparing import assert_same_rows, get_final_plan


def test_profiling_shuffles_each_table_separately_without_names_in_keys(spark):
    tables = {
        "first": make_df(
            spark, [("b", None), (" a", None), ("b", None)], "x string, y string"
        ),
        "second": make_df(spark, [("d",), ("c",)], "x string"),
    }
    result_df = values.profile_columns(spark, tables)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_final_plan(result_df)
    )
    value_shuffles = [keys for keys in shuffles if "value" in keys]
    assert len(value_shuffles) == len(tables) and not any(
        "name" in keys for keys in value_shuffles
    )
    expected = [
        ("first", "x", 3, 0, 1, 2, 2, "b", 2),
        ("first", "y", 3, 3, 0, 0, None, None, 0),
        ("second", "x", 2, 0, 0, 2, 1, "c", 1),
    ]
    assert_same_rows(result_df, expected)


def test_value_counts_casts_all_types_to_string(spark):
    rows = [(7, date(2024, 2, 29), 0.0), (7, None, -0.0)]
    tables = {
        "full": make_df(spark, rows, "id bigint, value date, n double"),
        "empty": make_df(spark, [], "id bigint"),
    }
    expected = [
        ("full", "id", "7", 2),
        ("full", "id", None, 0),
        ("full", "value", "2024-02-29", 1),
        ("full", "value", None, 1),
        ("full", "n", "0.0", 1),
        ("full", "n", "-0.0", 1),
        ("full", "n", None, 0),
        ("empty", "id", None, 0),
    ]
    assert_same_rows(value_counts(spark, tables), expected)
