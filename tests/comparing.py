"""Helpers for comparing Spark results with reference results from SQL or Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cuffline.definitions import build_standalone_sql
from cuffline.schema import CATALOGS, DRUG_CLASSES, EXTRACTS

Rows = DataFrame | pa.Table | Iterable[Sequence]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a statement in an in-process DuckDB that has a view of each raw table."""
    with duckdb.connect() as connection:
        for source in (*EXTRACTS, *CATALOGS, DRUG_CLASSES):
            path = Path(data_dir, f"{source.table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(source.table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB."""
    return run_sql(data_dir, build_standalone_sql(name))


def collect_rows(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return [tuple(row) for row in rows]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates. Doubles use a 1e-9 tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}\nwanted {expected_row}\n({len(actual)} and {len(expected)} rows)"
    actual_count = len(actual)
    expected_count = len(expected)
    assert actual_count == expected_count


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: Sequence) -> tuple:
    exact = [None if isinstance(value, float) else value for value in row]
    rounded = [
        round(value, 7) if isinstance(value, float) else -math.inf for value in row
    ]
    return repr(exact), rounded


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
