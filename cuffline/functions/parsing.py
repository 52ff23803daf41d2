"""Strict parsers for raw strings. Malformed values become null regardless of ANSI mode.

Each parser validates against a regex before casting, because Spark's casts accept values that the
source forms do not allow ("NaN", "1d", control characters) and are slow on values they reject.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"


def read_int(name: str) -> Column:
    """Parse a 32-bit integer from digits with an optional sign."""
    return _when_matches(name, INTEGER_PATTERN, f"try_cast({name} AS INT)")


def read_long(name: str) -> Column:
    """Parse a 64-bit integer from digits with an optional sign."""
    return _when_matches(name, INTEGER_PATTERN, f"try_cast({name} AS BIGINT)")


def read_number(name: str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = f"try_cast({name} AS DOUBLE)"
    return _when_matches(
        name, NUMBER_PATTERN, f"if(abs({number}) < double('inf'), {number}, NULL)"
    )


def read_date(name: str) -> Column:
    """Parse a valid calendar date from exactly eight digits in yyyyMMdd format."""
    iso_date = f"concat_ws('-', substr({name}, 1, 4), substr({name}, 5, 2), substr({name}, 7, 2))"
    return _when_matches(name, DATE_PATTERN, f"try_cast({iso_date} AS DATE)")


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls in `value` with `default`."""
    return coalesce(value, lit(default))


def _when_matches(name: str, pattern: str, value_expr: str) -> Column:
    return expr(f"CASE WHEN {name} RLIKE r'{pattern}' THEN {value_expr} END")
