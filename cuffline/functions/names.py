"""Normalize headers and sheet names into column and table names.

The three header rules differ, and stored tables depend on each: "AÑO  ATENCIÓN" becomes
AO_ATENCIN in an extract, AO__ATENCIN in a text catalog and ano__atencion in a typed catalog.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, upper

# Accented Spanish letters and their ASCII equivalents.
ACCENTED_CHARS = "áéíóúñ"
UNACCENTED_CHARS = "aeioun"


def extract_column_name(header: Column) -> Column:
    """Uppercase an extract header, replacing each run of whitespace with one underscore."""
    return upper(
        _remove_non_word_chars(
            regexp_replace(_trim_whitespace(header), r"(?U)\s+", "_")
        )
    )


def catalog_column_name(header: Column) -> Column:
    """Uppercase a text catalog header, replacing each space with an underscore."""
    return _remove_non_word_chars(upper(_spaces_to_underscores(header)))


def typed_column_name(header: Column) -> Column:
    """Lowercase a header. Accented letters are ASCII-folded if uppercase, dropped if lowercase."""
    return lower(
        _remove_non_word_chars(
            translate(
                _spaces_to_underscores(header),
                ACCENTED_CHARS.upper(),
                UNACCENTED_CHARS.upper(),
            )
        )
    )


def table_slug(sheet: Column) -> Column:
    """Convert a sheet name to a lowercase, ASCII-folded slug for use in a table name."""
    return _remove_non_word_chars(
        translate(
            lower(_spaces_to_underscores(sheet)), ACCENTED_CHARS, UNACCENTED_CHARS
        )
    )


def _trim_whitespace(text: Column) -> Column:
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def _spaces_to_underscores(text: Column) -> Column:
    return translate(_trim_whitespace(text), " ", "_")


def _remove_non_word_chars(text: Column) -> Column:
    return regexp_replace(text, r"\W", "")
