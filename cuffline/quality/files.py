"""Validation of source files before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    get,
    lit,
    map_from_arrays,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from cuffline.schema import EXTRACTS
from cuffline.sources.extracts import header_names, is_blank, split_fields
from cuffline.sources.layouts import ACCEPTED, header_status

LEADING_BYTE_ORDER_MARK = r"^\x{FEFF}"


def audit_files(files_df: DataFrame) -> DataFrame:
    """Validate each archived file's header and field counts against the schema for its file name.

    The status is ignored, empty, bad_header or accepted, following the bronze load rules. Metrics
    are reported only for accepted files. Each file is validated independently, without a shuffle.
    """
    text = regexp_replace("content", LEADING_BYTE_ORDER_MARK, "")
    lines = F.filter(split(text, "\n"), lambda line: ~is_blank(line))
    status = (
        when(col("expected").isNull(), "ignored")
        .when(size("lines") == 0, "empty")
        .otherwise(header_status(col("names")))
    )
    parsed_df = (
        files_df.withColumn("expected", _expected_headers()[col("file_name")])
        .withColumn("lines", when(col("expected").isNotNull(), lines))
        .withColumn("names", header_names(get("lines", 0)))
        .withColumn("widths", transform("lines", lambda line: size(split_fields(line))))
        .withColumn("status", status)
    )
    metrics = {
        "record_count": (size("lines") - 1).cast("long"),
        "short_records": size(F.filter("widths", lambda n: n < size("names"))).cast(
            "long"
        ),
        "long_records": size(F.filter("widths", lambda n: n > size("names"))).cast(
            "long"
        ),
        "missing_columns": _to_sorted_csv(array_except("expected", "names")),
        "extra_columns": _to_sorted_csv(array_except("names", "expected")),
    }
    is_accepted = col("status") == ACCEPTED
    return parsed_df.select(
        "file_id",
        "status",
        *[when(is_accepted, metric).alias(name) for name, metric in metrics.items()],
    )


def _expected_headers() -> Column:
    file_names = [extract.file_name for extract in EXTRACTS]
    headers = [[name.upper() for name in extract.columns] for extract in EXTRACTS]
    return map_from_arrays(lit(file_names), lit(headers))


def _to_sorted_csv(names: Column) -> Column:
    return array_join(sort_array(names), ",")
