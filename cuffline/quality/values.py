"""Value-level data quality checks: column profiling, parse validation and range validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    map_from_arrays,
    size,
    split,
    struct,
    when,
)

from cuffline.functions.parsing import or_default
from cuffline.functions.pressure import reading_status
from cuffline.operators.joins import union_all
from cuffline.operators.statistics import compute_column_stats
from cuffline.plans.silver import COLUMN_PARSERS
from cuffline.schema import DIASTOLIC, PATIENT, SYSTOLIC, VISIT_DATE, VISIT_ID
from cuffline.sources.warehouse import Warehouse

FAILING_COLUMNS = "failing_columns"


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column: null, padded and distinct counts, maximum length and mode."""
    value, frequency = col("value"), col("n")
    is_padded = value.startswith(" ") | value.endswith(" ")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("negated"), value))
    )
    return compute_column_stats(
        spark,
        tables,
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency)).alias("null_count"),
        F.sum(when(is_padded, frequency).otherwise(0)).alias("padded"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        or_default(-most_frequent["negated"], 0).alias("top_count"),
    )


def with_failing_columns(raw_df: DataFrame) -> DataFrame:
    """Add an array column listing the columns whose non-null values fail to parse in each row."""
    failures = [
        when(col(name).isNotNull() & COLUMN_PARSERS[name](name).isNull(), name)
        for name in raw_df.columns
        if name in COLUMN_PARSERS
    ]
    failing_names = concat_ws(",", *failures)
    return raw_df.withColumn(
        FAILING_COLUMNS, array_remove(split(failing_names, ","), "")
    )


def quarantine(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write every row of each raw table to either `passed_<table>` or `quarantined_<table>`.

    Returns one row per unparseable value in the stored quarantine tables.
    """
    outputs = {}
    for name, raw_df in tables.items():
        checked_df = with_failing_columns(raw_df)
        is_valid = size(FAILING_COLUMNS) == 0
        outputs[f"passed_{name}"] = checked_df.filter(is_valid).drop(FAILING_COLUMNS)
        outputs[f"quarantined_{name}"] = checked_df.filter(~is_valid)
    stored_tables = warehouse.replace_tables(outputs)
    return union_all(
        _extract_unparseable_values(name, stored_tables[f"quarantined_{name}"].read())
        for name in tables
    )


def validate_readings(visits_df: DataFrame) -> DataFrame:
    """Return each visit's blood pressure reading and its status: valid, missing or out_of_range."""
    return visits_df.select(
        VISIT_ID,
        PATIENT,
        VISIT_DATE,
        SYSTOLIC,
        DIASTOLIC,
        reading_status().alias("status"),
    )


def _extract_unparseable_values(
    table_name: str, quarantined_df: DataFrame
) -> DataFrame:
    typed_columns = [name for name in quarantined_df.columns if name in COLUMN_PARSERS]
    raw_values = map_from_arrays(lit(typed_columns), array(*typed_columns))
    return quarantined_df.withColumn("column_name", explode(FAILING_COLUMNS)).select(
        lit(table_name).alias("table_name"),
        VISIT_ID,
        "column_name",
        raw_values[col("column_name")].alias("raw_value"),
    )
