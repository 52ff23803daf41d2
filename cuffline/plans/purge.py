"""Purge patients past their retention period from the tables written by a full pipeline run."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct, lit

from cuffline.functions.coding import normalize_patient_code
from cuffline.functions.parsing import read_date, read_long
from cuffline.operators.joins import lookup_join, union_all
from cuffline.plans import runs
from cuffline.schema import EXTRACTS, PATIENT, VISIT_DATE, VISIT_ID, VISITS
from cuffline.session import run_concurrently
from cuffline.sources.exports import export_csv
from cuffline.sources.scratch import materialize
from cuffline.sources.warehouse import Warehouse

KEY = "_erasure_key"
STAGED = "staged"
TRUNCATED_MARKER = "_TABLE_EMPTIED"

# Maps each table to purge to its name in the purge report.
TABLES = {
    **{extract.bronze_table: extract.table for extract in EXTRACTS},
    **{extract.silver_table: extract.silver_table for extract in EXTRACTS},
    **{name: name for name in (runs.CONSOLIDATED, *runs.TRAINING_TABLES)},
}


def purge_expired(
    warehouse: Warehouse, cutoff_date: date, single_file: bool = True
) -> DataFrame:
    """Delete patients last seen before `cutoff_date`, rewrite both exports and return table counts.

    Patient codes are matched case-insensitively, and visits from all districts are considered.
    Patients with no parseable visit date are retained. A line item is deleted only if all visit
    records with its visit ID are deleted. The bronze visits table determines who has expired, so
    it is purged last and an interrupted purge can be completed by rerunning it.
    Persisted analyses and merged or streaming tables are not purged and must be rebuilt.
    """
    spark = warehouse.spark
    for name in TABLES:
        _finish_rewrite(warehouse, name)
    patients, visit_ids = _find_expired_keys(
        warehouse.table(VISITS.bronze_table).read(), cutoff_date
    )

    def purge_table(name: str) -> DataFrame:
        df = warehouse.table(name).read()
        has_patient = _has_column(df, PATIENT)
        join_key, expired_keys = (
            (normalize_patient_code(PATIENT), patients)
            if has_patient
            else (_visit_id(df), visit_ids)
        )
        rows_before = df.count()
        if not expired_keys.isEmpty():
            retained_df = lookup_join(
                df.withColumn(KEY, join_key), expired_keys, [KEY], "left_anti"
            ).drop(KEY)
            if (
                warehouse.folder("purge", name).replace(retained_df).count()
                < rows_before
            ):
                warehouse.files.write_text(_state_marker_path(warehouse, name), STAGED)
            _finish_rewrite(warehouse, name)
        return _summarize_purge(warehouse.table(name).read(), TABLES[name], rows_before)

    def export_table(name: str) -> None:
        export_csv(
            warehouse.table(name).read(), runs.export_path(warehouse, name), single_file
        )

    dependent_tables = [name for name in TABLES if name != VISITS.bronze_table]
    summaries = run_concurrently(
        spark, [partial(purge_table, name) for name in dependent_tables]
    )
    run_concurrently(
        spark, [partial(export_table, name) for name in runs.TRAINING_TABLES]
    )
    return union_all([purge_table(VISITS.bronze_table), *summaries])


def _find_expired_keys(
    raw_visits: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return expired patient codes and the visit IDs exclusive to them, each in a `KEY` column."""
    raw_visits = raw_visits.withColumn(KEY, normalize_patient_code(PATIENT))
    expired_patients = materialize(
        raw_visits.dropna(subset=KEY)
        .groupBy(KEY)
        .agg((F.max(read_date(VISIT_DATE)) < cutoff_date).alias("has_expired"))
        .filter("has_expired")
    )
    expired_visit_ids = (
        lookup_join(raw_visits, expired_patients, [KEY], "left")
        .groupBy(_visit_id(raw_visits).alias(KEY))
        .agg(bool_and(col("has_expired").isNotNull()).alias("has_expired"))
        .filter(col(KEY).isNotNull() & col("has_expired"))
    )
    return expired_patients.select(KEY), materialize(expired_visit_ids.select(KEY))


def _finish_rewrite(warehouse: Warehouse, name: str) -> None:
    """Truncate a table and move its staged files into place, to avoid writing the rows twice.

    A marker file in the staging directory stops a retry from truncating the table again after
    some files have already been moved.
    """
    fs, table = warehouse.files, warehouse.table(name)
    state_marker = _state_marker_path(warehouse, name)
    staging = warehouse.folder("purge", name)
    if fs.exists(state_marker) and fs.read_text(state_marker) == STAGED:
        truncated_marker = f"{staging.path}/{TRUNCATED_MARKER}"
        if not fs.exists(truncated_marker):
            table.replace(staging.read().limit(0))
            fs.write_text(truncated_marker, "")
        for file_name in list(fs.visible_names(staging.path)):
            fs.move(f"{staging.path}/{file_name}", f"{table.path}/{file_name}")
        if table.exists():
            warehouse.spark.catalog.refreshTable(table.name)
        fs.write_text(state_marker, "")
    if staging.exists():
        staging.clear()


def _state_marker_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("purge", f"{name}.state")


def _summarize_purge(df: DataFrame, name: str, rows_before: int) -> DataFrame:
    def count_distinct_or_null(column: str, expr: Column) -> Column:
        return (
            count_distinct(expr) if _has_column(df, column) else lit(None).cast("long")
        )

    return df.agg(
        lit(name).alias("table_name"),
        lit(rows_before).cast("long").alias("rows_before"),
        (rows_before - count("*")).alias("rows_erased"),
        count("*").alias("rows_after"),
        count_distinct_or_null(VISIT_ID, _visit_id(df)).alias("ids_after"),
        count_distinct_or_null(PATIENT, normalize_patient_code(PATIENT)).alias(
            "patients_after"
        ),
    )


def _has_column(df: DataFrame, column: str) -> bool:
    return column in map(str.lower, df.columns)


def _visit_id(df: DataFrame) -> Column:
    is_string_id = (VISIT_ID, "string") in [
        (name.lower(), dtype) for name, dtype in df.dtypes
    ]
    return read_long(VISIT_ID) if is_string_id else col(VISIT_ID)
