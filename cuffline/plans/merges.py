"""Upsert incremental extracts into silver tables so that corrections replace earlier records.

The caller assigns ascending load numbers. Rerunning a load with the same number is idempotent.
"""

import logging
import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when

from cuffline.functions.coding import certainty_code
from cuffline.operators.joins import salted_join, union_all
from cuffline.operators.merge import FIRST_LOAD, LAST_LOAD, KeyedStore
from cuffline.operators.selection import top_row_per_key
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.history import HISTORY_FOLDER
from cuffline.plans.records import Source
from cuffline.plans.silver import (
    EXACT_DISTRICT_COLUMNS,
    get_exact_district_visits,
    prepare_catalog,
)
from cuffline.schema import (
    CUTOFF,
    DIAGNOSES,
    DIAGNOSIS,
    DIAGNOSIS_TYPE,
    PATIENT,
    VISIT_DATE,
    VISIT_ID,
    VISITS,
    Catalog,
)
from cuffline.session import run_concurrently
from cuffline.sources.scratch import materialize
from cuffline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_NO = "load_no"
LAST_ACTION = "last_action"
REJECTED_ROWS = "rejected_rows"
REJECTED_DAYS = "rejected_patient_days"


def split_at_cutoff(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those extracted up to a yyyyMMdd cutoff (or undated) and later ones."""
    is_after_cutoff = col(CUTOFF) > cutoff
    return df.filter(col(CUTOFF).isNull() | ~is_after_cutoff), df.filter(
        is_after_cutoff
    )


def get_merged_table(warehouse: Warehouse, source: Source) -> KeyedStore:
    """Return the upsert target table for an extract or catalog."""
    merge_key = source.code if isinstance(source, Catalog) else VISIT_ID
    return KeyedStore(warehouse.table(f"merged_{source.table}"), [merge_key])


def merge_load(
    warehouse: Warehouse,
    raw_tables: Mapping[Source, DataFrame],
    load_no: int,
    cohort: Cohort = STUDY_COHORT,
) -> None:
    """Clean one load of raw tables and upsert each on its merge key, creating tables as needed.

    The latest record is kept for each visit. A visit's latest line items replace all its existing
    ones, and catalog rows replace those with the same code. Rows with a null key are written to
    `rejected_rows`.
    """
    cleaned = {
        source: _clean_source(df, source, cohort) for source, df in raw_tables.items()
    }
    targets = {source: get_merged_table(warehouse, source) for source in raw_tables}

    def upsert(source: Source) -> None:
        target = targets[source]
        valid_df = cleaned[source].dropna(subset=target.keys)
        if source == VISITS:
            latest_df = top_row_per_key(
                valid_df, target.keys, [CUTOFF, *EXACT_DISTRICT_COLUMNS[1:]]
            )
            target.upsert_tracked(latest_df.drop(CUTOFF), load_no)
        else:
            target.upsert(
                (
                    valid_df
                    if isinstance(source, Catalog)
                    else _get_latest_lines(valid_df)
                ),
                load_no,
            )

    rejects = union_all(
        _find_null_key_rows(cleaned[s], targets[s].keys, s.table) for s in raw_tables
    )
    report_task = partial(_report_rejects, warehouse, REJECTED_ROWS, rejects, load_no)
    run_concurrently(
        warehouse.spark,
        [*(partial(upsert, source) for source in raw_tables), report_task],
    )


def get_patient_days_store(warehouse: Warehouse) -> KeyedStore:
    """Return the upsert target for the patient-day history."""
    layer, name = HISTORY_FOLDER
    folder = warehouse.folder(layer, f"merged_{name}")
    return KeyedStore(folder, [PATIENT, VISIT_DATE])


def merge_patient_days(
    warehouse: Warehouse, patient_days: DataFrame, load_no: int
) -> None:
    """Upsert a rebuilt patient-day history, writing only new or changed rows.

    Rows with a null patient or date are written to `rejected_patient_days`.
    """
    target = get_patient_days_store(warehouse)
    patient_days = materialize(patient_days)
    rejects = _find_null_key_rows(patient_days, target.keys, HISTORY_FOLDER[1])
    _report_rejects(warehouse, REJECTED_DAYS, rejects, load_no)
    target.upsert_tracked(
        patient_days.dropna(subset=target.keys), load_no, only_changes=True
    )


def with_last_action(df: DataFrame, load_no: int, unchanged_label: str) -> DataFrame:
    """Replace the load tracking columns with the merge action that `load_no` applied to each row."""
    action = (
        when(col(FIRST_LOAD) == load_no, "inserted")
        .when(col(LAST_LOAD) == load_no, "updated")
        .otherwise(unchanged_label)
    )
    return df.withColumn(LAST_ACTION, action).drop(FIRST_LOAD, LAST_LOAD)


def _clean_source(raw_df: DataFrame, source: Source, cohort: Cohort) -> DataFrame:
    if isinstance(source, Catalog):
        return prepare_catalog(raw_df, source)
    if source == VISITS:
        return get_exact_district_visits(raw_df, cohort, keep=[CUTOFF])
    if source == DIAGNOSES:
        certainty = certainty_code(DIAGNOSIS_TYPE).alias(DIAGNOSIS_TYPE)
        return raw_df.select(VISIT_ID, DIAGNOSIS, certainty, CUTOFF)
    return raw_df


def _get_latest_lines(line_items: DataFrame) -> DataFrame:
    latest_cutoffs = line_items.groupBy(VISIT_ID).agg(F.max(CUTOFF).alias("newest"))
    is_latest = col(CUTOFF).eqNullSafe(col("newest"))
    return (
        salted_join(line_items, latest_cutoffs, on=[VISIT_ID])
        .filter(is_latest)
        .drop("newest")
    )


def _find_null_key_rows(
    df: DataFrame, keys: Sequence[str], table_name: str
) -> DataFrame:
    has_null_key = reduce(operator.or_, [col(key).isNull() for key in keys])
    return df.filter(has_null_key).select(
        lit(table_name).alias("table_name"), to_json(struct("*")).alias("record")
    )


def _report_rejects(
    warehouse: Warehouse, name: str, rejects: DataFrame, load_no: int
) -> None:
    rejects_table = warehouse.table(name)
    rejects_table.replace_partitions(rejects.withColumn(LOAD_NO, lit(load_no)), LOAD_NO)
    if count := rejects_table.read().filter(col(LOAD_NO) == load_no).count():
        log.warning(
            "load %d had %d rows without a key; see %s",
            load_no,
            count,
            rejects_table.name,
        )
