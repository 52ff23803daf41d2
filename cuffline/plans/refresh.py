"""Incremental refresh of the per-visit training table.

Consolidated visits are also persisted, so a load aggregates only the line items of affected visits
and writes only those visits and their patients' history.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cuffline.operators.joins import lookup_join, union_all
from cuffline.operators.merge import KeyedStore
from cuffline.plans import gold
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.merges import LOAD_NO
from cuffline.plans.records import Records
from cuffline.plans.silver import clean
from cuffline.schema import EXTRACTS, LINE_EXTRACTS, PATIENT, VISIT_ID, VISITS, Extract
from cuffline.session import run_concurrently
from cuffline.sources.scratch import materialize
from cuffline.sources.warehouse import Table, Warehouse

VISITS_TABLE = "gold_refreshed_visits"
HISTORY_TABLE = "gold_refreshed_history"


def get_visits_store(warehouse: Warehouse) -> KeyedStore:
    """Return the store of consolidated visits, keyed by visit ID and the form's load number."""
    return KeyedStore(warehouse.table(VISITS_TABLE), [VISIT_ID, LOAD_NO])


def get_history_store(warehouse: Warehouse) -> KeyedStore:
    """Return the store for the training table maintained by `refresh_history`."""
    return KeyedStore(warehouse.table(HISTORY_TABLE), [PATIENT])


def refresh_history(
    warehouse: Warehouse,
    extracts: Mapping[Extract, DataFrame],
    load_no: int,
    cohort: Cohort = STUDY_COHORT,
) -> None:
    """Write one load of the five raw extracts to silver and recompute the affected patients.

    A late-arriving visit changes the next visit's lookback features, so each affected patient's
    full history is recomputed. Each load has its own partition in every table, making reruns
    idempotent. Both catalogs must already be stored, and a catalog change requires a full rebuild.
    """

    def write_partition(extract: Extract) -> None:
        silver_df = clean(extracts[extract], extract, cohort).withColumn(
            LOAD_NO, lit(load_no)
        )
        _get_loads_table(warehouse, extract).replace_partitions(silver_df, LOAD_NO)

    run_concurrently(
        warehouse.spark, [partial(write_partition, extract) for extract in extracts]
    )
    silver_tables = {
        extract: _get_loads_table(warehouse, extract).read() for extract in EXTRACTS
    }
    records = Records.from_silver(warehouse).replacing(silver_tables)
    visits_store = get_visits_store(warehouse)
    history_store = get_history_store(warehouse)
    is_initial_load = not history_store.store.exists()

    affected_records = (
        records if is_initial_load else _get_affected_records(records, load_no)
    )
    visits_df = materialize(gold.consolidate(affected_records))
    visits_store.upsert(visits_df, load_no)
    if not is_initial_load:
        patients_df = visits_df.select(PATIENT).distinct()
        visits_df = materialize(
            lookup_join(visits_store.read(), patients_df, [PATIENT], "left_semi")
        )
    history_store.upsert(gold.visit_history(visits_df.drop(LOAD_NO)), load_no)


def _get_loads_table(warehouse: Warehouse, extract: Extract) -> Table:
    return warehouse.table(f"{extract.silver_table}_by_load")


def _get_affected_records(records: Records, load_no: int) -> Records:
    """Return the visit rows that are new or gained line items in a load, with all their items."""

    def get_visit_ids(df: DataFrame) -> DataFrame:
        return materialize(df.select(VISIT_ID).dropna().distinct())

    is_new = col(LOAD_NO) == load_no
    new_lines_df = union_all(
        records[extract].filter(is_new) for extract in LINE_EXTRACTS
    )
    updated_df = lookup_join(
        records.visits.filter(~is_new),
        get_visit_ids(new_lines_df),
        [VISIT_ID],
        "left_semi",
    )
    visits_df = materialize(records.visits.filter(is_new).unionByName(updated_df))
    ids_df = get_visit_ids(visits_df)
    line_dfs = {
        e: lookup_join(records[e], ids_df, [VISIT_ID], "left_semi")
        for e in LINE_EXTRACTS
    }
    return records.replacing({VISITS: visits_df, **line_dfs})
