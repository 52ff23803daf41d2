"""Gold layer: consolidated visits and the two training tables derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, datediff, lead, struct

from cuffline.functions.aggregates import money_sum, collect_sorted_set
from cuffline.functions.parsing import or_default
from cuffline.operators.joins import code_join, salted_join
from cuffline.operators.selection import RANK, top_n_per_key
from cuffline.operators.timeline import total_order, with_lag
from cuffline.plans.records import Records
from cuffline.schema import (
    COST,
    DIAGNOSIS,
    DIAGNOSIS_CATALOG,
    DIAGNOSIS_TYPE,
    DIASTOLIC,
    DISPOSITION,
    DRUG,
    EXTRACTS,
    MEDICATION_CATALOG,
    PATIENT,
    PROCEDURE,
    QUANTITY,
    SERVICE_CODE,
    SUPPLY,
    SYSTOLIC,
    VISIT_COLUMNS,
    VISIT_DATE,
    VISIT_DETAILS,
    VISIT_ID,
)

INPUTS = (*EXTRACTS, DIAGNOSIS_CATALOG, MEDICATION_CATALOG)

PRINCIPAL_DIAGNOSIS = "diagnostico_principal"
DRUG_LINES = "cant_tipos_medicamentos"
DRUG_UNITS = "total_medicamentos_entregados"
DRUG_COST = "costo_total_medicamentos"
DRUG_NAMES = "nombres_medicamentos"
PROCEDURE_LINES = "cant_procedimientos"
SUPPLY_LINES = "cant_insumos"
SUPPLY_COST = "costo_total_insumos"

TARGET = "target_destino"
PREVIOUS_DATE = "fecha_atencion_anterior"
PREVIOUS_SYSTOLIC = "sist_anterior"
PREVIOUS_DIASTOLIC = "diast_anterior"
DAYS_SINCE_PREVIOUS = "dias_desde_ultima_cita"

NAME_SEPARATOR = " | "
NO_PREVIOUS_VISIT = -1

# Per-visit summary columns and their defaults for visits with no matching line items.
SUMMARY_DEFAULTS = {
    PRINCIPAL_DIAGNOSIS: "SIN DIAGNOSTICO",
    DIAGNOSIS_TYPE: None,
    DRUG_LINES: 0,
    DRUG_UNITS: 0,
    DRUG_COST: 0.0,
    DRUG_NAMES: "SIN MEDICACION",
    PROCEDURE_LINES: 0,
    SUPPLY_LINES: 0,
    SUPPLY_COST: 0.0,
}

VISIT_ORDER = (VISIT_DATE, VISIT_ID)
LAG_COLUMNS = {
    PREVIOUS_DATE: VISIT_DATE,
    PREVIOUS_SYSTOLIC: SYSTOLIC,
    PREVIOUS_DIASTOLIC: DIASTOLIC,
}


def select_principal_codes(diagnoses: DataFrame) -> DataFrame:
    """Select the highest-certainty diagnosis per visit, breaking ties by the lowest code."""
    return (
        diagnoses.dropna(subset=VISIT_ID)
        .groupBy(VISIT_ID)
        .agg(F.min(struct(DIAGNOSIS_TYPE, DIAGNOSIS)).alias("line"))
        .select(VISIT_ID, "line.*")
    )


def get_principal_diagnoses(records: Records) -> DataFrame:
    """Look up each visit's principal diagnosis name. Duplicate catalog codes fan out the rows."""
    return (
        select_principal_codes(records.diagnoses)
        .transform(code_join, records[DIAGNOSIS_CATALOG], DIAGNOSIS, "left")
        .select(
            VISIT_ID,
            col(DIAGNOSIS_CATALOG.label).alias(PRINCIPAL_DIAGNOSIS),
            DIAGNOSIS_TYPE,
        )
    )


def medication_summaries(records: Records) -> DataFrame:
    """Aggregate medication line count, units, cost and drug names per visit.

    Line items are double-counted if their code appears twice in the catalog.
    """
    catalog = records[MEDICATION_CATALOG].withColumnRenamed(
        MEDICATION_CATALOG.code, DRUG
    )
    return (
        records.medications.dropna(subset=VISIT_ID)
        .transform(code_join, catalog, DRUG, "left")
        .groupBy(VISIT_ID)
        .agg(
            count(DRUG).alias(DRUG_LINES),
            F.sum(QUANTITY).alias(DRUG_UNITS),
            money_sum(COST).alias(DRUG_COST),
            array_join(
                collect_sorted_set(MEDICATION_CATALOG.label), NAME_SEPARATOR
            ).alias(DRUG_NAMES),
        )
    )


def summarize_procedures(records: Records) -> DataFrame:
    """Count procedure line items with a non-null code per visit, ignoring quantities."""
    procedures = records.procedures.dropna(subset=VISIT_ID)
    return procedures.groupBy(VISIT_ID).agg(count(PROCEDURE).alias(PROCEDURE_LINES))


def summarize_supplies(records: Records) -> DataFrame:
    """Count non-null supply codes and sum the cost of all supply line items per visit."""
    return (
        records.supplies.dropna(subset=VISIT_ID)
        .groupBy(VISIT_ID)
        .agg(count(SUPPLY).alias(SUPPLY_LINES), money_sum(COST).alias(SUPPLY_COST))
    )


def consolidate(records: Records) -> DataFrame:
    """Join visits to their principal diagnosis and medication, procedure and supply summaries.

    Line items are aggregated per visit before joining to avoid fan-out, and all four joins share
    the same partitioning. Spark prunes tables whose columns the caller does not use.
    Any columns beyond the 15 standard visit columns are appended at the end.
    """
    visits = records.visits
    summaries = (
        medication_summaries(records),
        summarize_procedures(records),
        summarize_supplies(records),
        get_principal_diagnoses(records),
    )
    return salted_join(visits, *summaries, on=[VISIT_ID], how="left").select(
        VISIT_ID,
        PATIENT,
        *VISIT_DETAILS,
        *[
            or_default(name, default).alias(name)
            for name, default in SUMMARY_DEFAULTS.items()
        ],
        *[name for name in visits.columns if name not in VISIT_COLUMNS],
    )


def visit_history(consolidated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the per-visit training table, with lag features from the patient's previous visit.

    `consolidated` should already be materialized. `keep` lists extra columns to prepend, such as
    the visit ID and date.
    """
    return _build_training_table(
        with_lag(consolidated, PATIENT, VISIT_ORDER, LAG_COLUMNS), keep
    )


def latest_visits(consolidated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the per-patient training table: the latest `visit_history` row for each patient.

    That row depends only on the patient's two latest visits, so older visits are not shuffled.
    """
    order_by = total_order(consolidated, PATIENT, VISIT_ORDER)
    recency_window = Window.partitionBy(PATIENT).orderBy(RANK)
    lag_cols = {
        name: lead(source).over(recency_window) for name, source in LAG_COLUMNS.items()
    }
    latest_two = top_n_per_key(consolidated, [PATIENT], order_by, 2)
    return _build_training_table(
        latest_two.withColumns(lag_cols).filter(col(RANK) == 1), keep
    )


def _build_training_table(visits: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Drop visit identifiers, rename the target column and fill null lag features."""
    detail_cols = [
        name for name in VISIT_DETAILS if name not in (SERVICE_CODE, VISIT_DATE)
    ]
    lag_cols = {
        PREVIOUS_SYSTOLIC: col(PREVIOUS_SYSTOLIC),
        PREVIOUS_DIASTOLIC: col(PREVIOUS_DIASTOLIC),
        DAYS_SINCE_PREVIOUS: datediff(VISIT_DATE, PREVIOUS_DATE),
    }
    return visits.select(
        *keep,
        PATIENT,
        *detail_cols,
        *SUMMARY_DEFAULTS,
        *[
            or_default(expr, NO_PREVIOUS_VISIT).alias(name)
            for name, expr in lag_cols.items()
        ],
    ).withColumnRenamed(DISPOSITION, TARGET)
