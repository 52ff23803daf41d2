"""Patient visit history: recency ranks, visit intervals and the patient-day table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, struct

from cuffline.functions.parsing import read_long
from cuffline.operators.joins import code_join, many_to_many_join, salted_join
from cuffline.operators.timeline import with_row_number, with_lag
from cuffline.plans.gold import LAG_COLUMNS, PREVIOUS_DATE, VISIT_ORDER
from cuffline.plans.silver import DIAGNOSIS_NAME, RAW_DATE
from cuffline.schema import (
    ADMIN_FLAG,
    AGE,
    CAPITATED,
    DIAGNOSIS,
    DIAGNOSIS_TYPE,
    DIASTOLIC,
    DISPOSITION,
    FACILITY_LEVEL,
    PATIENT,
    SERVICE_CODE,
    SERVICE_NAME,
    SEX,
    STAFF,
    STAY_DAYS,
    SYSTOLIC,
    VISIT_DATE,
    VISIT_ID,
)
from cuffline.sources.warehouse import Warehouse

VISITS_TABLE = "silver_district_visits"
VISITS_VIEW = "district_visits"
PAIRS_VIEW = "diagnosed_visits"
HISTORY_FOLDER = ("silver", "patient_day_history")

NUMERIC_ID = "visit_number"
PREVIOUS_DAY_LAG_COLUMNS = {**LAG_COLUMNS, "destino_anterior": DISPOSITION}
DAY_COLUMNS = (
    SEX,
    VISIT_ID,
    VISIT_DATE,
    AGE,
    FACILITY_LEVEL,
    SERVICE_CODE,
    SERVICE_NAME,
    STAY_DAYS,
    SYSTOLIC,
    DIASTOLIC,
    STAFF,
    ADMIN_FLAG,
    CAPITATED,
    DISPOSITION,
    RAW_DATE,
)


def with_recency_rank(visits: DataFrame) -> DataFrame:
    """Add a per-patient row number `rn`, where 1 is the latest visit. Null dates sort last."""
    ranked = with_row_number(visits, PATIENT, VISIT_ORDER, "rn", descending=True)
    return ranked.withColumn("rn", col("rn").cast("int"))


def compute_visit_intervals(visits: DataFrame) -> DataFrame:
    """Return the previous visit date and days elapsed per visit, or null for a first visit."""
    visit_keys = visits.select(PATIENT, VISIT_ID, VISIT_DATE)
    return with_lag(
        visit_keys, PATIENT, VISIT_ORDER, {PREVIOUS_DATE: VISIT_DATE}
    ).withColumn("dias_desde_anterior", datediff(VISIT_DATE, PREVIOUS_DATE))


def join_diagnosis_names(diagnoses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join typed diagnoses to their names in the silver catalog, dropping unmatched codes."""
    return code_join(diagnoses, catalog, DIAGNOSIS).withColumnRenamed(
        VISIT_ID, NUMERIC_ID
    )


def join_visit_diagnoses(visits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Join exact-district visits to their named diagnoses, returning one row per pair."""
    return many_to_many_join(_with_numeric_id(visits), diagnoses, [NUMERIC_ID]).drop(
        NUMERIC_ID
    )


def build_patient_days(visits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Build one row per patient and day from that day's first diagnosed visit.

    Lag columns come from the last diagnosed visit of the patient's previous visit day. Visits
    within a day are ordered by ID, and diagnoses within a visit by certainty, then code. Only the
    first and last visit of each day are needed, so they are aggregated before the window is
    applied. This keeps window partitions small even when many people share a patient code.
    """
    principal_diagnoses = diagnoses.groupBy(NUMERIC_ID).agg(
        F.min(struct(DIAGNOSIS_TYPE, DIAGNOSIS, DIAGNOSIS_NAME)).alias("diagnosis")
    )
    visit_struct = struct(NUMERIC_ID, *DAY_COLUMNS, "diagnosis")
    patient_days = (
        salted_join(_with_numeric_id(visits), principal_diagnoses, on=[NUMERIC_ID])
        .groupBy(PATIENT, VISIT_DATE)
        .agg(F.min(visit_struct).alias("first"), F.max(visit_struct).alias("last"))
    )
    window = Window.partitionBy(PATIENT).orderBy(VISIT_DATE)
    return patient_days.select(
        PATIENT,
        *[f"first.{name}" for name in DAY_COLUMNS],
        *[f"first.diagnosis.{name}" for name in (DIAGNOSIS_TYPE, DIAGNOSIS_NAME)],
        *[
            lag(f"last.{source}").over(window).alias(name)
            for name, source in PREVIOUS_DAY_LAG_COLUMNS.items()
        ],
    )


def publish_patient_days(
    warehouse: Warehouse, visits: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Write the patient-day history to its folder and expose its inputs as SQL views.

    Visits are published as the persistent view `district_visits`, and visit-diagnosis pairs as
    the temporary view `diagnosed_visits`.
    """
    warehouse.table(VISITS_TABLE).replace(visits)
    visits_view = warehouse.publish_view(VISITS_VIEW, VISITS_TABLE)
    # Use a plain join so creating the view triggers no job and filters push down to the scans.
    visit_diagnoses = (
        _with_numeric_id(visits_view).join(diagnoses, NUMERIC_ID).drop(NUMERIC_ID)
    )
    visit_diagnoses.createOrReplaceTempView(PAIRS_VIEW)
    return warehouse.folder(*HISTORY_FOLDER).replace(
        build_patient_days(visits_view, diagnoses)
    )


def _with_numeric_id(visits: DataFrame) -> DataFrame:
    return visits.withColumn(NUMERIC_ID, read_long(VISIT_ID)).dropna(subset=NUMERIC_ID)
