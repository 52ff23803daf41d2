"""Patient profiles with one summary row per patient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit

from cuffline.analyses.timelines import with_patient
from cuffline.functions.aggregates import money_sum
from cuffline.functions.pressure import null_if_invalid_reading
from cuffline.operators.joins import union_all
from cuffline.plans.records import Records
from cuffline.schema import (
    COST,
    DIAGNOSIS,
    DRUG,
    PATIENT,
    PROCEDURE,
    STAY_DAYS,
    SYSTOLIC,
    VISIT_DATE,
    VISIT_ID,
)


def patient_profiles(records: Records) -> DataFrame:
    """Summarize each patient's visits, blood pressure, diagnoses, drugs, procedures and costs."""
    visit_stats = (
        records.visits.dropna(subset=PATIENT)
        .groupBy(PATIENT)
        .agg(
            count("*").alias("visits"),
            F.min(VISIT_DATE).alias("first_date"),
            F.max(VISIT_DATE).alias("last_date"),
            F.sum(greatest(STAY_DAYS, lit(0))).alias("hospital_days"),
            avg(null_if_invalid_reading(SYSTOLIC)).alias("mean_systolic"),
        )
    )
    item_stats = _aggregate_line_items(records)
    return visit_stats.join(item_stats, PATIENT, "left").fillna(
        0, item_stats.drop(PATIENT).columns
    )


def _aggregate_line_items(records: Records) -> DataFrame:
    """Aggregate line items per patient, unioning the four tables first to join only once."""
    has_procedure_code = col(PROCEDURE).isNotNull().cast("long")
    line_items = union_all(
        [
            records.diagnoses.select(VISIT_ID, DIAGNOSIS),
            records.medications.select(
                VISIT_ID, DRUG, col(COST).alias("medication_cost")
            ),
            records.procedures.select(
                VISIT_ID, has_procedure_code.alias("procedure_count")
            ),
            records.supplies.select(VISIT_ID, col(COST).alias("supply_cost")),
        ]
    )
    per_visit = line_items.groupBy(VISIT_ID, DIAGNOSIS, DRUG).agg(*_total_aggregates())
    return (
        with_patient(per_visit, records.visits)
        .groupBy(PATIENT, DIAGNOSIS, DRUG)
        .agg(*_total_aggregates())
        .groupBy(PATIENT)
        .agg(
            count(DIAGNOSIS).alias("diagnoses"),
            count(DRUG).alias("drugs"),
            *_total_aggregates()
        )
    )


def _total_aggregates() -> list[Column]:
    return [
        F.sum("procedure_count").alias("procedure_count"),
        money_sum("medication_cost").alias("medication_cost"),
        money_sum("supply_cost").alias("supply_cost"),
    ]
