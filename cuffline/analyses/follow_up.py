"""Follow-up analyses: the patient recall list and the care cascade."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    upper,
    year,
)

from cuffline.analyses.timelines import filter_dated_visits, dispensings, measured_days
from cuffline.functions.coding import normalize_patient_code
from cuffline.functions.pressure import is_controlled, pressure_level
from cuffline.operators.joins import union_all
from cuffline.operators.selection import top_row_per_key
from cuffline.plans.records import Records
from cuffline.schema import DIASTOLIC, DISPOSITION, PATIENT, SYSTOLIC, VISIT_DATE

DECEASED = "FALLECIDO"


def overdue_patients(
    visits: DataFrame, today: date, max_gap_days: int = 90
) -> DataFrame:
    """Return living patients with an uncontrolled last reading and no visit in `max_gap_days` days.

    Patient codes are matched case-insensitively and returned in uppercase.
    """
    normalized_visits = visits.withColumn(PATIENT, normalize_patient_code(PATIENT))
    visits_to_date = filter_dated_visits(normalized_visits).filter(
        col(VISIT_DATE) <= today
    )
    overdue = (
        visits_to_date.groupBy(PATIENT)
        .agg(
            F.max(VISIT_DATE).alias("last_visit"),
            count_if(upper(DISPOSITION) == DECEASED).alias("death_notices"),
        )
        .withColumn("days_absent", datediff(lit(today), "last_visit"))
        .filter((col("days_absent") > max_gap_days) & (col("death_notices") == 0))
    )
    latest_readings = top_row_per_key(
        measured_days(visits_to_date), [PATIENT], [VISIT_DATE]
    )
    return overdue.join(latest_readings.filter(~is_controlled()), PATIENT).select(
        PATIENT,
        "last_visit",
        "days_absent",
        col(VISIT_DATE).alias("reading_date"),
        col(SYSTOLIC).alias("systolic"),
        col(DIASTOLIC).alias("diastolic"),
        pressure_level().alias("bp_level"),
    )


def care_cascade(records: Records) -> DataFrame:
    """Count patients per year at each cascade stage: seen, measured, treated and controlled.

    Each stage is a subset of the previous one. A patient is treated if any drug was dispensed that
    year. Control status is based on the year's last daily reading.
    """
    events = union_all(
        [
            filter_dated_visits(records.visits).select(PATIENT, VISIT_DATE),
            dispensings(records).select(
                PATIENT, VISIT_DATE, lit(True).alias("treated")
            ),
            measured_days(records.visits).select(
                PATIENT,
                VISIT_DATE,
                col(VISIT_DATE).alias("measured_on"),
                is_controlled().alias("controlled"),
            ),
        ]
    )
    has_reading = col("controlled").isNotNull()
    return (
        events.groupBy(PATIENT, year(VISIT_DATE).alias("visit_year"))
        .agg(
            bool_or("treated").alias("treated"),
            max_by("controlled", "measured_on").alias("controlled"),
        )
        .groupBy("visit_year")
        .agg(
            count("*").alias("seen"),
            count_if(has_reading).alias("measured"),
            count_if(has_reading & col("treated")).alias("treated"),
            count_if(col("treated") & col("controlled")).alias("controlled"),
        )
    )
