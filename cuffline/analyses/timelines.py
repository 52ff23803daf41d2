"""Patient-day aggregations and helpers shared by the longitudinal analyses.

A patient code can have any number of visit rows, but its distinct dates are limited by the date
range. Aggregating by day first therefore bounds the partition size of downstream patient windows.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col

from cuffline.functions.coding import plausible_age
from cuffline.functions.pressure import is_valid_reading
from cuffline.operators.joins import salted_join
from cuffline.plans.records import Records
from cuffline.schema import (
    AGE,
    DIASTOLIC,
    DRUG,
    PATIENT,
    QUANTITY,
    SEX,
    SYSTOLIC,
    VISIT_DATE,
    VISIT_ID,
)


def patient_day_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by patient and any extra keys, ordered by visit date."""
    return Window.partitionBy(PATIENT, *keys).orderBy(VISIT_DATE)


def filter_dated_visits(visits: DataFrame) -> DataFrame:
    """Drop visits with a null patient or visit date."""
    return visits.dropna(subset=[PATIENT, VISIT_DATE])


def measured_days(visits: DataFrame) -> DataFrame:
    """Average valid readings per patient and day, including the recorded age and sex."""
    return (
        filter_dated_visits(visits)
        .filter(is_valid_reading())
        .groupBy(PATIENT, VISIT_DATE)
        .agg(
            avg(SYSTOLIC).alias(SYSTOLIC),
            avg(DIASTOLIC).alias(DIASTOLIC),
            avg(plausible_age(AGE)).alias(AGE),
            bool_or(col(SEX) == "F").alias("is_female"),
        )
    )


def with_patient_and_date(line_items: DataFrame, visits: DataFrame) -> DataFrame:
    """Join line items (one row per visit and code) to each patient and date for their visit ID."""
    return _with_visit_columns(line_items, visits, PATIENT, VISIT_DATE)


def with_patient(line_items: DataFrame, visits: DataFrame) -> DataFrame:
    """Join line items (one row per visit and code) to each patient for their visit ID."""
    return _with_visit_columns(line_items, visits, PATIENT)


def dispensings(records: Records) -> DataFrame:
    """Sum the `units` dispensed per visit and drug, and add the patient and date."""
    dispensed_units = (
        records.medications.filter(col(QUANTITY) > 0)
        .dropna(subset=DRUG)
        .groupBy(VISIT_ID, DRUG)
        .agg(F.sum(QUANTITY).alias("units"))
    )
    return with_patient_and_date(dispensed_units, records.visits)


def first_dispensing_dates(records: Records) -> DataFrame:
    """Return the first dispensing date per patient and drug as `start`."""
    return (
        dispensings(records)
        .groupBy(PATIENT, DRUG)
        .agg(F.min(VISIT_DATE).alias("start"))
    )


def _with_visit_columns(
    line_items: DataFrame, visits: DataFrame, *columns: str
) -> DataFrame:
    visit_lookup = visits.select(VISIT_ID, *columns).dropna().distinct()
    return salted_join(visit_lookup, line_items, on=[VISIT_ID], sampled=visits)
