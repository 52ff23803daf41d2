"""Healthcare utilization analyses: hospital stays, dispositions, procedures and care episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from cuffline.analyses.timelines import patient_day_window, filter_dated_visits
from cuffline.functions.parsing import or_default
from cuffline.operators.selection import asof_join
from cuffline.operators.statistics import scalar_aggregate
from cuffline.plans.gold import PRINCIPAL_DIAGNOSIS
from cuffline.plans.records import Records
from cuffline.schema import (
    DISPOSITION,
    FACILITY_LEVEL,
    PATIENT,
    PROCEDURE,
    PROCEDURE_CATALOG,
    SERVICE_CODE,
    STAY_DAYS,
    VISIT_DATE,
    VISIT_ID,
)

PLAUSIBLE_STAY_DAYS = (1, 365)


def hospital_stays(visits: DataFrame) -> DataFrame:
    """Summarize admissions and length of stay per service and facility level."""
    stay_days = when(col(STAY_DAYS) > 0, col(STAY_DAYS))
    return visits.groupBy(SERVICE_CODE, FACILITY_LEVEL).agg(
        count("*").alias("visits"),
        count(stay_days).alias("admissions"),
        or_default(F.sum(stay_days), 0).alias("total_days"),
        avg(stay_days).alias("mean_days"),
        F.max(stay_days).alias("longest_stay"),
    )


def bed_census(visits: DataFrame) -> DataFrame:
    """Count admissions, discharges and occupied beds per facility level and day.

    Expects one row per visit. Occupancy excludes the discharge day. Identical stays are aggregated
    before being exploded into days, so the explode is bounded by the date range.
    """
    day, stay_days = col("day"), col(STAY_DAYS)
    conditions = {
        "admissions": day == 0,
        "discharges": day == stay_days,
        "occupied_beds": day < stay_days,
    }
    return (
        visits.filter(
            col(VISIT_DATE).isNotNull() & stay_days.between(*PLAUSIBLE_STAY_DAYS)
        )
        .groupBy(FACILITY_LEVEL, VISIT_DATE, STAY_DAYS)
        .agg(count("*").alias("stays"))
        .withColumn("day", explode(sequence(lit(0), stay_days)))
        .groupBy(FACILITY_LEVEL, date_add(VISIT_DATE, day).alias("census_date"))
        .agg(
            *[
                F.sum(col("stays") * cond.cast("int")).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )


def dispositions(visits: DataFrame) -> DataFrame:
    """Compute the visit count and share per disposition (the class balance of the ML target)."""
    counts = visits.groupBy(DISPOSITION).agg(count("*").alias("visits"))
    return counts.withColumn(
        "share", col("visits") / scalar_aggregate(counts, F.sum("visits"))
    )


def procedures_by_diagnosis(records: Records, consolidated: DataFrame) -> DataFrame:
    """Count line items and visits per principal diagnosis and procedure."""
    principal_diagnoses = consolidated.select(VISIT_ID, PRINCIPAL_DIAGNOSIS).distinct()
    counts = (
        records.procedures.dropna(subset=PROCEDURE)
        .groupBy(VISIT_ID, PROCEDURE)
        .agg(count("*").alias("lines"))
        .join(principal_diagnoses, VISIT_ID)
        .groupBy(PRINCIPAL_DIAGNOSIS, PROCEDURE)
        .agg(F.sum("lines").alias("line_count"), count("*").alias("visits"))
    )
    label_column = PROCEDURE_CATALOG.label
    return records.with_name(counts, PROCEDURE_CATALOG, PROCEDURE, label_column).select(
        PRINCIPAL_DIAGNOSIS, PROCEDURE, label_column, "line_count", "visits"
    )


def care_episodes(visits: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Sessionize each patient's visits into care episodes, split at gaps over `max_gap_days`."""
    daily_visits = (
        filter_dated_visits(visits)
        .groupBy(PATIENT, VISIT_DATE)
        .agg(count("*").alias("visits"))
    )
    gap = datediff(lead(VISIT_DATE).over(patient_day_window()), VISIT_DATE)
    preceding_window = patient_day_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_visits.withColumn("break_days", when(gap > max_gap_days, gap))
        .withColumn(
            "episode_no", (count("break_days").over(preceding_window) + 1).cast("int")
        )
        .groupBy(PATIENT, "episode_no")
        .agg(
            F.min(VISIT_DATE).alias("start_date"),
            F.max(VISIT_DATE).alias("end_date"),
            F.sum("visits").alias("visits"),
            count("*").alias("visit_days"),
            F.max("break_days").alias("break_days"),
        )
    )


def readmissions(visits: DataFrame, within_days: int = 30) -> DataFrame:
    """Find the next admission after each discharge and flag readmissions within `within_days`."""
    stays = (
        filter_dated_visits(visits)
        .filter(col(STAY_DAYS).between(*PLAUSIBLE_STAY_DAYS))
        .groupBy(PATIENT, col(VISIT_DATE).alias("admission_date"))
        .agg(F.max(STAY_DAYS).alias("stay_days"))
        .withColumn("discharge_date", date_add("admission_date", "stay_days"))
    )
    with_next_admission = asof_join(
        stays,
        stays,
        PATIENT,
        at=date_add("discharge_date", 1),
        event_time="admission_date",
        name="next",
        forward=True,
    )
    is_readmitted = datediff("next.admission_date", "discharge_date") <= within_days
    return with_next_admission.select(
        *stays.columns,
        col("next.admission_date").alias("next_admission_date"),
        or_default(is_readmitted, False).alias("readmitted"),
    )


def retention(visits: DataFrame) -> DataFrame:
    """Compute monthly patient retention for cohorts defined by the month of first visit."""
    patient_months = filter_dated_visits(visits).select(
        PATIENT, trunc(VISIT_DATE, "month").alias("month")
    )
    months_since = (
        months_between("month", "first_month").cast("int").alias("months_since")
    )
    # Every patient is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("first_month"))
    return (
        patient_months.distinct()
        .withColumn("first_month", F.min("month").over(Window.partitionBy(PATIENT)))
        .groupBy("first_month", months_since)
        .agg(count("*").alias("active_patients"))
        .withColumn("starting_patients", cohort_size)
        .withColumn("retention", col("active_patients") / col("starting_patients"))
    )
