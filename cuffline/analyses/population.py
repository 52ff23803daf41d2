"""Population analyses: demographics, geography and blood pressure distribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    spark_partition_id,
    trim,
    trunc,
    try_divide,
    upper,
    when,
)

from cuffline.functions.coding import age_band, is_hypertension_name
from cuffline.functions.parsing import or_default
from cuffline.functions.pressure import (
    null_if_invalid_reading,
    is_controlled,
    is_valid_reading,
    pressure_level,
    reading_status,
)
from cuffline.operators.joins import union_all
from cuffline.plans.gold import DRUG_COST, DRUG_NAMES, PRINCIPAL_DIAGNOSIS
from cuffline.schema import (
    AGE,
    DEPARTMENT,
    DIASTOLIC,
    DISTRICT,
    PATIENT,
    PROVINCE,
    SEX,
    SYSTOLIC,
    VISIT_DATE,
)

AGE_BAND = "grupo_edad"
PLACES = (DEPARTMENT, PROVINCE, DISTRICT)


def hypertension_visits(consolidated: DataFrame) -> DataFrame:
    """Return visits with a principal diagnosis of hypertension, newest first."""
    visits = consolidated.filter(is_hypertension_name(PRINCIPAL_DIAGNOSIS)).select(
        VISIT_DATE,
        AGE,
        SEX,
        SYSTOLIC,
        DIASTOLIC,
        PRINCIPAL_DIAGNOSIS,
        DRUG_NAMES,
        DRUG_COST,
    )
    # The secondary sort key reduces skew by letting a very frequent date span multiple partitions.
    return visits.orderBy(desc(VISIT_DATE), spark_partition_id())


def pressure_by_age_band(consolidated: DataFrame) -> DataFrame:
    """Compute mean pressures per age band. Missing readings are stored as 0 and lower the means."""
    return (
        consolidated.groupBy(age_band(AGE).alias(AGE_BAND))
        .agg(
            avg(SYSTOLIC).alias("prom_sistolica"),
            avg(DIASTOLIC).alias("prom_diastolica"),
            count("*").alias("total_atenciones"),
        )
        .orderBy(AGE_BAND)
    )


def visits_by_age_and_sex(visits: DataFrame) -> DataFrame:
    """Count visits and distinct patients by age band and sex."""
    return visits.groupBy(age_band(AGE).alias(AGE_BAND), SEX).agg(
        *_visit_and_patient_counts()
    )


def pressure_levels(visits: DataFrame) -> DataFrame:
    """Compute visit count, patient count and visit share per blood pressure level.

    Missing and implausible readings are reported as separate categories.
    """
    level = when(is_valid_reading(), pressure_level()).otherwise(reading_status())
    total_window = (
        Window.partitionBy()
    )  # A single partition is safe: there are at most six levels.
    return (
        visits.groupBy(level.alias("bp_level"))
        .agg(*_visit_and_patient_counts())
        .withColumn("share", col("visits") / F.sum("visits").over(total_window))
    )


def monthly_trend(visits: DataFrame) -> DataFrame:
    """Compute monthly visit counts, patient counts and mean blood pressure from valid readings."""
    return (
        visits.dropna(subset=VISIT_DATE)
        .groupBy(trunc(VISIT_DATE, "month").alias("month_start"))
        .agg(
            *_visit_and_patient_counts(),
            count_if(is_valid_reading()).alias("readings"),
            avg(null_if_invalid_reading(SYSTOLIC)).alias("mean_systolic"),
            avg(null_if_invalid_reading(DIASTOLIC)).alias("mean_diastolic"),
        )
    )


def geography_rollup(visits: DataFrame) -> DataFrame:
    """Roll up visits, patients and pressure control from district (depth 3) to country (depth 0).

    `visits` must include the PLACES columns. It is pre-aggregated to one row per location and
    patient before the grouping sets expand the rows.
    """
    measures = {
        "visits": count("*"),
        "readings": count_if(is_valid_reading()),
        "controlled": count_if(is_valid_reading() & is_controlled()),
    }
    patient_totals = visits.groupBy(
        *[upper(trim(c)).alias(c) for c in PLACES], PATIENT
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    agg_exprs = [
        or_default(F.sum("visits"), 0).alias("visits"),
        count_distinct(PATIENT).alias("patients"),
        or_default(F.sum("readings"), 0).alias("readings"),
        try_divide(F.sum("controlled"), F.sum("readings")).alias("controlled_share"),
    ]
    grouping_sets = [PLACES[:depth] for depth in (1, 2, 3)]
    depth = len(PLACES) - bit_count(grouping_id())
    regional_totals = patient_totals.groupingSets(grouping_sets, *PLACES).agg(
        depth.alias("depth"), *agg_exprs
    )
    # Aggregate separately because a rollup produces no grand total row for empty input.
    national_totals = patient_totals.agg(lit(0).alias("depth"), *agg_exprs)
    return union_all([regional_totals, national_totals]).select(
        "depth", *PLACES, "visits", "patients", "readings", "controlled_share"
    )


def _visit_and_patient_counts() -> list[Column]:
    return [count("*").alias("visits"), count_distinct(PATIENT).alias("patients")]
