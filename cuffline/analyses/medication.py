"""Medication analyses: dispensing frequency, drug combinations, adherence and treatment response."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    lag,
    lead,
    median,
    row_number,
    size,
    try_divide,
    when,
)

from cuffline.analyses.timelines import (
    patient_day_window,
    dispensings,
    first_dispensing_dates,
    measured_days,
)
from cuffline.functions.aggregates import collect_sorted_set
from cuffline.operators.baskets import (
    count_co_occurrences,
    find_frequent_itemsets,
    build_baskets,
)
from cuffline.operators.joins import code_join
from cuffline.operators.selection import asof_join
from cuffline.operators.statistics import scalar_aggregate
from cuffline.plans.records import Records
from cuffline.schema import (
    DRUG,
    DRUG_CLASS,
    DRUG_GROUP,
    MEDICATION_CATALOG,
    MEDICATIONS,
    PATIENT,
    SYSTOLIC,
    VISIT_DATE,
    VISIT_ID,
)

CODE_SEPARATOR = "|"
ANTIHYPERTENSIVE = "ANTIHIPERTENSIVO"

# Windows for baseline and follow-up readings, in days before and after a drug's start date.
BASELINE_DAYS = 90
FOLLOW_UP_DAYS = (30, 180)


def cohort_baskets(records: Records) -> DataFrame:
    """Return the set of drug codes for each cohort visit with at least one drug."""
    baskets = build_baskets(records.medications, VISIT_ID, DRUG)
    return baskets.join(records.visits.select(VISIT_ID).distinct(), VISIT_ID)


def top_drugs(records: Records, count: int = 20) -> DataFrame:
    """Return the top drugs by cohort visit count, ranked from 1 with ties broken by lowest code."""
    sort_keys = [desc("visits"), DRUG]
    ranked_drugs = (
        records.in_cohort(records.medications.dropna(subset=DRUG))
        .groupBy(DRUG)
        .agg(count_distinct(VISIT_ID).alias("visits"))
        .orderBy(*sort_keys)
        .limit(count)
        .withColumn("position", row_number().over(Window.orderBy(*sort_keys)))
    )
    name_col = MEDICATION_CATALOG.label
    return records.with_name(ranked_drugs, MEDICATION_CATALOG, DRUG, name_col).select(
        DRUG, "position", name_col, "visits"
    )


def drug_pairs(records: Records) -> DataFrame:
    """Count the cohort visits in which each pair of drugs is dispensed together."""
    pairs = count_co_occurrences(cohort_baskets(records)).toDF(
        "code_a", "code_b", "visits"
    )
    for side in "ab":
        pairs = records.with_name(
            pairs, MEDICATION_CATALOG, f"code_{side}", f"name_{side}"
        )
    return pairs.select("code_a", "code_b", "name_a", "name_b", "visits")


def frequent_drug_sets(
    records: Records, min_visits: int = 5, inverse_min_support: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two or more drugs in the cohort's prescriptions."""
    return (
        find_frequent_itemsets(cohort_baskets(records), min_visits, inverse_min_support)
        .filter(size("items") > 1)
        .select(
            array_join("items", CODE_SEPARATOR).alias("codes"),
            size("items").alias("set_size"),
            col("baskets").alias("visits"),
            "support",
        )
    )


def common_regimens(medications: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the complete drug regimens that make up at least `min_share` of all prescriptions.

    Grouping line items by visit is the expensive step. The subsequent counts use map-side partial
    aggregation and are much smaller, so they are computed exactly rather than with a sketch.
    """
    counts = (
        build_baskets(medications, VISIT_ID, DRUG)
        .groupBy(array_join("items", CODE_SEPARATOR).alias("regimen"))
        .agg(F.count("*").alias("approx_visits"))
    )
    return counts.filter(
        col("approx_visits")
        >= min_share * scalar_aggregate(counts, F.sum("approx_visits"))
    )


def proportion_of_days_covered(records: Records) -> DataFrame:
    """Compute the proportion of days covered per patient and drug, from first to last dispensing.

    Assumes one unit is used per day and unused units carry forward. Uncovered days therefore equal
    the maximum shortfall at any dispensing: days elapsed minus units previously dispensed.
    """
    grouped_refills = dispensings(records).groupBy(PATIENT, DRUG, VISIT_DATE)
    daily_units = grouped_refills.agg(F.sum("units").alias("units"))
    elapsed_days = datediff(
        VISIT_DATE, F.min(VISIT_DATE).over(patient_day_window(DRUG))
    )
    prior_units = F.sum("units").over(patient_day_window(DRUG)) - col("units")
    period_days = datediff(F.max(VISIT_DATE), F.min(VISIT_DATE))
    return (
        daily_units.withColumn("shortfall", elapsed_days - prior_units)
        .groupBy(PATIENT, DRUG)
        .agg(
            F.count("*").alias("dispensing_days"),
            period_days.alias("period_days"),
            (period_days - F.max("shortfall")).cast("int").alias("covered_days"),
        )
        .filter(col("dispensing_days") > 1)
        .withColumn("coverage", try_divide("covered_days", "period_days"))
    )


def daily_regimens(records: Records) -> DataFrame:
    """Collect the set of dispensed `drugs` per patient and dispensing date."""
    return (
        dispensings(records)
        .groupBy(PATIENT, VISIT_DATE)
        .agg(collect_sorted_set(DRUG).alias("drugs"))
    )


def regimen_changes(records: Records) -> DataFrame:
    """Return changes in each patient's drug regimen between consecutive dispensing dates."""
    regimens = daily_regimens(records).withColumns(
        {
            "previous_date": lag(VISIT_DATE).over(patient_day_window()),
            "before": lag("drugs").over(patient_day_window()),
        }
    )
    added = array_except("drugs", "before")
    dropped = array_except("before", "drugs")
    change_kind = (
        when(size(dropped) == 0, "extended")
        .when(size(added) == 0, "reduced")
        .otherwise("switched")
    )
    return regimens.filter(col("drugs") != col("before")).select(
        PATIENT,
        VISIT_DATE,
        "previous_date",
        array_join(added, CODE_SEPARATOR).alias("added"),
        array_join(dropped, CODE_SEPARATOR).alias("dropped"),
        change_kind.alias("change_kind"),
    )


def treatment_pathways(
    records: Records, drug_classes: DataFrame, drug_group: str = ANTIHYPERTENSIVE
) -> DataFrame:
    """Summarize, per step, the order in which patients start the drug classes in `drug_group`.

    Classes started on the same date form one step. Line items are mapped to classes in the scan
    stage, so rows for other drugs are never shuffled. Each patient has at most one step per class.
    """
    class_lookup = (
        drug_classes.filter(col(DRUG_GROUP) == drug_group)
        .select(DRUG, DRUG_CLASS)
        .distinct()
    )
    classified_lines = code_join(records.medications, class_lookup, DRUG)
    class_records = records.replacing(
        {MEDICATIONS: classified_lines.withColumn(DRUG, col(DRUG_CLASS))}
    )
    return (
        first_dispensing_dates(class_records)
        .groupBy(PATIENT, col("start").alias(VISIT_DATE))
        .agg(array_join(collect_sorted_set(DRUG), " + ").alias("step"))
        .select(
            row_number().over(patient_day_window()).alias("step_no"),
            array_join(collect_list("step").over(patient_day_window()), " > ").alias(
                "pathway"
            ),
            lead(VISIT_DATE).over(patient_day_window()).isNull().alias("is_last"),
            datediff(VISIT_DATE, lag(VISIT_DATE).over(patient_day_window())).alias(
                "days"
            ),
        )
        .groupBy("step_no", "pathway")
        .agg(
            F.count("*").alias("patients"),
            count_if("is_last").alias("ended_here"),
            median("days").alias("median_days"),
        )
    )


def join_baseline_and_follow_up(
    treatment_starts: DataFrame, daily_readings: DataFrame
) -> DataFrame:
    """Join treatment starts to baseline (`before`) and follow-up (`after`) readings, requiring both."""
    min_days, max_days = FOLLOW_UP_DAYS
    start_date = col("start")
    baseline = asof_join(
        treatment_starts,
        daily_readings,
        PATIENT,
        at=start_date,
        event_time=VISIT_DATE,
        name="before",
    )
    return asof_join(
        baseline.filter(datediff(start_date, f"before.{VISIT_DATE}") <= BASELINE_DAYS),
        daily_readings,
        PATIENT,
        at=date_add(start_date, min_days),
        event_time=VISIT_DATE,
        name="after",
        forward=True,
    ).filter(datediff(f"after.{VISIT_DATE}", start_date) <= max_days)


def pressure_after_start(records: Records) -> DataFrame:
    """Compute mean systolic pressure per drug before and after patients' first dispensing."""
    systolic_before = col(f"before.{SYSTOLIC}")
    systolic_after = col(f"after.{SYSTOLIC}")
    return (
        join_baseline_and_follow_up(
            first_dispensing_dates(records), measured_days(records.visits)
        )
        .groupBy(DRUG)
        .agg(
            F.count("*").alias("patients"),
            avg(systolic_before).alias("mean_before"),
            avg(systolic_after).alias("mean_after"),
            count_if(systolic_after < systolic_before).alias("improved"),
        )
    )
