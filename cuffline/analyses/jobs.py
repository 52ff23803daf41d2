"""Analysis jobs that run on a data directory. Each covers a single cohort unless noted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuffline.analyses import (
    costs,
    diagnoses,
    follow_up,
    medication,
    population,
    pressure,
    profiles,
    sketches,
    study,
    utilization,
)
from cuffline.plans import reports, runs, versions
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.gold import consolidate
from cuffline.plans.records import Records
from cuffline.plans.silver import cast_items, cast_visits
from cuffline.schema import DRUG_CLASSES, MEDICATIONS, PROCEDURES, SUPPLIES, VISITS
from cuffline.sources.datasets import read_raw
from cuffline.sources.landing import restore_deliveries
from cuffline.sources.warehouse import Warehouse


def stored_study_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cohort: Cohort = Cohort("LIMA"),
) -> DataFrame:
    """Load the archived deliveries for a cohort, then store and profile the study's analyses."""
    warehouse = warehouse or Warehouse.temporary(spark)
    landing_dir = restore_deliveries(spark, data_dir)
    runs.run_stages(
        warehouse, runs.delivery_stages(warehouse, landing_dir, cohort, tables=())
    )
    column_profiles = reports.profile_typed_columns(
        spark, study.store_analyses(warehouse)
    )
    return column_profiles.withColumnRenamed("table_name", "analysis").drop("data_type")


def hypertension_visits(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Return visits with a principal diagnosis of hypertension, newest first."""
    records = Records.from_data_dir(spark, data_dir, cohort)
    return population.hypertension_visits(consolidate(records))


def bp_by_age_band(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute mean blood pressure and visit count per age band."""
    records = Records.from_data_dir(spark, data_dir, cohort)
    return population.pressure_by_age_band(consolidate(records))


def age_sex_distribution(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count visits and patients by age band and sex."""
    return population.visits_by_age_and_sex(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def bp_levels(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count visits and patients by blood pressure level."""
    return population.pressure_levels(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute monthly visit counts, patient counts and mean blood pressure from valid readings."""
    return population.monthly_trend(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visits, patients and pressure control for every district, province and department."""
    return population.geography_rollup(_national_visits(spark, data_dir))


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store patient sketches per department and month, and estimate distinct counts from them."""
    table = (warehouse or Warehouse.temporary(spark)).table("gold_patient_sketches")
    stored_sketches = table.replace(
        sketches.patient_sketches(_national_visits(spark, data_dir))
    )
    return sketches.estimate_distinct_patients(stored_sketches)


def approx_bp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nationwide blood pressure percentiles by sex and age band."""
    return sketches.pressure_percentiles(_national_visits(spark, data_dir))


def bp_carry_forward(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Forward-fill missing or implausible readings from the patient's last reading, if recent."""
    return pressure.forward_fill_readings(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def rolling_bp_features(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute visit and systolic pressure features over the six months before each patient-day."""
    return pressure.rolling_features(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def bp_class_transitions(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Summarize blood pressure level transitions between consecutive readings."""
    return pressure.level_transitions(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def patient_bp_trend(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute the rate of change of each patient's systolic pressure."""
    return pressure.patient_trends(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def time_to_bp_control(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute time to blood pressure control for initially uncontrolled patients."""
    return pressure.time_to_control(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def hospital_stay_summary(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Summarize admissions and length of stay by service and facility level."""
    return utilization.hospital_stays(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's daily bed occupancy, admissions and discharges by facility level."""
    latest_forms = versions.get_latest_forms(
        versions.flag_cohort_forms(read_raw(spark, data_dir, VISITS))
    )
    return utilization.bed_census(latest_forms.filter(versions.IN_COHORT))


def disposition_mix(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Summarize visits by patient disposition."""
    return utilization.dispositions(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def associated_procedures(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Return the procedures associated with each principal diagnosis."""
    records = Records.from_data_dir(spark, data_dir, cohort)
    return utilization.procedures_by_diagnosis(records, consolidate(records))


def care_episodes(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Return each patient's episodes of continuous care and the gaps between them."""
    return utilization.care_episodes(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def readmissions_30d(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Flag hospital stays followed by a readmission within 30 days of discharge."""
    return utilization.readmissions(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute patient retention by months since the first visit."""
    return utilization.retention(Records.from_data_dir(spark, data_dir, cohort).visits)


def overdue_patients(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2024, 12, 31),
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """List patients due for recall: last reading uncontrolled and no visit for over 90 days."""
    return follow_up.overdue_patients(
        Records.from_data_dir(spark, data_dir, cohort).visits, today
    )


def care_cascade(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count patients per year at each cascade stage: seen, measured, treated and controlled."""
    return follow_up.care_cascade(Records.from_data_dir(spark, data_dir, cohort))


def top_medications(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Return the top 20 drugs by visit count."""
    return medication.top_drugs(Records.from_data_dir(spark, data_dir, cohort))


def drug_combinations(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count the visits in which each pair of drugs is dispensed together."""
    return medication.drug_pairs(Records.from_data_dir(spark, data_dir, cohort))


def frequent_drug_sets(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Find frequent itemsets of two or more drugs dispensed together."""
    return medication.frequent_drug_sets(Records.from_data_dir(spark, data_dir, cohort))


def approx_common_regimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common complete drug regimens nationwide."""
    return medication.common_regimens(
        Records.from_data_dir(spark, data_dir).medications
    )


def medication_coverage(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Measure adherence as the proportion of days covered (PDC) per patient and drug."""
    return medication.proportion_of_days_covered(
        Records.from_data_dir(spark, data_dir, cohort)
    )


def regimen_changes(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Return the dates on which a patient's drug regimen was extended, reduced or switched."""
    return medication.regimen_changes(Records.from_data_dir(spark, data_dir, cohort))


def treatment_pathways(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Summarize the order in which antihypertensive classes are started and days between steps."""
    drug_classes = read_raw(spark, data_dir, DRUG_CLASSES)
    return medication.treatment_pathways(
        Records.from_data_dir(spark, data_dir, cohort), drug_classes
    )


def bp_change_after_drug_start(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compare systolic pressure before and after patients first receive each drug."""
    return medication.pressure_after_start(
        Records.from_data_dir(spark, data_dir, cohort)
    )


def diagnosis_type_mix(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count definitive, presumptive and repeated/other diagnosis rows per code."""
    return diagnoses.diagnosis_type_counts(
        Records.from_data_dir(spark, data_dir, cohort)
    )


def diagnosis_confirmation_delay(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count presumptive and confirmed cases per diagnosis, with the median days to confirmation."""
    return diagnoses.confirmation_delays(Records.from_data_dir(spark, data_dir, cohort))


def comorbidities(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute the patient count and prevalence of each diagnosis other than hypertension."""
    return diagnoses.prevalences(Records.from_data_dir(spark, data_dir, cohort))


def comorbidity_pairs(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Return co-occurring comorbidity pairs with their lift and Jaccard index."""
    return diagnoses.comorbidity_pairs(Records.from_data_dir(spark, data_dir, cohort))


def comorbidity_clusters(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Cluster diagnoses that co-occur in the same patients."""
    return diagnoses.comorbidity_clusters(comorbidity_pairs(spark, data_dir, cohort))


def comorbidity_centrality(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute the PageRank centrality of each diagnosis in the comorbidity graph."""
    return diagnoses.comorbidity_centrality(comorbidity_pairs(spark, data_dir, cohort))


def treatment_costs(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Aggregate drug and supply costs by year and principal diagnosis."""
    return costs.treatment_costs(
        consolidate(Records.from_data_dir(spark, data_dir, cohort))
    )


def item_spend_ranking(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Rank drugs, procedures and supplies by total cost."""
    priced_lines = {
        extract: cast_items(read_raw(spark, data_dir, extract), extract)
        for extract in (MEDICATIONS, PROCEDURES, SUPPLIES)
    }
    return costs.item_spend(
        Records.from_data_dir(spark, data_dir, cohort), priced_lines
    )


def cost_concentration(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute the cumulative share of treatment cost by patient decile, highest cost first."""
    return costs.cost_concentration(Records.from_data_dir(spark, data_dir, cohort))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find medication line items nationwide priced far from the drug's median unit price."""
    return costs.unit_price_outliers(Records.from_data_dir(spark, data_dir).medications)


def patient_profile(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Summarize each patient's full history in one row."""
    return profiles.patient_profiles(Records.from_data_dir(spark, data_dir, cohort))


def _national_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_visits(read_raw(spark, data_dir, VISITS), keep=population.PLACES)
