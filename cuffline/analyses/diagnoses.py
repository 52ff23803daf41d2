"""Diagnosis analyses: confirmation status, comorbidity prevalence and co-occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    median,
    when,
)

from cuffline.analyses.timelines import with_patient_and_date, with_patient
from cuffline.functions.coding import (
    DEFINITIVE,
    PRESUMPTIVE,
    REPEATED,
    is_hypertension_name,
)
from cuffline.operators.baskets import count_co_occurrences, build_baskets
from cuffline.operators.graph import connected_components, pagerank
from cuffline.operators.joins import broadcast_if_small, code_join
from cuffline.operators.statistics import scalar_aggregate
from cuffline.plans.records import Records
from cuffline.schema import (
    DIAGNOSIS,
    DIAGNOSIS_CATALOG,
    DIAGNOSIS_TYPE,
    PATIENT,
    VISIT_DATE,
    VISIT_ID,
)
from cuffline.sources.scratch import materialize


def diagnosis_type_counts(records: Records) -> DataFrame:
    """Count the cohort's definitive, presumptive and repeated/other diagnosis rows per code."""
    counts = [
        count_if(col(DIAGNOSIS_TYPE) == diagnosis_type).alias(
            f"lines_{diagnosis_type.lower()}"
        )
        for diagnosis_type in (DEFINITIVE, PRESUMPTIVE, REPEATED)
    ]
    return records.in_cohort(records.diagnoses).groupBy(DIAGNOSIS).agg(*counts)


def confirmation_delays(records: Records) -> DataFrame:
    """Count presumptive and confirmed cases per code, with the median days to confirmation."""
    diagnosis_type = col(DIAGNOSIS_TYPE)
    visit_date = col(VISIT_DATE)
    diagnoses = records.diagnoses.filter(diagnosis_type != REPEATED).dropna().distinct()
    daily_diagnoses = (
        with_patient_and_date(diagnoses, records.visits).drop(VISIT_ID).distinct()
    )
    first_presumptive_date = F.min(when(diagnosis_type == PRESUMPTIVE, visit_date))
    is_confirmation = (diagnosis_type == DEFINITIVE) & (visit_date >= col("suspected"))
    cases = (
        daily_diagnoses.withColumn(
            "suspected",
            first_presumptive_date.over(Window.partitionBy(PATIENT, DIAGNOSIS)),
        )
        .dropna(subset="suspected")
        .groupBy(PATIENT, DIAGNOSIS)
        .agg(
            F.min(when(is_confirmation, datediff(visit_date, "suspected"))).alias(
                "delay"
            )
        )
    )
    # F.median keeps a count per distinct value, which is cheap as delays in days are low-cardinality.
    return cases.groupBy(DIAGNOSIS).agg(
        count("*").alias("cases"),
        count("delay").alias("confirmed"),
        median("delay").alias("median_days"),
    )


def patient_comorbidities(records: Records) -> DataFrame:
    """Return each patient's distinct non-hypertension diagnosis codes that are in the catalog."""
    comorbidity_codes = (
        records[DIAGNOSIS_CATALOG]
        .groupBy(DIAGNOSIS)
        .agg(
            count_if(is_hypertension_name(DIAGNOSIS_CATALOG.label)).alias(
                "hypertensive_names"
            )
        )
        .filter(col("hypertensive_names") == 0)
    )
    diagnoses = code_join(records.diagnoses, comorbidity_codes, DIAGNOSIS, "left_semi")
    visit_diagnoses = diagnoses.select(VISIT_ID, DIAGNOSIS).distinct()
    return (
        with_patient(visit_diagnoses, records.visits)
        .select(PATIENT, DIAGNOSIS)
        .distinct()
    )


def prevalences(records: Records) -> DataFrame:
    """Compute the patient count and cohort prevalence of each comorbidity."""
    name_col = DIAGNOSIS_CATALOG.label
    counts = _count_patients_per_code(patient_comorbidities(records))
    return records.with_name(counts, DIAGNOSIS_CATALOG, DIAGNOSIS, name_col).select(
        DIAGNOSIS,
        name_col,
        "patients",
        (col("patients") / _cohort_size(records)).alias("prevalence"),
    )


def comorbidity_pairs(records: Records, min_patients: int = 3) -> DataFrame:
    """Return comorbidity pairs in at least `min_patients` patients, with lift and Jaccard index.

    Codes with fewer than `min_patients` patients cannot form such a pair, so they are pruned first.
    """
    comorbidities = materialize(patient_comorbidities(records))
    counts = materialize(
        _count_patients_per_code(comorbidities).filter(col("patients") >= min_patients)
    )
    frequent_comorbidities = code_join(comorbidities, counts, DIAGNOSIS, "left_semi")
    pairs = (
        count_co_occurrences(build_baskets(frequent_comorbidities, PATIENT, DIAGNOSIS))
        .toDF("code_a", "code_b", "patients")
        .filter(col("patients") >= min_patients)
    )
    for side in "ab":
        side_counts = counts.toDF(f"code_{side}", f"patients_{side}")
        pairs = pairs.join(broadcast_if_small(side_counts), f"code_{side}")
    count_ab, count_a, count_b = (
        col(name).cast("double") for name in ("patients", "patients_a", "patients_b")
    )
    return pairs.select(
        "code_a",
        "code_b",
        "patients",
        "patients_a",
        "patients_b",
        (count_ab * _cohort_size(records) / (count_a * count_b)).alias("lift"),
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
    )


def comorbidity_clusters(pairs: DataFrame, inverse_min_jaccard: int = 20) -> DataFrame:
    """Find connected components of codes linked by a Jaccard index >= 1 / `inverse_min_jaccard`."""
    union_size = col("patients_a") + col("patients_b") - col("patients")
    components = connected_components(
        _build_edges(pairs.filter(inverse_min_jaccard * col("patients") >= union_size))
    )
    cluster_sizes = components.groupBy("component").agg(
        count("*").alias("cluster_size")
    )
    return components.join(cluster_sizes, "component").select(
        col("node").alias(DIAGNOSIS),
        col("component").alias("cluster_code"),
        "cluster_size",
        col("degree").alias("links"),
    )


def comorbidity_centrality(pairs: DataFrame) -> DataFrame:
    """Compute each code's PageRank in the comorbidity graph, weighted by shared patient count."""
    return pagerank(_build_edges(pairs)).withColumnRenamed("node", DIAGNOSIS)


def _build_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("code_a", "code_b", "patients").toDF("a", "b", "weight")


def _count_patients_per_code(comorbidities: DataFrame) -> DataFrame:
    return comorbidities.groupBy(DIAGNOSIS).agg(count("*").alias("patients"))


def _cohort_size(records: Records) -> Column:
    return scalar_aggregate(records.visits, count_distinct(PATIENT))
