"""Estimation of the effect of starting a drug on blood pressure.

Drugs are started when pressure is high, and high readings regress to the mean, so a naive
before-and-after comparison overstates every effect. Here a drug's new users are compared with
similar patients who started other drugs: a new-user, active-comparator design with coarsened exact
matching (Iacus, King and Porro, 2012). It adjusts only for observed confounders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    regr_sxx,
    regr_sxy,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    year,
)

from cuffline.analyses.medication import join_baseline_and_follow_up
from cuffline.analyses.timelines import (
    patient_day_window,
    first_dispensing_dates,
    measured_days,
    with_patient_and_date,
)
from cuffline.functions.aggregates import collect_sorted_set
from cuffline.functions.coding import age_band, plausible_age
from cuffline.functions.parsing import or_default
from cuffline.operators.selection import top_row_per_key, asof_join
from cuffline.plans.records import Records
from cuffline.schema import (
    AGE,
    DIAGNOSIS,
    DRUG,
    PATIENT,
    SYSTOLIC,
    VISIT_DATE,
    VISIT_ID,
)
from cuffline.sources.scratch import materialize

BASELINE_BAND_MMHG = 10
MULTIPLE_DIAGNOSES_THRESHOLD = 3
Z_CRITICAL_95 = 1.959964
# One person's recorded ages imply up to two birth years, plus a few more from data entry errors.
MAX_BIRTH_YEARS = 7


def estimate_drug_effects(records: Records) -> DataFrame:
    """Estimate each drug's `effect` on systolic pressure in mmHg, with a 95% confidence interval.

    Within each stratum of treatment starts, the mean change of the drug's new users is compared
    with that of patients who never received it; strata are weighted by their new-user counts. Each
    patient contributes only one start to the comparator pool, so nobody is counted twice for a drug
    and standard errors reflect independent patients. Comparator statistics are the stratum totals
    minus those of patients exposed to the drug, which avoids a pairwise join.

    Patient codes shared by several people are excluded and counted in `shared_codes`. The effect is
    null for a drug with no matched users. `crude_change` is the unadjusted mean change.
    """
    exposures = materialize(first_dispensing_dates(records))
    flagged_starts = find_treatment_starts(records, exposures).join(
        _flag_shared_patient_codes(records.visits), PATIENT
    )
    starts = _adjust_for_baseline(materialize(flagged_starts))
    eligible_starts = starts.filter(~col("is_shared")).withColumn(
        "lot", xxhash64(PATIENT, "start")
    )
    comparator_pool = materialize(top_row_per_key(eligible_starts, [PATIENT], ["lot"]))

    def build_aggregates(group: str) -> list[Column]:
        stats = {
            "n": count("net"),
            "sum": F.sum("net"),
            "squares": F.sum(col("net") ** 2),
        }
        return [expr.alias(f"{group}_{name}") for name, expr in stats.items()]

    def get_control_stat(name: str) -> Column:
        return or_default(f"pool_{name}", 0) - or_default(f"takers_{name}", 0)

    n_treated = col("users_n")
    n_control = get_control_stat("n")
    treated_mean = try_divide("users_sum", n_treated)
    control_mean = try_divide(get_control_stat("sum"), n_control)
    sum_squares = col("users_squares") + get_control_stat("squares")
    residual_ss = (
        sum_squares - n_treated * treated_mean**2 - n_control * control_mean**2
    )
    is_matched = (n_treated > 0) & (n_control > 0)
    pooled_variance = try_divide(
        F.sum(residual_ss), F.sum(when(is_matched, n_treated + n_control - 2))
    )
    n_matched = F.sum(when(is_matched, n_treated))
    variance_factor = F.sum(try_divide(n_treated + n_control, n_control) * n_treated)
    margin = Z_CRITICAL_95 * col("standard_error")
    exposed_groups = comparator_pool.join(
        exposures.select(PATIENT, DRUG), PATIENT
    ).groupBy(DRUG, "stratum")
    return (
        starts.withColumn(DRUG, explode("drugs"))
        .groupBy(DRUG, "stratum")
        .agg(
            *build_aggregates("users"),
            F.sum("change").alias("change"),
            count_if("is_shared").alias("shared"),
        )
        .join(
            exposed_groups.agg(*build_aggregates("takers")), [DRUG, "stratum"], "left"
        )
        .join(
            comparator_pool.groupBy("stratum").agg(*build_aggregates("pool")),
            "stratum",
            "left",
        )
        .groupBy(DRUG)
        .agg(
            F.sum(n_treated).alias("new_users"),
            F.sum("shared").alias("shared_codes"),
            or_default(n_matched, 0).alias("matched_users"),
            or_default(F.sum(when(is_matched, n_control)), 0).alias("comparators"),
            try_divide(F.sum("change"), F.sum(n_treated)).alias("crude_change"),
            (F.sum((treated_mean - control_mean) * n_treated) / n_matched).alias(
                "effect"
            ),
            (sqrt(F.abs(pooled_variance) * variance_factor) / n_matched).alias(
                "standard_error"
            ),
        )
        .withColumns(
            {"ci_low": col("effect") - margin, "ci_high": col("effect") + margin}
        )
    )


def find_treatment_starts(records: Records, exposures: DataFrame) -> DataFrame:
    """Return one row per patient and start date, with the new `drugs` and the systolic `change`.

    The `stratum` combines the bands of baseline pressure, running mean pressure and age with sex,
    whether this is the patient's first treatment, and whether several diagnoses had been recorded
    as of the start date.
    """
    is_first = col("start") == F.min("start").over(Window.partitionBy(PATIENT))
    starts = (
        exposures.groupBy(PATIENT, "start")
        .agg(collect_sorted_set(DRUG).alias("drugs"))
        .withColumn("is_first", is_first)
    )
    visit_diagnoses = records.diagnoses.select(VISIT_ID, DIAGNOSIS).dropna().distinct()
    running_diagnosis_counts = (
        with_patient_and_date(visit_diagnoses, records.visits)
        .groupBy(PATIENT, DIAGNOSIS)
        .agg(F.min(VISIT_DATE).alias(VISIT_DATE))
        .select(
            PATIENT,
            VISIT_DATE,
            count("*").over(patient_day_window()).alias("diagnoses"),
        )
    )
    daily_readings = measured_days(records.visits).withColumn(
        "usual", avg(SYSTOLIC).over(patient_day_window())
    )
    with_covariates = asof_join(
        join_baseline_and_follow_up(starts, materialize(daily_readings)),
        running_diagnosis_counts,
        PATIENT,
        at=col("start"),
        event_time=VISIT_DATE,
        name="on_record",
    )
    stratum = struct(
        floor(col(f"before.{SYSTOLIC}") / BASELINE_BAND_MMHG).alias("baseline_band"),
        floor(col("before.usual") / BASELINE_BAND_MMHG).alias("usual_band"),
        age_band(f"before.{AGE}").alias("age_band"),
        "before.is_female",
        "is_first",
        (or_default("on_record.diagnoses", 0) >= MULTIPLE_DIAGNOSES_THRESHOLD).alias(
            "several_diagnoses"
        ),
    )
    baseline = col(f"before.{SYSTOLIC}")
    return with_covariates.select(
        PATIENT,
        "start",
        "drugs",
        stratum.alias("stratum"),
        baseline.alias("baseline"),
        (col(f"after.{SYSTOLIC}") - baseline).alias("change"),
    )


def _flag_shared_patient_codes(visits: DataFrame) -> DataFrame:
    """Flag a patient code as `is_shared` if its implied birth years indicate several people."""
    birth_year_count = count_distinct(year(VISIT_DATE) - plausible_age(AGE))
    return visits.groupBy(PATIENT).agg(
        (birth_year_count > MAX_BIRTH_YEARS).alias("is_shared")
    )


def _adjust_for_baseline(starts: DataFrame) -> DataFrame:
    """Add `net`, the change regression-adjusted for baseline, which still varies within a band.

    For shared codes the two readings may be from different people, so `change` and `net` are null.
    """
    starts = starts.withColumn("change", when(~col("is_shared"), col("change")))
    stratum_stats = starts.groupBy("stratum").agg(
        regr_sxy("change", "baseline").alias("products"),
        regr_sxx("change", "baseline").alias("squares"),
    )
    slope = (
        stratum_stats.agg(try_divide(F.sum("products"), F.sum("squares"))).first()[0]
        or 0.0
    )
    return starts.withColumn("net", col("change") - slope * col("baseline"))
