"""Job entry points that train and apply each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuffline.models import (
    audit,
    disposition,
    effects,
    forecast,
    risk_factors,
    segments,
    systolic,
)
from cuffline.plans import gold
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.records import Records
from cuffline.plans.silver import cast_procedures_with_cost
from cuffline.schema import PROCEDURES, VISIT_DATE, VISIT_ID
from cuffline.sources.datasets import read_raw
from cuffline.sources.scratch import materialize

FIRST_SCORED_DAY = date(2024, 7, 1)
FORECAST_TRAINING = (date(2022, 1, 1), date(2024, 9, 30))
FORECAST_HORIZON = (date(2024, 10, 1), date(2024, 12, 31))


def disposition_classifier(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Train on the per-visit feature table and predict the disposition of later visits."""
    consolidated = materialize(
        gold.consolidate(Records.from_data_dir(spark, data_dir, cohort))
    )
    history = gold.visit_history(consolidated, keep=[VISIT_ID, VISIT_DATE])
    return disposition.predict_dispositions(history, first_scored_day)


def patient_referral_risk(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Train on the latest-visit table to estimate each patient's risk of referral or admission."""
    consolidated = gold.consolidate(Records.from_data_dir(spark, data_dir, cohort))
    return disposition.predict_referral_risks(gold.latest_visits(consolidated))


def referral_risk_factors(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate odds ratios of referral or admission for age, sex, blood pressure and care."""
    consolidated = gold.consolidate(Records.from_data_dir(spark, data_dir, cohort))
    return risk_factors.estimate_odds_ratios(gold.latest_visits(consolidated))


def systolic_regression(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Predict each patient's next systolic pressure from their earlier visits."""
    visits = Records.from_data_dir(spark, data_dir, cohort).visits
    return systolic.predict_systolic(visits, first_scored_day)


def patient_segments(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Cluster patients into five segments by age, blood pressure and number of readings."""
    return segments.segment_patients(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def visit_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    training: forecast.Period = FORECAST_TRAINING,
    horizon: forecast.Period = FORECAST_HORIZON,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Forecast each service's daily visits for the quarter after the training period."""
    visits = Records.from_data_dir(spark, data_dir, cohort).visits
    return forecast.forecast_visits(visits, training, horizon)


def unusual_visit_scores(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Score visits for audit by how unusual their items and cost are for diagnosis and service."""
    procedures = cast_procedures_with_cost(read_raw(spark, data_dir, PROCEDURES))
    return audit.score_visits(
        Records.from_data_dir(spark, data_dir, cohort), procedures
    )


def adjusted_drug_effect(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate each drug's effect on pressure against similar patients who started other drugs."""
    return effects.estimate_drug_effects(Records.from_data_dir(spark, data_dir, cohort))
