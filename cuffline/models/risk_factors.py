"""Adjusted odds ratios of referral or admission, from a ridge logistic regression."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit

from cuffline.functions.coding import plausible_age
from cuffline.functions.parsing import or_default
from cuffline.functions.pressure import HIGH_THRESHOLD, is_valid_reading
from cuffline.models.disposition import is_referred
from cuffline.models.features import TYPICAL_AGE
from cuffline.plans.gold import DRUG_LINES, TARGET
from cuffline.schema import (
    AGE,
    DIASTOLIC,
    FACILITY_LEVEL,
    PATIENT,
    SEX,
    STAY_DAYS,
    SYSTOLIC,
)
from cuffline.sources.datasets import create_literal_df
from cuffline.sources.scratch import materialize

ODDS_RATIOS_SCHEMA = "term string, patients bigint, events bigint, odds_ratio double, ci_low double, ci_high double"
Z_CRITICAL_95 = 1.96
MAX_ITERATIONS = 100
TOLERANCE = 1e-7


def estimate_odds_ratios(latest_visits: DataFrame) -> DataFrame:
    """Return one ODDS_RATIOS_SCHEMA row per term, using patients with a plausible age and reading.

    Odds ratios are per 10 years of age and per 10 mmHg of pressure. Every coefficient has a
    standard normal prior, so estimates stay finite even under perfect separation. Spark aggregates
    the gradient and Hessian for each Newton step, and only those are collected to the driver.
    """
    terms = {
        name: or_default(expr.cast("double"), 0.0)
        for name, expr in _build_regression_terms().items()
    }
    grouped_counts = materialize(
        latest_visits.dropna(subset=[PATIENT, TARGET])
        .filter(plausible_age(AGE).isNotNull() & is_valid_reading())
        .groupBy(*[expr.alias(name) for name, expr in terms.items()])
        .agg(count("*").alias("patients"), count_if(is_referred()).alias("events"))
    )
    patient_count, event_count = grouped_counts.agg(
        F.sum("patients"), F.sum("events")
    ).first()
    if not patient_count:
        return create_literal_df(latest_visits.sparkSession, ODDS_RATIOS_SCHEMA)
    coefficients, std_errors = _fit_logistic_regression(grouped_counts, list(terms))
    odds_ratios = np.exp(
        coefficients[:, None] + std_errors[:, None] * [0, -Z_CRITICAL_95, Z_CRITICAL_95]
    )
    rows = [
        (term, patient_count, event_count, *estimates)
        for term, estimates in zip(terms, odds_ratios.tolist())
    ]
    return create_literal_df(latest_visits.sparkSession, ODDS_RATIOS_SCHEMA, rows)


def _build_regression_terms() -> dict[str, Column]:
    return {
        "intercept": lit(1),
        "age": (col(AGE) - TYPICAL_AGE) / 10,
        "systolic": (col(SYSTOLIC) - HIGH_THRESHOLD[0]) / 10,
        "diastolic": (col(DIASTOLIC) - HIGH_THRESHOLD[1]) / 10,
        "female": col(SEX) == "F",
        "higher_level": col(FACILITY_LEVEL) > 1,
        "inpatient": col(STAY_DAYS) > 0,
        "medicated": col(DRUG_LINES) > 0,
    }


def _fit_logistic_regression(
    grouped_counts: DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with Newton's method and return the coefficients and their standard errors."""
    num_terms = len(terms)
    coefficients = np.zeros(num_terms)
    for _ in range(MAX_ITERATIONS):
        log_odds = sum(
            col(term) * coef for term, coef in zip(terms, coefficients.tolist())
        )
        sums = (
            grouped_counts.withColumn("chance", 1 / (1 + exp(-log_odds)))
            .selectExpr(
                *[f"sum({term} * (events - patients * chance))" for term in terms],
                *[
                    f"sum({a} * {b} * patients * chance * (1 - chance))"
                    for a, b in combinations_with_replacement(terms, 2)
                ],
            )
            .first()
        )
        fisher_info = np.zeros((num_terms, num_terms))
        upper_indices = np.triu_indices(num_terms)
        fisher_info[upper_indices] = fisher_info.T[upper_indices] = sums[num_terms:]
        covariance = np.linalg.inv(fisher_info + np.eye(num_terms))
        step = covariance @ (sums[:num_terms] - coefficients)
        coefficients += step
        if np.abs(step).max() < TOLERANCE:
            return coefficients, np.sqrt(np.diag(covariance))
    raise ArithmeticError(f"the regression did not settle in {MAX_ITERATIONS} steps")
