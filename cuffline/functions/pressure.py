"""Validation and classification of blood pressure readings. All limits are in mmHg."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from cuffline.schema import DIASTOLIC, SYSTOLIC

VALID_SYSTOLIC = (60, 260)
VALID_DIASTOLIC = (30, 160)

# (systolic, diastolic) thresholds. A level applies when either pressure meets its threshold.
SEVERE_THRESHOLD = (180, 110)
HIGH_THRESHOLD = (140, 90)
ELEVATED_THRESHOLD = (130, 85)


def is_valid_reading() -> Column:
    """Check whether a typed visit's pressures are in range and systolic exceeds diastolic."""
    limits = {SYSTOLIC: VALID_SYSTOLIC, DIASTOLIC: VALID_DIASTOLIC}
    in_range = [
        f"{name} BETWEEN {low} AND {high}" for name, (low, high) in limits.items()
    ]
    return expr(" AND ".join([*in_range, f"{SYSTOLIC} > {DIASTOLIC}"]))


def null_if_invalid_reading(name: str) -> Column:
    """Return the column value if the visit has a valid reading, else null."""
    return when(is_valid_reading(), col(name))


def reading_status() -> Column:
    """Classify a reading as valid, missing or out_of_range. Typed visits encode missing as 0."""
    is_missing = (col(SYSTOLIC) == 0) | (col(DIASTOLIC) == 0)
    return (
        when(is_missing, "missing")
        .when(is_valid_reading(), "valid")
        .otherwise("out_of_range")
    )


def meets_threshold(
    threshold: tuple[int, int], systolic: str = SYSTOLIC, diastolic: str = DIASTOLIC
) -> Column:
    """Check whether either pressure is at or above its threshold."""
    return (col(systolic) >= threshold[0]) | (col(diastolic) >= threshold[1])


def is_controlled() -> Column:
    """Check whether both pressures are below `HIGH_THRESHOLD`."""
    return ~meets_threshold(HIGH_THRESHOLD)


def pressure_level() -> Column:
    """Classify a reading as severe, high, elevated or normal. Assumes the reading is valid."""
    return (
        when(meets_threshold(SEVERE_THRESHOLD), "severe")
        .when(meets_threshold(HIGH_THRESHOLD), "high")
        .when(meets_threshold(ELEVATED_THRESHOLD), "elevated")
        .otherwise("normal")
    )
