"""The study's encodings for sex, diagnosis certainty, yes/no flags and age."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, length, octet_length, translate, upper, when

# Diagnosis certainty codes, which sort alphabetically from most to least certain.
DEFINITIVE = "D"
PRESUMPTIVE = "P"
REPEATED = "R"

# Every catalog name of a hypertensive disease contains this stem.
HYPERTENSION_STEM = "HIPERTENS"

PLAUSIBLE_AGES = (0, 120)


def normalize_patient_code(name: str) -> Column:
    """Uppercase a patient code, since some forms record the same code in lowercase."""
    # `upper` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(name) == length(name)
    translated = translate(name, string.ascii_lowercase, string.ascii_uppercase)
    return when(is_ascii, upper(name)).otherwise(translated)


def sex_code(name: str) -> Column:
    """Return F if the value contains FEMENINO (case-sensitive), else M, including for null."""
    return when(col(name).contains("FEMENINO"), "F").otherwise("M")


def certainty_code(name: str) -> Column:
    """Encode diagnosis certainty as D (definitive), P (presumptive) or R (anything else)."""
    text = col(name)
    return (
        when(text.contains("DEFINITIVO"), DEFINITIVE)
        .when(text.contains("PRESUNTIVO"), PRESUMPTIVE)
        .otherwise(REPEATED)
    )


def to_flag(name: str, true_value: str) -> Column:
    """Return 1 if the column equals `true_value`, else 0."""
    return col(name).eqNullSafe(true_value).cast("int")


def plausible_age(name: str) -> Column:
    """Return the age, or null for out-of-range placeholders such as 999 or -1."""
    return when(col(name).between(*PLAUSIBLE_AGES), col(name))


def age_band(name: str) -> Column:
    """Bucket ages into the study's four bands. Null ages fall into the oldest band."""
    age = col(name)
    return (
        when(age < 30, "< 30")
        .when(age <= 50, "30-50")
        .when(age <= 70, "51-70")
        .otherwise("> 70")
    )


def is_hypertension_name(name: str) -> Column:
    """Check whether a diagnosis name refers to a hypertensive disease."""
    return col(name).contains(HYPERTENSION_STEM)
