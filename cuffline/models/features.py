"""Encoding of feature table rows as feature vectors.

All transforms are stateless: numeric features are scaled by clinical constants and categorical
features are hashed. This prevents leakage from test rows and handles nulls and unseen values.
"""

import math

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    dayofyear,
    greatest,
    lit,
    log1p,
    sin,
    trim,
    upper,
    when,
)

from cuffline.functions.coding import is_hypertension_name, plausible_age
from cuffline.functions.parsing import or_default
from cuffline.functions.pressure import (
    HIGH_THRESHOLD,
    VALID_SYSTOLIC,
    null_if_invalid_reading,
    is_valid_reading,
)
from cuffline.plans import gold
from cuffline.schema import (
    AGE,
    DIAGNOSIS_TYPE,
    DIASTOLIC,
    FACILITY_LEVEL,
    SERVICE_NAME,
    SEX,
    STAFF,
    STAY_DAYS,
    SYSTOLIC,
)

FEATURES = "features"
NUM_HASH_BUCKETS = 256

TYPICAL_AGE, AGE_STEP = 60, 15
SYSTOLIC_STEP, DIASTOLIC_STEP = 20, 10
DAYS_PER_YEAR = 365.25


def with_feature_vector(
    df: DataFrame, numeric_cols: list[Column], vector_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Assemble numeric and vector columns into a FEATURES vector, filling numeric nulls with 0."""
    temp_cols = {
        f"_number_{i}": or_default(col.cast("double"), 0.0)
        for i, col in enumerate(numeric_cols)
    }
    assembler = VectorAssembler(
        inputCols=[*temp_cols, *vector_cols], outputCol=FEATURES
    )
    return assembler.transform(df.withColumns(temp_cols)).drop(*temp_cols, *vector_cols)


def with_visit_features(visits: DataFrame) -> DataFrame:
    """Add FEATURES to either feature table. The patient code and target are not used as inputs."""
    categorical_cols = {
        f"_{name}": or_default(upper(trim(F.col(name).cast("string"))), "")
        for name in (SERVICE_NAME, FACILITY_LEVEL, STAFF, DIAGNOSIS_TYPE)
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_categories",
        numFeatures=NUM_HASH_BUCKETS,
    )
    hashed = hasher.transform(visits.withColumns(categorical_cols)).drop(
        *categorical_cols
    )

    systolic = scale_systolic(null_if_invalid_reading(SYSTOLIC))
    previous_systolic = F.col(gold.PREVIOUS_SYSTOLIC)
    count_cols = (
        gold.DAYS_SINCE_PREVIOUS,
        gold.DRUG_LINES,
        gold.PROCEDURE_LINES,
        gold.SUPPLY_LINES,
    )
    numeric_cols = [
        scale_age(plausible_age(AGE)),
        F.col(SEX) == "F",
        is_valid_reading(),
        systolic,
        greatest(systolic, lit(0)),
        (null_if_invalid_reading(DIASTOLIC) - HIGH_THRESHOLD[1]) / DIASTOLIC_STEP,
        scale_systolic(
            when(previous_systolic.between(*VALID_SYSTOLIC), previous_systolic)
        ),
        previous_systolic == gold.NO_PREVIOUS_VISIT,
        F.col(STAY_DAYS) > 0,
        is_hypertension_name(gold.PRINCIPAL_DIAGNOSIS),
        *[log1p(greatest(name, lit(0))) for name in count_cols],
    ]
    return with_feature_vector(hashed, numeric_cols, ("_categories",))


def scale_age(age: Column) -> Column:
    return (age - TYPICAL_AGE) / AGE_STEP


def scale_systolic(systolic: Column) -> Column:
    return (systolic - HIGH_THRESHOLD[0]) / SYSTOLIC_STEP


def encode_seasonality(date_col: str) -> list[Column]:
    """Return the cyclical (sine and cosine) encoding of the day of year."""
    angle = dayofyear(date_col) * (2 * math.pi / DAYS_PER_YEAR)
    return [sin(angle), cos(angle)]
