"""Approximate nationwide aggregates from fixed-size sketches, built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from cuffline.analyses.population import AGE_BAND
from cuffline.functions.coding import age_band
from cuffline.functions.parsing import or_default
from cuffline.functions.pressure import is_valid_reading
from cuffline.operators.joins import union_all
from cuffline.schema import (
    AGE,
    DEPARTMENT,
    DIASTOLIC,
    PATIENT,
    SEX,
    SYSTOLIC,
    VISIT_DATE,
)

MONTH = "month_start"

# 2^15 registers take at most 32 KB and give a standard error of about 0.6%.
SKETCH_BITS = 15
# The relative rank error of a percentile is at most 1/2000.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90, 99)


def patient_sketches(visits: DataFrame) -> DataFrame:
    """Count visits and build a HyperLogLog sketch of patients per department and month."""
    # Sketches ignore empty strings, so hash the patient codes first.
    patient_hash = when(col(PATIENT).isNotNull(), xxhash64(PATIENT))
    return (
        visits.dropna(subset=[DEPARTMENT, VISIT_DATE])
        .groupBy(DEPARTMENT, trunc(VISIT_DATE, "month").alias(MONTH))
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg(patient_hash, SKETCH_BITS).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients by department and month, by department, by month and overall."""
    aggregates = [
        or_default(F.sum("visits"), 0).alias("visits"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    ]
    grouping_sets = [(DEPARTMENT, MONTH), (DEPARTMENT,), (MONTH,)]
    subtotals = sketches.groupingSets(grouping_sets, DEPARTMENT, MONTH).agg(*aggregates)
    return union_all([subtotals, sketches.agg(*aggregates)])


def pressure_percentiles(visits: DataFrame) -> DataFrame:
    """Estimate percentiles of valid systolic and diastolic readings per sex and age band."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    pressure_columns = {"systolic": SYSTOLIC, "diastolic": DIASTOLIC}
    return (
        visits.filter(is_valid_reading())
        .groupBy(SEX, age_band(AGE).alias(AGE_BAND))
        .agg(
            count("*").alias("readings"),
            *[
                percentile_approx(column, quantiles, PERCENTILE_ACCURACY).alias(name)
                for name, column in pressure_columns.items()
            ],
        )
        .unpivot(
            [SEX, AGE_BAND, "readings"], list(pressure_columns), "pressure", "values"
        )
        .select(
            SEX,
            AGE_BAND,
            "pressure",
            "readings",
            *[
                col("values")[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ],
        )
    )
