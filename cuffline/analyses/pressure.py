"""Longitudinal blood pressure analyses per patient."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    last,
    lead,
    lit,
    product,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from cuffline.analyses.timelines import (
    patient_day_window,
    filter_dated_visits,
    measured_days,
)
from cuffline.functions.parsing import or_default
from cuffline.functions.pressure import (
    null_if_invalid_reading,
    is_controlled,
    is_valid_reading,
    pressure_level,
)
from cuffline.operators.joins import salted_join
from cuffline.schema import DIASTOLIC, PATIENT, SYSTOLIC, VISIT_DATE, VISIT_ID

HALF_YEAR_DAYS = 180
DAYS_PER_YEAR = 365
FLAT_SLOPE_TOLERANCE = 1e-6


def forward_fill_readings(
    visits: DataFrame, max_age_days: int = HALF_YEAR_DAYS
) -> DataFrame:
    """Forward-fill missing or invalid readings with the patient's latest daily mean.

    Readings older than `max_age_days` are not used. The fill value is computed once per patient
    and day, then joined back to the visits.
    """
    visits = filter_dated_visits(visits)
    mean_reading = _build_reading_struct(
        avg(null_if_invalid_reading(SYSTOLIC)),
        avg(null_if_invalid_reading(DIASTOLIC)),
        "carried",
    )
    latest_readings = (
        visits.groupBy(PATIENT, VISIT_DATE)
        .agg(when(bool_or(is_valid_reading()), mean_reading).alias("last"))
        .withColumn("last", last("last", ignorenulls=True).over(patient_day_window()))
        .filter(datediff(VISIT_DATE, "last.reading_date") <= max_age_days)
    )
    measured_reading = _build_reading_struct(col(SYSTOLIC), col(DIASTOLIC), "measured")
    return (
        salted_join(visits, latest_readings, on=[PATIENT, VISIT_DATE], how="left")
        .withColumn(
            "reading", when(is_valid_reading(), measured_reading).otherwise(col("last"))
        )
        .select(PATIENT, VISIT_ID, VISIT_DATE, "reading.*")
        .fillna({"origin": "none"})
    )


def rolling_features(visits: DataFrame, window_days: int = HALF_YEAR_DAYS) -> DataFrame:
    """Compute rolling visit counts and systolic statistics per patient and day.

    The window excludes the current day. Daily aggregates are integer sums, so the variance is
    exact and identical readings give exactly 0.
    """
    systolic = null_if_invalid_reading(SYSTOLIC)
    daily_stats = (
        filter_dated_visits(visits)
        .groupBy(PATIENT, VISIT_DATE)
        .agg(
            count("*").alias("visits"),
            count(systolic).alias("readings"),
            F.sum(systolic).alias("sum"),
            F.sum(systolic * systolic).alias("squares"),
            F.max(systolic).alias("highest"),
        )
    )
    lookback_window = Window.partitionBy(PATIENT).orderBy(unix_date(VISIT_DATE))
    lookback_window = lookback_window.rangeBetween(-window_days, -1)
    rolling_stats = daily_stats.withColumns(
        {
            name: or_default(F.sum(name).over(lookback_window), 0)
            for name in ("visits", "readings", "sum", "squares")
        }
        | {"highest": F.max("highest").over(lookback_window)}
    )
    n, total, sum_sq = (
        col(c).cast("decimal(18, 0)") for c in ("readings", "sum", "squares")
    )
    variance = (n * sum_sq - total * total).cast("double") / (n * (n - 1)).cast(
        "double"
    )
    return rolling_stats.select(
        PATIENT,
        VISIT_DATE,
        col("visits").alias("prior_visits"),
        col("readings").alias("prior_readings"),
        try_divide("sum", "readings").alias("mean_systolic"),
        col("highest").alias("max_systolic"),
        when(n > 1, sqrt(variance)).alias("sd_systolic"),
    )


def level_transitions(visits: DataFrame) -> DataFrame:
    """Compute the frequency and mean gap of level transitions between consecutive reading days."""
    transitions = measured_days(visits).select(
        pressure_level().alias("from_level"),
        lead(pressure_level()).over(patient_day_window()).alias("to_level"),
        datediff(lead(VISIT_DATE).over(patient_day_window()), VISIT_DATE).alias("gap"),
    )
    from_level_total = F.sum(count("*")).over(Window.partitionBy("from_level"))
    return (
        transitions.dropna(subset="to_level")
        .groupBy("from_level", "to_level")
        .agg(
            count("*").alias("transitions"),
            (count("*") / from_level_total).alias("share"),
            avg("gap").alias("mean_gap_days"),
        )
    )


def patient_trends(visits: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit each patient's least-squares slope of daily mean systolic pressure, in mmHg per year."""
    slope = regr_slope(SYSTOLIC, unix_date(VISIT_DATE)) * DAYS_PER_YEAR
    return (
        measured_days(visits)
        .groupBy(PATIENT)
        .agg(
            count("*").alias("measured_days"),
            datediff(F.max(VISIT_DATE), F.min(VISIT_DATE)).alias("span_days"),
            avg(SYSTOLIC).alias("mean_systolic"),
            when(F.abs(slope) < FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("slope_per_year"),
        )
        .filter(col("measured_days") >= min_days)
    )


def time_to_control(visits: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to control for initially uncontrolled patients.

    Patients who never reach control are censored on the date of their last valid reading.
    """
    patients = (
        measured_days(visits)
        .groupBy(PATIENT)
        .agg(
            F.min(VISIT_DATE).alias("first"),
            F.min(when(is_controlled(), col(VISIT_DATE))).alias("reached"),
            F.max(VISIT_DATE).alias("last"),
        )
        .filter(~col("reached").eqNullSafe(col("first")))
    )
    duration = datediff(coalesce("reached", "last"), "first").alias("duration_days")
    outcome_counts = patients.groupBy(duration).agg(
        count("reached").alias("controlled"),
        count_if(col("reached").isNull()).alias("censored"),
    )
    # There is one row per duration, so these unpartitioned windows are bounded by the study length.
    at_risk = F.sum(col("controlled") + col("censored"))
    survival = product(1 - col("controlled") / col("at_risk"))
    return outcome_counts.select(
        "duration_days",
        at_risk.over(Window.orderBy(desc("duration_days"))).alias("at_risk"),
        "controlled",
        "censored",
    ).withColumn("still_uncontrolled", survival.over(Window.orderBy("duration_days")))


def _build_reading_struct(systolic: Column, diastolic: Column, origin: str) -> Column:
    return struct(
        systolic.cast("double").alias("systolic"),
        diastolic.cast("double").alias("diastolic"),
        col(VISIT_DATE).alias("reading_date"),
        lit(origin).alias("origin"),
    )
