"""Predict a patient's systolic pressure at the next measurement."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit

from cuffline.analyses.timelines import patient_day_window, measured_days
from cuffline.models.features import (
    FEATURES,
    scale_age,
    scale_systolic,
    encode_seasonality,
    with_feature_vector,
)
from cuffline.schema import AGE, DIASTOLIC, PATIENT, SYSTOLIC, VISIT_DATE
from cuffline.sources.scratch import materialize

RECENT_DAYS = 4
RIDGE_PENALTY = 0.01


def predict_systolic(visits: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict each daily reading on or after `cutoff_date` from the patient's prior readings only.

    A single reading is a noisy estimate of a patient's baseline pressure. A ridge regression,
    trained on the days before the cutoff, therefore combines the previous reading with rolling and
    cumulative means, giving the patient's own mean more weight as their history grows.
    """
    history_window = patient_day_window().rowsBetween(Window.unboundedPreceding, -1)
    history_df = measured_days(visits).withColumns(
        {
            "previous_systolic": lag(SYSTOLIC).over(patient_day_window()),
            "recent_mean": avg(SYSTOLIC).over(
                patient_day_window().rowsBetween(-RECENT_DAYS, -1)
            ),
            "usual_systolic": avg(SYSTOLIC).over(history_window),
            "usual_diastolic": avg(DIASTOLIC).over(history_window),
            "doubt": 1 / (1 + count("*").over(history_window)),
        }
    )
    baseline_systolic = scale_systolic(col("usual_systolic"))
    feature_exprs = [
        scale_systolic(col("previous_systolic")),
        scale_systolic(col("recent_mean")),
        baseline_systolic,
        baseline_systolic * col("doubt"),
        col("doubt"),
        col("usual_diastolic"),
        scale_age(col(AGE)),
        col("is_female"),
        *encode_seasonality(VISIT_DATE),
    ]
    features_df = materialize(
        with_feature_vector(
            history_df.dropna(subset="previous_systolic"), feature_exprs
        ).select(
            PATIENT,
            VISIT_DATE,
            col(SYSTOLIC).alias("systolic"),
            "previous_systolic",
            FEATURES,
        )
    )
    is_scored = col(VISIT_DATE) >= cutoff_date
    train_df = features_df.filter(~is_scored)
    scoring_df = features_df.filter(is_scored)

    min_label, max_label = train_df.agg(F.min("systolic"), F.max("systolic")).first()
    if min_label == max_label:
        # Skip fitting: predict the constant label, or null if the training set is empty.
        return scoring_df.drop(FEATURES).withColumn(
            "predicted", lit(min_label).cast("double")
        )
    model = LinearRegression(
        labelCol="systolic",
        predictionCol="predicted",
        regParam=RIDGE_PENALTY,
        solver="normal",
    ).fit(train_df)
    return model.transform(scoring_df).drop(FEATURES)
