"""Discharge disposition and referral risk models, trained on the two feature tables."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    pmod,
    xxhash64,
)

from cuffline.models.features import FEATURES, with_visit_features
from cuffline.operators.joins import union_all
from cuffline.operators.timeline import with_row_number
from cuffline.plans.gold import TARGET
from cuffline.schema import PATIENT, VISIT_DATE, VISIT_ID
from cuffline.session import run_concurrently
from cuffline.sources.scratch import materialize

NUM_FOLDS = 5
MAX_ITERATIONS = 30
# Ridge penalty strength as an equivalent row count, so it only affects small training sets.
PRIOR_ROWS = 20
# The model has a row of coefficients per class. More labels than this indicate an invalid target.
MAX_CLASSES = 10_000

REFERRAL_PREFIX = "REFERIDO"
ADMITTED = "HOSPITALIZADO"


def predict_dispositions(history: DataFrame, first_scored_day: date) -> DataFrame:
    """Train on visits before `first_scored_day` and predict dispositions from that day on.

    `history` is the per-visit feature table, including visit id and date. The model is a
    multinomial logistic regression, in which every label is a class, however rare. Predictions
    are null if the training set is empty.
    """
    output_cols = [PATIENT, VISIT_ID, VISIT_DATE, TARGET]
    examples = with_visit_features(history.dropna(subset=[VISIT_DATE, TARGET]))
    examples = materialize(examples.select(*output_cols, FEATURES))
    is_test = col(VISIT_DATE) >= first_scored_day
    train_df = examples.filter(~is_test)
    test_df = examples.filter(is_test)

    train_count = train_df.count()
    if not train_count:
        null_col = lit(None)
        return test_df.select(
            *output_cols,
            null_col.cast("string").alias("predicted"),
            null_col.cast("double").alias("confidence"),
        )
    classes = _get_class_labels(train_df)
    labelled_df = train_df.withColumn(
        "label", array_position(lit(classes), col(TARGET))
    )
    probabilities = F.slice("chances", 2, len(classes))
    predicted_index = array_position(probabilities, array_max(probabilities)).cast(
        "int"
    )
    return _with_probabilities(labelled_df, train_count, test_df).select(
        *output_cols,
        element_at(lit(classes), predicted_index).alias("predicted"),
        array_max(probabilities).alias("confidence"),
    )


def predict_referral_risks(latest_visits: DataFrame) -> DataFrame:
    """Return each patient's out-of-fold predicted risk of referral or admission.

    Patients are ordered by a hash of their code and assigned round-robin to five folds. Each fold
    is scored by a logistic regression trained on the other four.
    """
    patients = with_visit_features(
        latest_visits.dropna(subset=[PATIENT, TARGET])
    ).select(
        PATIENT,
        is_referred().cast("int").alias("label"),
        FEATURES,
    )
    patients = materialize(patients)
    patient_hashes = patients.select(xxhash64(PATIENT).alias("hash"), PATIENT)
    folds = with_row_number(patient_hashes, None, ["hash"], "position").select(
        PATIENT, pmod("position", lit(NUM_FOLDS)).cast("int").alias("fold")
    )
    patients = materialize(patients.join(folds, PATIENT))

    def score_fold(fold: int) -> DataFrame:
        train_df = patients.filter(col("fold") != fold)
        test_df = patients.filter(col("fold") == fold)
        train_count, positives = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positives in (0, train_count):
            # With a single class there is nothing to fit; fall back to the smoothed base rate.
            return test_df.withColumn("risk", lit((positives + 1) / (train_count + 2)))
        return _with_probabilities(train_df, train_count, test_df).withColumn(
            "risk", col("chances")[1]
        )

    scored_folds = run_concurrently(
        latest_visits.sparkSession,
        [partial(score_fold, fold) for fold in range(NUM_FOLDS)],
    )
    return union_all(df.select(PATIENT, "label", "fold", "risk") for df in scored_folds)


def is_referred() -> Column:
    """Return whether a feature table row's disposition is a referral or an admission."""
    return col(TARGET).startswith(REFERRAL_PREFIX) | (col(TARGET) == ADMITTED)


def _get_class_labels(train_df: DataFrame) -> list[str]:
    targets = train_df.select(TARGET).distinct().take(MAX_CLASSES + 1)
    if len(targets) > MAX_CLASSES:
        raise ValueError(
            f"the training visits have more than {MAX_CLASSES} different dispositions"
        )
    return sorted(target for (target,) in targets)


def _with_probabilities(
    train_df: DataFrame, train_count: int, test_df: DataFrame
) -> DataFrame:
    """Fit on `train_df` and add `chances`, the array of class probabilities, to `test_df`."""
    model = LogisticRegression(
        featuresCol=FEATURES,
        regParam=PRIOR_ROWS / train_count,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(train_df)
    return model.transform(test_df).withColumn(
        "chances", vector_to_array("probability")
    )
