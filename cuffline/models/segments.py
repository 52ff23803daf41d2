"""Patient segmentation by age, blood pressure and number of readings."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, log

from cuffline.functions.coding import plausible_age
from cuffline.functions.pressure import is_valid_reading
from cuffline.models.features import FEATURES, with_feature_vector
from cuffline.schema import AGE, DIASTOLIC, PATIENT, SYSTOLIC
from cuffline.session import run_concurrently
from cuffline.sources.scratch import materialize

MEAN_FEATURES = {
    "mean_age": AGE,
    "mean_systolic": SYSTOLIC,
    "mean_diastolic": DIASTOLIC,
}
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 50
# K-means converges once no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01
MIN_STDDEV = 1e-9


def segment_patients(visits: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each patient's mean age and pressures, number of readings and k-means `segment`.

    The four features are standardized, with the number of readings log-transformed first. K-means
    can converge to a poor local optimum, so the lowest-cost of several initializations is used.
    """
    patients = materialize(
        visits.dropna(subset=PATIENT)
        .filter(plausible_age(AGE).isNotNull() & is_valid_reading())
        .groupBy(PATIENT)
        .agg(
            count("*").alias("readings"),
            *[
                avg(source_col).alias(name)
                for name, source_col in MEAN_FEATURES.items()
            ],
        )
    )
    single_segment_df = patients.withColumn("segment", lit(0))
    if patients.isEmpty():
        return single_segment_df

    features_df = with_feature_vector(
        patients, [*map(col, MEAN_FEATURES), log("readings")]
    )
    scaler = StandardScaler(inputCol=FEATURES, outputCol="point", withMean=True).fit(
        features_df
    )
    if max(scaler.std) < MIN_STDDEV:
        return single_segment_df
    scaled_df = scaler.transform(features_df)
    kmeans = partial(
        KMeans,
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    fit_tasks = [
        partial(kmeans(seed=seed).fit, scaled_df) for seed in range(NUM_INITIALIZATIONS)
    ]
    best_model = min(
        run_concurrently(visits.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled_df).select(*patients.columns, "segment")
