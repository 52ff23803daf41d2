"""Daily visit volume forecasts per service."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
)

from cuffline.functions.parsing import or_default
from cuffline.models.features import encode_seasonality, with_feature_vector
from cuffline.operators.statistics import scalar_aggregate
from cuffline.schema import SERVICE_CODE, VISIT_DATE
from cuffline.sources.scratch import materialize

DAY = "forecast_date"
RIDGE_PENALTY = 1e-4

Period = tuple[date, date]


def forecast_visits(visits: DataFrame, training: Period, horizon: Period) -> DataFrame:
    """Return each service's `forecast` and actual `visits` for every day of the horizon.

    A forecast is the product of the service's mean daily count, a weekday factor and a level with
    a linear trend and yearly seasonality. Small services have too few visits to estimate these
    patterns, so the factor and level are pooled across all services. Forecasts use only data
    from the training period.
    """
    daily_counts = materialize(
        visits.dropna(subset=SERVICE_CODE)
        .groupBy(SERVICE_CODE, col(VISIT_DATE).alias(DAY))
        .agg(count("*").alias("visits"))
    )
    training_counts = daily_counts.filter(col(DAY).between(*training))
    training_days = (training[1] - training[0]).days + 1
    grid = (
        training_counts.groupBy(SERVICE_CODE)
        .agg((F.sum("visits") / training_days).alias("daily_mean"))
        .withColumn(DAY, _explode_date_range(horizon))
        .join(daily_counts, [SERVICE_CODE, DAY], "left")
        .withColumns({"visits": or_default("visits", 0), "weekday": weekday(DAY)})
    )

    # One row per training day, with its visit count relative to the daily mean.
    relative_volume = (
        F.sum("visits")
        * training_days
        / scalar_aggregate(training_counts, F.sum("visits"))
    )
    date_spine = visits.sparkSession.range(1).select(
        _explode_date_range(training).alias(DAY)
    )
    daily_load = materialize(
        date_spine.join(
            training_counts.groupBy(DAY).agg(relative_volume.alias("load")), DAY, "left"
        ).select(
            DAY, weekday(DAY).alias("weekday"), or_default("load", 0.0).alias("load")
        )
    )
    weekday_factors = daily_load.groupBy("weekday").agg(avg("load").alias("factor"))
    levels = daily_load.join(weekday_factors, "weekday").withColumn(
        "label", try_divide("load", "factor")
    )

    forecast = col("daily_mean") * col("factor") * greatest("level", lit(0.0))
    return _with_predicted_level(
        levels.dropna(), grid.join(weekday_factors, "weekday", "left")
    ).select(
        SERVICE_CODE, DAY, "visits", coalesce(forecast, "daily_mean").alias("forecast")
    )


def _with_predicted_level(train_df: DataFrame, horizon_df: DataFrame) -> DataFrame:
    """Predict `level` from trend and seasonality, upweighting busy weekdays as less noisy."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return horizon_df.withColumn("level", lit(1.0))
    time_features = [unix_date(DAY), *encode_seasonality(DAY)]
    model = LinearRegression(
        weightCol="factor", predictionCol="level", regParam=RIDGE_PENALTY
    )
    return model.fit(with_feature_vector(train_df, time_features)).transform(
        with_feature_vector(horizon_df, time_features)
    )


def _explode_date_range(period: Period) -> Column:
    return explode(sequence(*map(lit, period)))
