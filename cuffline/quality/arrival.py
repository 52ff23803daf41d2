"""Arrival lag checks that show when a month's visit data is complete enough to rely on."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    months_between,
    struct,
    trunc,
    when,
)

from cuffline.functions.parsing import read_date, read_long
from cuffline.operators.statistics import scalar_aggregate
from cuffline.schema import CUTOFF, VISIT_DATE, VISIT_ID
from cuffline.sources.scratch import materialize

MATURE_AFTER_MONTHS = 12
MAX_PLAUSIBLE_DELAY_MONTHS = 120


def compute_arrival_lags(forms_df: DataFrame) -> DataFrame:
    """Compute first-arrival counts and cumulative completeness by visit month and lag in months.

    Each visit is counted once, using its date in the first extract that contains it. A month at
    least a year before the latest extract is `mature` and assumed complete. A later month is
    `open`: its `expected_visits` is extrapolated from the completeness of mature months at the same
    age. A month after the latest extract, or over ten years before the first that contains it, is a
    `placeholder`. Placeholders have no estimate, nor do open months if no month is mature.
    """
    arrival_lag = months_between(trunc("first.sent", "month"), "month_start").cast(
        "int"
    )
    lags_df = materialize(
        forms_df.select(read_long(VISIT_ID), read_date(CUTOFF), read_date(VISIT_DATE))
        .toDF(VISIT_ID, "sent", "day")
        .dropna()
        .groupBy(VISIT_ID)
        .agg(F.min(struct("sent", "day")).alias("first"))
        .withColumn("month_start", trunc("first.day", "month"))
        .groupBy("month_start", arrival_lag.alias("months_late"))
        .agg(count("*").alias("visits"))
    )
    window = Window.partitionBy("month_start")
    age = col("age")
    months_late = col("months_late")
    latest_month = scalar_aggregate(
        lags_df, F.max(add_months("month_start", months_late))
    )
    status = (
        when(
            (age < 0) | (F.min(months_late).over(window) > MAX_PLAUSIBLE_DELAY_MONTHS),
            "placeholder",
        )
        .when(age >= MATURE_AFTER_MONTHS, "mature")
        .otherwise("open")
    )
    status_df = lags_df.withColumn(
        "age", months_between(latest_month, "month_start").cast("int")
    )
    status_df = status_df.withColumn("status", status)

    cumulative_shares = [
        F.sum(when(months_late <= max_lag, col("visits"))) / F.sum("visits")
        for max_lag in range(MATURE_AFTER_MONTHS)
    ]
    lag_cdf = scalar_aggregate(
        status_df.filter(col("status") == "mature"), array(*cumulative_shares)
    )
    completion_factor = when(col("status") == "mature", 1.0).when(
        col("status") == "open", lag_cdf[age]
    )
    expected = F.sum("visits").over(window) / completion_factor
    running_total = F.sum("visits").over(window.orderBy(months_late))
    return status_df.withColumns(
        {"expected_visits": expected, "completeness": running_total / expected}
    ).drop("age")
