"""Partition visits by month so that date range queries benefit from partition pruning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, year

from cuffline.schema import VISIT_DATE
from cuffline.sources.warehouse import PathDataset

MONTH = "visit_month"


def write_by_month(visits: DataFrame, dataset: PathDataset) -> None:
    """Overwrite the visits, partitioned by yyyyMM. Undated visits go to the null partition."""
    visits_with_month = visits.withColumn(
        MONTH, year(VISIT_DATE) * 100 + month(VISIT_DATE)
    )
    dataset.replace(visits_with_month.hint("rebalance", MONTH), partition_by=MONTH)


def read_date_range(dataset: PathDataset, start: date, end: date) -> DataFrame:
    """Read the visits dated between `start` and `end`, inclusive."""
    month_filter = col(MONTH).between(
        start.year * 100 + start.month, end.year * 100 + end.month
    )
    return (
        dataset.read()
        .filter(month_filter & col(VISIT_DATE).between(start, end))
        .drop(MONTH)
    )
