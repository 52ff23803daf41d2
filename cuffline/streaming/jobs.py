"""Entry points that backfill each streaming job from a data directory.

Source rows are landed in increments. The job stops after each increment and resumes from its
checkpoint for the next, as it does between scheduled runs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from cuffline.plans.merges import split_at_cutoff
from cuffline.schema import MEDICATIONS, VISITS, Extract
from cuffline.session import run_concurrently
from cuffline.sources.datasets import read_extract_files, read_raw
from cuffline.sources.landing import archive_id, restore_extracts
from cuffline.sources.layouts import SOURCE_FILE
from cuffline.sources.scratch import create_scratch_folder
from cuffline.sources.warehouse import Warehouse
from cuffline.streaming import ingest, visits
from cuffline.streaming.running import run_available_now, read_stream

FIRST_WAVE_CUTOFF = "20231231"


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived visit files into bronze as they arrive, each exactly once."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    files_df = read_extract_files(spark, data_dir).filter(
        col("file_name") == VISITS.file_name
    )
    median_file_id = files_df.agg(percentile_approx("file_id", 0.5)).first()[0]
    for predicate in (
        col("file_id") <= median_file_id,
        col("file_id") > median_file_id,
    ):
        restore_extracts(files_df.filter(predicate), landing_dir)
        run_available_now(spark, ingest.ingest_files(warehouse, landing_dir, VISITS))
    bronze_df = ingest.get_bronze_table(warehouse, VISITS).read()
    return bronze_df.select(archive_id(SOURCE_FILE).alias("file_id"), *VISITS.columns)


def stream_silver_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the stream of cohort visits."""
    warehouse = _backfill(spark, data_dir, visits.distinct_visits)
    return visits.read_live_table(warehouse, visits.DISTINCT_VISITS)


def stream_visit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each visit's latest version, excluding those a correction moves out of the cohort."""
    return visits.read_current_cohort(
        _backfill(spark, data_dir, visits.current_versions)
    )


def stream_bp_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each patient's latest two daily readings and flag sustained high blood pressure."""
    warehouse = _backfill(spark, data_dir, visits.watchlist)
    return visits.read_live_table(warehouse, visits.WATCHLIST)


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate visits, admissions and mean systolic pressure by week and service."""
    warehouse = _backfill(spark, data_dir, visits.weekly_activity)
    return visits.read_live_table(warehouse, visits.WEEKLY_ACTIVITY)


def stream_visit_dispensing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of medication lines to the visit forms from the same extract."""
    warehouse = _backfill(spark, data_dir, visits.dispensings, (VISITS, MEDICATIONS))
    return visits.read_live_table(warehouse, visits.DISPENSINGS)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    extracts: Sequence[Extract] = (VISITS,),
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    input_dirs = {
        extract: warehouse.path("inbox", extract.name) for extract in extracts
    }
    splits = [
        split_at_cutoff(read_raw(spark, data_dir, e), FIRST_WAVE_CUTOFF)
        for e in extracts
    ]
    for increment_dfs in zip(*splits):
        writes = zip(increment_dfs, input_dirs.values())
        run_concurrently(
            spark, [partial(df.write.parquet, path, "append") for df, path in writes]
        )
        streams = [
            read_stream(spark, path, extract) for extract, path in input_dirs.items()
        ]
        run_available_now(spark, job(warehouse, *streams))
    return warehouse
