"""Incrementally ingest CSV files from the landing directory into bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from cuffline.schema import Extract, build_string_schema
from cuffline.session import get_listing_settings, preferring
from cuffline.sources.datasets import create_literal_df
from cuffline.sources.extracts import CsvExtractReader
from cuffline.sources.filesystem import literal_glob
from cuffline.sources.layouts import SOURCE_FILE
from cuffline.sources.warehouse import Table, Warehouse
from cuffline.streaming.running import MAX_FILE_AGE_OPTIONS, create_checkpointed_writer

BATCH_NO = "batch_no"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def get_bronze_table(warehouse: Warehouse, extract: Extract) -> Table:
    """Return the bronze table that files of this extract type are appended to."""
    return warehouse.table(f"{extract.bronze_table}_landed")


def get_rejected_table(warehouse: Warehouse, extract: Extract) -> Table:
    """Return the table listing files of this extract type rejected for an invalid header."""
    return warehouse.table(f"rejected_{extract.name}_landed")


def ingest_files(
    warehouse: Warehouse,
    landing_dir: str,
    extract: Extract,
    files_per_batch: int = 1000,
) -> DataStreamWriter:
    """Ingest each new file of an extract type exactly once, parsing it with its own header.

    The stream yields only paths, at most `files_per_batch` at a time; the batch loader then reads
    those files in parallel. Each micro-batch writes its own partition, which a replay overwrites.
    """
    spark = warehouse.spark
    bronze_table = get_bronze_table(warehouse, extract)
    rejected_table = get_rejected_table(warehouse, extract)
    columns = [*extract.columns, SOURCE_FILE]

    def write_partition(table: Table, df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(df.withColumn(BATCH_NO, lit(batch_id)), BATCH_NO)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [literal_glob(row["path"]) for row in batch_df.collect()]
        with warehouse.files.temporary_folder(
            warehouse.path("work"), "headers"
        ) as work_dir:
            reader = CsvExtractReader(
                spark, paths, {extract.file_name: extract.name}, work_dir
            )
            records_df = reader.records(
                extract.name, [c.upper() for c in extract.columns]
            )
            write_partition(bronze_table, records_df.toDF(*columns), batch_id)
            write_partition(rejected_table, reader.rejected(), batch_id)

    if not bronze_table.exists():
        write_partition(
            bronze_table, create_literal_df(spark, build_string_schema(columns)), 0
        )
    with preferring(spark, get_listing_settings(spark)):
        files_df = spark.readStream.load(
            landing_dir,
            "binaryFile",
            FILE_SCHEMA,
            recursiveFileLookup=True,
            pathGlobFilter=extract.file_name,
            maxFilesPerTrigger=files_per_batch,
            **MAX_FILE_AGE_OPTIONS,
        )
    paths_df = files_df.select("path")
    return create_checkpointed_writer(
        paths_df, warehouse, f"landed_{extract.name}"
    ).foreachBatch(append_batch)
