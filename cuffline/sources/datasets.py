"""Readers for the data directory, which stores each raw insurer table as `<table>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuffline.functions.aggregates import checksum
from cuffline.schema import Catalog, Extract, Lookup, build_string_schema
from cuffline.session import get_listing_settings, preferring

EXTRACT_FILES_SCHEMA = (
    "file_id bigint, delivery_id bigint, file_name string, content string"
)
WORKBOOK_FILES_SCHEMA = "delivery_id bigint, file_name string, content binary"


def raw_path(data_dir: str, source: Extract | Catalog | Lookup) -> str:
    return f"{data_dir}/{source.table}.parquet"


def read_raw(
    spark: SparkSession, data_dir: str, source: Extract | Catalog | Lookup
) -> DataFrame:
    """Read a raw table with an all-string schema."""
    return spark.read.schema(build_string_schema(source.columns)).parquet(
        raw_path(data_dir, source)
    )


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered text files, one row per file."""
    return spark.read.schema(EXTRACT_FILES_SCHEMA).parquet(
        f"{data_dir}/extract_files.parquet"
    )


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered workbooks, one row per file."""
    return spark.read.schema(WORKBOOK_FILES_SCHEMA).parquet(
        f"{data_dir}/catalog_workbooks.parquet"
    )


def folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Fingerprint a folder recursively to detect added, removed or rewritten non-empty files."""
    with preferring(spark, get_listing_settings(spark)):
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    count, digest = files_df.agg(
        F.count("*"), checksum("path", "length", "modificationTime")
    ).first()
    return f"{count} files, checksum {digest}"


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
