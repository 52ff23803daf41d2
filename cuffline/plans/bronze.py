"""Bronze layer: ingest raw source files into tables without modifying their values."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lower, substring_index, when

from cuffline.functions.names import catalog_column_name, table_slug, typed_column_name
from cuffline.functions.parsing import or_default
from cuffline.operators.joins import union_all
from cuffline.plans import reports
from cuffline.schema import EXTRACTS, Catalog, Extract, build_string_schema
from cuffline.session import get_listing_settings, preferring, run_concurrently
from cuffline.sources.datasets import create_literal_df
from cuffline.sources.extracts import (
    CsvExtractReader,
    Manifest,
    manifest_entry_index,
    read_uniform_csv,
)
from cuffline.sources.filesystem import FileSystem
from cuffline.sources.layouts import ACCEPTED, SOURCE_FILE
from cuffline.sources.warehouse import PathDataset, Table, Warehouse
from cuffline.sources.workbooks import WorkbookReader

log = logging.getLogger(__name__)

LAYER = "bronze"
CATALOG_PREFIX = "dim_"
REJECTED_FILES = "rejected_files"
REJECTED_SHEETS = "rejected_sheets"

DEFAULT_MANIFEST: Manifest = {
    extract.file_name: extract.bronze_table for extract in EXTRACTS
}
FILE_VOLUME_COLUMNS = ("record_count", "filled_fields", "characters")


def load_extracts(
    warehouse: Warehouse, landing: str, manifest: Manifest = DEFAULT_MANIFEST
) -> Mapping[str, Table]:
    """Load CSV files under `landing` into string-typed tables, by default the five bronze tables.

    Reruns overwrite existing rows. Raises SchemaChangedError before writing anything if any table's
    columns would change. Files with an invalid header are recorded in `rejected_files`.
    """
    return _write_extracts(
        warehouse,
        _get_delivered_extracts(warehouse, landing, manifest),
        manifest.values(),
    )


def load_manifest(warehouse: Warehouse, landing: str, manifest: Manifest) -> DataFrame:
    """Like `load_extracts`, but write only tables with a source file and return an audit report.

    The report lists each `source_file` with its `table_name` and `status`: unlisted, empty, a
    rejection reason, or loaded. Loaded files also have FILE_VOLUME_COLUMNS, computed from the
    written rows. Manifest entries that match no file are reported as missing.
    """
    spark = warehouse.spark
    reader = _get_delivered_extracts(warehouse, landing, manifest)
    tables = _write_extracts(warehouse, reader, reader.layouts.columns)
    stats_schema = f"`{SOURCE_FILE}` string, " + ", ".join(
        f"{c} bigint" for c in FILE_VOLUME_COLUMNS
    )
    file_stats = [
        reports.profile_source_files(table.read()) for table in tables.values()
    ]
    manifest_df = create_literal_df(
        spark, "entry int, table_name string", enumerate(manifest.values())
    )

    is_loaded = col("status") == ACCEPTED
    status = (
        when(col("entry").isNull(), "unlisted")
        .when(col(SOURCE_FILE).isNull(), "missing")
        .when(is_loaded, "loaded")
        .otherwise(or_default("status", "empty"))
    )
    return (
        _list_all_files(warehouse, landing)
        .withColumn(
            "entry",
            manifest_entry_index(manifest, substring_index(SOURCE_FILE, "/", -1)),
        )
        .join(manifest_df, "entry", "full")
        .join(reader.layouts.files.select(SOURCE_FILE, "status"), SOURCE_FILE, "left")
        .join(
            union_all([create_literal_df(spark, stats_schema), *file_stats]),
            SOURCE_FILE,
            "left",
        )
        .select(
            col(SOURCE_FILE).alias("source_file"),
            "table_name",
            status.alias("status"),
            *[
                when(is_loaded, or_default(name, 0)).alias(name)
                for name in FILE_VOLUME_COLUMNS
            ],
        )
    )


def load_catalogs(warehouse: Warehouse, landing: str) -> Mapping[str, Table]:
    """Load every worksheet under `landing` into a string-typed table named `dim_<sheet>`.

    Reruns overwrite both data and schema. Corrupt workbooks and sheets with an invalid header are
    recorded in `rejected_sheets`.
    """
    reader = WorkbookReader(
        warehouse.spark, landing, _catalog_table_name, catalog_column_name
    )
    sheets = {name: reader.text_rows(name) for name in reader.columns}
    warehouse.replace_tables({**sheets, REJECTED_SHEETS: reader.rejected()})
    _warn_on_rejects(warehouse.table(REJECTED_SHEETS))
    return {name: warehouse.table(name) for name in sheets}


def load_typed_catalogs(
    warehouse: Warehouse, landing: str
) -> Mapping[str, PathDataset]:
    """Load worksheets into one folder per lowercase sheet name, inferring types from the cells."""
    reader = WorkbookReader(warehouse.spark, landing, lower, typed_column_name)
    folders = {name: warehouse.folder(LAYER, name) for name in reader.columns}
    writes = [
        partial(folders[name].replace, reader.typed_rows(name)) for name in folders
    ]
    run_concurrently(warehouse.spark, writes)
    return folders


def load_folders(
    warehouse: Warehouse, csv_paths: Mapping[str, str], parquet_paths: Mapping[str, str]
) -> Mapping[str, PathDataset]:
    """Copy full CSV extracts and existing Parquet datasets, unchanged, into bronze folders.

    `csv_paths` and `parquet_paths` map each target folder name to its source path.
    """
    spark = warehouse.spark
    folders = {
        name: warehouse.folder(LAYER, name) for name in (*csv_paths, *parquet_paths)
    }

    def load_folder(name: str) -> None:
        if name in csv_paths:
            folders[name].replace(read_uniform_csv(spark, csv_paths[name]))
        else:
            folders[name].replace(spark.read.parquet(parquet_paths[name]))

    run_concurrently(spark, [partial(load_folder, name) for name in folders])
    return folders


def read_bronze(warehouse: Warehouse, source: Extract | Catalog) -> DataFrame:
    """Read a bronze table with exactly the expected columns, filling missing ones with null.

    Catalogs overlap heavily between deliveries, so they are deduplicated by code and label.
    """
    if isinstance(source, Extract):
        return _align_columns(
            warehouse.table(source.bronze_table).read(), source.columns
        )
    table = warehouse.table(CATALOG_PREFIX + source.sheet)
    if not table.exists():
        return create_literal_df(warehouse.spark, build_string_schema(source.columns))
    df = _align_columns(table.read(), source.columns)
    agg_exprs = [F.min(name).alias(name) for name in source.columns[2:]]
    return (
        df.groupBy(source.code, source.label).agg(*agg_exprs)
        if agg_exprs
        else df.distinct()
    )


def _align_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    existing_cols = {name.lower(): col(name) for name in df.columns}
    null_string = lit(None).cast("string")
    return df.select(
        [existing_cols.get(name, null_string).alias(name) for name in columns]
    )


def _catalog_table_name(sheet: Column) -> Column:
    return concat(lit(CATALOG_PREFIX), table_slug(sheet))


def _get_delivered_extracts(
    warehouse: Warehouse, landing: str, manifest: Manifest
) -> CsvExtractReader:
    FileSystem(warehouse.spark, landing).require_visible(landing, manifest)
    return CsvExtractReader(warehouse.spark, [landing], manifest)


def _write_extracts(
    warehouse: Warehouse, reader: CsvExtractReader, table_names: Iterable[str]
) -> Mapping[str, Table]:
    extract_dfs = {name: reader.records(name) for name in table_names}
    for name, df in extract_dfs.items():
        warehouse.table(name).require_schema(df)
    warehouse.replace_tables({**extract_dfs, REJECTED_FILES: reader.rejected()})
    _warn_on_rejects(warehouse.table(REJECTED_FILES))
    return {name: warehouse.table(name) for name in extract_dfs}


def _list_all_files(warehouse: Warehouse, landing: str) -> DataFrame:
    """List files recursively with Spark, including empty ones, using a file scan's path format."""
    spark = warehouse.spark
    with preferring(spark, get_listing_settings(spark)):
        input_files = spark.read.load(
            landing, "binaryFile", recursiveFileLookup=True
        ).inputFiles()
    paths = [(path.replace(":///", ":/", 1),) for path in input_files]
    return create_literal_df(spark, build_string_schema([SOURCE_FILE]), paths)


def _warn_on_rejects(rejects_table: Table) -> None:
    if count := rejects_table.read().count():
        log.warning(
            "%d delivered inputs were rejected; see %s", count, rejects_table.name
        )
