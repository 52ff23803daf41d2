"""Entry points for the bronze, silver and gold jobs, each run against a data directory.

Jobs that persist output write to `warehouse`, or to a temporary warehouse if none is given, and
return the result read back from storage.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cuffline.operators.joins import union_all
from cuffline.plans import (
    bronze,
    gold,
    history,
    merges,
    migration,
    monthly,
    purge,
    refresh,
    reports,
    runs,
    silver,
    versions,
)
from cuffline.plans.cohort import STUDY_COHORT, Cohort, count_by_filter
from cuffline.plans.records import Records, stored_name
from cuffline.schema import (
    CATALOGS,
    COST,
    DEPARTMENT,
    DIAGNOSES,
    DIAGNOSIS_CATALOG,
    DIAGNOSIS_TYPE,
    DISTRICT,
    EXTRACTS,
    LINE_EXTRACTS,
    MEDICATION_CATALOG,
    MEDICATIONS,
    PATIENT,
    PROCEDURES,
    QUANTITY,
    SUPPLIES,
    VISIT_DATE,
    VISIT_ID,
    VISITS,
    Extract,
    build_string_schema,
)
from cuffline.session import run_concurrently
from cuffline.sources.datasets import (
    raw_path,
    read_extract_files,
    read_raw,
    read_workbook_files,
)
from cuffline.sources.exports import export_csv
from cuffline.sources.extracts import read_uniform_csv
from cuffline.sources.landing import (
    archive_id,
    restore_deliveries,
    restore_extracts,
    restore_workbooks,
)
from cuffline.sources.layouts import SOURCE_FILE, SOURCE_ROW
from cuffline.sources.scratch import materialize, create_scratch_folder
from cuffline.sources.warehouse import Warehouse

END_OF_2023 = "20231231"
END_OF_2024 = "20241231"


def bronze_csv_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the archived CSV files into five bronze tables and return every stored record."""
    landing_dir = create_scratch_folder(spark, "landing")
    restore_extracts(read_extract_files(spark, data_dir), landing_dir)
    tables = bronze.load_extracts(warehouse or Warehouse.temporary(spark), landing_dir)
    return reports.serialize_records(tables).select(
        "table_name", archive_id(SOURCE_FILE).alias("file_id"), "record"
    )


def bronze_catalog_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each archived workbook sheet as an all-string table and return one row per cell."""
    landing_dir = create_scratch_folder(spark, "landing")
    restore_workbooks(read_workbook_files(spark, data_dir), landing_dir)
    tables = bronze.load_catalogs(warehouse or Warehouse.temporary(spark), landing_dir)
    return reports.unpivot_catalog_cells(spark, tables).select(
        "table_name",
        archive_id(SOURCE_FILE).alias("delivery_id"),
        col(SOURCE_ROW).alias("row_no"),
        "column_name",
        "value",
    )


def bronze_catalog_typed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each archived workbook sheet as a typed dataset and profile its columns."""
    landing_dir = create_scratch_folder(spark, "landing")
    restore_workbooks(read_workbook_files(spark, data_dir), landing_dir)
    datasets = bronze.load_typed_catalogs(
        warehouse or Warehouse.temporary(spark), landing_dir
    )
    return reports.profile_catalog_columns(spark, datasets)


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw tables as bronze, then build and summarize all five silver tables."""
    warehouse = Warehouse.temporary(spark)
    for extract in EXTRACTS:
        schema = build_string_schema(extract.columns)
        warehouse.register(extract.bronze_table, raw_path(data_dir, extract), schema)
    return reports.summarize_silver_tables(
        Records.from_bronze(warehouse).store(warehouse, EXTRACTS)
    )


def silver_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Write the cohort's visits with types cast, values encoded and defaults applied."""
    return _write_silver(spark, data_dir, VISITS, warehouse, cohort)


def silver_diagnoses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the typed diagnosis line items, with certainty encoded as D, P or R."""
    return _write_silver(spark, data_dir, DIAGNOSES, warehouse)


def silver_procedures(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the typed procedure line items, renaming the misspelled code column."""
    return _write_silver(spark, data_dir, PROCEDURES, warehouse)


def silver_medications(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the typed medication line items."""
    return _write_silver(spark, data_dir, MEDICATIONS, warehouse)


def silver_supplies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the typed supply line items."""
    return _write_silver(spark, data_dir, SUPPLIES, warehouse)


def silver_visits_exact_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits in the merged-table format: exact district match and fewer conversions."""
    return silver.get_exact_district_visits(read_raw(spark, data_dir, VISITS))


def silver_catalogs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the four silver catalogs and return their union."""
    tables = (warehouse or Warehouse.temporary(spark)).replace_tables(
        {
            f"silver_{c.table}": silver.prepare_catalog(read_raw(spark, data_dir, c), c)
            for c in CATALOGS
        }
    )
    return union_all(
        table.read()
        .toDF("code", "name", *catalog.columns[2:])
        .withColumn("kind", lit(catalog.kind))
        for catalog, table in zip(CATALOGS, tables.values())
    ).select("kind", "code", "name", silver.PRESENTATION)


def cohort_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the silver cohort as the view `cohort_visits` and count rows after each filter."""
    warehouse = warehouse or Warehouse.temporary(spark)
    silver_visits(spark, data_dir, warehouse)
    cohort_visits = warehouse.publish_view("cohort_visits", VISITS.silver_table)
    return count_by_filter(read_raw(spark, data_dir, VISITS), cohort_visits)


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date = date(2023, 3, 15),
    last: date = date(2023, 8, 20),
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Write cohort visits partitioned by month, then read a date range with partition pruning."""
    table = (warehouse or Warehouse.temporary(spark)).table("silver_visits_by_month")
    monthly.write_by_month(Records.from_data_dir(spark, data_dir, cohort).visits, table)
    return monthly.read_date_range(table, first, last)


def principal_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's principal diagnosis name, preferring definitive over presumptive."""
    return gold.get_principal_diagnoses(Records.from_data_dir(spark, data_dir))


def visit_medication_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medication line count, units, cost and drug names per visit."""
    return gold.medication_summaries(Records.from_data_dir(spark, data_dir))


def visit_procedure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the procedure count per visit."""
    return gold.summarize_procedures(Records.from_data_dir(spark, data_dir))


def visit_supply_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supply line count and cost per visit."""
    return gold.summarize_supplies(Records.from_data_dir(spark, data_dir))


def gold_consolidated(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Write cohort visits joined to their principal diagnosis and three line item summaries."""
    table = (warehouse or Warehouse.temporary(spark)).table(runs.CONSOLIDATED)
    return table.replace(
        gold.consolidate(Records.from_data_dir(spark, data_dir, cohort))
    )


def gold_visit_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Build, write and export the training table with one row per visit."""
    return _build_training_table(spark, data_dir, runs.VISIT_HISTORY, warehouse, cohort)


def gold_latest_visit(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Build, write and export the training table with each patient's latest visit."""
    return _build_training_table(spark, data_dir, runs.LATEST_VISIT, warehouse, cohort)


def gold_all_districts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the nationwide per-visit training table, including visit keys and location columns."""
    geo_cols = [DEPARTMENT, DISTRICT]
    visits = silver.cast_visits(read_raw(spark, data_dir, VISITS), keep=geo_cols)
    records = Records.from_data_dir(spark, data_dir).replacing({VISITS: visits})
    consolidated = materialize(gold.consolidate(records))
    table = (warehouse or Warehouse.temporary(spark)).table("gold_all_districts")
    return table.replace(
        gold.visit_history(consolidated, keep=[*geo_cols, VISIT_ID, VISIT_DATE])
    )


def gold_preview(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rows: int = 5,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Write the latest-visit table and return its first rows, ordered by patient code."""
    consolidated = gold.consolidate(Records.from_data_dir(spark, data_dir, cohort))
    table = (warehouse or Warehouse.temporary(spark)).table(runs.LATEST_VISIT)
    return table.replace(gold.latest_visits(consolidated)).orderBy(PATIENT).limit(rows)


def gold_csv_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Export each training table as a single CSV file and return the rows read back from both."""
    warehouse = warehouse or Warehouse.temporary(spark)
    consolidated = gold_consolidated(spark, data_dir, warehouse, cohort)

    def export_and_read(dataset: str, table: str) -> DataFrame:
        df = runs.TRAINING_TABLES[table](consolidated)
        export_dir = runs.export_path(warehouse, table)
        export_csv(df, export_dir)
        exported_df = read_uniform_csv(spark, export_dir, df.schema)
        return exported_df.select(lit(dataset).alias("dataset"), "*")

    datasets = {"history": runs.VISIT_HISTORY, "latest": runs.LATEST_VISIT}
    return union_all(
        run_concurrently(
            spark, [partial(export_and_read, *item) for item in datasets.items()]
        )
    )


def files_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Run the full pipeline on the archived files and return the per-visit training table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    landing_dir = restore_deliveries(spark, data_dir)
    runs.run_stages(warehouse, runs.delivery_stages(warehouse, landing_dir, cohort))
    return warehouse.table(runs.VISIT_HISTORY).read()


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop a run before its first export, then resume from its checkpoints.

    Returns the latest-visit table, which is only built by the second attempt.
    """

    def run_pipeline(warehouse: Warehouse, stop_after: str | None = None) -> None:
        silver_stage = runs.silver_stage(
            warehouse, Records.from_data_dir(spark, data_dir)
        )
        runs.run_stages(
            warehouse,
            [silver_stage, *runs.gold_stages(warehouse)],
            "rehearsal",
            stop_after,
        )

    initial_warehouse = Warehouse.temporary(spark)
    run_pipeline(initial_warehouse, stop_after=f"{runs.VISIT_HISTORY}.store")
    reopened_warehouse = Warehouse(
        spark, initial_warehouse.database, initial_warehouse.root
    )
    run_pipeline(reopened_warehouse)
    return reopened_warehouse.table(runs.LATEST_VISIT).read()


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = END_OF_2024,
) -> DataFrame:
    """Build the per-visit table up to `cutoff`, then incrementally apply the later extracts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    Records.from_data_dir(spark, data_dir).store(
        warehouse, [DIAGNOSIS_CATALOG, MEDICATION_CATALOG]
    )
    for load_no, raw_tables in _split_into_loads(
        spark, data_dir, EXTRACTS, cutoff
    ).items():
        refresh.refresh_history(warehouse, raw_tables, load_no)
    return refresh.get_history_store(warehouse).read()


def storage_format_migration(
    spark: SparkSession, data_dir: str, file_format: str = "orc"
) -> DataFrame:
    """Copy the silver layer to another file format, build gold from it and profile the tables."""
    source = Warehouse.temporary(spark)
    target = Warehouse.temporary(spark, file_format)
    Records.from_data_dir(spark, data_dir).store(source, gold.INPUTS)
    migration.copy_tables(source, target, map(stored_name, gold.INPUTS))
    runs.build_gold(target)
    table_names = [
        *map(stored_name, EXTRACTS),
        runs.CONSOLIDATED,
        *runs.TRAINING_TABLES,
    ]
    return reports.profile_typed_columns(
        spark, {name: target.table(name).read() for name in table_names}
    )


def expired_patient_purge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    keep_from: date = date(2023, 1, 1),
) -> DataFrame:
    """Build all three layers, purge patients last seen before `keep_from` and report the counts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.replace_tables(
        {e.bronze_table: read_raw(spark, data_dir, e) for e in EXTRACTS}
    )
    silver_stage = runs.silver_stage(warehouse, Records.from_data_dir(spark, data_dir))
    runs.run_stages(warehouse, [silver_stage])
    runs.build_gold(warehouse)
    return purge.purge_expired(warehouse, keep_from)


def rank_by_recency(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Rank each patient's cohort visits from latest to earliest."""
    return history.with_recency_rank(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def interval_since_previous(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Return the days since the patient's previous cohort visit, leaving nulls unfilled."""
    return history.compute_visit_intervals(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def diagnosed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join exact-district visits to each of their diagnoses found in the catalog."""
    return history.join_visit_diagnoses(
        silver_visits_exact_district(spark, data_dir),
        _load_named_diagnoses(spark, data_dir, read_raw(spark, data_dir, DIAGNOSES)),
    )


def patient_day_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one row per patient and day, with a diagnosis name and previous visit day's values."""
    return history.publish_patient_days(
        warehouse or Warehouse.temporary(spark),
        silver_visits_exact_district(spark, data_dir),
        _load_named_diagnoses(spark, data_dir, read_raw(spark, data_dir, DIAGNOSES)),
    )


def patient_day_history_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = END_OF_2023,
) -> DataFrame:
    """Write the patient-day history up to `cutoff`, then upsert a full rebuild into it."""
    warehouse = warehouse or Warehouse.temporary(spark)
    initial_load = _split_into_loads(spark, data_dir, (VISITS, DIAGNOSES), cutoff)[1]
    full_load = {
        extract: read_raw(spark, data_dir, extract) for extract in initial_load
    }
    for load_no, raw_tables in enumerate([initial_load, full_load], start=1):
        visits = silver.get_exact_district_visits(raw_tables[VISITS])
        diagnoses = _load_named_diagnoses(spark, data_dir, raw_tables[DIAGNOSES])
        merges.merge_patient_days(
            warehouse, history.build_patient_days(visits, diagnoses), load_no
        )
    return merges.with_last_action(
        merges.get_patient_days_store(warehouse).read(), 2, "unchanged"
    )


def silver_visits_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = END_OF_2023,
) -> DataFrame:
    """Split raw visits into two loads at `cutoff` and upsert them in order, keyed by visit ID."""
    warehouse = warehouse or Warehouse.temporary(spark)
    splits = merges.split_at_cutoff(read_raw(spark, data_dir, VISITS), cutoff)
    folders = [
        warehouse.folder(bronze.LAYER, f"visits_load_{load_no}") for load_no in (1, 2)
    ]
    loads = run_concurrently(
        spark, [partial(f.replace, df) for f, df in zip(folders, splits)]
    )
    for load_no, raw_visits in enumerate(loads, start=1):
        merges.merge_load(warehouse, {VISITS: raw_visits}, load_no)
    return merges.with_last_action(
        merges.get_merged_table(warehouse, VISITS).read(), 2, "kept"
    )


def silver_tables_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = END_OF_2023,
) -> DataFrame:
    """Upsert two loads, split at `cutoff`, into all nine tables and return the line items."""
    warehouse = warehouse or Warehouse.temporary(spark)
    catalogs = {catalog: read_raw(spark, data_dir, catalog) for catalog in CATALOGS}
    for load_no, raw_tables in _split_into_loads(
        spark, data_dir, EXTRACTS, cutoff
    ).items():
        merges.merge_load(warehouse, raw_tables | catalogs, load_no)
    return union_all(
        merges.get_merged_table(warehouse, extract)
        .read()
        .withColumns({"table_name": lit(extract.table), "code": col(extract.code)})
        for extract in LINE_EXTRACTS
    ).select("table_name", VISIT_ID, "code", DIAGNOSIS_TYPE, QUANTITY, COST)


def visit_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every version of each visit with the cutoffs bounding its validity (SCD Type 2)."""
    table = (warehouse or Warehouse.temporary(spark)).table("silver_visit_versions")
    return table.replace(
        versions.build_visit_versions(read_raw(spark, data_dir, VISITS))
    )


def visits_known_on(
    spark: SparkSession, data_dir: str, day: date = date(2023, 12, 31)
) -> DataFrame:
    """Return a point-in-time snapshot of visits as of `day`, to reproduce that day's reports."""
    return versions.get_visits_as_of(read_raw(spark, data_dir, VISITS), day)


def _write_silver(
    spark: SparkSession,
    data_dir: str,
    extract: Extract,
    warehouse: Warehouse | None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    table = (warehouse or Warehouse.temporary(spark)).table(extract.silver_table)
    return table.replace(
        silver.clean(read_raw(spark, data_dir, extract), extract, cohort)
    )


def _build_training_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    warehouse: Warehouse | None,
    cohort: Cohort,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    silver_stage = runs.silver_stage(
        warehouse, Records.from_data_dir(spark, data_dir, cohort)
    )
    runs.run_stages(warehouse, [silver_stage, *runs.gold_stages(warehouse, [table])])
    return warehouse.table(table).read()


def _load_named_diagnoses(
    spark: SparkSession, data_dir: str, lines: DataFrame
) -> DataFrame:
    raw_catalog = read_raw(spark, data_dir, DIAGNOSIS_CATALOG)
    catalog = silver.prepare_catalog(raw_catalog, DIAGNOSIS_CATALOG)
    return history.join_diagnosis_names(silver.cast_diagnoses(lines), catalog)


def _split_into_loads(
    spark: SparkSession, data_dir: str, extracts: tuple[Extract, ...], cutoff: str
) -> dict[int, dict[Extract, DataFrame]]:
    """Split the raw tables into load 1 (extracted up to `cutoff`) and load 2 (extracted later)."""
    splits = [
        merges.split_at_cutoff(read_raw(spark, data_dir, e), cutoff) for e in extracts
    ]
    return {
        load_no: dict(zip(extracts, dfs))
        for load_no, dfs in enumerate(zip(*splits), start=1)
    }
