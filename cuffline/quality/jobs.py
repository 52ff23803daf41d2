"""Jobs that run the data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from cuffline.operators.statistics import pairwise_correlations
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.gold import consolidate, visit_history
from cuffline.plans.records import Records
from cuffline.quality import arrival, files, keys, patients, values
from cuffline.schema import CATALOGS, DIAGNOSES, DIAGNOSIS_CATALOG, EXTRACTS, VISITS
from cuffline.sources.datasets import read_extract_files, read_raw
from cuffline.sources.scratch import materialize
from cuffline.sources.warehouse import Warehouse


def extract_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's header and field counts against the expected schema."""
    return files.audit_files(read_extract_files(spark, data_dir))


def extract_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag by visit month and estimate the completeness of recent months."""
    return arrival.compute_arrival_lags(read_raw(spark, data_dir, VISITS))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, padding, distinct values, length and most frequent value."""
    return values.profile_columns(
        spark, {e.table: read_raw(spark, data_dir, e) for e in EXTRACTS}
    )


def unreadable_value_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine raw rows with values that casting would lose, and return those values."""
    tables = {extract.table: read_raw(spark, data_dir, extract) for extract in EXTRACTS}
    return values.quarantine(warehouse or Warehouse.temporary(spark), tables)


def validate_bp_ranges(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Label each cohort visit's blood pressure reading as valid, missing or out of range."""
    return values.validate_readings(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visit IDs and catalog codes, which the gold tables assume are unique."""
    return keys.find_duplicate_keys(
        {s: read_raw(spark, data_dir, s) for s in (VISITS, *CATALOGS)}
    )


def line_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit line items with no visit or catalog match, which gold would drop or leave unnamed."""
    return keys.check_referential_integrity(
        {s: read_raw(spark, data_dir, s) for s in (*EXTRACTS, *CATALOGS)}
    )


def cost_reconciliation(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Measure how much duplicate visits and catalog codes inflate costs from silver to gold."""
    return keys.reconcile_costs(Records.from_data_dir(spark, data_dir, cohort))


def standardize_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map malformed diagnosis codes to their canonical catalog codes."""
    return keys.map_diagnosis_codes(
        read_raw(spark, data_dir, DIAGNOSES),
        read_raw(spark, data_dir, DIAGNOSIS_CATALOG),
    )


def patient_identity_conflicts(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Find patient IDs likely shared by several people, which corrupts the history features."""
    return patients.find_identity_conflicts(
        Records.from_data_dir(spark, data_dir, cohort).visits
    )


def reidentification_risk(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Find quasi-identifier groups in the latest-visit table small enough to identify a patient."""
    return patients.find_k_anonymity_violations(
        consolidate(Records.from_data_dir(spark, data_dir, cohort))
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Correlate the per-visit table's numeric columns pairwise to detect redundant features."""
    records = Records.from_data_dir(spark, data_dir, cohort)
    history_df = visit_history(materialize(consolidate(records)))
    numeric_cols = [
        f.name for f in history_df.schema if isinstance(f.dataType, NumericType)
    ]
    return pairwise_correlations(
        materialize(history_df.select(numeric_cols)), numeric_cols
    )
