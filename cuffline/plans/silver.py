"""Silver layer: cast raw strings, encode categoricals and fill defaults, all without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cuffline.functions.coding import certainty_code, to_flag, sex_code
from cuffline.functions.parsing import (
    or_default,
    read_date,
    read_int,
    read_long,
    read_number,
)
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.schema import (
    ADMIN_FLAG,
    AGE,
    CAPITATED,
    COST,
    DIAGNOSES,
    DIAGNOSIS,
    DIAGNOSIS_CATALOG,
    DIAGNOSIS_TYPE,
    DIASTOLIC,
    FACILITY_LEVEL,
    MEDICATION_CATALOG,
    PATIENT,
    PROCEDURE,
    PROCEDURES,
    QUANTITY,
    SEX,
    STAY_DAYS,
    SYSTOLIC,
    VISIT_COLUMNS,
    VISIT_DATE,
    VISIT_DETAILS,
    VISIT_ID,
    VISITS,
    Catalog,
    Extract,
    LineExtract,
)

RAW_DATE = "periodo_atencion"
DIAGNOSIS_NAME = "nombre_diagnostico"
PRESENTATION = "presentacion"
NO_PRESENTATION = "N/A"

EXACT_DISTRICT_COLUMNS = (VISIT_ID, PATIENT, *VISIT_DETAILS, RAW_DATE)

# Parser from raw string to typed value for each column, shared across all tables.
COLUMN_PARSERS: dict[str, Callable[[str], Column]] = {
    VISIT_ID: read_long,
    AGE: read_int,
    FACILITY_LEVEL: read_int,
    STAY_DAYS: read_int,
    SYSTOLIC: read_int,
    DIASTOLIC: read_int,
    VISIT_DATE: read_date,
    QUANTITY: read_int,
    COST: read_number,
}
ZERO_FILL_COLUMNS = (STAY_DAYS, SYSTOLIC, DIASTOLIC)


def clean(
    raw_df: DataFrame, extract: Extract, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Transform any of the five raw extracts into its silver table. Only visits are filtered."""
    if extract == VISITS:
        return get_cohort_visits(raw_df, cohort)
    if extract == DIAGNOSES:
        return cast_diagnoses(raw_df)
    if extract == PROCEDURES:
        return cast_procedures_with_cost(raw_df).drop(COST)
    return cast_items(raw_df, extract)


def get_cohort_visits(
    forms_df: DataFrame,
    cohort: Cohort = STUDY_COHORT,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Filter visits to the cohort and cast them to the silver schema."""
    return cast_visits(forms_df.filter(cohort.includes()), keep)


def cast_visits(forms_df: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Select the 15 typed visit columns, then the raw columns in `keep`, with no cohort filter.

    Unparseable values become null, except that length of stay and blood pressure default to 0.
    """
    casts = {
        name: COLUMN_PARSERS[name](name)
        for name in VISIT_COLUMNS
        if name in COLUMN_PARSERS
    }
    zero_filled = {name: or_default(casts[name], 0) for name in ZERO_FILL_COLUMNS}
    return forms_df.withColumns(casts | zero_filled | _encode_categoricals()).select(
        *VISIT_COLUMNS, *keep
    )


def get_exact_district_visits(
    forms_df: DataFrame, cohort: Cohort = STUDY_COHORT, keep: Sequence[str] = ()
) -> DataFrame:
    """Return exact cohort matches for the merged tables; ID, age, level, raw date stay strings."""
    measures = {name: or_default(read_long(name), 0) for name in ZERO_FILL_COLUMNS}
    dates = {RAW_DATE: col(VISIT_DATE), VISIT_DATE: read_date(VISIT_DATE)}
    return (
        forms_df.filter(cohort.includes_exactly())
        .withColumns(measures | dates | _encode_categoricals())
        .select(*EXACT_DISTRICT_COLUMNS, *keep)
    )


def cast_diagnoses(lines_df: DataFrame) -> DataFrame:
    """Cast the visit ID of diagnosis line items and encode their certainty as D, P or R."""
    return lines_df.select(
        _cast_column(VISIT_ID),
        DIAGNOSIS,
        certainty_code(DIAGNOSIS_TYPE).alias(DIAGNOSIS_TYPE),
    )


def cast_items(
    lines_df: DataFrame, extract: LineExtract, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Cast the visit ID, quantity and cost of medication, procedure or supply line items."""
    return lines_df.select(
        _cast_column(VISIT_ID),
        extract.code,
        _cast_column(QUANTITY),
        _cast_column(COST),
        *keep
    )


def cast_procedures_with_cost(lines_df: DataFrame) -> DataFrame:
    """Cast procedure line items, retaining the cost column that the silver table drops."""
    return cast_items(lines_df, PROCEDURES).withColumnRenamed(
        PROCEDURES.code, PROCEDURE
    )


def prepare_catalog(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Prepare a catalog for silver: rename the diagnosis label or fill null drug presentations."""
    if catalog == DIAGNOSIS_CATALOG:
        return df.withColumnRenamed(catalog.label, DIAGNOSIS_NAME)
    if catalog == MEDICATION_CATALOG:
        return df.fillna({PRESENTATION: NO_PRESENTATION})
    return df


def _cast_column(name: str) -> Column:
    return COLUMN_PARSERS[name](name).alias(name)


def _encode_categoricals() -> dict[str, Column]:
    return {
        SEX: sex_code(SEX),
        ADMIN_FLAG: to_flag(ADMIN_FLAG, "SI"),
        CAPITATED: to_flag(CAPITATED, "S"),
    }
