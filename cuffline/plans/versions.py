"""Visit version history across extracts, for auditing corrections and point-in-time queries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from cuffline.functions.parsing import or_default, read_date, read_long
from cuffline.operators.selection import top_row_per_key
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.silver import cast_visits
from cuffline.schema import (
    CUTOFF,
    DIASTOLIC,
    DISPOSITION,
    DISTRICT,
    SYSTOLIC,
    VISIT_COLUMNS,
    VISIT_DATE,
    VISIT_ID,
)

TRACKED_COLUMNS = (VISIT_DATE, SYSTOLIC, DIASTOLIC, DISPOSITION, DISTRICT)
IN_COHORT = "in_cohort"


def flag_cohort_forms(forms_df: DataFrame, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Return typed forms with their cutoff and an IN_COHORT flag, dropping null visit IDs."""
    in_cohort = or_default(cohort.includes(), False).alias(IN_COHORT)
    return cast_visits(forms_df, keep=[CUTOFF, in_cohort]).dropna(subset=VISIT_ID)


def get_latest_forms(flagged_df: DataFrame) -> DataFrame:
    """Return the latest form for each visit from the output of `flag_cohort_forms`."""
    return top_row_per_key(flagged_df, [VISIT_ID], [CUTOFF, IN_COHORT, *VISIT_COLUMNS])


def build_visit_versions(forms_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each visit's tracked raw values, effective-dated by cutoff.

    Duplicate forms for a visit within an extract resolve to the maximum tracked-value struct. That
    leaves one row per cutoff, so window partitions stay small however often a visit was resent.
    """
    snapshots_df = (
        forms_df.withColumns(
            {VISIT_ID: read_long(VISIT_ID), "valid_from": read_date(CUTOFF)}
        )
        .dropna(subset=[VISIT_ID, "valid_from"])
        .groupBy(VISIT_ID, "valid_from")
        .agg(F.max(struct(*TRACKED_COLUMNS)).alias("state"))
    )
    window = Window.partitionBy(VISIT_ID).orderBy("valid_from")
    return (
        snapshots_df.withColumn(
            "is_new", ~col("state").eqNullSafe(lag("state").over(window))
        )
        .filter("is_new")
        .select(
            VISIT_ID,
            row_number().over(window).alias("version_no"),
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            "state.*",
        )
    )


def get_visits_as_of(forms_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return each visit's current version on `as_of_date`, using only extracts up to that date."""
    versions_df = build_visit_versions(
        forms_df.filter(col(CUTOFF) <= f"{as_of_date:%Y%m%d}")
    )
    return versions_df.filter(col("valid_to").isNull()).drop("valid_to")
