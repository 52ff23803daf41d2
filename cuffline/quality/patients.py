"""Checks for patient identity conflicts and re-identification risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, year

from cuffline.functions.coding import plausible_age
from cuffline.operators.selection import top_row_per_key
from cuffline.operators.timeline import total_order
from cuffline.plans.gold import PRINCIPAL_DIAGNOSIS, VISIT_ORDER
from cuffline.schema import AGE, FACILITY_LEVEL, PATIENT, SEX, VISIT_COLUMNS, VISIT_DATE

QUASI_IDENTIFIERS = (SEX, AGE, FACILITY_LEVEL, PRINCIPAL_DIAGNOSIS)


def find_identity_conflicts(visits_df: DataFrame) -> DataFrame:
    """Find patient IDs recorded with both sexes or with birth years more than one year apart."""
    birth_year = year(VISIT_DATE) - plausible_age(AGE)
    has_sex_conflict = (col("female_visits") > 0) & (col("male_visits") > 0)
    return (
        visits_df.dropna(subset=PATIENT)
        .groupBy(PATIENT)
        .agg(
            count_if(col(SEX) == "F").alias("female_visits"),
            count_if(col(SEX) == "M").alias("male_visits"),
            F.min(birth_year).alias("first_birth_year"),
            F.max(birth_year).alias("last_birth_year"),
        )
        .filter(
            has_sex_conflict | (col("last_birth_year") - col("first_birth_year") > 1)
        )
    )


def find_k_anonymity_violations(
    consolidated_df: DataFrame,
    quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS,
    k: int = 5,
) -> DataFrame:
    """Find quasi-identifier combinations with fewer than `k` patients in the latest-visit table.

    Rows with the same visit ID differ only in their visit columns and diagnosis name, so those
    columns determine the latest row and the other aggregates need not be computed.
    """
    pruned_df = consolidated_df.select(
        *dict.fromkeys([*VISIT_COLUMNS, PRINCIPAL_DIAGNOSIS, *quasi_identifiers])
    )
    sort_keys = total_order(pruned_df, PATIENT, VISIT_ORDER)
    return (
        top_row_per_key(pruned_df.dropna(subset=PATIENT), [PATIENT], sort_keys)
        .groupBy(*quasi_identifiers)
        .agg(count("*").alias("patients"))
        .filter(col("patients") < k)
    )
