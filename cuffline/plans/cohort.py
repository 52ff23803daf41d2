"""Geographic filters that define the study cohort."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lower

from cuffline.operators.statistics import scalar_aggregate
from cuffline.schema import DEPARTMENT, DISTRICT


@dataclass(frozen=True)
class Cohort:
    """A filter on department (exact match) and, optionally, district (case-insensitive)."""

    department: str
    district: str | None = None

    def in_department(self) -> Column:
        return col(DEPARTMENT) == self.department

    def includes(self) -> Column:
        """Return a filter matching the district by substring, to allow padding and zone suffixes."""
        if self.district is None:
            return self.in_department()
        return self.in_department() & lower(DISTRICT).contains(self.district.lower())

    def includes_exactly(self) -> Column:
        """Return a filter matching the full district name, ignoring case."""
        if self.district is None:
            return self.in_department()
        return self.in_department() & (lower(DISTRICT) == self.district.lower())


STUDY_COHORT = Cohort("LIMA", "san juan de miraflores")


def count_by_filter(
    raw_visits: DataFrame, cohort_visits: DataFrame, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Return one row with the row count after each geographic filter and the cohort size."""
    return raw_visits.agg(
        count("*").alias("raw_rows"),
        count_if(cohort.in_department()).alias("department_rows"),
        count_if(cohort.includes_exactly()).alias("exact_district_rows"),
    ).select(
        "raw_rows",
        "department_rows",
        scalar_aggregate(cohort_visits, count("*")).alias("cohort_rows"),
        "exact_district_rows",
    )
