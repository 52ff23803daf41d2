"""Unified access to the silver tables and catalogs, either persisted or cast from raw on read."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cuffline.operators.joins import code_join, semi_join
from cuffline.plans.bronze import read_bronze
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.silver import clean
from cuffline.schema import (
    DIAGNOSES,
    MEDICATIONS,
    PROCEDURES,
    SUPPLIES,
    VISIT_ID,
    VISITS,
    Catalog,
    Extract,
)
from cuffline.sources.datasets import folder_fingerprint, read_raw
from cuffline.sources.warehouse import Table, Warehouse

Source = Extract | Catalog


class Records:
    """Input tables for the gold layer and the analyses, loaded lazily on first access.

    `origin` returns a fingerprint of the tables' inputs, so that a resumed run can detect changes.
    """

    def __init__(
        self, loader: Callable[[Source], DataFrame], origin: Callable[[], str] = str
    ):
        self._load = cache(loader)
        self.origin = origin

    @classmethod
    def from_raw(
        cls,
        reader: Callable[[Source], DataFrame],
        cohort: Cohort = STUDY_COHORT,
        origin: Callable[[], str] = str,
    ) -> "Records":
        """Clean and cast the string-typed tables returned by `reader`."""

        def load(source: Source) -> DataFrame:
            raw_df = reader(source)
            return (
                clean(raw_df, source, cohort) if isinstance(source, Extract) else raw_df
            )

        return cls(load, lambda: f"{cohort} {origin()}")

    @classmethod
    def from_data_dir(
        cls, spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
    ) -> "Records":
        """Clean and cast the raw Parquet tables in a data directory."""
        get_fingerprint = partial(folder_fingerprint, spark, data_dir)
        return cls.from_raw(partial(read_raw, spark, data_dir), cohort, get_fingerprint)

    @classmethod
    def from_bronze(
        cls, warehouse: Warehouse, cohort: Cohort = STUDY_COHORT
    ) -> "Records":
        """Clean and cast a warehouse's bronze tables."""
        return cls.from_raw(partial(read_bronze, warehouse), cohort)

    @classmethod
    def from_silver(cls, warehouse: Warehouse) -> "Records":
        """Read the tables written by `store`, looking them up by name."""
        return cls(lambda source: warehouse.table(stored_name(source)).read())

    def store(
        self, warehouse: Warehouse, sources: Iterable[Source]
    ) -> Mapping[str, Table]:
        """Write the given tables, overwriting both data and schema."""
        return warehouse.replace_tables(
            {stored_name(source): self[source] for source in sources}
        )

    def replacing(self, overrides: Mapping[Source, DataFrame]) -> "Records":
        """Return a new `Records` with the given tables overridden."""
        return Records(
            lambda source: overrides[source] if source in overrides else self[source]
        )

    def __getitem__(self, source: Source) -> DataFrame:
        return self._load(source)

    @property
    def visits(self) -> DataFrame:
        return self[VISITS]

    @property
    def diagnoses(self) -> DataFrame:
        return self[DIAGNOSES]

    @property
    def medications(self) -> DataFrame:
        return self[MEDICATIONS]

    @property
    def procedures(self) -> DataFrame:
        return self[PROCEDURES]

    @property
    def supplies(self) -> DataFrame:
        return self[SUPPLIES]

    def in_cohort(self, lines_df: DataFrame) -> DataFrame:
        """Filter line items to cohort visits. The semi join avoids fan-out on duplicate visits."""
        return semi_join(lines_df, self.visits, VISIT_ID)

    def names(self, catalog: Catalog) -> DataFrame:
        """Return one `name` per `code`, taking the minimum if the catalog has several."""
        by_code = self[catalog].groupBy(col(catalog.code).alias("code"))
        return by_code.agg(F.min(catalog.label).alias("name"))

    def with_name(
        self, df: DataFrame, catalog: Catalog, code_col: str, name_col: str
    ) -> DataFrame:
        """Add the catalog name for each code (null if unmatched) without duplicating rows."""
        return code_join(
            df, self.names(catalog).toDF(code_col, name_col), code_col, "left"
        )


def stored_name(source: Source) -> str:
    return source.silver_table if isinstance(source, Extract) else source.table
