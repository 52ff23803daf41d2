"""Checks on the gold layer's join keys and the impact of bad keys on its totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    nullif,
    regexp_replace,
    struct,
    try_divide,
    upper,
    when,
)

from cuffline.functions.aggregates import money_sum
from cuffline.functions.parsing import or_default, read_long
from cuffline.operators.joins import broadcast_if_small, code_join, union_all
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.gold import DRUG_COST, SUPPLY_COST, consolidate
from cuffline.plans.records import Records, Source
from cuffline.schema import (
    COST,
    DIAGNOSIS,
    LINE_EXTRACTS,
    VISIT_ID,
    VISITS,
    Catalog,
    LineExtract,
)


def find_duplicate_keys(raw_tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Return duplicate visit IDs and catalog codes with their total and distinct row counts."""

    def audit_table(source: Source, df: DataFrame) -> DataFrame:
        key = F.col(source.code) if isinstance(source, Catalog) else read_long(VISIT_ID)
        return (
            df.groupBy(*df.columns)
            .agg(count("*").alias("copies"))
            .groupBy(key.alias("key"))
            .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
            .filter(F.col("key").isNotNull() & (F.col("row_count") > 1))
            .select(
                lit(source.table).alias("table_name"),
                F.col("key").cast("string").alias("key_value"),
                "row_count",
                "variants",
            )
        )

    return union_all(audit_table(source, df) for source, df in raw_tables.items())


def check_referential_integrity(
    raw_tables: Mapping[Source, DataFrame], cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count each table's line items by whether their visit ID and catalog code have a match.

    Line items are pre-aggregated by visit, so each join key has one row per table. Visits are never
    broadcast: Spark estimates their size from the projected share of columns, which is far too low.
    """
    by_visit = raw_tables[VISITS].groupBy(read_long(VISIT_ID).alias(VISIT_ID))
    cohort_flags_df = by_visit.agg((count_if(cohort.includes()) > 0).alias("in_cohort"))
    visit_status = (
        when(F.col(VISIT_ID).isNull(), "no_id")
        .when(F.col("in_cohort"), "cohort")
        .when(~F.col("in_cohort"), "elsewhere")
        .otherwise("no_visit")
    )

    def count_by_status(extract: LineExtract) -> DataFrame:
        codes_df = raw_tables[extract.catalog].select(
            F.col(extract.catalog.code).alias(extract.code)
        )
        lookup_df = codes_df.distinct().withColumn("in_catalog", lit(True))
        has_code = F.col(extract.code).isNotNull()
        in_catalog = F.col("in_catalog").isNotNull()
        statuses = {
            "no_code": ~has_code,
            "listed": in_catalog,
            "unlisted": has_code & ~in_catalog,
        }
        return (
            code_join(raw_tables[extract], lookup_df, extract.code, "left")
            .groupBy(read_long(VISIT_ID).alias(VISIT_ID))
            .agg(
                *[
                    count_if(condition).alias(status)
                    for status, condition in statuses.items()
                ]
            )
            .join(cohort_flags_df.hint("merge"), VISIT_ID, "left")
            .groupBy(visit_status.alias("visit_status"))
            .agg(*[F.sum(status).alias(status) for status in statuses])
            .unpivot("visit_status", list(statuses), "code_status", "line_count")
            .filter(F.col("line_count") > 0)
            .select(lit(extract.table).alias("table_name"), "*")
        )

    return union_all(map(count_by_status, LINE_EXTRACTS))


def reconcile_costs(records: Records) -> DataFrame:
    """Reconcile silver drug and supply costs, split by cohort membership, against gold.

    Gold exceeds the silver cohort total when duplicate visits or catalog codes cause join fan-out.
    """
    cost_cols = {"medication": DRUG_COST, "supply": SUPPLY_COST}
    sum_exprs = [money_sum(cost_col).alias(cost_col) for cost_col in cost_cols.values()]
    lines_df = union_all(
        [
            records.medications.withColumnRenamed(COST, DRUG_COST),
            records.supplies.withColumnRenamed(COST, SUPPLY_COST),
        ]
    )
    cohort_df = (
        records.visits.select(VISIT_ID)
        .distinct()
        .withColumn("part", lit("cohort_cost"))
    )
    silver_df = (
        lines_df.groupBy(VISIT_ID).agg(*sum_exprs).join(cohort_df, VISIT_ID, "left")
    )
    gold_df = consolidate(records).select(
        *cost_cols.values(), lit("gold_cost").alias("part")
    )
    costs_df = union_all([silver_df.fillna({"part": "outside_cost"}), gold_df])

    def build_totals(kind: str, cost_col: str) -> Column:
        part = F.col("part")
        conditions = {"silver_cost": part != "gold_cost"} | {
            name: part == name for name in ("cohort_cost", "outside_cost", "gold_cost")
        }
        return struct(
            lit(kind).alias("kind"),
            *[
                or_default(money_sum(when(condition, F.col(cost_col))), 0.0).alias(name)
                for name, condition in conditions.items()
            ],
        )

    return (
        costs_df.agg(
            array(*[build_totals(kind, col) for kind, col in cost_cols.items()]).alias(
                "kinds"
            )
        )
        .select(inline("kinds"))
        .withColumn("inflation", try_divide("gold_cost", "cohort_cost"))
    )


def map_diagnosis_codes(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Map observed diagnosis codes to catalog codes, ignoring case, punctuation and whitespace."""
    clean_code = nullif(upper(regexp_replace(DIAGNOSIS, "[^A-Za-z0-9]", "")), lit(""))
    exact_lookup_df = catalog_df.select(
        DIAGNOSIS, F.col(DIAGNOSIS).alias("exact")
    ).distinct()
    normalized_lookup_df = catalog_df.groupBy(clean_code.alias("clean_code")).agg(
        F.min(DIAGNOSIS).alias("repaired")
    )
    outcome = (
        when(F.col("exact").isNotNull(), "exact")
        .when(F.col("repaired").isNotNull(), "repaired")
        .otherwise("unknown")
    )
    return (
        lines_df.dropna(subset=DIAGNOSIS)
        .groupBy(DIAGNOSIS)
        .agg(count("*").alias("line_count"))
        .withColumn("clean_code", clean_code)
        .join(broadcast_if_small(exact_lookup_df), DIAGNOSIS, "left")
        .join(broadcast_if_small(normalized_lookup_df), "clean_code", "left")
        .select(
            DIAGNOSIS,
            "clean_code",
            outcome.alias("outcome"),
            coalesce("exact", "repaired").alias("catalog_code"),
            "line_count",
        )
    )
