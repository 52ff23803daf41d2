"""Treatment cost analyses by diagnosis, item and patient."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, try_divide, year

from cuffline.functions.aggregates import money_sum
from cuffline.functions.parsing import or_default
from cuffline.operators.joins import (
    broadcast_if_small,
    code_join,
    salted_join,
    union_all,
)
from cuffline.operators.statistics import exact_median
from cuffline.operators.timeline import with_row_number
from cuffline.plans.gold import DRUG_COST, PRINCIPAL_DIAGNOSIS, SUPPLY_COST
from cuffline.plans.records import Records
from cuffline.schema import (
    COST,
    DRUG,
    PATIENT,
    QUANTITY,
    VISIT_DATE,
    VISIT_ID,
    LineExtract,
)
from cuffline.sources.scratch import materialize


def treatment_costs(consolidated: DataFrame) -> DataFrame:
    """Compute total and per-visit drug and supply costs by year and principal diagnosis."""
    total_cost = col("medication_cost") + col("supply_cost")
    return (
        consolidated.groupBy(year(VISIT_DATE).alias("visit_year"), PRINCIPAL_DIAGNOSIS)
        .agg(
            count("*").alias("visits"),
            money_sum(DRUG_COST).alias("medication_cost"),
            money_sum(SUPPLY_COST).alias("supply_cost"),
        )
        .withColumn("cost_per_visit", total_cost / col("visits"))
    )


def item_spend(
    records: Records, priced_lines: dict[LineExtract, DataFrame]
) -> DataFrame:
    """Aggregate cohort spend per item code and rank the codes within each item kind.

    Silver procedures have no cost column, so `priced_lines` takes the output of `silver.cast_items`.
    """
    line_items = union_all(
        df.withColumnRenamed(extract.code, "code").withColumn(
            "kind", lit(extract.catalog.kind)
        )
        for extract, df in priced_lines.items()
    )
    item_names = union_all(
        records.names(extract.catalog).withColumn("kind", lit(extract.catalog.kind))
        for extract in priced_lines
    )
    spend = materialize(
        records.in_cohort(line_items.dropna(subset="code"))
        .groupBy("kind", "code")
        .agg(
            count("*").alias("line_count"),
            or_default(F.sum(QUANTITY), 0).alias("units"),
            F.round(or_default(money_sum(COST), 0.0), 3).alias("cost"),
        )
        .join(broadcast_if_small(item_names), ["kind", "code"], "left")
        .withColumn("dearest_first", -col("cost"))
    )
    return with_row_number(spend, "kind", ["dearest_first", "code"], "position").select(
        "kind",
        "code",
        "name",
        "line_count",
        "units",
        "cost",
        col("position").cast("int"),
    )


def cost_concentration(records: Records) -> DataFrame:
    """Group patients into deciles by descending cost and compute the cumulative cost share."""
    visit_costs = (
        union_all([records.medications, records.supplies])
        .groupBy(VISIT_ID)
        .agg(money_sum(COST).alias(COST))
    )
    patient_visits = (
        records.visits.dropna(subset=PATIENT).select(PATIENT, VISIT_ID).distinct()
    )
    patient_costs = materialize(
        salted_join(
            patient_visits,
            visit_costs,
            on=[VISIT_ID],
            how="left",
            sampled=records.visits,
        )
        .groupBy(PATIENT)
        .agg(or_default(money_sum(COST), 0.0).alias("cost"))
    )
    decile = ceil(10 * col("position") / patient_costs.count()).cast("int")
    deciles = (
        with_row_number(patient_costs, None, ["cost"], "position", descending=True)
        .groupBy(decile.alias("decile"))
        .agg(count("*").alias("patients"), money_sum("cost").alias("cost"))
    )
    running_window = Window.orderBy("decile")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum("cost").over(running_window), F.sum("cost").over(total_window)
    )
    return deciles.withColumn("cumulative_share", share)


def unit_price_outliers(
    medications: DataFrame, factor: int = 5, min_lines: int = 20
) -> DataFrame:
    """Return line items priced over `factor` times above or below the drug's median unit price."""
    price = col("unit_price")
    median = col("median_price")
    priced_lines = (
        medications.dropna(subset=DRUG)
        .filter((col(QUANTITY) > 0) & (col(COST) > 0))
        .withColumn("unit_price", try_divide(COST, QUANTITY))
    )
    median_prices = materialize(
        exact_median(priced_lines, DRUG, "unit_price")
        .filter(col("n") >= min_lines)
        .select(DRUG, col("median").alias("median_price"))
    )
    return (
        code_join(priced_lines, median_prices, DRUG)
        .filter((price > factor * median) | (price < median / factor))
        .select(*priced_lines.columns, median)
    )
