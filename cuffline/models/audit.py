"""Peer-group anomaly scoring of visits for audit.

A peer group is the set of visits with the same principal diagnosis and service. Most diagnoses are
rare, so peer-group statistics are shrunk toward service-level ones, more strongly for small groups.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sqrt,
    struct,
    var_pop,
    when,
)

from cuffline.functions.aggregates import money_sum
from cuffline.operators.joins import lookup_join, union_all
from cuffline.operators.selection import top_row_per_key
from cuffline.plans.gold import PRINCIPAL_DIAGNOSIS, select_principal_codes
from cuffline.plans.records import Records
from cuffline.schema import (
    COST,
    DIAGNOSIS,
    DIAGNOSIS_CATALOG,
    DRUG,
    MEDICATION_CATALOG,
    PATIENT,
    PROCEDURE,
    QUANTITY,
    SERVICE_CODE,
    SUPPLY,
    VISIT_DATE,
    VISIT_ID,
)
from cuffline.session import run_concurrently
from cuffline.sources.scratch import materialize

SERVICE_KEYS = (SERVICE_CODE,)
PEER_GROUP_KEYS = (SERVICE_CODE, DIAGNOSIS)
GROUPING_LEVELS = {"service": SERVICE_KEYS, "peers": PEER_GROUP_KEYS}
ITEM_KINDS = ("drugs", "procedures", "supplies")
ASPECTS = (*ITEM_KINDS, "amounts", "prices")

# Weight of the service-level prior, as a pseudo-count of peer visits.
SERVICE_PRIOR_WEIGHT = 20
# Variance floor, so tiny differences do not get large z-scores in near-constant groups.
MIN_VARIANCE = 0.25


def score_visits(records: Records, procedures_with_cost: DataFrame) -> DataFrame:
    """Return one row per cohort visit id, with an anomaly `score` that is 0 for a typical visit.

    Five aspects are measured. Three are the surprisal of the visit's drugs, procedures and supplies
    within its peer group. The other two decompose its cost: `amounts` is the cost of its items at
    typical unit prices, and `prices` is how far the billed cost exceeds that. Each `<aspect>_z` is
    a z-score against the peer group, and the score is the L2 norm of the positive z-scores.
    `reason` is the aspect with the highest z-score and `flagged_item` is the code to review first:
    the most overbilled, the most expensive or the rarest of that kind. If that item is a drug,
    `flagged_drug` holds its name.
    """
    visit_rows = records.visits.dropna(subset=VISIT_ID).select(
        VISIT_ID, VISIT_DATE, PATIENT, *SERVICE_KEYS
    )
    visits = materialize(
        top_row_per_key(visit_rows, [VISIT_ID], visit_rows.columns[1:]).join(
            select_principal_codes(records.diagnoses).select(VISIT_ID, DIAGNOSIS),
            VISIT_ID,
            "left",
        )
    )
    log_billed, log_expected = (
        log1p(F.abs(name)) for name in ("total_cost", "usual_cost")
    )
    # Square root and log transforms compress long tails so that no aspect dominates the score.
    item_aspects = {kind: sqrt(kind) for kind in ITEM_KINDS}
    visit_metrics = materialize(
        visits.join(
            _aggregate_item_surprisal(records, procedures_with_cost, visits),
            VISIT_ID,
            "left",
        )
        .fillna(0.0, [*ITEM_KINDS, "total_cost", "usual_cost"])
        .withColumns(
            item_aspects
            | {"amounts": log_expected, "prices": log_billed - log_expected}
        )
    )
    moments = [avg(aspect).alias(aspect) for aspect in ASPECTS]
    moments += [var_pop(aspect).alias(f"{aspect}_variance") for aspect in ASPECTS]
    stats = struct(count("*").alias("visits"), *moments)
    with_group_stats = _join_group_aggregates(
        visit_metrics,
        [
            visit_metrics.groupBy(*keys).agg(stats.alias(level))
            for level, keys in GROUPING_LEVELS.items()
        ],
    )

    z_scores = {f"{aspect}_z": _z_score(aspect) for aspect in ASPECTS}
    score = sqrt(sum(greatest(name, lit(0.0)) ** 2 for name in z_scores))
    top_aspect = greatest(
        *[
            expr(f"struct({a}_z AS z, '{a}' AS aspect, {a}_item AS item)")
            for a in ASPECTS
        ]
    )
    scored = (
        with_group_stats.withColumns(z_scores)
        .withColumns({"score": score, "cause": when(score > 0, top_aspect)})
        .withColumn(
            DRUG, when(col("cause.item.kind") == "drugs", col("cause.item.code"))
        )
    )
    enriched = records.with_name(
        scored, DIAGNOSIS_CATALOG, DIAGNOSIS, PRINCIPAL_DIAGNOSIS
    )
    return records.with_name(enriched, MEDICATION_CATALOG, DRUG, "flagged_drug").select(
        *visits.columns,
        PRINCIPAL_DIAGNOSIS,
        "total_cost",
        "usual_cost",
        *z_scores,
        "score",
        col("cause.aspect").alias("reason"),
        col("cause.item.code").alias("flagged_item"),
        "flagged_drug",
    )


def _aggregate_item_surprisal(
    records: Records, procedures: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return each visit's total surprisal in bits per item kind, costs and top item per aspect.

    An item's surprisal is the negative log of the share of other peer visits that received it.
    Its typical unit price is the geometric mean over all visits, which dampens billing outliers.
    """
    tables = (
        records.medications.withColumnRenamed(DRUG, "code"),
        procedures.withColumnRenamed(PROCEDURE, "code"),
        records.supplies.withColumnRenamed(SUPPLY, "code"),
    )
    items = materialize(
        union_all(
            df.withColumn("kind", lit(kind)) for kind, df in zip(ITEM_KINDS, tables)
        )
        .groupBy(VISIT_ID, "kind", "code")
        .agg(money_sum(COST).alias(COST), F.sum(QUANTITY).alias(QUANTITY))
        .join(visits.select(VISIT_ID, *PEER_GROUP_KEYS), VISIT_ID)
    )
    is_priced = (col(QUANTITY) > 0) & (col(COST) > 0)
    typical_price = exp(avg(when(is_priced, log(COST) - log(QUANTITY))))
    expected_cost = when(is_priced, col(QUANTITY) * col("usual_price")).otherwise(
        col(COST)
    )
    aggregates = [items.groupBy("kind", "code").agg(typical_price.alias("usual_price"))]
    leave_one_out_count = count("*") - 1
    for level, keys in GROUPING_LEVELS.items():
        aggregates.append(
            visits.groupBy(*keys).agg(leave_one_out_count.alias(f"{level}_visits"))
        )
        aggregates.append(
            items.groupBy(*keys, "kind", "code").agg(
                leave_one_out_count.alias(f"{level}_uses")
            )
        )
    with_group_stats = _join_group_aggregates(items, aggregates)

    service_share = (col("service_uses") + 0.5) / (col("service_visits") + 1)
    smoothed_share = (col("peers_uses") + SERVICE_PRIOR_WEIGHT * service_share) / (
        col("peers_visits") + SERVICE_PRIOR_WEIGHT
    )
    surprisal = when(col("code").isNotNull(), -log2(smoothed_share))
    weights = {kind: when(col("kind") == kind, col("surprise")) for kind in ITEM_KINDS}
    weights |= {"amounts": expected_cost, "prices": col(COST) - expected_cost}
    top_items = [
        F.max(struct(weight.alias("weight"), "kind", "code")).alias(f"{aspect}_item")
        for aspect, weight in weights.items()
    ]
    return (
        with_group_stats.withColumn("surprise", surprisal)
        .groupBy(VISIT_ID)
        .agg(
            *[F.sum(weights[kind]).alias(kind) for kind in ITEM_KINDS],
            money_sum(COST).alias("total_cost"),
            F.sum(expected_cost).alias("usual_cost"),
            *top_items,
        )
    )


def _join_group_aggregates(df: DataFrame, aggregates: Sequence[DataFrame]) -> DataFrame:
    """Join each aggregate to `df`, using all but its last column as the join key.

    A window would give the same result, but would process the largest group in one skewed task.
    """
    for materialized in run_concurrently(
        df.sparkSession, [partial(materialize, agg) for agg in aggregates]
    ):
        df = lookup_join(df, materialized, materialized.columns[:-1], "inner")
    return df


def _z_score(aspect: str) -> Column:
    peer_weight = col("peers.visits") / (col("peers.visits") + SERVICE_PRIOR_WEIGHT)

    def shrink(stat: str) -> Column:
        return peer_weight * col(f"peers.{stat}") + (1 - peer_weight) * col(
            f"service.{stat}"
        )

    variance = greatest(shrink(f"{aspect}_variance"), lit(MIN_VARIANCE))
    return (col(aspect) - shrink(aspect)) / sqrt(variance)
