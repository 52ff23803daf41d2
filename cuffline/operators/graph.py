"""Connected components and PageRank for undirected graphs, implemented as iterative joins.

A graph is an edge list (a, b, weight) with each edge listed once. Iterations are checkpointed to
shared storage, so losing an executor only recomputes the steps since the last checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from cuffline.operators.joins import union_all
from cuffline.sources.scratch import IterationCheckpointer, materialize

CHECKPOINT_INTERVAL = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges (node, neighbour, weight)."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directions)), "weight")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `degree` and `component` (smallest reachable node).

    Every node keeps a parent pointer to the smallest node found so far in its component. Each
    iteration propagates the grandparent label to the node's neighbours and their parents, which
    shortens paths geometrically (Zhang, Azad and Hu, "FastSV", 2020).
    """
    directed_edges = materialize(symmetrize_edges(edges).drop("weight"))
    initial_labels = directed_edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("component"), count("*").alias("degree")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    labels = checkpointer.advance(initial_labels)
    while True:
        parents = labels.select("node", "component")
        parent_labels = parents.toDF("component", "offer")
        grandparents = parents.join(parent_labels, "component").select("node", "offer")
        propagated_labels = (
            directed_edges.join(
                grandparents.withColumnRenamed("node", "neighbour"), "neighbour"
            )
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
            .join(parents, "node")
            .select(explode(array("node", "component")).alias("node"), "offer")
        )
        labels = checkpointer.advance(
            union_all([labels, grandparents, propagated_labels])
            .groupBy("node")
            .agg(
                F.min("offer").alias("component"),
                F.max("degree").alias("degree"),
                (F.min("offer") < F.min("component")).alias("changed"),
            )
        )
        if labels.filter("changed").isEmpty():
            return labels.drop("changed")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` in `edges` with its weighted degree (`strength`) and PageRank `score`.

    Iterates until no score's relative change exceeds `tolerance`. The transition matrix of an
    undirected graph has real eigenvalues, so Chebyshev acceleration applies: it converges in about
    40 iterations where plain power iteration may need 130.
    """
    directed_edges = materialize(symmetrize_edges(edges))
    strengths = directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    uniform_score = 1 / max(strengths.count(), 1)
    edge_transitions = directed_edges.join(strengths, "node").select(
        "node", "neighbour", (col("weight") / col("strength")).alias("chance")
    )
    # Self-loops with a null transition probability carry each node's state to the next iteration.
    self_loops = strengths.select("node", col("node").alias("neighbour"))
    transitions = materialize(union_all([edge_transitions, self_loops]))

    score, prev_score, relaxation = (
        F.max(when(col("chance").isNull(), col(name)))
        for name in ("score", "older", "stretch")
    )
    power_step = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("chance")
    )
    update_exprs = [
        coalesce(prev_score + relaxation * (power_step - prev_score), power_step).alias(
            "score"
        ),
        score.alias("older"),
        (1 / (1 - relaxation * damping**2 / 4)).alias("stretch"),
    ]
    not_converged = F.abs(col("score") - col("older")) > tolerance * col("score")

    states = strengths.withColumns(
        {
            "score": lit(uniform_score),
            "older": lit(None).cast("double"),
            "stretch": lit(2.0),
        }
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            # The aggregation partitions states by node, so the next join need not reshuffle them.
            messages = transitions.join(states.hint("shuffle_hash"), "node")
            states = messages.groupBy(col("neighbour").alias("node")).agg(*update_exprs)
        states = checkpointer.advance(states)
        if states.filter(not_converged).isEmpty():
            return strengths.join(states.select("node", "score"), "node")
