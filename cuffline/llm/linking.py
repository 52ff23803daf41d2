"""Similarity clustering from candidate buckets, without enumerating all pairs in a bucket.

Documents with identical sets are collapsed into one node. Nodes that share buckets are partitioned
into blocks of bounded size and compared in two passes:

1. Within each block, together with an anchor node shared by all blocks of the same group. This
   resolves small groups and connects a group of near-duplicates of any size in linear time.
2. Across pairs of blocks that share a bucket whose nodes still span multiple components. The
   bucket's largest component is not compared with itself.

Any two nodes that share a bucket are therefore either compared or already connected. Only sketches
are shuffled for screening; full texts are joined in for the nodes that pass it.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from cuffline.llm import tiles
from cuffline.llm.components import find_connected_components
from cuffline.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_sort_fields,
    join_on_doc_key,
    salted_join_groups,
    select_texts,
)
from cuffline.sources.scratch import materialize

BLOCK_NODES = 512
BLOCK_ELEMENTS = 400_000


class SimilarityStrategy(NamedTuple):
    """Strategy for finding and verifying texts whose sets meet a Jaccard similarity threshold.

    `buckets` maps nodes (node, size, sketch) to rows (node, bucket), `prune` filters candidates
    by their sketches, and `sets` returns the sorted, distinct elements of each text.
    """

    threshold: Fraction
    buckets: Callable[[DataFrame], DataFrame]
    prune: tiles.PruneFn
    sets: Callable[[pa.Array], Sequence[np.ndarray]]


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a decimal threshold to a fraction, so pairs exactly at the threshold are linked."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def cluster_by_similarity(
    docs: DataFrame, sketches: DataFrame, strategy: SimilarityStrategy
) -> DataFrame:
    """Cluster similar documents and return each row's key, `size`, `component_id` and `kept`.

    `component_id` is the smallest id in the cluster, and `kept` flags the cluster's representative.

    `sketches` has one row per row of `docs`: the document key, the `size` of its set, a `digest`
    shared by identical sets, and a `sketch`. A document with an empty set is a singleton cluster.
    """
    sketches = materialize(sketches)
    non_empty = sketches.filter(col("size") > 0)
    nodes = materialize(
        non_empty.groupBy("digest")
        .agg(
            F.min(struct(*doc_key_sort_fields())).alias("first"),
            count("*").alias("members"),
            first("size").alias("size"),
            first("sketch").alias("sketch"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    labelled = _with_component(
        nodes.drop("size", "sketch"), _cluster_nodes(docs, nodes, strategy)
    )
    representatives = labelled.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("members")
    )
    node_clusters = salted_join_groups(
        labelled.withColumnRenamed("members", "rows"),
        representatives,
        ["component"],
        "node",
    )
    digest_clusters = node_clusters.select(
        "digest", "leader", col("rows").alias("members")
    )
    members = non_empty.withColumn("partition", spark_partition_id())
    singletons = sketches.filter(col("size") == 0).withColumn(
        "leader", struct(*doc_key_sort_fields())
    )
    return (
        salted_join_groups(members, digest_clusters, ["digest"], "partition")
        .unionByName(singletons, allowMissingColumns=True)
        .select(
            *DOC_KEY_COLUMNS,
            "size",
            col("leader.doc_id").alias("component_id"),
            (struct(*doc_key_sort_fields()) == col("leader")).alias("kept"),
        )
    )


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, strategy: SimilarityStrategy
) -> DataFrame:
    """Return the `component` of every `node` that is connected to a node with a smaller id."""
    bucket_entries = strategy.buckets(nodes.select("node", "size", "sketch"))
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("members"), F.min("node").alias("least"))
        .filter(col("members") > 1)
    )
    candidates = materialize(
        salted_join_groups(bucket_entries, shared_buckets, ["bucket"], "node")
        .groupBy("node")
        .agg(F.min("least").alias("home"), collect_list("bucket").alias("buckets"))
        .join(
            nodes.select("node", "size", "sketch", "first.doc_id", "first.text_hash"),
            "node",
        )
    )
    candidate_docs = join_on_doc_key(
        select_texts(docs), candidates.select("node", *DOC_KEY_COLUMNS), "inner"
    )
    node_texts = materialize(
        candidate_docs.select("node", "text").dropDuplicates(["node"])
    )

    node_blocks = _assign_blocks(
        candidates.select("node", "home", "size", "buckets"), col("home")
    )
    tile_nodes = (
        node_blocks.select("block", explode(array("node", "home")).alias("node"))
        .distinct()
        .withColumns({"tile": col("block"), "component": col("node")})
    )
    labels = find_connected_components(
        materialize(_compare_within_tiles(tile_nodes, candidates, node_texts, strategy))
    )

    tile_nodes = _build_cross_block_tiles(_with_component(node_blocks, labels))
    edges = materialize(
        _compare_within_tiles(tile_nodes, candidates, node_texts, strategy)
    )
    return labels if edges.isEmpty() else find_connected_components(edges.union(labels))


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _assign_blocks(nodes: DataFrame, group_key: Column) -> DataFrame:
    """Materialize the nodes with a `block`, hashing each group into as few blocks as it needs."""
    nodes = nodes.withColumn("family", group_key)
    block_fraction = greatest(lit(1 / BLOCK_NODES), col("size") / BLOCK_ELEMENTS)
    group_sizes = nodes.groupBy("family").agg(
        count("*").alias("members"), ceil(F.sum(block_fraction)).alias("parts")
    )
    block_id = xxhash64("family", pmod(xxhash64("family", "node"), "parts"))
    node_blocks = salted_join_groups(nodes, group_sizes, ["family"], "node").withColumn(
        "block", block_id
    )
    return materialize(node_blocks.drop("family", "members", "parts"))


def _build_cross_block_tiles(node_blocks: DataFrame) -> DataFrame:
    """Build tiles covering all node pairs that share a bucket but not yet a block or component."""
    bucket_entries = node_blocks.withColumn("bucket", explode("buckets")).drop(
        "buckets"
    )
    unresolved_buckets = (
        bucket_entries.groupBy("bucket", "component")
        .agg(
            count("*").alias("nodes"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("nodes").alias("members"),
            F.max(struct("nodes", "component")).alias("largest"),
            ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        )
        .filter("is_open")
    )
    largest_component = col("largest.component")
    outside_largest = col("component") != largest_component
    # Group nodes by the largest component of their largest bucket and by whether they belong to
    # that component, so that large buckets fill whole blocks.
    nodes = materialize(
        salted_join_groups(bucket_entries, unresolved_buckets, ["bucket"], "node")
        .groupBy("node", "size", "component")
        .agg(
            collect_list(struct("bucket", outside_largest.alias("outside"))).alias(
                "entries"
            ),
            max_by(
                xxhash64(largest_component, outside_largest),
                struct("members", "bucket"),
            ).alias("side"),
        )
    )
    nodes = _assign_blocks(nodes, col("side"))

    bucket_blocks = (
        nodes.select("block", inline("entries"))
        .groupBy("bucket", "block")
        .agg(bool_or("outside").alias("outside"))
    )
    blocks_outside_largest = bucket_blocks.filter("outside").select(
        "bucket", col("block").alias("other")
    )
    tile_blocks = (
        bucket_blocks.join(blocks_outside_largest, "bucket")
        .groupBy(sort_array(array_distinct(array("block", "other"))).alias("blocks"))
        .agg(collect_set("bucket").alias("met_in"))
        .select(
            xxhash64("blocks").alias("tile"), "met_in", explode("blocks").alias("block")
        )
    )
    return (
        nodes.join(tile_blocks, "block")
        .filter(arrays_overlap("entries.bucket", "met_in"))
        .select("tile", "block", "node", "component")
    )


def _compare_within_tiles(
    tile_nodes: DataFrame,
    candidates: DataFrame,
    node_texts: DataFrame,
    strategy: SimilarityStrategy,
) -> DataFrame:
    """Return the similarity edges within each tile, given rows (tile, block, node, component)."""
    threshold, _, prune, build_sets = strategy

    def screen_tile(tile: pa.Table) -> pa.Table:
        return tiles.screen_candidates(tile, threshold, prune)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return tiles.verify_candidates(
            tile, build_sets(tile["text"].combine_chunks()), threshold
        )

    return (
        tile_nodes.join(candidates.select("node", "size", "sketch", "buckets"), "node")
        .groupBy("tile")
        .applyInArrow(screen_tile, tiles.CANDIDATE_SCHEMA)
        .join(node_texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, tiles.EDGE_SCHEMA)
    )
