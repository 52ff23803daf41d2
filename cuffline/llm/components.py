"""Connected components by per-partition star contraction, with one shuffle per iteration.

Each edge points from a larger node to a smaller one and is partitioned by the larger. Each star
sends one delegate edge to its root's partition to check whether that root has a parent.
A root therefore receives one edge per partition, regardless of the size of its component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, greatest, least, when

from cuffline.sources.scratch import IterationCheckpointer

STAR_EDGE_SCHEMA = "node long, parent long, is_delegate boolean, moved boolean"


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges (a, b) to its smallest reachable node, `component`."""
    larger = greatest("a", "b")
    smaller = least("a", "b")
    edges = pairs.select(
        larger.alias("at"), larger.alias("node"), smaller.alias("parent")
    )
    stars = edges.mapInArrow(_contract_edges, STAR_EDGE_SCHEMA)
    partition_keys = when(col("is_delegate"), array("node", "parent")).otherwise(
        array("node")
    )
    checkpointer = IterationCheckpointer(pairs.sparkSession)
    while True:
        shuffled = stars.select(
            explode(partition_keys).alias("at"), "node", "parent"
        ).repartition("at")
        stars = checkpointer.advance(
            shuffled.mapInArrow(_contract_edges, STAR_EDGE_SCHEMA)
        )
        if not stars.agg(bool_or("moved")).first()[0]:
            return stars.select("node", col("parent").alias("component"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    partition_key, node, parent = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    node_ids, endpoints = np.unique(np.concatenate([node, parent]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = _find_roots(len(node_ids), src, dst)

    is_local, moved = np.zeros((2, len(node_ids)), bool)
    is_local[src[partition_key == node]] = True
    redirected = roots[dst] != dst
    moved[src[redirected]] = moved[dst[redirected]] = True
    # Put local nodes first so that a star's delegate brings its new parent back to this partition.
    leaves = np.concatenate(
        [np.flatnonzero(is_local), np.flatnonzero(moved & ~is_local)]
    )
    leaves = leaves[roots[leaves] != leaves]
    is_delegate = np.zeros(len(leaves), bool)
    is_delegate[np.unique(roots[leaves], return_index=True)[1]] = True
    yield pa.record_batch(
        [node_ids[leaves], node_ids[roots[leaves]], is_delegate, moved[leaves]],
        ["node", "parent", "is_delegate", "moved"],
    )


def _find_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
