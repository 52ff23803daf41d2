"""Block storage for a corpus, with exact corpus-wide counts of the keys in its blocks.

Counting n-grams with one Spark row each would shuffle many times the corpus size. Instead, each
block pre-aggregates its keys, sends one packed request per key range, and receives the totals in
the same order. A frequent key costs one entry per block; no count table is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cuffline.llm.arrays import (
    lengths_to_offsets,
    compress_uints,
    run_start_mask,
    decompress_uints,
)
from cuffline.llm.batches import Columns, arrow_schema, slice_batches
from cuffline.operators.joins import broadcast_if_small
from cuffline.session import get_shuffle_partitions
from cuffline.sources.scratch import materialize

BLOCK_BYTES = 4 * 1024 * 1024
BLOCKS_PER_TASK = 3
KEYS_PER_SHARD = 1_000_000
BYTES_PER_WORD = 6

COUNT_REQUEST_SCHEMA = "block long, shard long, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "block long, shard long, totals binary, frequent_keys long"


class Blocks(NamedTuple):
    """Materialized (block, content) rows. Row order within a block is stable, regardless of ids."""

    rows: DataFrame
    n_blocks: int
    text_bytes: int

    @classmethod
    def store(cls, df: DataFrame) -> "Blocks":
        """Split rows with a `text` column into compressed blocks in the shared scratch folder."""
        limit = BLOCK_BYTES

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for position, chunk in enumerate(slice_batches(batches, limit=limit)):
                block = {
                    "place": [position],
                    "content": [_serialize(chunk)],
                    "bytes": [chunk.nbytes],
                }
                yield pa.record_batch(block)

        blocks = df.mapInArrow(compress, "place long, content binary, bytes long")
        stored = materialize(blocks.withColumn("task", spark_partition_id()))
        # Assign contiguous block ids so that blocks can be distributed evenly across partitions.
        task_stats = stored.groupBy("task").agg(count("*"), F.sum("bytes")).toArrow()
        task_ids, counts, sizes = (column.to_numpy() for column in task_stats.columns)
        task_offsets = pa.table(
            {"task": task_ids, "first": lengths_to_offsets(counts)[:-1]}
        )
        numbered = stored.join(
            broadcast_if_small(df.sparkSession.createDataFrame(task_offsets)), "task"
        ).select((col("first") + col("place")).alias("block"), "content")
        return cls(numbered, int(counts.sum()), int(sizes.sum()))

    def shards(self, keys_per_word: float) -> int:
        """Return the number of key ranges needed for each range to fit in a task's memory."""
        estimated_keys = keys_per_word * self.text_bytes / BYTES_PER_WORD
        return max(
            get_shuffle_partitions(self.rows.sparkSession),
            math.ceil(estimated_keys / KEYS_PER_SHARD),
        )

    def map(self, func: Callable[[pa.RecordBatch], Columns], schema: str) -> DataFrame:
        """Apply `func` to each block. A `block` column in `schema` is populated automatically."""
        fields = arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, content in zip(batch["block"], batch["content"]):
                    yield from _table(
                        func(_deserialize(content)), block, fields
                    ).to_batches()

        return self.rows.mapInArrow(process_partition, schema)

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but `func` also receives the `side_input` rows, cogrouped by `block`."""
        fields = arrow_schema(schema)

        def process_cogroup(block_rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            columns = func(_deserialize(block_rows["content"][0]), side_rows)
            return _table(columns, block_rows["block"][0], fields)

        return (
            self._by_block(self.rows)
            .cogroup(self._by_block(side_input))
            .applyInArrow(process_cogroup, schema)
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            math.ceil(self.n_blocks / BLOCKS_PER_TASK), min(self.n_blocks, cores), 1
        )
        assigned = df.withColumn("task", (col("block") % n_tasks).cast("int"))
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "block")


def build_count_requests(keys: np.ndarray, counts: np.ndarray, shards: int) -> Columns:
    """Pack a block's sorted, distinct hashes and `counts` (one row per counter) into requests."""
    shard_ids = ((keys >> 32) * shards >> 32).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    parts = [slice(start, end) for start, end in zip(starts, [*starts[1:], len(keys)])]
    return {
        "shard": shard_ids[starts],
        "keys": [_pack_sorted(keys[part]) for part in parts],
        "counts": [compress_uints(counts[:, part]) for part in parts],
    }


def aggregate_count_requests(requests: DataFrame, min_frequency: int = 1) -> DataFrame:
    """Sum the counts across all blocks and return one response per request.

    `frequent_keys` sums to the number of keys whose first counter totals at least `min_frequency`.
    """

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        keys = [_unpack_sorted(packed) for packed in shard_requests["keys"].to_pylist()]
        packed_counts = zip(shard_requests["counts"].to_pylist(), keys)
        counts = np.hstack(
            [
                decompress_uints(packed).reshape(-1, len(block_keys))
                for packed, block_keys in packed_counts
            ]
        )
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.stack([np.bincount(inverse, counter) for counter in counts]).astype(
            np.uint64
        )
        boundaries = lengths_to_offsets([len(block_keys) for block_keys in keys])[1:-1]
        n_frequent = np.zeros(len(keys), np.int64)
        n_frequent[0] = np.count_nonzero(totals[0] >= min_frequency)
        return (
            shard_requests.select(["block", "shard"])
            .append_column(
                "totals",
                [
                    [
                        compress_uints(totals[:, indices])
                        for indices in np.split(inverse, boundaries)
                    ]
                ],
            )
            .append_column("frequent_keys", [n_frequent])
        )

    return requests.groupBy("shard").applyInArrow(
        aggregate_shard, COUNT_RESPONSE_SCHEMA
    )


def read_totals(responses: pa.Table, n_counters: int) -> np.ndarray:
    """Unpack the corpus-wide totals for one block's keys, in the same shape as its sent counts."""
    packed = responses.sort_by("shard")["totals"].to_pylist()
    parts = [decompress_uints(totals).reshape(n_counters, -1) for totals in packed]
    return np.hstack([np.zeros((n_counters, 0), np.uint64), *parts]).astype(np.int64)


def _pack_sorted(keys: np.ndarray) -> bytes:
    return keys[:1].astype("<u8").tobytes() + compress_uints(
        np.diff(keys, prepend=keys[0])
    )


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u8", 1) + np.cumsum(decompress_uints(packed[8:]))


def _table(columns: Columns, block: pa.Scalar, fields: pa.Schema) -> pa.Table:
    n_rows = len(next(iter(columns.values())))
    return pa.Table.from_pydict({"block": pa.repeat(block, n_rows), **columns}, fields)


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize(content: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()
