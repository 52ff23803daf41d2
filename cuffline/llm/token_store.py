"""Storage for a corpus as Huffman-coded token ids, sorted by ascending `doc_id`.

A store is a folder containing two Parquet datasets:

- `code` holds the code length (`bits`) of every `token` in the corpus. Together these define one
  canonical Huffman code.
- `segments/part=N` holds SEGMENT_SCHEMA rows, ordered across and within partitions. A segment
  contains whole documents: their `doc_ids` and token counts (`lengths`), its global token offset
  (`start`), and the concatenated codewords (`payload`). `checkpoints` are the bit offsets of its
  blocks of `block_tokens` tokens, each of which can be decoded independently.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
    substring,
)

from cuffline.llm.arrays import (
    lengths_to_offsets,
    compress_uints,
    to_lists,
    decompress_uints,
)
from cuffline.llm.batches import (
    Columns,
    arrow_schema,
    map_slices,
    broadcast_model,
    slice_batches,
)
from cuffline.llm.corpus import select_texts
from cuffline.llm.huffman import CanonicalCode, compute_code_lengths
from cuffline.llm.tokenizing import TextEncoder, read_tokenizer_file
from cuffline.sources.filesystem import FileSystem
from cuffline.sources.scratch import materialize, get_shared_root

CODE = "token long, bits int"
COMMON_FIELDS = "part int, n_tokens long, doc_ids array<long>, lengths array<long>"
SEGMENT_SCHEMA = f"{COMMON_FIELDS}, start long, block_tokens int, checkpoints array<long>, payload binary"
TOKENIZED_SCHEMA = f"{COMMON_FIELDS}, offset long, ids binary, counts binary"
DOCUMENT_SCHEMA = "doc_id long, start long, ids array<int>"
NUM_SUBTOTALS = 32
SEGMENT_TEXT_BYTES = 2 * 1024 * 1024


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    eos_id: int,
    max_code_bits: int = 20,
    block_tokens: int = 512,
) -> None:
    """Tokenize every text with a `tokenizers` file, append `eos_id`, and write a new store.

    A null or empty text is stored as just the EOS token. Texts are never truncated. Null document
    ids sort last, rows with the same id are ordered by text, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_model(spark, TextEncoder, read_tokenizer_file(tokenizer))
    root = get_shared_root(spark)
    with FileSystem(spark, root).temporary_folder(
        root, "cuffline-tokens"
    ) as staging_dir:
        tokenized_df = materialize(_tokenize(docs, get_encoder, eos_id), staging_dir)
        code_lengths = compute_code_lengths(_count_tokens(tokenized_df), max_code_bits)
        segments_df = _encode_segments(tokenized_df, code_lengths, block_tokens)
        sorted_df = segments_df.sortWithinPartitions("part", "start")
        sorted_df.write.partitionBy("part").parquet(
            f"{folder}/segments", compression="none"
        )
    used_ids = np.flatnonzero(code_lengths)
    code_table = pa.Table.from_pydict(
        {"token": used_ids, "bits": code_lengths[used_ids]}, arrow_schema(CODE)
    )
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{folder}/code")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as DOCUMENT_SCHEMA rows: `doc_id`, global token offset (`start`) and `ids`."""
    get_code = _read_code(spark, folder)
    schema = arrow_schema(DOCUMENT_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            offsets = lengths_to_offsets(segment["lengths"])
            documents = {
                "doc_id": segment["doc_ids"],
                "start": segment["start"] + offsets[:-1],
                "ids": to_lists(
                    offsets,
                    _decode_segment(get_code(), segment, 0, segment["n_tokens"]),
                ),
            }
            yield pa.RecordBatch.from_pydict(documents, schema)

    return _read_segments(spark, folder).mapInArrow(decode_partition, DOCUMENT_SCHEMA)


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read token positions [start, end) as (start, ids) rows, decoding only the blocks needed."""
    get_code = _read_code(spark, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            segment_start = segment["start"]
            local_start = max(start - segment_start, 0)
            local_end = min(end - segment_start, segment["n_tokens"])
            ids = _decode_segment(get_code(), segment, local_start, local_end)
            yield pa.record_batch(
                {"start": [segment_start + local_start], "ids": [ids]}
            )

    overlaps = greatest("start", lit(start)) < least(expr("start + n_tokens"), lit(end))
    segments_df = _read_segments(spark, folder).filter((col("start") < end) & overlaps)
    return segments_df.mapInArrow(decode_partition, "start long, ids array<int>")


def _tokenize(
    docs: DataFrame, get_encoder: Callable[[], TextEncoder], eos_id: int
) -> DataFrame:
    """Tokenize documents into TOKENIZED_SCHEMA segments, each with its `offset` in its partition.

    The last segment of each partition also holds that partition's token `counts`.
    """
    schema = arrow_schema(TOKENIZED_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment = None
        offset = 0
        counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches, limit=SEGMENT_TEXT_BYTES):
            if segment:
                yield pa.RecordBatch.from_pylist([segment], schema)
            offsets, ids = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            segment = {
                "part": batch["part"][0].as_py(),
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": np.diff(offsets) + 1,
                "offset": offset,
                "ids": compress_uints(ids),
            }
            offset += len(ids)
            counts = _sum_vectors([counts, np.bincount(ids)])
        if segment:
            yield pa.RecordBatch.from_pylist(
                [segment | {"counts": compress_uints(counts)}], schema
            )

    doc_id_order = col("doc_id").asc_nulls_last()
    return (
        select_texts(docs)
        .repartitionByRange(doc_id_order, substring("text", 1, 64))
        .sortWithinPartitions(doc_id_order, "text")
        .withColumns({"text": make_valid_utf8("text"), "part": spark_partition_id()})
        .mapInArrow(tokenize_partition, TOKENIZED_SCHEMA)
    )


def _count_tokens(tokenized_df: DataFrame) -> np.ndarray:
    """Count each token id. Executors pre-aggregate partition counts into NUM_SUBTOTALS partial sums."""

    def sum_counts(table: pa.Table) -> np.ndarray:
        return _sum_vectors(
            decompress_uints(counts.as_py()) for counts in table["counts"]
        )

    def compute_subtotal(table: pa.Table) -> pa.Table:
        return pa.table({"counts": [compress_uints(sum_counts(table))]})

    return sum_counts(
        tokenized_df.select((col("part") % NUM_SUBTOTALS).alias("branch"), "counts")
        .filter(col("counts").isNotNull())
        .groupBy("branch")
        .applyInArrow(compute_subtotal, "counts binary")
        .toArrow()
    )


def _sum_vectors(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """Sum vectors element-wise, zero-padding the shorter ones."""
    total = np.zeros(0, np.int64)
    for vector in vectors:
        total = np.pad(total, (0, max(len(vector) - len(total), 0)))
        total[: len(vector)] += vector.astype(np.int64)
    return total


def _encode_segments(
    tokenized_df: DataFrame, code_lengths: np.ndarray, block_tokens: int
) -> DataFrame:
    get_code = broadcast_model(
        tokenized_df.sparkSession, CanonicalCode, code_lengths.tobytes()
    )
    # Safe to collect: there is only one row per shuffle partition.
    partition_sizes = dict(
        sorted(tokenized_df.groupBy("part").sum("n_tokens").collect())
    )
    partition_starts = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )

    def encode_batch(segments: pa.RecordBatch) -> Columns:
        encoded = [
            get_code().encode(decompress_uints(ids), block_tokens)
            for ids in segments["ids"].to_pylist()
        ]
        base_offsets = [
            partition_starts[partition_id]
            for partition_id in segments["part"].to_pylist()
        ]
        return {
            "start": base_offsets + segments["offset"].to_numpy(),
            "block_tokens": [block_tokens] * len(encoded),
            "checkpoints": [checkpoints for _, checkpoints in encoded],
            "payload": [payload for payload, _ in encoded],
        }

    return map_slices(
        tokenized_df.drop("counts"), encode_batch, SEGMENT_SCHEMA, sized_by="ids"
    )


def _read_code(spark: SparkSession, folder: str) -> Callable[[], CanonicalCode]:
    code_table = spark.read.schema(CODE).parquet(f"{folder}/code").toArrow()
    tokens, bits = (column.to_numpy() for column in code_table.columns)
    return broadcast_model(
        spark, CanonicalCode, np.bincount(tokens, bits).astype(np.uint8).tobytes()
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield from batch.slice(row, 1).to_pylist()


def _decode_segment(
    code: CanonicalCode, segment: dict, start: int, end: int
) -> np.ndarray:
    """Decode the tokens at positions [start, end) within a segment."""
    block_size = segment["block_tokens"]
    checkpoints = np.array(
        segment["checkpoints"][start // block_size : -(-end // block_size)]
    )
    block_start = start // block_size * block_size
    return code.decode(segment["payload"], checkpoints, block_size, end - block_start)[
        start - block_start :
    ]
