"""Helpers for running NumPy code over size-bounded batches of text in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuffline.llm.arrays import lengths_to_offsets

SLICE_BYTES = 1024 * 1024
ROW_OVERHEAD_BYTES = 16
MAX_MODEL_BYTES = 64 * 1024 * 1024

Columns = Mapping[str, object]
Model = TypeVar("Model")


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch. Text `i` is `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace. Nulls count as empty."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = flat.dictionary_encode()
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries, roughly every `limit` bytes or list elements of `column`.

    Python workers are reused across tasks, so unused memory is released to the OS at the end.
    Arrow is configured to use the same allocator as NumPy so that this covers NumPy's memory too.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        _, slice_starts = np.unique(offsets[:-1] // limit, return_index=True)
        for start, end in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Map rows one to one. Columns in `schema` that `compute` omits pass through from the input."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by):
            columns = {**dict(zip(batch.schema.names, batch.columns)), **compute(batch)}
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(map_partition, schema)


def broadcast_model(
    spark: SparkSession, load: Callable[[bytes], Model], model_bytes: bytes
) -> Callable[[], Model]:
    """Broadcast a serialized model and return a getter that loads it once per Python worker."""
    if len(model_bytes) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(model_bytes)} bytes is too large to send to every executor"
        )
    broadcast_state = spark.sparkContext.broadcast({"content": model_bytes})

    def get_model() -> Model:
        state = broadcast_state.value
        if "model" not in state:
            state["model"] = load(state["content"])
        return state["model"]

    return get_model
