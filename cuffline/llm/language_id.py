"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of sampled passages. A text is assigned the
language whose dictionary compresses it best, and is rejected if the runner-up is nearly as good.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, min_by

from cuffline.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from cuffline.llm.batches import (
    Columns,
    arrow_schema,
    map_slices,
    broadcast_model,
    slice_batches,
)
from cuffline.llm.corpus import select_texts

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"
PASSAGE_SCHEMA = "lang string, slot long, hash long, passage binary"

PASSAGE_BYTES = 256
PASSAGE_SEED = 42
MAX_LANGUAGES = 400
# Compress texts in windows; otherwise a long text's own history would outweigh the dictionary.
WINDOW_BYTES = 1024
# Without this compressible padding, a short window would be stored raw under every dictionary.
PADDING = bytes(48)
COMPRESSION_LEVEL = 5
MIN_MARGIN = 0.005

Dictionaries = Mapping[str, bytes]
Compressors = Mapping[str, zstandard.ZstdCompressor]


def fit_dictionaries(
    labelled_docs: DataFrame, passages_per_language: int = 512
) -> dict[str, bytes]:
    """Build a dictionary for each non-null `lang` from a bounded sample of its `text`.

    Texts are split into passages of PASSAGE_BYTES, which are hashed into `passages_per_language`
    slots. Each slot keeps its minimum-hash passage, so the sample is independent of row order and
    duplicates count once. Null and empty texts are ignored.
    """
    sample_passages = partial(
        _select_min_hash_passages,
        slots=passages_per_language,
        fields=arrow_schema(PASSAGE_SCHEMA),
    )
    max_passages = MAX_LANGUAGES * passages_per_language
    sample = (
        labelled_docs.selectExpr(
            "string(lang) AS lang", "binary(string(text)) AS content"
        )
        .dropna()
        .mapInArrow(sample_passages, PASSAGE_SCHEMA)
        .groupBy("lang", "slot")
        .agg(min_by("passage", "hash").alias("passage"))
        .limit(max_passages + 1)
        .toArrow()
    )
    if sample.num_rows > max_passages:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    passages_by_lang: dict[str, list[str]] = {}
    for row in sample.sort_by(
        [("lang", "ascending"), ("slot", "ascending")]
    ).to_pylist():
        passages_by_lang.setdefault(row["lang"], []).append(
            row["passage"].decode(errors="ignore")
        )
    return {
        lang: " ".join(passages).lower().encode()
        for lang, passages in passages_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Classify each row's text, returning `doc_id`, `lang_pred`, `score`, `margin` and `rejected`.

    `score` is the best language's normalized likelihood, derived from the compressed sizes.
    `margin` is its relative size reduction over the runner-up, or 1 if there is no runner-up. Below
    `min_margin` the row is `rejected`, though `lang_pred` still holds the best guess. Ties go to
    the language that sorts first.

    If the text is null or has no letters, or there are no dictionaries, the row is `und`, scores 0
    and is rejected. Texts are never truncated. Each row is classified independently.
    """
    classifier = _build_classifier(docs, dictionaries, min_margin)
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return map_slices(texts, classifier, f"doc_id long, {PREDICTION_SCHEMA}")


def drop_rejected(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that `identify_language` rejects, preserving all columns."""
    classifier = _build_classifier(docs, dictionaries, min_margin)

    @arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch([texts], ["text"])])
        return pa.array(
            np.concatenate([classifier(chunk)["rejected"] for chunk in chunks])
        )

    return docs.filter(~is_rejected(make_valid_utf8(col("text").cast("string"))))


def _select_min_hash_passages(
    batches: Iterator[pa.RecordBatch], slots: int, fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Select a partition's minimum-hash passage per slot. Spark's `min_by` would sort all text."""
    min_by_slot: dict[tuple[str, int], tuple[int, bytes]] = {}
    for batch in slice_batches(batches, "content"):
        for lang, content in zip(
            batch["lang"].to_pylist(), batch["content"].to_pylist()
        ):
            for start in range(0, len(content), PASSAGE_BYTES):
                passage = content[start : start + PASSAGE_BYTES]
                digest = xxhash.xxh64_digest(passage, PASSAGE_SEED)
                hash_value = int.from_bytes(digest, "big", signed=True)
                slot = lang, hash_value % slots
                if slot not in min_by_slot or hash_value < min_by_slot[slot][0]:
                    min_by_slot[slot] = hash_value, passage
        # Stop early: the caller raises an error once the slot count exceeds this limit.
        if len(min_by_slot) > MAX_LANGUAGES * slots:
            break
    records = [
        dict(zip(fields.names, slot + entry)) for slot, entry in min_by_slot.items()
    ]
    yield pa.RecordBatch.from_pylist(records, fields)


def _build_classifier(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float
) -> Callable[[pa.RecordBatch], Columns]:
    content = pickle.dumps(sorted(dictionaries.items()))
    compressors = broadcast_model(docs.sparkSession, _load_compressors, content)
    return partial(_classify, compressors=compressors, min_margin=min_margin)


def _load_compressors(content: bytes) -> Compressors:
    compressors = {}
    for lang, sample in pickle.loads(content):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            source_size=WINDOW_BYTES,
            dict_size=len(sample),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            sample, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors[lang] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
    return compressors


def _classify(
    batch: pa.RecordBatch, compressors: Callable[[], Compressors], min_margin: float
) -> Columns:
    compressors_by_lang = compressors() or {UNDETERMINED: zstandard.ZstdCompressor()}
    lowercased = pc.utf8_lower(batch["text"].fill_null(""))
    has_letter = pc.match_substring_regex(lowercased, r"\pL").to_numpy(
        zero_copy_only=False
    )
    is_classifiable = has_letter & bool(compressors())

    sizes = _compressed_sizes(lowercased, compressors_by_lang)
    sorted_sizes = np.sort(sizes, axis=0)
    runner_up = np.maximum(sorted_sizes[1], 1) if len(sorted_sizes) > 1 else np.inf
    margin = is_classifiable * (1 - sorted_sizes[0] / runner_up)
    best_lang = np.array(list(compressors_by_lang), object)[sizes.argmin(axis=0)]
    return {
        "lang_pred": np.where(is_classifiable, best_lang, UNDETERMINED),
        # A compressor is a crude model, so a byte saved counts as one bit of evidence, not eight.
        "score": is_classifiable / np.exp2(sorted_sizes[0] - sorted_sizes).sum(axis=0),
        "margin": margin,
        "rejected": ~is_classifiable | (margin < min_margin),
    }


def _compressed_sizes(texts: pa.Array, compressors: Compressors) -> np.ndarray:
    """Return each text's compressed size in bytes, with one row per language."""
    offsets, data = from_binary(texts)
    n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
    row_indices = offsets_to_row_indices(lengths_to_offsets(n_windows))
    starts = offsets[row_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    boundaries = [*starts.tolist(), len(data)]
    content = data.tobytes()
    windows = [
        content[start:end] + PADDING for start, end in zip(boundaries, boundaries[1:])
    ]
    return np.stack(
        [
            np.bincount(
                row_indices, [len(compressor.compress(w)) for w in windows], len(texts)
            )
            for compressor in compressors.values()
        ]
    )
