"""SentencePiece encoding and decoding of documents with a finite-state transducer.

`model` is the path of a BPE or unigram model file with byte fallback; relative paths are resolved
against TOKENIZER_DIR. Rows are processed independently, without a shuffle, so document ids are
passed through and duplicate rows get identical results. Texts are never truncated.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from cuffline.llm import arrays
from cuffline.llm.batches import Columns, map_slices, broadcast_model
from cuffline.llm.corpus import select_texts
from cuffline.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, parse_model
from cuffline.llm.tokenizing import read_tokenizer_file
from cuffline.llm.transducer import Transducer

ENCODED_SCHEMA = "doc_id long, n_pieces long, ids array<int>, round_trip boolean"
# Neither byte occurs in valid UTF-8. Byte pieces for both map to 0xFE, which frees 0xFF as a
# sentinel for a control piece in the middle of a multi-byte character.
INVALID, INTERRUPTION = b"\xfe", b"\xff"
# Python escapes each byte of invalid UTF-8 as a surrogate; SentencePiece writes U+FFFD for each.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDCFF), "\N{REPLACEMENT CHARACTER}"
) | {0xDCFF: ""}


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode each text as SentencePiece `ids` and check the round trip, returning ENCODED_SCHEMA.

    An empty text has no ids. A null text has null ids, which decode to null. `round_trip` is false
    when the model's normalization is lossy, e.g. for a text containing a literal SPACE_MARK.
    """
    get_codec = _broadcast_codec(docs, model)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = get_codec().encode(batch["text"])
        is_lossless = pc.equal(get_codec().decode(ids), batch["text"])
        return {
            "n_pieces": ids.value_lengths().fill_null(0),
            "ids": ids,
            "round_trip": is_lossless.fill_null(True),
        }

    return map_slices(
        select_texts(docs).withColumn("text", make_valid_utf8("text")),
        encode_batch,
        ENCODED_SCHEMA,
    )


def decode_pieces(encoded_df: DataFrame, model: str) -> DataFrame:
    """Decode the `ids` column, returning `doc_id` and `text` for each row.

    Control pieces produce no text, and each invalid UTF-8 byte becomes U+FFFD. Null and
    out-of-vocabulary ids are treated as the unknown piece.
    """
    get_codec = _broadcast_codec(encoded_df, model)
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_slices(
        ids_df,
        lambda batch: {"text": get_codec().decode(batch["ids"])},
        "doc_id long, text string",
        "ids",
    )


class PieceCodec:
    """Normalizes, encodes and decodes text with a SentencePiece model."""

    def __init__(self, content: bytes):
        self._model = model = parse_model(content)
        self._transducer = Transducer(model)
        surfaces = [
            INTERRUPTION if kind == CONTROL else piece.encode()
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        for byte_value, piece_id in enumerate(model.byte_ids()):
            surfaces[piece_id] = min(bytes([byte_value]), INVALID)
        self._unknown = model.kinds.index(UNKNOWN)
        surfaces[self._unknown] = model.unknown_text.encode()
        self._is_control = np.array(model.kinds) == CONTROL
        self._continuing_ids = model.byte_ids()[0x80:0xC0]
        # A second copy of the surface forms, without the leading space, is used at the start of a text.
        strip_leading_space = model.adds_space or model.squeezes_spaces
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and kind == NORMAL
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._opens = np.array(
            [bool(surface) or not model.squeezes_spaces for surface in initial_surfaces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at the transducer's reset points and encode each distinct chunk only once."""
        offsets, data = arrays.from_binary(self._normalised(texts))
        if not len(data):
            return _propagate_nulls(
                texts, arrays.to_lists(offsets, np.zeros(0, np.int32))
            )
        is_boundary = self._transducer.rests(data)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary(chunk_offsets, data).dictionary_encode()
        encoded_chunks = self._transducer.transduce(
            *arrays.from_binary(chunks.dictionary)
        )
        ids = arrays.to_lists(*encoded_chunks).take(chunks.indices)
        text_starts = ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)]
        return _propagate_nulls(texts, arrays.to_lists(text_starts, ids.values))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_control)
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        control_indices = np.flatnonzero(self._is_control[ids])
        control_indices = control_indices[
            ~np.isin(ids.take(control_indices + 1, mode="clip"), self._continuing_ids)
        ]
        ids = np.delete(ids, control_indices)
        offsets = offsets - np.searchsorted(control_indices, offsets)

        positions, ends = offsets[:-1], offsets[1:]
        while (is_pending := positions < ends).any():
            positions = positions[is_pending]
            ends = ends[is_pending]
            starts_text = self._opens[ids[positions]]
            ids[positions] += vocab_size
            positions = np.where(starts_text, ends, positions + 1)
        starts, data = arrays.from_binary(self._surfaces.take(ids))
        return _propagate_nulls(
            id_lists, _decode_utf8(arrays.to_binary(starts[offsets], data))
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
        if self._model.adds_space:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.replace_substring(texts, SPACE_MARK, " ")


def _broadcast_codec(df: DataFrame, model: str) -> Callable[[], PieceCodec]:
    content = read_tokenizer_file(model)
    parse_model(content)
    return broadcast_model(df.sparkSession, PieceCodec, content)


def _propagate_nulls(source: pa.Array, values: pa.Array) -> pa.Array:
    """Return `values` with nulls wherever `source` is null."""
    return pc.if_else(source.is_valid(), values, None) if source.null_count else values


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array(
            [value.translate(INVALID_BYTE_REPLACEMENTS) for value in escaped],
            pa.string(),
        )
