"""Parser for the vocabulary and normalizer settings of a SentencePiece model file."""

import struct
from collections import defaultdict
from typing import NamedTuple

# Field numbers and enum values from SentencePiece's public model format.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_TYPE = 3
TRAINER_SPACE_AS_SUFFIX = 24
TRAINER_BYTE_FALLBACK = 35
TRAINER_UNKNOWN_TEXT = 44
NORMALIZER_CHARACTER_MAP = 2
NORMALIZER_ADD_SPACE = 3
NORMALIZER_SQUEEZE = 4
NORMALIZER_ESCAPE = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# Protobuf wire types: varint, length-delimited, and the byte size of each fixed-width type.
VARINT, DELIMITED = 0, 2
FIXED_BYTES = {1: 8, 5: 4}

SPACE_MARK = "▁"


class PieceModel(NamedTuple):
    """Pieces indexed by id, with SPACE_MARK replaced by a space, and normalization settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges_pairs: bool
    adds_space: bool
    squeezes_spaces: bool
    unknown_text: str

    def ids(self, kind: int) -> dict[str, int]:
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == kind
        }

    def byte_ids(self) -> list[int]:
        """Return the id of the fallback piece for each byte value."""
        ids = self.ids(BYTE)
        return [ids[f"<0x{value:02X}>"] for value in range(256)]


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a BPE or unigram model with byte fallback. Raises ValueError for unsupported models."""
    model = _parse_fields(model_bytes)
    pieces = [_parse_message([piece]) for piece in model[MODEL_PIECES]]
    trainer = _parse_message(model[MODEL_TRAINER])
    normalizer = _parse_message(model[MODEL_NORMALIZER])
    kinds = [piece.get(PIECE_KIND, NORMAL) for piece in pieces]
    feature_checks = {
        "word or character pieces": trainer.get(TRAINER_TYPE, UNIGRAM)
        not in (UNIGRAM, BPE),
        "no byte fallback": not trainer.get(TRAINER_BYTE_FALLBACK),
        "spaces as suffixes": trainer.get(TRAINER_SPACE_AS_SUFFIX),
        "unescaped spaces": not normalizer.get(NORMALIZER_ESCAPE, True),
        "a character map": normalizer.get(NORMALIZER_CHARACTER_MAP),
        "user-defined or unused pieces": set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if unsupported := [
        feature for feature, present in feature_checks.items() if present
    ]:
        raise ValueError(f"models with {' and '.join(unsupported)} are not supported")
    return PieceModel(
        pieces=[
            piece[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ],
        scores=[
            struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0] for piece in pieces
        ],
        kinds=kinds,
        merges_pairs=trainer.get(TRAINER_TYPE) == BPE,
        adds_space=bool(normalizer.get(NORMALIZER_ADD_SPACE, True)),
        squeezes_spaces=bool(normalizer.get(NORMALIZER_SQUEEZE, True)),
        unknown_text=trainer.get(TRAINER_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
    )


def _parse_message(chunks: list[bytes]) -> dict:
    """Parse a message of singular fields into a dict of the last value for each field number."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(chunks)).items()
    }


def _parse_fields(message: bytes) -> defaultdict[int, list]:
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = tag >> 3, tag & 7
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == DELIMITED
                else (FIXED_BYTES[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
