import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cuffline.llm import jobs
from cuffline.llm.piece_model import parse_model
from cuffline.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from cuffline.llm.tokenizing import read_tokenizer_file
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm.corpora import documents, make_edge_case_rows, read_documents


@pytest.fixture(scope="module")
def content() -> bytes:
    return read_tokenizer_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(content) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


def make_synthetic_model(
    model_type: int, remove_extra_whitespaces: bool, fallback: bool = True
) -> bytes:
    """Build a serialized SentencePiece model with integer scores, so many paths and merges tie."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(model_type)
    ngrams = sorted(
        {"".join(rng.choices("ab▁é", k=rng.randint(2, 4))) for _ in range(90)}
    )
    vocabulary = [
        ("<unk>", 2),
        ("<s>", 3),
        ("</s>", 3),
        *((f"<0x{n:02X}>", 6) for n in range(256)),
    ]
    vocabulary += [(piece, 1) for piece in [*"ab▁é", *ngrams]]
    pieces = [
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, -rng.randint(1, 9), 0x18, piece_type)
        for piece, piece_type in vocabulary
    ]
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, fallback]))
    normalizer_spec = encode_field(3, bytes([0x20, remove_extra_whitespaces]))
    return (
        b"".join(encode_field(1, piece) for piece in pieces)
        + trainer_spec
        + normalizer_spec
    )


def assert_matches_sentencepiece(content: bytes, fragments: list[str]) -> None:
    rng = random.Random(1)
    codec = PieceCodec(content)
    reference = SentencePieceProcessor(model_proto=content)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    candidate_ids = [
        *range(min(reference.vocab_size(), 400)),
        *[reference.piece_to_id("▁")] * 50,
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(1, 6)) for _ in range(4000)]
    assert codec.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == reference.decode(id_lists)


def test_job_matches_sentencepiece_without_shuffle(spark, sample_dir, library):
    actual = jobs.piece_encodings(spark, sample_dir)
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in read_documents(sample_dir)
    ]
    assert_same_rows(actual, [(doc_id, len(ids), ids, True) for doc_id, ids in encoded])
    assert "Exchange" not in get_final_plan(actual)


def test_special_characters_and_repeated_spaces(content):
    fragments = [
        *"aeinrst.=-*1é東龘🙂́▁\n\t\x00 ",
        " ",
        "  ",
        " " * 17,
        "<s>",
        "<0x41>",
        "the",
    ]
    assert_matches_sentencepiece(content, fragments)


def test_concatenated_pieces(content, library):
    assert_matches_sentencepiece(
        content, [library.id_to_piece(i) for i in range(259, 32_000)]
    )


@pytest.mark.parametrize("kind", [1, 2])
@pytest.mark.parametrize("squeezes", [False, True])
def test_unigram_and_bpe_models_with_tied_scores(kind, squeezes):
    assert_matches_sentencepiece(
        make_synthetic_model(kind, squeezes), [*"aaabbbéé  ▁z東"]
    )


def test_edge_case_rows_round_trip(spark, library):
    encoded = encode_pieces(
        documents(spark, make_edge_case_rows()), jobs.PIECE_MODEL
    ).cache()
    assert_same_rows(
        encoded.select("doc_id", "ids", "round_trip"),
        [
            (i, None if text is None else library.encode(text), True)
            for i, text in make_edge_case_rows()
        ],
    )
    assert_same_rows(decode_pieces(encoded, jobs.PIECE_MODEL), make_edge_case_rows())
    encoded.unpersist()


def test_out_of_vocabulary_ids_decode_as_unknown(spark):
    encoded = documents(
        spark, [(1, [None, -1, 10**6])], "doc_id long, piece_ids array<int>"
    )
    decoded = decode_pieces(
        encoded.withColumn("ids", encoded.piece_ids), jobs.PIECE_MODEL
    )
    assert_same_rows(decoded, [(1, " ⁇ " * 3)])


def test_empty_table_and_unsupported_model(spark):
    assert encode_pieces(documents(spark, []), jobs.PIECE_MODEL).count() == 0
    with pytest.raises(ValueError, match="no byte fallback"):
        parse_model(make_synthetic_model(1, False, fallback=False))
