import heapq
import random
import struct
import zlib
from fractions import Fraction
from itertools import accumulate, chain, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuffline.llm import jobs, tokenizing
from cuffline.llm.huffman import CanonicalCode, compute_code_lengths
from cuffline.llm.token_store import read_range, read_tokens, write_tokens
from cuffline.llm.tokenizing import TextEncoder, read_tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_documents


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = jobs.WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_token_store(rows: list[tuple]) -> list[tuple]:
    rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    )
    sequences = [[*ids, 2] for ids in reference_token_ids([text for _, text in rows])]
    starts = accumulate(map(len, sequences), initial=0)
    return [(row[0], start, ids) for row, start, ids in zip(rows, starts, sequences)]


def test_job_matches_reference_tokenizer(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_documents(sample_dir)]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in reference_token_store(rows)
    ]
    assert_same_rows(jobs.token_files(spark, sample_dir), expected)


def test_edge_case_rows_are_stored_in_order_and_support_range_reads(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store_dir = str(tmp_path)
    expected = reference_token_store(make_edge_case_rows())
    write_tokens(
        documents(spark, make_edge_case_rows()),
        store_dir,
        jobs.WORD_TOKENIZER,
        2,
        14,
        64,
    )
    assert_same_rows(read_tokens(spark, store_dir), expected)
    assert max(pq.read_table(tmp_path / "code")["bits"].to_pylist()) == 14
    starts = pq.read_table(tmp_path / "segments")["start"].to_pylist()
    assert len(starts) > 1 and starts == sorted(starts)

    stream = list(chain.from_iterable(ids for *_, ids in expected))
    for start, end in [
        (0, 1),
        (70, 70),
        (63, 50_001),
        (len(stream) - 700, len(stream) + 5),
    ]:
        chunks = sorted(read_range(spark, store_dir, start, end).collect())
        assert (
            list(chain.from_iterable(chunk.ids for chunk in chunks))
            == stream[start:end]
        )


def test_empty_table(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), jobs.WORD_TOKENIZER, 2)
    assert read_tokens(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    fragments = [
        *"aBeZ éÉßİΣς東🙂́.,!?'-_1\n\t  \x1c\x85",
        " ",
        "'s",
        "'LL",
        "The",
        "ing",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    encoder = TextEncoder(read_tokenizer_file(name))
    assert encoder.works_by_word == (name == jobs.WORD_TOKENIZER)
    for _ in range(5):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 12)))
                for _ in range(2000)
            ),
        ]
        offsets, ids = encoder.encode(pa.array(texts))
        assert [
            sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


@given(st.lists(st.integers(1, 200), min_size=2, max_size=5), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    def is_prefix_code(lengths) -> bool:
        return sum(Fraction(1, 2 ** int(bits)) for bits in lengths) <= 1

    candidates = filter(
        is_prefix_code, product(range(1, max_bits + 1), repeat=len(counts))
    )
    actual = compute_code_lengths(np.array(counts), max_bits)
    assert is_prefix_code(actual) and actual.max() <= max_bits
    assert np.dot(actual, counts) == min(
        np.dot(lengths, counts) for lengths in candidates
    )


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert np.dot(compute_code_lengths(counts, 24), counts) == cost


def test_code_words_are_canonical():
    code = CanonicalCode(bytes([3, 1, 0, 3, 2]))
    payload, checkpoints = code.encode(np.array([1, 4, 0, 3]), block_symbols=2)
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )


@given(st.lists(st.integers(0, 40), min_size=1, max_size=300), st.integers(1, 20))
def test_blocks_decode_independently(symbols, block_size):
    code = CanonicalCode(compute_code_lengths(np.bincount(symbols) ** 4, 12).tobytes())
    payload, checkpoints = code.encode(np.array(symbols), block_size)
    assert (
        code.decode(payload, checkpoints, block_size, len(symbols)).tolist() == symbols
    )
    last_block = symbols[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(payload, checkpoints[-1:], block_size, len(last_block)).tolist()
        == last_block
    )
