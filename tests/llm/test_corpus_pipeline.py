import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from cuffline.llm.jobs import PIECE_MODEL
from cuffline.llm.pieces import decode_pieces
from cuffline.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    read_documents,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_injected_documents(spark, small_dir):
    corpus = read_documents(small_dir)
    original_text = next(
        row["text"] for row in corpus if len(set(words(row["text"]))) > 300
    )
    injected = {
        901: "1234 5678 !!",
        902: original_text.replace(" ", "", 40),
        903: replace_random_words(random.Random(1), original_text, 3),
    }
    rows = [tuple(row.values()) for row in corpus]
    rows += [
        (*row, None, None, None) for row in [*injected.items(), *make_edge_case_rows()]
    ]
    docs = documents(spark, rows, SCHEMA)
    input_dtypes, id_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.dtypes == input_dtypes
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    assert [injected.keys() & ids for ids in id_counts[:3]] == [
        {902, 903},
        {903},
        set(),
    ]
    assert sum(row["doc_id"] in id_counts[0] for row in corpus) >= 0.98 * len(corpus)
    assert (
        id_counts[3].keys() < id_counts[2].keys()
        and max(id_counts[3][row["doc_id"]] for row in corpus) == 3
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert_same_rows(decode_pieces(encoded, PIECE_MODEL), docs.select("doc_id", "text"))


def test_pipeline_handles_empty_table(spark, small_dir, tmp_path):
    schema = pq.read_schema(f"{small_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_pieces", "ids", "round_trip"],
        0,
    )
