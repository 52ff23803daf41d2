import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuffline.llm import jobs
from cuffline.llm.language_id import (
    MAX_LANGUAGES,
    PASSAGE_BYTES,
    drop_rejected,
    fit_dictionaries,
    identify_language,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    read_documents,
)

SCHEMA = "doc_id long, text string, lang string"


def make_bilingual_corpus() -> list[tuple]:
    """Build documents in two synthetic languages with 100-word lexicons and disjoint alphabets."""
    rng = random.Random(1)
    lexicon = {
        lang: random_text(rng, 100, lang).split() for lang in ("aeklmn", "iourst")
    }
    return [
        (doc_id, " ".join(rng.choices(lexicon[lang], k=200)), lang)
        for doc_id, lang in enumerate(list(lexicon) * 20)
    ]


def test_held_out_accuracy_and_rejection_rate(spark, large_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_documents(large_dir)}
    predictions = jobs.language_predictions(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.99 * len(
        held_out
    )
    assert sum(row.rejected for row in predictions) < 0.01 * len(predictions)
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    relabelled = [
        row | {"lang": "xx"} if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 else row
        for row in reversed(read_documents(small_dir))
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert_same_rows(
        *(jobs.language_predictions(spark, str(d)) for d in (tmp_path, small_dir))
    )


def test_dictionary_size_is_bounded(spark):
    dictionaries = fit_dictionaries(
        documents(spark, make_bilingual_corpus(), SCHEMA), 4
    )
    assert list(dictionaries) == ["aeklmn", "iourst"]
    assert all(
        len(sample) <= 4 * (PASSAGE_BYTES + 1) for sample in dictionaries.values()
    )


def test_each_slot_keeps_lowest_hash_passage_across_partitions(spark):
    docs = documents(
        spark,
        [*make_bilingual_corpus(), *((*row, "en") for row in make_edge_case_rows())],
        SCHEMA,
    )
    sampled_rows = spark.sql(
        """
        SELECT lang, pmod(xxhash64(passage), 16) AS slot, min_by(passage, xxhash64(passage)) AS best
        FROM (
            SELECT lang, substring(binary(text), start, {width}) AS passage
            FROM {docs} LATERAL VIEW explode(sequence(1, octet_length(text), {width})) AS start
        )
        GROUP BY lang, slot ORDER BY slot
        """,
        docs=docs.filter("text != ''").select("lang", "text"),
        width=PASSAGE_BYTES,
    ).collect()

    def build_dictionary(lang: str) -> bytes:
        passages = [
            row.best.decode(errors="ignore") for row in sampled_rows if row.lang == lang
        ]
        return " ".join(passages).lower().encode()

    assert fit_dictionaries(docs, 16) == {
        row.lang: build_dictionary(row.lang) for row in sampled_rows
    }


def test_raises_on_too_many_languages(spark):
    rows = [(n, "word " * 1000, f"lang{n}") for n in range(2 * MAX_LANGUAGES)]
    with pytest.raises(ValueError, match="languages"):
        fit_dictionaries(documents(spark, rows, SCHEMA).coalesce(1), 1)


def test_scores_full_text_and_rejects_low_margin_predictions(spark):
    labelled = make_bilingual_corpus()
    dictionaries = fit_dictionaries(documents(spark, labelled, SCHEMA))
    minority_prefixed_text = " ".join(
        [labelled[0][1], *(text for _, text, _ in labelled[1::2])]
    )
    rows = list(
        enumerate(
            [minority_prefixed_text, labelled[0][1].upper(), "東京", "12 + 3", "", None]
        )
    )
    docs = documents(spark, rows)
    assert_same_rows(
        identify_language(docs, dictionaries).select("doc_id", "lang_pred", "rejected"),
        [(0, "iourst", False), (1, "aeklmn", False), (2, "aeklmn", True)]
        + [(doc_id, "und", True) for doc_id in (3, 4, 5)],
    )
    assert_same_rows(drop_rejected(docs, dictionaries), docs.filter("doc_id < 2"))


def test_edge_case_rows_get_one_prediction_each(spark):
    rows = [(*row, lang) for row in make_edge_case_rows() for lang in ("en", None)]
    docs = documents(spark, rows, SCHEMA)
    assert_same_rows(
        identify_language(docs, fit_dictionaries(docs)).select(
            "doc_id", "lang_pred", "score"
        ),
        [
            (i, "en", 1.0) if (text or "").strip() else (i, "und", 0.0)
            for i, text, _ in rows
        ],
    )


def test_language_is_undetermined_without_labels(spark):
    empty_docs = documents(spark, [], SCHEMA)
    assert (
        fit_dictionaries(empty_docs) == {}
        and identify_language(empty_docs, {}).count() == 0
    )
    actual = identify_language(documents(spark, [(1, "some words")]), {})
    assert collect_rows(actual) == [(1, "und", 0.0, 0.0, True)]
