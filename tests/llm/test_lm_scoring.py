import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cuffline.llm import blocks, jobs
from cuffline.llm.lm_scoring import cross_entropy_difference
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, words

SCHEMA = "doc_id long, text string, good boolean"


def reference_scores(rows: list[tuple], order: int, prior: float) -> list[tuple]:
    word_counts = Counter(word for _, text, _ in rows for word in words(text))
    vocabulary_size = sum(count >= 2 for count in word_counts.values()) + 2

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [
            word if word_counts[word] >= 2 else " unknown" for word in words(text)
        ]
        padded = [" start"] * (order - 1) + tokens + [" end"]
        return [tuple(padded[i : i + order]) for i in range(len(tokens) + 1)]

    def count_ngrams(texts: list) -> Counter:
        suffixes = [
            ngram[i:]
            for text in texts
            for ngram in extract_ngrams(text)
            for i in range(order)
        ]
        return Counter(suffixes) + Counter(
            ("history", *suffix[:-1], None) for suffix in suffixes
        )

    corpus_counts = count_ngrams([text for _, text, _ in rows])
    target_counts = count_ngrams([text for _, text, in_target in rows if in_target])

    def cross_entropy(
        text: str, model: Counter, held_out: Counter, scale: float
    ) -> float:
        bits = 0
        for ngram in extract_ngrams(text):
            probability = 1 / vocabulary_size
            for n in range(1, order + 1):
                suffix, weight = ngram[-n:], prior if n > 1 else vocabulary_size / 2
                history = ("history", *suffix[:-1], None)
                suffix_count, history_count = (
                    scale * (model[key] - held_out[key]) for key in (suffix, history)
                )
                probability = (suffix_count + weight * probability) / (
                    history_count + weight
                )
            bits -= math.log2(probability)
        return bits / len(extract_ngrams(text))

    scored = []
    for doc_id, text, in_target in rows:
        doc_counts = count_ngrams([text])
        total_key = ("history", None)
        doc_target_counts = doc_counts if in_target else Counter()
        scale = (target_counts[total_key] - doc_target_counts[total_key]) / (
            corpus_counts[total_key] - doc_counts[total_key]
        )
        entropies = cross_entropy(
            text, target_counts, doc_target_counts, 1
        ), cross_entropy(text, corpus_counts, doc_counts, scale)
        scores = (
            (*entropies, entropies[0] - entropies[1]) if words(text) else (None,) * 3
        )
        scored.append((doc_id, len(words(text)), bool(in_target), *scores))
    return scored


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_ngram_models(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    rng = random.Random(order)
    vocabulary = [f"w{number}" for number in range(300)]
    zipf_weights = [1 / rank**1.5 for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(vocabulary, zipf_weights, k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    rows = [
        (*row, rng.choice([True, False, None]))
        for row in [*enumerate(texts), *make_edge_case_rows()]
    ]
    actual = cross_entropy_difference(
        documents(spark, rows, SCHEMA), col("good"), order, prior=20
    )
    assert_same_rows(actual, reference_scores(rows, order, prior=20))


def test_held_out_low_quality_documents_score_worse_than_high_quality(
    spark, large_dir, tmp_path
):
    labels = pq.read_table(f"{large_dir}/labels.parquet")
    pq.write_table(labels[::2], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    scores = dict(
        jobs.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    held_out = labels[1::2].to_pylist()
    bad_scores, good_scores = (
        [scores[r["doc_id"]] for r in held_out if r["quality"] == q] for q in (0, 1)
    )
    auc = sum(bad > good for bad in bad_scores for good in good_scores) / (
        len(bad_scores) * len(good_scores)
    )
    assert auc > 0.8


def test_scores_are_zero_without_target_documents(spark):
    docs = documents(spark, [(1, "a b a b"), (2, "b a c")])
    assert_same_rows(
        cross_entropy_difference(docs, lit(False)).select("score"), [(0.0,)] * 2
    )


def test_empty_table(spark):
    assert cross_entropy_difference(documents(spark, []), lit(True)).count() == 0
