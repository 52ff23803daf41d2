import random
import re
import string

import pytest
import xxhash
from pyspark.sql.functions import col

from cuffline.llm import linking
from cuffline.llm.spotsigs import (
    SpotSigsConfig,
    fingerprint,
    fingerprint_similarity,
    cluster_near_duplicates,
    signature_count,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    brute_force_clusters,
    documents,
    replace_random_words,
    make_edge_case_rows,
    read_documents,
    words,
)


def chains(text: str | None, spots: SpotSigsConfig = SpotSigsConfig()) -> set[tuple]:
    tokens = words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )
    skip_words = {*spots.anchors, *spots.stop_words}
    anchor_positions = [i for i, word in enumerate(tokens) if word in spots.anchors]
    fallback_positions = [
        i for i, word in enumerate(tokens) if word not in spots.anchors
    ]
    fallback_positions.sort(key=lambda i: xxhash.xxh3_64_intdigest(tokens[i].encode()))
    anchor_positions += fallback_positions[
        : max(spots.min_anchors - len(anchor_positions), 0)
    ]
    signatures = set()
    for i in anchor_positions:
        content_words = [
            word for word in tokens[i + 1 : i + 200] if word not in skip_words
        ]
        signatures.add(
            (
                tokens[i],
                *content_words[spots.distance - 1 :: spots.distance][
                    : spots.chain_words
                ],
            )
        )
    return signatures


@pytest.mark.parametrize(
    "spots", [SpotSigsConfig(), SpotSigsConfig(chain_words=3, distance=2)]
)
@pytest.mark.parametrize("threshold", [0.0, 0.7])
def test_fingerprint_similarity_equals_jaccard_of_signatures(
    spark, small_dir, spots, threshold
):
    rng = random.Random(1)
    texts = [row["text"] for row in read_documents(small_dir)] + [None, "", "the", "?!"]
    rows = [
        (n, text, text and text[: rng.randint(1, len(text))])
        for n, text in enumerate(texts)
    ]
    left, right = (fingerprint(col(name), spots) for name in ("text", "cut"))
    actual = documents(spark, rows, "doc_id long, text string, cut string").select(
        "doc_id", signature_count(left), fingerprint_similarity(left, right, threshold)
    )
    expected = []
    for doc_id, text, prefix in rows:
        text_sigs = chains(text, spots)
        prefix_sigs = chains(prefix, spots)
        jaccard = (
            len(text_sigs & prefix_sigs) / len(text_sigs | prefix_sigs)
            if text_sigs
            else 1.0
        )
        expected.append(
            (doc_id, len(text_sigs), jaccard if jaccard >= threshold else 0.0)
        )
    assert_same_rows(actual, expected)


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The mayor opened a new bridge, and the old ferry was sold last week."
    article += " A crowd has gathered on the bank, where a band played until dusk."
    rows = [
        (1, article),
        (2, f"Home | Sports | Weather\n{article.upper()}\nContact | Imprint"),
    ]
    fingerprints = (
        documents(spark, rows).select(fingerprint(col("text"))).distinct().collect()
    )
    assert len(fingerprints) == 1 and len(fingerprints[0][0]) == 8 * 8


def test_clusters_match_brute_force(spark, small_dir, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NODES", 10)
    rng = random.Random(2)
    texts = [row["text"] for row in read_documents(small_dir)]
    long_texts = [text for text in texts if len(words(text)) > 200]
    texts += [text[: int(len(text) * rng.uniform(0.5, 0.9))] for text in long_texts]
    texts += [
        replace_random_words(rng, long_texts[0], len(words(long_texts[0])) // 25)
        for _ in range(60)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = brute_force_clusters(
        rows, {text: chains(text) for _, text in rows}, "0.7"
    )
    assert_same_rows(cluster_near_duplicates(documents(spark, rows), 0.7), expected)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
