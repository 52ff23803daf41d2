import random

import numpy as np
import pyarrow as pa
import pytest

from cuffline.llm import jobs, linking, minhash
from cuffline.llm.components import find_connected_components
from cuffline.sources.datasets import create_literal_df
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    brute_force_clusters,
    run_reference_sql,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + 5])
        for start in range(min(max(len(tokens) - 4, 1), len(tokens)))
    }


def reference_clusters(rows: list[tuple], threshold: str) -> list[tuple]:
    return brute_force_clusters(
        rows, {text: shingles(text) for _, text in rows}, threshold
    )


def test_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.near_duplicate_classes(spark, sample_dir).toArrow()
    assert_same_table(actual, run_reference_sql(sample_dir, "near_duplicate_classes"))


def test_splitting_large_buckets_into_blocks_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NODES", 12)
    rng = random.Random(1)
    frequent_text = random_text(rng, 200)
    borderline_text = random_text(rng, 100)
    shared_prefix = random_text(rng, 80)
    edit_chain = [random_text(rng, 150)]
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        *(
            replace_random_words(rng, frequent_text, rng.randint(0, 5))
            for _ in range(200)
        ),
        *(
            replace_random_words(rng, borderline_text, rng.randint(1, 2))
            for _ in range(120)
        ),
        *(f"{shared_prefix} {random_text(rng, rng.randint(5, 30))}" for _ in range(80)),
        *edit_chain,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = minhash.find_near_duplicates(documents(spark, rows), 0.85).drop(
        "text_hash"
    )
    assert_same_rows(actual, reference_clusters(rows, "0.85"))


def test_deduplicates_pairs_at_threshold_but_not_below(spark):
    rng = random.Random(2)
    texts = []
    for n_removed in (20, 21) * 30:
        tokens = random_text(rng, 104).split()
        texts += [" ".join(tokens), "\n".join(tokens[:-n_removed]).upper()]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = documents(spark, rows)
    deduplicated = minhash.drop_near_duplicates(docs)
    expected = {
        row
        for row, assignment in zip(rows, reference_clusters(rows, "0.8"))
        if assignment[-1]
    }
    assert deduplicated.columns == docs.columns
    assert rows[1] not in expected and rows[3] in expected
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert minhash.find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.85, 0.99, 1), (0.6, 0, 0.001)]
)
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(
    similarity, least, most
):
    n_pairs = 20_000
    mismatches = np.random.default_rng(0).random((n_pairs, 192)) > similarity
    sketches = pa.array(
        [bytes(384), *(row.astype("<u2").tobytes() for row in mismatches)]
    )
    min_matches = minhash.min_match_counts(0.85, 192, miss_probability=0.01)
    keep_mask = minhash.survive(
        sketches, np.zeros(n_pairs, int), np.arange(n_pairs) + 1, min_matches
    )
    assert least <= keep_mask.mean() <= most


def test_max_band_width_respects_miss_probability():
    assert minhash.max_band_width(0.85, 192, 5e-7) == 6
    assert minhash.max_band_width(0.8, 192, 5e-7) == 5
    with pytest.raises(ValueError):
        minhash.max_band_width(0.1, 16, 1e-6)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(2000), 2000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((9000, leaf) for leaf in range(5000, 9000)),
    ]
    edges_df = create_literal_df(spark, "a long, b long", edges).repartition(40, "b")
    expected = [(n, 0) for n in range(1, 2000)] + [(n, 5000) for n in range(5001, 9001)]
    assert_same_rows(find_connected_components(edges_df), expected)


def test_connected_components_without_partition_coalescing(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path_nodes = random.Random(4).sample(range(300), 300)
    edges_df = create_literal_df(
        spark, "a long, b long", zip(path_nodes, path_nodes[1:])
    ).repartition(8, "b")
    assert_same_rows(
        find_connected_components(edges_df), [(n, 0) for n in range(1, 300)]
    )
