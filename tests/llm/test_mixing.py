import math
import random
from collections import defaultdict

import pytest

from cuffline.llm import jobs, mixing
from cuffline.llm.mixing import allocate_capped_targets, mix
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    read_documents,
    words,
)

SCHEMA = "doc_id long, text string, source string, lang string"


def reference_mixing_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_documents(sample_dir)}
    actual = jobs.source_mix(spark, sample_dir).collect()
    by_source = defaultdict(list)
    for row in actual:
        assert (
            row.size == len(words(docs_by_id[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        by_source[docs_by_id[row.doc_id]["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    assert len(actual) == len(docs_by_id)
    for source, target in reference_mixing_targets(sizes).items():
        rows = by_source[source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_redistributes_excess_until_no_target_exceeds_cap():
    rng = random.Random(1)
    for _ in range(200):
        sizes = {
            f"s{n}": rng.choice([0, 1, 30, 500, 9000]) for n in range(rng.randint(1, 9))
        }
        size_values = list(sizes.values())
        actual = allocate_capped_targets(
            size_values, jobs.source_weights(list(sizes)), sum(size_values), 3
        )
        assert dict(zip(sizes, actual)) == pytest.approx(
            reference_mixing_targets(sizes)
        )


@pytest.mark.parametrize("max_copies", [2, 50])
def test_exponential_tilting_balances_two_columns_jointly(spark, max_copies):
    rng = random.Random(2)
    cells = [(source, lang) for source in "abc" for lang in ("en", "fr")]
    sampled_cells = rng.choices(cells, [30, 3, 10, 6, 8, 1], k=1500)
    rows = [
        (n, random_text(rng, rng.randint(5, 15)), *cell)
        for n, cell in enumerate(sampled_cells)
    ]
    weights = {"source": {"a": 2, "b": 2, "c": 1}, "lang": {"en": 2, "fr": 1}}
    actual = mix(
        documents(spark, rows, SCHEMA), weights, max_copies=max_copies
    ).copies.collect()

    total = sum(row.size for row in actual)
    for index, levels in enumerate(weights.values()):
        for level, weight in levels.items():
            level_rows = [row for row in actual if row.cell[index] == level]
            target = total * weight / sum(levels.values())
            assert sum(row.rate * row.size for row in level_rows) == pytest.approx(
                target
            )
            assert (
                abs(sum(row.copies * row.size for row in level_rows) - target)
                <= 3 * 15 / 2
            )
    rates = {tuple(row.cell): row.rate for row in actual}
    assert (max(rates.values()) == 2) == (max_copies == 2)
    ratios = [
        rates[s, "fr"] / rates[s, "en"] for s in "abc" if rates[s, "fr"] < max_copies
    ]
    assert all(math.isclose(ratio, ratios[0]) for ratio in ratios)


def test_raises_on_contradictory_targets(spark):
    docs = documents(spark, [(1, "a b", "a", "en"), (2, "c d", "b", "fr")], SCHEMA)
    with pytest.raises(ValueError, match="contradict"):
        mix(docs, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "fr": 3}})


def test_edge_case_sampling_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    rows = [
        (*row, source, None)
        for row in make_edge_case_rows()
        for source in ("large", None)
    ]
    rows += [(1, "just three words", "capped", None), (2, None, "wordless", None)]
    docs = documents(spark, rows, SCHEMA)
    sampling_plan = mix(docs, {"source": jobs.source_weights}).copies.collect()
    copies = {row.cell[0]: row.copies for row in sampling_plan}
    assert (len(sampling_plan), copies["capped"], copies["wordless"]) == (
        len(rows),
        3,
        0,
    )

    monkeypatch.setattr(mixing, "fits_broadcast", lambda rows: False)
    mixed = mix(docs.repartition(3), {"source": jobs.source_weights}).documents
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id", "source"),
        [(row.doc_id, row.cell[0]) for row in sampling_plan for _ in range(row.copies)],
    )


def test_empty_table(spark):
    mixture = mix(documents(spark, [], SCHEMA), {"source": jobs.source_weights})
    assert [df.count() for df in mixture] == [0, 0, 0]
