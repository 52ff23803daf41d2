import random
import statistics
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cuffline.operators import baskets, graph, joins
from cuffline.operators.joins import (
    broadcast_if_small,
    code_join,
    many_to_many_join,
    salted_join,
)
from cuffline.operators.selection import asof_join
from cuffline.operators.statistics import exact_median, pairwise_correlations
from cuffline.sources.scratch import materialize
from tests.building import make_df
from tests.by_hand import solve_pagerank
from tests.comparing import assert_same_rows, get_final_plan, collect_rows

EDGE_SCHEMA = "a int, b int, weight bigint"


@pytest.mark.parametrize(
    ("width", "limit", "join"),
    [
        (1, 10**8, "BroadcastHashJoin"),
        (1, 10**5, "BroadcastHashJoin"),
        (1, 10, "SortMergeJoin"),
        (10_000, 10**5, "SortMergeJoin"),
    ],
    ids=["tiny", "measured", "large on disk", "large once decompressed"],
)
def test_broadcasts_only_within_size_limit(spark, width, limit, join):
    right_df = materialize(
        spark.range(100, numPartitions=1).withColumn("text", lit("x" * width))
    )
    assert join in get_final_plan(
        spark.range(1000).join(broadcast_if_small(right_df, limit), "id")
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, as_if_large, how, nulls_match):
    left_keys = [1] * 50 + [2] * 50 + [None] * 50 + [3, 4]
    right_rows = [(1, "a"), (1, "b"), (3, "c"), (5, "d"), (None, "e")]

    def get_expected_rows(key) -> list[tuple]:
        matches = [
            row
            for row in right_rows
            if row[0] == key and (nulls_match or key is not None)
        ]
        if how in ("left_semi", "left_anti"):
            return [(key,)] if bool(matches) == (how == "left_semi") else []
        return matches or ([(key, None)] if how == "left" else [])

    left_df = make_df(spark, zip(left_keys), "key int")
    right_df = make_df(spark, right_rows, "key int, value string")
    result_df = salted_join(
        left_df, right_df, on=["key"], how=how, nulls_match=nulls_match
    )
    assert "_salt" in get_final_plan(result_df)
    assert_same_rows(
        result_df, [row for key in left_keys for row in get_expected_rows(key)]
    )


@pytest.mark.parametrize(("left_copies", "right_copies"), [(60, 60), (60, 2), (2, 60)])
def test_skewed_key_on_either_side_is_spread_across_partitions(
    spark, as_if_large, settings, left_copies, right_copies
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    left_rows = list(enumerate([1] * left_copies + [None] * 20 + [2, 2, 3]))
    right_rows = list(enumerate([1] * right_copies + [None] * 20 + [2, 2, 4]))
    result_df = many_to_many_join(
        make_df(spark, left_rows, "a int, key int").repartition(8, "a"),
        make_df(spark, right_rows, "b int, key int").repartition(8, "b"),
        ["key"],
    )
    rows = collect_rows(result_df.withColumn("task", spark_partition_id()))
    expected = [
        (key, a, b)
        for a, key in left_rows
        for b, right_key in right_rows
        if key and key == right_key
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert max(Counter(row[-1] for row in rows).values()) < 0.6 * len(rows)
    assert "ENSURE_REQUIREMENTS" not in get_final_plan(
        result_df
    ), "the dealt rows were shuffled again"


@pytest.mark.parametrize(("limit", "is_salted"), [(10**8, False), (10, True)])
def test_skewed_codes_are_salted_when_catalog_exceeds_broadcast_limit(
    spark, as_if_large, monkeypatch, limit, is_salted
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    lines_df = make_df(spark, zip([1] * 50 + [2, None]), "code int")
    catalog_df = materialize(
        make_df(spark, [(1, "a"), (1, "b"), (None, "c")], "code int, name string")
    )
    result_df = code_join(lines_df, catalog_df, "code", "left")
    assert ("_salt" in get_final_plan(result_df)) == is_salted
    assert_same_rows(result_df, [(1, "a"), (1, "b")] * 50 + [(2, None), (None, None)])


@pytest.mark.parametrize(
    ("forward", "expected"),
    [(False, [None, 10, 10, 20, None]), (True, [10, 10, 20, None, None])],
)
def test_asof_join_includes_same_day_events(spark, forward, expected):
    days = [date(2024, 1, day) for day in (5, 10, 15, 25)] + [None]
    left_df = make_df(spark, [("a", day) for day in days], "who string, day date")
    event_rows = [("a", date(2024, 1, n), n) for n in (10, 20)] + [
        ("a", None, 0),
        ("b", days[2], 1),
    ]
    events_df = make_df(spark, event_rows, "who string, day date, value int")
    result_df = asof_join(
        left_df,
        events_df,
        "who",
        at=col("day"),
        event_time="day",
        name="event",
        forward=forward,
    )
    assert_same_rows(result_df.select("day", "event.value"), zip(days, expected))


@pytest.mark.parametrize("limit", [10**8, 10])
def test_median_is_exact(spark, as_if_large, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(size) / 7 for _ in range(size)]
        for size in (1, 2, 5, 900, 901)
    }
    rows = [(key, value) for key, values in groups.items() for value in [None, *values]]
    assert_same_rows(
        exact_median(make_df(spark, rows, "key int, value double"), "key", "value"),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=300)
    columns = {
        "constant": [0.1] * 300,
        "far_from_zero": list(1e9 + base),
        "gappy": [
            None if i < 100 else value + rng.normal() for i, value in enumerate(base)
        ],
        "varies_only_in_gaps": [float(i) if i < 100 else 0.3 for i in range(300)],
    }
    df = make_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    result = collect_rows(pairwise_correlations(df.repartition(4), list(columns)))
    reference = pd.DataFrame(columns, dtype=float)
    assert len(result) == 6
    for a, b, count, correlation in result:
        complete_rows = reference[[a, b]].dropna()
        assert count == len(complete_rows)
        has_variance = complete_rows.nunique().min() > 1
        assert correlation == (
            pytest.approx(complete_rows[a].corr(complete_rows[b]), rel=1e-6)
            if has_variance
            else None
        )


def test_pair_counts_are_exact_for_multi_block_baskets(spark):
    rng = random.Random(0)
    sizes = [1, 2, 2, 3, 5, baskets.BLOCK_SIZE, baskets.BLOCK_SIZE + 1, 200]
    basket_items = [rng.sample(range(220), size) for size in sizes] * 2
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in [None, *items] * 2
    ]
    result_df = baskets.count_co_occurrences(
        baskets.build_baskets(make_df(spark, rows, "o int, i int"), "o", "i")
    )
    expected = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(result_df, [(*pair, count) for pair, count in expected.items()])


@pytest.mark.parametrize(
    ("min_baskets", "one_in", "needed"), [(5, 1000, 5), (2, 10, 7)]
)
def test_frequent_itemsets_min_support_is_inclusive(spark, min_baskets, one_in, needed):
    rng = random.Random(0)
    basket_items = [
        sorted(rng.sample(range(8), rng.randrange(1, 7))) for _ in range(70)
    ]
    counts = Counter(
        itemset
        for items in basket_items
        for size in range(1, 7)
        for itemset in combinations(items, size)
    )
    assert needed in counts.values()
    baskets_df = make_df(spark, zip(basket_items), "items array<int>")
    result_df = baskets.find_frequent_itemsets(baskets_df, min_baskets, one_in)
    assert_same_rows(
        result_df,
        [(list(itemset), n, n / 70) for itemset, n in counts.items() if n >= needed],
    )


def test_connected_components_span_long_chains(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [(a, b, 1) for a, b in zip(chain, chain[1:])] + [
        (3, 2, 1),
        (2, 1, 1),
        (1, 3, 1),
    ]
    result_df = graph.connected_components(make_df(spark, edges, EDGE_SCHEMA))
    endpoints = {chain[0], chain[-1]}
    expected = [(node, 100, 1 if node in endpoints else 2) for node in chain]
    assert_same_rows(result_df, expected + [(node, 1, 2) for node in (1, 2, 3)])


def test_pagerank_converges_on_stars_and_chains(spark):
    star = [(0, leaf, leaf) for leaf in range(1, 9)]
    chain = [(node, node + 1, 3) for node in range(20, 45)]
    edges = [*star, *chain, (50, 51, 1)]
    scores = dict(
        collect_rows(
            graph.pagerank(make_df(spark, edges, EDGE_SCHEMA)).select("node", "score")
        )
    )
    assert scores == pytest.approx(solve_pagerank(edges), rel=1e-8)
