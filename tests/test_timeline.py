import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import count, spark_partition_id

from cuffline.operators.timeline import with_row_number, with_lag
from cuffline.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import assert_same_rows

SCHEMA = "who string, day int, note string, size int"


def random_rows(kind: str) -> list[tuple]:
    rng = random.Random(kind)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"p{rng.randrange(200)}"]),
            rng.choice([None, rng.randrange(40)]),
            rng.choice([None, "", "é", "z", "\uffee", "😀"]),
            index if kind == "distinct" else rng.randrange(1, 3),
        )
        for index in range(1, 1500)
    ]
    return rows + [("hot", 7, "z", 2)] * (700 if kind == "copies" else 0)


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def reference_timelines(rows, descending=False) -> list[list[tuple]]:
    timelines = defaultdict(list)
    for row in rows:
        timelines[row[0]].append(row)
    return [
        sorted(timeline, key=nulls_first, reverse=descending)
        for timeline in timelines.values()
    ]


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize("kind", ["distinct", "copies"])
def test_lag_matches_reference(spark, either_way, kind):
    rows = random_rows(kind)
    expected = [
        (*row, prev_row[1], prev_row[3])
        for timeline in reference_timelines(rows)
        for row, prev_row in zip(timeline, [(None,) * 4, *timeline])
    ]
    lag_columns = {"last_day": "day", "last_size": "size"}
    assert_same_rows(
        with_lag(make_df(spark, rows, SCHEMA), "who", ["day"], lag_columns), expected
    )


@pytest.mark.parametrize(
    ("kind", "descending"), [("distinct", False), ("copies", True)]
)
def test_row_number_matches_reference(spark, either_way, kind, descending):
    rows = random_rows(kind)
    expected = [
        (*row, n)
        for timeline in reference_timelines(rows, descending)
        for n, row in enumerate(timeline, 1)
    ]
    numbered_df = with_row_number(
        make_df(spark, rows, SCHEMA), "who", ["day"], "n", descending
    )
    assert_same_rows(numbered_df, expected)


def test_weighted_row_number_equals_cumulative_weight(spark, either_way):
    rows = random_rows("copies")
    expected = [
        (*row, total)
        for timeline in reference_timelines(rows)
        for row, total in zip(timeline, accumulate(row[3] for row in timeline))
    ]
    numbered_df = with_row_number(
        make_df(spark, rows, SCHEMA), "who", ["day"], "n", weight="size"
    )
    assert_same_rows(numbered_df, expected)


def test_row_number_is_global_without_partition_key(spark, either_way):
    numbered_df = with_row_number(spark.range(2000), None, ["id"], "n", descending=True)
    assert_same_rows(numbered_df, [(value, 2000 - value) for value in range(2000)])


@pytest.mark.parametrize(
    "hot_day", ["id", "NULL", "7"], ids=["spread", "undated", "copies"]
)
def test_skewed_key_is_distributed_across_tasks(spark, settings, hot_day):
    settings(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(600_000).selectExpr(
        "if(id < 200000, -1, id div 10) AS who",
        f"if(id < 200000, {hot_day}, id) AS day",
        f"if(id < 200000 AND {hot_day} <=> 7, 0, id) AS visit",
    )
    result_df = with_lag(materialize(df), "who", ["day"], {"before": "visit"})
    task_counts = (
        result_df.groupBy(spark_partition_id())
        .agg(count("*"), count("before"))
        .collect()
    )
    assert sum(task[1] for task in task_counts) == 600_000
    assert sum(task[2] for task in task_counts) == 600_000 - 40_001
    assert max(task[1] for task in task_counts) < 60_000
