"""Row selection within groups: top N per key and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_first,
    last,
    lit,
    row_number,
    struct,
    when,
)

from cuffline.operators.joins import union_all

RANK = "_rank"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the top `count` rows per key by `order_by` descending, nulls last, with 1-based RANK.

    Spark also applies the limit before the shuffle, so each task shuffles at most `count` rows for
    a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return df.withColumn(RANK, row_number().over(window)).filter(col(RANK) <= count)


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key by `order_by` descending, nulls last."""
    return top_n_per_key(df, keys, order_by, 1).drop(RANK)


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    *,
    at: Column,
    event_time: str,
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Add the key's latest event at or before `at` as a struct column, or null if there is none.

    With `forward`, use the earliest event at or after `at`. Both sides are unioned and sorted to
    avoid a pairwise join. Each key is processed in one task, so aggregate both sides by day first.
    """
    combined = union_all(
        [
            df.withColumns({"_time": at, "_is_row": lit(True)}),
            events.select(
                key,
                col(event_time).alias("_time"),
                lit(False).alias("_is_row"),
                struct(*events.drop(key).columns).alias(name),
            ),
        ]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(desc_nulls_first("_time") if forward else asc("_time"), "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = last(when(col("_time").isNotNull(), col(name)), ignorenulls=True)
    return (
        combined.withColumn(name, nearest.over(window))
        .filter("_is_row")
        .drop("_time", "_is_row")
    )
