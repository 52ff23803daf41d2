"""Market basket analysis of co-occurring items, such as a visit's drugs or a patient's diagnoses."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from cuffline.functions.aggregates import collect_sorted_set
from cuffline.session import get_parallelism
from cuffline.sources.scratch import materialize

BLOCK_SIZE = 64


def build_baskets(df: DataFrame, key: str, item_col: str) -> DataFrame:
    """Return one row per non-null key with its distinct non-null `items`, sorted.

    Items are deduplicated before the shuffle, so basket size is bounded by the number of distinct
    codes rather than by the key's row count.
    """
    return (
        df.dropna(subset=[key, item_col])
        .groupBy(key)
        .agg(collect_sorted_set(item_col).alias("items"))
    )


def count_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` containing each pair of items, where `item_a` < `item_b`.

    This is a blocked sparse product of the basket-item matrix with itself. Each basket is split
    into blocks of items, and each pair of blocks forms a tile; a typical basket is a single tile.
    Identical tiles are merged into one weighted row and repartitioned, so no row expands to more
    than one tile's pairs. Counts are partially aggregated in each task before the shuffle.
    """
    last_block = ((size("items") - 1) / BLOCK_SIZE).cast("int")
    tiles = (
        baskets.filter(size("items") > 1)
        .withColumn("row", explode(sequence(lit(0), last_block)))
        .withColumn("column", explode(sequence("row", last_block)))
        .groupBy(
            _slice_block("row").alias("left"), _slice_block("column").alias("right")
        )
        .agg(count("*").alias("weight"))
        .repartition(get_parallelism(baskets.sparkSession), xxhash64("left", "right"))
    )
    return (
        tiles.select(explode("left").alias("item_a"), "right", "weight")
        .select("item_a", explode("right").alias("item_b"), "weight")
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("baskets"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, support_divisor: int
) -> DataFrame:
    """Return the itemsets in at least `min_baskets` baskets with support >= 1 / `support_divisor`.

    Parallel FP-growth extends only itemsets that are already frequent, so it finds itemsets of any
    size without enumerating each basket's subsets.
    """
    items_df = materialize(baskets.select("items"))
    basket_count = items_df.count()
    min_count = max(min_baskets, math.ceil(basket_count / support_divisor))
    if min_count > basket_count:
        return items_df.limit(0).selectExpr("items", "0L AS baskets", "0D AS support")
    # FP-growth rounds minSupport * basket_count up; subtract 0.5 to absorb floating-point error.
    model = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=get_parallelism(baskets.sparkSession),
    ).fit(items_df)
    return model.freqItemsets.select(
        sort_array("items").alias("items"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )


def _slice_block(index_col: str) -> Column:
    return F.slice("items", col(index_col) * BLOCK_SIZE + 1, BLOCK_SIZE)
