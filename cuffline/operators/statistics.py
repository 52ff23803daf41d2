"""Exact statistics computed without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence
from itertools import combinations, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, sqrt, try_divide, when

from cuffline.operators.joins import code_join, union_all
from cuffline.operators.timeline import with_row_number
from cuffline.sources.datasets import create_literal_df
from cuffline.sources.scratch import materialize

COUNTS_SCHEMA = "table_name string, column_name string, value string, n bigint"
# These types map one-to-one to strings, so the cast can be deferred until after aggregation.
NATIVELY_COUNTED_TYPES = ("int", "bigint", "date")

PAIR_SUMS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")
PAIR_MINS = ("low_a", "low_b")
PAIR_MAXES = ("high_a", "high_b")


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in expressions on any DataFrame."""
    return df.agg(agg_expr).scalar()


def value_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count `n` of each `value` (as a string) per column, reading each column once.

    Every column gets a row for null, even if its count is 0, so empty tables' columns still appear.
    """
    columns_by_type: dict[str, dict[str, list[str]]] = {}
    for table, df in tables.items():
        for name, data_type in df.dtypes:
            value_type = data_type if data_type in NATIVELY_COUNTED_TYPES else "string"
            columns_by_type.setdefault(value_type, {}).setdefault(table, []).append(
                name
            )

    def count_values(
        data_type: str, columns_by_table: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        # Aggregate by integer column ID and look up the table and column names afterwards.
        table_names, column_names, unpivoted = [], [], []
        for table, names in columns_by_table.items():
            values = ", ".join(f"CAST(`{name}` AS {data_type})" for name in names)
            exploded = tables[table].selectExpr(
                f"posexplode(array({values})) AS (id, value)"
            )
            unpivoted.append(
                exploded.selectExpr(
                    f"id + {len(column_names)} AS id", "value", "1 AS n"
                )
            )
            table_names += [table] * len(names)
            column_names += names
        null_rows = spark.range(len(column_names), numPartitions=1).selectExpr(
            "int(id)", "0 AS n"
        )
        return (
            union_all([*unpivoted, null_rows])
            .groupBy("id", "value")
            .agg(F.sum("n").alias("n"))
            .select(
                get(lit(table_names), "id").alias("table_name"),
                get(lit(column_names), "id").alias("column_name"),
                col("value").cast("string"),
                "n",
            )
        )

    return union_all(
        [
            create_literal_df(spark, COUNTS_SCHEMA),
            *starmap(count_values, columns_by_type.items()),
        ]
    )


def compute_column_stats(
    spark: SparkSession, tables: Mapping[str, DataFrame], *agg_exprs: Column
) -> DataFrame:
    """Aggregate the `value` and `n` columns of `value_counts` by `table_name` and `column_name`.

    Each table is aggregated separately. Counts compress so well that Spark would otherwise process
    all tables with as few tasks as it uses for one.
    """
    single_tables = [{name: df} for name, df in tables.items()] or [{}]
    return union_all(
        value_counts(spark, table).groupBy("table_name", "column_name").agg(*agg_exprs)
        for table in single_tables
    )


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the count `n` and exact `median` of the non-null values for each key.

    Spark's built-in median holds all of a key's distinct values in one task's memory. This instead
    computes cumulative value counts over range slices and keeps only the middle values.
    """
    counts = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(count("*").alias("times"))
    )
    totals = materialize(counts.groupBy(key).agg(F.sum("times").alias("n")))
    last_rank = col("last")
    first_rank = col("last") - col("times") + 1
    return (
        code_join(
            with_row_number(counts, key, [value_col], "last", weight="times"),
            totals,
            key,
        )
        .filter((2 * last_rank >= col("n")) & (2 * first_rank <= col("n") + 2))
        .groupBy(key, "n")
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"))
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over pairwise-complete rows.

    The result is null if either column is constant in those rows. Each Arrow batch is mean-centred
    for numerical stability and reduced by matrix products to partial sums, which Spark aggregates.
    """
    names = sorted(columns)
    numeric_df = df.select([col(name).cast("double") for name in names])
    means = np.array([mean or 0.0 for mean in numeric_df.agg(*map(avg, names)).first()])
    idx_a, idx_b = np.triu_indices(len(names), 1)
    pairs = list(combinations(names, 2))
    stat_cols = (*PAIR_SUMS, *PAIR_MINS, *PAIR_MAXES)

    def summarize_batches(batches):
        for batch in batches:
            x = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            present = ~np.isnan(x)
            weights = present.astype(float)
            centred = np.where(present, x - means[:, None], 0.0)
            # Entry [i, j] aggregates column i over the rows where column j is not missing.
            sums = centred @ weights.T
            squares = centred**2 @ weights.T
            mins = np.stack(
                [np.fmin.reduce(x, 1, initial=np.inf, where=p) for p in present], 1
            )
            maxes = np.stack(
                [np.fmax.reduce(x, 1, initial=-np.inf, where=p) for p in present], 1
            )
            matrices = [
                weights @ weights.T,
                sums,
                sums.T,
                squares,
                squares.T,
                centred @ centred.T,
            ]
            arrays = [
                matrix[idx_a, idx_b]
                for matrix in [*matrices, mins, mins.T, maxes, maxes.T]
            ]
            yield pa.record_batch(
                [*zip(*pairs), *arrays], ["feature_a", "feature_b", *stat_cols]
            )

    pair_schema = "feature_a string, feature_b string"
    partial_stats = numeric_df.mapInArrow(
        summarize_batches, pair_schema + "".join(f", {c} double" for c in stat_cols)
    )
    all_pairs = create_literal_df(df.sparkSession, pair_schema, pairs)
    totals = (
        union_all([partial_stats, all_pairs.withColumn("n", lit(0.0))])
        .groupBy("feature_a", "feature_b")
        .agg(
            *[F.sum(name).alias(name) for name in PAIR_SUMS],
            *[F.min(name).alias(name) for name in PAIR_MINS],
            *[F.max(name).alias(name) for name in PAIR_MAXES],
        )
    )
    n, sum_a, sum_b, squares_a, squares_b, products = map(col, PAIR_SUMS)
    denominator = sqrt(n * squares_a - sum_a * sum_a) * sqrt(
        n * squares_b - sum_b * sum_b
    )
    both_vary = (col("low_a") < col("high_a")) & (col("low_b") < col("high_b"))
    return totals.select(
        "feature_a",
        "feature_b",
        n.cast("bigint").alias("row_count"),
        when(both_vary, try_divide(n * products - sum_a * sum_b, denominator)).alias(
            "correlation"
        ),
    )
