"""Reports on loaded data, in formats that combine tables with different schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    size,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from cuffline.functions.aggregates import money_sum
from cuffline.functions.parsing import or_default, read_number
from cuffline.operators.joins import union_all
from cuffline.operators.statistics import compute_column_stats, value_counts
from cuffline.schema import COST, QUANTITY, VISIT_ID
from cuffline.sources.datasets import create_literal_df
from cuffline.sources.layouts import SOURCE_FILE, SOURCE_ROW
from cuffline.sources.warehouse import PathDataset

CELLS_SCHEMA = (
    f"table_name string, `{SOURCE_FILE}` string, `{SOURCE_ROW}` int, "
    "column_name string, value string"
)
PROFILES_SCHEMA = (
    "table_name string, column_name string, data_type string, "
    "row_count bigint, null_count bigint, distinct_values bigint, total double"
)
MEASURES_SCHEMA = f"{VISIT_ID} bigint, {QUANTITY} int, {COST} double"


def serialize_records(tables: Mapping[str, PathDataset]) -> DataFrame:
    """Serialize each bronze record's non-null fields as `NAME=value|NAME=value`, sorted by name."""

    def serialize_table(table_name: str, df: DataFrame) -> DataFrame:
        columns = sorted(df.drop(SOURCE_FILE).columns)
        fields = [concat(lit(f"{name}="), name) for name in columns]
        record = concat_ws("|", *fields).alias("record")
        return df.select(lit(table_name).alias("table_name"), SOURCE_FILE, record)

    return union_all(
        serialize_table(name, table.read()) for name, table in tables.items()
    )


def unpivot_catalog_cells(
    spark: SparkSession, tables: Mapping[str, PathDataset]
) -> DataFrame:
    """Unpivot string-typed catalogs to one row per non-null cell, with its source file and row."""

    def unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
        cells_df = df.unpivot([SOURCE_FILE, SOURCE_ROW], None, "column_name", "value")
        return cells_df.dropna(subset="value").withColumn("table_name", lit(table_name))

    cell_dfs = [unpivot_table(name, table.read()) for name, table in tables.items()]
    return union_all([create_literal_df(spark, CELLS_SCHEMA), *cell_dfs])


def profile_catalog_columns(
    spark: SparkSession, datasets: Mapping[str, PathDataset]
) -> DataFrame:
    """Profile each typed catalog column: data type, non-null count, distinct count and sum."""
    tables = {
        name: ds.read().drop(SOURCE_FILE, SOURCE_ROW) for name, ds in datasets.items()
    }
    dtypes = [(name, *column) for name, df in tables.items() for column in df.dtypes]
    value, frequency = col("value"), col("n")
    stats_df = (
        value_counts(spark, tables)
        .groupBy(col("table_name").alias("folder"), "column_name")
        .agg(
            F.sum(when(value.isNotNull(), frequency).otherwise(0)).alias(
                "filled_cells"
            ),
            count(value).alias("distinct_values"),
            F.sum(read_number("value") * frequency).alias("total"),
        )
    )
    return (
        create_literal_df(
            spark, "folder string, column_name string, data_type string", dtypes
        )
        .join(stats_df, ["folder", "column_name"])
        .withColumn("total", when(col("data_type") != "string", col("total")))
    )


def profile_text_columns(
    spark: SparkSession, datasets: Mapping[str, PathDataset]
) -> DataFrame:
    """Profile each column of string-typed datasets: row, non-empty, distinct and character counts.

    A copy's metrics match its source's only if no value was trimmed, split or lost.
    """
    is_non_empty = col("value") != ""
    return compute_column_stats(
        spark,
        {name: ds.read() for name, ds in datasets.items()},
        F.sum("n").alias("row_count"),
        F.sum(when(is_non_empty, col("n")).otherwise(0)).alias("filled"),
        count_if(is_non_empty).alias("distinct_values"),
        or_default(F.sum(length("value") * col("n")), 0).alias("characters"),
    ).withColumnRenamed("table_name", "folder")


def profile_typed_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Profile each typed column: data type, row count, null count, distinct count and total.

    Doubles have no distinct count, so they are summed directly without grouping by value. The total
    uses length for strings and days since the Unix epoch for dates.
    """
    value, frequency = col("value"), col("n")
    numeric_exprs = {"string": length(value), "date": unix_date(value.try_cast("date"))}

    def profile_dtype(data_type: str) -> DataFrame:
        projections = {
            name: df.select(columns)
            for name, df in tables.items()
            if (
                columns := [
                    f"`{column}`" for column, dtype in df.dtypes if dtype == data_type
                ]
            )
        }
        count_distinct = data_type != "double"
        values_df = (
            value_counts(spark, projections)
            if count_distinct
            else _unpivot_typed_cells(spark, projections)
        )
        numeric_value = numeric_exprs.get(data_type, value.try_cast("double"))
        return values_df.groupBy("table_name", "column_name").agg(
            lit(data_type).alias("data_type"),
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            when(lit(count_distinct), count(value)).alias("distinct_values"),
            or_default(F.sum(numeric_value * frequency), 0.0).alias("total"),
        )

    dtypes = sorted({dtype for df in tables.values() for _, dtype in df.dtypes})
    return union_all(
        [create_literal_df(spark, PROFILES_SCHEMA), *map(profile_dtype, dtypes)]
    )


def profile_source_files(df: DataFrame) -> DataFrame:
    """Count records, non-null fields and characters per source file of a string-typed table."""
    fields = array_compact(array(df.drop(SOURCE_FILE).columns))
    return df.groupBy(SOURCE_FILE).agg(
        count("*").alias("record_count"),
        F.sum(size(fields)).alias("filled_fields"),
        F.sum(length(array_join(fields, ""))).alias("characters"),
    )


def summarize_silver_tables(tables: Mapping[str, PathDataset]) -> DataFrame:
    """Summarize each silver table: row count, null and distinct visit IDs, total units and cost."""

    def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
        measures_df = df.to(StructType.fromDDL(MEASURES_SCHEMA))
        return measures_df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(col(VISIT_ID).isNull()).alias("null_ids"),
            F.count_distinct(VISIT_ID).alias("distinct_ids"),
            F.sum(QUANTITY).alias("units"),
            money_sum(COST).alias("cost"),
        )

    return union_all(
        summarize_table(name, table.read()) for name, table in tables.items()
    )


def _unpivot_typed_cells(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Unpivot to the `value_counts` layout, but with one row per cell and value types preserved."""
    columns = [(table, name, 0) for table, df in tables.items() for name in df.columns]
    zero_counts_df = create_literal_df(
        spark, "table_name string, column_name string, n int", columns
    )
    cell_dfs = [
        df.unpivot([], None, "column_name", "value").withColumns(
            {"table_name": lit(table), "n": lit(1)}
        )
        for table, df in tables.items()
    ]
    return union_all([zero_counts_df, *cell_dfs])
