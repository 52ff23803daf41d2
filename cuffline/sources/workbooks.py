"""Read the worksheets of delivered Excel workbooks as tables."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    inline,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cuffline.functions.parsing import or_default
from cuffline.operators.joins import broadcast_if_small
from cuffline.session import get_listing_settings, preferring
from cuffline.sources import xlsx
from cuffline.sources.filesystem import FileSystem
from cuffline.sources.layouts import (
    SOURCE_FILE,
    SOURCE_ROW,
    HeaderLayouts,
    header_status,
)
from cuffline.sources.scratch import materialize

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

NameRule = Callable[[Column], Column]

SHEET_KEY = (SOURCE_FILE, "sheet_no")
HEADER_ROW = 1
UNREADABLE = "unreadable"


class WorkbookReader:
    """Reader for all .xlsx files under a directory. Files are decoded once, in parallel.

    `target_name_fn` maps a sheet name to its target table and `column_name_fn` normalizes its
    headers. Sheets with the same target are unioned by column name.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        target_name_fn: NameRule,
        column_name_fn: NameRule,
    ):
        FileSystem(spark, landing).require_visible(landing, ["*.xlsx", "*.XLSX"])
        with preferring(spark, get_listing_settings(spark)):
            files_df = spark.read.load(
                landing,
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter="*.{xlsx,XLSX}",
            )
        rows_df = materialize(
            files_df.select("path", "content")
            .mapInArrow(xlsx.decode_workbooks, from_arrow_schema(xlsx.SHEET_ROW_SCHEMA))
            .withColumnsRenamed(
                {"path": SOURCE_FILE, "row_no": SOURCE_ROW, "cells": "fields"}
            )
        )
        self._body = rows_df.where(col(SOURCE_ROW) > HEADER_ROW)
        header = F.max(when(col(SOURCE_ROW) == HEADER_ROW, col("fields.text")))
        column_names = transform(
            "header", lambda text: column_name_fn(or_default(text, ""))
        )
        status = when(col("error").isNull(), header_status(col("names")))
        sheets_df = materialize(
            rows_df.groupBy(*SHEET_KEY, "sheet", "error")
            .agg(header.alias("header"))
            .withColumns(
                {"target": target_name_fn(col("sheet")), "names": column_names}
            )
            .withColumn("status", status.otherwise(UNREADABLE))
        )
        self._layouts = HeaderLayouts(sheets_df, SHEET_KEY)
        self.columns = self._layouts.columns

    def rejected(self) -> DataFrame:
        """Return the unreadable workbooks and the sheets with an invalid header."""
        return self._layouts.rejected.select(
            col(SOURCE_FILE).alias("source_file"),
            "sheet",
            col("status").alias("reason"),
            coalesce("error", array_join("header", ",", "")).alias("detail"),
        )

    def text_rows(self, target: str) -> DataFrame:
        """Return the target's rows with cell values as raw strings and blanks as null."""
        return self._cells(target).withColumns(
            {name: col(name)["text"] for name in self.columns[target]}
        )

    def typed_rows(self, target: str) -> DataFrame:
        """Return the target's rows, casting each column to the narrowest type that fits it."""
        return self._cells(target).withColumns(
            {
                name: _cast_cell(col(name), self._types[target, name])
                for name in self.columns[target]
            }
        )

    @cached_property
    def _types(self) -> Mapping[tuple[str, str], str]:
        """Data types keyed by (target, column), inferred in a single pass over all cells."""
        layouts_df = broadcast_if_small(
            self._layouts.accepted.select(*SHEET_KEY, "target", "names")
        )
        types_df = (
            self._body.join(layouts_df, list(SHEET_KEY))
            .select(
                "target", inline(arrays_zip("names", "fields")).alias("name", "cell")
            )
            .groupBy("target", "name")
            .agg(_infer_column_type(col("cell")))
        )
        inferred_types = {
            (target, name): data_type for target, name, data_type in types_df.collect()
        }
        return defaultdict(lambda: "string", inferred_types)

    def _cells(self, target: str) -> DataFrame:
        def join_positions(sheets_df: DataFrame) -> DataFrame:
            positions_df = broadcast_if_small(sheets_df.select(*SHEET_KEY, "positions"))
            return self._body.join(positions_df, list(SHEET_KEY))

        return self._layouts.name_fields(target, self.columns[target], join_positions)


def _infer_column_type(cell: Column) -> Column:
    """Build an aggregate that infers a column's type. Numeric-looking text stays a string."""
    is_integer = _cast_cell(cell, "bigint").eqNullSafe(_cast_cell(cell, "double"))
    return (
        when(bool_and(cell["is_number"] & is_integer), "bigint")
        .when(bool_and(cell["is_number"]), "double")
        .otherwise("string")
    )


def _cast_cell(cell: Column, data_type: str) -> Column:
    # Integers may be stored as 1.0 or 1E3, so cast via decimal to avoid losing precision.
    value = (
        cell["text"].try_cast("decimal(19, 0)")
        if data_type == "bigint"
        else cell["text"]
    )
    return value.try_cast(data_type)
