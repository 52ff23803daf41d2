"""Union files with differing headers by column name.

Files are read by position in a single scan. Each file's layout, the array of its normalized header
names, then maps column names to field positions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from cuffline.sources.scratch import materialize

# Lineage columns for bronze rows. These names cannot collide with a normalized header name.
SOURCE_FILE = "source-file"
SOURCE_ROW = "source-row"

ACCEPTED = "accepted"
BAD_HEADER = "bad_header"
TOO_MANY_COLUMNS = "too_many_columns"

MAX_COLUMNS = 10_000


def header_status(names: Column) -> Column:
    """Return bad_header if normalized names are missing, empty or duplicated, else accepted."""
    distinct_names = array_except(names, lit([""]))
    is_valid = (size(names) > 0) & (size(distinct_names) == size(names))
    return when(is_valid, ACCEPTED).otherwise(BAD_HEADER)


class HeaderLayouts:
    """Tracks the file headers in one load and the merged `columns` of each target table.

    `files` is a materialized DataFrame of each file's key, `target`, header `names` and `status`.
    If the merged headers exceed MAX_COLUMNS, the widest files are rejected and the rest are loaded.
    """

    def __init__(self, files: DataFrame, key_columns: Sequence[str]):
        self.files = files
        target_columns = self._names()
        self.has_wide_files = len(target_columns) > MAX_COLUMNS
        if self.has_wide_files:
            self.files = materialize(self._rejecting_widest(list(key_columns)))
            target_columns = self._names()
        self.columns: dict[str, list[str]] = {}
        for target, name, _ in target_columns:
            self.columns.setdefault(target, []).append(name)

    @property
    def accepted(self) -> DataFrame:
        return self.files.filter(col("status") == ACCEPTED)

    @property
    def rejected(self) -> DataFrame:
        return self.files.filter(col("status") != ACCEPTED)

    def name_fields(
        self,
        target: str,
        columns: Sequence[str],
        join_records: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Map a target's positional fields to named columns, using null where a file lacks one.

        `join_records` joins the records, each with a `fields` array, to the given file metadata.
        """
        positions_sql = ", ".join(
            f"int(array_position(names, '{name}')) - 1" for name in columns
        )
        files_df = self.accepted.filter(col("target") == target)
        records_df = join_records(
            files_df.withColumn("positions", expr(f"array({positions_sql})"))
        )
        field_exprs = [
            f"get(fields, positions[{i}]) AS `{name}`" for i, name in enumerate(columns)
        ]
        lineage_exprs = [
            f"`{name}`"
            for name in (SOURCE_FILE, SOURCE_ROW)
            if name in records_df.columns
        ]
        return records_df.selectExpr(*field_exprs, *lineage_exprs)

    def _names(self) -> list[tuple[str, str, int]]:
        """Collect each target's column names, ordered by their earliest position in any header."""
        return (
            self.accepted.select(
                "target", posexplode("names").alias("position", "name")
            )
            .groupBy("target", "name")
            .agg(F.min("position").alias("position"))
            .orderBy("target", "position", "name")
            .take(MAX_COLUMNS + 1)
        )

    def _rejecting_widest(self, key_columns: list[str]) -> DataFrame:
        columns_df = self.accepted.select(
            *key_columns,
            "target",
            size("names").alias("width"),
            explode("names").alias("name"),
        )
        allowed_df = (
            columns_df.groupBy("target", "name")
            .agg(F.min("width").alias("narrowest"), count("*").alias("files"))
            .orderBy("narrowest", desc("files"), "target", "name")
            .limit(MAX_COLUMNS)
        )
        excess_counts_df = (
            columns_df.join(allowed_df, ["target", "name"], "left_anti")
            .groupBy(key_columns)
            .count()
        )
        status = when(col("count") > 0, TOO_MANY_COLUMNS).otherwise(col("status"))
        return (
            self.files.join(excess_counts_df, key_columns, "left")
            .withColumn("status", status)
            .drop("count")
        )
