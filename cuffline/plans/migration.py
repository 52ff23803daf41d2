"""Migrate tables to a warehouse with a different root path or file format."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count

from cuffline.functions.aggregates import checksum
from cuffline.session import run_concurrently
from cuffline.sources.warehouse import Warehouse


class CopyMismatchError(RuntimeError):
    """Raised when a copied table's schema or data differs from the source."""


def copy_tables(
    source: Warehouse, target: Warehouse, table_names: Iterable[str]
) -> None:
    """Copy the given tables and validate each copy's schema, row count and checksum."""

    def copy_table(name: str) -> None:
        source_df = source.table(name).read()
        target_df = target.table(name).replace(source_df)
        if target_df.dtypes != source_df.dtypes or _compute_fingerprint(
            target_df
        ) != _compute_fingerprint(source_df):
            raise CopyMismatchError(
                f"{name} changed when it was stored as {target.file_format}"
            )

    run_concurrently(source.spark, [partial(copy_table, name) for name in table_names])


def _compute_fingerprint(df: DataFrame) -> Row:
    return df.agg(count("*"), checksum(*df.columns)).first()
