"""Warehouse storage: datasets under one root directory, most of them registered as tables."""

import atexit
import re
import string
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cuffline.session import run_concurrently
from cuffline.sources.filesystem import MARK_SUCCESS_CONF, FileSystem
from cuffline.sources.scratch import create_scratch_folder

# Built-in Spark formats that embed the schema in their files.
FILE_FORMATS = ("parquet", "orc")

# Characters that would allow path traversal, hide a directory from Spark or act as a glob.
UNSAFE_NAME_PATTERN = re.compile(r"^[._]|[\x00-\x1f/\\:%*?=,\[\]{}]")


class SchemaMismatchError(ValueError):
    """Raised when incoming columns or types do not match the target table's schema."""


def safe_name(name: str, ascii_only: bool = False) -> str:
    """Escape a name as a single, non-hidden path segment. Distinct names never collide."""
    escaped = (
        UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", name) or "%"
    )
    return quote(escaped, safe=string.printable) if ascii_only else escaped


class PathDataset:
    """A dataset addressed by its path."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format

    def exists(self) -> bool:
        return any(FileSystem(self.spark, self.path).visible_names(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, self.file_format)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the data and schema, and return a DataFrame over the written files."""
        self._writer(df, partition_by, "static").save(self.path)
        if partition_by and not self.exists():
            # Spark writes no partitions for an empty DataFrame, so the schema would be lost.
            empty_df = df.drop(partition_by).limit(0)
            empty_df.write.save(f"{self.path}/{partition_by}=0", self.file_format)
        return self.spark.read.schema(df.schema).load(self.path, self.file_format)

    def replace_partitions(self, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark commits partitions only after every task has succeeded, so `df` may be derived from
        this same dataset. The commit deletes each old partition before moving the new one into
        place, so a write that fails during the commit must be retried.
        """
        if self.exists():
            self.require_schema(df)
            self._writer(df, partition_by, "dynamic").save(self.path)
            self._partitions_changed()
        else:
            self.replace(df, partition_by)

    def partition_values(self, partition_by: str) -> list[str]:
        """Return the values of the partitions that contain files."""
        fs = FileSystem(self.spark, self.path)
        prefix = f"{partition_by}="
        return [
            name.removeprefix(prefix)
            for name in fs.visible_names(self.path)
            if name.startswith(prefix) and any(fs.visible_names(f"{self.path}/{name}"))
        ]

    def clear(self) -> None:
        """Truncate the dataset with an empty partitioned overwrite, which leaves no data files."""
        self._writer(
            self.spark.range(0).selectExpr("id", "id AS part"), "part", "static"
        ).save(self.path)

    def clear_partitions(self, partition_by: str, values: Iterable[object]) -> None:
        partitions = [
            PathDataset(self.spark, f"{self.path}/{partition_by}={value}")
            for value in values
        ]
        run_concurrently(self.spark, [partition.clear for partition in partitions])
        self._partitions_changed()

    def require_schema(self, df: DataFrame) -> None:
        """Raise if the stored data's column names or types differ from those of `df`."""
        if self.exists() and (mismatches := set(self.read().dtypes) ^ set(df.dtypes)):
            names = sorted({name for name, _ in mismatches})
            raise SchemaMismatchError(
                f"columns {names} differ from those stored in {self.path}"
            )

    def _partitions_changed(self) -> None:
        self.spark.catalog.refreshByPath(self.path)

    def _writer(
        self, df: DataFrame, partition_by: str | None, overwrite_mode: str
    ) -> DataFrameWriter:
        writer = (
            df.write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .option(MARK_SUCCESS_CONF, True)
        )
        return writer.partitionBy(partition_by) if partition_by else writer


class Table(PathDataset):
    """A dataset that is also registered as a table in the session catalog."""

    def __init__(
        self, spark: SparkSession, path: str, name: str, file_format: str = "parquet"
    ):
        super().__init__(spark, path, file_format)
        self.name = name

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if an in-memory catalog lost it."""
        if self.spark.catalog.tableExists(self.name):
            return True
        first_entry = next(
            FileSystem(self.spark, self.path).visible_names(self.path), None
        )
        if first_entry is None:
            return False
        self.spark.catalog.createTable(self.name, self.path, self.file_format)
        if "=" in first_entry:
            self._partitions_changed()
        return True

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"table {self.name} has not been stored in {self.path}"
            )
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        self._writer(df, partition_by, "static").option("path", self.path).saveAsTable(
            self.name
        )
        return self.spark.table(self.name)

    def _partitions_changed(self) -> None:
        self.spark.catalog.recoverPartitions(self.name)


class Warehouse:
    """A database and the root directory for its tables, exports and streaming checkpoints.

    All tables and path-based datasets are stored in `file_format`.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.file_format = file_format
        self.database = _validate_identifier(database)
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location",
            args={"location": self.path("tables")},
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, file_format: str = "parquet"
    ) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, removed when the application exits."""
        root = create_scratch_folder(spark, "warehouse")
        warehouse = cls(spark, f"cuffline_{uuid.uuid4().hex}", root, file_format)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_temporary_database, warehouse.database)
        return warehouse

    def path(self, *segments: str) -> str:
        """Build a path under the root, escaping untrusted segments to prevent path traversal."""
        return "/".join(
            [
                self.root,
                *(safe_name(segment, self.files.ascii_only) for segment in segments),
            ]
        )

    def table(self, name: str) -> Table:
        full_name = f"{self.database}.{_validate_identifier(name)}"
        return Table(self.spark, self.path("tables", name), full_name, self.file_format)

    def folder(self, layer: str, name: str) -> PathDataset:
        return PathDataset(self.spark, self.path(layer, name), self.file_format)

    def replace_tables(
        self, dfs_by_table: Mapping[str, DataFrame]
    ) -> Mapping[str, Table]:
        """Overwrite the data and schema of multiple tables concurrently."""
        tables = {name: self.table(name) for name in dfs_by_table}
        writes = [
            partial(tables[name].replace, df) for name, df in dfs_by_table.items()
        ]
        run_concurrently(self.spark, writes)
        return tables

    def register(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table without copying it."""
        location = FileSystem(self.spark, path).qualified(path)
        self.spark.catalog.createTable(
            self.table(name).name, location, "parquet", schema
        )

    def publish_view(self, name: str, table: str) -> DataFrame:
        """Create or replace a persistent view over a table and return it as a DataFrame."""
        view = f"{self.database}.{_validate_identifier(name)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self.table(table).name}"
        )
        return self.spark.table(view)


def _drop_temporary_database(database: str) -> None:
    if spark := SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name
