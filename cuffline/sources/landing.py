"""Restore delivered files from the archive tables to a landing folder.

Each file is written to `<landing>/<archive id>/<file name>` to preserve the lineage of its rows.
"""

import re
import uuid
from functools import partial

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, element_at, lit, regexp_replace, split

from cuffline.session import run_concurrently
from cuffline.sources.datasets import read_extract_files, read_workbook_files
from cuffline.sources.scratch import create_scratch_folder

# File names are sanitized to prevent path traversal and keep them visible to Spark in any locale.
UNSAFE_FILE_NAME_PATTERN = r"^[._]|^\z|[^\w .()-]"


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Write a data directory's archived text files and workbooks to a new landing folder."""
    landing = create_scratch_folder(spark, "landing")
    run_concurrently(
        spark,
        [
            partial(restore_extracts, read_extract_files(spark, data_dir), landing),
            partial(restore_workbooks, read_workbook_files(spark, data_dir), landing),
        ],
    )
    return landing


def restore_extracts(files: DataFrame, landing: str) -> None:
    """Write archived text files, given as (file_id, file_name, content), to a landing folder."""
    _write_files(files, "file_id", col("file_name"), landing)


def restore_workbooks(files: DataFrame, landing: str) -> None:
    """Write archived workbooks, given as (delivery_id, file_name, content), to a landing folder."""
    name_expr = concat(regexp_replace("file_name", r"(?i)\.xlsx\z", ""), lit(".xlsx"))
    _write_files(files, "delivery_id", name_expr, landing)


def archive_id(path_column: str) -> Column:
    """Extract the archive id from a restored file's path."""
    return element_at(split(path_column, "/"), -2).try_cast("bigint")


def _write_files(
    files: DataFrame, id_column: str, name_expr: Column, landing: str
) -> None:
    uri = re.sub(r"^s3[an]:", "s3:", landing)

    def write_batches(batches):
        if uri.startswith("file:"):
            fs = pyarrow.fs.LocalFileSystem()
            root = uri.removeprefix("file:")
        else:
            fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for source_id, file_name, content in zip(*batch.columns):
                folder = f"{root}/{source_id.as_py()}"
                # Write a hidden temp file, then rename it, so retries never expose a partial file.
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                fs.create_dir(folder)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{folder}/{file_name.as_py()}")
            yield batch.select([id_column])

    contents_df = files.select(
        id_column,
        regexp_replace(name_expr, UNSAFE_FILE_NAME_PATTERN, "-").alias("file_name"),
        col("content").cast("binary"),
    )
    contents_df.mapInArrow(write_batches, f"{id_column} bigint").write.format(
        "noop"
    ).mode("append").save()
