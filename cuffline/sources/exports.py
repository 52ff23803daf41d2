"""CSV exports for analysts who work outside Spark."""

import shutil
from collections.abc import Sequence
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cuffline.sources.datasets import create_literal_df
from cuffline.sources.filesystem import MARK_SUCCESS_CONF, SUCCESS_MARKER, FileSystem

# Escape embedded quotes by doubling them, as spreadsheets, pandas and R expect.
CSV_DIALECT = {"escape": '"', "encoding": "UTF-8", "lineSep": "\n"}
EXPORT_FILE = "data.csv"


def export_csv(
    df: DataFrame, folder: str, single_file: bool = True, sep: str = ","
) -> None:
    """Write a CSV export with a header, overwriting the previous one. String values are trimmed.

    For single-file output, the executors write part files in parallel. HDFS then concatenates them
    by relinking blocks; on a mounted disk the executors copy them into the target, also in
    parallel. Object stores support neither, so a single task writes the file; pass
    `single_file=False` if the data is too large for one task.
    """
    options = {**CSV_DIALECT, "sep": sep}
    fs = FileSystem(df.sparkSession, folder)
    if single_file and (fs.is_mounted or fs.can_concatenate(folder)):
        _export_concatenated(df, fs, folder, options)
    else:
        output_df = df.repartition(1) if single_file else df
        output_df.write.options(**options).option(MARK_SUCCESS_CONF, True).csv(
            folder, mode="overwrite", header=True
        )


def _export_concatenated(
    df: DataFrame, fs: FileSystem, folder: str, options: dict
) -> None:
    header_writer = (
        df.limit(0).write.options(**options).option(MARK_SUCCESS_CONF, False)
    )
    header_writer.csv(folder, mode="overwrite", header=True)
    (header_file,) = fs.visible_names(folder)
    with fs.temporary_folder(folder, "_parts") as temp_dir:
        df.write.options(**options).csv(temp_dir, mode="append")
        parts = [
            f"{temp_dir}/{name}"
            for name in ["header", *sorted(fs.visible_names(temp_dir))]
        ]
        fs.move(f"{folder}/{header_file}", parts[0])
        merged_path = f"{temp_dir}/{EXPORT_FILE}"
        if fs.is_mounted:
            *sources, target = map(fs.mounted_path, [*parts, merged_path])
            _concatenate_parts(df.sparkSession, sources, target)
        else:
            fs.concatenate(parts, merged_path)
        fs.move(merged_path, f"{folder}/{EXPORT_FILE}")
    fs.write_text(f"{folder}/{SUCCESS_MARKER}", "")


def _concatenate_parts(
    spark: SparkSession, parts: Sequence[Path], target: Path
) -> None:
    """Copy each part file to a fixed offset in the target, so that task retries are idempotent."""
    offsets = accumulate((part.stat().st_size for part in parts), initial=0)
    target.touch()

    def copy_parts(batches):
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source_file, open(
                    target, "r+b"
                ) as target_file:
                    target_file.seek(part["offset"])
                    shutil.copyfileobj(source_file, target_file)
            yield batch

    parts_df = create_literal_df(
        spark, "path string, offset bigint", zip(map(str, parts), offsets)
    )
    parts_df.mapInArrow(copy_parts, parts_df.schema).write.format("noop").mode(
        "append"
    ).save()
