"""Readers for CSV extracts whose headers vary between deliveries."""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    struct,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from cuffline.functions.names import extract_column_name
from cuffline.operators.joins import join_by_file
from cuffline.schema import build_string_schema
from cuffline.session import get_listing_settings, preferring
from cuffline.sources.filesystem import literal_glob
from cuffline.sources.layouts import (
    SOURCE_FILE,
    TOO_MANY_COLUMNS,
    HeaderLayouts,
    header_status,
)
from cuffline.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maps file name patterns, with * as a wildcard, to their target tables.
Manifest = Mapping[str, str]

# Matches one field and its trailing comma. Double-quoted fields may contain commas.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
VISIBLE_CHARACTER_PATTERN = r"[^\x00-\x20]"

HASH_AGG_FALLBACK_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
MAX_FILES_PER_TASK = 10_000


def is_blank(line: Column) -> Column:
    """Check whether the CSV reader would skip the line as blank."""
    return ~line.rlike(VISIBLE_CHARACTER_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    terminated_line = concat(rtrim(line, lit("\r")), lit(","))
    return regexp_extract_all(terminated_line, lit(CSV_FIELD_PATTERN), 1)


def header_names(line: Column) -> Column:
    """Parse a header line into normalized column names."""
    return transform(
        split_fields(line),
        lambda field: extract_column_name(
            regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
        ),
    )


def read_uniform_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ","
) -> DataFrame:
    """Read CSV files that share one header, as raw strings unless a schema is given.

    Spark cannot split files in multiLine mode, so it is used only for files whose quoted values
    span lines. A file with a stray quote is logged with a warning and read line by line, so that
    the quote cannot pull subsequent records into one field.
    """
    options = {"sep": sep, "header": True, "escape": '"'}
    single_line_df = spark.read.csv(path, schema, **options)
    multiline_files = _find_multiline_files(spark, path, sep)
    if not multiline_files:
        return single_line_df
    paths = [literal_glob(unquote(file)) for file in multiline_files]
    multiline_df = spark.read.csv(
        paths, single_line_df.schema, multiLine=True, **options
    )
    return multiline_df.union(
        single_line_df.filter(~col("_metadata.file_path").isin(multiline_files))
    )


def manifest_entry_index(manifest: Manifest, encoded_name: Column) -> Column:
    """Return the index of the first manifest entry matching a URL-encoded file name, or null."""
    name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    patterns = [".*".join(map(re.escape, entry.split("*"))) for entry in manifest]
    matches = [
        when(name.rlike(rf"(?s)^{p}\z"), index) for index, p in enumerate(patterns)
    ]
    return coalesce(*matches)


class CsvExtractReader:
    """Reads the CSV files that match a manifest, searching the given paths recursively.

    Files are split by line, so a very large file is read by many tasks. One pass finds each
    file's header; the records of all files for a table are then read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        manifest: Manifest,
        scratch_folder: str | None = None,
    ):
        self._spark = spark
        self._paths = list(paths)
        globs = ["*".join(map(literal_glob, entry.split("*"))) for entry in manifest]
        self._options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": "{" + ",".join(globs) + "}",
            "lineSep": "\n",
        }
        self._manifest = manifest
        with preferring(spark, {HASH_AGG_FALLBACK_CONF: str(MAX_FILES_PER_TASK)}):
            self.layouts = HeaderLayouts(
                materialize(self._read_headers(), scratch_folder), [SOURCE_FILE]
            )

    def rejected(self) -> DataFrame:
        """Return the rejected files with their rejection reason and header line."""
        return self.layouts.rejected.select(
            col(SOURCE_FILE).alias("source_file"),
            col("status").alias("reason"),
            "header",
        )

    def records(self, target: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the records from a target table's accepted files, each with its source file.

        `columns` defaults to the union of the column names in those files' headers.
        """
        header_columns = self.layouts.columns.get(target, [])
        fields = array(self._by_position.columns[: len(header_columns) + 1]).cast(
            "array<string>"
        )
        records_df = (
            self._by_position.filter(self._target(col("_metadata.file_name")) == target)
            .select(
                col("_metadata.file_path").alias(SOURCE_FILE), fields.alias("fields")
            )
            .withColumn("fields", _strip_carriage_return(col("fields")))
        )

        def join_records(files_df: DataFrame) -> DataFrame:
            return join_by_file(
                records_df, files_df.select(SOURCE_FILE, "positions"), SOURCE_FILE
            )

        return self.layouts.name_fields(
            target, header_columns if columns is None else columns, join_records
        )

    def _target(self, file_name: Column) -> Column:
        targets = lit(list(self._manifest.values()))
        return get(targets, manifest_entry_index(self._manifest, file_name))

    @cached_property
    def _by_position(self) -> DataFrame:
        """All records, read with a positional schema two fields wider than the widest table.

        The first extra field marks the end of a line. The second is never selected, which makes
        Spark pad short records rather than take its slow path for malformed ones.
        """
        num_fields = max(map(len, self.layouts.columns.values()), default=0) + 2
        reader = self._spark.read.schema(
            build_string_schema(f"_c{i}" for i in range(num_fields))
        )
        with preferring(self._spark, get_listing_settings(self._spark)):
            records_df = reader.options(**self._options).csv(
                self._paths, header=True, escape='"'
            )
        if not self.layouts.has_wide_files:
            return records_df
        # The parser fails on lines with too many columns, so prune those files from the scan.
        wide_files = (
            self.layouts.files.filter(col("status") == TOO_MANY_COLUMNS)
            .select(SOURCE_FILE)
            .collect()
        )
        return records_df.filter(
            ~col("_metadata.file_path").isin([path for (path,) in wide_files])
        )

    def _read_headers(self) -> DataFrame:
        """Read the first non-blank line of each file. Each task keeps only one line per file.

        Aggregating strings would sort all lines; `collect_set` makes Spark use hash aggregation.
        """
        with preferring(self._spark, get_listing_settings(self._spark)):
            lines_df = self._spark.read.options(**self._options).text(self._paths)
        line_with_position = struct(
            "_metadata.file_block_start", monotonically_increasing_id(), "value"
        )
        return (
            lines_df.filter(~is_blank(col("value")))
            .select(
                "_metadata.file_path",
                "_metadata.file_name",
                line_with_position.alias("line"),
            )
            .groupBy(col("file_path").alias(SOURCE_FILE))
            .agg(
                F.min("line")["value"].alias("header"),
                collect_set("file_name")[0].alias("file_name"),
            )
            .withColumn("target", self._target(col("file_name")))
            .withColumn("names", header_names(col("header")))
            .withColumn("status", header_status(col("names")))
        )


def _find_multiline_files(spark: SparkSession, path: str, sep: str) -> list[str]:
    """Find files whose lines with an odd quote count alternately open and close a quoted value."""
    line, sep_pattern = col("value"), re.escape(sep)
    content_pattern = '[^"]*+(?:""[^"]*+)*+'
    opens_quote = line.rlike(rf'(?:^|{sep_pattern})"{content_pattern}\z')
    closes_quote = line.rlike(rf'^{content_pattern}"(?:{sep_pattern}|\z)')
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    row_number = F.row_number().over(Window.partitionBy("file_path").orderBy("place"))
    file_checks = (
        spark.read.text(path)
        .filter(quote_count % 2 == 1)
        .select(
            "_metadata.file_path",
            position.alias("place"),
            array(closes_quote, opens_quote).alias("roles"),
        )
        .withColumn("fits", get("roles", row_number % 2))
        .groupBy("file_path")
        .agg(bool_and("fits") & (count("*") % 2 == 0))
        .collect()
    )
    if malformed_files := [
        file for file, is_balanced in file_checks if not is_balanced
    ]:
        log.warning(
            "files with a stray quote are read line by line: %s",
            ", ".join(malformed_files),
        )
    return [file for file, is_balanced in file_checks if is_balanced]


def _strip_carriage_return(fields: Column) -> Column:
    """Strip the trailing CR left in the last field when CRLF lines are split on LF."""

    def strip_field(value: Column, position: Column) -> Column:
        ends_line = value.endswith("\r") & get(fields, position + 1).isNull()
        stripped = when(value != "\r", left(value, length(value) - 1))
        return when(ends_line, stripped).otherwise(value)

    return transform(fields, strip_field)
