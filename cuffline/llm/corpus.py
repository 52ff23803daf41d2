"""Document keys, and helpers for joining documents to per-document results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cuffline.session import get_shuffle_partitions
from cuffline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ("doc_id", "text_hash")
MIN_ROWS_PER_SALT = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, `text` and the given expressions, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def text_hash(text: Column) -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text.cast("string"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `text` and the document key (`doc_id`, `text_hash`), which only duplicates share."""
    return select_texts(docs, text_hash=text_hash(col("text")))


def doc_key_sort_fields() -> list[Column]:
    """Return struct fields that sort document keys by id, nulls last."""
    return [col("doc_id").isNull().alias("unnamed"), *map(col, DOC_KEY_COLUMNS)]


def join_on_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to materialized results by document key, dropping the right-side key columns.

    Results grow with the corpus, so they are never broadcast and the plan is the same at any scale.
    """
    join_condition = col("docs.doc_id").cast("long").eqNullSafe(col("found.doc_id")) & (
        text_hash(col("docs.text")) == col("found.text_hash")
    )
    joined = docs.alias("docs").join(
        results.hint("merge").alias("found"), join_condition, how
    )
    return joined.select(
        "docs.*", *[f"found.{name}" for name in results.drop(*DOC_KEY_COLUMNS).columns]
    )


def deduplicate_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one unchanged row per `kept` document key. `decisions` has one row per input row."""
    dropped_or_duplicated = materialize(
        decisions.groupBy(*DOC_KEY_COLUMNS)
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    unique_docs = join_on_doc_key(
        docs, dropped_or_duplicated.select(*DOC_KEY_COLUMNS), "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.filter("kept").select(*DOC_KEY_COLUMNS)
    if duplicate_keys.isEmpty():
        return unique_docs
    row_struct = struct("*")
    deduplicated = (
        join_on_doc_key(docs, duplicate_keys, "left_semi")
        .groupBy("doc_id", text_hash(col("text")))
        .agg(min_by(row_struct, xxhash64(to_json(row_struct))).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups`, which has one row per join key with its row count in `members`.

    A skewed key, with more than half a partition's share of the rows, is salted by column `salt_by`.
    There are fewer than two such keys per shuffle partition, which bounds their broadcast size.
    """
    groups = materialize(groups)
    total_rows = groups.agg(F.sum("members")).first()[0] or 0
    rows_per_salt = max(
        total_rows // (2 * get_shuffle_partitions(df.sparkSession)), MIN_ROWS_PER_SALT
    )
    n_salts = ceil(col("members") / rows_per_salt)
    hot_keys = groups.filter(n_salts > 1).select(*join_keys, n_salts.alias("salt"))
    salted = df.join(broadcast(hot_keys), list(join_keys), "left").withColumn(
        "salt", coalesce(pmod(xxhash64(salt_by), "salt"), lit(0))
    )
    replicated = groups.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*join_keys, "salt"], how).drop("salt")
