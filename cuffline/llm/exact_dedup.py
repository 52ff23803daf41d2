"""Whitespace-insensitive exact deduplication using an extendible-hash index, in pure Spark SQL."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
)

from cuffline.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_sort_fields,
    select_keyed_texts,
    salted_join_groups,
    deduplicate_by_decisions,
)
from cuffline.llm.hash_index import HashIndex, IndexLayout, build_index
from cuffline.operators.joins import broadcast_if_small, null_safe_join
from cuffline.sources.scratch import materialize, create_scratch_folder

WHITESPACE = " \n\t\x0b\x0c\r"


def remove_whitespace(text: Column) -> Column:
    """Remove spaces and the control characters from tab to carriage return. Null becomes empty."""
    non_null_text = coalesce(text, lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, non_null_text)


def find_exact_duplicates(
    docs: DataFrame,
    index_folder: str | None = None,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    Texts are duplicates if they are byte-identical after whitespace removal; `text_sha256` is the
    digest of that normalized text. In each group the row with the most code points is `kept`, with
    ties broken by lowest id, and `keep_id` is its id. The index is written to `index_folder`, which
    must be new, or by default to the shared scratch folder.

    Null, empty and blank texts form one group. Texts are compared in full at any length. Null ids
    sort last. Identical rows each count towards `group_size`, and only one of them is `kept`.
    """
    key = col("key")
    normalized = select_keyed_texts(docs).withColumn(
        "key", remove_whitespace(col("text"))
    )
    entries = materialize(
        normalized.select(
            *DOC_KEY_COLUMNS,
            coalesce(length("text"), lit(0)).alias("n_chars"),
            layout.hash(key).alias("hash"),
            octet_length(key).alias("key_bytes"),
            monotonically_increasing_id().alias("row"),
        )
    )
    folder = index_folder or create_scratch_folder(docs.sparkSession, "index")
    index = build_index(normalized.select(key), entries, folder, layout)

    indexed_entries = _with_chain_position(entries, normalized, index, layout)
    sort_key = struct(
        (-col("n_chars")).alias("shortness"), *doc_key_sort_fields(), "row"
    )
    groups = (
        indexed_entries.groupBy("hash", "link")
        .agg(F.min(sort_key).alias("keeper"), count("*").alias("members"))
        .join(index.chains.select("hash", "link", "sha256"), ["hash", "link"])
    )
    return salted_join_groups(indexed_entries, groups, ["hash", "link"], "row").select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        col("members").alias("group_size"),
        (col("row") == col("keeper.row")).alias("kept"),
        col("sha256").alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their columns."""
    return deduplicate_by_decisions(docs, find_exact_duplicates(docs, **options))


def _with_chain_position(
    entries: DataFrame, normalized: DataFrame, index: HashIndex, layout: IndexLayout
) -> DataFrame:
    """Add `link`, each entry's position in the collision chain for its hash.

    A chain of length one means the index build already verified that all keys with that hash are
    equal. Only rows with hash collisions are read again and matched on the full key.
    """
    collisions = index.chains.filter(col("key").isNotNull()).select(
        "hash", "key", "link"
    )
    if collisions.count() == 0:
        return entries.withColumn("link", lit(0))
    positions = materialize(
        normalized.withColumn("hash", layout.hash(col("key")))
        .join(broadcast_if_small(materialize(collisions)), ["hash", "key"])
        .select(*DOC_KEY_COLUMNS, "link")
        .distinct()
    )
    return null_safe_join(
        entries, broadcast_if_small(positions), DOC_KEY_COLUMNS, "left"
    ).fillna({"link": 0})
