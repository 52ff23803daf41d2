"""Join and union helpers for large, skewed inputs."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from cuffline.functions.parsing import or_default
from cuffline.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Skip the sizing job for files that would fit the limit even at this compression ratio.
MAX_COMPRESSION_RATIO = 500

# Inputs up to this size on disk fit easily in one task and are not sampled for skew.
UNSALTED_BYTES = 2 * 1024 * 1024
SAMPLED_SHARE = 0.001
ROWS_PER_SALT = 20_000
MAX_HOT_KEYS = 10_000

SALT = "_salt"
SALT_COUNT = "_salts"
TASK = "_task"


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether a file-backed DataFrame is small enough to broadcast.

    File sizes understate the uncompressed size, so borderline inputs are measured as JSON.
    """
    file_bytes = _estimate_size_bytes(rows)
    return file_bytes * MAX_COMPRESSION_RATIO <= limit_bytes or (
        file_bytes <= limit_bytes and _compute_json_size_bytes(rows) <= limit_bytes
    )


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Hint a broadcast join if a file-backed DataFrame fits the limit, else a sort-merge join."""
    return broadcast(rows) if fits_broadcast(rows, limit_bytes) else rows.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def salted_join(
    rows: DataFrame,
    *lookups: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to lookup tables that have few rows per key.

    Hot keys are detected by sampling. Their rows are spread over several salts, and their lookup
    rows are replicated for each salt. Without hot keys this is a plain join, which reuses the
    lookups' partitioning. Adaptive query execution is no substitute: it cannot split a join with
    an aggregate, and it detects skew by byte size, which misses highly compressible duplicates.

    If `rows` is expensive to compute, pass its file-backed source as `sampled`.
    """
    keys = list(on)
    hot_keys = _find_hot_keys(rows if sampled is None else sampled, keys)
    if hot_keys is not None:
        rows = _assign_salts(rows, hot_keys)
        lookups = [_replicate_across_salts(lookup, hot_keys) for lookup in lookups]
        keys.append(SALT)
    for lookup in lookups:
        if nulls_match:
            rows = null_safe_join(rows, lookup, keys, how)
        else:
            rows = rows.join(lookup, keys, how)
    return rows.drop(SALT)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    A hot key's rows are split into buckets on each side, and each pair of left and right buckets
    gets its own salt. A key's salts are assigned to consecutive partitions, since hash
    partitioning could put several in the same one. Null keys never match.
    """
    keys = list(on)
    left = left.dropna(subset=keys)
    right = right.dropna(subset=keys)
    hot_left = _find_hot_keys(left, keys)
    hot_right = _find_hot_keys(right, keys)
    if hot_left is None and hot_right is None:
        return left.join(right, keys)
    if hot_left is not None:
        left = _assign_salts(left, hot_left)
        right = _replicate_across_salts(right, hot_left)
    if hot_right is not None:
        left = _replicate_across_salts(left, hot_right)
        right = _assign_salts(right, hot_right)

    num_partitions = get_shuffle_partitions(left.sparkSession)
    # Cast to string so that int and long keys hash to the same value on both sides.
    key_hash = F.hash(*[col(key).cast("string") for key in keys])
    partition_id = pmod(key_hash + col(SALT), lit(num_partitions)).cast("int")

    def repartition(rows: DataFrame) -> DataFrame:
        return rows.withColumn(TASK, partition_id).repartitionById(num_partitions, TASK)

    return (
        repartition(left).join(repartition(right), [*keys, SALT, TASK]).drop(SALT, TASK)
    )


def code_join(
    rows: DataFrame, catalog: DataFrame, code: str, how: str = "inner"
) -> DataFrame:
    """Join to a file-backed catalog with few rows per code; broadcast it or salt the hot codes."""
    if fits_broadcast(catalog, BROADCAST_LIMIT_BYTES):
        return rows.join(broadcast(catalog), code, how)
    return salted_join(rows, catalog.hint("merge"), on=[code], how=how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join to a file-backed lookup with unique keys; broadcast if small, else salted."""
    if fits_broadcast(lookup, BROADCAST_LIMIT_BYTES):
        return null_safe_join(rows, broadcast(lookup), on, how)
    return salted_join(rows, lookup, on=on, how=how, nulls_match=True)


def join_by_file(rows: DataFrame, metadata: DataFrame, path: str) -> DataFrame:
    """Join scanned rows to stored per-file metadata without shuffling the rows.

    Files are hashed into enough buckets for each bucket's metadata to be broadcast. If `path` is
    the scan's file path column, Spark prunes files by it and still reads each file only once.
    """
    can_broadcast = fits_broadcast(metadata, BROADCAST_LIMIT_BYTES)
    num_buckets = (
        1
        if can_broadcast
        else math.ceil(2 * _compute_json_size_bytes(metadata) / BROADCAST_LIMIT_BYTES)
        + 1
    )
    bucket = pmod(xxhash64(path), lit(num_buckets))
    return union_all(
        rows.filter(bucket == bucket_id).join(
            broadcast(metadata.filter(bucket == bucket_id)), path
        )
        for bucket_id in range(num_buckets)
    )


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in `other`, without fan-out. Null keys never match."""
    return salted_join(rows, other.select(key).distinct(), on=[key], how="left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that need multiple salts with their salt counts, or None if none do.

    Only the MAX_HOT_KEYS most frequent keys are returned, which bounds the broadcast size. Any
    other key is joined unsalted and accounts for less than 1 / MAX_HOT_KEYS of the sampled rows.
    """
    if _estimate_size_bytes(rows) <= UNSALTED_BYTES:
        return None
    salt_count = ceil(count("*") / (SAMPLED_SHARE * ROWS_PER_SALT))
    hot_keys = (
        rows.select(*keys)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(*keys)
        .agg(salt_count.alias(SALT_COUNT))
        .filter(col(SALT_COUNT) > 1)
        .orderBy(desc(SALT_COUNT))
        .limit(MAX_HOT_KEYS)
        .withColumn(
            SALT_COUNT,
            least(SALT_COUNT, lit(get_shuffle_partitions(rows.sparkSession))),
        )
        .toArrow()
    )
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _assign_salts(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    return _with_salt(
        rows, hot_keys, pmod(spark_partition_id(), or_default(SALT_COUNT, 1))
    )


def _replicate_across_salts(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return _with_salt(
        rows, hot_keys, explode(sequence(lit(0), or_default(SALT_COUNT, 1) - 1))
    )


def _with_salt(rows: DataFrame, hot_keys: DataFrame, salt: Column) -> DataFrame:
    """Add the salt column, subdividing any existing salt so that values stay contiguous."""
    offset = col(SALT) * or_default(SALT_COUNT, 1) if SALT in rows.columns else lit(0)
    joined = null_safe_join(
        rows, broadcast_if_small(hot_keys), hot_keys.drop(SALT_COUNT).columns, "left"
    )
    salted = joined.withColumn("_part", salt)
    return salted.withColumn(SALT, offset + col("_part")).drop(SALT_COUNT, "_part")


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on source file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _compute_json_size_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
