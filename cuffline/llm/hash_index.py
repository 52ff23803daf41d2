"""An extendible-hash index of strings on shared storage, built in pure Spark SQL.

A directory maps the leading bits of a key's hash to a bucket. While a bucket overflows, the
directory doubles and that bucket splits (Fagin, Nievergelt, Pippenger and Strong, "Extendible
Hashing", 1979). Each task owns a range of buckets. It compares its keys byte for byte, resolves
hash collisions by chaining, and writes its range in hash order.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cuffline.operators.joins import broadcast_if_small
from cuffline.session import get_shuffle_partitions
from cuffline.sources.scratch import IterationCheckpointer, materialize

HASH_BITS = 63
# The directory stops doubling at this depth; buckets then exceed capacity without losing keys.
MAX_DEPTH = 22
PARTITION_BYTES = 32 * 1024 * 1024
MIN_BUCKETS_PER_PARTITION = 4
# A key counts as at most this fraction of a bucket, since splitting cannot shrink a long key.
MAX_KEY_SHARE = 1 / 8


class IndexLayout(NamedTuple):
    """Index settings: bucket capacity in key bytes, and the number of hash bits to use."""

    bucket_bytes: int = 4 * 1024 * 1024
    hash_bits: int = HASH_BITS

    def hash(self, key: Column) -> Column:
        """Return a non-negative hash in which only the leading `hash_bits` bits vary."""
        leading_bits = shiftrightunsigned(xxhash64(key), 64 - self.hash_bits)
        return shiftleft(leading_bits, HASH_BITS - self.hash_bits)


class HashIndex(NamedTuple):
    """A materialized `directory` (slot, local_depth, bucket) of 2 ** `depth` slots, with `chains`.

    `chains` has one row (bucket, hash, link, sha256, key) per distinct key. `link` is the key's
    zero-based position among keys with the same hash. `key` is stored only for hash collisions.
    """

    depth: int
    directory: DataFrame
    chains: DataFrame


def build_index(
    keys: DataFrame, key_sizes: DataFrame, folder: str, layout: IndexLayout
) -> HashIndex:
    """Build an index over the non-null string column `key` and write it to a new folder.

    `key_sizes` is materialized and holds the `hash` and `key_bytes` of each row of `keys`. The
    directory is planned from it, so that the keys themselves are shuffled only once.
    """
    hash_stats = materialize(
        key_sizes.groupBy("hash").agg(
            F.max("key_bytes").alias("bytes"), count("*").alias("rows")
        )
    )
    bytes_per_hash = col("bytes") * col("rows")
    totals = hash_stats.agg(
        F.sum("bytes"), F.sum(bytes_per_hash), F.sum("rows")
    ).first()
    distinct_bytes, total_bytes, total_rows = (total or 0 for total in totals)
    n_partitions = max(
        get_shuffle_partitions(keys.sparkSession),
        math.ceil(total_bytes / PARTITION_BYTES),
    )

    n_buckets = max(
        MIN_BUCKETS_PER_PARTITION * n_partitions, distinct_bytes / layout.bucket_bytes
    )
    depth, directory = _build_directory(
        hash_stats, min(math.ceil(math.log2(n_buckets)), MAX_DEPTH), layout
    )
    directory = materialize(directory, f"{folder}/directory")

    # A hot hash exceeds a partition's share of bytes or rows, so there are at most two per partition.
    n_duplicates = col("rows") - 1
    is_hot = (n_duplicates * col("bytes") > total_bytes / n_partitions) | (
        n_duplicates > total_rows / n_partitions
    )
    hashed = keys.select("key", layout.hash(col("key")).alias("hash"))
    chain_window = Window.partitionBy("owner", "hash").orderBy("key")
    chain_position = row_number().over(chain_window) - 1
    has_collision = (chain_position > 0) | lead(lit(True), default=False).over(
        chain_window
    )
    chains = (
        _deduplicate_hot_keys(hashed, hash_stats.filter(is_hot).select("hash"))
        .withColumn("slot", _directory_slot(depth))
        .join(broadcast_if_small(directory.select("slot", "bucket")), "slot")
        .withColumn(
            "owner", shiftright(col("bucket") * n_partitions, depth).cast("int")
        )
        .repartitionById(n_partitions, "owner")
        .groupBy("owner", "hash", "key")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            "hash",
            chain_position.alias("link"),
            sha2("key", 256).alias("sha256"),
            when(has_collision, col("key")).alias("key"),
        )
    )
    return HashIndex(depth, directory, materialize(chains, f"{folder}/chains"))


def _directory_slot(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _build_directory(
    hash_stats: DataFrame, depth: int, layout: IndexLayout
) -> tuple[int, DataFrame]:
    """Starting at `depth`, double the directory until no bucket overflows, up to MAX_DEPTH."""
    spark = hash_stats.sparkSession
    used_bytes = F.sum(least("bytes", lit(MAX_KEY_SHARE * layout.bucket_bytes)))
    slot = col("slot")
    local_depth = col("local_depth")
    directory = spark.range(2**depth).toDF("slot").withColumn("local_depth", lit(depth))
    checkpointer = IterationCheckpointer(spark)
    while depth < MAX_DEPTH:
        # Slots sharing a bucket already fit in it together, so an overflowing slot is its own bucket.
        overflowing = (
            hash_stats.groupBy(_directory_slot(depth).alias("slot"))
            .agg((used_bytes > layout.bucket_bytes).alias("splits"))
            .filter("splits")
        )
        if overflowing.count() == 0:
            break
        doubled = directory.join(overflowing, "slot", "left").select(
            explode(array(2 * slot, 2 * slot + 1)).alias("slot"),
            (local_depth + col("splits").isNotNull().cast("int")).alias("local_depth"),
        )
        directory = checkpointer.advance(doubled)
        depth = depth + 1
    slots_per_bucket = F.pow(2, depth - local_depth).cast("long")
    return depth, directory.withColumn("bucket", slot - slot % slots_per_bucket)


def _deduplicate_hot_keys(hashed: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Deduplicate keys with hot hashes map-side, to avoid skew when repartitioning by `owner`."""
    if hot_hashes.isEmpty():
        return hashed
    distinct_hot_keys = hashed.join(
        broadcast(hot_hashes), "hash", "left_semi"
    ).distinct()
    return hashed.join(broadcast(hot_hashes), "hash", "left_anti").unionByName(
        distinct_hot_keys
    )
