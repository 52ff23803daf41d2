"""Spark session setup and concurrent job submission."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10
MIN_LISTING_TASKS = 16

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[int, str]] = Counter()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with skew join handling. Cluster size and paths are left to spark-submit."""
    builder = SparkSession.builder.appName("cuffline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot coalesce small partitions."""
    if is_local_mode(spark):
        return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return get_shuffle_partitions(spark)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that list files with about one task per core, not one per delivery folder."""
    num_tasks = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session.

    Each applied setting is reference counted and unset when the last context using it exits.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[id(spark), key] -= 1
                if not _setting_ref_counts[id(spark), key]:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in submission order. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
