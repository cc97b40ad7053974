"""Spark session configuration. The library works with any session and restores the settings it changes."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAM_START_LOCK = threading.Lock()
_DEFAULTS_LOCK = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_TASKS_PER_CORE = 8
# Short strings take five to eight times as much space in a shuffle as in Parquet.
_FILE_BYTES_PER_PARTITION = 8 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, set ``master`` and resource sizing through its options."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            # Split skewed join partitions even if that adds a shuffle.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # A single session needs no artifact isolation, and disabling it lets streams reuse compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply defaults for keys that the session has not set. Contexts may overlap across threads."""
    with _DEFAULTS_LOCK:
        managed_keys = [
            key
            for key in defaults
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_file_listing_defaults(spark: SparkSession) -> dict[str, int]:
    """Return a default that caps file listing parallelism, so Spark does not launch one task per file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


def get_scan_partition_defaults(spark: SparkSession) -> dict[str, int]:
    """Return a default of several scan tasks per core, so a task retry does not take as long as the whole stage."""
    return {
        "spark.sql.files.minPartitionNum": _TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def get_shuffle_partition_defaults(
    spark: SparkSession, file_bytes: int
) -> dict[str, str | int]:
    """Return defaults that scale the shuffle partition count with input size, to bound the data per task."""
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        file_bytes // _FILE_BYTES_PER_PARTITION + 1,
    )
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": partitions,
        "spark.sql.files.maxPartitionBytes": "32m",
    }


@contextmanager
def stream_settings(
    spark: SparkSession, state_partitions: int | None = None
) -> Iterator[None]:
    """Temporarily apply streaming settings. A query started inside the context keeps its own copy of them."""
    defaults = get_file_listing_defaults(spark) | {
        # State grows with the data, so store it off-heap and checkpoint only the changelog.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }
    partitions_key = "spark.sql.shuffle.partitions"
    with _STREAM_START_LOCK, default_settings(spark, defaults):
        previous_value = spark.conf.get(partitions_key, None)
        try:
            if state_partitions:
                spark.conf.set(partitions_key, state_partitions)
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(partitions_key)
            else:
                spark.conf.set(partitions_key, previous_value)
