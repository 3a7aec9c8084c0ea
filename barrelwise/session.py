"""Spark session defaults and barrelwise configuration."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.barrelwise.minSliceRows"
MAX_SLICE_ROWS = "spark.barrelwise.maxSliceRows"
MAX_BROADCAST_BYTES = "spark.barrelwise.maxBroadcastBytes"
FILES_PER_BATCH = "spark.barrelwise.filesPerBatch"
MESSAGES_PER_BATCH = "spark.barrelwise.messagesPerBatch"
JDBC_DATABASES = "spark.barrelwise.jdbc"
KAFKA_OPTIONS = "spark.barrelwise.topics"

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site adds milliseconds of overhead per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "barrelwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Spark lists files with one task per path, which takes longer than reading small files.
    if spark.conf.get(_LISTING_PARALLELISM, None) is None:
        spark.conf.set(_LISTING_PARALLELISM, get_shuffle_partitions(spark))
    return spark


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC. Every reader calls this because all dates are in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value within a `with` block."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def build_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, applying small-file defaults to unset keys.

    By default, Spark runs one listing task per path and assumes a 4 MB open cost per file.
    """
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        _LISTING_PARALLELISM: str(parallelism),
        "spark.sql.files.openCostInBytes": "4k",
        "spark.sql.files.minPartitionNum": str(2 * parallelism),
    }
    session = spark.newSession()
    target_conf = defaults | spark.conf.getAll
    for name, value in target_conf.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is worth splitting."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "1000"))


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task may hold in memory."""
    return int(spark.conf.get(MAX_SLICE_ROWS, str(2**21)))


def get_max_files_per_batch(spark: SparkSession) -> int:
    """Return the file limit per micro-batch. Excess files are deferred to later batches."""
    return int(spark.conf.get(FILES_PER_BATCH, "5000"))


def get_max_messages_per_batch(spark: SparkSession) -> int:
    """Return the Kafka message limit per micro-batch. The rest are deferred to later batches."""
    return int(spark.conf.get(MESSAGES_PER_BATCH, "10000000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a lookup table's measured size, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 2**20)))


def get_jdbc_options(spark: SparkSession, database: str) -> dict[str, str]:
    """Return the `spark.barrelwise.jdbc.<database>.<option>` settings, keyed by option."""
    return _get_options_by_prefix(spark, f"{JDBC_DATABASES}.{database}.")


def get_kafka_options(spark: SparkSession) -> dict[str, str]:
    """Return the `spark.barrelwise.topics.<option>` settings, keyed by Kafka connector option."""
    return _get_options_by_prefix(spark, f"{KAFKA_OPTIONS}.")


def _get_options_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }
