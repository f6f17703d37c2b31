"""Spark session creation and configuration.

Every job can also run in a caller-provided session: results do not depend on the settings below or
on the session time zone.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column operation slows each micro-batch noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The Spark UI is opt-in, so jobs do not open a web port by default.
    "spark.ui.enabled": "false",
}

# With a large backlog, streaming state (open bars and trade IDs) does not fit on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tapeworks")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for a new stream, omitting keys already set in the session.

    Clusters keep state on disk in RocksDB. Local mode uses one state partition per core instead of
    Spark's default of 200.
    """
    if is_local(spark):
        defaults = {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
    else:
        defaults = ROCKSDB_STATE_SETTINGS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def create_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Return a cloned session that does not pack multiple small files into one task."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cloned_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return cloned_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
