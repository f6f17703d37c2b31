"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tapeworks.session import is_local
from tapeworks.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory that is shared by all executors and deleted on application exit."""
    shared_dir = _get_shared_folder(spark).rstrip("/")
    name = f"{purpose}-{uuid.uuid4().hex}"
    Folder(spark, shared_dir).create_for_session(name)
    return f"{shared_dir}/{name}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    The result is computed only once and survives executor loss. Spark also gets accurate size
    statistics, so a join broadcasts it only if it is below the broadcast threshold, and otherwise
    shuffles it and splits skewed partitions.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    # In local mode, all tasks share the application's temp directory, which Spark deletes on exit.
    return SparkFiles.getRootDirectory()
