"""Read raw exchange frames from files written by a socket recorder."""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.sources.folders import read_files, stream_files

# frame_seq is the arrival order across all recorders; payload is the raw frame text.
FRAMES_SCHEMA = (
    "frame_seq bigint, reader_id bigint, received_at timestamp, payload string"
)


def read_frames(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read frames from the file or directory ``path``. Streaming reads also pick up new files."""
    if streaming:
        return stream_files(spark, path, FRAMES_SCHEMA, format, files_per_batch)
    return read_files(spark, path, FRAMES_SCHEMA, format)
