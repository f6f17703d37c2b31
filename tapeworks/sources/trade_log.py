"""The trade log: an append-only sequence of records, each with one trade message as ``payload``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    now,
    struct,
    to_json,
)

from tapeworks.functions.times import to_interval_string
from tapeworks.sources.folders import Folder, append_once, read_files, stream_files

# Position columns that identify a record in, respectively, a topic (or a copy of one), a log
# written from feed frames, and a log written from the trade archive.
TOPIC_POSITION_COLUMNS = ("log_partition", "log_offset")
FRAME_POSITION_COLUMNS = ("frame_seq", "pos")
ARCHIVE_POSITION_COLUMNS = ("seq",)

# Deduplication key that at-least-once logs add to their stream. Redeliveries share the same value.
ORIGIN_COLUMN = "origin"

# How long a stream retains deduplication state after reading a record.
DEDUP_HORIZON = timedelta(days=1)


class TradeLog(Protocol):
    """A log of records with position columns (named by ``place``), ``logged_at`` and ``payload``."""

    place: tuple[str, ...]

    def read(self) -> DataFrame:
        """Read all records currently in the log."""

    def stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""

    def append(self, records: DataFrame, batch_name: str) -> None:
        """Append ``records``. Retries pass the same ``batch_name``."""


def read_deduplicated_stream(
    log: TradeLog, horizon: timedelta = DEDUP_HORIZON
) -> DataFrame:
    """Stream ``log`` deduplicated by origin, for consumers that have no watermark of their own.

    State is retained for ``horizon`` in processing time rather than event time, so no record is
    dropped as late, no matter how far its partition lags.
    """
    records = log.stream()
    if ORIGIN_COLUMN not in records.columns:
        return records
    watermarked_df = records.withColumn("read_at", now()).withWatermark(
        "read_at", to_interval_string(horizon)
    )
    return watermarked_df.dropDuplicatesWithinWatermark([ORIGIN_COLUMN]).drop("read_at")


@dataclass(frozen=True)
class FileLog:
    """A trade log backed by Parquet files. Each batch is appended exactly once."""

    spark: SparkSession
    path: str
    place: tuple[str, ...] = TOPIC_POSITION_COLUMNS
    files_per_batch: int | None = None

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, position_cols: tuple[str, ...]
    ) -> "FileLog":
        """Open the log at ``path``, creating an empty one if it does not exist."""
        Folder(spark, path).create()
        return cls(spark, path, position_cols)

    def read(self) -> DataFrame:
        """Read all records currently in the log."""
        return read_files(self.spark, self.path, self._schema())

    def stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""
        schema = self._schema()
        return stream_files(
            self.spark, self.path, schema, files_per_batch=self.files_per_batch
        )

    def append(self, records: DataFrame, batch_name: str) -> None:
        """Append ``records``, unless ``batch_name`` is already in the log."""
        position_cols = (col(name).cast("bigint") for name in self.place)
        append_once(
            records.select(*position_cols, "logged_at", "payload"),
            self.path,
            batch_name,
        )

    def _schema(self) -> str:
        position_ddl = ", ".join(f"{name} bigint" for name in self.place)
        return f"{position_ddl}, logged_at timestamp, payload binary"


@dataclass(frozen=True)
class KafkaLog:
    """A trade log in an unkeyed Kafka topic. Requires Spark's Kafka connector on the classpath.

    Spark's Kafka sink is at-least-once, so a retried batch may produce duplicates. Each message
    therefore carries its origin, such as its frame and position, in a header. :meth:`read` and
    :func:`read_deduplicated_stream` deduplicate by origin. Messages without the header use their
    partition and offset as the origin.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    place: tuple[str, ...] = field(default=TOPIC_POSITION_COLUMNS, init=False)

    def read(self) -> DataFrame:
        """Read all records retained in the topic, keeping the earliest delivery of each origin."""
        first_delivery = F.min(struct("logged_at", *self.place, "payload")).alias(
            "first"
        )
        deduped_df = (
            self._load(self.spark.read)
            .groupBy(ORIGIN_COLUMN)
            .agg(first_delivery)
            .select("first.*")
        )
        return deduped_df.select(*self.place, "logged_at", "payload")

    def stream(self) -> DataFrame:
        """Stream all records from the earliest offset, including ``ORIGIN_COLUMN`` and duplicates.

        Deduplication is left to the consumer, whose watermark determines how long to retain state.
        """
        return self._load(self.spark.readStream)

    def append(self, records: DataFrame, batch_name: str) -> None:
        """Publish ``records`` with their source position as origin. Kafka assigns new positions."""
        known_position_cols = {
            *FRAME_POSITION_COLUMNS,
            *ARCHIVE_POSITION_COLUMNS,
            *TOPIC_POSITION_COLUMNS,
        }
        if not (
            position_cols := [
                name for name in records.columns if name in known_position_cols
            ]
        ):
            raise ValueError(
                "records need the columns of a place, by which repeats can be told"
            )
        origin = to_json(struct(*position_cols)).cast("binary")
        headers = array(struct(lit(ORIGIN_COLUMN).alias("key"), origin.alias("value")))
        messages = records.select(
            col("payload").alias("value"), headers.alias("headers")
        )
        messages.write.save(format="kafka", **self._options(topic=self.topic))

    def _load(self, reader) -> DataFrame:
        options = self._options(
            subscribe=self.topic,
            startingOffsets="earliest",
            includeHeaders="true",
            # Without this, a single task would parse all records of a hot topic partition.
            minPartitions=str(self.spark.sparkContext.defaultParallelism),
        )
        origin_header = get(
            F.filter("headers", lambda header: header["key"] == ORIGIN_COLUMN), 0
        )["value"]
        return reader.load(format="kafka", **options).select(
            col("partition").cast("bigint").alias("log_partition"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("logged_at"),
            col("value").alias("payload"),
            coalesce(
                origin_header.cast("string"), concat_ws(":", "partition", "offset")
            ).alias(ORIGIN_COLUMN),
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}
