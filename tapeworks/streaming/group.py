"""Run streaming queries concurrently and manage their lifecycle as a group."""

import logging
import time
import uuid
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tapeworks.functions.times import to_interval_string
from tapeworks.session import (
    create_file_per_task_session,
    session_settings,
    get_stream_settings,
)
from tapeworks.sources.folders import Folder
from tapeworks.sources.tables import KeyedTable

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
_REPORT_SECONDS = 60


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier that is stable across replays but changes with a new checkpoint."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """The identifier formatted for use as a directory name."""
        return f"batch-{self.stream_id}-{self.number:010d}"


@dataclass(frozen=True)
class AppendedTable:
    """An append-only Parquet table written by a streaming query."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream the committed rows, never splitting a written batch across micro-batches.

        Files are not bin-packed, so no task reads more rows than a single task wrote.
        """
        # Bin-packing is set by the session that opens the files; a global temp view exposes the
        # stream to the original session.
        reader_session = create_file_per_task_session(self.spark)
        view_name = f"appended_{uuid.uuid4().hex}"
        reader_session.readStream.schema(self.schema).parquet(
            self.path
        ).createGlobalTempView(view_name)
        try:
            database = self.spark.conf.get("spark.sql.globalTempDatabase")
            return self.spark.readStream.table(f"{database}.{view_name}")
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)


class StreamGroup:
    """A group of streaming queries, each with its own checkpoint under a common root directory.

    If ``every`` is set, the queries trigger at that interval until stopped. Otherwise they process
    all available data and terminate. Exiting the ``with`` block awaits the queries, stops them all,
    and propagates any failure. A query stopping before it has caught up also counts as a failure,
    unless :meth:`stop` was called on the whole group::

        with StreamGroup(checkpoint_root) as streams:
            start_bar_streams(streams, log, tables)
    """

    def __init__(self, checkpoint_root: str, every: timedelta | None = None):
        self._checkpoints = checkpoint_root
        self._every = every
        self._reported_until: dict[str, str] = {}
        self._is_stopped = False
        self.queries: dict[str, StreamingQuery] = {}

    def for_each_batch(
        self, name: str, df: DataFrame, write_fn: Callable[[DataFrame, Batch], None]
    ) -> None:
        """Call ``write_fn`` on each micro-batch. The last batch is replayed after a failure."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            sc = batch_df.sparkSession.sparkContext
            write_fn(
                batch_df, Batch(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
            )

        self._start(df.sparkSession, name, df.writeStream.foreachBatch(write_batch))

    def upsert(self, name: str, df: DataFrame, table: KeyedTable) -> None:
        """Upsert each micro-batch of ``df`` into ``table``. Replays are idempotent."""
        self.for_each_batch(name, df, lambda batch_df, _: table.upsert(batch_df))

    def append(
        self, name: str, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> AppendedTable:
        """Append ``df`` to ``path`` using Spark's exactly-once file sink."""
        writer = df.writeStream.format("parquet").option("path", path)
        self._start(df.sparkSession, name, writer.partitionBy(*partition_by))
        return AppendedTable(df.sparkSession, path, df.schema)

    def share(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a stream that multiple queries can read without recomputing it.

        The query ``name`` writes the rows under its checkpoint directory for downstream queries to
        read. An ``availableNow`` query only sees data present when it starts, so in that mode this
        method blocks until all rows are written.
        """
        table = self.append(name, df, f"{self._checkpoints}/{name}/rows")
        if self._every is None:
            self._wait()
        return table.stream()

    def has_checkpoint(self, spark: SparkSession, name: str) -> bool:
        """Return whether the query ``name`` has a checkpoint under this group's root directory."""
        return Folder(spark, self._checkpoints).holds(name)

    def settle(self) -> None:
        """Block until every query has processed all available input and emitted closed windows."""
        # Iterate in start order, so shared rows are written before their consumers are awaited.
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop every query."""
        self._is_stopped = True
        for query in self.queries.values():
            query.stop()

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
        finally:
            self.stop()

    def _start(self, spark: SparkSession, name: str, writer: DataStreamWriter) -> None:
        """Start ``writer``, resuming from the checkpoint ``name`` if it exists."""
        if self._every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self._every))
        checkpoint = f"{self._checkpoints}/{name}"
        # The query name appears in Spark's logs and metrics, and must be unique across groups.
        query_name = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
        with session_settings(spark, get_stream_settings(spark)):
            self.queries[name] = writer.start(
                queryName=query_name, checkpointLocation=checkpoint
            )

    def _wait(self) -> None:
        """Wait for all ``availableNow`` queries, or any ``processingTime`` query, to terminate."""
        is_done = all if self._every is None else any
        next_report_time = time.monotonic() + _REPORT_SECONDS
        while self.queries:
            if is_done([self._has_ended(name) for name in self.queries]):
                break
            if time.monotonic() >= next_report_time:
                self._report_late_rows()
                next_report_time += _REPORT_SECONDS
        self._report_late_rows()

    def _has_ended(self, name: str) -> bool:
        query = self.queries[name]
        if not query.awaitTermination(_POLL_SECONDS):
            return False
        # Status and progress do not distinguish a stopped query from a completed one. This flag,
        # which processAllAvailable waits on, is set only once there is nothing left to process.
        is_caught_up = query._jsq.streamingQuery().noNewData()
        if self._every is None and not (is_caught_up or self._is_stopped):
            raise RuntimeError(
                f"the stream {name} was stopped before the end of its input"
            )
        return True

    def _report_late_rows(self) -> None:
        """Warn about late rows dropped since the last report, since Spark drops them silently."""
        for name, query in self.queries.items():
            since = self._reported_until.get(name, "")
            batches = [
                batch for batch in query.recentProgress if batch.timestamp > since
            ]
            self._reported_until[name] = max(
                (batch.timestamp for batch in batches), default=since
            )
            state_operators = (op for batch in batches for op in batch.stateOperators)
            # Rows are pre-aggregated before the state store, so one dropped row may be many trades.
            if num_dropped := sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ):
                logger.warning(
                    "%s dropped at least %d trades as too late", name, num_dropped
                )
