"""Test helpers for running streams to completion and injecting write failures."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tapeworks.sources.tables import KeyedTable, Layout, ParquetTable
from tapeworks.streaming.group import StreamGroup


class StreamTestHarness:
    """Keeps tables and checkpoints in one directory so each run resumes from the previous one."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self.folder = folder
        self.checkpoints = str(folder / "checkpoints")

    def table(self, layout: Layout, name: str = "table") -> ParquetTable:
        """Return a keyed Parquet table in the harness directory."""
        return ParquetTable(self._spark, str(self.folder / name), layout)

    def run(self, start_streams: Callable, *args) -> StreamGroup:
        """Start the streams, process all available input, and stop them."""
        with StreamGroup(self.checkpoints) as streams:
            start_streams(streams, *args)
        return streams

    def run_into_failure(self, start_streams: Callable, *args) -> None:
        """Call :meth:`run` and assert that it raises the error from a :class:`FailingTable`."""
        with pytest.raises(StreamingQueryException, match="staged failure"):
            self.run(start_streams, *args)


class FailingTable:
    """A table whose upserts raise an error. Rows are still written unless ``before_writing`` is set."""

    def __init__(self, table: KeyedTable, before_writing: bool = False):
        self.read = table.read
        self._table = table
        self._before_writing = before_writing

    def upsert(self, df: DataFrame) -> None:
        """Raise an error before the stream can commit the micro-batch."""
        if not self._before_writing:
            self._table.upsert(df)
        raise OSError("staged failure")


def get_state_row_counts(streams: StreamGroup) -> list[int]:
    """Return the final state row count of each stateful operator in the group's only query."""
    (query,) = streams.queries.values()
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]
