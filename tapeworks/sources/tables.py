"""Keyed tables that store one row per key and support upserts."""

import uuid
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number
from pyspark.sql.types import StructType

from tapeworks.functions.times import utc_date
from tapeworks.sources.commits import CommitLog
from tapeworks.sources.folders import Folder

# The partition column of a ParquetTable. Filtering on it enables partition pruning.
DAY_COLUMN = "day"

# The single partition used by tables with no timestamp in their key.
_DEFAULT_PARTITION_DATE = date(1970, 1, 1)

# Upserts write tier 0 layers and compaction promotes them one tier. Full partitions use this tier.
_MAX_COMPACTION_TIER = 3


@dataclass(frozen=True)
class Layout:
    """The schema, primary key and partitioning of a keyed table.

    ``dated_by`` is the timestamp key column whose UTC date partitions the table. Key conflicts
    resolve to the row with the highest ``precedence`` values, with ties going to the latest write.
    """

    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    precedence: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and cast them to the schema's types."""
        columns = StructType.fromDDL(self.schema)
        return df.select(
            *(col(column.name).cast(column.dataType) for column in columns)
        )


class KeyedTable(Protocol):
    """The storage interface that jobs use to read and upsert rows by key."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys."""


@dataclass(frozen=True)
class ConnectorTable:
    """A table in an external store where appends act as upserts, such as Cassandra.

    The store's Spark connector must be on the classpath. The store is last-write-wins, so the
    layout's precedence is ignored. ``stored_names`` maps layout column names to the store's names.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str]
    layout: Layout
    stored_names: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        layout_names = {
            stored_name: name for name, stored_name in self.stored_names.items()
        }
        df = self.spark.read.load(format=self.format, **self.options)
        return self.layout.conform(df.withColumnsRenamed(layout_names))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key."""
        output_df = self.layout.conform(df).withColumnsRenamed(dict(self.stored_names))
        output_df.write.save(format=self.format, mode="append", **self.options)


class _Layer(NamedTuple):
    """One day partition from a single write, identified by its three nested directory names."""

    version: str
    attempt: str
    day: str
    tier: int


class ParquetTable:
    """A single-writer, merge-on-read keyed table stored as plain Parquet.

    Overwriting a partition in place would lose data if the job failed midway, and would delete
    files that readers are using. Instead, each write creates a new directory,
    ``version=<n>/attempt=<id>/day=<date>``, which becomes visible once a commit lists it as a
    layer. Opening the table reads only the latest commit, and :meth:`read` returns an immutable
    snapshot.

    Each day partition is read by merging its layers in order. Compaction merges layers of the same
    tier, so a row is rewritten only a few times, no matter how often its partition is written to.
    Files are never modified or deleted; see :meth:`superseded_versions`.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, max_layers: int = 8
    ):
        """Open the table at ``path``, creating it if it does not exist.

        An upsert compacts any tier with more than ``max_layers`` versions to merge on read.
        """
        self.spark = spark
        self.path = path
        self.layout = layout
        self._max_layers = max_layers
        self._folder = Folder(spark, path)
        self._folder.create()
        self._commits = CommitLog(self._folder)

    def read(self) -> DataFrame:
        """Return the current row per key, with its ``day``. Compacted days need no shuffle."""
        _, layers = self._newest()
        overlapping = _find_overlapping_layers(layers)
        compacted_df = self._scan(
            [layer for layer in layers if layer not in overlapping]
        ).drop("version")
        return (
            compacted_df.unionByName(self._overlay(overlapping))
            if overlapping
            else compacted_df
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys."""
        layers = self._write(df, tier=0, absorbs=-1)
        for tier in range(_MAX_COMPACTION_TIER + 1):
            versions = {
                layer.version
                for layer in _find_overlapping_layers(layers)
                if layer.tier == tier
            }
            if len(versions) > self._max_layers:
                layers = self._merge(layers, tier)

    def start_from(self, df: DataFrame) -> None:
        """Seed the table with ``df`` from another store. Do nothing if it already has data."""
        _, layers = self._newest()
        if not layers:
            self.replace_days(df)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite every day partition present in ``df`` in a single atomic commit."""
        self._write(df, _MAX_COMPACTION_TIER, absorbs=_MAX_COMPACTION_TIER)

    def compact(self) -> None:
        """Compact every partition that has multiple layers, without changing its contents."""
        _, layers = self._newest()
        if _find_overlapping_layers(layers):
            self._merge(layers, _MAX_COMPACTION_TIER)

    def superseded_versions(self) -> list[str]:
        """List version directories that new readers no longer need, for retention cleanup."""
        commit_id, layers = self._newest()
        active_versions = {layer.version for layer in layers}
        versions = (
            name
            for name in self._folder.names()
            if _format_version_dir(0) < name < _format_version_dir(commit_id)
        )
        return [
            f"{self.path}/{version}"
            for version in versions
            if version not in active_versions
        ]

    def superseded_commits(self) -> list[str]:
        """List the files and directories of earlier commits, which can also be expired."""
        return [
            f"{self.path}/{name}" for name in self._commits.before(self._newest()[0])
        ]

    def _newest(self) -> tuple[int, list[_Layer]]:
        commit_id, layers = self._commits.newest()
        if commit_id == 0:
            self._refuse_foreign_files()
        return commit_id, [_Layer(*layer) for layer in layers]

    def _refuse_foreign_files(self) -> None:
        """Raise if a table with no commits contains data other than write attempts at version 1."""
        first_version = _format_version_dir(1)
        names = [
            name for name in self._folder.names() if name != first_version
        ] + self._folder.names(first_version)
        if any(not name.startswith(("attempt=", "_", ".")) for name in names):
            raise ValueError(
                f"{self.path} holds data but no commit, so it is not a table"
            )

    def _merge(self, layers: list[_Layer], tier: int) -> list[_Layer]:
        """Compact the overlapping layers at or below ``tier``.

        Within a partition, newer layers have lower tiers, so the selected layers are contiguous.
        """
        layers_to_merge = [
            layer for layer in _find_overlapping_layers(layers) if layer.tier <= tier
        ]
        return self._write(
            self._overlay(layers_to_merge),
            min(tier + 1, _MAX_COMPACTION_TIER),
            absorbs=tier,
        )

    def _write(self, df: DataFrame, tier: int, absorbs: int) -> list[_Layer]:
        """Write and commit ``df``, replacing layers at or below tier ``absorbs`` in its partitions.

        Returns the table's resulting layers. Nothing is committed if ``df`` is empty.
        """
        commit_id, layers = self._newest()
        version = _format_version_dir(commit_id + 1)
        attempt = f"attempt={uuid.uuid4().hex}"
        writer = self._arranged(self.layout.conform(df)).write
        writer.partitionBy(DAY_COLUMN).parquet(f"{self.path}/{version}/{attempt}")
        names = self._folder.names(f"{version}/{attempt}")
        if day_dirs := [name for name in names if name.startswith(f"{DAY_COLUMN}=")]:
            layers = [
                layer
                for layer in layers
                if layer.tier > absorbs or layer.day not in day_dirs
            ]
            layers += [_Layer(version, attempt, day_dir, tier) for day_dir in day_dirs]
            self._commits.commit(commit_id + 1, layers)
        return layers

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the ``day`` column and sort by time, so short time-range queries skip most data.

        Adaptive query execution (AQE) rebalances each day into a few evenly sized tasks; otherwise
        every task would write a file per day. Stateful streams run without AQE, but span few days.
        """
        time_col = self.layout.dated_by
        if time_col is None:
            return df.withColumn(DAY_COLUMN, lit(_DEFAULT_PARTITION_DATE))
        dated_df = df.withColumn(DAY_COLUMN, utc_date(time_col))
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            dated_df = dated_df.hint("rebalance", DAY_COLUMN)
        return dated_df.sortWithinPartitions(DAY_COLUMN, time_col)

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        schema = (
            f"{self.layout.schema}, version bigint, attempt string, {DAY_COLUMN} date"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = (
            f"{self.path}/{layer.version}/{layer.attempt}/{layer.day}"
            for layer in layers
        )
        df = reader.parquet(*paths).drop("attempt")
        return df if layers else df.limit(0)

    def _overlay(self, layers: list[_Layer]) -> DataFrame:
        """Deduplicate ``layers`` by key, keeping the highest precedence, then the latest version.

        Keys are unique within a layer, so map-side deduplication would save little, and each task
        would buffer every row of its files, which compress a bar to a few bytes. Repartitioning
        first prevents this: rows are buffered only by the sort, in evenly sized tasks.
        """
        key_cols = (*self.layout.key, DAY_COLUMN)
        sort_order = (
            desc_nulls_last(name) for name in (*self.layout.precedence, "version")
        )
        rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*sort_order))
        ranked_df = self._scan(layers).repartition(*key_cols).withColumn("_rank", rank)
        return ranked_df.filter(col("_rank") == 1).drop("_rank", "version")


def _find_overlapping_layers(layers: list[_Layer]) -> list[_Layer]:
    """Return the layers that share a day partition with another layer."""
    layers_per_day = Counter(layer.day for layer in layers)
    return [layer for layer in layers if layers_per_day[layer.day] > 1]


def _format_version_dir(version: int) -> str:
    return f"version={version:010d}"
