"""Builders for small test inputs. All symbols, trades and faults are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapeworks.sources.capture import TRADES_SCHEMA
from tapeworks.sources.frames import FRAMES_SCHEMA, read_frames
from tapeworks.sources.trade_log import FileLog

RECORDS_SCHEMA = (
    "log_partition bigint, log_offset bigint, logged_at timestamp, payload binary"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def utc_time(time: str, day: int = 2) -> datetime:
    """Return the UTC datetime for ``time`` on the given ``day`` of January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02d}T{time}").replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a flat Spark DDL ``schema``."""
    arrow_types = {
        name: _ARROW_TYPES[spark_type]
        for name, spark_type in map(str.split, schema.split(","))
    }
    records = [dict(zip(arrow_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(arrow_types))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the given ``schema``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_trade_archive(spark: SparkSession, trades: Iterable[tuple]) -> DataFrame:
    """Archived trades from ``(made_at, symbol, side, size, price)``, which arrive in that order."""
    return make_df(
        spark,
        TRADES_SCHEMA,
        ((seq, utc_time("00:00"), *row) for seq, row in enumerate(trades, 1)),
    )


def message(time: str, size: int = 1, symbol: str = "ETHUSD", **other) -> dict:
    """Build a trade message; ``other`` adds or overrides fields."""
    defaults = {"timestamp": f"2024-01-02T{time}Z", "symbol": symbol, "side": "Buy"}
    return {**defaults, "size": size, "price": 100.0, **other}


def make_trade_frame(*elements) -> str:
    """Serialize ``elements`` as a JSON trade frame."""
    return json.dumps({"table": "trade", "data": elements})


def make_log_records(
    spark: SparkSession, payloads: Iterable[dict | str | bytes | None]
) -> DataFrame:
    """Build log records with consecutive offsets starting at 0."""
    return make_df(spark, RECORDS_SCHEMA, _make_record_rows(payloads, 0))


class ParquetInbox:
    """A source folder that receives one Parquet file per batch, atomically and in a fixed order."""

    def __init__(self, folder: Path, schema: str):
        folder.mkdir()
        self.path = str(folder)
        self.num_rows = 0
        self._schema = schema

    def add(self, rows: list[tuple]) -> None:
        """Atomically write ``rows`` as a new Parquet file."""
        staging_path = Path(self.path, "_arriving")
        pq.write_table(make_arrow_table(self._schema, rows), staging_path)
        self.num_rows += len(rows)
        os.utime(staging_path, (self.num_rows, self.num_rows))
        staging_path.rename(staging_path.with_name(f"up-to-{self.num_rows}.parquet"))


class FakeTopic(ParquetInbox):
    """A file-backed fake topic that exposes its messages as a trade ``log``."""

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(folder, RECORDS_SCHEMA)
        self.log = FileLog(spark, self.path)

    def send(
        self, *payloads: dict | str | bytes | None, logged_at: str = "12:00"
    ) -> None:
        """Publish ``payloads`` as a single batch."""
        self.add(_make_record_rows(payloads, self.num_rows, logged_at))


class FakeFeed(ParquetInbox):
    """A file-backed fake feed that exposes its payloads as a stream of ``frames``."""

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(folder, FRAMES_SCHEMA)
        self.frames = read_frames(spark, self.path, streaming=True)

    def send(self, *payloads: str | None) -> None:
        """Publish ``payloads`` as a single batch. The feed's sequence numbers start at 1."""
        self.add(
            [
                (seq, 1, utc_time("12:00"), payload)
                for seq, payload in enumerate(payloads, self.num_rows + 1)
            ]
        )


def _make_record_rows(
    payloads: Iterable[dict | str | bytes | None],
    first_offset: int,
    logged_at: str = "12:00",
) -> list[tuple]:
    serialized = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in serialized
    )
    return [
        (0, offset, utc_time(logged_at), payload)
        for offset, payload in enumerate(encoded, first_offset)
    ]
