"""Read and write captures: directories of seven Parquet tables recorded for a feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapeworks.market import Grain
from tapeworks.sources import layouts
from tapeworks.sources.folders import stream_files
from tapeworks.sources.frames import read_frames
from tapeworks.sources.trade_log import FileLog

TRADES_SCHEMA = (
    "seq bigint, received_at timestamp, made_at timestamp,"
    " symbol string, side string, size bigint, price double"
)
CACHE_ENTRIES_SCHEMA = "cache_key string, cache_value string"
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, endpoint string,"
    " symbol string, n_minutes string, top_n string"
)


@dataclass(frozen=True)
class Capture:
    """Reads each table from the file or directory ``<name>.parquet`` with an explicit schema."""

    spark: SparkSession
    folder: str

    def frames(self) -> DataFrame:
        """Read the raw text frames from the feed readers; ``frame_seq`` is the arrival order."""
        return read_frames(self.spark, self._path("feed_frames"))

    def frame_stream(self) -> DataFrame:
        """Read :meth:`frames` as a streaming DataFrame."""
        return read_frames(self.spark, self._path("feed_frames"), streaming=True)

    def trade_log(self) -> FileLog:
        """Return the file-backed copy of the topic consumed by the bar jobs."""
        return FileLog(self.spark, self._path("trade_log"))

    def trades(self) -> DataFrame:
        """Read the archive of decoded, unvalidated trades; ``seq`` is the arrival order."""
        return self._read("trades", TRADES_SCHEMA)

    def trade_stream(self) -> DataFrame:
        """Read :meth:`trades` as a streaming DataFrame."""
        return stream_files(self.spark, self._path("trades"), TRADES_SCHEMA)

    def bars(self, grain: Grain) -> DataFrame:
        """Read the stored minute or hourly bars."""
        return self._read(f"{grain.name}_aggregates", layouts.bars(grain).schema)

    def price_cache(self) -> DataFrame:
        """Read the key-value cache of latest prices, with values as strings."""
        return self._read("price_cache", CACHE_ENTRIES_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the logged API requests with their raw parameters."""
        return self._read("api_requests", REQUESTS_SCHEMA)

    def save(self, table: str, df: DataFrame) -> None:
        """Write ``df`` to the capture as ``table``, which must not already exist."""
        df.write.parquet(self._path(table))

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
