"""Ingest trades from the feed into the trade log, the price store and the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tapeworks.market import TRADE_FIELDS, WATCHLIST
from tapeworks.operators import frames, prices, trades
from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tapeworks.sources.scratch import create_scratch_folder
from tapeworks.sources.tables import DAY_COLUMN, ParquetTable
from tapeworks.sources.trade_log import (
    ARCHIVE_POSITION_COLUMNS,
    TOPIC_POSITION_COLUMNS,
    FileLog,
)
from tapeworks.streaming import archiver
from tapeworks.streaming.group import StreamGroup
from tapeworks.streaming.prices import start_latest_prices
from tapeworks.warehouse import Warehouse


def ingest_feed_to_trade_log(
    spark: SparkSession,
    folder: str,
    *,
    watchlist: Sequence[str] = WATCHLIST,
    out: str | None = None,
) -> DataFrame:
    """Ingest the feed into the trade log, and return the decoded log messages."""
    warehouse = Warehouse(spark, out or create_scratch_folder(spark, "warehouse"))
    warehouse.ingest(Capture(spark, folder).frame_stream(), watchlist)
    messages = trades.normalize_trades(trades.decode_trades(warehouse.log.read()))
    return messages.select("frame_seq", col("pos").cast("int"), *TRADE_FIELDS)


def ingest_feed_to_price_cache(
    spark: SparkSession,
    folder: str,
    *,
    watchlist: Sequence[str] = WATCHLIST,
    out: str | None = None,
) -> DataFrame:
    """Ingest the feed into a copy of the price store, and return the updated store."""
    capture = Capture(spark, folder)
    warehouse = Warehouse(spark, out or create_scratch_folder(spark, "warehouse"))
    warehouse.prices.start_from(prices.parse_cache_entries(capture.price_cache()))
    warehouse.ingest(capture.frame_stream(), watchlist)
    updated = col("frame_seq").isNotNull().alias("updated")
    return warehouse.prices.read().select("cache_key", "price", updated)


def classify_feed_frames(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Classify each frame, count its messages, and quarantine malformed frames."""
    out = out or create_scratch_folder(spark, "frames")
    frame_stream = Capture(spark, folder).frame_stream()
    with StreamGroup(f"{out}/checkpoints") as streams:
        classified = archiver.start_frame_classification(
            streams, frame_stream, f"{out}/frames"
        )
    return classified.read().select("frame_seq", "kind", "num_elements", "num_valid")


def dedupe_feed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's valid trades, dropping duplicates from reconnects and resent frames."""
    return frames.deduplicate_by_match_id(
        frames.extract_feed_trades(Capture(spark, folder).frames())
    )


def archive_trade_log(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Write the log's valid trades to a table partitioned by date, and return that table."""
    out = out or create_scratch_folder(spark, "archive")
    log = Capture(spark, folder).trade_log()
    with StreamGroup(f"{out}/checkpoints") as streams:
        archive = archiver.start_archive(streams, log, f"{out}/archive")
    return archive.read().drop("logged_at")


def quarantine_trade_log(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Quarantine the log's invalid records, and list them with their rejection reasons."""
    out = out or create_scratch_folder(spark, "quarantine")
    log = Capture(spark, folder).trade_log()
    with StreamGroup(f"{out}/checkpoints") as streams:
        quarantine = archiver.start_quarantine(streams, log, f"{out}/quarantine")
    payload_bytes = coalesce(octet_length("payload"), lit(0)).cast("bigint")
    return quarantine.read().select(
        *log.place, "reason", payload_bytes.alias("payload_bytes")
    )


def repair_trade_log(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Repair log records that have only formatting errors, and write them to a log for replay."""
    out = out or create_scratch_folder(spark, "repairs")
    repaired_log = FileLog.create(spark, f"{out}/repaired_log", TOPIC_POSITION_COLUMNS)
    with StreamGroup(f"{out}/checkpoints") as streams:
        archiver.start_repairs(
            streams, Capture(spark, folder).trade_log(), repaired_log
        )
    return trades.extract_valid_trades(repaired_log.read()).drop("logged_at")


def republish_trades(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Write the trade archive to a trade log, and return each message with its decoded fields."""
    out = out or create_scratch_folder(spark, "republished")
    log = FileLog.create(spark, f"{out}/republished_log", ARCHIVE_POSITION_COLUMNS)
    with StreamGroup(f"{out}/checkpoints") as streams:
        archiver.start_republishing(streams, Capture(spark, folder).trade_stream(), log)
    decoded = trades.normalize_trades(trades.decode_trades(log.read()))
    return decoded.select(
        "seq", col("payload").cast("string").alias("message"), *TRADE_FIELDS
    )


def latest_prices(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Upsert the archive's latest price per symbol and side into a keyed table."""
    out = out or create_scratch_folder(spark, "prices")
    table = ParquetTable(spark, f"{out}/latest_prices", layouts.LATEST_PRICES_LAYOUT)
    table.upsert(prices.get_latest_prices(Capture(spark, folder).trades()))
    return table.read().drop(DAY_COLUMN)


def stream_latest_prices(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Incrementally update the latest prices table as trades are appended to the archive."""
    out = out or create_scratch_folder(spark, "prices")
    table = ParquetTable(spark, f"{out}/latest_prices", layouts.LATEST_PRICES_LAYOUT)
    with StreamGroup(f"{out}/checkpoints") as streams:
        start_latest_prices(streams, Capture(spark, folder).trade_stream(), table)
    return table.read().drop(DAY_COLUMN)
