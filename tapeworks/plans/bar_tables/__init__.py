"""Build, repair and downsample the minute and hour bar tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeworks import migration, recovery
from tapeworks.market import GRAINS, HOURLY, ONE_MINUTE, MINUTELY, Grain
from tapeworks.operators import maintenance
from tapeworks.operators.bars import union_grains
from tapeworks.plans import defaults
from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tapeworks.sources.scratch import create_scratch_folder
from tapeworks.sources.tables import DAY_COLUMN, ParquetTable
from tapeworks.sources.trade_log import FRAME_POSITION_COLUMNS, FileLog
from tapeworks.streaming.aggregator import start_bar_streams, start_deduped_bars
from tapeworks.streaming.group import StreamGroup
from tapeworks.streaming.replay import Replay
from tapeworks.warehouse import Warehouse


def stream_minute_bars(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Stream the trade log into closed minute bars with a one-minute watermark delay."""
    return _stream_bars(spark, folder, MINUTELY, out)


def stream_hour_bars(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Stream the trade log into closed hour bars with a one-hour watermark delay."""
    return _stream_bars(spark, folder, HOURLY, out)


def aggregate_log_to_bar_tables(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Stream the trade log into copies of both bar stores concurrently, and return all bars."""
    capture = Capture(spark, folder)
    warehouse = Warehouse(
        spark, out or create_scratch_folder(spark, "warehouse"), capture.trade_log()
    )
    for grain, table in warehouse.bars.items():
        table.start_from(capture.bars(grain))
    warehouse.aggregate()
    return _read_all_bars(warehouse)


def resume_bar_streams(
    spark: SparkSession, folder: str, *, restart_at: datetime = defaults.RESTART_AT
) -> DataFrame:
    """Stop the aggregator at ``restart_at``, resume it, and return the resulting bars."""
    replay = Replay(Capture(spark, folder).trade_log(), [restart_at])
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"), replay.log)
    for _ in replay.deliveries():
        warehouse.aggregate()
    return _read_all_bars(warehouse)


def stream_bars_with_late_trades(
    spark: SparkSession,
    folder: str,
    *,
    cuts: Sequence[datetime] = defaults.DELIVERY_CUTOFFS,
) -> DataFrame:
    """Replay the log in batches so some trades arrive behind the watermark, and return the bars."""
    replay = Replay(Capture(spark, folder).trade_log(), cuts)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"), replay.log)
    with StreamGroup(warehouse.checkpoints, every=timedelta(0)) as streams:
        start_bar_streams(streams, warehouse.log, warehouse.bars, decode_once=True)
        for _ in replay.deliveries():
            streams.settle()
        streams.stop()
    return _read_all_bars(warehouse)


def stream_deduped_bars(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Deduplicate the feed's trades and stream them into closed minute bars."""
    out = out or create_scratch_folder(spark, "deduped")
    table = ParquetTable(spark, f"{out}/deduped_minute_bars", layouts.bars(MINUTELY))
    with StreamGroup(f"{out}/checkpoints") as streams:
        start_deduped_bars(
            streams, Capture(spark, folder).frame_stream(), table, MINUTELY
        )
    return table.read().drop(DAY_COLUMN)


def backfill_minute_bars(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Rebuild minute bars from the archive and merge them into a copy of the minute store."""
    return _backfill(spark, folder, MINUTELY, out)


def backfill_hour_bars(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Rebuild hour bars from the archive and merge them into a copy of the hour store."""
    return _backfill(spark, folder, HOURLY, out)


def restore_hour_bars(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Restore lost hour bars from minute bars in a copy of the hour store, and return them."""
    capture = Capture(spark, folder)
    table = Warehouse(spark, out or create_scratch_folder(spark, "warehouse")).bars[
        HOURLY
    ]
    table.start_from(capture.bars(HOURLY))
    return maintenance.restore_hour_bars(capture.bars(MINUTELY), table)


def compact_minute_history(
    spark: SparkSession,
    folder: str,
    *,
    before: datetime = defaults.DOWNSAMPLE_BEFORE,
    minutes: int = 15,
    out: str | None = None,
) -> DataFrame:
    """Downsample bars older than ``before`` in a copy of the minute store."""
    out = out or create_scratch_folder(spark, "history")
    history = ParquetTable(spark, f"{out}/bar_history", layouts.BAR_HISTORY_LAYOUT)
    history.start_from(
        maintenance.to_bar_history(Capture(spark, folder).bars(MINUTELY))
    )
    maintenance.downsample_old_bars(history, before, minutes * ONE_MINUTE)
    return history.read().drop(DAY_COLUMN)


def recover_feed_trades(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Log the raw feed, and aggregate its valid and repairable trades into closed bars."""
    out = out or create_scratch_folder(spark, "recovery")
    log = FileLog.create(spark, f"{out}/full_log", FRAME_POSITION_COLUMNS)
    tables = {
        grain: ParquetTable(
            spark,
            f"{out}/recovered_{grain.name}s",
            recovery.recovered_bars_layout(grain),
        )
        for grain in GRAINS
    }
    frames = Capture(spark, folder).frame_stream()
    recovery.recover(
        frames, log, f"{out}/rejected", tables, f"{out}/checkpoints/recovery"
    )
    bars = {grain: table.read() for grain, table in tables.items()}
    return union_grains(bars, recovery.REPAIRED_METRICS)


def migrate_stores(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Migrate all three stores to a warehouse, adding bars that overflowed the source columns."""
    out = out or create_scratch_folder(spark, "warehouse")
    target = Warehouse(spark, out)
    migration.migrate(
        Capture(spark, folder), target.bars, target.prices, f"{out}/definitions"
    )
    bars = _read_all_bars(target).withColumnsRenamed(
        {"grain": "store", "symbol": "entry"}
    )
    prices = target.prices.read().selectExpr(
        "'price' AS store", "cache_key AS entry", "price"
    )
    stores = bars.unionByName(prices, allowMissingColumns=True)
    return stores.withColumn("oversized", migration.exceeds_int32())


def _stream_bars(
    spark: SparkSession, folder: str, grain: Grain, out: str | None
) -> DataFrame:
    log = Capture(spark, folder).trade_log()
    warehouse = Warehouse(spark, out or create_scratch_folder(spark, "warehouse"), log)
    with StreamGroup(warehouse.checkpoints) as streams:
        start_bar_streams(streams, log, {grain: warehouse.bars[grain]})
    return warehouse.bars[grain].read().drop(DAY_COLUMN)


def _backfill(
    spark: SparkSession, folder: str, grain: Grain, out: str | None
) -> DataFrame:
    capture = Capture(spark, folder)
    table = Warehouse(spark, out or create_scratch_folder(spark, "warehouse")).bars[
        grain
    ]
    table.start_from(capture.bars(grain))
    return maintenance.backfill_bars(capture.trades(), table, grain)


def _read_all_bars(warehouse: Warehouse) -> DataFrame:
    return union_grains(
        {grain: table.read() for grain, table in warehouse.bars.items()}
    )
