"""Streaming jobs that monitor the market. Each job returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tapeworks.sources.folders import Folder, read_files
from tapeworks.sources.scratch import create_scratch_folder
from tapeworks.sources.tables import DAY_COLUMN, KeyedTable, Layout, ParquetTable
from tapeworks.sources.trade_log import TradeLog
from tapeworks.streaming.activity import (
    BURSTS_LAYOUT,
    RANKINGS_LAYOUT,
    start_top_symbols,
    start_trading_bursts,
)
from tapeworks.streaming.group import StreamGroup
from tapeworks.streaming.live_candles import (
    INTERNAL_COLUMNS,
    LIVE_CANDLES_LAYOUT,
    start_live_candles,
)
from tapeworks.streaming.prices import ALERTS_SCHEMA, start_price_alerts
from tapeworks.streaming.quotes import (
    MATCHES_SCHEMA,
    PENDING_LAYOUT,
    start_quote_matching,
)
from tapeworks.streaming.stale_symbols import STALE_PERIODS_LAYOUT, start_stale_symbols


def stream_live_candles(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Maintain hourly price candles, updating a candle whenever a late trade arrives."""
    candles = _stream_log_to_table(
        spark, folder, out, "live_candles", LIVE_CANDLES_LAYOUT, start_live_candles
    )
    return candles.drop(*INTERNAL_COLUMNS)


def stream_top_symbols(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Every five minutes, publish the top five symbols by volume over the trailing hour."""
    return _stream_log_to_table(
        spark, folder, out, "rankings", RANKINGS_LAYOUT, start_top_symbols
    )


def stream_trading_bursts(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Emit each closed session of five or more trades with gaps of at most one minute."""
    return _stream_log_to_table(
        spark, folder, out, "bursts", BURSTS_LAYOUT, start_trading_bursts
    )


def stream_stale_symbols(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Flag symbols with no trades for an hour, and record when trading resumes."""
    return _stream_log_to_table(
        spark, folder, out, "silences", STALE_PERIODS_LAYOUT, start_stale_symbols
    )


def stream_price_alerts(
    spark: SparkSession, folder: str, *, tolerance: float = 0.01, out: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming trade moves the latest price by more than ``tolerance``."""
    out = out or create_scratch_folder(spark, "alerts")
    latest_prices = ParquetTable(
        spark, f"{out}/alerted_prices", layouts.LATEST_PRICES_LAYOUT
    )
    Folder(spark, f"{out}/alerts").create()
    trades = Capture(spark, folder).trade_stream()
    with StreamGroup(f"{out}/checkpoints") as streams:
        start_price_alerts(streams, trades, latest_prices, f"{out}/alerts", tolerance)
    return read_files(spark, f"{out}/alerts", ALERTS_SCHEMA)


def stream_trades_with_quotes(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Match each trade to the prevailing quote, and compute its cost relative to the mid price."""
    out = out or create_scratch_folder(spark, "quotes")
    pending = ParquetTable(spark, f"{out}/pending_matches", PENDING_LAYOUT)
    Folder(spark, f"{out}/quoted_trades").create()
    frames = Capture(spark, folder).frame_stream()
    with StreamGroup(f"{out}/checkpoints") as streams:
        start_quote_matching(streams, frames, pending, f"{out}/quoted_trades")
    return read_files(spark, f"{out}/quoted_trades", MATCHES_SCHEMA)


def _stream_log_to_table(
    spark: SparkSession,
    folder: str,
    out: str | None,
    name: str,
    layout: Layout,
    start: Callable[[StreamGroup, TradeLog, KeyedTable], None],
) -> DataFrame:
    out = out or create_scratch_folder(spark, name)
    table = ParquetTable(spark, f"{out}/{name}", layout)
    with StreamGroup(f"{out}/checkpoints") as streams:
        start(streams, Capture(spark, folder).trade_log(), table)
    return table.read().drop(DAY_COLUMN)
