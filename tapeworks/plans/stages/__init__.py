"""Individual pipeline stages from frames to API responses, for inspecting intermediate data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeworks.functions.times import timestamp_literal
from tapeworks.market import HOURLY, MINUTELY, WATCHLIST
from tapeworks.operators import bars, frames, prices, trades
from tapeworks.plans.defaults import CAPTURE_END, CAPTURE_START
from tapeworks.sources.capture import Capture


def filter_trade_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw frames that contain trades."""
    decoded_df = frames.decode_frames(Capture(spark, folder).frames())
    return frames.filter_trade_frames(decoded_df).drop("kind", "messages")


def explode_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per trade message, valid or not, with its feed position and typed fields."""
    decoded_df = frames.decode_frames(Capture(spark, folder).frames())
    return trades.normalize_trades(frames.explode_trades(decoded_df))


def filter_symbols(
    spark: SparkSession, folder: str, *, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Return the archived trades for the symbols in ``watchlist``."""
    return trades.filter_symbols(Capture(spark, folder).trades(), watchlist)


def decode_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each log record into typed fields, which are null where the message is malformed."""
    records_df = Capture(spark, folder).trade_log().read()
    return trades.normalize_trades(trades.decode_trades(records_df)).drop("payload")


def drop_incomplete_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived trades that are eligible for bar aggregation."""
    return trades.drop_incomplete_trades(Capture(spark, folder).trades())


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build minute bars from the archive in a single batch, so no bar is left open."""
    return bars.build_bars(drop_incomplete_trades(spark, folder), MINUTELY)


def hour_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly bars from the archive in a single batch, so no bar is left open."""
    return bars.build_bars(drop_incomplete_trades(spark, folder), HOURLY)


def bar_range_scan(
    spark: SparkSession,
    folder: str,
    *,
    start: datetime = CAPTURE_START,
    end: datetime = CAPTURE_END,
) -> DataFrame:
    """Return the stored hourly bars for all symbols in ``[start, end)``."""
    bars_df = Capture(spark, folder).bars(HOURLY)
    return bars.bar_range_scan(
        bars_df, HOURLY, timestamp_literal(start), timestamp_literal(end)
    )


def bar_symbol_scan(
    spark: SparkSession,
    folder: str,
    *,
    symbols: Sequence[str] = WATCHLIST,
    start: datetime = CAPTURE_START,
    end: datetime = CAPTURE_END,
) -> DataFrame:
    """Return the stored minute bars for ``symbols`` in ``[start, end)``."""
    bars_df = Capture(spark, folder).bars(MINUTELY)
    return bars.scan_bars_by_symbol(
        bars_df, MINUTELY, symbols, timestamp_literal(start), timestamp_literal(end)
    )


def sum_trade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum trade counts per symbol over all stored minute bars."""
    return bars.sum_trade_counts(Capture(spark, folder).bars(MINUTELY))


def volume_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Sum volume per symbol over all stored minute bars."""
    return bars.sum_volume_by_symbol(Capture(spark, folder).bars(MINUTELY))


def price_lookup(
    spark: SparkSession, folder: str, *, symbols: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Look up the cached Buy and Sell prices for ``symbols``, parsed as numbers."""
    return prices.lookup_prices(
        prices.parse_cache_entries(Capture(spark, folder).price_cache()), symbols
    )
