"""Per-symbol price series, technical indicators and execution benchmarks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeworks.analytics import backtest, candles, execution, indicators, price_moves
from tapeworks.market import ONE_MINUTE, MINUTELY
from tapeworks.models import regimes
from tapeworks.plans.defaults import AS_OF, CAPTURE_END, CAPTURE_START
from tapeworks.sources.capture import Capture


def minute_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one-minute OHLC candles with VWAP for each symbol."""
    return candles.build_candles(Capture(spark, folder).trades(), MINUTELY)


def filled_price_grid(
    spark: SparkSession,
    folder: str,
    *,
    start: datetime = CAPTURE_START,
    end: datetime = CAPTURE_END,
    minutes: int = 15,
) -> DataFrame:
    """Resample each symbol's price to a fixed interval, forward-filling periods without trades."""
    return candles.filled_price_grid(
        Capture(spark, folder).trades(), start, end, minutes * ONE_MINUTE
    )


def ticker_24h(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each symbol's last price and 24-hour change, range, volume and turnover."""
    return candles.compute_ticker_stats(Capture(spark, folder).trades(), as_of)


def volume_bars(spark: SparkSession, folder: str, *, bar_size: int = 5000) -> DataFrame:
    """Build candles bucketed by traded volume instead of time."""
    return candles.volume_bars(Capture(spark, folder).trades(), bar_size)


def running_daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running daily volume-weighted average price (VWAP) at each trade."""
    return execution.running_daily_vwap(Capture(spark, folder).trades())


def hourly_twap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and hour."""
    return execution.hourly_twap(Capture(spark, folder).trades())


def buy_sell_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's latest Buy and Sell prices and their spread at each trade."""
    return execution.buy_sell_spread(Capture(spark, folder).trades())


def trade_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one- and five-minute markouts for each trade from the taker's perspective."""
    return execution.trade_markouts(Capture(spark, folder).trades())


def moving_average_bands(
    spark: SparkSession, folder: str, *, length: int = 20
) -> DataFrame:
    """Compute Bollinger Bands (two standard deviations) over each symbol's minute closes."""
    return indicators.moving_average_bands(Capture(spark, folder).trades(), length)


def smoothed_price_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fast and slow EMAs and the RSI of the minute closes."""
    return indicators.compute_ema_and_rsi(Capture(spark, folder).trades())


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute returns."""
    return indicators.realized_volatility(Capture(spark, folder).trades())


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered."""
    return indicators.max_drawdown(Capture(spark, folder).trades())


def price_move_events(
    spark: SparkSession, folder: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Return the trades where the price has moved by ``tolerance`` since the previous event."""
    return price_moves.price_move_events(Capture(spark, folder).trades(), tolerance)


def volatility_regimes(
    spark: SparkSession, folder: str, *, minutes: int = 15
) -> DataFrame:
    """Fit low- and high-volatility regimes per symbol and label each period with the likelier."""
    return regimes.detect_volatility_regimes(
        Capture(spark, folder).trades(), minutes * ONE_MINUTE
    )


def backtest_breakout_rules(
    spark: SparkSession,
    folder: str,
    *,
    lookbacks: Sequence[int] = backtest.LOOKBACKS,
    fee: float = 0.001,
) -> DataFrame:
    """Backtest buying new highs and selling new lows, net of fees, against buy-and-hold."""
    return backtest.backtest_breakouts(Capture(spark, folder).trades(), lookbacks, fee)
