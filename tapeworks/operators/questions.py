"""The six client queries over the bar tables and the price store.

``as_of`` is the query time and defaults to now. All time ranges are half-open: ``[start, end)``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tapeworks.functions.times import timestamp_literal, lookback_bounds
from tapeworks.market import ONE_HOUR, HOURLY, ONE_MINUTE, MINUTELY
from tapeworks.operators.bars import (
    bar_range_scan,
    scan_bars_by_symbol,
    starts_in_range,
    sum_trade_counts,
    rank_top_by_volume,
    sum_volume_by_symbol,
)
from tapeworks.operators.prices import pivot_sides, lookup_prices, split_cache_keys


def six_hour_lookback(as_of: Column) -> tuple[Column, Column]:
    """Return bounds for the last six full hours, skipping the current and previous hour."""
    return lookback_bounds(as_of, ONE_HOUR, length=6, skip=1)


def twelve_hour_lookback(as_of: Column) -> tuple[Column, Column]:
    """Return bounds for the last twelve full hours, skipping the current hour."""
    return lookback_bounds(as_of, ONE_HOUR, length=12)


def n_minute_lookback(as_of: Column, minutes: Column | int) -> tuple[Column, Column]:
    """Return bounds for ``minutes`` full minutes, skipping the current and previous minute."""
    return lookback_bounds(as_of, ONE_MINUTE, length=minutes, skip=1)


def one_hour_lookback(as_of: Column) -> tuple[Column, Column]:
    """Return bounds for the last sixty full minutes, skipping the current minute."""
    return lookback_bounds(as_of, ONE_MINUTE, length=60)


def hourly_trade_counts(
    hour_bars: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the trade count per symbol and hour within :func:`six_hour_lookback`."""
    bars = bar_range_scan(
        hour_bars, HOURLY, *six_hour_lookback(timestamp_literal(as_of))
    )
    return bars.drop("total_volume")


def hourly_volume(hour_bars: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the volume per symbol and hour within :func:`six_hour_lookback`."""
    bars = bar_range_scan(
        hour_bars, HOURLY, *six_hour_lookback(timestamp_literal(as_of))
    )
    return bars.drop("num_transactions")


def hourly_stats(hour_bars: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return trade count and volume per symbol and hour within :func:`twelve_hour_lookback`."""
    return bar_range_scan(
        hour_bars, HOURLY, *twelve_hour_lookback(timestamp_literal(as_of))
    )


def recent_trade_count(
    minute_bars: DataFrame,
    symbols: str | Sequence[str],
    minutes: int,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return ``num_trades`` per given symbol in :func:`n_minute_lookback`; 0 if it has no bars."""
    symbols = _validate_symbols(symbols)
    bounds = n_minute_lookback(
        timestamp_literal(as_of), _validate_count("minutes", minutes)
    )
    bars = scan_bars_by_symbol(minute_bars, MINUTELY, symbols, *bounds)
    return sum_trade_counts(_add_placeholder_rows(bars, symbols))


def count_all_recent_trades(
    minute_bars: DataFrame, minutes: int, as_of: datetime | None = None
) -> DataFrame:
    """Count trades as in :func:`recent_trade_count` for every symbol that has ever had a bar."""
    start, end = n_minute_lookback(
        timestamp_literal(as_of), _validate_count("minutes", minutes)
    )
    recent_count = when(starts_in_range(MINUTELY, start, end), col("num_transactions"))
    return sum_trade_counts(minute_bars.withColumn("num_transactions", recent_count))


def top_symbols(
    minute_bars: DataFrame, top_n: int, as_of: datetime | None = None
) -> DataFrame:
    """Return the ``top_n`` symbols by volume within :func:`one_hour_lookback`."""
    bars = bar_range_scan(
        minute_bars, MINUTELY, *one_hour_lookback(timestamp_literal(as_of))
    )
    return rank_top_by_volume(
        sum_volume_by_symbol(bars), _validate_count("top_n", top_n)
    )


def current_price(prices: DataFrame, symbols: str | Sequence[str]) -> DataFrame:
    """Return the last traded Buy and Sell prices for ``symbols``, with null for missing prices."""
    symbols = _validate_symbols(symbols)
    return pivot_sides(
        _add_placeholder_rows(split_cache_keys(lookup_prices(prices, symbols)), symbols)
    )


def _add_placeholder_rows(df: DataFrame, symbols: list[str]) -> DataFrame:
    """Add a row of nulls per symbol so that unknown symbols still appear in grouped results."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(symbols))
    )
    return df.unionByName(placeholders.toDF("symbol"), allowMissingColumns=True)


def _validate_symbols(symbols: str | Sequence[str] | None) -> list[str]:
    symbol_list = [symbols] if isinstance(symbols, str) else list(symbols or ())
    if not symbol_list or not all(isinstance(symbol, str) for symbol in symbol_list):
        raise ValueError(f"a symbol is required, got {symbols!r}")
    return symbol_list


def _validate_count(name: str, count: int | None) -> int:
    if isinstance(count, bool) or not isinstance(count, int) or count < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, got {count!r}")
    return count
