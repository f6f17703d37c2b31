"""Time-based and volume-based OHLCV candles."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    unix_micros,
    when,
)

from tapeworks.functions.aggregates import or_zero, sum_or_zero
from tapeworks.functions.times import (
    as_utc,
    floor_time,
    timestamp_literal,
    to_micros,
    micros_between,
    add_periods,
)
from tapeworks.market import BAR_METRICS, ONE_DAY, TRADE_ORDER, Grain
from tapeworks.operators.bars import trade_metric_aggregates
from tapeworks.operators.trades import filter_priced_trades
from tapeworks.skew.windows import running_sum, with_running_aggregates


def trade_order_key() -> Column:
    """Encode trade order as one numeric key. A struct key would force sort-based aggregation."""
    return unix_micros("made_at").cast("decimal(19, 0)") * lit(Decimal(2**64)) + col(
        "seq"
    )


def first_price() -> Column:
    """Return the price of the first trade in a group."""
    return min_by("price", trade_order_key())


def last_price(among: Column | None = None) -> Column:
    """Return the last trade price in a group, optionally filtered by the predicate ``among``."""
    order = trade_order_key()
    return max_by("price", order if among is None else when(among, order))


def turnover() -> Column:
    """Return a trade's turnover (price times size)."""
    return col("price") * col("size")


def ohlcv_aggregates(order: Column) -> list[Column]:
    """Return OHLCV and trade count aggregates, using ``order`` to pick the open and close."""
    return [
        min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", order).alias("close_price"),
        *trade_metric_aggregates(),
    ]


def build_candles(trades: DataFrame, grain: Grain) -> DataFrame:
    """Build one candle, including ``vwap``, for each symbol and period with trades."""
    vwap = (F.sum(turnover()) / F.sum("size")).alias("vwap")
    return (
        filter_priced_trades(trades)
        .groupBy("symbol", floor_time("made_at", grain.length).alias(grain.start))
        .agg(*ohlcv_aggregates(trade_order_key()), vwap)
    )


def get_close_prices(trades: DataFrame, grain: Grain) -> DataFrame:
    """Return the ``close_price`` for each symbol and period with trades."""
    return build_candles(trades, grain).select("symbol", grain.start, "close_price")


def filled_price_grid(
    trades: DataFrame, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    """Forward-fill each symbol's price over the full ``step`` periods from ``start`` to ``end``.

    Periods before a symbol's first trade are omitted. Later periods without trades carry the last
    price forward, with zero count and volume.
    """
    num_slots = (as_utc(end) - as_utc(start)) // step
    if num_slots < 1:
        raise ValueError("the grid must hold at least one whole step")
    elapsed_us = micros_between(timestamp_literal(start), "made_at")
    is_in_range = elapsed_us >= 0
    slot = call_function("div", greatest(elapsed_us, lit(0)), lit(to_micros(step)))
    sparse_bars = (
        filter_priced_trades(trades)
        .filter(col("made_at") < add_periods(timestamp_literal(start), step, num_slots))
        .groupBy(slot.alias("traded_slot"), "symbol")
        .agg(
            last_price().alias("close_price"),
            F.max("made_at").alias("last_trade_at"),
            count_if(is_in_range).alias("num_transactions"),
            sum_or_zero(when(is_in_range, col("size"))).alias("total_volume"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("traded_slot")
    is_traded = col("slot") == col("traded_slot")
    return (
        sparse_bars.withColumn(
            "next_slot", lead("traded_slot", default=num_slots).over(symbol_window)
        )
        .withColumn("slot", explode(sequence("traded_slot", col("next_slot") - 1)))
        .select(
            "symbol",
            add_periods(timestamp_literal(start), step, col("slot")).alias("bar_start"),
            "close_price",
            "last_trade_at",
            *(
                when(is_traded, col(name)).otherwise(0).alias(name)
                for name in BAR_METRICS
            ),
        )
    )


def compute_ticker_stats(
    trades: DataFrame, as_of: datetime | None = None, lookback: timedelta = ONE_DAY
) -> DataFrame:
    """Compute last price, change, range, volume and turnover for the ``lookback`` before ``as_of``.

    The change is relative to the last trade before the window, however old, or null if none exists.
    """
    end = timestamp_literal(as_of)
    is_recent = col("made_at") >= add_periods(end, -lookback)
    return (
        filter_priced_trades(trades)
        .filter(col("made_at") < end)
        .groupBy("symbol")
        .agg(
            last_price().alias("last_price"),
            last_price(among=~is_recent).alias("prior_price"),
            (last_price() / last_price(among=~is_recent) - 1).alias("price_change"),
            F.max(when(is_recent, col("price"))).alias("high_price"),
            F.min(when(is_recent, col("price"))).alias("low_price"),
            count_if(is_recent).alias("num_transactions"),
            F.sum(when(is_recent, col("size"))).alias("total_volume"),
            F.sum(when(is_recent, turnover())).alias("turnover"),
        )
        .filter(col("num_transactions") > 0)
    )


def volume_bars(trades: DataFrame, bar_size: int = 5000) -> DataFrame:
    """Build volume bars, numbered by the symbol's prior cumulative volume divided by ``bar_size``.

    Trades are not split across bars, so a large trade can leave gaps in the bar numbers.
    """
    with_prior_volume = with_running_aggregates(
        filter_priced_trades(trades).select("symbol", *TRADE_ORDER, "size", "price"),
        keys=["symbol"],
        order=TRADE_ORDER,
        volume_before=running_sum(col("size")).before(),
    )
    bar_number = call_function("div", or_zero("volume_before"), lit(bar_size))
    return with_prior_volume.groupBy("symbol", bar_number.alias("bar_number")).agg(
        F.min("made_at").alias("opened_at"),
        F.max("made_at").alias("closed_at"),
        # Cumulative volume is strictly increasing, and a numeric key avoids sort-based aggregation.
        *ohlcv_aggregates(order=or_zero("volume_before")),
    )
