"""Execution quality benchmarks: VWAP, TWAP, spreads and markouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, least, when

from tapeworks.analytics.candles import turnover
from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.prices import BASIS_POINTS
from tapeworks.functions.times import floor_hour, micros_between, add_periods, utc_date
from tapeworks.market import BUY, ONE_HOUR, ONE_MINUTE, TRADE_ORDER
from tapeworks.operators.trades import filter_priced_trades, filter_buy_sell_trades
from tapeworks.skew.windows import (
    last_non_null,
    running_sum,
    with_lookahead_values,
    with_bounded_window_columns,
    with_running_aggregates,
)


def running_daily_vwap(trades: DataFrame) -> DataFrame:
    """Compute the symbol's cumulative volume and VWAP since UTC midnight at each trade."""
    with_totals = with_running_aggregates(
        filter_priced_trades(trades).withColumn("trade_date", utc_date("made_at")),
        keys=["symbol", "trade_date"],
        order=TRADE_ORDER,
        running_volume=running_sum(col("size")),
        running_turnover=running_sum(turnover()),
    )
    vwap = (col("running_turnover") / col("running_volume")).alias("running_vwap")
    return with_totals.select("seq", "symbol", "trade_date", "running_volume", vwap)


def hourly_twap(trades: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) for each symbol and hour with trades.

    A price applies until the symbol's next trade, so each hour opens at the last earlier price.
    ``covered_us`` is the full hour minus any time before the symbol's very first trade.
    """

    def adjacent_trade_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_at": lag("made_at").over(window),
            "previous_price": lag("price").over(window),
            "next_at": lead("made_at").over(window),
        }

    hour_start = floor_hour("made_at")
    duration_us = micros_between(
        "made_at", least("next_at", add_periods(hour_start, ONE_HOUR))
    )
    carryover_us = when(
        col("previous_at") < hour_start, micros_between(hour_start, "made_at")
    )
    covered_us = F.sum(duration_us + or_zero(carryover_us))
    weighted_sum = F.sum(
        col("price") * duration_us + or_zero(col("previous_price") * carryover_us)
    )
    return (
        with_bounded_window_columns(
            filter_priced_trades(trades),
            ["symbol"],
            TRADE_ORDER,
            1,
            adjacent_trade_columns,
        )
        .groupBy("symbol", hour_start.alias("hour_start"))
        .agg(covered_us.alias("covered_us"), (weighted_sum / covered_us).alias("twap"))
    )


def buy_sell_spread(trades: DataFrame) -> DataFrame:
    """Compute the latest buy and sell prices and spread per trade, once both sides have traded."""
    is_buy = col("is_buy")
    price = col("price")
    made_at = col("made_at")
    with_latest_prices = with_running_aggregates(
        _select_taker_trades(trades),
        keys=["symbol"],
        order=TRADE_ORDER,
        buy_price=last_non_null(when(is_buy, price)),
        sell_price=last_non_null(when(~is_buy, price)),
        bought_at=last_non_null(when(is_buy, made_at)),
        sold_at=last_non_null(when(~is_buy, made_at)),
    )
    buy_price = col("buy_price")
    sell_price = col("sell_price")
    return with_latest_prices.filter(
        buy_price.isNotNull() & sell_price.isNotNull()
    ).select(
        "seq",
        "symbol",
        buy_price,
        sell_price,
        (
            BASIS_POINTS * (buy_price - sell_price) / ((buy_price + sell_price) / 2)
        ).alias("spread_bps"),
        micros_between(least("bought_at", "sold_at"), made_at).alias("opposite_age_us"),
    )


def trade_markouts(trades: DataFrame, horizons: Sequence[int] = (1, 5)) -> DataFrame:
    """Compute the post-trade price and the taker's markout in basis points at each horizon.

    ``horizons`` are in minutes and must be positive. Each adds the columns ``price_<n>m`` and
    ``markout_<n>m_bps``. A positive markout is a gain for the taker.
    """
    price = col("price")
    lookahead_offsets = {f"price_{n}m": n * ONE_MINUTE for n in horizons}

    def markout(future_price: Column) -> Column:
        return (
            BASIS_POINTS
            * when(col("is_buy"), future_price - price).otherwise(price - future_price)
            / price
        )

    return with_lookahead_values(
        _select_taker_trades(trades),
        ["symbol"],
        TRADE_ORDER,
        "price",
        lookahead_offsets,
    ).select(
        "seq",
        "symbol",
        *lookahead_offsets,
        *(markout(col(f"price_{n}m")).alias(f"markout_{n}m_bps") for n in horizons),
    )


def _select_taker_trades(trades: DataFrame) -> DataFrame:
    is_buy = (col("side") == BUY).alias("is_buy")
    return filter_buy_sell_trades(trades).select(
        "symbol", *TRADE_ORDER, "price", is_buy
    )
