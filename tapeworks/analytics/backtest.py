"""Backtest a breakout strategy on each symbol's minute close prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    lag,
    last,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    when,
)

from tapeworks.analytics.candles import get_close_prices
from tapeworks.market import MINUTELY

LOOKBACKS = (10, 20, 60, 240)


def backtest_breakouts(
    trades: DataFrame, lookbacks: Sequence[int] = LOOKBACKS, fee_rate: float = 0.001
) -> DataFrame:
    """Compute entries, final equity, max drawdown and buy-and-hold equity per symbol and lookback.

    The strategy buys at a close above all of the previous ``lookback`` closes and sells at a close
    below all of them. Equity starts at 1, and each trade costs ``fee_rate`` times current equity.
    The position is long whenever the latest breakout was upward, so no stateful loop is needed.
    """
    if not lookbacks or min(lookbacks) < 1:
        raise ValueError("there must be look-backs, each of at least one close")
    close = col("close_price")
    is_invested = col("invested")
    equity = col("equity")
    symbol_window = Window.partitionBy("symbol").orderBy("minute_start")
    strategy_window = Window.partitionBy("symbol", "lookback").orderBy("minute_start")

    def breakout_signal(lookback: int) -> Column:
        """Return true for an upward breakout, false for a downward one, and null otherwise."""
        lookback_window = symbol_window.rowsBetween(-lookback, -1)
        return (
            when(row_number().over(symbol_window) <= lookback, None)
            .when(close > F.max(close).over(lookback_window), True)
            .when(close < F.min(close).over(lookback_window), False)
        )

    breakouts = create_map(
        *(expr for n in set(lookbacks) for expr in (lit(n), breakout_signal(n)))
    )
    was_invested = lag(is_invested, default=False).over(strategy_window)
    growth_factor = when(
        was_invested, close / lag(close).over(strategy_window)
    ).otherwise(1.0)
    fee_factor = when(is_invested != was_invested, 1 - fee_rate).otherwise(1.0)
    return (
        get_close_prices(trades, MINUTELY)
        .withColumn("breakouts", breakouts)
        .select(
            "symbol",
            "minute_start",
            close,
            explode("breakouts").alias("lookback", "upwards"),
        )
        .withColumn(
            "invested",
            last("upwards", ignorenulls=True).over(strategy_window).eqNullSafe(True),
        )
        .withColumns(
            {
                "enters": is_invested & ~was_invested,
                "equity": product(growth_factor * fee_factor).over(strategy_window),
            }
        )
        .withColumn("drawdown", 1 - equity / F.max(equity).over(strategy_window))
        .groupBy("symbol", "lookback")
        .agg(
            count_if("enters").alias("num_entries"),
            max_by(equity, "minute_start").alias("final_equity"),
            F.max("drawdown").alias("max_drawdown"),
            (max_by(close, "minute_start") / min_by(close, "minute_start")).alias(
                "hold_equity"
            ),
        )
    )
