"""Per-symbol trend and risk indicators. Periods without trades are skipped, not gap-filled."""

from collections.abc import Iterator, Mapping
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    log,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tapeworks.analytics.candles import get_close_prices
from tapeworks.functions.times import utc_date
from tapeworks.market import ONE_MINUTE, MINUTELY, TRADE_ORDER, Grain
from tapeworks.operators.trades import filter_priced_trades
from tapeworks.skew.windows import running_max, with_running_aggregates
from tapeworks.sources.scratch import materialize


def moving_average_bands(
    trades: DataFrame, periods: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``periods`` minute closes, with bands at ``num_std`` sigma."""
    symbol_window = Window.partitionBy("symbol").orderBy("minute_start")
    rolling_window = symbol_window.rowsBetween(1 - periods, Window.currentRow)
    mean = col("moving_mean")
    band_offset = num_std * col("deviation")
    return (
        get_close_prices(trades, MINUTELY)
        .withColumns(
            {
                "place": row_number().over(symbol_window),
                "moving_mean": avg("close_price").over(rolling_window),
                "deviation": stddev_pop("close_price").over(rolling_window),
            }
        )
        .where(col("place") >= periods)
        .withColumns(
            {"upper_band": mean + band_offset, "lower_band": mean - band_offset}
        )
        .drop("place", "deviation")
    )


def compute_ema_and_rsi(
    trades: DataFrame,
    fast_period: int = 12,
    slow_period: int = 26,
    rsi_period: int = 14,
) -> DataFrame:
    """Compute fast and slow exponential moving averages and Wilder's RSI of the minute closes.

    Each indicator is computed over the symbol's full history.
    """
    alphas = {
        "ema_fast": 2 / (fast_period + 1),
        "ema_slow": 2 / (slow_period + 1),
        "gain": 1 / rsi_period,
        "loss": 1 / rsi_period,
    }
    close = col("close_price")
    change = col("change")
    symbol_window = Window.partitionBy("symbol").orderBy("minute_start")
    series = (
        get_close_prices(trades, MINUTELY)
        .repartition("symbol")
        .withColumn("change", close - lag(close).over(symbol_window))
        .sortWithinPartitions("symbol", "minute_start")
        .select(
            "symbol",
            unix_micros("minute_start").alias("minute"),
            close,
            change.isNull().alias("is_first"),
            close.alias("ema_fast"),
            close.alias("ema_slow"),
            when(change < 0, 0.0).otherwise(change).alias("gain"),
            when(change >= 0, 0.0).otherwise(-change).alias("loss"),
        )
    )
    gain, loss = col("gain"), col("loss")
    return series.mapInPandas(
        lambda batches: _apply_ewma(batches, alphas), series.schema
    ).select(
        "symbol",
        timestamp_micros("minute").alias("minute_start"),
        close,
        "ema_fast",
        "ema_slow",
        try_divide(100 * gain, gain + loss).alias("rsi"),
    )


def _apply_ewma(
    batches: Iterator[pd.DataFrame], alphas: Mapping[str, float]
) -> Iterator[pd.DataFrame]:
    """Apply an EWMA to each column in ``alphas``, holding one sorted batch in memory at a time.

    The last smoothed row of each batch is prepended to the next to carry the state forward.
    """
    last_row = None
    for batch in batches:
        pdf = pd.concat([last_row, batch], ignore_index=True)
        symbol_groups = pdf.groupby(pdf["is_first"].cumsum())
        for name, alpha in alphas.items():
            pdf[name] = (
                symbol_groups[name].ewm(alpha=alpha, adjust=False).mean().to_numpy()
            )
        last_row = pdf.tail(1)
        yield pdf.tail(len(batch))


def realized_volatility(
    trades: DataFrame, period: timedelta = 5 * ONE_MINUTE
) -> DataFrame:
    """Compute the root sum of squared log returns between ``period`` closes, per symbol and day."""
    grain = Grain("period", period)
    daily_window = Window.partitionBy("symbol", "trade_date").orderBy(grain.start)
    log_return = col("move")
    return (
        get_close_prices(trades, grain)
        .withColumn("trade_date", utc_date(grain.start))
        .withColumn(
            "move", log(col("close_price") / lag("close_price").over(daily_window))
        )
        .where(log_return.isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").alias("num_returns"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each symbol's trade-level maximum drawdown and the time it recovered.

    One ordered pass finds the trough. The peak and recovery times are then the earliest matching
    trade timestamps, which can be aggregated without sorting.
    """
    priced_trades = filter_priced_trades(trades).select("symbol", *TRADE_ORDER, "price")
    price = col("price")
    made_at = col("made_at")
    peak = col("peak_price")
    sort_key = struct(*TRADE_ORDER)
    drawdown = struct(
        (price / peak).alias("ratio"),
        sort_key.alias("trough"),
        price.alias("trough_price"),
        peak,
    )
    max_drawdowns = (
        with_running_aggregates(
            priced_trades, ["symbol"], TRADE_ORDER, peak_price=running_max(price)
        )
        .where(price < peak)
        .groupBy("symbol")
        .agg(F.min(drawdown).alias("fall"))
        .select("symbol", "fall.*")
    )
    return (
        priced_trades.join(materialize(max_drawdowns, "worst-falls"), "symbol")
        .where(price >= peak)
        .groupBy(*max_drawdowns.columns)
        .agg(
            F.min(made_at).alias("peak_at"),
            F.min(when(sort_key > col("trough"), made_at)).alias("recovered_at"),
        )
        .select(
            "symbol",
            "peak_at",
            peak,
            col("trough.made_at").alias("trough_at"),
            "trough_price",
            (1 - col("ratio")).alias("drawdown"),
            "recovered_at",
        )
    )
