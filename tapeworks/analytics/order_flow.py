"""Order flow analytics: imbalance, volume profile, large orders, round trips and price impact."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    log,
    min_by,
    struct,
    try_divide,
    when,
)

from tapeworks.analytics.candles import first_price, last_price, turnover
from tapeworks.functions.aggregates import safe_corr, slope, sum_or_zero
from tapeworks.functions.prices import BASIS_POINTS, is_outside_band
from tapeworks.functions.times import (
    floor_hour,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from tapeworks.market import BUY, ONE_MINUTE, SELL, TRADE_ORDER
from tapeworks.operators.bars import trade_metric_aggregates
from tapeworks.operators.trades import filter_priced_trades, filter_buy_sell_trades
from tapeworks.skew.quantiles import percentile, rank_histogram
from tapeworks.skew.windows import with_bounded_window_columns
from tapeworks.sources.scratch import materialize


def side_volume(side: str) -> Column:
    """Sum the sizes of a group's trades whose side exactly matches ``side``."""
    return sum_or_zero(when(col("side") == side, col("size")))


def imbalance() -> Column:
    """Return net buy volume as a share of a group's Buy and Sell volume; null if it has neither."""
    buy_volume = side_volume(BUY)
    sell_volume = side_volume(SELL)
    return try_divide(buy_volume - sell_volume, buy_volume + sell_volume)


def order_flow_imbalance(trades: DataFrame) -> DataFrame:
    """Compute buy/sell imbalance and cumulative net buy volume per symbol and hour."""
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start")
    net_volume = col("buy_volume") - col("sell_volume")
    return (
        filter_priced_trades(trades)
        .groupBy("symbol", floor_hour("made_at").alias("hour_start"))
        .agg(
            side_volume(BUY).alias("buy_volume"),
            side_volume(SELL).alias("sell_volume"),
            (F.sum("size") - side_volume(BUY) - side_volume(SELL)).alias(
                "other_volume"
            ),
            imbalance().alias("imbalance"),
        )
        .withColumn("running_net", F.sum(net_volume).over(symbol_window))
    )


def volume_profile(trades: DataFrame) -> DataFrame:
    """Compute the highest-volume price and central 70 percent volume band per symbol and day."""
    group_keys = ["symbol", "trade_date"]
    volume_by_price = (
        filter_priced_trades(trades)
        .groupBy("symbol", utc_date("made_at").alias("trade_date"), "price")
        .agg(F.sum("size").alias("volume"))
    )
    return (
        rank_histogram(volume_by_price, group_keys, "price", "volume")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("num_levels"),
            F.sum("volume").alias("total_volume"),
            min_by("price", struct(-col("volume"), "price")).alias("busiest_price"),
            F.max("volume").alias("busiest_volume"),
            percentile("price", 15).alias("band_low"),
            percentile("price", 50).alias("median_price"),
            percentile("price", 85).alias("band_high"),
        )
    )


def reconstruct_taker_orders(trades: DataFrame) -> DataFrame:
    """Reconstruct taker orders by grouping fills on symbol, timestamp and side."""
    return (
        filter_priced_trades(trades)
        .groupBy("symbol", "made_at", "side")
        .agg(
            F.sum("size").alias("order_size"),
            count("*").alias("num_fills"),
            count_distinct("price").alias("num_prices"),
            (F.sum(turnover()) / F.sum("size")).alias("vwap"),
        )
    )


def large_orders(trades: DataFrame, percent: int = 99) -> DataFrame:
    """Find orders at or above the exact ``percent`` percentile of their symbol's order sizes."""
    orders = materialize(reconstruct_taker_orders(trades), "orders")
    size_counts = orders.groupBy("symbol", "order_size").count()
    thresholds = (
        rank_histogram(size_counts, ["symbol"], "order_size", "count")
        .groupBy("symbol")
        .agg(percentile("order_size", percent).alias("size_threshold"))
    )
    metric_columns = ("order_size", "size_threshold", "num_fills", "num_prices", "vwap")
    return (
        orders.join(materialize(thresholds, "thresholds"), "symbol")
        .filter("order_size >= size_threshold")
        .select("symbol", "made_at", "side", *metric_columns)
    )


def round_trip_volume(
    trades: DataFrame, max_gap: timedelta = ONE_MINUTE, tolerance: float = 0.001
) -> DataFrame:
    """Count reversal trades and compute their share of volume, per symbol and day.

    A trade is a reversal if the symbol's previous trade of the same size was on the opposite side,
    at most ``max_gap`` earlier, and priced within ``tolerance``. This pattern can indicate wash
    trading, which inflates a symbol's position in volume rankings.
    """

    def flag_reversals(window: WindowSpec) -> dict[str, Column]:
        prev_side, prev_time, prev_price = (
            lag(name).over(window) for name in ("side", "made_at", "price")
        )
        is_within_gap = micros_between(prev_time, "made_at") <= to_micros(max_gap)
        is_within_tolerance = ~is_outside_band(col("price") / prev_price, tolerance)
        return {
            "is_reversal": (prev_side != col("side"))
            & is_within_gap
            & is_within_tolerance
        }

    reversed_volume = sum_or_zero(when(col("is_reversal"), col("size")))
    return (
        with_bounded_window_columns(
            filter_buy_sell_trades(trades),
            ["symbol", "size"],
            TRADE_ORDER,
            1,
            flag_reversals,
        )
        .groupBy("symbol", utc_date("made_at").alias("trade_date"))
        .agg(
            *trade_metric_aggregates(),
            count_if("is_reversal").alias("reversed_trades"),
            reversed_volume.alias("reversed_volume"),
            (reversed_volume / F.sum("size")).alias("reversed_share"),
        )
    )


def fit_price_impact(
    trades: DataFrame, period: timedelta = 15 * ONE_MINUTE, min_periods: int = 10
) -> DataFrame:
    """Fit a per-symbol OLS regression of period log returns, in basis points, on imbalance.

    Requires at least two trades per period, and ``min_periods`` with varying imbalance per symbol.
    """
    observations = (
        filter_buy_sell_trades(trades)
        .groupBy(floor_time("made_at", period), "symbol")
        .agg(
            count("*").alias("num_trades"),
            imbalance().alias("x"),
            (BASIS_POINTS * log(last_price() / first_price())).alias("y"),
        )
        .filter(col("num_trades") >= 2)
    )
    return (
        observations.groupBy("symbol")
        .agg(
            count("*").alias("num_periods"),
            slope("y", "x").alias("slope"),
            (avg("y") - slope("y", "x") * avg("x")).alias("intercept"),
            (safe_corr("x", "y") ** 2).alias("r_squared"),
        )
        .filter((col("num_periods") >= min_periods) & col("slope").isNotNull())
    )
