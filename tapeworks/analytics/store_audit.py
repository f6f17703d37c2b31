"""Audit the bar tables for missing data and the price store for invalid or stale entries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lit, when

from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.prices import is_real_price, key_side, price_key
from tapeworks.functions.times import (
    floor_hour,
    timestamp_literal,
    lookback_bounds,
    period_number,
    add_periods,
)
from tapeworks.market import BUY, ONE_DAY, ONE_HOUR, HOURLY, ONE_MINUTE, SELL
from tapeworks.operators.bars import bar_range_scan


def reconcile_bars(minute_bars: DataFrame, hour_bars: DataFrame) -> DataFrame:
    """Return the (symbol, hour) pairs whose minute bars do not sum to their hour bar.

    ``status`` is ``hour_missing``, ``minutes_missing`` or ``differs``. Null metrics count as 0.
    """

    def select_metrics(bars: DataFrame, grain: str) -> DataFrame:
        return bars.select(
            "symbol",
            floor_hour(f"{grain}_start").alias("hour_start"),
            or_zero("num_transactions").alias(f"{grain}_trades"),
            or_zero("total_volume").alias(f"{grain}_volume"),
        )

    metric_columns = ("minute_trades", "minute_volume", "hour_trades", "hour_volume")
    status = (
        when(col("hour_trades").isNull(), "hour_missing")
        .when(col("minute_trades").isNull(), "minutes_missing")
        .when(
            expr("minute_trades <> hour_trades OR minute_volume <> hour_volume"),
            "differs",
        )
    )
    return (
        select_metrics(minute_bars, "minute")
        .unionByName(select_metrics(hour_bars, "hour"), allowMissingColumns=True)
        .groupBy("symbol", "hour_start")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .select("symbol", "hour_start", status.alias("status"), *metric_columns)
        .filter(col("status").isNotNull())
    )


def bar_gaps(minute_bars: DataFrame, min_gap: timedelta = ONE_HOUR) -> DataFrame:
    """Find gaps of at least ``min_gap`` between a symbol's consecutive bars.

    No such gap fits in a ``min_gap`` bucket, so only each bucket's first and last bars are checked.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("first")
    missing_minutes = period_number("gap_end", ONE_MINUTE) - period_number(
        "gap_start", ONE_MINUTE
    )
    return (
        minute_bars.groupBy("symbol", period_number("minute_start", min_gap))
        .agg(F.min("minute_start").alias("first"), F.max("minute_start").alias("last"))
        .select(
            "symbol",
            add_periods(lag("last").over(symbol_window), ONE_MINUTE).alias("gap_start"),
            col("first").alias("gap_end"),
        )
        .withColumn("missing_minutes", missing_minutes)
        .filter(col("missing_minutes") >= min_gap / ONE_MINUTE)
    )


def audit_price_store(
    prices: DataFrame,
    hour_bars: DataFrame,
    as_of: datetime | None = None,
    dormant_after: timedelta = 7 * ONE_DAY,
) -> DataFrame:
    """Classify each stored price with a ``finding``, since entries have no TTL.

    The finding is the first match among ``foreign_key``, ``unknown_side``, ``unreadable``,
    ``unreal_price`` (non-finite or non-positive), ``dormant`` and ``sound``. A symbol is dormant if
    it has no trades in the full hours of ``dormant_after``; otherwise ``last_traded_hour`` is set.
    """
    lookback_range = lookback_bounds(
        timestamp_literal(as_of), ONE_HOUR, dormant_after // ONE_HOUR
    )
    active_keys = (
        bar_range_scan(hour_bars, HOURLY, *lookback_range)
        .filter(col("num_transactions") > 0)
        .groupBy("symbol")
        .agg(F.max("hour_start").alias("last_traded_hour"))
        .withColumn("side", explode(lit([BUY, SELL])))
        .select(price_key("symbol", "side").alias("cache_key"), "last_traded_hour")
    )
    side = key_side("cache_key")
    price = col("price")
    finding = (
        when(side.isNull(), "foreign_key")
        .when(~side.isin(BUY, SELL), "unknown_side")
        .when(price.isNull(), "unreadable")
        .when(~is_real_price(price), "unreal_price")
        .when(col("last_traded_hour").isNull(), "dormant")
        .otherwise("sound")
    )
    return prices.join(active_keys, "cache_key", "left").select(
        "cache_key", price, "last_traded_hour", finding.alias("finding")
    )
