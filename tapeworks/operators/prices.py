"""Compute and look up the last traded price per symbol and side.

The latest trade is determined by arrival order, not event time, and need not be a complete trade.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tapeworks.functions.prices import key_side, key_symbol, parse_price, price_key
from tapeworks.market import BUY, SELL


def filter_price_updates(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null symbol, side and price, including NaN prices."""
    return trades.dropna(subset=["symbol", "side"]).filter(col("price").isNotNull())


def get_latest_prices(trades: DataFrame) -> DataFrame:
    """Return the ``price`` and ``seq`` of the latest archived trade per symbol and side."""
    return (
        filter_price_updates(trades)
        .groupBy("symbol", "side")
        .agg(max_by("price", "seq").alias("price"), F.max("seq").alias("seq"))
        .select(
            "symbol",
            "side",
            price_key("symbol", "side").alias("cache_key"),
            "price",
            "seq",
        )
    )


def get_latest_feed_prices(messages: DataFrame) -> DataFrame:
    """Return the ``price`` and feed position of the latest message per ``cache_key``."""
    return (
        filter_price_updates(messages)
        .groupBy(price_key("symbol", "side").alias("cache_key"))
        .agg(F.max(struct("frame_seq", "pos", "price")).alias("last"))
        .select("cache_key", "last.price", "last.frame_seq", "last.pos")
    )


def parse_cache_entries(entries: DataFrame) -> DataFrame:
    """Parse string entries from a key-value store into price rows with a null feed position."""
    return entries.select(
        "cache_key",
        parse_price(col("cache_value")).alias("price"),
        lit(None).cast("bigint").alias("frame_seq"),
        lit(None).cast("int").alias("pos"),
    )


def lookup_prices(prices: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Look up the Buy and Sell entries for ``symbols`` by exact key; either may be missing."""
    keys = [
        price_key(lit(symbol), lit(side)) for symbol in symbols for side in (BUY, SELL)
    ]
    return prices.filter(col("cache_key").isin(*keys)).select("cache_key", "price")


def split_cache_keys(prices: DataFrame) -> DataFrame:
    """Return the Buy and Sell entries as ``symbol``, ``side`` and ``price`` columns."""
    symbol = key_symbol("cache_key")
    side = key_side("cache_key")
    return prices.filter(side.isin(BUY, SELL)).select(
        symbol.alias("symbol"), side.alias("side"), "price"
    )


def pivot_sides(prices: DataFrame) -> DataFrame:
    """Pivot to one row per symbol with ``buy_price`` and ``sell_price``; a missing side is null."""
    return prices.groupBy("symbol").agg(
        F.max(when(col("side") == BUY, col("price"))).alias("buy_price"),
        F.max(when(col("side") == SELL, col("price"))).alias("sell_price"),
    )
