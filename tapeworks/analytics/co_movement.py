"""Co-movement of hourly returns across symbols.

Each pair is compared only over the hours in which both symbols have a return. Symbols are compared
against a fixed number of reference symbols (leaders), so cost is linear in the number of symbols.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    exp,
    lag,
    lit,
    log,
    min_by,
    struct,
    try_element_at,
    when,
)

from tapeworks.analytics.candles import build_candles
from tapeworks.functions.aggregates import safe_corr, slope, has_multiple_values
from tapeworks.market import HOURLY
from tapeworks.operators.trades import filter_symbols, filter_priced_trades
from tapeworks.sources.scratch import materialize


def compute_hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute the trade count and close-to-close ``log_return`` per symbol and traded hour.

    The return is null in a symbol's first hour.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start")
    price_ratio = col("close_price") / lag("close_price").over(symbol_window)
    return build_candles(trades, HOURLY).select(
        "symbol", "hour_start", "num_transactions", log(price_ratio).alias("log_return")
    )


def compute_market_index(trades: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute hourly advance/decline counts and a market index starting from ``base_level``.

    The index is a weighted geometric mean of prices. A symbol becomes a constituent after its first
    traded hour, and its last price is carried forward through hours without trades. Contract sizes
    differ, so symbols are weighted by trade count. Weights are computed over the full dataset and
    stay fixed, so a price move has the same weight whenever it occurs, and a bad tick has no
    lasting effect once the price reverts.
    """
    log_return = col("log_return")
    weight = col("weight")
    hourly_stats = (
        compute_hourly_returns(trades)
        .withColumn(
            "weight", F.sum("num_transactions").over(Window.partitionBy("symbol"))
        )
        .groupBy("hour_start")
        .agg(
            count(log_return).alias("num_symbols"),
            count_if(log_return > 0).alias("num_rising"),
            count_if(log_return < 0).alias("num_falling"),
            F.sum(weight * log_return).alias("weighted_moves"),
            F.sum(when(log_return.isNull(), weight)).alias("joining_weight"),
        )
    )
    # An unpartitioned window is safe: at one row per hour, a century of data fits in one task.
    cumulative_window = Window.orderBy("hour_start")
    total_weight = F.sum("joining_weight").over(
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_stats.withColumn("market_return", col("weighted_moves") / total_weight)
        .withColumn(
            "index_level",
            base_level * exp(F.sum("market_return").over(cumulative_window)),
        )
        .filter("num_symbols > 0")
        .drop("weighted_moves", "joining_weight")
    )


def return_correlations(
    trades: DataFrame, top_n: int = 100, min_hours: int = 12
) -> DataFrame:
    """Compute the upper triangle of the correlation matrix of the ``top_n`` most traded symbols."""
    leaders = _get_most_traded_symbols(filter_priced_trades(trades), count("*"), top_n)
    leader_returns = materialize(
        compute_hourly_returns(filter_symbols(trades, leaders)), "leading-returns"
    )
    pair_stats = _compute_pairwise_stats(
        leader_returns, leader_returns, col("symbol") < col("leader"), min_hours
    )
    return pair_stats.select(
        col("symbol").alias("symbol_a"),
        col("leader").alias("symbol_b"),
        "num_hours",
        "correlation",
    )


def benchmark_betas(
    trades: DataFrame, benchmark: str, min_hours: int = 12
) -> DataFrame:
    """Compute beta and correlation against ``benchmark`` for every other symbol."""
    benchmark_returns = materialize(
        compute_hourly_returns(filter_symbols(trades, [benchmark])), "leading-returns"
    )
    pair_stats = _compute_pairwise_stats(
        compute_hourly_returns(trades),
        benchmark_returns,
        col("symbol") != benchmark,
        min_hours,
    )
    return pair_stats.select("symbol", "num_hours", "beta", "correlation")


def co_movement_groups(
    trades: DataFrame,
    num_leaders: int = 50,
    min_correlation: float = 0.6,
    min_hours: int = 12,
) -> DataFrame:
    """Link each symbol to its most correlated leader and cluster by connected component.

    Each cluster is labeled with its lexicographically smallest symbol. Unlinked symbols form
    singleton clusters.
    """
    returns = materialize(compute_hourly_returns(trades), "returns")
    leaders = _get_most_traded_symbols(returns, F.sum("num_transactions"), num_leaders)
    leader_returns = materialize(filter_symbols(returns, leaders), "leading-returns")
    # Round so that equal correlations tie regardless of floating-point summation order.
    negated_correlation = -F.round("correlation", 12)
    best_matches = (
        _compute_pairwise_stats(
            returns, leader_returns, col("symbol") != col("leader"), min_hours
        )
        .filter(col("correlation") > min_correlation)
        .groupBy("symbol")
        .agg(min_by("leader", struct(negated_correlation, "leader")).alias("linked_to"))
    )
    links = materialize(
        returns.select("symbol").distinct().join(best_matches, "symbol", "left"),
        "links",
    )

    # Every link points to a leader, so the small leader subgraph determines all components.
    roots = _roots(dict(filter_symbols(links, leaders).collect()))
    root_map = create_map(*(lit(symbol) for pair in roots.items() for symbol in pair))
    root = try_element_at(
        root_map.cast("map<string, string>"), coalesce("linked_to", "symbol")
    )
    with_roots = links.withColumn("root", root)
    clusters = (
        with_roots.filter(col("root").isNotNull())
        .groupBy("root")
        .agg(F.min("symbol").alias("least"), count("*").alias("members"))
    )
    # Safe to broadcast: there is at most one cluster per leader.
    return with_roots.join(broadcast(clusters), "root", "left").select(
        "symbol",
        "linked_to",
        coalesce("least", "symbol").alias("group_symbol"),
        coalesce("members", lit(1)).alias("group_size"),
    )


def _get_most_traded_symbols(df: DataFrame, num_trades: Column, n: int) -> list[str]:
    """Return the top ``n`` symbols by trade count, breaking ties by symbol."""
    totals = df.groupBy("symbol").agg(num_trades.alias("trades"))
    return [row.symbol for row in totals.orderBy(desc("trades"), "symbol").take(n)]


def _compute_pairwise_stats(
    returns: DataFrame, leader_returns: DataFrame, pair_filter: Column, min_hours: int
) -> DataFrame:
    """Compute correlation and beta for each (``symbol``, ``leader``) pair matching ``pair_filter``.

    Both are null if either return series is constant. ``leader_returns`` should be materialized so
    Spark knows it is small and avoids shuffling all returns on the low-cardinality hour key.
    """
    symbol_series = returns.select("symbol", "hour_start", col("log_return").alias("y"))
    leader_series = leader_returns.select("symbol", "hour_start", "log_return").toDF(
        "leader", "hour_start", "x"
    )
    return (
        symbol_series.join(leader_series, "hour_start")
        .filter(pair_filter & col("x").isNotNull() & col("y").isNotNull())
        .groupBy("symbol", "leader")
        .agg(
            count("*").alias("num_hours"),
            when(has_multiple_values("y"), slope("y", "x")).alias("beta"),
            safe_corr("x", "y").alias("correlation"),
        )
        .filter(col("num_hours") >= min_hours)
    )


def _roots(links: Mapping[str, str | None]) -> dict[str, str]:
    """Map each leader to the terminal node it reaches, or the smallest node of the cycle it enters."""
    roots = {}
    for leader in links:
        path, node = [], leader
        while node not in path:
            path.append(node)
            node = node if links[node] is None else links[node]
        roots[leader] = min(path[path.index(node) :])
    return roots
