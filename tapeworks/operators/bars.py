"""Build bars from trades, and scan, aggregate and rank them.

A bar holds one symbol's trade count and volume for one period. Periods without trades have no bar.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    window,
)

from tapeworks.functions.aggregates import sum_or_zero
from tapeworks.functions.times import to_interval_string, utc_date
from tapeworks.market import BAR_METRICS, Grain
from tapeworks.operators.trades import filter_symbols
from tapeworks.sources.tables import DAY_COLUMN


def trade_metric_aggregates() -> list[Column]:
    """Return aggregate expressions that compute the two bar metrics from trades."""
    return [count("*").alias("num_transactions"), F.sum("size").alias("total_volume")]


def bar_metric_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up finer-grained bars, treating nulls as 0."""
    return [sum_or_zero(name).alias(name) for name in BAR_METRICS]


def volume_order() -> list[Column]:
    """Return the sort order for all rankings: volume descending, with ties broken by symbol."""
    return [desc("total_volume"), asc("symbol")]


def build_bars(trades: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate complete ``trades`` of all sides into one bar per symbol and UTC minute or hour."""
    return (
        trades.groupBy("symbol", window("made_at", to_interval_string(grain.length)))
        .agg(*trade_metric_aggregates())
        .select("symbol", col("window.start").alias(grain.start), *BAR_METRICS)
    )


def union_grains(
    bars_by_grain: Mapping[Grain, DataFrame], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union bars of several grains, adding a ``grain`` label and a common ``bar_start`` column."""
    labelled = (
        bars.withColumns({"grain": lit(grain.name), "bar_start": col(grain.start)})
        for grain, bars in bars_by_grain.items()
    )
    columns = ("grain", "symbol", "bar_start", *BAR_METRICS, *extra_cols)
    return reduce(DataFrame.unionByName, (bars.select(*columns) for bars in labelled))


def starts_in_range(grain: Grain, start: Column, end: Column) -> Column:
    """Return whether a bar starts in ``[start, end)``."""
    return (col(grain.start) >= start) & (col(grain.start) < end)


def bar_range_scan(
    bars: DataFrame, grain: Grain, start: Column, end: Column
) -> DataFrame:
    """Return the bars that start in ``[start, end)``, pruning day partitions if present."""
    if DAY_COLUMN in bars.columns:
        bars = bars.filter(col(DAY_COLUMN).between(utc_date(start), utc_date(end)))
    return bars.filter(starts_in_range(grain, start, end)).select(
        "symbol", grain.start, *BAR_METRICS
    )


def scan_bars_by_symbol(
    bars: DataFrame, grain: Grain, symbols: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return the bars for ``symbols`` that start in ``[start, end)``."""
    return filter_symbols(bar_range_scan(bars, grain, start, end), symbols)


def sum_trade_counts(bars: DataFrame) -> DataFrame:
    """Sum the trade counts of ``bars`` into ``num_trades`` per symbol."""
    return bars.groupBy("symbol").agg(
        sum_or_zero("num_transactions").alias("num_trades")
    )


def sum_volume_by_symbol(bars: DataFrame) -> DataFrame:
    """Sum the ``total_volume`` of ``bars`` per symbol."""
    return bars.groupBy("symbol").agg(sum_or_zero("total_volume").alias("total_volume"))


def rank_top_by_volume(volumes: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` symbols by volume, with a 1-based ``volume_rank``."""
    entry = struct((-col("total_volume")).alias("order"), "symbol", "total_volume")
    return (
        volumes.orderBy(*volume_order())
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("ranking"))
        .select(posexplode("ranking").alias("place", "entry"))
        .select(
            (col("place") + 1).alias("volume_rank"),
            "entry.symbol",
            "entry.total_volume",
        )
    )


def collect_series_by_symbol(bars: DataFrame, grain: Grain) -> DataFrame:
    """Collect the bars of a lookback range into one time-ordered ``series`` array per symbol."""
    metrics = [name for name in BAR_METRICS if name in bars.columns]
    series = sort_array(collect_list(struct(grain.start, *metrics)))
    return bars.groupBy("symbol").agg(series.alias("series"))
