"""Full-archive summaries that use map-side partial aggregation to minimize shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from tapeworks.functions.times import floor_hour, add_periods
from tapeworks.market import ONE_HOUR
from tapeworks.operators.trades import drop_incomplete_trades, filter_priced_trades
from tapeworks.sources.scratch import materialize

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_REGISTER_BITS = 14


def compute_size_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 trade sizes per symbol, without interpolation."""
    percents = (50, 90, 99)
    sizes = percentile_approx(
        "size", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        drop_incomplete_trades(trades)
        .groupBy("symbol")
        .agg(
            count("*").alias("num_trades"),
            *(
                sizes[index].alias(f"size_p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def estimate_market_breadth(trades: DataFrame, window_hours: int = 24) -> DataFrame:
    """Count trades, symbols and price levels over the trailing ``window_hours``, per traded hour.

    Distinct counts are approximate: HyperLogLog sketches are built once per hour, then merged.
    """
    distinct_keys = {"num_symbols": ["symbol"], "num_price_levels": ["symbol", "price"]}
    sketches = (
        hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS).alias(name)
        for name, columns in distinct_keys.items()
    )
    return (
        filter_priced_trades(trades)
        .groupBy(floor_hour("made_at").alias("traded_hour"))
        .agg(count("*").alias("num_trades"), *sketches)
        .withColumn("age", explode(sequence(lit(0), lit(window_hours - 1))))
        .groupBy(add_periods("traded_hour", ONE_HOUR, col("age")).alias("hour_start"))
        .agg(
            F.min("age").alias("least_age"),
            F.sum("num_trades").alias("num_trades"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
        .filter(col("least_age") == 0)
        .drop("least_age")
    )


def find_frequent_trade_sizes(
    trades: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find the (symbol, size) pairs that account for at least ``min_share`` of all trades.

    Counts are exact: sizes have low cardinality, so partial aggregation keeps the shuffle small.
    """
    grouped_trades = drop_incomplete_trades(trades).groupBy("symbol", "size")
    size_counts = materialize(
        grouped_trades.agg(count("*").alias("est_trades")), "sizes"
    )
    num_trades = size_counts.agg(F.sum("est_trades")).first()[0] or 0
    frequent_sizes = size_counts.filter(col("est_trades") >= min_share * num_trades)
    return frequent_sizes.withColumn("total_trades", lit(num_trades).cast("bigint"))
