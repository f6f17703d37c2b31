"""Measure the watermark trade-off for bars: short delays drop trades, long delays add latency.

A bar is closed by the first trade to arrive, for any symbol, whose event time is at or after the
bar's end plus the delay. All trades in an event-time minute share the same closing trade, so it is
computed on one row per minute, which avoids sorting the trades. Time arithmetic here is in minutes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from tapeworks.functions.aggregates import sum_or_zero
from tapeworks.functions.times import micros_between, period_number, period_start
from tapeworks.market import GRAINS, ONE_MINUTE
from tapeworks.operators.trades import drop_incomplete_trades
from tapeworks.skew.as_of import as_of_join
from tapeworks.skew.windows import running_min
from tapeworks.sources.scratch import materialize

DELAYS = (0, 1, 5, 15, 60, 360)

_SCENARIO_COLUMNS = ("grain", "delay_minutes")


def late_trade_audit(trades: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """Count trades arriving after their bar closed, and the affected bars, per grain and delay."""
    trades_with_minute = _with_trade_minute(trades)
    closing_trades = materialize(
        _find_closing_trades(trades_with_minute, delays), "closings"
    )
    # Nearly all trades precede the earliest closing trade, so drop them before the scenario join.
    cutoffs = closing_trades.groupBy("minute").agg(
        F.min("closed_by.seq").alias("first_closing")
    )
    late_trades_per_bar = (
        trades_with_minute.join(materialize(cutoffs, "first-closings"), "minute")
        .filter("seq > first_closing")
        .join(closing_trades, "minute")
        .filter("seq > closed_by.seq")
        .groupBy(*_SCENARIO_COLUMNS, "symbol", "bar_end")
        .agg(count("*").alias("trades"), F.sum("size").alias("volume"))
    )
    scenarios = trades.sparkSession.range(1, numPartitions=1).select(
        _explode_scenarios(delays)
    )
    return (
        late_trades_per_bar.unionByName(scenarios, allowMissingColumns=True)
        .groupBy(*_SCENARIO_COLUMNS)
        .agg(
            sum_or_zero("trades").alias("lost_trades"),
            sum_or_zero("volume").alias("lost_volume"),
            count("trades").alias("bars_hit"),
        )
    )


def bar_closing_lag(trades: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """Compute the earliest time bars could be written, per grain, delay and period with trades.

    ``closed_at`` is the closing trade's arrival time, and ``lag_us`` its lag behind the period's
    end. While the period is open, both are null and query results exclude it.
    """
    bar_end = period_start(col("bar_end"), ONE_MINUTE)
    closed_at = col("closed_by.received_at")
    return (
        _find_closing_trades(_with_trade_minute(trades), delays)
        .select(
            *_SCENARIO_COLUMNS,
            bar_end.alias("bar_end"),
            closed_at.alias("closed_at"),
            micros_between(bar_end, closed_at).alias("lag_us"),
        )
        .distinct()
    )


def _with_trade_minute(trades: DataFrame) -> DataFrame:
    return drop_incomplete_trades(trades).withColumn(
        "minute", period_number("made_at", ONE_MINUTE)
    )


def _explode_scenarios(delays: Sequence[int]) -> Column:
    """Build a generator column that emits one row per grain and delay, with the bar ``length``."""
    scenarios = (
        struct(
            lit(grain.name).alias("grain"),
            lit(delay).alias("delay_minutes"),
            lit(grain.length // ONE_MINUTE).alias("length"),
        )
        for grain in GRAINS
        for delay in delays
    )
    return inline(array(*scenarios))


def _find_closing_trades(trades: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Find ``bar_end`` and the closing trade (``closed_by``) per traded ``minute`` and scenario."""
    minute = col("minute")
    bar_length = col("length")
    first_arrivals = trades.groupBy("minute").agg(
        F.min("seq").alias("seq"), min_by("received_at", "seq").alias("received_at")
    )
    minute_arrivals = materialize(first_arrivals, "minutes")
    bars = (
        minute_arrivals.select("minute", _explode_scenarios(delays))
        .withColumn("bar_end", minute - pmod(minute, bar_length) + bar_length)
        .withColumn("countdown", -(col("bar_end") + col("delay_minutes")))
    )
    # In reverse event-time order, the running min seq is the first trade at or past each deadline.
    return as_of_join(
        bars,
        minute_arrivals.withColumn("countdown", -minute),
        keys=[],
        probe_order=("countdown", "minute"),
        history_order=("countdown", "minute"),
        closed_by=running_min(
            when(col("seq").isNotNull(), struct("seq", "received_at"))
        ),
    ).drop("length", "countdown")
