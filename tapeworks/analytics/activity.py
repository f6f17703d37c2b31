"""Trading activity reports over stored bars. Null metrics are treated as 0."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    grouping,
    lit,
    map_from_entries,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.times import (
    floor_time,
    to_micros,
    period_number,
    add_periods,
    utc_hour_of_day,
)
from tapeworks.market import BAR_METRICS, ONE_DAY, ONE_HOUR, ONE_MINUTE
from tapeworks.operators.bars import bar_metric_aggregates
from tapeworks.sources.scratch import materialize

HOURS_PER_DAY = ONE_DAY // ONE_HOUR

# Time block length in lookback windows. One in this many bars is replicated to the next block.
_LOOKBACKS_PER_BLOCK = 16


def compute_rolling_activity(
    minute_bars: DataFrame, lookback: timedelta = ONE_HOUR
) -> DataFrame:
    """Compute each symbol's rolling bar count, trade count and volume over ``lookback``.

    The window ends at, and includes, the current bar.
    """
    sum_exprs = {
        "num_bars": lit(1),
        "rolling_trades": or_zero("num_transactions"),
        "rolling_volume": or_zero("total_volume"),
    }
    with_sums = _with_trailing_sums(minute_bars, sum_exprs, lookback, include_own=True)
    return with_sums.select("symbol", "minute_start", *sum_exprs)


def activity_spikes(
    minute_bars: DataFrame,
    lookback: timedelta = ONE_DAY,
    factor: int = 5,
    min_bars: int = 10,
) -> DataFrame:
    """Return bars whose trade count is at least ``factor`` times the symbol's trailing mean.

    The mean covers active minutes in the preceding ``lookback`` and requires ``min_bars`` of them.
    """
    trade_count = col("num_transactions")
    bar_count = col("baseline_bars")
    sum_exprs = {"baseline_bars": lit(1), "baseline_trades": trade_count}
    with_sums = _with_trailing_sums(
        minute_bars.filter(trade_count > 0), sum_exprs, lookback, include_own=False
    )
    baseline_mean = col("baseline_trades") / bar_count
    is_spike = (bar_count >= min_bars) & (
        trade_count * bar_count >= factor * col("baseline_trades")
    )
    return with_sums.filter(is_spike).select(
        "symbol",
        "minute_start",
        trade_count,
        bar_count,
        baseline_mean.alias("baseline_mean"),
        (trade_count / baseline_mean).alias("spike_ratio"),
    )


def _with_trailing_sums(
    minute_bars: DataFrame,
    sum_exprs: dict[str, Column],
    lookback: timedelta,
    include_own: bool,
) -> DataFrame:
    """Add a per-symbol trailing sum over ``lookback`` for each entry in ``sum_exprs``.

    The window is ``(t - lookback, t]`` if ``include_own`` is set, otherwise ``[t - lookback, t)``.
    Bars are partitioned into time blocks, with the tail of each block replicated to the next. Each
    sum is the difference of two cumulative sums, because Spark recomputes a sliding window frame
    for every row.
    """
    block_length = _LOOKBACKS_PER_BLOCK * lookback
    source_block = period_number("minute_start", block_length)
    last_block = period_number(add_periods("minute_start", lookback), block_length)
    block_window = Window.partitionBy("symbol", "block").orderBy("micros")
    end_offset = 0 if include_own else -1

    def cumulative_sum(value: Column, offset: int) -> Column:
        return or_zero(
            F.sum(value).over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    trailing_sums = {
        name: cumulative_sum(value, end_offset)
        - cumulative_sum(value, end_offset - to_micros(lookback))
        for name, value in sum_exprs.items()
    }
    return (
        minute_bars.withColumn("block", explode(sequence(source_block, last_block)))
        .repartition("symbol", "block")
        .withColumn("micros", unix_micros("minute_start"))
        .withColumns(trailing_sums)
        .filter(col("block") == source_block)
    )


def hourly_leaderboard(hour_bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's ``top_n`` symbols by volume, with market volume and previous rank.

    ``previous_rank`` is the rank among all symbols in the previous hour, or null if the symbol had
    no bar then. Each task emits only its local top N and partial aggregates, which avoids shuffling
    the bars. Spark applies this optimization for ``top_n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    bars = hour_bars.select(
        "hour_start", "symbol", or_zero("total_volume").alias("total_volume")
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        desc("total_volume"), "symbol"
    )
    ranked = bars.withColumn("volume_rank", row_number().over(rank_window))
    leaders = materialize(ranked.filter(col("volume_rank") <= top_n), "leaders")
    market_volumes = bars.groupBy("hour_start").agg(
        F.sum("total_volume").alias("market_volume")
    )
    return (
        leaders.join(market_volumes, "hour_start")
        .join(_compute_previous_ranks(bars, leaders), ["hour_start", "symbol"], "left")
        .select(
            "hour_start",
            "volume_rank",
            "symbol",
            "total_volume",
            "market_volume",
            "previous_rank",
        )
    )


def _compute_previous_ranks(bars: DataFrame, leaders: DataFrame) -> DataFrame:
    """Compute each leader's previous-hour rank by counting the bars ranked at or above its own."""
    rank_key = struct((-col("total_volume")).alias("shortfall"), "symbol").alias(
        "standing"
    )
    previous_bars = bars.select(
        add_periods("hour_start", ONE_HOUR).alias("hour_start"), "symbol", rank_key
    )
    previous_leader_bars = materialize(
        previous_bars.join(leaders, ["hour_start", "symbol"], "left_semi"), "standings"
    )
    return (
        previous_bars.select("hour_start", col("standing").alias("rival"))
        .join(previous_leader_bars, "hour_start")
        .filter("rival <= standing")
        .groupBy("hour_start", "symbol")
        .agg(count("*").cast("int").alias("previous_rank"))
    )


def market_totals(hour_bars: DataFrame) -> DataFrame:
    """Aggregate totals for each ``total_level``: symbol_day, symbol, hour, day and all."""
    group_cols = ("symbol", "date", "hour_start")
    by_symbol, by_day, by_hour = (grouping(name) == 0 for name in group_cols)
    level = (
        when(by_symbol & by_day, "symbol_day")
        .when(by_symbol, "symbol")
        .when(by_hour, "hour")
        .when(by_day, "day")
        .otherwise("all")
    )
    grouping_sets = [["symbol", "date"], ["symbol"], ["hour_start"], ["date"], []]
    period_start = coalesce("hour_start", "date").alias("period_start")
    return (
        hour_bars.withColumn("date", floor_time("hour_start", ONE_DAY))
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            level.alias("total_level"),
            count("*").alias("num_bars"),
            *bar_metric_aggregates(),
        )
        .select("total_level", "symbol", period_start, "num_bars", *BAR_METRICS)
    )


def resample_bars(
    minute_bars: DataFrame, interval_minutes: Sequence[int] = (5, 15, 240, 1440)
) -> DataFrame:
    """Resample minute bars to each interval in ``interval_minutes``.

    ``busiest_minute`` is the minute with the highest volume, with ties going to the earliest.
    """
    minute_offset = pmod(period_number("minute_start", ONE_MINUTE), col("bar_minutes"))
    # Encode volume and the earliest-minute tiebreaker in one number so Spark uses hash aggregation.
    volume_key = (
        or_zero("total_volume").cast("bigint") * max(interval_minutes) - minute_offset
    )
    bar_start = add_periods("minute_start", -ONE_MINUTE, minute_offset).alias(
        "bar_start"
    )
    return (
        minute_bars.withColumn("bar_minutes", explode(lit(list(interval_minutes))))
        .groupBy("bar_minutes", "symbol", bar_start)
        .agg(
            count("*").alias("active_minutes"),
            *bar_metric_aggregates(),
            max_by("minute_start", volume_key).alias("busiest_minute"),
        )
    )


def compute_intraday_profiles(hour_bars: DataFrame) -> DataFrame:
    """Compute ``num_bars``, ``num_transactions`` and ``by_hour`` totals for each traded symbol.

    ``by_hour`` maps each UTC hour of the day with trades to its bar count and metrics.
    """
    entry = struct("hour_of_day", struct("num_bars", *BAR_METRICS))
    return (
        hour_bars.filter(col("num_transactions") > 0)
        .groupBy("symbol", utc_hour_of_day("hour_start").alias("hour_of_day"))
        .agg(count("*").alias("num_bars"), *bar_metric_aggregates())
        .groupBy("symbol")
        .agg(
            map_from_entries(collect_list(entry)).alias("by_hour"),
            F.sum("num_bars").alias("num_bars"),
            F.sum("num_transactions").alias("num_transactions"),
        )
    )


def intraday_profile(hour_bars: DataFrame) -> DataFrame:
    """Return 24 rows per symbol, with totals and ``trade_share`` for each UTC hour of the day."""
    hour_metrics = try_element_at("by_hour", col("hour_of_day"))
    return (
        compute_intraday_profiles(hour_bars)
        .withColumn("hour_of_day", explode(lit(list(range(HOURS_PER_DAY)))))
        .select(
            "symbol",
            "hour_of_day",
            *(
                or_zero(hour_metrics[name]).alias(name)
                for name in ("num_bars", *BAR_METRICS)
            ),
            (or_zero(hour_metrics["num_transactions"]) / col("num_transactions")).alias(
                "trade_share"
            ),
        )
    )
