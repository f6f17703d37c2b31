"""Backfill, repair and downsample stored bar tables. All operations are idempotent."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    every,
    greatest,
    lit,
    struct,
    when,
)

from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.times import (
    floor_hour,
    floor_time,
    timestamp_literal,
    period_number,
    period_start,
    utc_date,
)
from tapeworks.market import BAR_METRICS, HOURLY, ONE_MINUTE, MINUTELY, Grain
from tapeworks.operators.bars import (
    bar_range_scan,
    build_bars,
    starts_in_range,
    bar_metric_aggregates,
)
from tapeworks.operators.trades import drop_incomplete_trades
from tapeworks.sources.scratch import materialize
from tapeworks.sources.tables import DAY_COLUMN, KeyedTable, ParquetTable


def backfill_bars(trades: DataFrame, table: KeyedTable, grain: Grain) -> DataFrame:
    """Rebuild bars from archived ``trades``, including all late arrivals, and upsert them.

    Returns the whole table with each row's ``outcome``: inserted, replaced or kept. The joins that
    determine it cover only the rebuilt time range, regardless of the table's size.
    """
    join_keys = ["symbol", grain.start]
    rebuilt = materialize(
        build_bars(drop_incomplete_trades(trades), grain), "rebuilt-bars"
    )
    time_range = _get_time_range(rebuilt, grain)
    stored = bar_range_scan(table.read(), grain, *time_range)
    replaced = stored.select(*join_keys, lit("replaced").alias("outcome"))
    # Materialize first: after the upsert, an unversioned store cannot tell inserts from updates.
    outcomes = materialize(
        rebuilt.select(*join_keys).join(replaced, join_keys, "left"), "outcomes"
    )
    table.upsert(rebuilt)

    merged = table.read()
    in_range = bar_range_scan(merged, grain, *time_range)
    out_of_range = merged.filter(~starts_in_range(grain, *time_range)).select(
        *in_range.columns
    )
    labelled = in_range.join(
        outcomes.fillna({"outcome": "inserted"}), join_keys, "left"
    )
    return labelled.unionByName(out_of_range, allowMissingColumns=True).fillna(
        {"outcome": "kept"}
    )


def _get_time_range(bars: DataFrame, grain: Grain) -> tuple[Column, Column]:
    """Return the time range ``[start, end)`` that covers all ``bars``."""
    period = period_number(grain.start, grain.length)
    first, last = bars.agg(or_zero(F.min(period)), or_zero(F.max(period))).first()
    return period_start(lit(first), grain.length), period_start(
        lit(last + 1), grain.length
    )


def restore_hour_bars(minute_bars: DataFrame, hour_table: KeyedTable) -> DataFrame:
    """Repair hour bars from their minute bars and return the changed rows.

    An hour bar is rebuilt if it is missing or has fewer trades than its minute bars. A higher count
    is trusted, since hour bars allow more time for late trades, so all other bars only have their
    null metrics filled. An hour that ends after the latest minute bar is still incomplete and is
    left to the streaming job.
    """
    join_keys = ["symbol", HOURLY.start]
    _, end = _get_time_range(minute_bars, MINUTELY)
    hourly_totals = (
        minute_bars.filter(col(MINUTELY.start) < floor_hour(end))
        .groupBy("symbol", floor_hour(MINUTELY.start).alias(HOURLY.start))
        .agg(
            F.sum("num_transactions").alias("trades"),
            F.sum("total_volume").alias("volume"),
            every(col("total_volume").isNotNull()).alias("has_all_volumes"),
        )
    )
    stored = hour_table.read().select(*join_keys, struct(*BAR_METRICS).alias("stored"))
    stored_trades, stored_volume = (col("stored")[name] for name in BAR_METRICS)
    is_undercounted = stored_trades < col("trades")
    volume = (
        when(is_undercounted & col("has_all_volumes"), col("volume"))
        .when(is_undercounted, greatest("volume", stored_volume))
        .otherwise(coalesce(stored_volume, "volume"))
    )
    changed = (
        hourly_totals.join(stored, join_keys, "left")
        .withColumns(
            {
                "num_transactions": greatest("trades", stored_trades),
                "total_volume": volume,
            }
        )
        .filter(~struct(*BAR_METRICS).eqNullSafe(col("stored")))
        .select(*join_keys, *BAR_METRICS, stored_trades.alias("stored_trades"))
    )
    repaired = materialize(changed, "restored-hours")
    hour_table.upsert(repaired)
    return repaired


def to_bar_history(minute_bars: DataFrame) -> DataFrame:
    """Convert minute bars to the bar history schema."""
    start = col(MINUTELY.start).alias("bar_start")
    return minute_bars.select(
        "symbol", start, lit(1).alias("bar_minutes"), *BAR_METRICS
    )


def downsample_old_bars(
    history: ParquetTable, cutoff: datetime, length: timedelta
) -> None:
    """Downsample bars before ``cutoff`` to bars of ``length``, preserving each symbol's totals.

    The cutoff is rounded down to a period boundary. Only day partitions that still contain
    finer-grained old bars are rewritten. They are replaced atomically, so an interrupted run
    neither loses nor duplicates data.
    """
    if length % ONE_MINUTE or timedelta(days=1) % length:
        raise ValueError(
            f"length must be whole minutes that divide a day, got {length}"
        )
    target_minutes = length // ONE_MINUTE
    end = floor_time(timestamp_literal(cutoff), length)
    bars = history.read().filter(col(DAY_COLUMN) <= utc_date(end))
    is_old = col("bar_start") < end
    pending_bars = bars.filter(is_old & (col("bar_minutes") < target_minutes))
    days = pending_bars.agg(collect_set(DAY_COLUMN)).first()[0]
    if not days:
        return
    affected = bars.filter(col(DAY_COLUMN).isin(days)).drop(DAY_COLUMN)
    should_downsample = is_old & (col("bar_minutes") <= target_minutes)
    downsampled = (
        affected.filter(should_downsample)
        .groupBy("symbol", floor_time("bar_start", length).alias("bar_start"))
        .agg(lit(target_minutes).alias("bar_minutes"), *bar_metric_aggregates())
    )
    history.replace_days(downsampled.unionByName(affected.filter(~should_downsample)))
