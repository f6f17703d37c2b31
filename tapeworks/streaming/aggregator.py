"""Aggregate the trade log into tables of closed minute and hour bars.

A bar closes when the watermark (the latest event time across all symbols, minus the allowed delay)
reaches its end. It is then written once and its state is evicted. Late trades are counted as long
as their bar is still open.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tapeworks.functions.times import to_interval_string
from tapeworks.market import BAR_METRICS, GRAINS, Grain
from tapeworks.operators.bars import build_bars, trade_metric_aggregates
from tapeworks.operators.frames import extract_feed_trades
from tapeworks.operators.trades import extract_valid_trades
from tapeworks.sources.tables import KeyedTable
from tapeworks.sources.trade_log import ORIGIN_COLUMN, TradeLog
from tapeworks.streaming.group import Batch, StreamGroup

# Name of the shared query that decodes the log for all grains.
_DECODER = "valid_trades"


def build_closed_bars(
    trades: DataFrame, grain: Grain, delay: timedelta | None = None
) -> DataFrame:
    """Aggregate a stream of complete trades into closed bars. ``delay`` defaults to one bar length.

    Trades are deduplicated by origin when that column is present. Deduplication state is evicted
    when the bar closes.
    """
    watermarked_df = _with_watermark(trades, grain, delay)
    if ORIGIN_COLUMN not in trades.columns:
        return build_bars(watermarked_df, grain)
    return (
        watermarked_df.select(
            window("made_at", to_interval_string(grain.length)),
            ORIGIN_COLUMN,
            "symbol",
            "size",
        )
        .dropDuplicates(["window", ORIGIN_COLUMN])
        .groupBy("symbol", "window")
        .agg(*trade_metric_aggregates())
        .select("symbol", col("window.start").alias(grain.start), *BAR_METRICS)
    )


def start_bar_streams(
    streams: StreamGroup,
    log: TradeLog,
    tables: Mapping[Grain, KeyedTable],
    delays: Mapping[Grain, timedelta] | None = None,
    decode_once: bool = False,
) -> None:
    """Upsert closed bars from ``log`` into one table per grain.

    Each grain is aggregated from trades rather than rolled up from shorter bars, so a trade that is
    too late for its minute bar still counts in its hour bar. Grains missing from ``delays`` use a
    watermark delay of one bar length.

    Decoding dominates the cost of each grain. With ``decode_once``, an extra query decodes for all
    grains, at the cost of storing each trade's time, symbol and size alongside the checkpoints. The
    option only applies on the first run, since switching sources would double-count open bars.
    """
    trades = extract_valid_trades(log.stream())
    spark = trades.sparkSession
    is_first_run = not any(
        streams.has_checkpoint(spark, _name(grain)) for grain in {*GRAINS, *tables}
    )
    if streams.has_checkpoint(spark, _DECODER) or (decode_once and is_first_run):
        trades = _materialize_shared_trades(streams, trades)
    for grain, table in tables.items():
        bars = build_closed_bars(trades, grain, (delays or {}).get(grain))
        streams.upsert(_name(grain), bars, table)


def start_deduped_bars(
    streams: StreamGroup,
    frames: DataFrame,
    table: KeyedTable,
    grain: Grain,
    delay: timedelta | None = None,
) -> None:
    """Upsert closed bars built directly from ``frames``, counting duplicate trades only once.

    Duplicates share a ``match_id`` and all five trade fields. They are counted rather than dropped
    because counts are partially aggregated before the shuffle, so heavy duplication causes no skew.
    All trades in a bar are emitted in the micro-batch that closes it, evicting their IDs from state.
    """
    trade_counts = (
        _with_watermark(extract_feed_trades(frames), grain, delay)
        .groupBy(
            window("made_at", to_interval_string(grain.length)),
            "match_id",
            # Use epoch micros, or Spark would emit the trade by its event time, not with its bar.
            unix_micros("made_at"),
            "symbol",
            "side",
            "size",
            "price",
        )
        .agg(count("*").alias("copies"))
    )

    def write_bars(batch_df: DataFrame, _: Batch) -> None:
        deduped_count = when(col("match_id").isNull(), col("copies")).otherwise(1)
        bars = batch_df.groupBy("symbol", col("window.start").alias(grain.start)).agg(
            F.sum(deduped_count).alias("num_transactions"),
            F.sum(deduped_count * col("size")).alias("total_volume"),
        )
        table.upsert(bars)

    streams.for_each_batch(f"deduped_{grain.name}_bars", trade_counts, write_bars)


def _name(grain: Grain) -> str:
    return f"{grain.name}_bars"


def _materialize_shared_trades(streams: StreamGroup, trades: DataFrame) -> DataFrame:
    """Materialize the ``trades`` columns needed for bars once, for all downstream queries."""
    columns = [
        name for name in ("symbol", "size", ORIGIN_COLUMN) if name in trades.columns
    ]
    # Store epoch micros so values do not depend on the session's Parquet timestamp settings.
    projected_df = trades.select(unix_micros("made_at").alias("made_at"), *columns)
    return streams.share(_DECODER, projected_df).withColumn(
        "made_at", timestamp_micros("made_at")
    )


def _with_watermark(
    trades: DataFrame, grain: Grain, delay: timedelta | None
) -> DataFrame:
    return trades.withWatermark(
        "made_at", to_interval_string(grain.length if delay is None else delay)
    )
