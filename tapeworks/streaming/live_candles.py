"""Hourly OHLC candles that are updated by every trade, however late it arrives.

With unbounded lateness, no watermark could evict a candle from Spark's state store. The candle
aggregation is therefore stateless: each micro-batch is merged with only the stored candles it affects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    lit,
    max_by,
    min_by,
    unix_micros,
)

from tapeworks.functions.times import floor_hour, utc_date
from tapeworks.operators.trades import filter_priced_trades, extract_valid_trades
from tapeworks.sources.scratch import cached
from tapeworks.sources.tables import DAY_COLUMN, KeyedTable, Layout
from tapeworks.sources.trade_log import TradeLog, read_deduplicated_stream
from tapeworks.streaming.group import Batch, StreamGroup

LIVE_CANDLES_LAYOUT = Layout(
    "symbol string, hour_start timestamp, open_price double, high_price double, low_price double,"
    " close_price double, num_transactions bigint, total_volume bigint, vwap double,"
    " turnover double, opened_by array<bigint>, closed_by array<bigint>,"
    " stream_id string, batch_number bigint",
    key=("symbol", "hour_start"),
    dated_by="hour_start",
)

# Columns used only for merging: the candle's turnover, the sort keys of its first and last trades,
# and the last micro-batch merged into it.
INTERNAL_COLUMNS = ("turnover", "opened_by", "closed_by", "stream_id", "batch_number")


def start_live_candles(streams: StreamGroup, log: TradeLog, table: KeyedTable) -> None:
    """Start a stream that upserts candles into ``table``. Log position breaks timestamp ties."""
    streams.for_each_batch(
        "live_candles",
        filter_priced_trades(extract_valid_trades(read_deduplicated_stream(log))),
        lambda trades, batch: merge_into_candles(trades, log.place, batch, table),
    )


def merge_into_candles(
    trades: DataFrame, position_columns: Sequence[str], batch: Batch, table: KeyedTable
) -> None:
    """Merge a micro-batch of priced trades into ``table``, skipping candles that already include it."""
    key_columns = list(LIVE_CANDLES_LAYOUT.key)
    with cached(
        _trades_to_candles(trades, position_columns)
        .groupBy(*key_columns)
        .agg(*_candle_merge_aggregates())
    ) as batch_candles:
        affected_days = batch_candles.agg(collect_set(utc_date("hour_start"))).first()[
            0
        ]
        stored_candles = table.read()
        day = (
            col(DAY_COLUMN)
            if DAY_COLUMN in stored_candles.columns
            else utc_date("hour_start")
        )
        affected_candles = stored_candles.filter(day.isin(affected_days)).join(
            batch_candles, key_columns, "left_semi"
        )
        is_same_stream = col("stream_id") == batch.stream_id
        is_already_merged = is_same_stream & (col("batch_number") >= batch.number)
        merged_candles = (
            batch_candles.unionByName(affected_candles, allowMissingColumns=True)
            .groupBy(*key_columns)
            .agg(
                *_candle_merge_aggregates(),
                count_if(is_already_merged).alias("replayed"),
            )
            .filter(col("replayed") == 0)
        )
        derived_columns = {
            "vwap": col("turnover") / col("total_volume"),
            "stream_id": lit(batch.stream_id),
            "batch_number": lit(batch.number),
        }
        table.upsert(merged_candles.withColumns(derived_columns))


def _trades_to_candles(trades: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    """Convert each trade to a single-trade candle."""
    sort_key = array(unix_micros("made_at"), *position_columns)
    return trades.select(
        "symbol",
        floor_hour("made_at").alias("hour_start"),
        *(
            col("price").alias(f"{prefix}_price")
            for prefix in ("open", "high", "low", "close")
        ),
        lit(1).alias("num_transactions"),
        col("size").alias("total_volume"),
        (col("price") * col("size")).alias("turnover"),
        sort_key.alias("opened_by"),
        sort_key.alias("closed_by"),
    )


def _candle_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial candles with the same key."""
    return [
        min_by("open_price", "opened_by").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "closed_by").alias("close_price"),
        *(
            F.sum(name).alias(name)
            for name in ("num_transactions", "total_volume", "turnover")
        ),
        F.min("opened_by").alias("opened_by"),
        F.max("closed_by").alias("closed_by"),
    ]
