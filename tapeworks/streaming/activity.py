"""Streaming views of trading activity: top symbols by volume, and trading bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, session_window

from tapeworks.functions.times import to_interval_string
from tapeworks.market import ONE_HOUR, ONE_MINUTE
from tapeworks.operators.bars import trade_metric_aggregates, volume_order
from tapeworks.operators.trades import extract_valid_trades
from tapeworks.session import session_settings
from tapeworks.sources.tables import KeyedTable, Layout
from tapeworks.sources.trade_log import ORIGIN_COLUMN, TradeLog
from tapeworks.streaming.group import Batch, StreamGroup

RANKINGS_LAYOUT = Layout(
    "window_end timestamp, volume_rank int, symbol string, total_volume bigint",
    key=("window_end", "volume_rank"),
    dated_by="window_end",
)

BURSTS_LAYOUT = Layout(
    "symbol string, first_trade_at timestamp, last_trade_at timestamp,"
    " num_transactions bigint, total_volume bigint",
    key=("symbol", "first_trade_at"),
    dated_by="first_trade_at",
)

# Without this, Spark shuffles every trade for a symbol to the one task holding its session state.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_top_symbols(
    streams: StreamGroup,
    log: TradeLog,
    table: KeyedTable,
    top_n: int = 5,
    length: timedelta = ONE_HOUR,
    step: timedelta = 5 * ONE_MINUTE,
    delay: timedelta = ONE_MINUTE,
) -> None:
    """Upsert the ``top_n`` symbols by volume for each window of ``length``, sliding by ``step``.

    A window closes for all symbols in the same micro-batch, so each batch ranks complete windows.
    Spark applies the rank limit both before and after the shuffle. Trades are deduplicated by
    origin when that column is present.
    """
    trades = extract_valid_trades(log.stream()).withWatermark(
        "made_at", to_interval_string(delay)
    )
    window = F.window("made_at", to_interval_string(length), to_interval_string(step))
    if ORIGIN_COLUMN in trades.columns:
        trades = trades.select(window, ORIGIN_COLUMN, "symbol", "size").dropDuplicates(
            ["window", ORIGIN_COLUMN]
        )
        window = col("window")
    volumes = (
        trades.groupBy(window, "symbol")
        .agg(F.sum("size").alias("total_volume"))
        .select(col("window.end").alias("window_end"), "symbol", "total_volume")
    )

    def write_rankings(batch_df: DataFrame, _: Batch) -> None:
        rank = row_number().over(
            Window.partitionBy("window_end").orderBy(*volume_order())
        )
        table.upsert(
            batch_df.withColumn("volume_rank", rank).filter(col("volume_rank") <= top_n)
        )

    streams.for_each_batch("top_symbols", volumes, write_rankings)


def start_trading_bursts(
    streams: StreamGroup,
    log: TradeLog,
    table: KeyedTable,
    max_pause: timedelta = ONE_MINUTE,
    min_trades: int = 5,
    delay: timedelta = ONE_MINUTE,
) -> None:
    """Sessionize trades by symbol and upsert closed sessions with at least ``min_trades`` trades.

    A session extends indefinitely while consecutive trades are at most ``max_pause`` apart.
    """
    bursts = (
        extract_valid_trades(log.stream())
        .withWatermark("made_at", to_interval_string(delay))
        .groupBy("symbol", session_window("made_at", to_interval_string(max_pause)))
        .agg(
            F.min("made_at").alias("first_trade_at"),
            F.max("made_at").alias("last_trade_at"),
            *trade_metric_aggregates(),
        )
        .filter(col("num_transactions") >= min_trades)
    )
    with session_settings(bursts.sparkSession, _MERGE_BEFORE_SHUFFLE):
        streams.upsert("trading_bursts", bursts, table)
