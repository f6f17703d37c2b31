"""Snapshot a warehouse into a capture for use by reports, audits and repairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tapeworks.market import TRADE_FIELDS
from tapeworks.operators.trades import decode_trades, normalize_trades
from tapeworks.skew.windows import running_sum, with_running_aggregates
from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tapeworks.sources.scratch import materialize
from tapeworks.sources.trade_log import TOPIC_POSITION_COLUMNS, TradeLog
from tapeworks.warehouse import Warehouse


def take_snapshot(warehouse: Warehouse, capture: Capture) -> None:
    """Write the log, its decoded trades, both bar tables and the price table to a new ``capture``.

    Streams may keep running during the snapshot. The log is read last, so it contains every trade
    counted in the bars.
    """
    for grain, table in warehouse.bars.items():
        capture.save(
            f"{grain.name}_aggregates", layouts.bars(grain).conform(table.read())
        )
    cache_value = coalesce(col("price").cast("string"), lit("")).alias("cache_value")
    capture.save(
        "price_cache", warehouse.prices.read().select("cache_key", cache_value)
    )

    records_df = materialize(_add_sequence_numbers(warehouse.log), "numbered-records")
    capture.save(
        "trade_log", records_df.select(*TOPIC_POSITION_COLUMNS, "logged_at", "payload")
    )
    trades_df = normalize_trades(decode_trades(records_df)).withColumnRenamed(
        "logged_at", "received_at"
    )
    capture.save("trades", trades_df.select("seq", "received_at", *TRADE_FIELDS))


def _add_sequence_numbers(log: TradeLog) -> DataFrame:
    """Return the log records with ``seq`` (arrival order) and a topic-style partition and offset."""
    seq = running_sum(lit(1))
    if log.place == TOPIC_POSITION_COLUMNS:
        # Numbering reads its input more than once, and the topic could grow between reads.
        records_df = materialize(log.read(), "records")
        return with_running_aggregates(
            records_df, [], ["logged_at", *log.place], seq=seq
        )
    numbered_df = with_running_aggregates(log.read(), [], log.place, seq=seq)
    position_cols = {"log_partition": lit(0).cast("bigint"), "log_offset": col("seq")}
    return numbered_df.withColumns(position_cols)
