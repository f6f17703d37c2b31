"""Archive all incoming data, valid or invalid, and replay the archive into a trade log.

Each batch is committed exactly once, so a rerun appends only new data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tapeworks.functions.times import utc_date
from tapeworks.operators.frames import count_messages, decode_frames, should_quarantine
from tapeworks.operators.trades import (
    archive_to_records,
    get_rejected_records,
    repair_records,
    extract_valid_trades,
)
from tapeworks.sources.trade_log import TradeLog, read_deduplicated_stream
from tapeworks.streaming.group import AppendedTable, StreamGroup


def start_archive(streams: StreamGroup, log: TradeLog, path: str) -> AppendedTable:
    """Append valid trades from ``log`` to ``path``, partitioned by UTC ``trade_date``."""
    trades = extract_valid_trades(read_deduplicated_stream(log)).withColumn(
        "trade_date", utc_date("made_at")
    )
    return streams.append("archive", trades, path, partition_by=["trade_date"])


def start_quarantine(streams: StreamGroup, log: TradeLog, path: str) -> AppendedTable:
    """Append invalid records from ``log`` to ``path``, with raw payload and rejection reason."""
    return streams.append(
        "quarantine", get_rejected_records(read_deduplicated_stream(log)), path
    )


def start_repairs(streams: StreamGroup, log: TradeLog, repaired_log: TradeLog) -> None:
    """Repair recoverable invalid records from ``log`` and append them to ``repaired_log``."""
    repaired_df = repair_records(get_rejected_records(read_deduplicated_stream(log)))
    streams.for_each_batch(
        "repairs", repaired_df, lambda df, batch: repaired_log.append(df, batch.name)
    )


def start_frame_classification(
    streams: StreamGroup, frames: DataFrame, path: str
) -> AppendedTable:
    """Append each frame's kind and message counts to ``path``.

    Malformed frames go to the ``quarantined=true`` partition, and only they retain their payload.
    """
    classified_df = count_messages(decode_frames(frames)).withColumns(
        {
            "payload": when(should_quarantine(), col("payload")),
            "quarantined": should_quarantine(),
        }
    )
    return streams.append(
        "frame_triage", classified_df, path, partition_by=["quarantined"]
    )


def start_republishing(streams: StreamGroup, trades: DataFrame, log: TradeLog) -> None:
    """Append one message per archived trade to ``log``, including invalid and duplicate trades."""
    streams.for_each_batch(
        "republish",
        archive_to_records(trades),
        lambda df, batch: log.append(df, batch.name),
    )
