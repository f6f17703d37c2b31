"""Recovery pipeline that builds bars from raw frames and reprocesses repairable trades."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.times import add_periods
from tapeworks.market import BAR_METRICS, Grain
from tapeworks.operators.bars import build_bars
from tapeworks.operators.trades import (
    get_rejected_records,
    repair_records,
    extract_valid_trades,
)
from tapeworks.sources import layouts
from tapeworks.sources.scratch import materialize
from tapeworks.sources.tables import KeyedTable, Layout, ParquetTable
from tapeworks.sources.trade_log import ORIGIN_COLUMN, TradeLog
from tapeworks.streaming.aggregator import build_closed_bars
from tapeworks.streaming.feed_reader import FeedTargets, start_feed_reader
from tapeworks.streaming.group import StreamGroup

REPAIRED_METRICS = ("mended_trades", "mended_volume")

# Single-row table holding the maximum event time of all valid trades, in microseconds.
_CLOCK_LAYOUT = Layout("micros bigint", key=(), precedence=("micros",))


def recovered_bars_layout(grain: Grain) -> Layout:
    """Return the bar layout extended with the count and volume contributed by repaired trades."""
    base_layout = layouts.bars(grain)
    return replace(
        base_layout,
        schema=f"{base_layout.schema}, mended_trades bigint, mended_volume bigint",
    )


def recover(
    frames_df: DataFrame,
    log: TradeLog,
    quarantine_dir: str,
    tables: Mapping[Grain, KeyedTable],
    checkpoint_dir: str,
) -> None:
    """Catch up on the ``frames_df`` stream, aggregating valid and repaired trades into closed bars.

    Every message is logged as received. Malformed frames and invalid messages are written under
    ``quarantine_dir``. The streams then write bars for the valid trades, and repairable quarantined
    trades are merged into them. Only valid trades advance the event time that closes bars. Reruns
    are idempotent.
    """
    with StreamGroup(checkpoint_dir) as streams:
        start_feed_reader(
            streams, frames_df, FeedTargets(log, None, f"{quarantine_dir}/frames"), None
        )

    clock_table = ParquetTable(
        frames_df.sparkSession, f"{checkpoint_dir}/latest_trade", _CLOCK_LAYOUT
    )
    max_micros = F.max(unix_micros("made_at")).alias("micros")
    repaired_defaults = dict.fromkeys(REPAIRED_METRICS, lit(0))
    with StreamGroup(checkpoint_dir) as streams:
        trades_df = extract_valid_trades(log.stream())
        rejects_sink = streams.append(
            "rejects", get_rejected_records(log.stream()), f"{quarantine_dir}/messages"
        )
        streams.for_each_batch(
            "clock", trades_df, lambda df, _: clock_table.upsert(df.agg(max_micros))
        )
        for grain, table in tables.items():
            bars_df = build_closed_bars(trades_df, grain).withColumns(repaired_defaults)
            streams.upsert(f"{grain.name}_bars", bars_df, table)

    rejected_df = rejects_sink.read()
    if ORIGIN_COLUMN in rejected_df.columns:
        rejected_df = rejected_df.dropDuplicates([ORIGIN_COLUMN])
    repaired_df = materialize(
        extract_valid_trades(repair_records(rejected_df)), "mended-trades"
    )
    max_event_time = timestamp_micros(
        lit(clock_table.read().agg(F.max("micros")).first()[0]).cast("bigint")
    )
    for grain, table in tables.items():
        is_closed = add_periods(grain.start, grain.length, 2) <= max_event_time
        upsert_repaired_metrics(
            build_bars(repaired_df, grain).filter(is_closed), table, grain
        )


def upsert_repaired_metrics(
    repaired_bars_df: DataFrame, table: KeyedTable, grain: Grain
) -> None:
    """Merge ``repaired_bars_df`` into the stored bars, replacing earlier repaired contributions."""
    join_keys = ["symbol", grain.start]
    contributions_df = repaired_bars_df.select(
        *join_keys, struct(*BAR_METRICS).alias("share")
    )
    updates = {}
    for metric, repaired_metric in zip(BAR_METRICS, REPAIRED_METRICS, strict=True):
        updates[repaired_metric] = col("share")[metric]
        updates[metric] = (
            or_zero(col(metric) - col(repaired_metric)) + updates[repaired_metric]
        )
    has_changed = ~col("mended_trades").eqNullSafe(updates["mended_trades"])
    changed_df = (
        contributions_df.join(table.read(), join_keys, "left")
        .filter(has_changed)
        .withColumns(updates)
    )
    # Materialize first so that an unversioned store is not read while it is being written.
    table.upsert(materialize(changed_df, "mended-bars"))
