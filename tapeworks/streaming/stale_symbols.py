"""Alert when a symbol stops trading, since its stored last price never expires.

An event-time timeout triggers the alert without waiting for the symbol's next trade, and
``resumed_at`` is filled in when that trade arrives. Timestamps inside tasks are epoch microseconds.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapeworks.functions.times import to_interval_string, to_micros, period_number
from tapeworks.market import ONE_HOUR, ONE_MINUTE
from tapeworks.operators.trades import extract_valid_trades
from tapeworks.sources.tables import KeyedTable, Layout
from tapeworks.sources.trade_log import TradeLog
from tapeworks.streaming.group import StreamGroup

STALE_PERIODS_LAYOUT = Layout(
    "symbol string, last_trade_at timestamp, stale_at timestamp, resumed_at timestamp",
    key=("symbol", "last_trade_at"),
    dated_by="last_trade_at",
)

# Per-symbol state: the bounds of activity sessions that have not timed out yet, and the start of
# the gap that has been reported but is still open.
_STATE_SCHEMA = "firsts array<bigint>, lasts array<bigint>, silent_since bigint"


def start_stale_symbols(
    streams: StreamGroup,
    log: TradeLog,
    table: KeyedTable,
    silence: timedelta = ONE_HOUR,
    delay: timedelta = ONE_MINUTE,
) -> None:
    """Upsert one alert for each gap in a symbol's trades that is longer than ``silence``."""
    max_gap_us = to_micros(silence)
    trade_times = extract_valid_trades(log.stream()).select(
        "symbol",
        period_number("made_at", silence).alias("period"),
        unix_micros("made_at").alias("time"),
    )
    stale_periods = (
        trade_times.mapInArrow(
            _preaggregate_trade_intervals, "symbol string, first bigint, last bigint"
        )
        .withColumn("last_at", timestamp_micros("last"))
        .withWatermark("last_at", to_interval_string(delay))
        .groupBy("symbol")
        .applyInPandasWithState(
            lambda key, chunks, state: _detect_stale_periods(
                key[0], chunks, state, max_gap_us
            ),
            outputStructType="symbol string, last bigint, resumed bigint",
            stateStructType=_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "symbol",
            timestamp_micros("last").alias("last_trade_at"),
            timestamp_micros(col("last") + max_gap_us).alias("stale_at"),
            timestamp_micros("resumed").alias("resumed_at"),
        )
    )
    streams.upsert("stale_symbols", stale_periods, table)


def _preaggregate_trade_intervals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to the first and last trade time per symbol and period, before the shuffle.

    A period is no longer than the maximum allowed gap, so no reportable gap is lost.
    """

    def aggregate_bounds(table: pa.Table, min_column: str, max_column: str) -> pa.Table:
        grouped = table.group_by(["symbol", "period"], use_threads=False)
        aliases = {f"{min_column}_min": "first", f"{max_column}_max": "last"}
        return grouped.aggregate(
            [(min_column, "min"), (max_column, "max")]
        ).rename_columns(aliases)

    partial_aggregates = [
        aggregate_bounds(pa.table(batch), "time", "time") for batch in batches
    ]
    if partial_aggregates:
        merged = aggregate_bounds(pa.concat_tables(partial_aggregates), "first", "last")
        yield from merged.select(["symbol", "first", "last"]).to_batches()


def _detect_stale_periods(
    symbol: str, chunks: Iterable[pd.DataFrame], state: GroupState, max_gap_us: int
) -> Iterator[pd.DataFrame]:
    """Update one symbol's state and emit the stale periods that are newly detected or have ended."""
    watermark_us = state.getCurrentWatermarkMs() * 1000
    session_starts, session_ends, open_gap_start = (
        state.get if state.exists else ([], [], None)
    )
    sessions = list(zip(session_starts, session_ends, strict=True))
    for chunk in chunks:
        intervals = zip(chunk["first"].tolist(), chunk["last"].tolist(), strict=True)
        on_time_intervals = [
            (start, end) for start, end in intervals if end >= watermark_us
        ]
        sessions = _merge_intervals(sessions + on_time_intervals, max_gap_us)

    alerts = []
    if sessions and open_gap_start is not None:
        alerts.append((symbol, open_gap_start, sessions[0][0]))
        open_gap_start = None
    while sessions and sessions[0][1] + max_gap_us < watermark_us:
        _, end = sessions.pop(0)
        alerts.append((symbol, end, sessions[0][0] if sessions else None))
        open_gap_start = None if sessions else end

    state.update(
        ([start for start, _ in sessions], [end for _, end in sessions], open_gap_start)
    )
    if sessions:
        state.setTimeoutTimestamp((sessions[0][1] + max_gap_us) // 1000)
    if alerts:
        yield pd.DataFrame(alerts, columns=["symbol", "last", "resumed"], dtype=object)


def _merge_intervals(
    intervals: list[tuple[int, int]], max_gap_us: int
) -> list[tuple[int, int]]:
    """Merge intervals at most ``max_gap_us`` apart into sessions, sorted by start time."""
    sessions = []
    for start, end in sorted(intervals):
        if sessions and start <= sessions[-1][1] + max_gap_us:
            sessions[-1] = (sessions[-1][0], max(sessions[-1][1], end))
        else:
            sessions.append((start, end))
    return sessions
