"""Downsample trades to events where the price exits a band around the last event (the anchor).

Each event depends on the previous one, back to the symbol's first trade, but a hot symbol can still
be processed in parallel slices. For any starting anchor, a slice's first event is a new running
high or low of that slice, and it determines all later events. The algorithm has three steps:

1. Compute each slice's end state for every candidate first event (its early highs and lows).
2. Propagate state through these short candidate lists to get each slice's actual starting anchor.
3. Detect the events in all slices in parallel.

Each step streams through sorted batches and uses vectorized searches over blocks of prices.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when

from tapeworks.market import TRADE_ORDER
from tapeworks.operators.trades import filter_priced_trades
from tapeworks.skew.slices import IS_SPLIT_COLUMN, SLICE_COLUMN, find_slices

_TRADE_COLUMNS = ["symbol", "seq", "made_at", "price"]
_ROUNDING_MARGIN = 1e-9
_BLOCK = 512


def price_move_events(trades: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return trades priced more than ``tolerance`` from the anchor; each becomes the new anchor.

    A symbol's first trade sets its initial anchor. ``event_number`` starts at 1 for each symbol.
    """
    if not 0 <= tolerance < 1:
        raise ValueError(f"tolerance must be at least 0 and below 1, got {tolerance}")
    priced_trades = (
        filter_priced_trades(trades)
        .withColumn("made_at", unix_micros("made_at"))
        .select(*_TRADE_COLUMNS)
    )
    slice_plan = find_slices(priced_trades, ["symbol"], TRADE_ORDER)
    sliced_trades = slice_plan.assign(priced_trades)
    partitioned = sliced_trades.repartition(SLICE_COLUMN, "symbol")
    if slice_plan.levels:
        partitioned = slice_plan.attach(
            partitioned,
            _compute_slice_start_states(
                sliced_trades.filter(IS_SPLIT_COLUMN), tolerance
            ),
        )
    events = partitioned.sortWithinPartitions(
        SLICE_COLUMN, "symbol", *TRADE_ORDER
    ).mapInArrow(
        partial(_detect_events, tolerance=tolerance),
        "symbol string, seq bigint, made_at bigint, price double,"
        " event_number bigint, anchor_price double",
    )
    return events.select(
        "symbol",
        "event_number",
        "seq",
        timestamp_micros("made_at").alias("made_at"),
        "price",
        "anchor_price",
        when(col("price") > col("anchor_price"), "up")
        .otherwise("down")
        .alias("direction"),
    )


def _compute_slice_start_states(
    sliced_trades: DataFrame, tolerance: float
) -> DataFrame:
    """Compute ``anchor`` and ``events_before`` at the start of each slice."""
    return (
        sliced_trades.repartition(SLICE_COLUMN, "symbol")
        .sortWithinPartitions(SLICE_COLUMN, "symbol", *TRADE_ORDER)
        .select("symbol", SLICE_COLUMN, "price")
        .mapInArrow(
            partial(_compute_slice_end_states, tolerance=tolerance),
            f"symbol string, {SLICE_COLUMN} bigint, price double,"
            " place bigint, final_anchor double, num_events bigint",
        )
        .repartition("symbol")
        .sortWithinPartitions("symbol", SLICE_COLUMN, "place")
        .mapInArrow(
            partial(_propagate_slice_states, tolerance=tolerance),
            f"symbol string, {SLICE_COLUMN} bigint, anchor double, events_before bigint",
        )
    )


class _BlockIndexedPrices:
    """Ordered prices with a per-block min/max index, so searches skip blocks within the band."""

    def __init__(self, prices: np.ndarray, tolerance: float):
        self.prices = prices
        self._tolerance = tolerance
        block_starts = np.arange(0, len(prices), _BLOCK)
        self._lows = np.minimum.reduceat(prices, block_starts)
        self._highs = np.maximum.reduceat(prices, block_starts)

    def next_exit(self, anchor: float, start: int = 0) -> int | None:
        """Return the first index from ``start`` priced outside the ``anchor`` band, or None."""
        block = start // _BLOCK + 1
        index = self._first_outside(
            anchor, self.prices, self.prices, start, block * _BLOCK
        )
        if index is not None:
            return index
        block = self._first_outside(
            anchor, self._lows, self._highs, block, len(self._lows)
        )
        return None if block is None else self.next_exit(anchor, block * _BLOCK)

    def _first_outside(
        self, anchor: float, lows: np.ndarray, highs: np.ndarray, start: int, stop: int
    ) -> int | None:
        is_below = lows[start:stop] / anchor < 1 - self._tolerance
        (exit_offsets,) = (
            is_below | (highs[start:stop] / anchor > 1 + self._tolerance)
        ).nonzero()
        return start + int(exit_offsets[0]) if len(exit_offsets) else None


def _iter_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Yield the first row and an iterator of row chunks for each slice in sorted ``batches``."""

    def iter_chunks() -> Iterator[tuple[dict, pa.RecordBatch]]:
        first_row = None
        for batch in batches:
            key_changes = (
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("symbol", SLICE_COLUMN)
            )
            bounds = [0, *(np.flatnonzero(pc.or_(*key_changes)) + 1), batch.num_rows]
            for row, start, end in zip(
                batch.take(bounds[:-1]).to_pylist(), bounds, bounds[1:]
            ):
                if not first_row or any(
                    row[key] != first_row[key] for key in ("symbol", SLICE_COLUMN)
                ):
                    first_row = row
                yield first_row, batch[start:end]

    for first_row, group in groupby(iter_chunks(), itemgetter(0)):
        yield first_row, map(itemgetter(1), group)


def _compute_slice_end_states(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Compute a slice's final anchor and event count for each candidate first event.

    Once the slice's price range exceeds the widest band, the first event must have occurred. This
    keeps the candidate list short even in a steady trend. Only one slice's prices are in memory.
    """
    max_band_ratio = (1 + tolerance) / (1 - tolerance) * (1 + _ROUNDING_MARGIN)
    for first_row, chunks in _iter_slices(batches):
        prices = np.concatenate([chunk["price"].to_numpy().copy() for chunk in chunks])
        high = np.maximum.accumulate(prices)[:-1]
        low = np.minimum.accumulate(prices)[:-1]
        is_candidate = ((prices[1:] > high) | (prices[1:] < low)) & (
            high / low <= max_band_ratio
        )
        indices = np.flatnonzero(np.append(True, is_candidate))
        series, cache = _BlockIndexedPrices(prices, tolerance), {}
        anchors, counts = zip(
            *(_follow_event_chain(series, index, cache) for index in indices.tolist())
        )
        key_columns = {
            key: pa.repeat(first_row[key], len(indices))
            for key in ("symbol", SLICE_COLUMN)
        }
        end_states = {"place": indices, "final_anchor": anchors, "num_events": counts}
        yield pa.record_batch({**key_columns, "price": prices[indices], **end_states})


def _follow_event_chain(
    series: _BlockIndexedPrices, start: int, cache: dict[int, tuple[float, int]]
) -> tuple[float, int]:
    """Return the final anchor and event count from the event at ``start``, memoized in ``cache``."""
    path, index = [], start
    while index is not None and index not in cache:
        path.append(index)
        index = series.next_exit(series.prices[index], index + 1)
    anchor, tail_count = (series.prices[path[-1]], 0) if index is None else cache[index]
    for count, index in enumerate(reversed(path), tail_count + 1):
        cache[index] = anchor, count
    return cache[start]


def _propagate_slice_states(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Propagate each symbol's anchor and event count from one slice to the next."""
    symbol = None
    for first_row, chunks in _iter_slices(batches):
        if first_row["symbol"] != symbol:
            symbol = first_row["symbol"]
            anchor = first_row["price"]
            count = 0
        start_state = {
            "symbol": symbol,
            SLICE_COLUMN: first_row[SLICE_COLUMN],
            "anchor": anchor,
            "events_before": count,
        }
        yield pa.RecordBatch.from_pylist([start_state])
        for candidates in chunks:
            index = _BlockIndexedPrices(
                candidates["price"].to_numpy(), tolerance
            ).next_exit(anchor)
            if index is not None:
                anchor = candidates["final_anchor"][index].as_py()
                count += candidates["num_events"][index].as_py()
                break


def _detect_events(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Detect each slice's events from its start state, defaulting to the symbol's first trade."""
    for first_row, chunks in _iter_slices(batches):
        anchor = first_row.get("anchor") or first_row["price"]
        count = first_row.get("events_before") or 0
        for chunk in chunks:
            series = _BlockIndexedPrices(chunk["price"].to_numpy(), tolerance)
            indices, anchors, index = [], [], -1
            while (index := series.next_exit(anchor, index + 1)) is not None:
                indices.append(index)
                anchors.append(anchor)
                anchor = series.prices[index]
            if indices:
                event_numbers = count + 1 + np.arange(len(indices))
                count += len(indices)
                events = (
                    chunk.select(_TRADE_COLUMNS)
                    .take(indices)
                    .append_column("event_number", event_numbers)
                )
                yield events.append_column("anchor_price", anchors)
