"""Tests comparing recursive price series with pure-Python reference implementations."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from tapeworks.analytics import price_moves
from tapeworks.analytics.backtest import backtest_breakouts
from tapeworks.analytics.indicators import compute_ema_and_rsi
from tapeworks.analytics.price_moves import price_move_events
from tapeworks.session import session_settings
from tapeworks.sources.capture import Capture
from tests.builders import make_trade_archive, utc_time
from tests.comparison import (
    assert_same_rows,
    collect_priced_trades,
    collect_sorted_rows,
)

# Use small Arrow batches so that every series crosses a batch boundary.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def group_by_symbol(trades_df):
    trades_by_symbol = defaultdict(list)
    for trade in collect_priced_trades(trades_df):
        trades_by_symbol[trade["symbol"]].append(trade)
    return trades_by_symbol.items()


def compute_reference_events(trades_df):
    for symbol, (first_trade, *remaining_trades) in group_by_symbol(trades_df):
        anchor_price = first_trade["price"]
        event_number = 0
        for trade in remaining_trades:
            price = trade["price"]
            if price / anchor_price > 1.01 or price / anchor_price < 0.99:
                event_number += 1
                direction = "up" if price > anchor_price else "down"
                yield symbol, event_number, trade["seq"], trade[
                    "made_at"
                ], price, anchor_price, direction
                anchor_price = price


def compute_reference_indicators(trades_df):
    def update_ema(previous_ema, value, alpha):
        return (
            value
            if previous_ema is None
            else alpha * value + (1 - alpha) * previous_ema
        )

    for symbol, series in group_by_symbol(trades_df):
        closes = {
            row["made_at"].replace(second=0, microsecond=0): row["price"]
            for row in series
        }
        previous_close = fast_ema = slow_ema = avg_gain = avg_loss = None
        for minute, close in closes.items():
            fast_ema = update_ema(fast_ema, close, 2 / 13)
            slow_ema = update_ema(slow_ema, close, 2 / 27)
            if previous_close is not None:
                avg_gain = update_ema(
                    avg_gain, max(close - previous_close, 0.0), 1 / 14
                )
                avg_loss = update_ema(
                    avg_loss, max(previous_close - close, 0.0), 1 / 14
                )
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain or avg_loss else None
            )
            yield symbol, minute, close, fast_ema, slow_ema, rsi
            previous_close = close


@pytest.fixture
def shaped_trades(spark):
    """Build price series that stay flat, alternate, drift slowly or hover at the move threshold."""
    rng = Random(5)
    price_fns = {
        "flat": lambda n: 50.0,
        "zigzag": lambda n: 100.0 + 5 * (n % 2),
        "creeping": lambda n: 100 * math.exp(n / 3000),
        "hovering": lambda n: rng.choice([99.0, 100.0, 100.0, 100.5, 101.0]),
    }
    rows = [
        (
            utc_time("00:00") + timedelta(seconds=n // 3 * 100),
            symbol,
            "Buy",
            1,
            price_fn(n),
        )
        for n in range(600)
        for symbol, price_fn in price_fns.items()
    ]
    return make_trade_archive(
        spark, [*rows, (utc_time("01:00"), "single", "Buy", 1, 3.0)]
    )


@pytest.fixture(params=["shaped", "awkward"])
def trades(request, spark, shaped_trades, awkward_capture):
    inputs = {
        "shaped": shaped_trades,
        "awkward": Capture(spark, awkward_capture).trades(),
    }
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        yield inputs[request.param]


def test_price_moves_match_reference_for_unsliced_series(trades):
    assert_same_rows(
        collect_sorted_rows(price_move_events(trades)),
        list(compute_reference_events(trades)),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_price_moves_match_reference_for_sliced_series(trades, monkeypatch):
    monkeypatch.setattr(price_moves, "_BLOCK", 4)
    assert_same_rows(
        collect_sorted_rows(price_move_events(trades)),
        list(compute_reference_events(trades)),
    )


def test_ema_and_rsi_match_reference(trades):
    assert_same_rows(
        collect_sorted_rows(compute_ema_and_rsi(trades)),
        list(compute_reference_indicators(trades)),
    )


def run_reference_backtest(trades_df, lookback):
    for symbol, series in group_by_symbol(trades_df):
        close_by_minute = {
            row["made_at"].replace(second=0, microsecond=0): row["price"]
            for row in series
        }
        closes = list(close_by_minute.values())
        in_position = False
        equity = 1.0
        peak_equity = 1.0
        max_drawdown = 0.0
        num_entries = 0
        for i, close in enumerate(closes):
            if in_position:
                equity *= close / closes[i - 1]
            lookback_closes = closes[i - lookback : i] if i >= lookback else [close]
            if (
                close < min(lookback_closes)
                if in_position
                else close > max(lookback_closes)
            ):
                in_position = not in_position
                equity = equity * 0.999
                num_entries += in_position
            peak_equity = max(peak_equity, equity)
            max_drawdown = max(max_drawdown, 1 - equity / peak_equity)
        yield symbol, lookback, num_entries, equity, max_drawdown, closes[-1] / closes[
            0
        ]


def test_breakout_backtest_matches_reference(trades):
    expected = [
        row
        for lookback in (1, 10, 240)
        for row in run_reference_backtest(trades, lookback)
    ]
    assert_same_rows(
        collect_sorted_rows(backtest_breakouts(trades, (1, 10, 240))), expected
    )
