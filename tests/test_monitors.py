"""Tests for the streaming market monitors across micro-batches, restarts and failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tapeworks.sources import layouts
from tapeworks.sources.capture import TRADES_SCHEMA
from tapeworks.sources.folders import read_files, stream_files
from tapeworks.streaming.activity import (
    BURSTS_LAYOUT,
    RANKINGS_LAYOUT,
    start_top_symbols,
    start_trading_bursts,
)
from tapeworks.streaming.live_candles import (
    INTERNAL_COLUMNS,
    LIVE_CANDLES_LAYOUT,
    start_live_candles,
)
from tapeworks.streaming.prices import (
    ALERTS_SCHEMA,
    start_latest_prices,
    start_price_alerts,
)
from tapeworks.streaming.stale_symbols import STALE_PERIODS_LAYOUT, start_stale_symbols
from tests.builders import ParquetInbox, utc_time, message
from tests.comparison import collect_table_rows, collect_sorted_rows
from tests.streams import FailingTable


def make_price_updates(price_by_seq: dict[int, float]) -> list[tuple]:
    return [
        (seq, utc_time("12:00"), None, "A", "Buy", None, price)
        for seq, price in price_by_seq.items()
    ]


def test_late_trade_updates_candle_and_replay_is_idempotent(rig, topic):
    table = rig.table(LIVE_CANDLES_LAYOUT)
    topic.send(
        message("10:30:00", price=20),
        message("10:30:00", price=30),
        message("23:00:00"),
    )
    rig.run(start_live_candles, topic.log, table)
    topic.send(message("10:05:00", 2, price=45))
    rig.run_into_failure(start_live_candles, topic.log, FailingTable(table))
    rig.run(start_live_candles, topic.log, table)
    assert [row[: -len(INTERNAL_COLUMNS)] for row in collect_table_rows(table)] == [
        ("ETHUSD", utc_time("10:00"), 45.0, 45.0, 20.0, 30.0, 3, 4, 35.0),
        ("ETHUSD", utc_time("23:00"), 100.0, 100.0, 100.0, 100.0, 1, 1, 100.0),
    ]


def test_ranking_is_written_when_window_closes(rig, topic):
    table = rig.table(RANKINGS_LAYOUT)
    topic.send(
        message("12:00:00", 5, "B"), message("12:04:00", 3, "A"), message("12:05:59")
    )
    rig.run(start_top_symbols, topic.log, table)
    assert collect_table_rows(table) == []
    topic.send(message("12:04:59", 2, "A"), message("12:06:00"))
    rig.run(start_top_symbols, topic.log, table)
    assert collect_table_rows(table) == [
        (utc_time("12:05"), 1, "A", 5),
        (utc_time("12:05"), 2, "B", 5),
    ]


def test_burst_spans_restarts_and_gaps_of_exactly_one_minute(rig, topic):
    table = rig.table(BURSTS_LAYOUT)
    topic.send(message("12:00:00"), message("12:01:00"), message("12:02:00"))
    rig.run(start_trading_bursts, topic.log, table)
    topic.send(message("12:03:00"), message("12:04:00"), message("12:05:00.000001"))
    rig.run(start_trading_bursts, topic.log, table)
    assert collect_table_rows(table) == []
    topic.send(message("12:06:00", symbol="X"))
    rig.run(start_trading_bursts, topic.log, table)
    assert collect_table_rows(table) == [
        ("ETHUSD", utc_time("12:00"), utc_time("12:04"), 5, 5)
    ]


def test_stale_period_is_emitted_while_open_and_closed_when_trading_resumes(rig, topic):
    table = rig.table(STALE_PERIODS_LAYOUT)
    topic.send(
        message("09:00:00"), message("10:00:00"), message("11:01:00", symbol="X")
    )
    rig.run(start_stale_symbols, topic.log, table)
    assert collect_table_rows(table) == []
    topic.send(message("11:01:00.001", symbol="X"))
    rig.run(start_stale_symbols, topic.log, table)
    assert collect_table_rows(table) == [
        ("ETHUSD", utc_time("10:00"), utc_time("11:00"), None)
    ]
    topic.send(message("11:40:00"), message("11:30:00"))
    rig.run(start_stale_symbols, topic.log, table)
    assert collect_table_rows(table) == [
        ("ETHUSD", utc_time("10:00"), utc_time("11:00"), utc_time("11:30"))
    ]


def test_alerts_track_prices_across_batches_and_emit_exactly_once(spark, rig, tmp_path):
    inbox = ParquetInbox(tmp_path / "trades", TRADES_SCHEMA)
    trades_df = stream_files(spark, inbox.path, TRADES_SCHEMA)
    alerts_path = str(tmp_path / "alerts")
    prices_table = rig.table(layouts.LATEST_PRICES_LAYOUT)
    inbox.add(make_price_updates({1: 100.0, 2: 200.0, 3: 201.0}))
    rig.run(start_price_alerts, trades_df, prices_table, alerts_path)
    inbox.add(make_price_updates({4: 0.0, 5: 100.5, 6: 101.0}))
    rig.run_into_failure(
        start_price_alerts, trades_df, FailingTable(prices_table), alerts_path
    )
    rig.run(start_price_alerts, trades_df, prices_table, alerts_path)
    assert collect_sorted_rows(read_files(spark, alerts_path, ALERTS_SCHEMA)) == [
        (2, "A", "Buy", 200.0, 100.0, 2.0),
        (5, "A", "Buy", 100.5, 201.0, 0.5),
    ]


def test_alerts_fail_on_out_of_order_batch(spark, rig, tmp_path):
    inbox = ParquetInbox(tmp_path / "trades", TRADES_SCHEMA)
    trades_df = stream_files(spark, inbox.path, TRADES_SCHEMA)
    alerts_path = str(tmp_path / "alerts")
    prices_table = rig.table(layouts.LATEST_PRICES_LAYOUT)
    inbox.add(make_price_updates({1: 100.0, 3: 200.0}))
    rig.run(start_price_alerts, trades_df, prices_table, alerts_path)
    inbox.add(make_price_updates({2: 200.0}))
    with pytest.raises(StreamingQueryException, match="out of seq order, after seq 3"):
        rig.run(start_price_alerts, trades_df, prices_table, alerts_path)


def test_latest_prices_are_independent_of_batch_order(spark, rig, tmp_path):
    inbox = ParquetInbox(tmp_path / "trades", TRADES_SCHEMA)
    table = rig.table(layouts.LATEST_PRICES_LAYOUT)
    for batch in ({7: 70.0, 8: 80.0}, {3: 30.0}):
        inbox.add(make_price_updates(batch))
        rig.run(
            start_latest_prices, stream_files(spark, inbox.path, TRADES_SCHEMA), table
        )
        assert collect_table_rows(table) == [("A", "Buy", "A_Buy", 80.0, 8)]
