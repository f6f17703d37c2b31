"""Tests for malformed trade recovery, store migration and quote matching, with synthetic faults."""

import json

import pytest

from tapeworks import migration, recovery
from tapeworks.market import GRAINS, MINUTELY
from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tapeworks.sources.folders import read_files
from tapeworks.sources.trade_log import FRAME_POSITION_COLUMNS, FileLog
from tapeworks.streaming.feed_reader import FeedTargets, start_feed_reader
from tapeworks.streaming.quotes import (
    MATCHES_SCHEMA,
    PENDING_LAYOUT,
    start_quote_matching,
)
from tests.builders import utc_time, message, make_trade_frame
from tests.comparison import collect_table_rows, collect_sorted_rows


@pytest.fixture
def log(spark, rig):
    return FileLog.create(spark, str(rig.folder / "log"), FRAME_POSITION_COLUMNS)


def test_trade_log_preserves_raw_values(rig, feed, log):
    messages = [
        message("12:00:00", size="7", price="2.5"),
        message("", timestamp=1704196800000),
        message("", timestamp="1704196800000"),
        message("12:00:00", size=3.0, side=True),
        message("12:00:00", size=2**40, price=[1, {"a": "é\n"}]),
        message("12:00:00", size=None, price="+INF"),
        message("12:00:00", symbol='a"b'),
    ]
    feed.send(
        *(make_trade_frame({**msg, "match_id": "dropped"}) for msg in messages),
        make_trade_frame(*messages),
    )
    rig.run(start_feed_reader, feed.frames, FeedTargets(log, None, "unused"), None)
    logged = [json.loads(row[-1]) for row in collect_sorted_rows(log.read())]
    assert repr(logged) == repr(2 * messages)


def test_recovered_trades_are_counted_once_even_in_closed_bars(rig, feed, log):
    table = rig.table(recovery.recovered_bars_layout(MINUTELY))

    def send_and_recover(*messages):
        feed.send(make_trade_frame(*messages))
        recovery.recover(
            feed.frames,
            log,
            str(rig.folder / "aside"),
            {MINUTELY: table},
            rig.checkpoints,
        )
        return [row[1:] for row in collect_table_rows(table)]

    initial_messages = (
        message("12:00:10", 1),
        message("12:00:20", "2"),
        message("12:02:00"),
    )
    assert send_and_recover(*initial_messages, message("12:09:00", "8")) == [
        (utc_time("12:00"), 2, 3, 1, 2)
    ]
    expected_bars = [
        (utc_time("12:00"), 3, 7, 2, 6),
        (utc_time("12:02"), 1, 1, 0, 0),
        (utc_time("12:09"), 1, 8, 1, 8),
    ]
    assert (
        send_and_recover(message("", 4, timestamp=1704196830), message("12:11:00"))
        == expected_bars
    )
    assert send_and_recover() == expected_bars


def test_migration_is_idempotent_and_detects_missing_rows(
    spark, rig, tiny_capture, monkeypatch
):
    source = tiny_capture(
        minute_aggregates=[
            ("A", utc_time("12:00"), 2, -2),
            ("B", utc_time("12:00"), None, 1),
        ],
        price_cache=[("A_Buy", " 1.5 "), ("foreign", "word")],
        trades=[
            (seq, utc_time("12:00"), utc_time("12:00"), "A", "Buy", 2**31 - 1, 1.0)
            for seq in (1, 2)
        ],
    )
    bars = {grain: rig.table(layouts.bars(grain), grain.name) for grain in GRAINS}
    prices = rig.table(layouts.PRICE_CACHE_LAYOUT)
    ddl_dir = rig.folder / "definitions"
    migration_args = Capture(spark, source), bars, prices, str(ddl_dir)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="2 prices did not"
    ):
        patch.setattr(prices, "upsert", lambda rows: None)
        migration.migrate(*migration_args)

    migration.migrate(*migration_args)
    assert collect_table_rows(bars[MINUTELY]) == [
        ("A", utc_time("12:00"), 2, 2**32 - 2),
        ("B", utc_time("12:00"), None, 1),
    ]
    assert [row[:2] for row in collect_table_rows(prices)] == [
        ("A_Buy", 1.5),
        ("foreign", None),
    ]
    assert "total_volume bigint" in (ddl_dir / "hour_aggregates.cql").read_text()


def quote_frame(*quotes):
    data = [
        {"timestamp": f"2024-01-02T{time}Z", "symbol": "ETHUSD", "bid": bid, "ask": ask}
        for time, bid, ask in quotes
    ]
    return json.dumps({"table": "quote", "data": data})


def test_pending_trades_match_prevailing_quote_after_restart(spark, rig, feed):
    pending = rig.table(PENDING_LAYOUT)
    path = str(rig.folder / "matches")
    trades = [
        message("12:05:00", price=101),
        message("12:05:01"),
        message("12:06:00", side="Sell"),
    ]
    feed.send(
        quote_frame(("12:00:00", 99, 101), ("12:01:00", 3, 2), ("12:02:00", "1", 2))
    )
    feed.send(make_trade_frame(*trades))
    rig.run(start_quote_matching, feed.frames, pending, path)
    assert read_files(spark, path, MATCHES_SCHEMA).count() == 0

    feed.send(
        quote_frame(("12:06:00", 1, 2), ("12:06:00", 150, 250), ("12:07:00.001", 1, 1))
    )
    for _ in range(2):
        rig.run(start_quote_matching, feed.frames, pending, path)
    assert [
        row[-4:] for row in collect_sorted_rows(read_files(spark, path, MATCHES_SCHEMA))
    ] == [
        (utc_time("12:00"), 99.0, 101.0, 200.0),
        (None, None, None, None),
        (utc_time("12:06"), 150.0, 250.0, 10000.0),
    ]
    assert len(collect_table_rows(pending)) == 3


def test_quote_matching_reads_frames_in_a_single_pass(rig, feed):
    feed.send(
        quote_frame(("12:00:00", 99, 101)), make_trade_frame(message("12:01:00")), None
    )
    pending = rig.table(PENDING_LAYOUT)
    path = str(rig.folder / "matches")
    (query,) = rig.run(
        start_quote_matching, feed.frames, pending, path
    ).queries.values()
    assert sum(batch.numInputRows for batch in query.recentProgress) == feed.num_rows


def test_quote_matching_ignores_malformed_and_duplicate_frames(spark, rig, feed):
    quote = {
        "timestamp": "2024-01-02T12:00:00Z",
        "symbol": "ETHUSD",
        "bid": 99,
        "ask": 101,
    }
    later_quote = {**quote, "timestamp": "2024-01-02T12:00:30Z"}
    invalid_quotes = [{**later_quote, field: None} for field in later_quote] + [
        message("12:00:30"),
        json.dumps(later_quote),
    ]
    trade = message("12:01:00", price=101, bid=1, ask=2)
    invalid_trades = [
        {**trade, field: None}
        for field in ("timestamp", "symbol", "side", "size", "price")
    ]
    trade_frame = make_trade_frame(
        *invalid_trades,
        {**trade, "side": "buy"},
        {**trade, "price": 0},
        later_quote,
        7,
        trade,
    )
    raw_frames = [
        (1, json.dumps({"table": "quote", "data": [*invalid_quotes, None, 7]})),
        (
            2,
            json.dumps({"data": [[], quote], "table": "quote"}).replace(
                "quote", r"\u0071uote"
            ),
        ),
        (3, json.dumps({"table": "Quote", "data": [later_quote, trade]})),
        (4, json.dumps({"table": "quote", "data": [later_quote]})[:-1]),
        (5, json.dumps({"table": "quote", "data": later_quote})),
        (6, trade_frame),
        (6, trade_frame),
        (7, make_trade_frame(message("12:01:00", symbol=""))),
        (7, make_trade_frame(message("12:01:00", side="Sell", price=98))),
        *enumerate(
            [
                None,
                "",
                make_trade_frame(),
                quote_frame(),
                quote_frame(("12:09:00", 1, 1)),
            ],
            8,
        ),
    ]
    feed.add([(seq, 1, utc_time("12:00"), payload) for seq, payload in raw_frames])
    pending = rig.table(PENDING_LAYOUT)
    path = str(rig.folder / "matches")
    rig.run(start_quote_matching, feed.frames, pending, path)
    assert collect_sorted_rows(read_files(spark, path, MATCHES_SCHEMA)) == [
        (
            6,
            9,
            "ETHUSD",
            "Buy",
            utc_time("12:01"),
            101.0,
            utc_time("12:00"),
            99.0,
            101.0,
            200.0,
        ),
        (7, 0, "", "Buy", utc_time("12:01"), 100.0, None, None, None, None),
        (
            7,
            0,
            "ETHUSD",
            "Sell",
            utc_time("12:01"),
            98.0,
            utc_time("12:00"),
            99.0,
            101.0,
            400.0,
        ),
    ]
    assert collect_table_rows(pending) == [
        (12, 0, "ETHUSD", None, utc_time("12:09"), None, 1.0, 1.0)
    ]
