"""Tests for the audit jobs. All invalid rows are synthetic."""

import json

from tests.builders import utc_time, message, make_trade_frame

SECOND_US = 1_000_000


def make_record(partition, offset, logged_at, made_at):
    return (
        partition,
        offset,
        utc_time(logged_at),
        made_at and json.dumps(message(made_at, 5)).encode(),
    )


def test_reconciles_hour_bars_with_minute_bars(expect):
    minute_bars = [
        (symbol, utc_time("23:59"), 1, None) for symbol in ("equal", "unequal", "lost")
    ]
    hour_bars = [
        ("equal", utc_time("23:00"), 1, 0),
        ("unequal", utc_time("23:00"), 1, 2),
        ("lost", utc_time("00:00", 3), 4, 4),
    ]
    expected = [
        ("unequal", utc_time("23:00"), "differs", 1, 0, 1, 2),
        ("lost", utc_time("23:00"), "hour_missing", 1, 0, None, None),
        ("lost", utc_time("00:00", 3), "minutes_missing", None, None, 4, 4),
    ]
    expect(
        "reconcile_minute_hour_bars",
        expected,
        minute_aggregates=minute_bars,
        hour_aggregates=hour_bars,
    )


def test_bar_gap_requires_sixty_missing_minutes(expect):
    bars = [
        ("A", time, None, None)
        for time in (utc_time("22:30"), utc_time("23:30"), utc_time("00:31", 3))
    ]
    expect(
        "bar_gaps",
        [("A", utc_time("23:31"), utc_time("00:31", 3), 60)],
        minute_aggregates=bars,
    )


def test_reports_offset_gaps_partition_load_and_redeliveries(expect):
    records = [
        make_record(0, 7, "12:01:00", "12:00:00"),
        make_record(0, 8, "12:01:00", "12:00:00"),
        make_record(0, 11, "12:01:01", "12:00:00"),
        make_record(1, 9, "12:59:59", None),
    ]
    expect(
        "log_offset_gaps",
        [(0, 9, 10, 2, utc_time("12:01:00"), utc_time("12:01:01"))],
        trade_log=records,
    )
    expected_load = [
        (utc_time("12:00"), 0, 3, 3 * len(records[0][3]), 0, 1, 0.75),
        (utc_time("12:00"), 1, 1, 0, 1, 0, 0.25),
    ]
    expect("log_partition_load", expected_load, trade_log=records)
    expect(
        "redelivered_volume",
        [("ETHUSD", utc_time("12:00"), 3, 15, 1, 5)],
        trade_log=records,
    )


def test_price_cache_audit_reports_first_matching_finding_per_entry(expect):
    expected = [
        ("A_B_Buy", 2.0, utc_time("11:00"), "sound"),
        ("A_B_Sell", 0.0, utc_time("11:00"), "unreal_price"),
        ("A_B", 1.0, None, "unknown_side"),
        ("A", 1.0, None, "foreign_key"),
        ("C_Buy", None, None, "unreadable"),
        ("C_Sell", 1.0, None, "dormant"),
    ]
    cache_entries = [(key, str(price)) for key, price, _, _ in expected]
    bars = [
        ("A_B", utc_time("11:00"), 1, 1),
        ("C", utc_time("11:00"), 0, 0),
        ("C", utc_time("12:00"), 1, 1),
    ]
    expect(
        "audit_price_cache",
        expected,
        price_cache=cache_entries,
        hour_aggregates=bars,
        as_of=utc_time("12:30"),
    )


def test_late_trade_is_dropped_after_watermark_closes_its_bar(expect):
    timestamps = [
        ("12:00:31", "12:00:30"),
        ("12:02:03", "12:02:00"),
        ("12:05", "12:00:59"),
    ]
    trades = [
        (seq, utc_time(received_at), utc_time(made_at), "A", "Buy", 10**seq, 1.0)
        for seq, (received_at, made_at) in enumerate(timestamps)
    ]
    expected_drops = [
        ("minute", 1, 1, 100, 1),
        ("minute", 2, 0, 0, 0),
        ("hour", 1, 0, 0, 0),
        ("hour", 2, 0, 0, 0),
    ]
    expect("late_trade_audit", expected_drops, trades=trades, delays=[1, 2])
    expected_lags = [
        ("minute", 1, utc_time("12:01"), utc_time("12:02:03"), 63 * SECOND_US),
        ("minute", 1, utc_time("12:03"), None, None),
        ("hour", 1, utc_time("13:00"), None, None),
    ]
    expect("bar_closing_lag", expected_lags, trades=trades, delays=[1])


def test_latency_percentiles_are_not_interpolated(expect):
    event_times = [
        utc_time("12:00:01"),
        utc_time("11:59:58"),
        utc_time("11:59:00"),
        utc_time("11:58:59"),
        None,
    ]
    trades = [
        (seq, utc_time("12:00"), made_at, None, None, None, None)
        for seq, made_at in enumerate(event_times)
    ]
    expected_row = (
        utc_time("12:00"),
        4,
        1,
        1,
        2 * SECOND_US,
        61 * SECOND_US,
        61 * SECOND_US,
    )
    expect("feed_latency", [expected_row], trades=trades)


def test_summarizes_feed_connections_and_profiles_fields(expect):
    payloads = [
        make_trade_frame({"size": 1}, 7),
        None,
        '{"info": "hi"}',
        make_trade_frame({"size": "1"}, {"size": 2}),
    ]
    frames = [
        (seq, 9, utc_time(f"12:00:0{2 * seq}"), payload)
        for seq, payload in enumerate(payloads)
    ]
    expected_connections = [
        (9, 0, utc_time("12:00:00"), utc_time("12:00:02"), 2, None),
        (9, 2, utc_time("12:00:04"), utc_time("12:00:06"), 2, 2 * SECOND_US),
    ]
    expect("feed_connections", expected_connections, feed_frames=frames)
    expected_fields = [
        ("size", "number", 2, utc_time("12:00:00"), utc_time("12:00:06")),
        ("size", "string", 1, utc_time("12:00:06"), utc_time("12:00:06")),
    ]
    expect("feed_field_profile", expected_fields, feed_frames=frames)


def test_misspelled_symbols_map_to_most_traded_spelling(expect):
    trades = [
        (utc_time("12:00"), symbol, "Buy", 3, 1.0)
        for symbol in ("ab", "ab", " AB", "ＡＢ", "ABC")
    ]
    expect(
        "misspelled_symbols", [(" AB", "ab", 1, 3), ("ＡＢ", "ab", 1, 3)], trades=trades
    )


def test_bad_tick_detection_requires_five_trades_in_window(expect):
    prices = {
        "A": [100.0, 101.0, 200.0, 100.0, 99.0],
        "B": [100.0, 200.0, 100.0, 100.0],
    }
    trades = [
        (utc_time("12:00"), symbol, "Buy", 1, price)
        for symbol in prices
        for price in prices[symbol]
    ]
    expect(
        "flag_bad_ticks",
        [(3, "A", utc_time("12:00"), 200.0, 100.0, 2.0)],
        trades=trades,
    )
