"""Tests for frame decoding and trade extraction. Malformed frames are synthetic."""

import json

from tapeworks.operators import frames
from tapeworks.operators.trades import filter_symbols
from tapeworks.sources.frames import FRAMES_SCHEMA
from tests.builders import utc_time, message, make_df, make_trade_frame
from tests.comparison import collect_sorted_rows


def make_frames_df(spark, payloads):
    return make_df(
        spark,
        FRAMES_SCHEMA,
        ((seq, 1, utc_time("12:00"), payload) for seq, payload in enumerate(payloads)),
    )


def test_classifies_frames_by_first_matching_kind(spark):
    complete_frame = make_trade_frame(message("12:00:00"), 7, {"symbol": "ETHUSD"})
    expected = {
        None: ("malformed", 0, 0),
        "": ("malformed", 0, 0),
        "pong": ("malformed", 0, 0),
        complete_frame[:-1]: ("malformed", 0, 0),
        f"[{complete_frame}]": ("malformed", 0, 0),
        '{"info": "hello"}': ("control", 0, 0),
        '{"table": null, "data": 1}': ("control", 0, 0),
        '{"table": "Trade", "data": [{}]}': ("other_table", 0, 0),
        '{"table": 5}': ("other_table", 0, 0),
        '{"table": "trade"}': ("bad_data", 0, 0),
        '{"table": "trade", "data": "[]"}': ("bad_data", 0, 0),
        '{"table": "trade", "data": {"size": 1}}': ("bad_data", 0, 0),
        '{\n"data": [], "table": "trade"}': ("trade", 0, 0),
        complete_frame: ("trade", 3, 1),
    }
    counts_df = frames.count_messages(
        frames.decode_frames(make_frames_df(spark, expected))
    )
    rows = counts_df.select("payload", "kind", "num_elements", "num_valid").collect()
    assert {row.payload: row[1:] for row in rows} == expected


def test_invalid_elements_do_not_affect_other_trades_or_positions(spark):
    valid_trade = message("12:00:00", size=6)
    payload = make_trade_frame(
        {"size": "five"},
        7,
        valid_trade,
        None,
        json.dumps(valid_trade),
        [valid_trade],
        valid_trade,
    )
    messages_df = frames.explode_trades(
        frames.decode_frames(make_frames_df(spark, [payload]))
    )
    assert collect_sorted_rows(messages_df.select("pos", "size")) == [
        (0, None),
        (2, 6),
        (6, 6),
    ]


def test_symbol_filter_requires_exact_match(spark):
    symbols = ["ETHUSD", "ethusd", " SOLUSD", "XRPUSD", None, "DOGEUSD"]
    payload = make_trade_frame(
        *(message("12:00:00", symbol=symbol) for symbol in symbols)
    )
    filtered_df = filter_symbols(
        frames.extract_feed_trades(make_frames_df(spark, [payload]))
    )
    assert collect_sorted_rows(filtered_df.select("symbol")) == [
        ("DOGEUSD",),
        ("ETHUSD",),
    ]


def test_deduplication_keeps_first_valid_trade_per_match_id(spark):
    trade_without_id = message("12:00:00", size=9)
    payloads = [
        make_trade_frame(
            message("never", size=1, match_id="a"), trade_without_id, trade_without_id
        ),
        make_trade_frame(
            *(message("12:00:00", size=size, match_id="a") for size in (3, 2))
        ),
        make_trade_frame(message("11:00:00", size=1, match_id="a")),
    ]
    deduplicated_df = frames.deduplicate_by_match_id(
        frames.extract_feed_trades(make_frames_df(spark, payloads))
    )
    assert collect_sorted_rows(
        deduplicated_df.select("frame_seq", "pos", "size", "num_copies")
    ) == [
        (0, 1, 9, 1),
        (0, 2, 9, 1),
        (1, 0, 3, 3),
    ]
