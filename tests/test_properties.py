"""Tests for invariants that must hold across jobs, partitioning and input batching."""

from collections import Counter
from datetime import UTC, datetime
from random import Random

from pyspark.sql.functions import desc

from tapeworks.analytics.store_audit import reconcile_bars
from tapeworks.functions import times
from tapeworks.market import ONE_DAY, HOURLY, ONE_MINUTE, MINUTELY
from tapeworks.operators.bars import build_bars
from tapeworks.operators.prices import get_latest_prices
from tapeworks.operators.rankings import compute_trailing_hour_rankings
from tapeworks.operators.trades import drop_incomplete_trades, extract_valid_trades
from tapeworks.session import session_settings
from tapeworks.sources import layouts
from tapeworks.streaming.aggregator import start_bar_streams
from tests.builders import utc_time, message, make_df
from tests.comparison import assert_same_rows, collect_table_rows, collect_sorted_rows


def test_minute_bars_reconcile_with_hour_bars(any_capture):
    trades_df = drop_incomplete_trades(any_capture.trades())
    assert reconcile_bars(
        build_bars(trades_df, MINUTELY), build_bars(trades_df, HOURLY)
    ).isEmpty()


def test_latest_prices_are_independent_of_row_order(any_capture):
    trades_df = any_capture.trades()
    reordered_df = trades_df.repartition(7).sortWithinPartitions(desc("seq"))
    assert_same_rows(
        collect_sorted_rows(get_latest_prices(reordered_df)),
        collect_sorted_rows(get_latest_prices(trades_df)),
    )


def test_finalized_streaming_bars_match_batch_for_in_order_events(rig, topic):
    rng = Random(17)
    event_times = sorted(
        utc_time("12:00") + rng.random() * 20 * ONE_MINUTE for _ in range(200)
    )
    messages = [
        message(f"{event_time:%H:%M:%S.%f}", 2, rng.choice("AB"))
        for event_time in event_times
    ]
    table = rig.table(layouts.bars(MINUTELY))
    for micro_batch in (messages[:77], messages[77:]):
        topic.send(*micro_batch)
        rig.run(start_bar_streams, topic.log, {MINUTELY: table})
    batch_bars = collect_sorted_rows(
        build_bars(extract_valid_trades(topic.log.read()), MINUTELY)
    )
    assert collect_table_rows(table) == [
        bar for bar in batch_bars if bar[1] + 2 * ONE_MINUTE <= event_times[-1]
    ]


def test_bulk_rankings_with_ties_match_per_minute_sorts(spark):
    rng = Random(19)
    noon_epoch_minute = int(utc_time("12:00").timestamp()) // 60
    volumes = {
        (f"S{rng.randrange(600)}", rng.randrange(150)): rng.choice(
            [None, -4, 0, 7, 7, 9]
        )
        for _ in range(2000)
    }
    top_n_by_minute = {
        minute: rng.choice([1, 3, 12, 5000]) for minute in range(-2, 215, 3)
    }
    expected = []
    for minute, top_n in top_n_by_minute.items():
        volume_by_symbol = Counter()
        for (symbol, start), volume in volumes.items():
            if minute - 60 <= start < minute:
                volume_by_symbol[symbol] += volume or 0
        top_symbols = sorted(
            volume_by_symbol.items(), key=lambda entry: (-entry[1], entry[0])
        )[:top_n]
        expected += [
            (noon_epoch_minute + minute, rank, *entry)
            for rank, entry in enumerate(top_symbols, 1)
        ]

    bars = [
        (name, utc_time("12:00") + n * ONE_MINUTE, 1, volume)
        for (name, n), volume in volumes.items()
    ]
    requests = [
        (noon_epoch_minute + minute, top_n) for minute, top_n in top_n_by_minute.items()
    ]
    rankings_df = compute_trailing_hour_rankings(
        make_df(spark, layouts.bars(MINUTELY).schema, bars),
        make_df(spark, "minute bigint, depth int", requests),
    )
    assert collect_sorted_rows(rankings_df) == expected


def test_time_arithmetic_handles_dst_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 10, 1, 30, tzinfo=UTC),
        datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        result_df = make_df(spark, "time timestamp", zip(timestamps)).select(
            times.floor_hour("time"),
            times.utc_date("time"),
            times.utc_hour_of_day("time"),
            times.add_periods("time", ONE_DAY),
        )
        assert collect_sorted_rows(result_df) == [
            (
                t.replace(minute=0, second=0, microsecond=0),
                t.date(),
                t.hour,
                t + ONE_DAY,
            )
            for t in timestamps
        ]
