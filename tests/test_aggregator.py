"""Tests for streaming bar aggregation: watermarks, late trades and checkpoint recovery."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tapeworks.market import GRAINS, HOURLY, MINUTELY
from tapeworks.plans import bar_tables
from tapeworks.session import ROCKSDB_STATE_SETTINGS, session_settings
from tapeworks.sources import layouts
from tapeworks.sources.tables import ParquetTable
from tapeworks.streaming.aggregator import start_bar_streams, start_deduped_bars
from tapeworks.streaming.group import StreamGroup
from tapeworks.warehouse import Warehouse
from tests.builders import FakeTopic, utc_time, message, make_trade_frame
from tests.comparison import collect_table_rows, collect_sorted_rows
from tests.streams import FailingTable, get_state_row_counts

NO_DELAY = timedelta(0)


@pytest.fixture
def tables(rig):
    return {grain: rig.table(layouts.bars(grain), grain.name) for grain in GRAINS}


@pytest.fixture
def minutes(tables):
    return tables[MINUTELY]


@pytest.fixture
def groups(monkeypatch):
    """Record every StreamGroup entered as a context manager, including those inside jobs."""
    entered_groups = []

    def record_enter(group):
        entered_groups.append(group)
        return group

    monkeypatch.setattr(StreamGroup, "__enter__", record_enter)
    return entered_groups


def make_bar(time, count, volume):
    return ("ETHUSD", utc_time(time), count, volume)


def count_input_rows(folder_name, streams):
    batches = (
        batch for query in streams.queries.values() for batch in query.recentProgress
    )
    sources = (source for batch in batches for source in batch.sources)
    return sum(
        source.numInputRows
        for source in sources
        if source.description.endswith(f"/{folder_name}]")
    )


def test_late_trade_is_counted_only_while_bar_is_open(rig, topic, minutes, caplog):
    steps = [
        ([("12:00:10", 1), ("12:00:50", 2), ("12:01:59", 4)], []),
        ([("12:00:05", 8)], []),
        ([("12:02:00", 16)], [make_bar("12:00", 3, 11)]),
        ([("12:00:30", 32)], []),
        ([("12:05:00", 128)], [make_bar("12:01", 1, 4), make_bar("12:02", 1, 16)]),
    ]
    expected_bars = []
    with StreamGroup(rig.checkpoints, every=NO_DELAY) as streams:
        start_bar_streams(streams, topic.log, {MINUTELY: minutes})
        for trades, newly_closed in steps:
            topic.send(*(message(time, size) for time, size in trades))
            streams.settle()
            expected_bars += newly_closed
            assert collect_table_rows(minutes) == expected_bars
        streams.stop()
    assert get_state_row_counts(streams) == [1]
    assert "minute_bars dropped at least 1 trades" in caplog.text


@pytest.mark.parametrize(
    "settings", [{}, ROCKSDB_STATE_SETTINGS], ids=["on the heap", "on disk"]
)
def test_open_bars_survive_restart_and_watermarks_are_per_grain(
    spark, rig, topic, tables, settings
):
    with session_settings(spark, settings):
        topic.send(message("12:00:10", 1), message("12:10:00", 2))
        rig.run(start_bar_streams, topic.log, tables)
        topic.send(
            message("12:00:20", 4),
            message("12:10:30", 8),
            message("14:00:00", symbol="X"),
        )
        resumed_streams = rig.run(start_bar_streams, topic.log, tables)
    assert collect_table_rows(tables[MINUTELY]) == [
        make_bar("12:00", 1, 1),
        make_bar("12:10", 2, 10),
    ]
    assert collect_table_rows(tables[HOURLY]) == [make_bar("12:00", 4, 15)]
    for query in resumed_streams.queries.values():
        assert sum(batch.numInputRows for batch in query.recentProgress) == 3


def test_batched_replay_decodes_once_and_drops_late_trades_per_grain(
    spark, tmp_path, groups
):
    first_trade = message("12:00:10", 1)
    # The invalid messages are synthetic.
    invalid_messages = [
        None,
        "",
        b"\xff",
        message("20:00:00", symbol=None),
        message("20:00:00", price=None),
    ]
    batches = {
        "12:15": [first_trade, first_trade, message("12:10:00", 2)],
        "12:25": invalid_messages,
        "12:45": [
            message("12:00:20", 4),
            message("12:10:30", -8),
            message("14:00:00", symbol=""),
        ],
        "12:55": [message("12:59:59", 16)],
    }
    topic = FakeTopic(spark, tmp_path / "trade_log.parquet")
    for time, payloads in batches.items():
        topic.send(*payloads, logged_at=time)
    cutoffs = [utc_time(time) for time in ("12:20", "12:30", "12:40", "12:50")]
    assert collect_sorted_rows(
        bar_tables.stream_bars_with_late_trades(spark, str(tmp_path), cuts=cutoffs)
    ) == [
        ("hour", *make_bar("12:00", 5, 0)),
        ("minute", *make_bar("12:00", 2, 2)),
        ("minute", *make_bar("12:10", 2, -6)),
    ]
    assert [count_input_rows("log", streams) for streams in groups] == [topic.num_rows]


@pytest.mark.parametrize("began_apart", [False, True])
def test_catch_up_decodes_once_unless_grains_started_separately(
    spark, rig, topic, tables, groups, began_apart
):
    warehouse = Warehouse(spark, str(rig.folder), topic.log, tables)
    first_trade = message("12:00:10", 1)
    # The invalid messages are synthetic.
    topic.send(
        first_trade,
        first_trade,
        message("12:10:00", 2),
        None,
        "{",
        message("20:00:00", symbol=None),
    )
    if began_apart:
        rig.run(start_bar_streams, topic.log, tables)
    else:
        warehouse.aggregate()
    topic.send(
        message("12:00:20", 4), message("12:10:30", 8), message("14:00:00", symbol="")
    )
    warehouse.aggregate()
    assert count_input_rows("topic", groups[-1]) == (6 if began_apart else 3)
    assert collect_table_rows(tables[MINUTELY]) == [
        make_bar("12:00", 2, 2),
        make_bar("12:10", 2, 10),
    ]
    assert collect_table_rows(tables[HOURLY]) == [make_bar("12:00", 5, 16)]

    minute_streams = rig.run(start_bar_streams, topic.log, {MINUTELY: tables[MINUTELY]})
    assert not any(
        batch.numInputRows
        for batch in minute_streams.queries["minute_bars"].recentProgress
    )


def test_catch_up_on_empty_log_writes_nothing(spark, rig, topic, tables):
    Warehouse(spark, str(rig.folder), topic.log, tables).aggregate()
    assert [collect_table_rows(table) for table in tables.values()] == [[], []]


def test_multi_batch_catch_up_drops_late_trades(spark, rig, topic, tables):
    for time in ("12:00:10", "12:10:00", "12:10:10", "12:00:20"):
        topic.send(message(time))
    Warehouse(
        spark, str(rig.folder), replace(topic.log, files_per_batch=1), tables
    ).aggregate()
    assert collect_table_rows(tables[MINUTELY]) == [make_bar("12:00", 1, 1)]


def test_shared_stream_files_are_read_in_separate_partitions(spark, rig, topic):
    def start_shared_stream(streams, write_batch=None):
        shared_df = streams.share("offsets", topic.log.stream().select("log_offset"))
        assert shared_df.sparkSession is spark
        if write_batch:
            streams.for_each_batch("reader", shared_df, write_batch)

    def record_partition_count(batch_df, _):
        partition_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )

    partition_counts = []
    file_packing_settings = {
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, file_packing_settings):
        for _ in range(3):
            topic.send(message("12:00:00"))
            rig.run(start_shared_stream)
        rig.run(start_shared_stream, record_partition_count)
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "0"
    assert partition_counts == [3]


def test_stream_compacts_table_automatically(spark, rig, topic):
    table = ParquetTable(
        spark, str(rig.folder / "bars"), layouts.bars(MINUTELY), max_layers=1
    )
    for times in (["12:00:10", "12:03:00"], ["12:06:00"]):
        topic.send(*map(message, times))
        rig.run(start_bar_streams, topic.log, {MINUTELY: table})
    assert collect_table_rows(table) == [
        make_bar("12:00", 1, 1),
        make_bar("12:03", 1, 1),
    ]
    assert len(table.read().inputFiles()) == 1


def test_invalid_trade_does_not_advance_watermark(rig, topic, minutes):
    topic.send(message("12:00:10"), message("13:00:00", price=None), "not json")
    rig.run(start_bar_streams, topic.log, {MINUTELY: minutes})
    assert collect_table_rows(minutes) == []


def test_batch_replay_is_idempotent(rig, topic, minutes):
    topic.send(message("12:00:10", 5), message("12:02:00"))
    rig.run(start_bar_streams, topic.log, {MINUTELY: minutes})
    # Simulate a crash between writing the closed bar and committing the batch.
    for commit in rig.folder.glob("checkpoints/*/commits/*1*"):
        commit.unlink()
    (query,) = rig.run(
        start_bar_streams, topic.log, {MINUTELY: minutes}
    ).queries.values()
    assert query.lastProgress.batchId == 1
    assert collect_table_rows(minutes) == [make_bar("12:00", 1, 5)]


def test_stream_failure_stops_group_and_propagates_error(rig, topic, tables):
    topic.send(message("12:00:10"))
    streams = StreamGroup(rig.checkpoints, every=NO_DELAY)
    with pytest.raises(StreamingQueryException, match="staged failure"), streams:
        start_bar_streams(
            streams, topic.log, {**tables, HOURLY: FailingTable(tables[HOURLY])}
        )
    assert not any(query.isActive for query in streams.queries.values())


def test_stopping_one_stream_stops_long_running_group(rig, topic, tables):
    with StreamGroup(rig.checkpoints, every=NO_DELAY) as streams:
        start_bar_streams(streams, topic.log, tables)
        streams.queries["hour_bars"].stop()
    assert not streams.queries["minute_bars"].isActive


def test_stopping_stream_during_catch_up_fails_group(rig, topic, tables):
    topic.send(message("12:00:10"), message("15:00:00"))
    streams = StreamGroup(rig.checkpoints)
    with pytest.raises(
        RuntimeError, match="hour_bars was stopped before the end"
    ), streams:
        start_bar_streams(streams, topic.log, tables)
        streams.queries["hour_bars"].stop()
    assert not streams.queries["minute_bars"].isActive


def test_deduplication_state_survives_restart_and_is_evicted_when_bar_closes(
    rig, feed, minutes
):
    duplicate_trade = message("12:00:01", 1, match_id="a", price="NaN")
    trade_without_id = message("12:00:02", 10)
    signed_zero_trades = [
        message("12:01:50", 0, match_id="b", price=price) for price in (0.0, -0.0)
    ]
    feed.send(
        make_trade_frame(
            duplicate_trade, duplicate_trade, trade_without_id, *signed_zero_trades
        )
    )
    rig.run(start_deduped_bars, feed.frames, minutes, MINUTELY)
    feed.send(
        make_trade_frame(
            duplicate_trade,
            {**duplicate_trade, "size": 100},
            trade_without_id,
            message("12:09:00"),
        )
    )
    streams = rig.run(start_deduped_bars, feed.frames, minutes, MINUTELY)
    assert collect_table_rows(minutes) == [
        make_bar("12:00", 4, 121),
        make_bar("12:01", 1, 0),
    ]
    assert get_state_row_counts(streams) == [1]
