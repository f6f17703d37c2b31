"""Tests for the feed reader and archiving streams. Malformed inputs are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tapeworks.market import TRADE_FIELDS
from tapeworks.plans.ingestion import republish_trades
from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tapeworks.sources.folders import read_files
from tapeworks.sources.frames import read_frames
from tapeworks.sources.trade_log import FRAME_POSITION_COLUMNS, FileLog
from tapeworks.streaming import archiver
from tapeworks.streaming.feed_reader import FeedTargets, start_feed_reader
from tapeworks.streaming.group import StreamGroup
from tests.builders import message, make_trade_frame
from tests.comparison import collect_table_rows, collect_sorted_rows
from tests.streams import FailingTable


@pytest.fixture
def targets(spark, rig):
    log = FileLog.create(spark, str(rig.folder / "log"), FRAME_POSITION_COLUMNS)
    return FeedTargets(
        log, rig.table(layouts.PRICE_CACHE_LAYOUT), str(rig.folder / "broken")
    )


def read_log_positions(log):
    return collect_sorted_rows(log.read().select(*log.place))


@pytest.mark.parametrize("streaming", [False, True])
def test_missing_source_path_raises(spark, tmp_path, streaming):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_frames(spark, str(tmp_path / "mistyped"), streaming)


def test_reader_publishes_subscribed_trades_and_quarantines_malformed_frames(
    spark, rig, feed, targets, caplog
):
    truncated_frame = '{"table":"trade","data":['
    feed.send(
        '{"info":"hello"}',
        make_trade_frame(
            message("12:00:09", price=2301.55), message("12:00:01", price=2301.5)
        ),
        truncated_frame,
        make_trade_frame(
            message("never", symbol="SOLUSD"),
            7,
            message("", symbol="SOLUSD", price=None),
        ),
        make_trade_frame(message("12:00:04", symbol="XRPUSD")),
    )
    rig.run(start_feed_reader, feed.frames, targets)
    assert read_log_positions(targets.log) == [(2, 0), (2, 1), (4, 0), (4, 2)]
    assert collect_table_rows(targets.prices) == [
        ("ETHUSD_Buy", 2301.5, 2, 1),
        ("SOLUSD_Buy", 100.0, 4, 0),
    ]
    assert collect_sorted_rows(
        read_files(spark, targets.quarantine, "payload string")
    ) == [(truncated_frame,)]
    assert "1 broken frames" in caplog.text


def test_failure_between_sink_writes_does_not_duplicate_frames(rig, feed, targets):
    feed.send(make_trade_frame(message("12:00:00", price=1.0)))
    failing_targets = replace(
        targets, prices=FailingTable(targets.prices, before_writing=True)
    )
    rig.run_into_failure(start_feed_reader, feed.frames, failing_targets)
    assert read_log_positions(targets.log) == [(1, 0)]

    feed.send(make_trade_frame(message("12:00:01", side="Sell", price=2.0)))
    for _ in range(2):
        rig.run(start_feed_reader, feed.frames, targets)
        assert read_log_positions(targets.log) == [(1, 0), (2, 0)]
        assert collect_table_rows(targets.prices) == [
            ("ETHUSD_Buy", 1.0, 1, 0),
            ("ETHUSD_Sell", 2.0, 2, 0),
        ]


def test_every_record_is_archived_or_quarantined_exactly_once(rig, topic):
    topic.send(
        message("23:59:59"), b"\xff\x00", message("", timestamp="2024-01-03T00:00:00Z")
    )
    for _ in range(2):
        with StreamGroup(rig.checkpoints) as streams:
            archive = archiver.start_archive(
                streams, topic.log, str(rig.folder / "archive")
            )
            quarantine = archiver.start_quarantine(
                streams, topic.log, str(rig.folder / "rejects")
            )
        dates = collect_sorted_rows(archive.read().select("log_offset", "trade_date"))
        assert dates == [(0, date(2024, 1, 2)), (2, date(2024, 1, 3))]
        assert collect_sorted_rows(quarantine.read().select("payload", "reason")) == [
            (b"\xff\x00", "unreadable")
        ]
    assert (rig.folder / "archive" / "trade_date=2024-01-03").is_dir()


def test_frame_classification_keeps_payload_only_for_malformed_frames(rig, feed):
    feed.send(make_trade_frame(), ' {"table": "trade"} ', "pong")
    with StreamGroup(rig.checkpoints) as streams:
        classified = archiver.start_frame_classification(
            streams, feed.frames, str(rig.folder / "frames")
        )
    assert collect_sorted_rows(
        classified.read().select("frame_seq", "quarantined", "payload")
    ) == [
        (1, False, None),
        (2, True, ' {"table": "trade"} '),
        (3, True, "pong"),
    ]


def test_republished_archive_round_trips(spark, awkward_capture, tmp_path):
    columns = ("seq", *TRADE_FIELDS)
    archived_rows = collect_sorted_rows(
        Capture(spark, awkward_capture).trades().select(*columns)
    )
    for _ in range(2):
        republished_df = republish_trades(spark, awkward_capture, out=str(tmp_path))
        assert list(
            map(repr, collect_sorted_rows(republished_df.select(*columns)))
        ) == list(map(repr, archived_rows))
