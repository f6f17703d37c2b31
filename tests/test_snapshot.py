"""Tests for snapshotting a warehouse whose trade log is backed by a topic."""

import pytest

from tapeworks.snapshot import take_snapshot
from tapeworks.sources.capture import Capture
from tapeworks.warehouse import Warehouse
from tests.comparison import collect_sorted_rows


@pytest.mark.usefixtures("tiny_slices")
def test_snapshot_preserves_offsets_and_numbers_trades_in_arrival_order(
    spark, awkward_capture, tmp_path
):
    log = Capture(spark, awkward_capture).trade_log()
    snapshot = Capture(spark, str(tmp_path / "snapshot"))
    take_snapshot(Warehouse(spark, str(tmp_path / "warehouse"), log), snapshot)

    records = collect_sorted_rows(log.read())
    assert collect_sorted_rows(snapshot.trade_log().read()) == records
    arrival_times = sorted(logged_at for _, _, logged_at, _ in records)
    assert collect_sorted_rows(snapshot.trades().select("seq", "received_at")) == list(
        enumerate(arrival_times, 1)
    )
