"""End-to-end CLI tests, from ingesting recorded frames to printing query responses."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tapeworks import cli
from tapeworks.market import ONE_HOUR, HOURLY, MINUTELY
from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tests.builders import utc_time, message, make_df, make_trade_frame
from tests.comparison import collect_sorted_rows

AS_OF = "2024-01-02T12:30:45"

FRAMES = [
    '{"info": "hello"}',
    make_trade_frame(
        message("09:10:00", 3), message("09:20:00", 4, side="Sell", price=99.5)
    ),
    make_trade_frame(
        message("12:20:00", 8, "SOLUSD"), message("12:25:00", 2, price=101.0)
    ),
    make_trade_frame(
        message("12:31:00", 1, "ADAUSD"), message("12:20:00", 50, "XRPUSD")
    ),
]

EXPECTED_RESPONSES = {
    "/transactions/last_6_hours": {
        "ETHUSD": [{"hour": "2024-01-02T09:00:00", "num_transactions": 2}]
    },
    "/volume/last_6_hours": {
        "ETHUSD": [{"hour": "2024-01-02T09:00:00", "total_volume": 7}]
    },
    "/aggregated_stats/last_12_hours": {
        "ETHUSD": [
            {"hour": "2024-01-02T09:00:00", "num_transactions": 2, "total_volume": 7}
        ]
    },
    "/trades/last_n_minutes --symbol ETHUSD --minutes 10": {
        "symbol": "ETHUSD",
        "num_trades": 1,
    },
    "/top_cryptos_last_hour --top-n 1": {
        "top_cryptocurrencies": [{"symbol": "SOLUSD", "total_volume": 8}]
    },
    "/current_price --symbol ETHUSD": {
        "symbol": "ETHUSD",
        "buy_price": 101.0,
        "sell_price": 99.5,
    },
    "/current_price --symbol XRPUSD": {
        "symbol": "XRPUSD",
        "buy_price": None,
        "sell_price": None,
    },
}


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda master, settings: spark)
        yield


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    folder = tmp_path_factory.mktemp("cli")
    metadata = {"reader_id": 1, "received_at": utc_time("13:00").isoformat()}
    rows = (
        {"frame_seq": seq, **metadata, "payload": payload}
        for seq, payload in enumerate(FRAMES)
    )
    (folder / "frames.json").write_text("\n".join(map(json.dumps, rows)))
    cli.main(
        ["run", f"{folder}/frames.json", f"{folder}/warehouse", "--format", "json"]
    )
    return f"{folder}/warehouse"


@pytest.mark.parametrize("call", EXPECTED_RESPONSES)
def test_each_endpoint_returns_expected_response(warehouse, capsys, call):
    cli.main(["ask", warehouse, *call.split(), "--as-of", AS_OF])
    assert json.loads(capsys.readouterr().out) == EXPECTED_RESPONSES[call]


def test_reruns_and_compaction_preserve_responses(warehouse, capsys):
    frames_path = str(Path(warehouse).with_name("frames.json"))
    cli.main(["ingest", frames_path, warehouse, "--format", "json"])
    for command in ("aggregate", "compact", "superseded"):
        cli.main([command, warehouse])
    assert all(
        line.startswith(warehouse) for line in capsys.readouterr().out.splitlines()
    )
    cli.main(["ask", warehouse, "/volume/last_6_hours", "--as-of", AS_OF])
    assert (
        json.loads(capsys.readouterr().out)
        == EXPECTED_RESPONSES["/volume/last_6_hours"]
    )


def test_longer_watermark_delay_keeps_bars_open(warehouse, tmp_path, capsys):
    frames_path = str(Path(warehouse).with_name("frames.json"))
    cli.main(
        ["run", frames_path, str(tmp_path), "--format", "json", "--minute-delay", "600"]
    )
    cli.main(
        [
            "ask",
            str(tmp_path),
            "/top_cryptos_last_hour",
            "--top-n",
            "9",
            "--as-of",
            AS_OF,
        ]
    )
    assert (
        json.loads(capsys.readouterr().out)
        == EXPECTED_RESPONSES["/top_cryptos_last_hour --top-n 1"]
    )


@pytest.mark.parametrize(
    "call", ["/current_price", "/top_cryptos_last_hour --top-n 0", "/nowhere"]
)
def test_rejects_invalid_request(warehouse, call):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["ask", warehouse, *call.split()])


def test_rejects_missing_warehouse_without_creating_it(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["ask", f"{tmp_path}/mistyped", "/volume/last_6_hours"])
    assert not (tmp_path / "mistyped").exists()


def test_backfill_from_snapshot_recovers_dropped_late_trade(
    spark, feed, tmp_path, capsys
):
    warehouse = str(tmp_path / "warehouse")
    snapshot = str(tmp_path / "snapshot")

    def get_trade_count():
        args = [
            "/trades/last_n_minutes",
            "--symbol",
            "ETHUSD",
            "--minutes",
            "60",
            "--as-of",
            AS_OF,
        ]
        cli.main(["ask", warehouse, *args])
        return json.loads(capsys.readouterr().out.splitlines()[-1])["num_trades"]

    for times in (["12:00:10", "12:45:00"], ["12:00:20"]):
        feed.send(make_trade_frame(*map(message, times)))
        cli.main(["run", feed.path, warehouse])
    assert get_trade_count() == 1

    cli.main(["snapshot", warehouse, snapshot])
    cli.main(["job", "backfill_minute_bars", snapshot, "--out", warehouse])
    assert get_trade_count() == 2

    snapshot_capture = Capture(spark, snapshot)
    assert collect_sorted_rows(snapshot_capture.bars(MINUTELY)) == [
        ("ETHUSD", utc_time("12:00"), 1, 1)
    ]
    assert collect_sorted_rows(snapshot_capture.price_cache()) == [
        ("ETHUSD_Buy", "100.0")
    ]
    assert collect_sorted_rows(
        snapshot_capture.trade_log().read().select("log_offset")
    ) == [(1,), (2,), (3,)]


def test_job_defaults_as_of_to_now_and_requires_other_time_arguments(spark, tmp_path):
    hour = datetime.now(UTC).replace(minute=0, second=0, microsecond=0) - 3 * ONE_HOUR
    bars = make_df(spark, layouts.bars(HOURLY).schema, [("A", hour, 1, 2)])
    Capture(spark, str(tmp_path)).save("hour_aggregates", bars)
    cli.main(["job", "hourly_stats", str(tmp_path), "--save", f"{tmp_path}/stats"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/stats")) == [
        ("A", hour, 1, 2)
    ]
    with pytest.raises(SystemExit, match="2"):
        cli.main(["job", "bar_range_scan", str(tmp_path)])


def test_job_accepts_parameters_as_cli_options(spark, capture, tmp_path):
    options = ["--symbols", "A", "B", "--minutes", "5", "--as-of", "2020-01-01T00:00"]
    cli.main(
        ["job", "recent_trade_count", capture, "--save", f"{tmp_path}/counts", *options]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts")) == [
        ("A", 0),
        ("B", 0),
    ]
