"""Tests for keyed tables and the backfill, repair and downsampling operations built on them."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tapeworks.market import HOURLY, ONE_MINUTE, MINUTELY
from tapeworks.operators import maintenance
from tapeworks.sources import layouts
from tapeworks.sources.commits import CommitLog
from tapeworks.sources.folders import Folder
from tapeworks.sources.tables import ParquetTable
from tests.builders import make_trade_archive, utc_time, make_df
from tests.comparison import collect_table_rows, collect_sorted_rows

FIRST_DAY_ROW = ("A", utc_time("12:00", day=1), 1, 10)
SECOND_DAY_ROW = ("A", utc_time("12:00"), 2, 20)


def upsert(table, *rows):
    table.upsert(make_df(table.spark, table.layout.schema, rows))


@pytest.fixture
def bars(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "bars"), layouts.bars(MINUTELY), max_layers=3
    )
    upsert(table, FIRST_DAY_ROW, SECOND_DAY_ROW)
    return table


def reopen_table(table):
    return ParquetTable(table.spark, table.path, table.layout)


def test_new_table_is_empty(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "not" / "there"), layouts.bars(HOURLY))
    assert collect_table_rows(table) == []
    upsert(table)
    assert collect_table_rows(table) == []


@pytest.mark.parametrize(
    "stored",
    ["day=2024-01-30", "version=0000000001/holds=days", "version=0000000002/attempt=a"],
)
def test_data_without_commit_raises_on_read_and_upsert(spark, tmp_path, stored):
    (tmp_path / stored).mkdir(parents=True)
    table = ParquetTable(spark, str(tmp_path), layouts.bars(MINUTELY))
    with pytest.raises(ValueError, match="no commit"):
        table.read()
    with pytest.raises(ValueError, match="no commit"):
        upsert(table, FIRST_DAY_ROW)


def test_upsert_replaces_rows_and_is_idempotent(bars):
    updates = [("A", utc_time("12:00"), None, 5), ("a", utc_time("12:00"), 3, None)]
    for _ in range(2):
        upsert(bars, *updates)
        assert collect_table_rows(reopen_table(bars)) == [FIRST_DAY_ROW, *updates]


def test_reads_have_snapshot_isolation(bars):
    snapshot_df = bars.read()
    upsert(bars, ("A", utc_time("12:00"), 9, 90))
    bars.compact()
    assert collect_sorted_rows(snapshot_df.drop("day")) == [
        FIRST_DAY_ROW,
        SECOND_DAY_ROW,
    ]


def test_sequential_writers_do_not_lose_updates(bars):
    upsert(reopen_table(bars), ("B", utc_time("12:00"), 1, 1))
    upsert(bars, ("C", utc_time("12:00"), 1, 1))
    assert [row[0] for row in collect_table_rows(bars)] == ["A", "A", "B", "C"]


def test_failed_write_leaves_table_unchanged(spark, bars):
    failing_df = spark.range(2).select(
        lit("A").alias("symbol"),
        lit(utc_time("12:00")).alias("minute_start"),
        when(col("id") == 1, raise_error("id")).alias("num_transactions"),
        lit(0).alias("total_volume"),
    )
    with pytest.raises(PySparkException):
        bars.replace_days(failing_df)
    assert collect_table_rows(bars) == [FIRST_DAY_ROW, SECOND_DAY_ROW]
    upsert(bars, ("A", utc_time("12:00"), 9, 90))
    assert collect_table_rows(bars) == [FIRST_DAY_ROW, ("A", utc_time("12:00"), 9, 90)]


def test_uncommitted_version_is_not_visible(bars):
    upsert(bars, ("A", utc_time("12:00"), 9, 90))
    max(Path(bars.path, "_commits").rglob("[0-9][0-9]")).unlink()
    assert collect_table_rows(reopen_table(bars)) == [FIRST_DAY_ROW, SECOND_DAY_ROW]


def test_auto_compaction_of_hot_partition_supersedes_old_versions(bars):
    for count in range(3):
        upsert(bars, ("A", utc_time("12:00"), count, 0))
    assert collect_table_rows(bars) == [FIRST_DAY_ROW, ("A", utc_time("12:00"), 2, 0)]
    superseded = bars.superseded_versions()
    assert [int(path.rpartition("=")[2]) for path in superseded] == [2, 3, 4]
    assert not any(
        path in file for path in superseded for file in bars.read().inputFiles()
    )


def test_auto_compaction_runs_with_few_writes_per_day(bars):
    for day in (3, 4):
        for hour in ("01:00", "02:00"):
            upsert(bars, ("A", utc_time(hour, day), 1, 1))
    assert len(collect_table_rows(bars)) == 6
    assert len(bars.superseded_versions()) == 4


def test_empty_upsert_creates_no_commit(bars):
    upsert(bars)
    assert CommitLog(Folder(bars.spark, bars.path)).newest()[0] == 1


def test_filesystem_calls_on_open_do_not_grow_with_commit_count(bars, monkeypatch):
    commits_dir = Path(bars.path, "_commits/00/00/00")
    call_counts = Counter()
    for method_name in ("holds", "names", "read"):

        def record_call(
            *args, method_name=method_name, original=getattr(Folder, method_name)
        ):
            call_counts[method_name] += 1
            return original(*args)

        monkeypatch.setattr(Folder, method_name, record_call)

    def count_calls_on_open(num_commits):
        for version in range(2, num_commits + 1):
            commit_path = commits_dir / f"{version // 100:02}" / f"{version % 100:02}"
            commit_path.parent.mkdir(exist_ok=True)
            commit_path.write_text((commits_dir / "00/01").read_text())
        call_counts.clear()
        assert collect_table_rows(reopen_table(bars)) == [FIRST_DAY_ROW, SECOND_DAY_ROW]
        return dict(call_counts)

    assert count_calls_on_open(10) == count_calls_on_open(3000)
    assert len(bars.superseded_commits()) == 30


def test_auto_compaction_does_not_rewrite_already_merged_layers(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), layouts.bars(MINUTELY), max_layers=2)
    for minute in range(6):
        upsert(table, ("A", utc_time(f"12:0{minute}"), 1, 1))
    upsert(table, ("A", utc_time("12:00"), 9, 9))
    assert [row[2] for row in collect_table_rows(table)] == [9, 1, 1, 1, 1, 1]
    assert spark.read.parquet(str(tmp_path)).count() == 2 * 6 + 1


def test_precedence_prevents_stale_price_from_overwriting_newer_price(spark, tmp_path):
    prices = ParquetTable(spark, str(tmp_path), layouts.PRICE_CACHE_LAYOUT)
    upsert(prices, ("A_Buy", 1.0, None, None), ("A_Sell", 2.0, 5, 1))
    upsert(prices, ("A_Buy", 3.0, 1, 0), ("A_Sell", 4.0, 5, 0))
    prices.compact()
    upsert(prices, ("A_Sell", 5.0, 4, 9))
    assert collect_table_rows(prices) == [("A_Buy", 3.0, 1, 0), ("A_Sell", 2.0, 5, 1)]


def test_backfill_replaces_bars_and_is_idempotent(spark, bars):
    trades = make_trade_archive(
        spark,
        [
            (utc_time("12:00:30"), "A", "Buy", 2**31 - 1, 1.0),
            (utc_time("12:00:40"), "A", "Buy", 2**31 - 1, 1.0),
            (utc_time("12:01"), "A", "Buy", 7, 1.0),
            (utc_time("12:01"), "A", "Buy", 7, None),
        ],
    )
    expected_bars = [
        FIRST_DAY_ROW,
        ("A", utc_time("12:00"), 2, 2**32 - 2),
        ("A", utc_time("12:01"), 1, 7),
    ]
    for expected_outcomes in (
        ["kept", "replaced", "inserted"],
        ["kept", "replaced", "replaced"],
    ):
        report = collect_sorted_rows(maintenance.backfill_bars(trades, bars, MINUTELY))
        assert [row[-1] for row in report] == expected_outcomes
        assert collect_table_rows(bars) == expected_bars


def test_repair_updates_only_missing_or_undercounted_hour_bars(spark, tmp_path):
    hour_table = ParquetTable(spark, str(tmp_path), layouts.bars(HOURLY))
    upsert(
        hour_table,
        ("short", utc_time("10:00"), 1, 1),
        ("later", utc_time("10:00"), 9, 9),
    )
    minute_rows = [
        (symbol, utc_time("10:59"), 2, 20) for symbol in ("short", "later", "lost")
    ]
    open_hour_row = ("lost", utc_time("11:00"), 1, 1)
    minute_bars = make_df(
        spark, layouts.bars(MINUTELY).schema, [*minute_rows, open_hour_row]
    )

    assert maintenance.restore_hour_bars(minute_bars, hour_table).count() == 2
    assert maintenance.restore_hour_bars(minute_bars, hour_table).count() == 0
    assert collect_table_rows(hour_table) == [
        ("later", utc_time("10:00"), 9, 9),
        ("lost", utc_time("10:00"), 2, 20),
        ("short", utc_time("10:00"), 2, 20),
    ]


def test_repair_fills_null_metric_and_preserves_the_other_in_any_year(spark, tmp_path):
    hour = utc_time("10:00").replace(year=2025)
    hour_table = ParquetTable(spark, str(tmp_path), layouts.bars(HOURLY))
    upsert(
        hour_table,
        ("count", hour, None, 23),
        ("volume", hour, 3, None),
        ("unsure", hour, 1, 9),
    )
    minute_metrics = [
        ("count", 2, 20),
        ("volume", 2, 20),
        ("unsure", 2, None),
        ("lost", 2, 20),
    ]
    minute_rows = [
        (symbol, hour + 59 * ONE_MINUTE, *metrics)
        for symbol, *metrics in minute_metrics
    ]
    maintenance.restore_hour_bars(
        make_df(spark, layouts.bars(MINUTELY).schema, minute_rows), hour_table
    )
    assert collect_table_rows(hour_table) == [
        ("count", hour, 2, 23),
        ("lost", hour, 2, 20),
        ("unsure", hour, 2, 9),
        ("volume", hour, 3, 20),
    ]


def test_downsampling_is_idempotent_and_supports_advancing_the_cutoff(spark, tmp_path):
    history = ParquetTable(spark, str(tmp_path), layouts.BAR_HISTORY_LAYOUT)
    recent_bar = ("A", utc_time("12:16"), 1, None, 8)
    upsert(
        history,
        ("A", utc_time("12:00"), 1, 1, None),
        ("A", utc_time("12:14"), 1, 2, 4),
        recent_bar,
    )
    for _ in range(2):
        maintenance.downsample_old_bars(history, utc_time("12:20"), 15 * ONE_MINUTE)
        assert collect_table_rows(history) == [
            ("A", utc_time("12:00"), 15, 3, 4),
            recent_bar,
        ]
    maintenance.downsample_old_bars(history, utc_time("13:00"), 60 * ONE_MINUTE)
    assert collect_table_rows(history) == [("A", utc_time("12:00"), 60, 3, 12)]
    with pytest.raises(ValueError, match="divide a day"):
        maintenance.downsample_old_bars(history, utc_time("13:00"), 7 * ONE_MINUTE)
