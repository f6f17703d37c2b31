"""Physical plan tests for costs not visible in results: pruning, repeated parsing and shuffles."""

import re

import pytest

from tapeworks.analytics import activity
from tapeworks.market import HOURLY
from tapeworks.operators import questions
from tapeworks.operators.trades import extract_valid_trades
from tapeworks.plans.catalog import discover_jobs
from tapeworks.skew import slices
from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tapeworks.sources.scratch import cached, materialize
from tapeworks.sources.tables import ParquetTable
from tapeworks.streaming import quotes
from tests.builders import utc_time, make_df

MAX_SHUFFLES = {
    "hourly_stats": 0,
    "explode_trades": 0,
    "decode_trades": 0,
    "minute_bars": 1,
    "recent_trade_count": 1,
    "top_symbols": 1,
    "current_price": 1,
    "dedupe_feed_trades": 1,
    "minute_candles": 1,
    "market_totals": 1,
    "resample_bars": 1,
    "reconcile_minute_hour_bars": 1,
    "rolling_hour_activity": 1,
    "running_daily_vwap": 1,
    "trade_markouts": 1,
    "flag_bad_ticks": 1,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_groups(tiny_slices, monkeypatch):
    """Simulate cluster-scale skew by making the capture's hot symbols span multiple slices."""
    monkeypatch.setattr(slices, "MAX_SLICE_ROWS", 100)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(("name", "shuffles"), MAX_SHUFFLES.items())
def test_jobs_run_in_jvm_within_shuffle_limit(spark, capture, plan_of, name, shuffles):
    plan = plan_of(discover_jobs()[name](spark, capture))
    assert count_shuffles(plan) <= shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("hot_groups")
@pytest.mark.parametrize(
    ("name", "shuffles"),
    {"flag_bad_ticks": 1, "running_daily_vwap": 3, "trade_markouts": 3}.items(),
)
def test_sliced_symbols_shuffle_rows_once_and_carryover_state_twice(
    spark, capture, plan_of, name, shuffles
):
    plan = plan_of(discover_jobs()[name](spark, capture))
    assert "_marks" in plan and count_shuffles(plan) == shuffles
    assert not re.search("SortMergeJoin|SinglePartition|Union|Python|NestedLoop", plan)


@pytest.mark.usefixtures("hot_groups")
def test_price_moves_process_slices_with_map_in_arrow(spark, capture, plan_of):
    plan = plan_of(discover_jobs()["price_move_events"](spark, capture))
    assert "_marks" in plan and "MapInArrow" in plan and "FlatMapGroups" not in plan


@pytest.mark.usefixtures("hot_groups")
def test_bulk_rankings_explode_only_requested_minutes(spark, capture, plan_of):
    plan = plan_of(discover_jobs()["answer_top_symbol_requests"](spark, capture))
    assert "inline(slice(asked" in plan and "sequence(" not in plan
    assert "hashpartitioning(_slice" in plan


def test_leaderboard_shuffles_only_top_n_rows_and_totals(
    spark, capture, plan_of, monkeypatch
):
    plans = []

    def explain_and_materialize(df, purpose):
        plans.append(plan_of(df))
        return materialize(df, purpose)

    monkeypatch.setattr(activity, "materialize", explain_and_materialize)
    final_plan = plan_of(discover_jobs()["hourly_leaderboard"](spark, capture))
    ranking_plan, *later_plans = plans
    assert "row_number(), 10, Partial" in ranking_plan
    assert not any(
        re.search("Window|SortAggregate", plan) for plan in (*later_plans, final_plan)
    )
    assert not any(map(count_shuffles, later_plans))


@pytest.mark.parametrize("name", ["minute_candles", "ticker_24h"])
def test_candles_are_aggregated_without_a_sort(spark, capture, plan_of, name):
    assert "Sort" not in plan_of(discover_jobs()[name](spark, capture))


def test_message_json_is_parsed_once(spark, capture, plan_of):
    assert (
        plan_of(extract_valid_trades(Capture(spark, capture).trade_log().read())).count(
            "from_json"
        )
        == 1
    )


def test_quote_matching_scans_frames_once_without_buffering_before_shuffle(
    rig, feed, plan_of, monkeypatch
):
    plans = []

    def explain_and_cache(df):
        plans.append(plan_of(df))
        return cached(df)

    monkeypatch.setattr(quotes, "cached", explain_and_cache)
    feed.send(None)
    pending_table = rig.table(quotes.PENDING_LAYOUT)
    matches_path = str(rig.folder / "matches")
    rig.run(quotes.start_quote_matching, feed.frames, pending_table, matches_path)
    operators = re.findall(r"^\(\d+\) (\w+)", plans[0], re.MULTILINE)
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert set(operators[: operators.index("Exchange")]) <= {
        "Scan",
        "Project",
        "Generate",
        "Filter",
    }


def test_lookback_query_pushes_down_filters_and_prunes_columns(spark, capture, plan_of):
    plan = plan_of(discover_jobs()["recent_trade_count"](spark, capture))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert all(
        predicate in pushed_filters
        for predicate in ("In(symbol", "GreaterThanOrEqual(minute", "LessThan(")
    )
    assert "total_volume" not in plan


def test_compacted_table_read_prunes_partitions_and_avoids_shuffle(
    spark, tmp_path, plan_of
):
    table = ParquetTable(spark, str(tmp_path), layouts.bars(HOURLY))
    for count in (1, 2):
        bars = [("A", utc_time("05:00", day), count, 1) for day in (1, 9)]
        table.upsert(make_df(spark, table.layout.schema, bars))
    table.compact()
    plan = plan_of(questions.hourly_stats(table.read(), utc_time("13:00", day=9)))
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2024-01-09", plan)
    assert count_shuffles(plan) == 0


@pytest.fixture
def layered_bars(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), layouts.bars(HOURLY))
    for symbols, count in (("AB", 1), ("BC", None)):
        bars = [(symbol, utc_time("05:00", day=9), count, 1) for symbol in symbols]
        table.upsert(make_df(spark, table.layout.schema, bars))
    return table


def test_merge_on_read_does_not_buffer_rows_before_shuffle(layered_bars, plan_of):
    bars_df = layered_bars.read()
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(bars_df), re.MULTILINE)
    assert operators.count("Exchange") == 1
    assert set(operators[: operators.index("Exchange")]) <= {"Scan", "Project"}
    counts = sorted(bars_df.select("symbol", "num_transactions").collect())
    assert counts == [("A", 1), ("B", None), ("C", None)]


def test_merge_on_read_prunes_by_partition_key_and_column(layered_bars, plan_of):
    bars_df = layered_bars.read().where("symbol = 'B'")
    plan = plan_of(questions.hourly_trade_counts(bars_df, utc_time("09:00", day=9)))
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2024-01-09", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(symbol,B\)", plan)
    assert "total_volume" not in plan
