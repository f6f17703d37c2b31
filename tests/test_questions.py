"""Tests for the six market queries, with trades on both sides of every time range boundary."""

import json
from datetime import UTC, datetime, timedelta, timezone

import pytest

from tapeworks.market import ONE_HOUR, HOURLY, MINUTELY
from tapeworks.operators import documents, questions
from tapeworks.operators.bars import build_bars
from tapeworks.operators.prices import (
    get_latest_prices,
    pivot_sides,
    parse_cache_entries,
    split_cache_keys,
)
from tapeworks.sources.capture import CACHE_ENTRIES_SCHEMA
from tests.builders import make_trade_archive, utc_time, make_df
from tests.comparison import collect_sorted_rows

AS_OF = utc_time("12:30:45")

TRADES = [
    (utc_time("23:59:59.999", day=1), "ETHUSD", "Buy", 1, 2300.0),
    (utc_time("00:00"), "ETHUSD", "Sell", 2, 2301.5),
    (utc_time("04:59:59.999"), "ETHUSD", "Buy", 4, 2302.0),
    (utc_time("05:00"), "ETHUSD", "Buy", 8, 2303.0),
    (utc_time("05:30"), "ETHUSD", "Sell", 16, 2304.0),
    (utc_time("10:59:59.999"), "SOLUSD", "Buy", 32, 101.1),
    (utc_time("11:00"), "SOLUSD", "Sell", 64, 101.2),
    (utc_time("11:29:59.999"), "ADAUSD", "Buy", 128, 0.61),
    (utc_time("11:30"), "ADAUSD", "Buy", 100, 0.62),
    (utc_time("12:00"), "SOLUSD", "Buy", 100, 101.3),
    (utc_time("12:23:59.999"), "ETHUSD", "Buy", 10, 2305.0),
    (utc_time("12:24"), "ETHUSD", "Buy", 20, 2306.0),
    (utc_time("12:24"), "ETHUSD", "Buy", 20, 2306.0),
    (utc_time("12:28:59.999"), "ETHUSD", "Sell", 30, 2307.0),
    (utc_time("12:29"), "ETHUSD", "Sell", 40, 2308.0),
    (utc_time("12:28:30"), "ETHUSD", "Sell", 5, 2301.55),
    (utc_time("12:30"), "DOGEUSD", "Buy", 999, 0.0),
]


@pytest.fixture(scope="module")
def hour_bars(spark):
    return build_bars(make_trade_archive(spark, TRADES), HOURLY)


@pytest.fixture(scope="module")
def minute_bars(spark):
    return build_bars(make_trade_archive(spark, TRADES), MINUTELY)


def test_six_hour_queries_exclude_previous_hour(hour_bars):
    counts_df = questions.hourly_trade_counts(hour_bars, AS_OF)
    assert collect_sorted_rows(counts_df) == [
        ("ETHUSD", utc_time("05:00"), 2),
        ("SOLUSD", utc_time("10:00"), 1),
    ]
    volumes_df = questions.hourly_volume(hour_bars, AS_OF)
    assert collect_sorted_rows(volumes_df) == [
        ("ETHUSD", utc_time("05:00"), 24),
        ("SOLUSD", utc_time("10:00"), 32),
    ]


@pytest.mark.parametrize(
    "as_of",
    [
        utc_time("12:00"),
        AS_OF.replace(tzinfo=None),
        AS_OF.astimezone(timezone(timedelta(hours=-3.5))),
    ],
    ids=["on the hour", "without a zone", "in another zone"],
)
def test_twelve_hour_query_excludes_current_hour(hour_bars, as_of):
    assert collect_sorted_rows(questions.hourly_stats(hour_bars, as_of)) == [
        ("ADAUSD", utc_time("11:00"), 2, 228),
        ("ETHUSD", utc_time("00:00"), 1, 2),
        ("ETHUSD", utc_time("04:00"), 1, 4),
        ("ETHUSD", utc_time("05:00"), 2, 24),
        ("SOLUSD", utc_time("10:00"), 1, 32),
        ("SOLUSD", utc_time("11:00"), 1, 64),
    ]


def test_as_of_defaults_to_current_time(spark):
    recent_trade = (datetime.now(UTC) - 3 * ONE_HOUR, "NEWUSD", "Buy", 7, 1.0)
    result_df = questions.hourly_volume(
        build_bars(make_trade_archive(spark, [*TRADES, recent_trade]), HOURLY)
    )
    assert collect_sorted_rows(result_df.select("symbol", "total_volume")) == [
        ("NEWUSD", 7)
    ]


def test_recent_trade_count_excludes_last_minute_and_is_zero_for_unknown_symbols(
    minute_bars,
):
    result_df = questions.recent_trade_count(
        minute_bars, ["ETHUSD", "XRPUSD"], 5, AS_OF
    )
    assert collect_sorted_rows(result_df) == [("ETHUSD", 4), ("XRPUSD", 0)]


def test_top_symbols_break_ties_by_name(minute_bars):
    expected = [(1, "ETHUSD", 125), (2, "ADAUSD", 100), (3, "SOLUSD", 100)]
    assert (
        collect_sorted_rows(questions.top_symbols(minute_bars, 2, AS_OF))
        == expected[:2]
    )
    assert (
        collect_sorted_rows(questions.top_symbols(minute_bars, 50, AS_OF)) == expected
    )


def test_current_price_uses_latest_trade_by_arrival_order(spark):
    prices_df = get_latest_prices(make_trade_archive(spark, TRADES))
    assert collect_sorted_rows(
        questions.current_price(prices_df, ["ETHUSD", "DOGEUSD", "XRPUSD"])
    ) == [
        ("DOGEUSD", 0.0, None),
        ("ETHUSD", 2306.0, 2301.55),
        ("XRPUSD", None, None),
    ]


def test_cache_keys_split_on_last_underscore(spark):
    entries = {
        "A_Buy_Sell": " 2 ",
        "_Buy": "0",
        "B_Buy": "1d",
        "C_buy": "1",
        "Buy": "1",
    }
    prices_df = pivot_sides(
        split_cache_keys(
            parse_cache_entries(make_df(spark, CACHE_ENTRIES_SCHEMA, entries.items()))
        )
    )
    assert collect_sorted_rows(prices_df) == [
        ("", 0.0, None),
        ("A_Buy", None, 2.0),
        ("B", None, None),
    ]


@pytest.mark.parametrize("count", [0, -1, None, 1.5, "3", True])
def test_count_arguments_must_be_positive_integers(minute_bars, count):
    with pytest.raises(ValueError, match="minutes"):
        questions.recent_trade_count(minute_bars, "ETHUSD", count, AS_OF)
    with pytest.raises(ValueError, match="top_n"):
        questions.top_symbols(minute_bars, count, AS_OF)


@pytest.mark.parametrize("symbols", [None, [], [None]])
def test_symbol_is_required(spark, minute_bars, symbols):
    with pytest.raises(ValueError, match="symbol"):
        questions.recent_trade_count(minute_bars, symbols, 5, AS_OF)
    with pytest.raises(ValueError, match="symbol"):
        questions.current_price(
            get_latest_prices(make_trade_archive(spark, TRADES)), symbols
        )


def test_empty_ranking_renders_document_with_empty_array(minute_bars):
    ranking_df = questions.top_symbols(minute_bars, 3, utc_time("03:00"))
    assert collect_sorted_rows(documents.render_ranking_document(ranking_df)) == [
        ('{"top_cryptocurrencies":[]}',)
    ]


def test_per_symbol_series_merge_into_one_json_object(hour_bars):
    def build_merged_document(as_of):
        series_df = documents.render_series_documents(
            questions.hourly_volume(hour_bars, as_of)
        )
        return json.loads("".join(documents.iter_merged_document(series_df)))

    assert build_merged_document(utc_time("12:00", day=9)) == {}
    assert build_merged_document(AS_OF) == {
        "ETHUSD": [{"hour": "2024-01-02T05:00:00", "total_volume": 24}],
        "SOLUSD": [{"hour": "2024-01-02T10:00:00", "total_volume": 32}],
    }
