"""Tests for queries over the API request log."""

from tapeworks.operators import requests as paths
from tests.builders import utc_time

MINUTE_US = 60_000_000


def make_request(request_id, time, path, symbol=None, minutes=None, top_n=None):
    return request_id, utc_time(time), path, symbol, minutes, top_n


def test_validates_requests_and_resolves_ranges_across_midnight(expect):
    requests = [
        *2 * [make_request(1, "00:00:59", paths.RECENT_TRADES, "A", "02")],
        make_request(2, "03:59", paths.HOURLY_COUNTS),
        make_request(3, "12:00", paths.TOP_SYMBOLS, top_n="0"),
        make_request(4, "12:00", paths.RECENT_TRADES, minutes="5"),
        make_request(5, "12:00", paths.CURRENT_PRICE, ""),
        make_request(6, "12:00", "/nowhere"),
    ]
    expected = [
        (1, 200, utc_time("23:57", 1), utc_time("23:59", 1)),
        (2, 200, utc_time("20:00", 1), utc_time("02:00")),
        *(
            (request_id, status, None, None)
            for request_id, status in enumerate([422, 422, 200, 404], 3)
        ),
    ]
    expect("validate_api_requests", expected, api_requests=requests)


def test_trade_counts_include_window_start_and_exclude_last_minute(expect):
    bars = [("A", utc_time(f"11:5{minute}"), 2**minute, 0) for minute in (6, 7, 8, 9)]
    requests = [
        make_request(n, "12:00:30", paths.RECENT_TRADES, symbol, "2")
        for n, symbol in enumerate("AB")
    ]
    expected = [(0, "A", 2, 2**7 + 2**8), (1, "B", 2, 0)]
    expect(
        "answer_trade_count_requests",
        expected,
        api_requests=requests,
        minute_aggregates=bars,
    )


def test_rankings_use_sixty_complete_minutes_and_break_ties_by_symbol(expect):
    volumes = {
        "10:59": ("A", 99),
        "11:00": ("C", 5),
        "11:59": ("B", 5),
        "12:00": ("D", None),
    }
    bars = [
        (symbol, utc_time(time), 1, volume)
        for time, (symbol, volume) in volumes.items()
    ]
    times = ["12:00:59", "12:01", "15:00"]
    requests = [
        make_request(n, time, paths.TOP_SYMBOLS, top_n="2")
        for n, time in enumerate(times)
    ]
    expected = [(0, 1, "B", 5), (0, 2, "C", 5), (1, 1, "B", 5), (1, 2, "D", 0)]
    expect(
        "answer_top_symbol_requests",
        expected,
        api_requests=requests,
        minute_aggregates=bars,
    )


def test_prices_and_staleness_use_arrival_time(expect):
    arrivals = [("10:00", "Buy", 1.0), ("10:00", "Buy", 2.0), ("11:00", "Sell", 3.0)]
    trades = [
        (n, utc_time(time), None, "A", side, None, p)
        for n, (time, side, p) in enumerate(arrivals)
    ]
    times = ["09:59", "10:00", "11:00", "11:30"]
    requests = [
        make_request(n, time, paths.CURRENT_PRICE, "A") for n, time in enumerate(times)
    ]
    prices = [
        (0, "A", None, None),
        (1, "A", 2.0, None),
        (2, "A", 2.0, 3.0),
        (3, "A", 2.0, 3.0),
    ]
    expect("answer_price_requests", prices, api_requests=requests, trades=trades)
    staleness = [("A", 4, 2, 1, 75.0 * MINUTE_US, 90 * MINUTE_US)]
    expect("served_price_age", staleness, api_requests=requests, trades=trades)


def test_requests_in_same_hour_share_hourly_response(expect):
    bars = [("A", utc_time(f"{hour:02}:00"), hour, None) for hour in (4, 5, 10, 11)]
    requests = [
        *2 * [make_request(1, "12:00", paths.HOURLY_COUNTS)],
        make_request(2, "12:59", paths.HOURLY_COUNTS),
    ]
    expected = [(paths.HOURLY_COUNTS, utc_time("12:00"), *bar, 2) for bar in bars[1:3]]
    expect(
        "answer_hourly_requests", expected, api_requests=requests, hour_aggregates=bars
    )


def test_usage_reports_requests_rejections_peak_rate_and_distinct_queries(expect):
    request_params = [
        ("12:00:00.1", "3"),
        ("12:00:00.9", "3"),
        ("12:00:01", "x"),
        ("12:01", "3"),
    ]
    requests = [
        make_request(n, time, paths.TOP_SYMBOLS, top_n=top_n)
        for n, (time, top_n) in enumerate(request_params)
    ]
    expected = [
        (paths.TOP_SYMBOLS, utc_time("12:00"), 4, 1, 2, 2),
        ("other", utc_time("13:00"), 1, 1, 1, 0),
    ]
    expect(
        "hourly_api_usage",
        expected,
        api_requests=[*requests, requests[0], make_request(9, "13:00", "/x")],
    )
