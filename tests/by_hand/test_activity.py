"""Tests for the activity reports over stored bars."""

from tests.builders import utc_time

HOUR_BARS = [
    ("A", utc_time("23:00"), 1, 5),
    ("B", utc_time("23:00"), 3, 5),
    ("B", utc_time("00:00", 3), 1, None),
]


def test_rolling_hour_window_includes_current_bar(expect):
    bars = [
        ("A", utc_time("23:30"), 1, 10),
        ("A", utc_time("00:29", 3), 2, None),
        ("A", utc_time("00:30", 3), 4, 40),
    ]
    rolling_totals = [(1, 1, 10), (2, 3, 10), (2, 6, 40)]
    expected = [
        (*bar[:2], *totals) for bar, totals in zip(bars, rolling_totals, strict=True)
    ]
    expect("rolling_hour_activity", expected, minute_aggregates=bars)


def test_spike_detection_requires_ten_preceding_bars(expect):
    baseline_bars = [
        (symbol, utc_time(f"12:0{minute}"), 2, 1)
        for symbol in "AB"
        for minute in range(10)
    ]
    bars = [
        *baseline_bars,
        ("A", utc_time("12:00", 3), 10, 1),
        ("B", utc_time("12:01", 3), 10, 1),
    ]
    expect(
        "activity_spikes",
        [("A", utc_time("12:00", 3), 10, 10, 2.0, 5.0)],
        minute_aggregates=bars,
    )


def test_leaderboard_reports_previous_rank_outside_top_n(expect):
    expected = [
        (utc_time("23:00"), 1, "A", 5, 10, None),
        (utc_time("00:00", 3), 1, "B", 0, 0, 2),
    ]
    expect("hourly_leaderboard", expected, hour_aggregates=HOUR_BARS, top_n=1)


def test_totals_split_at_utc_midnight(expect):
    day = utc_time("00:00")
    next_day = utc_time("00:00", 3)
    expected = [
        ("symbol_day", "A", day, 1, 1, 5),
        ("symbol_day", "B", day, 1, 3, 5),
        ("symbol_day", "B", next_day, 1, 1, 0),
        ("symbol", "A", None, 1, 1, 5),
        ("symbol", "B", None, 2, 4, 5),
        ("hour", None, utc_time("23:00"), 2, 4, 10),
        ("hour", None, next_day, 1, 1, 0),
        ("day", None, day, 2, 4, 10),
        ("day", None, next_day, 1, 1, 0),
        ("all", None, None, 3, 5, 10),
    ]
    expect("market_totals", expected, hour_aggregates=HOUR_BARS)


def test_resampling_picks_earliest_peak_minute_on_tie(expect):
    bars = [
        ("A", utc_time("12:01"), 1, 7),
        ("A", utc_time("12:04"), None, 7),
        ("A", utc_time("12:05"), 2, -1),
    ]
    expected = [
        (5, "A", utc_time("12:00"), 2, 1, 14, utc_time("12:01")),
        (5, "A", utc_time("12:05"), 1, 2, -1, utc_time("12:05")),
    ]
    expect("resample_bars", expected, minute_aggregates=bars, minutes=[5])


def test_intraday_profile_includes_all_24_hours(expect):
    metrics_by_hour = {23: (1, 3, 5, 0.75), 0: (1, 1, 0, 0.25)}
    expected = [
        ("B", hour, *metrics_by_hour.get(hour, (0, 0, 0, 0.0))) for hour in range(24)
    ]
    expect("intraday_profile", expected, hour_aggregates=HOUR_BARS[1:])


def test_common_trade_sizes_require_minimum_support(expect):
    trades = [(utc_time("12:00"), "A", "Buy", size, 1.0) for size in [7, *range(999)]]
    expect("approx_common_trade_sizes", [("A", 7, 2, 1000)], trades=trades)
