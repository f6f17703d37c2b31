"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from tapeworks.analytics import sketches
from tapeworks.market import ONE_HOUR
from tests.comparison import (
    collect_complete_trades,
    collect_priced_trades,
    collect_sorted_rows,
)


def test_size_quantile_rank_error_is_within_one_percent(any_capture):
    trades = any_capture.trades()
    sizes_by_symbol = defaultdict(list)
    for trade in collect_complete_trades(trades):
        sizes_by_symbol[trade["symbol"]].append(trade["size"])

    estimates = collect_sorted_rows(sketches.compute_size_quantiles(trades))
    assert [row[0] for row in estimates] == sorted(sizes_by_symbol)
    for symbol, count, *quantiles in estimates:
        sorted_sizes = sorted(sizes_by_symbol[symbol])
        assert count == len(sorted_sizes)
        assert quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert size in sorted_sizes
            assert bisect_left(sorted_sizes, size) <= (probability + 0.01) * count + 1
            assert bisect_right(sorted_sizes, size) >= (probability - 0.01) * count - 1


def test_market_breadth_error_is_within_five_percent(any_capture):
    trades = any_capture.trades()
    levels_by_hour = defaultdict(list)
    for trade in collect_priced_trades(trades):
        hour = trade["made_at"].replace(minute=0, second=0, microsecond=0)
        levels_by_hour[hour].append((trade["symbol"], trade["price"]))

    estimates = collect_sorted_rows(sketches.estimate_market_breadth(trades))
    assert [row[0] for row in estimates] == sorted(levels_by_hour)
    for hour, num_trades, *distinct_counts in estimates:
        window_levels = [
            level
            for lag in range(24)
            for level in levels_by_hour.get(hour - lag * ONE_HOUR, [])
        ]
        assert num_trades == len(window_levels)
        exact_counts = (
            len({symbol for symbol, _ in window_levels}),
            len(set(window_levels)),
        )
        for estimate, exact in zip(distinct_counts, exact_counts, strict=True):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
