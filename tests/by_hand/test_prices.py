"""Tests for candles, execution benchmarks, order flow and co-movement."""

import math
from datetime import date

import pytest

from tapeworks.analytics.co_movement import compute_market_index
from tapeworks.market import ONE_HOUR, ONE_MINUTE
from tests.builders import make_trade_archive, utc_time

DAY, NEXT_DAY = date(2024, 1, 2), date(2024, 1, 3)
MIDNIGHT = utc_time("00:00", 3)
MINUTE_US = 60_000_000

# Two fills of one order, a trade just before midnight, one at midnight, and one with a NaN price.
TRADES = [
    (utc_time("23:58"), "A", "Buy", 1, 10.0),
    (utc_time("23:58"), "A", "Buy", 3, 20.0),
    (utc_time("23:59"), "A", "Sell", 4, 5.0),
    (MIDNIGHT, "A", "Buy", 2, 20.0),
    (MIDNIGHT, "A", "Buy", 9, math.nan),
]


def make_hourly_trades(symbol, prices):
    hourly_prices = (
        (utc_time("00:00") + hour * ONE_HOUR, price)
        for hour, price in enumerate(prices)
    )
    return [
        (time, symbol, "Buy", 1, float(price)) for time, price in hourly_prices if price
    ]


def test_minute_candles_and_volume_bars(expect):
    candles = [
        (10.0, 20.0, 10.0, 20.0, 2, 4),
        (5.0,) * 4 + (1, 4),
        (20.0,) * 4 + (1, 2),
    ]
    bars = list(
        zip(
            [utc_time("23:58"), utc_time("23:59"), MIDNIGHT],
            candles,
            [17.5, 5.0, 20.0],
            strict=True,
        )
    )
    expect(
        "minute_candles",
        [("A", time, *candle, vwap) for time, candle, vwap in bars],
        trades=TRADES,
    )
    volume_bars = [
        ("A", bar_index, time, time, *candle)
        for bar_index, (time, candle, _) in enumerate(bars)
    ]
    expect("volume_bars", volume_bars, trades=TRADES, bar_size=4)


def test_forward_fills_prices_for_periods_without_trades(expect):
    start = utc_time("23:58:30")
    expected = [
        ("A", start, 5.0, utc_time("23:59"), 1, 4),
        ("A", start + ONE_MINUTE, 20.0, MIDNIGHT, 1, 2),
        ("A", start + 2 * ONE_MINUTE, 20.0, MIDNIGHT, 0, 0),
    ]
    expect(
        "filled_price_grid",
        expected,
        trades=TRADES,
        start=start,
        end=start + 3 * ONE_MINUTE,
        minutes=1,
    )


def test_24h_ticker_includes_window_start(expect):
    expected_row = "A", 20.0, 20.0, 0.0, 20.0, 5.0, 2, 6, 60.0
    expect("ticker_24h", [expected_row], trades=TRADES, as_of=utc_time("23:59", 3))


def test_running_daily_vwap_and_hourly_twap(expect):
    vwap_rows = [
        (1, "A", DAY, 1, 10.0),
        (2, "A", DAY, 4, 17.5),
        (3, "A", DAY, 8, 11.25),
    ]
    expect(
        "running_daily_vwap", [*vwap_rows, (4, "A", NEXT_DAY, 2, 20.0)], trades=TRADES
    )
    twap_rows = [
        ("A", utc_time("23:00"), 2 * MINUTE_US, 12.5),
        ("A", MIDNIGHT, 60 * MINUTE_US, 20.0),
    ]
    expect("hourly_twap", twap_rows, trades=TRADES)


def test_spreads_start_once_both_sides_have_traded(expect):
    expected = [(seq, "A", 20.0, 5.0, 12_000.0, MINUTE_US) for seq in (3, 4)]
    expect("buy_sell_spread", expected, trades=TRADES)


def test_markouts_include_horizon_end(expect):
    expected = [
        (1, "A", 5.0, 20.0, -5000.0, 10_000.0),
        (2, "A", 5.0, 20.0, -7500.0, 0.0),
        (3, "A", 20.0, 20.0, -30_000.0, -30_000.0),
        (4, "A", 20.0, 20.0, 0.0, 0.0),
    ]
    expect("trade_markouts", expected, trades=TRADES)


def test_bollinger_bands_volatility_and_drawdown(expect):
    bands = [
        ("A", time, close, 12.5, 27.5, -2.5)
        for time, close in [(utc_time("23:59"), 5.0), (MIDNIGHT, 20.0)]
    ]
    expect("moving_average_bands", bands, trades=TRADES, length=2)
    drawdown = "A", utc_time("23:58"), 20.0, utc_time("23:59"), 5.0, 0.75, MIDNIGHT
    expect("max_drawdown", [drawdown], trades=TRADES)
    hourly_trades = make_hourly_trades("B", [1, math.exp(0.3), math.exp(-0.1)])
    expect(
        "realized_volatility", [("B", DAY, 2, 0.5, 0.4)], trades=TRADES + hourly_trades
    )


def test_order_flow_imbalance_volume_profile_and_large_orders(expect):
    imbalance = [
        ("A", utc_time("23:00"), 4, 4, 0, 0.0, 0),
        ("A", MIDNIGHT, 2, 0, 6, 1.0, 2),
    ]
    expect(
        "order_flow_imbalance",
        imbalance,
        trades=[*TRADES, (MIDNIGHT, "A", "buy", 6, 1.0)],
    )
    profile = [
        ("A", DAY, 3, 8, 5.0, 4, 5.0, 5.0, 20.0),
        ("A", NEXT_DAY, 1, 2, 20.0, 2, 20.0, 20.0, 20.0),
    ]
    expect("volume_profile", profile, trades=TRADES)
    orders = [
        ("A", utc_time("23:58"), "Buy", 4, 4, 2, 2, 17.5),
        ("A", utc_time("23:59"), "Sell", 4, 4, 1, 1, 5.0),
    ]
    expect("large_orders", orders, trades=TRADES)


def test_round_trips_match_across_midnight_within_one_minute(expect):
    side_by_time = {
        utc_time("23:59"): "Buy",
        MIDNIGHT: "Sell",
        utc_time("00:01:01", 3): "Buy",
    }
    trades = [(time, "A", side, 5, 10.0) for time, side in side_by_time.items()]
    expected = [("A", DAY, 1, 5, 0, 0, 0.0), ("A", NEXT_DAY, 2, 10, 1, 5, 0.5)]
    expect("round_trip_volume", expected, trades=trades)


def test_price_impact_regression_fits_linear_data(expect):
    periods = 5 * [("Buy", 0.003), ("Sell", -0.001)]
    trades = [
        (utc_time("00:00") + hour * ONE_HOUR, "A", side, 1, price)
        for hour, (side, log_return) in enumerate(periods)
        for price in (1.0, math.exp(log_return))
    ]
    expect("fit_price_impact", [("A", 10, 20.0, 10.0, 1.0)], trades=trades)


def test_co_movement_of_correlated_inverse_and_constant_prices(expect):
    base_prices = [1 + hour % 2 for hour in range(13)]
    exponents = {"A": 1, "B": 2, "C": -1, "D": 0}
    trades = [
        row
        for symbol, n in exponents.items()
        for row in make_hourly_trades(symbol, [p**n for p in base_prices])
    ]
    correlations = {
        "AB": 1.0,
        "AC": -1.0,
        "BC": -1.0,
        "AD": None,
        "BD": None,
        "CD": None,
    }
    expect(
        "return_correlations",
        [(*pair, 12, value) for pair, value in correlations.items()],
        trades=trades,
    )
    betas = [("B", 12, 2.0, 1.0), ("C", 12, -1.0, -1.0), ("D", 12, None, None)]
    expect("benchmark_betas", betas, trades=trades, benchmark="A")
    clusters = [
        ("A", "B", "A", 2),
        ("B", "A", "A", 2),
        ("C", None, "C", 1),
        ("D", None, "D", 1),
    ]
    expect("co_movement_groups", clusters, trades=trades)


@pytest.mark.parametrize(
    ("first", "second", "level"),
    [
        pytest.param([100, 70], [10, 7], 70, id="a crash counts in full"),
        pytest.param(
            [100, 105, 105], [100, None, 105], 105, id="a quiet hour doubles no move"
        ),
        pytest.param(
            [100, 1000, 100], [100, None, 100], 100, id="a bad tick leaves no trace"
        ),
    ],
)
def test_final_index_level_matches_constituent_returns(spark, first, second, level):
    index_df = compute_market_index(
        make_trade_archive(
            spark, make_hourly_trades("A", first) + make_hourly_trades("B", second)
        )
    )
    assert index_df.orderBy("hour_start").collect()[-1].index_level == pytest.approx(
        level
    )
