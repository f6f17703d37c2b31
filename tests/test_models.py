"""Model tests: holdout accuracy, no look-ahead leakage, and detection of injected patterns."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tapeworks.market import ONE_HOUR, HOURLY, ONE_MINUTE
from tapeworks.models.factors import market_return_factors
from tapeworks.models.forecast import forecast_hourly_trades
from tapeworks.models.hour_clusters import cluster_symbols_by_hours
from tapeworks.models.regimes import detect_volatility_regimes
from tapeworks.models.trade_side import infer_trade_side
from tapeworks.models.unusual_bars import score_unusual_bars
from tapeworks.plans.defaults import TRAIN_UNTIL
from tapeworks.sources import layouts
from tapeworks.sources.capture import Capture
from tests.builders import make_trade_archive, utc_time, make_df
from tests.comparison import (
    assert_same_rows,
    collect_priced_trades,
    collect_sorted_rows,
)


def test_forecast_beats_naive_baseline(any_capture):
    bars_df = any_capture.bars(HOURLY)
    expected, previous_counts = [], {}
    for symbol, hour, count, _ in collect_sorted_rows(
        bars_df.filter("num_transactions > 0")
    ):
        if hour >= TRAIN_UNTIL and symbol in previous_counts:
            expected.append((symbol, hour, count, previous_counts[symbol]))
        previous_counts[symbol] = count

    forecasts = collect_sorted_rows(forecast_hourly_trades(bars_df, TRAIN_UNTIL))
    assert [row[:4] for row in forecasts] == expected
    actual, naive, predicted = np.log1p([row[2:] for row in forecasts]).T
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).mean() <= 0.95 * np.abs(naive - actual).mean()


def test_forecast_has_no_leakage_from_current_or_future_hours(spark, capture):
    bars_df = Capture(spark, capture).bars(HOURLY)
    cutoff_hour = TRAIN_UNTIL + 3 * ONE_HOUR
    multiplier = when(col("hour_start") >= cutoff_hour, 50).otherwise(1)

    def collect_forecasts(df):
        forecast_df = forecast_hourly_trades(df, TRAIN_UNTIL)
        return collect_sorted_rows(
            forecast_df.filter(col("hour_start") <= cutoff_hour).drop("actual_trades")
        )

    inflated_df = bars_df.withColumn(
        "num_transactions", col("num_transactions") * multiplier
    )
    assert_same_rows(collect_forecasts(inflated_df), collect_forecasts(bars_df))


def test_side_inference_beats_tick_rule_without_label_leakage(spark, capture):
    trades_df = Capture(spark, capture).trades()
    actual_sides = dict(
        trades_df.filter("side IN ('Buy', 'Sell')").select("seq", "side").collect()
    )
    predictions = collect_sorted_rows(infer_trade_side(trades_df, TRAIN_UNTIL))
    tick_rule_hits = sum(
        actual_sides.get(seq) == tick_side for seq, _, tick_side, _, _ in predictions
    )
    assert (
        sum(actual_sides.get(seq) == side for seq, _, _, side, _ in predictions)
        > tick_rule_hits
    )
    assert all(
        0 <= p <= 1 and (side == "Buy") == (p >= 0.5) for *_, side, p in predictions
    )

    masked_df = trades_df.withColumn(
        "side", when(col("made_at") < TRAIN_UNTIL, col("side"))
    )
    assert_same_rows(
        collect_sorted_rows(infer_trade_side(masked_df, TRAIN_UNTIL)), predictions
    )


@pytest.mark.usefixtures("tiny_slices")
def test_side_inference_falls_back_to_tick_rule_for_uninformative_prices(
    spark, awkward_capture, caplog
):
    trades_df = Capture(spark, awkward_capture).trades()
    expected = []
    last_prices = {}
    tick_sides = defaultdict(lambda: "Buy")
    for trade in collect_priced_trades(trades_df.drop("side")):
        symbol, price = trade["symbol"], trade["price"]
        if price != last_prices.get(symbol, price):
            tick_sides[symbol] = "Sell" if price < last_prices[symbol] else "Buy"
        last_prices[symbol] = price
        if trade["made_at"] >= TRAIN_UNTIL:
            expected.append(
                (trade["seq"], symbol, tick_sides[symbol], tick_sides[symbol])
            )
    predictions_df = infer_trade_side(trades_df, TRAIN_UNTIL)
    assert_same_rows(
        collect_sorted_rows(predictions_df.drop("buy_probability")), expected
    )
    assert "using the tick rule" in caplog.text


def test_each_symbol_is_assigned_to_nearest_centroid(any_capture):
    bars_df = any_capture.bars(HOURLY)
    counts = defaultdict(lambda: np.zeros(24))
    num_bars = defaultdict(int)
    for symbol, hour, count, _ in collect_sorted_rows(
        bars_df.filter("num_transactions > 0")
    ):
        counts[symbol][hour.hour] += count
        num_bars[symbol] += 1

    assignments = collect_sorted_rows(cluster_symbols_by_hours(bars_df))
    assert [row[:2] for row in assignments] == sorted(
        row for row in num_bars.items() if row[1] >= 5
    )
    symbols, _, clusters, distances = zip(*assignments, strict=True)
    assert set(clusters) == {0, 1, 2, 3}
    profiles = np.array([counts[symbol] / counts[symbol].sum() for symbol in symbols])
    centroids = np.array(
        [profiles[np.equal(clusters, n)].mean(axis=0) for n in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert tuple(centroid_distances.argmin(axis=1)) == clusters
    assert distances == pytest.approx(centroid_distances.min(axis=1))


@pytest.mark.parametrize("hours", [["03:00"] * 3, ["03:00", "03:00", "17:00"]])
def test_cluster_count_is_capped_by_distinct_profiles(spark, hours):
    bars = [
        (f"S{i}", utc_time(hour, day), i + 1, 0)
        for i, hour in enumerate(hours)
        for day in range(1, 6)
    ]
    assignments_df = cluster_symbols_by_hours(
        make_df(spark, layouts.bars(HOURLY).schema, bars)
    )
    _, _, clusters, distances = zip(*collect_sorted_rows(assignments_df), strict=True)
    assert clusters[0] == clusters[1]
    assert set(clusters) == set(range(len(set(hours))))
    assert set(distances) == {0.0}


@pytest.mark.parametrize("search_width", [256, 48], ids=["in one pass", "by iteration"])
def test_factors_match_dense_svd(any_capture, search_width):
    trades_df = any_capture.trades()
    closes = defaultdict(dict)
    for trade in collect_priced_trades(trades_df):
        closes[trade["symbol"]][trade["made_at"].timestamp() // 3600] = trade["price"]
    hours = sorted({hour for series in closes.values() for hour in series})
    normalized_returns = {}
    for symbol, series in sorted(closes.items()):
        log_returns = dict(
            zip(list(series)[1:], np.diff(np.log(list(series.values()))), strict=True)
        )
        row = np.array([log_returns.get(hour, 0.0) for hour in hours])
        if len(log_returns) >= 12 and row.any():
            normalized_returns[symbol] = row / np.linalg.norm(row)
    matrix = np.array(list(normalized_returns.values()))
    loadings = matrix @ np.linalg.svd(matrix).Vh[:3].T
    loadings *= np.sign(loadings[np.abs(loadings).argmax(axis=0), range(3)])

    actual = collect_sorted_rows(
        market_return_factors(trades_df, search_width=search_width)
    )
    assert [row[:2] for row in actual] == [
        (symbol, n) for symbol in normalized_returns for n in (1, 2, 3)
    ]
    assert [row[2] for row in actual] == pytest.approx(loadings.ravel(), abs=1e-7)
    assert [row[3] for row in actual[:3]] == pytest.approx((loadings**2).mean(axis=0))


def test_turbulent_regime_is_detected_only_in_injected_volatile_period(spark):
    rng = Random(11)
    start = utc_time("00:00")
    volatile_period = range(150, 250)
    volatility_fns = {
        "stormy": lambda n: 0.02 if n in volatile_period else 0.002,
        "steady": lambda n: 0.005,
        "flat": lambda n: 0.0,
    }
    trades = [(start, "single", "Buy", 1, 1.0)]
    for symbol, volatility_fn in volatility_fns.items():
        price = 100.0
        for step in range(400):
            price *= math.exp(rng.gauss(0, volatility_fn(step)))
            trades.append((start + step * 15 * ONE_MINUTE, symbol, "Buy", 1, price))

    labelled_rows = collect_sorted_rows(
        detect_volatility_regimes(make_trade_archive(spark, trades))
    )
    assert len(labelled_rows) == 3 * 399
    turbulent_rows = [row for row in labelled_rows if row[3] == "turbulent"]
    assert {row[0] for row in turbulent_rows} == {"stormy"}
    assert (
        len(
            {(row[1] - start) // (15 * ONE_MINUTE) for row in turbulent_rows}
            ^ set(volatile_period)
        )
        <= 8
    )
    assert turbulent_rows[0][-1] == pytest.approx(0.02, rel=0.25)


def generate_random_walk(symbol, start, volatilities, bad_ticks=()):
    rng, price = Random(17), 100.0
    for step, volatility in enumerate(volatilities):
        price *= math.exp(rng.gauss(0, volatility))
        observed_price = 10 * price if step in bad_ticks else price
        yield start + step * 15 * ONE_MINUTE, symbol, "Buy", 1, observed_price


def test_regimes_are_invariant_to_time_shift(spark):
    volatilities = [0.002] * 300 + [0.02] * 100
    base_start = utc_time("00:00", day=15).replace(month=2) - 300 * 15 * ONE_MINUTE
    start_times = {"A": base_start, "B": base_start - timedelta(days=5)}
    trades = [
        row
        for symbol, start in start_times.items()
        for row in generate_random_walk(symbol, start, volatilities)
    ]
    regimes = [
        row[3]
        for row in collect_sorted_rows(
            detect_volatility_regimes(make_trade_archive(spark, trades))
        )
    ]
    assert regimes[:399] == regimes[399:]
    assert regimes[:295] == ["calm"] * 295 and regimes[303:399] == ["turbulent"] * 96


def test_bad_tick_does_not_distort_volatility_of_short_turbulent_regime(spark):
    volatilities = [0.002] * 600 + [0.05] * 50 + [0.002] * 350
    trades_df = make_trade_archive(
        spark,
        generate_random_walk("A", utc_time("00:00"), volatilities, bad_ticks={200}),
    )
    turbulent_rows = collect_sorted_rows(
        detect_volatility_regimes(trades_df).filter("regime = 'turbulent'")
    )
    assert 47 <= len(turbulent_rows) <= 53
    assert turbulent_rows[0][-1] == pytest.approx(0.05, rel=0.25)


def test_injected_anomalies_are_flagged_with_correct_cause(spark):
    rng, start = Random(13), utc_time("00:00")
    baseline_trades = [
        (
            start + minute * ONE_MINUTE + timedelta(seconds=second),
            "A",
            rng.choice(["Buy", "Sell"]),
            rng.randint(5, 15),
            rng.uniform(100, 100.1),
        )
        for minute in range(300)
        for second in range(rng.randint(8, 16))
        if minute != 240
    ]
    injected_trades = [
        (utc_time("01:00"), "A", "Buy", 10**6, 100.05),
        (utc_time("01:00"), "A", "Sell", 10**6, 100.05),
        (utc_time("02:00"), "A", "Buy", 10, 900.0),
        (utc_time("04:00"), "A", "Buy", 10, 10.0),
        (utc_time("03:00"), "new", None, 1, math.nan),
        (utc_time("03:00"), "new", "other", 10**9, 1.0),
        *(
            (utc_time("05:00"), "newer", ("Buy", "Sell")[n % 2], 10, 1 + n / 14000)
            for n in range(12)
        ),
    ]
    scored_df = score_unusual_bars(
        make_trade_archive(spark, baseline_trades + injected_trades)
    )
    unusual_df = scored_df.filter("is_unusual").select("minute_start", "main_cause")
    assert collect_sorted_rows(unusual_df) == [
        (utc_time("01:00"), "volume"),
        (utc_time("02:00"), "price_range"),
        (utc_time("03:00"), "volume"),
        (utc_time("04:00"), "price_spike"),
    ]
    assert scored_df.filter("score >= 0").count() == scored_df.count() == 302
