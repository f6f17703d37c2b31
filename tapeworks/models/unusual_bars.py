"""Detect minute bars that are multivariate outliers for their symbol.

Each symbol's baseline is a Gaussian over five features, and the anomaly score is the Mahalanobis
distance from it. This also detects unusual combinations of individually normal values, such as a
wide price range with very few trades.

Each symbol's baseline is shrunk towards the market-wide baseline. A newly listed coin is therefore
scored mostly against the market at first, and its own history gains weight as it trades.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    pandas_udf,
    sqrt,
    struct,
    zip_with,
)

from tapeworks.analytics.order_flow import imbalance
from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.prices import BASIS_POINTS
from tapeworks.functions.times import floor_minute
from tapeworks.operators.bars import trade_metric_aggregates
from tapeworks.operators.trades import filter_priced_trades
from tapeworks.sources.scratch import materialize

_FEATURE_NAMES = ("trade_count", "volume", "side_balance", "price_range", "price_spike")

# Added to every variance to keep the distance finite for constant features.
_MIN_VARIANCE = 0.05

# Weight of the market prior in each symbol's baseline, as a number of minute bars.
_MARKET_MINUTES = 30


@dataclass(frozen=True)
class BaselineStats:
    """Per-symbol ``mean``, ``covariance`` and ``precision``, with a market-wide fallback."""

    symbols: DataFrame
    market: dict[str, list[float]]


def score_unusual_bars(trades: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return every traded minute with its statistics, anomaly ``score`` and ``is_unusual`` flag.

    The baselines are refitted without the minutes that scored above ``threshold``, so that
    outliers do not mask themselves by inflating the variance.
    """
    bars = materialize(compute_minute_stats(trades), "minutes")
    score = col("score")
    inliers = score_minutes(bars, fit_baseline_stats(bars)).where(score <= threshold)
    scored = score_minutes(bars, fit_baseline_stats(inliers))
    return scored.withColumn("is_unusual", score > threshold)


def compute_minute_stats(trades: DataFrame) -> DataFrame:
    """Compute count, volume, ``imbalance``, ``range_bps`` and ``spike_bps`` per symbol and minute.

    A minute with a single bad tick has zero range. ``spike_bps`` detects it by measuring how far the
    minute's entire price range lies above, or below, those of both adjacent traded minutes.
    """
    window = Window.partitionBy("symbol").orderBy("minute_start")
    high, low = col("high"), col("low")
    gap_above = least(*(or_zero(low - lag(high, n).over(window)) for n in (1, -1)))
    gap_below = least(*(or_zero(lag(low, n).over(window) - high) for n in (1, -1)))
    return (
        filter_priced_trades(trades)
        .groupBy("symbol", floor_minute("made_at").alias("minute_start"))
        .agg(
            *trade_metric_aggregates(),
            or_zero(imbalance()).alias("imbalance"),
            (BASIS_POINTS * log(F.max("price"))).alias("high"),
            (BASIS_POINTS * log(F.min("price"))).alias("low"),
        )
        .withColumns(
            {
                "range_bps": high - low,
                "spike_bps": greatest(gap_above, gap_below, lit(0.0)),
            }
        )
        .drop("high", "low")
    )


def fit_baseline_stats(minute_stats: DataFrame) -> BaselineStats:
    """Fit per-symbol and market-wide baselines to ``minute_stats``."""
    # Sorting each pair lets Spark deduplicate symmetric entries and aggregate only half the matrix.
    covariances = (
        covar_pop(*sorted((a, b))) for a in _FEATURE_NAMES for b in _FEATURE_NAMES
    )
    moments = (
        array(*(or_zero(avg(name)) for name in _FEATURE_NAMES)).alias("mean"),
        array(*map(or_zero, covariances)).alias("covariance"),
    )
    features = minute_stats.withColumns(_build_features())
    market_stats = features.agg(*moments).first().asDict()
    symbol_weight = col("num_bars") / (col("num_bars") + _MARKET_MINUTES)

    def apply_shrinkage(estimate: Column, prior: Column) -> Column:
        return symbol_weight * estimate + (1 - symbol_weight) * prior

    symbol_stats = (
        features.groupBy("symbol")
        .agg(count("*").alias("num_bars"), *moments)
        .withColumns(
            {
                stat: zip_with(stat, lit(prior), apply_shrinkage)
                for stat, prior in market_stats.items()
            }
        )
        .withColumn(
            "precision", pandas_udf(_invert_covariances, "array<double>")("covariance")
        )
    )
    market_stats["precision"] = _invert_covariances(
        pd.Series([market_stats["covariance"]])
    )[0].tolist()
    return BaselineStats(materialize(symbol_stats, "norms"), market_stats)


def score_minutes(minute_stats: DataFrame, baseline: BaselineStats) -> DataFrame:
    """Add each minute's ``score`` and ``main_cause``, the feature with the most extreme z-score."""
    num_features = len(_FEATURE_NAMES)
    deviations = [col(name) - col("mean")[i] for i, name in enumerate(_FEATURE_NAMES)]
    squared_distance = sum(
        deviations[i]
        * sum(
            col("precision")[i * num_features + j] * deviations[j]
            for j in range(num_features)
        )
        for i in range(num_features)
    )

    def score_feature(i: int) -> Column:
        variance = col("covariance")[i * num_features + i] + _MIN_VARIANCE
        squared_z_score = (deviations[i] * deviations[i] / variance).alias("away")
        return struct(squared_z_score, lit(_FEATURE_NAMES[i]).alias("figure"))

    main_cause = greatest(*map(score_feature, range(num_features)))["figure"]
    return (
        minute_stats.join(baseline.symbols, "symbol", "left")
        .withColumns(
            {
                stat: coalesce(stat, lit(prior))
                for stat, prior in baseline.market.items()
            }
        )
        .withColumns(_build_features())
        .select(
            *minute_stats.columns,
            sqrt(squared_distance).alias("score"),
            main_cause.alias("main_cause"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Transform minute statistics into approximately Gaussian features."""
    values = (
        log("num_transactions"),
        log("total_volume"),
        col("imbalance"),
        log1p("range_bps"),
        # Convert to percent, since spikes of a few basis points are just bid-ask bounce.
        log1p(col("spike_bps") / 100),
    )
    return dict(zip(_FEATURE_NAMES, values, strict=True))


def _invert_covariances(covariances: pd.Series) -> pd.Series:
    num_features = len(_FEATURE_NAMES)
    matrices = np.stack(covariances).reshape(
        -1, num_features, num_features
    ) + _MIN_VARIANCE * np.eye(num_features)
    return pd.Series(list(np.linalg.inv(matrices).reshape(len(covariances), -1)))
