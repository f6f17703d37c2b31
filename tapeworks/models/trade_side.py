"""Classify trades as Buy or Sell from neighbouring prices, to repair missing or invalid sides.

Buyers pay the ask and sweep the order book upwards. A logistic regression combines the classic
tick rule with features derived from the prices of neighbouring trades.

The features are discrete, with only a few thousand distinct patterns. The archive is aggregated by
pattern once, so training iterates over count-weighted patterns instead of individual trades.
"""

import logging
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lag, lit, nullif, signum, when

from tapeworks.functions.aggregates import or_zero, sum_or_zero
from tapeworks.functions.times import timestamp_literal, to_micros, micros_between
from tapeworks.market import BUY, ONE_MINUTE, SELL, TRADE_ORDER
from tapeworks.operators.trades import is_priced
from tapeworks.skew.windows import last_non_null, with_bounded_window_columns
from tapeworks.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Lag offset of each neighbouring trade; negative offsets refer to later trades.
_NEIGHBOUR_OFFSETS = {
    "previous": 1,
    "second_previous": 2,
    "next": -1,
    "second_next": -2,
}

# A price change between fills of one order is a different signal from one between orders, and the
# latter weakens as the time gap grows. These thresholds define the time gap buckets.
_TIME_GAP_THRESHOLDS = (timedelta(0), timedelta(seconds=5), ONE_MINUTE)

_RIDGE_PENALTY = 0.001

# The ridge penalty makes the loss strictly convex, so it converges in a few dozen iterations.
_MAX_ITERATIONS = 1000

# The model must outperform the tick rule by this many standard errors to replace it.
_MIN_LEAD = 3.0


def infer_trade_side(trades: DataFrame, train_until: datetime) -> DataFrame:
    """Fit on the Buy and Sell trades before ``train_until`` and predict the side of later trades.

    ``tick_side`` is Sell if the last price change was a downtick, otherwise Buy. It is the
    baseline, and also the fallback prediction (with a warning) unless the model significantly
    outperforms it on the training data. The ``side`` column is never used as a feature.
    """
    trade_features = with_bounded_window_columns(
        trades.filter(is_priced()).select("symbol", *TRADE_ORDER, "price", "side"),
        keys=["symbol"],
        order=TRADE_ORDER,
        reach=max(_NEIGHBOUR_OFFSETS.values()),
        columns=_signed_gap_buckets,
        last_step=last_non_null(nullif("previous", lit(0))),
    )
    examples = materialize(
        trade_features.select(
            "seq",
            "symbol",
            (col("made_at") < timestamp_literal(train_until)).alias("is_training"),
            when(col("side").isin(BUY, SELL), col("side") == BUY).alias("is_buy"),
            when(col("last_step") < 0, -1).otherwise(1).alias("tick"),
            *_NEIGHBOUR_OFFSETS,
        ),
        "side-examples",
    )
    labelled = examples.filter(col("is_training") & col("is_buy").isNotNull())
    pattern_counts = materialize(
        labelled.groupBy("tick", *_NEIGHBOUR_OFFSETS, "is_buy").count(), "patterns"
    )
    probability = _fit_buy_probability(pattern_counts)
    return examples.filter(~col("is_training")).select(
        "seq",
        "symbol",
        when(col("tick") > 0, BUY).otherwise(SELL).alias("tick_side"),
        when(probability >= 0.5, BUY).otherwise(SELL).alias("predicted_side"),
        probability.alias("buy_probability"),
    )


def _signed_gap_buckets(window: WindowSpec) -> dict[str, Column]:
    """Return each neighbour's 1-based time gap bucket times the sign of the price change from it."""

    def signed_bucket(offset: int) -> Column:
        gap_micros = F.abs(
            micros_between(lag("made_at", offset).over(window), "made_at")
        )
        bucket = sum(
            (
                (gap_micros > to_micros(limit)).cast("int")
                for limit in _TIME_GAP_THRESHOLDS
            ),
            lit(1),
        )
        direction = signum(col("price") - lag("price", offset).over(window))
        return or_zero((direction * bucket).cast("int"))

    return {name: signed_bucket(offset) for name, offset in _NEIGHBOUR_OFFSETS.items()}


def _build_features() -> list[Column]:
    """Return the tick feature and one price direction feature per neighbour and time gap bucket."""
    directions = (
        when(F.abs(name) == bucket, signum(name)).otherwise(0.0)
        for name in _NEIGHBOUR_OFFSETS
        for bucket in range(1, len(_TIME_GAP_THRESHOLDS) + 2)
    )
    return [col("tick").cast("double"), *directions]


def _fit_buy_probability(pattern_counts: DataFrame) -> Column:
    """Fit a Buy probability expression to ``pattern_counts``, falling back to the tick rule."""
    tick_prob = (col("tick") + 1) / 2
    if pattern_counts.select("is_buy").distinct().count() < 2:
        logger.warning("using the tick rule: the earlier trades do not have both sides")
        return tick_prob
    features = _build_features()
    is_buy = col("is_buy")
    training = pattern_counts.withColumns(
        {"features": array_to_vector(array(*features)), "label": is_buy.cast("double")}
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS
    )
    model = regression.fit(training)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the side model did not converge in {_MAX_ITERATIONS} passes"
        )
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    model_prob = 1 / (1 + exp(-sum(terms, lit(model.intercept))))

    disagreements = pattern_counts.filter((model_prob >= 0.5) != (tick_prob >= 0.5))
    score = when((model_prob >= 0.5) == is_buy, col("count")).otherwise(-col("count"))
    net_correct, num_disagreements = disagreements.agg(
        sum_or_zero(score), sum_or_zero("count")
    ).first()
    if net_correct <= _MIN_LEAD * num_disagreements**0.5:
        logger.warning(
            "using the tick rule: the model leads by %d in %d trades",
            net_correct,
            num_disagreements,
        )
        return tick_prob
    return model_prob
