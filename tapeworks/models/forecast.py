"""Forecast each symbol's trade count one hour ahead.

All symbols share one linear model on log counts. Its features use only the symbol's own earlier
bars, so it also applies to symbols listed after it was fitted.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    lag,
    lit,
    log,
    log1p,
)

from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.times import timestamp_literal, period_number, utc_hour_of_day
from tapeworks.market import ONE_HOUR
from tapeworks.sources.scratch import materialize

_RECENT_BARS = 6

# Prior weight, in bars, used to shrink a symbol's hour-of-day mean toward its overall mean.
_PRIOR_BARS = 2

_RIDGE_PENALTY = 0.01


def forecast_hourly_trades(hour_bars: DataFrame, train_until: datetime) -> DataFrame:
    """Fit on bars before ``train_until`` and forecast the rest, except each symbol's first bar.

    ``naive_trades`` is the trade count of the symbol's previous bar. It serves as the baseline, and
    as the fallback forecast when there is no training data.
    """
    examples = materialize(_build_features(hour_bars), "forecast-examples")
    features = array_to_vector(col("features")).alias("features")
    is_training = col("hour_start") < timestamp_literal(train_until)
    train_df = examples.filter(is_training).select(
        features, log1p("actual_trades").alias("label")
    )
    test_df = examples.filter(~is_training).withColumn("features", features)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", log1p("naive_trades"))
    else:
        scored_df = (
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
            .fit(train_df)
            .transform(test_df)
        )
    predicted = greatest(expm1("prediction"), lit(0.0)).alias("predicted_trades")
    return scored_df.select(
        "symbol", "hour_start", "actual_trades", "naive_trades", predicted
    )


def _build_features(hour_bars: DataFrame) -> DataFrame:
    """Build each bar's ``features`` from earlier bars only, dropping each symbol's first bar."""
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    seasonal_window = Window.partitionBy("symbol", "hour_of_day").orderBy("hour")
    preceding, preceding_same_hour = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (symbol_window, seasonal_window)
    )
    log_count = col("level")
    expanding_mean = col("usual")
    seasonal_mean = (
        or_zero(F.sum(log_count).over(preceding_same_hour))
        + _PRIOR_BARS * expanding_mean
    ) / (count(log_count).over(preceding_same_hour) + _PRIOR_BARS)
    features = array(
        lag(log_count).over(symbol_window),
        avg(log_count).over(symbol_window.rowsBetween(-_RECENT_BARS, -1)),
        expanding_mean,
        col("seasonal"),
        log(col("hour") - lag("hour").over(symbol_window)),
    )
    return (
        hour_bars.filter(col("num_transactions") > 0)
        .withColumns(
            {
                "hour": period_number("hour_start", ONE_HOUR),
                "hour_of_day": utc_hour_of_day("hour_start"),
                "level": log1p("num_transactions"),
            }
        )
        .withColumn("usual", avg(log_count).over(preceding))
        .withColumn("seasonal", seasonal_mean)
        .select(
            "symbol",
            "hour_start",
            col("num_transactions").alias("actual_trades"),
            lag("num_transactions").over(symbol_window).alias("naive_trades"),
            features.alias("features"),
        )
        .filter(col("naive_trades").isNotNull())
    )
